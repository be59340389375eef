"""Expressions for score ordering and per-user ranking metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, desc, log2, rint

from earshot.defaults import SCORE_DECIMALS


def rounded_score_desc(score_col: str, decimals: int | None = SCORE_DECIMALS) -> Column:
    """Return a descending sort key that treats scores equal to `decimals` decimal places as ties."""
    return (
        desc(score_col)
        if decimals is None
        else rint(col(score_col) * 10.0**decimals).desc()
    )


def hit(rank: Column, k: Column | int) -> Column:
    """Return 1 if the 1-based rank is in the top k, else 0."""
    return (rank <= k).cast("int")


def ndcg_at_k(rank: Column, k: Column | int) -> Column:
    """Return NDCG@k for a list with one relevant item: 1 / log2(rank + 1) in the top k, else 0."""
    return hit(rank, k) / log2(rank + 1)
