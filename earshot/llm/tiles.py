"""Tiling of candidate buckets, which bounds the number of members compared per task regardless of bucket size.

A bucket's members are hashed into chunks. A tile is a pair of chunks, and each pair of members is compared in one tile.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, explode, greatest, least, pmod, when, xxhash64

from earshot.functions.arrays import indices

TILE_KEYS = ("bucket", "low", "high")


def assign_chunk(member_col: str) -> Column:
    """Hash `member_col` to a chunk index, using the bucket's chunk count from the `chunks` column."""
    return pmod(xxhash64(member_col), col("chunks"))


def replicate_to_all_chunks(members: DataFrame, member_col: str) -> DataFrame:
    """Assign each member a `chunk` and replicate it once per `other` chunk in its bucket, including its own."""
    return members.withColumn("chunk", assign_chunk(member_col)).withColumn(
        "other", explode(indices(col("chunks")))
    )


def replicate_to_unresolved_chunks(
    members: DataFrame, member_col: str, is_settled: Column
) -> DataFrame:
    """Like `replicate_to_all_chunks`, but skip comparisons between resolved (`is_settled`) members.

    Resolved members are hashed into separate `settled_chunks`, paired only with the `chunks` of unresolved members.
    """
    chunks = col("chunks")
    settled_chunks = col("settled_chunks")
    chunk = when(
        is_settled, chunks + pmod(xxhash64(member_col), settled_chunks)
    ).otherwise(assign_chunk(member_col))
    n_replicas = when(is_settled, chunks).otherwise(chunks + settled_chunks)
    return members.withColumn("chunk", chunk).withColumn(
        "other", explode(indices(n_replicas))
    )


def by_tile(members: DataFrame) -> GroupedData:
    """Group members into tiles by `bucket` and the unordered pair of `chunk` and `other`."""
    return members.withColumns(
        {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
    ).groupBy(*TILE_KEYS)


class TileIndices(NamedTuple):
    """Row indices of a tile's two chunks. In a diagonal tile, both sides are the same chunk."""

    left: np.ndarray
    right: np.ndarray
    diagonal: bool

    @classmethod
    def of(cls, tile: pa.Table) -> TileIndices:
        chunk = tile["chunk"].to_numpy()
        other = tile["other"].to_numpy()
        return cls(
            np.flatnonzero(chunk <= other),
            np.flatnonzero(chunk >= other),
            bool(chunk[0] == other[0]),
        )
