"""Ranking evaluation: rank each user's test item against sampled negatives and compute hit ratio and NDCG."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from earshot.defaults import MODERATE_ACTIVITY, SCORE_DECIMALS, TOP_K
from earshot.functions.metrics import rounded_score_desc, ndcg_at_k, hit
from earshot.operators.interactions import PAIR_KEYS, history_sizes
from earshot.operators.numbering import number_rows_by_key
from earshot.operators.skew import has_hot_key, lookup
from earshot.sources.storage import materialize

# Adds a `score` column to distinct `user_id, item_id` rows, preserving all input rows and columns.
Scorer = Callable[[DataFrame], DataFrame]

# Sentinel position that sorts the test item after every negative, so that it loses ties.
_LAST_POSITION = 2**31


@dataclass(frozen=True)
class Candidates:
    """Deduplicated candidates for each test user: the negatives in list order, then the test item.

    Attributes:
        rows: `user_id, item_id, pos, is_positive`. A duplicate item keeps its first `pos`.
        hot: whether any candidate list is too long for a single task.
    """

    rows: DataFrame
    hot: bool

    @classmethod
    def of(cls, test: DataFrame, negatives: DataFrame) -> Candidates:
        """Build the candidate lists, ignoring negatives for users without a test item."""
        hot = has_hot_key(negatives, "user_id")
        test_negatives = lookup(
            negatives, test.select("user_id"), "user_id", "left_semi", rescan=True
        )
        entries = test_negatives.select(*PAIR_KEYS, "pos").union(
            test.select(*PAIR_KEYS, lit(_LAST_POSITION))
        )
        if not hot:
            # Partition by user so that the aggregation and the later ranking share one shuffle.
            entries = entries.repartition("user_id")
        rows = entries.groupBy(*PAIR_KEYS).agg(
            F.min("pos").alias("pos"),
            (F.max("pos") == _LAST_POSITION).alias("is_positive"),
        )
        return cls(rows, hot)

    def places(self) -> DataFrame:
        """Return `user_id, item_id, place, is_positive`, where `place` is a consecutive 0-based index per user."""
        numbered = number_rows_by_key(
            self.rows, "user_id", ["pos"], "place", hot=self.hot
        )
        return numbered.select(
            *PAIR_KEYS, (col("place") - 1).alias("place"), "is_positive"
        )

    def lists(self) -> DataFrame:
        """Return one `user_id, items, positive` row per user, where `positive` is the test item's index.

        Do not use when `hot` is true, as each list is collected into a single row.
        """
        entries = sort_array(collect_list(struct("pos", "item_id", "is_positive")))
        positive_index = array_position(entries["is_positive"], True) - 1
        return self.rows.groupBy("user_id").agg(
            entries["item_id"].alias("items"), positive_index.alias("positive")
        )

    def ranked(
        self, scorer: Scorer, decimals: int | None = SCORE_DECIMALS
    ) -> DataFrame:
        """Rank each user's candidates and return `user_id, item_id, score, rank, is_positive`.

        Scores are compared after rounding to `decimals`, and ties go to the earlier candidate.
        """
        order = [rounded_score_desc("score", decimals), "pos"]
        ranked = number_rows_by_key(
            scorer(self.rows), "user_id", order, "rank", hot=self.hot
        )
        return ranked.select(*PAIR_KEYS, "score", "rank", "is_positive")

    def test_ranks(
        self, scorer: Scorer, decimals: int | None = SCORE_DECIMALS
    ) -> DataFrame:
        """Return `user_id, rank` for each user's test item."""
        return (
            self.ranked(scorer, decimals)
            .filter("is_positive")
            .select("user_id", "rank")
        )

    def model_ranks(self, scorers: Mapping[str, Scorer]) -> DataFrame:
        """Run `test_ranks` for each named scorer and return `user_id, model, rank`."""
        ranks = (
            self.test_ranks(scorer).select("user_id", lit(model).alias("model"), "rank")
            for model, scorer in scorers.items()
        )
        return reduce(DataFrame.union, ranks)


def rank_test_lines(pairs: DataFrame, scorer: Scorer) -> DataFrame:
    """Rank each row's test item against that row's negatives and return `position, rank`.

    `pairs` must contain materialized `position, user_id, item_id, negatives` rows.
    """
    exploded_items = posexplode(
        array_distinct(array_append("negatives", col("item_id")))
    ).alias("pos", "item_id")
    candidates = pairs.select(
        "position", "user_id", col("item_id").alias("tested"), exploded_items
    )
    scores = materialize(scorer(candidates.select(*PAIR_KEYS).distinct()), "scores")
    scored = lookup(candidates, scores, PAIR_KEYS, "inner", rescan=True)
    ranked = number_rows_by_key(
        scored, "position", [rounded_score_desc("score"), "pos"], "rank", hot=False
    )
    return ranked.filter("item_id = tested").select("position", "rank")


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, cutoff: int = TOP_K
) -> DataFrame:
    """Evaluate `user_id, item_id, rank` recommendations against distinct relevant pairs.

    Returns `user_id, relevant, hits, recall, ndcg`.
    """
    relevant_ranks = relevant.join(recommendations, PAIR_KEYS, "left").withColumn(
        "rank", coalesce("rank", lit(cutoff + 1))
    )
    num_relevant = count("*").alias("relevant")
    hits = F.sum(hit(col("rank"), cutoff)).cast("int").alias("hits")
    ideal_dcg = lit(list(accumulate(1 / math.log2(i + 2) for i in range(cutoff))))
    ndcg = (
        F.sum(ndcg_at_k(col("rank"), cutoff))
        / ideal_dcg[least(num_relevant, lit(cutoff)) - 1]
    )
    return relevant_ranks.groupBy("user_id").agg(
        num_relevant, hits, (hits / num_relevant).alias("recall"), ndcg.alias("ndcg")
    )


def popularity_scorer(ratings: DataFrame) -> Scorer:
    """Return a non-personalized baseline that scores each item by its number of distinct listeners."""
    listener_counts = ratings.groupBy("item_id").agg(
        count_distinct("user_id").alias("score")
    )
    return lambda pairs: lookup(pairs, listener_counts, "item_id").fillna({"score": 0})


def _metric_aggregates(rank: Column, cutoff: int) -> list[Column]:
    return [
        count(rank).alias("users"),
        avg(hit(rank, cutoff)).alias("hr"),
        avg(ndcg_at_k(rank, cutoff)).alias("ndcg"),
    ]


def with_user_metrics(ranks: DataFrame, cutoff: int = TOP_K) -> DataFrame:
    """Add `hit` and `ndcg` columns computed from each test item's `rank`."""
    return ranks.withColumns(
        {"hit": hit(col("rank"), cutoff), "ndcg": ndcg_at_k(col("rank"), cutoff)}
    )


def summarize_metrics(
    ranks: DataFrame, cutoff: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return `users, hr, ndcg, recall` per group. With one relevant item per user, recall equals the hit ratio."""
    return (
        ranks.groupBy(*by)
        .agg(*_metric_aggregates(col("rank"), cutoff))
        .withColumn("recall", col("hr"))
    )


def compare(
    model_ranks: DataFrame, models: Sequence[str], cutoff: int = TOP_K
) -> DataFrame:
    """Return the `summarize_metrics` columns and `wins` for each model.

    `wins` counts the users whose test item the model ranks strictly better than every other model does.
    """
    rank, model = col("rank"), col("model")
    per_user = model_ranks.groupBy("user_id").agg(
        *(
            F.min(when(model == name, rank)).alias(f"own_{i}")
            for i, name in enumerate(models)
        ),
        *(
            F.min(when(model != name, rank)).alias(f"others_{i}")
            for i, name in enumerate(models)
        ),
    )

    def build_model_summary(i: int, name: str) -> Column:
        model_rank = col(f"own_{i}")
        wins = count_if(model_rank < col(f"others_{i}")).alias("wins")
        return struct(
            lit(name).alias("model"),
            *_metric_aggregates(model_rank, cutoff),
            avg(hit(model_rank, cutoff)).alias("recall"),
            wins,
        )

    totals = per_user.agg(
        array(*(build_model_summary(i, name) for i, name in enumerate(models))).alias(
            "rows"
        )
    )
    return totals.select(inline("rows"))


def summarize_by_cutoff(
    model_ranks: DataFrame, models: Sequence[str], max_cutoff: int = 20
) -> DataFrame:
    """Return `model, k, hr, ndcg` for each k from 1 to `max_cutoff`, computed from a single rank histogram."""
    rank = col("rank")
    users = col("users")
    k = col("k")
    histogram = model_ranks.groupBy("model", "rank").agg(count("*").alias("users"))
    # Add a zero-count row per model so that models with no test users still appear in the result.
    model_names = model_ranks.sparkSession.tvf.explode(lit(list(models)))
    placeholders = model_names.withColumns({"rank": lit(1), "users": lit(0)})
    per_cutoff = histogram.union(placeholders).withColumn(
        "k", explode(sequence(lit(1), lit(max_cutoff)))
    )
    return per_cutoff.groupBy("model", "k").agg(
        try_divide(F.sum(users * hit(rank, k)), F.sum(users)).alias("hr"),
        try_divide(F.sum(users * ndcg_at_k(rank, k)), F.sum(users)).alias("ndcg"),
    )


def summarize_by_activity(
    model_ranks: DataFrame, ratings: DataFrame, cutoff: int = TOP_K
) -> DataFrame:
    """Return `model, band, users, hr, ndcg` by user activity band: none, light, moderate or heavy."""
    items, (min_items, max_items) = col("items"), MODERATE_ACTIVITY
    band = (
        when(items.isNull(), "none")
        .when(items < min_items, "light")
        .when(items <= max_items, "moderate")
        .otherwise("heavy")
    )
    ranks_with_band = model_ranks.join(
        history_sizes(ratings), "user_id", "left"
    ).withColumn("band", band)
    return summarize_metrics(ranks_with_band, cutoff, by=["model", "band"]).drop(
        "recall"
    )
