"""Operators for combining and comparing the recommendations of two models."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    when,
)

from earshot.defaults import ITEMCF, MLP, TOP_K
from earshot.functions.metrics import rounded_score_desc
from earshot.operators.evaluation import Scorer
from earshot.operators.interactions import PAIR_KEYS
from earshot.operators.numbering import first_within
from earshot.operators.recommender import Recommender

SHORTLIST_SIZE = 100


def recommend_per_model(
    models: Iterable[Recommender], users: DataFrame, top_k: int = TOP_K
) -> DataFrame:
    """Return each model's recommendations for the same distinct users as `user_id, model, rank, item_id, score`."""
    recommendations = (
        model.recommend(users, top_k).select(
            "user_id", lit(model.name).alias("model"), "rank", "item_id", "score"
        )
        for model in models
    )
    return reduce(DataFrame.union, recommendations)


def rank_catalog_per_model(models: Iterable[Recommender], test: DataFrame) -> DataFrame:
    """Rank each test item against all unseen catalog items with each model, returning `user_id, model, rivals, rank`."""
    ranks = (
        model.catalog_ranks(test).select(
            "user_id", lit(model.name).alias("model"), "rivals", "rank"
        )
        for model in models
    )
    return reduce(DataFrame.union, ranks)


def rerank(
    retriever: Recommender,
    scorer: Scorer,
    users: DataFrame,
    shortlist_size: int = SHORTLIST_SIZE,
    top_k: int = TOP_K,
) -> DataFrame:
    """Retrieve candidates with positive scores from one model and rerank them with a more expensive scorer.

    Columns: `user_id, rank, item_id, proposed_rank, proposed_score, score`.
    """
    candidates = retriever.recommend(users, shortlist_size).filter(col("score") > 0)
    scored = scorer(
        candidates.withColumnsRenamed(
            {"rank": "proposed_rank", "score": "proposed_score"}
        )
    )
    top_items = first_within(
        scored, "user_id", [rounded_score_desc("score"), desc("item_id")], top_k
    )
    return top_items.select(
        "user_id", "rank", "item_id", "proposed_rank", "proposed_score", "score"
    )


def compute_list_overlap(recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the per-user overlap of MLP and ItemCF recommendations: `list_length, shared_items, shared, same_first`."""

    def select_items(model: str, condition: Column) -> Column:
        return when((col("model") == model) & condition, col("item_id"))

    any_rank = lit(True)
    top_rank = col("rank") == 1
    shared = sort_array(
        array_intersect(
            collect_list(select_items(MLP, any_rank)),
            collect_list(select_items(ITEMCF, any_rank)),
        )
    )
    return (
        recommendations.unionByName(users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count(select_items(MLP, any_rank)).cast("int").alias("list_length"),
            shared.alias("shared_items"),
            size(shared).alias("shared"),
            coalesce(
                F.max(select_items(MLP, top_rank))
                == F.max(select_items(ITEMCF, top_rank)),
                lit(False),
            ).alias("same_first"),
        )
    )


def compute_item_coverage(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each item's distinct `listeners` and the recommendation lists that contain it (`itemcf_lists`, `mlp_lists`)."""
    model = col("model")
    pairs = (
        ratings.select(*PAIR_KEYS)
        .distinct()
        .unionByName(
            recommendations.select(*PAIR_KEYS, model), allowMissingColumns=True
        )
    )
    return pairs.groupBy("item_id").agg(
        count_if(model.isNull()).alias("listeners"),
        count_if(model == ITEMCF).alias("itemcf_lists"),
        count_if(model == MLP).alias("mlp_lists"),
    )
