"""Transformations and statistics for the sparse user-item interaction matrix.

`ratings` always refers to non-null `user_id, item_id` rows, one per interaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from earshot.defaults import MODERATE_ACTIVITY
from earshot.operators.numbering import first_within, number_rows_by_key
from earshot.operators.skew import has_hot_key, lookup

PAIR_KEYS = ["user_id", "item_id"]


def has_both_ids() -> Column:
    """Return a predicate that checks that `user_id` and `song_id` are both non-null."""
    return isnotnull("user_id") & isnotnull("song_id")


def plays_to_ratings(plays: DataFrame) -> DataFrame:
    """Convert plays to ratings, using `song_id` as `item_id` and dropping rows with a null id."""
    return plays.filter(has_both_ids()).select(
        "user_id", col("song_id").alias("item_id")
    )


def weighted_pairs(ratings: DataFrame) -> DataFrame:
    """Return one row per distinct user-item pair, with its interaction count as `weight`."""
    return ratings.groupBy(*PAIR_KEYS).agg(count("*").alias("weight"))


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return `num_users` and `num_items` (max id + 1), counts of `ratings` and distinct `pairs`, and `density`."""
    shape = weighted_pairs(ratings).agg(
        coalesce(F.max("user_id") + 1, lit(0)).alias("num_users"),
        coalesce(F.max("item_id") + 1, lit(0)).alias("num_items"),
        coalesce(F.sum("weight"), lit(0)).alias("ratings"),
        count("*").alias("pairs"),
    )
    return shape.withColumn(
        "density",
        try_divide("pairs", col("num_users").cast("double") * col("num_items")),
    )


def item_catalog(pairs: DataFrame) -> DataFrame:
    """Aggregate `weighted_pairs` output into each item's `listeners`, `interactions` and L2 `norm`."""
    weight = col("weight").cast("double")
    return pairs.groupBy("item_id").agg(
        count("*").alias("listeners"),
        F.sum("weight").alias("interactions"),
        sqrt(F.sum(weight * weight)).alias("norm"),
    )


def history_sizes(ratings: DataFrame) -> DataFrame:
    """Return each user's distinct item count as `items`."""
    return ratings.groupBy("user_id").agg(count_distinct("item_id").alias("items"))


def filter_users_by_activity(
    ratings: DataFrame, activity_range: tuple[int, int] = MODERATE_ACTIVITY
) -> DataFrame:
    """Return users whose distinct item count (`items`) is within `activity_range`, inclusive.

    A range starting at 0 also includes empty matrix rows, i.e. unused ids below the maximum user id.
    """
    sizes = history_sizes(ratings)
    if activity_range[0] <= 0:
        all_users = ratings.sparkSession.range(
            matrix_shape(ratings).first().num_users
        ).toDF("user_id")
        sizes = all_users.join(sizes, "user_id", "left").fillna({"items": 0})
    return sizes.filter(col("items").between(*activity_range))


def get_history_items(ratings: DataFrame) -> DataFrame:
    """Return `weighted_pairs` with `place`, a 1-based row number per user in ascending item id order."""
    hot = has_hot_key(ratings, "user_id")
    return number_rows_by_key(
        weighted_pairs(ratings), "user_id", ["item_id"], "place", hot=hot
    )


def get_first_history_items(ratings: DataFrame, limit: int) -> DataFrame:
    """Return each user's first `limit` distinct items by ascending id, with the row number as `place`."""
    return first_within(
        ratings.select(*PAIR_KEYS).distinct(), "user_id", ["item_id"], limit, "place"
    )


def exclude_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Remove all ratings that match the given user-item pairs."""
    return lookup(
        ratings, pairs.select(*PAIR_KEYS), PAIR_KEYS, "left_anti", rescan=True
    )
