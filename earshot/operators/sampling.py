"""Seeded sampling of rows, users and history items. Results never depend on row order or partitioning."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, log, min_by

from earshot.defaults import (
    HISTORY_LIMIT,
    MODERATE_ACTIVITY,
    PREVIEW_SONGS,
    PREVIEW_USERS,
    SAMPLE_ROWS,
    SEED,
)
from earshot.functions.draws import seeded_row_hash, seeded_hash, uniform
from earshot.operators.interactions import (
    PAIR_KEYS,
    get_first_history_items,
    has_both_ids,
    history_sizes,
    plays_to_ratings,
    filter_users_by_activity,
    weighted_pairs,
)
from earshot.operators.metadata import deduplicate_plays
from earshot.operators.numbering import first_rows, first_within
from earshot.operators.skew import HotKeys, lookup
from earshot.sources.storage import materialize


def sample_rows(
    rows: DataFrame,
    size: int = SAMPLE_ROWS,
    seed: int = SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Uniformly sample exactly `size` rows (all, if fewer) from a table of distinct rows.

    Keeps the rows with the lowest random sort keys. Keys more than ten standard deviations above
    the expected cutoff are filtered out map-side, so the final top-n sees little more than `size`
    rows regardless of the partition count. Pass `row_count`, if known, to skip counting the table.
    """
    row_count = rows.count() if row_count is None else row_count
    threshold = (size + 10 * math.sqrt(size) + 100) / max(row_count, 1)
    candidates = rows.withColumn(
        "_ticket", uniform(seeded_row_hash(seed, "sample", rows.columns))
    )
    return (
        candidates.filter(col("_ticket") < threshold)
        .orderBy("_ticket", *rows.columns)
        .limit(size)
        .drop("_ticket")
    )


def sample_users(
    ratings: DataFrame,
    count: int = PREVIEW_USERS,
    seed: int = SEED,
    activity_range: tuple[int, int] = MODERATE_ACTIVITY,
) -> DataFrame:
    """Uniformly sample distinct users in an activity range as `choice, user_id, items`; `choice` starts at 1."""
    sampled = first_rows(
        filter_users_by_activity(ratings, activity_range),
        [seeded_hash(seed, "user", "user_id"), "user_id"],
        count,
        "choice",
    )
    return sampled.select("choice", "user_id", "items")


def preview_users(
    ratings: DataFrame,
    count: int = PREVIEW_USERS,
    songs: int = PREVIEW_SONGS,
    seed: int = SEED,
) -> DataFrame:
    """Sample moderately active users and return their first few items as `choice, place, user_id, item_id`."""
    sampled_users = materialize(sample_users(ratings, count, seed), "preview")
    first_items = get_first_history_items(
        ratings.join(sampled_users, "user_id", "left_semi"), songs
    )
    return first_items.join(sampled_users, "user_id").select(
        "choice", "place", *PAIR_KEYS
    )


def sample_histories(
    ratings: DataFrame, limit: int = HISTORY_LIMIT, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to `limit` distinct history items per user.

    Columns: `user_id, item_id`, `turn` (sampling order), `place` (position among the sampled items
    by ascending id) and the user's `history_size`.
    """
    random_order = [seeded_hash(seed, "history", *PAIR_KEYS), "item_id"]
    sampled = first_within(
        ratings.select(*PAIR_KEYS).distinct(), "user_id", random_order, limit, "turn"
    )
    ranked = first_within(sampled, "user_id", ["item_id"], limit, "place")
    return ranked.join(
        history_sizes(ratings).withColumnRenamed("items", "history_size"), "user_id"
    )


def sample_test_items(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Select the item of one uniformly sampled row per user. Returns `user_id, train_rows, items, item_id`.

    Each pair gets an exponentially distributed key whose rate is its row count, and the smallest key
    is selected. This is a plain aggregation, so a user's rows are neither sorted nor collected.
    """
    sampling_key = -log(uniform(seeded_hash(seed, "test item", *PAIR_KEYS))) / col(
        "weight"
    )
    return (
        weighted_pairs(ratings)
        .groupBy("user_id")
        .agg(
            F.sum("weight").alias("train_rows"),
            F.count("*").alias("items"),
            min_by("item_id", sampling_key).alias("item_id"),
        )
    )


def leave_one_out(plays: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated plays with both ids into training rows and held-out `user_id, song_id` test pairs.

    No pair appears in both sets. Users with a single song appear only in the training set.
    """
    plays = plays.filter(has_both_ids())
    deduplicated = deduplicate_plays(plays)
    test_items = sample_test_items(plays_to_ratings(deduplicated), seed).filter(
        col("items") > 1
    )
    test = materialize(
        test_items.select("user_id", col("item_id").alias("song_id")), "test"
    )
    with_test_item = lookup(
        deduplicated,
        test.toDF("user_id", "_tested"),
        "user_id",
        hot=partial(HotKeys.of, plays, "user_id"),
    )
    return (
        with_test_item.filter(~equal_null("song_id", "_tested")).drop("_tested"),
        test,
    )
