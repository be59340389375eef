"""Profiling statistics for listening data: null counts, cardinalities and top songs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.defaults import TOP_SONGS_LIMIT
from earshot.operators.numbering import first_rows

# 2^14 sketch buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Compute `table_name, column_name, total_rows, null_rows` for every column in a single scan."""
    column_stats = (
        struct(
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(column)).alias("null_rows"),
        )
        for column in df.columns
    )
    counts = df.agg(array(*column_stats).alias("columns"))
    return counts.select(lit(table_name).alias("table_name"), inline("columns"))


def user_activity(merged: DataFrame) -> DataFrame:
    """Count `interactions` (rows with a non-null `song_id`) and distinct `songs` per non-null `user_id`."""
    per_user = merged.filter(isnotnull("user_id")).groupBy("user_id")
    return per_user.agg(
        count("song_id").alias("interactions"), count_distinct("song_id").alias("songs")
    )


def count_entity_interactions(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one `kind, id, interactions` row per user and per song in each group. Supports streaming input."""
    entities = stack(lit(2), lit("user"), "user_id", lit("song"), "song_id").alias(
        "kind", "id"
    )
    per_entity = plays.select(*by, entities, "song_id").groupBy(*by, "kind", "id")
    return per_entity.agg(count("song_id").alias("interactions"))


def summarize_entity_counts(
    entity_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of `count_entity_interactions` into one profile row per group, ignoring null ids."""
    has_id = col("id").isNotNull()
    user_interactions = when(has_id & (col("kind") == "user"), col("interactions"))
    return entity_counts.groupBy(*by).agg(
        count(user_interactions).alias("users"),
        count_if(has_id & (col("kind") == "song")).alias("songs"),
        coalesce(F.sum(user_interactions), lit(0)).alias("interactions"),
        avg(user_interactions).alias("mean_per_user"),
        F.max(user_interactions).alias("max_per_user"),
    )


def dataset_profile(plays: DataFrame) -> DataFrame:
    """Compute one `users, songs, interactions, mean_per_user, max_per_user` row in a single scan."""
    return summarize_entity_counts(count_entity_interactions(plays))


def estimated_profile(plays: DataFrame) -> DataFrame:
    """Return the exact interaction count and HyperLogLog estimates of distinct users, songs and user-song pairs.

    Only three small sketches per input partition are shuffled.
    """

    def estimate_distinct(condition: Column, *id_columns: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(condition, xxhash64(*id_columns)), SKETCH_BITS)
        )

    has_user = isnotnull("user_id")
    has_song = isnotnull("song_id")
    return plays.agg(
        count_if(has_user & has_song).alias("interactions"),
        estimate_distinct(has_user, "user_id").alias("users"),
        estimate_distinct(has_song, "song_id").alias("songs"),
        estimate_distinct(has_user & has_song, "user_id", "song_id").alias("pairs"),
    ).withColumn("mean_per_user", try_divide("interactions", "users"))


def song_listens(merged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `listens` and `rows` by group and non-null title and artist. Supports streaming input."""
    per_song = merged.filter(isnotnull("title") & isnotnull("artist_name")).groupBy(
        *by, "title", "artist_name"
    )
    return per_song.agg(
        F.sum(coalesce("listen_count", lit(0))).alias("listens"),
        count("*").alias("rows"),
    )


def top_songs_order() -> list[Column]:
    """Return the sort order for top songs: listens descending, then title and artist ascending."""
    return [desc("listens"), asc("title"), asc("artist_name")]


def get_top_songs(merged: DataFrame, limit: int = TOP_SONGS_LIMIT) -> DataFrame:
    """Return the most-played songs as `rank, title, artist_name, listens, rows`."""
    top_songs = first_rows(song_listens(merged), top_songs_order(), limit)
    return top_songs.select("rank", "title", "artist_name", "listens", "rows")
