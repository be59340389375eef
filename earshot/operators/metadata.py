"""Song metadata: joining it to plays, auditing the join, and looking up titles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from earshot.operators.skew import HotKeys, repartition_unless_skewed, lookup


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Drop exact duplicate rows from `plays`."""
    return repartition_unless_skewed(plays, "user_id").distinct()


def get_distinct_song_metadata(songs: DataFrame) -> DataFrame:
    """Return the distinct metadata rows for each song, ignoring `line_no`."""
    return songs.drop("line_no").distinct()


def merge_metadata(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left-join distinct plays to every distinct metadata row for their song.

    The join on `song_id` is null-safe, and unmatched plays get null metadata. Both sides are
    deduplicated before the join, so the wide joined rows are never shuffled again.
    """
    find_hot_keys = partial(HotKeys.of, plays, "song_id")
    return lookup(
        deduplicate_plays(plays),
        get_distinct_song_metadata(songs),
        "song_id",
        null_safe=True,
        hot=find_hot_keys,
    )


def merged_song_totals(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Sum listen counts per song and join metadata. Aggregating first avoids join skew from popular songs."""
    totals = (
        deduplicate_plays(plays)
        .groupBy("song_id")
        .agg(F.sum("listen_count").alias("listen_count"))
    )
    metadata = get_distinct_song_metadata(songs)
    return totals.join(
        metadata, totals.song_id.eqNullSafe(metadata.song_id), "left"
    ).drop(metadata.song_id)


def audit_metadata_join(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Report played songs that are unmatched or fan out in the metadata join, with their row counts."""
    play_keys = deduplicate_plays(plays).select("song_id", lit(True).alias("is_play"))
    metadata_keys = get_distinct_song_metadata(songs).select(
        "song_id", lit(False).alias("is_play")
    )
    counts = (
        play_keys.union(metadata_keys)
        .groupBy("song_id")
        .agg(
            count_if("is_play").alias("play_rows"),
            count_if(~col("is_play")).alias("variants"),
        )
    )
    play_rows = col("play_rows")
    variants = col("variants")
    return counts.filter((play_rows > 0) & (variants != 1)).select(
        "song_id",
        when(variants == 0, "no_metadata").otherwise("multiplied").alias("problem"),
        play_rows,
        variants,
        (play_rows * greatest(variants, lit(1))).alias("merged_rows"),
    )


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Keep the metadata row with the lowest `line_no` for each song."""
    metadata = struct(
        *(column for column in songs.columns if column not in ("song_id", "line_no"))
    )
    first_row = min_by(metadata, "line_no")
    per_song = songs.filter(isnotnull("song_id")).groupBy("song_id")
    return per_song.agg(first_row.alias("row")).select("song_id", "row.*")


def get_played_song_metadata(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the first metadata row for each played song, or null metadata if it has none."""
    played_song_ids = plays.select("song_id").filter(isnotnull("song_id")).distinct()
    return played_song_ids.join(deduplicate_songs(songs), "song_id", "left")


def with_titles(
    df: DataFrame, songs: DataFrame, song_column: str = "song_id"
) -> DataFrame:
    """Add the `title` and `artist` of the song in `song_column`, preserving the row count."""
    titles = deduplicate_songs(songs).select(
        col("song_id").alias(song_column), "title", col("artist_name").alias("artist")
    )
    return lookup(df, titles, song_column)


def with_song_metadata(
    df: DataFrame, song_index: DataFrame, songs: DataFrame
) -> DataFrame:
    """Add `song_id`, `title` and `artist` for each `item_id`, with nulls where there is no match."""
    return with_titles(lookup(df, song_index, "item_id"), songs)


def find_unindexed_items(df: DataFrame, song_index: DataFrame) -> DataFrame:
    """Return the distinct `item_id`s in `df` that are missing from the song index."""
    return df.select("item_id").distinct().join(song_index, "item_id", "left_anti")
