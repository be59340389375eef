"""Streaming jobs that maintain merged plays, play counts and user histories from the play report feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
)

from earshot.defaults import MODERATE_ACTIVITY
from earshot.operators.interactions import has_both_ids
from earshot.operators.metadata import deduplicate_plays, get_distinct_song_metadata
from earshot.operators.skew import lookup, split_by_bloom_filter
from earshot.session import run_concurrently
from earshot.sources.keyed_table import KeyedTable
from earshot.sources.storage import join_path, materialize
from earshot.sources.tables import MERGED_SCHEMA, PLAYS_SCHEMA, SCHEMAS
from earshot.streaming.arrivals import StreamJob, deduplicate_reports

_USER_SONG_KEY = ("user_id", "song_id")


class MergedPlaysJob(StreamJob):
    """Joins deduplicated play reports to each distinct metadata row of their song and appends the result."""

    def __init__(self, songs: DataFrame, output_dir: str):
        super().__init__(songs.sparkSession, output_dir)
        self.variants = materialize(get_distinct_song_metadata(songs), "songs")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_reports(
            stream_df.select("report_id", *_USER_SONG_KEY, "listen_count")
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        self._append(
            "merged",
            version,
            lookup(batch_df, self.variants, "song_id", null_safe=True, rescan=True),
        )

    def merged(self) -> DataFrame:
        """Return the merged table, including each row's `report_id`."""
        return self._appended("merged", f"report_id bigint, {MERGED_SCHEMA}")


class PlayCountsJob(StreamJob):
    """Maintains running listen counts per user and song, initialized from a deduplicated export."""

    def __init__(self, plays: DataFrame, output_dir: str):
        super().__init__(plays.sparkSession, output_dir)
        self.table = KeyedTable(
            self.spark,
            join_path(output_dir, "play_counts"),
            f"{PLAYS_SCHEMA}, reports bigint",
            _USER_SONG_KEY,
        )
        if not self.table.next_version():
            self._append("quarantine", 0, plays.filter(~has_both_ids()))
            valid_df = plays.filter(has_both_ids())
            self.table.upsert(
                0,
                self._totals(deduplicate_plays(valid_df).withColumn("reports", lit(0))),
                valid_df,
            )

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        total_listens = F.sum(coalesce("listen_count", lit(0))).alias("listen_count")
        return (
            df.filter(has_both_ids())
            .groupBy(*_USER_SONG_KEY)
            .agg(total_listens, F.sum("reports").alias("reports"))
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_reports(stream_df)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        reports_df = batch_df.select(
            *_USER_SONG_KEY, "listen_count", lit(1).alias("reports")
        )
        updated_df = self._totals(
            reports_df.unionByName(self.table.matching(reports_df, before=version))
        )
        run_concurrently(
            self.spark,
            partial(
                self._append, "quarantine", version, batch_df.filter(~has_both_ids())
            ),
            partial(self.table.upsert, version, updated_df),
        )

    def counts(self) -> DataFrame:
        """`user_id, song_id, listen_count, reports`."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for a null ID. Rows from the export have no `report_id`."""
        return self._appended("quarantine", SCHEMAS["play_feed"])


class UserHistoriesJob(StreamJob):
    """Upserts reported songs into user histories initialized from an export.

    Histories are stored as one row per user and song, so an update never rewrites a long history.
    Adding a song is idempotent, so the stream is stateless.
    """

    def __init__(self, plays: DataFrame, output_dir: str):
        super().__init__(plays.sparkSession, output_dir)
        schema = "user_id string, song_id string, exported boolean, reported boolean"
        self.table = KeyedTable(
            self.spark, join_path(output_dir, "histories"), schema, _USER_SONG_KEY
        )
        if not self.table.next_version():
            self.table.upsert(
                0,
                deduplicate_plays(self._heard(plays, exported=True)),
                plays.filter(has_both_ids()),
            )

    @staticmethod
    def _heard(df: DataFrame, exported: bool) -> DataFrame:
        flags = (lit(exported).alias("exported"), lit(not exported).alias("reported"))
        return df.filter(has_both_ids()).select(*_USER_SONG_KEY, *flags)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._heard(stream_df, exported=False)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        grouped = batch_df.unionByName(
            self.table.matching(batch_df, before=version)
        ).groupBy(*_USER_SONG_KEY)
        self.table.upsert(
            version,
            grouped.agg(
                *(bool_or(flag).alias(flag) for flag in ("exported", "reported"))
            ),
        )

    def active_users(self) -> DataFrame:
        """For each user with a report, return all songs `heard`, the `new_songs` count and whether activity is `in_range`."""
        reported_df = self.table.read(narrow=lambda df: df.filter("reported"))
        active_users_df = materialize(
            reported_df.select("user_id").distinct(), "active"
        )

        def filter_to_active_users(df: DataFrame) -> DataFrame:
            return lookup(
                split_by_bloom_filter(df, active_users_df, ["user_id"])[0],
                active_users_df,
                "user_id",
                "left_semi",
                rescan=True,
            )

        return (
            self.table.read(narrow=filter_to_active_users)
            .groupBy("user_id")
            .agg(
                sort_array(collect_list("song_id")).alias("heard"),
                count_if(~col("exported")).alias("new_songs"),
                count("*").between(*MODERATE_ACTIVITY).alias("in_range"),
            )
        )
