"""Daily aggregates of the play feed, with support for arbitrarily late reports.

Spark's state store keeps the running totals and emits those that changed. These are upserted into
a table, from which only the affected days are re-aggregated.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date

from earshot.defaults import TOP_SONGS_LIMIT
from earshot.operators.metadata import deduplicate_songs
from earshot.operators.numbering import first_within
from earshot.operators.profiling import (
    top_songs_order,
    count_entity_interactions,
    summarize_entity_counts,
    song_listens,
)
from earshot.session import run_concurrently
from earshot.sources.keyed_table import KeyedTable
from earshot.sources.storage import join_path, materialize
from earshot.streaming.arrivals import StreamJob, deduplicate_reports

# A batch that affects more days than this triggers a full recompute.
_MAX_DAYS = 1_000


class _DailyJob(StreamJob):
    output_mode = "update"
    totals: KeyedTable
    days: KeyedTable

    @abstractmethod
    def _running_totals(self, reports_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over reports with a non-null `day`."""

    @abstractmethod
    def _sum_up(self, totals_df: DataFrame) -> DataFrame:
        """Compute the output rows from the complete totals of the affected days."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.select(
            "report_id",
            "user_id",
            "song_id",
            "listen_count",
            to_date("played_at").alias("day"),
        )
        return self._running_totals(deduplicate_reports(df.filter(isnotnull("day"))))

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        collect_days = partial(batch_df.select("day").distinct().take, _MAX_DAYS + 1)
        batch_days, _ = run_concurrently(
            self.spark, collect_days, partial(self.totals.upsert, version, batch_df)
        )
        # Filtering on literal dates lets the scan skip versions that contain none of the affected days.
        day_filter = (
            col("day").isin([row.day for row in batch_days])
            if len(batch_days) <= _MAX_DAYS
            else lit(True)
        )
        totals_df = self.totals.read(version + 1, lambda df: df.filter(day_filter))
        self.days.upsert(version, self._sum_up(totals_df))

    def current(self) -> DataFrame:
        """Return the current results for all days."""
        return self.days.read()


class DailyProfileJob(_DailyJob):
    """Maintains the daily profile: `day, users, songs, interactions, mean_per_user, max_per_user`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = "day date, kind string, id string, interactions bigint"
        profile_schema = "day date, users bigint, songs bigint, interactions bigint, mean_per_user double, max_per_user bigint"
        self.totals = KeyedTable(
            spark, join_path(folder, "members"), counts_schema, ("day", "kind", "id")
        )
        self.days = KeyedTable(
            spark, join_path(folder, "profile"), profile_schema, ("day",)
        )

    def _running_totals(self, reports_df: DataFrame) -> DataFrame:
        return count_entity_interactions(reports_df, by=["day"])

    def _sum_up(self, totals_df: DataFrame) -> DataFrame:
        return summarize_entity_counts(totals_df, by=["day"])


class DailyChartJob(_DailyJob):
    """Maintains each day's top songs by listen count: `day, rank, title, artist_name, listens`.

    Listens are pre-aggregated by song ID before joining titles, so popular songs do not skew the join.
    """

    def __init__(self, songs: DataFrame, folder: str, length: int = TOP_SONGS_LIMIT):
        super().__init__(songs.sparkSession, folder)
        self.length = length
        self.titles = materialize(
            deduplicate_songs(
                songs.select("line_no", "song_id", "title", "artist_name")
            ),
            "titles",
        )
        listens_schema = "day date, song_id string, listen_count bigint"
        chart_schema = (
            "day date, rank int, title string, artist_name string, listens bigint"
        )
        self.totals = KeyedTable(
            self.spark, join_path(folder, "listens"), listens_schema, ("day", "song_id")
        )
        self.days = KeyedTable(
            self.spark, join_path(folder, "chart"), chart_schema, ("day", "rank")
        )

    def _running_totals(self, reports_df: DataFrame) -> DataFrame:
        grouped_reports = reports_df.filter(isnotnull("song_id")).groupBy(
            "day", "song_id"
        )
        return grouped_reports.agg(F.sum("listen_count").alias("listen_count"))

    def _sum_up(self, totals_df: DataFrame) -> DataFrame:
        listens_df = song_listens(totals_df.join(self.titles, "song_id"), by=["day"])
        return first_within(listens_df, "day", top_songs_order(), self.length)
