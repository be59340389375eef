"""Streaming job that serves recommendation requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.recommender import Recommender
from earshot.operators.requests import serve_requests_as_lists, find_invalid_requests
from earshot.session import run_concurrently
from earshot.sources.tables import SCHEMAS
from earshot.streaming.arrivals import StreamJob


class RequestServingJob(StreamJob):
    """Serves each micro-batch of requests using models prepared before the stream started."""

    def __init__(
        self, spark: SparkSession, models: Sequence[Recommender], output_dir: str
    ):
        super().__init__(spark, output_dir)
        self.models = models

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            partial(
                self._append, "unanswered", version, find_invalid_requests(batch_df)
            ),
            lambda: self._append(
                "answers", version, serve_requests_as_lists(batch_df, self.models)
            ),
        )

    def answers(self) -> DataFrame:
        """Return the recommendations as `request_id, model, items`, with items ranked best first."""
        return self._appended(
            "answers", "request_id bigint, model string, items array<bigint>"
        )

    def unanswered(self) -> DataFrame:
        """Return the invalid requests with their rejection `reason`."""
        return self._appended("unanswered", f"{SCHEMAS['rec_requests']}, reason string")
