"""Spark session setup, partition sizing limits and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training repeats the same plans every epoch; their compiled code should stay cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("earshot").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. They control how work is partitioned, never which rows are processed.

    Each field can be set on the session as `spark.earshot.<field>`.

    Attributes:
        rows_per_task: maximum rows of a single key, or training instances, per task.
        segment_items: maximum items from a user's history packed into one row.
        paired_items: histories up to this length are always expanded into item pairs.
        cells_per_task: maximum similarity values held in memory per task.
        items_per_task: maximum item vectors or neighbor lists replicated to every task.
        scores_per_task: user-item scores computed per task when scoring the full catalog.
        users_per_task: maximum user vectors per scoring task.
    """

    rows_per_task: int = 1_000_000
    segment_items: int = 65_536
    paired_items: int = 1_024
    cells_per_task: int = 8_000_000
    items_per_task: int = 32_768
    scores_per_task: int = 500_000_000
    users_per_task: int = 8_192

    @classmethod
    def of(cls, spark: SparkSession) -> TaskLimits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(f"spark.earshot.{f.name}", str(f.default)))
                for f in fields(cls)
            )
        )


def pieces(total_size: float, max_chunk_size: float) -> int:
    """Return the fewest chunks (at least one) that hold `total_size` without exceeding `max_chunk_size`."""
    return max(1, math.ceil(total_size / max_chunk_size))


def task_count(
    spark: SparkSession, total_size: float, min_size: float, max_size: float
) -> int:
    """Return a task count: one per `min_size` of work, up to the core count, or more to stay within `max_size`."""
    return max(
        min(spark.sparkContext.defaultParallelism, pieces(total_size, min_size)),
        pieces(total_size, max_size),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
