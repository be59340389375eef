"""Staging of intermediate tables for corpus jobs, with eager cleanup of their large shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from earshot.session import TaskLimits, task_count
from earshot.sources.storage import materialize, materialize_measured

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Below this many rows, task overhead outweighs the extra parallelism.
_MIN_ROWS_PER_TASK = 2_000


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_partitions(aggregated: DataFrame, rows: int) -> DataFrame:
    """Coalesce a pre-aggregated DataFrame of about `rows` rows to avoid small tasks and small files.

    The session's shuffle partitions are sized for text data, which is much larger than ids and keys.
    """
    spark = aggregated.sparkSession
    return aggregated.coalesce(
        task_count(
            spark, rows, _MIN_ROWS_PER_TASK, TaskLimits.of(spark).rows_per_task // 4
        )
    )


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize rows in the shared checkpoint directory and clean up the upstream shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, name)


def stage_with_metrics(
    rows: DataFrame, name: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return aggregate metrics collected during the write."""
    with releasing_shuffles(rows.sparkSession):
        return materialize_measured(rows, name, **metrics)
