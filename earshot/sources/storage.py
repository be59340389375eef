"""Hadoop file system helpers, table writers and scratch storage for truncating lineage."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_oversized_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file at or directly under `path` exceeds `spark.sql.files.maxPartitionBytes`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    max_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_SPLIT_SETTING)
    )
    return fs.exists(hadoop_path) and any(
        status.getLen() > max_bytes for status in fs.listStatus(hadoop_path)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join_path(path, "_SUCCESS"))


def is_partial_write(spark: SparkSession, path: str) -> bool:
    """Return whether `path` looks like an incomplete Spark write: an empty directory or one with `_temporary`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    is_empty = (
        fs.exists(hadoop_path) and not fs.listStatusIterator(hadoop_path).hasNext()
    )
    return is_empty or exists(spark, join_path(path, "_temporary"))


def reads_from(rows: DataFrame, path: str) -> bool:
    """Return whether any input file of `rows` belongs to the table at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(rows.sparkSession, path)
    table_path = PurePosixPath(fs.makeQualified(hadoop_path).toUri().getRawPath())
    return any(
        PurePosixPath(urlsplit(file_uri).path).is_relative_to(table_path)
        for file_uri in rows.inputFiles()
    )


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at `path` but fails if anything else exists there."""
    is_spark_output = is_write_complete(rows.sparkSession, path) or is_partial_write(
        rows.sparkSession, path
    )
    return rows.write.mode("overwrite" if is_spark_output else "errorifexists")


@functools.cache
def _local_scratch_dir() -> str:
    folder = tempfile.mkdtemp(prefix="earshot-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the session's checkpoint folder, which all executors share.

    Only a single-machine session may leave the folder unset; it gets a temporary one.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _local_scratch_dir()
    return join_path(
        folder,
        f"earshot-{spark.sparkContext.applicationId}",
        f"{name}-{uuid.uuid4().hex}",
    )


def write_table(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write or overwrite a Parquet table and read it back. `codec` overrides the session's compression codec."""
    safe_overwrite_writer(rows, path).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table_with_metrics(
    rows: DataFrame, path: str, codec: str | None = None, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return write_table(observed_df, path, codec), observation.get


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed once and survive executor loss."""
    return write_table(rows, scratch_path(rows.sparkSession, name))


def materialize_measured(
    rows: DataFrame, name: str, codec: str | None = None, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    return write_table_with_metrics(
        rows, scratch_path(rows.sparkSession, name), codec, **measures
    )


def materialize_counted(
    rows: DataFrame, name: str, codec: str | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized_df, metrics = materialize_measured(rows, name, codec, rows=count("*"))
    return materialized_df, metrics["rows"]


def reuse_or_write(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path` if a previous write completed; otherwise build and write it."""
    return (
        spark.read.parquet(path)
        if is_write_complete(spark, path)
        else write_table(build(), path)
    )
