"""Streaming sources and the micro-batch processing shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from earshot.session import TaskLimits, pieces
from earshot.sources.storage import join_path, entries, is_write_complete, write_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files as they land in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_log(
    log_df: DataFrame, time_column: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Range-partition a stored log by time and replay it in micro-batches to backfill a job."""
    spark = log_df.sparkSession
    files_per_batch = pieces(
        log_df.count() / num_batches, TaskLimits.of(spark).rows_per_task
    )
    log_df.repartitionByRange(
        num_batches * files_per_batch, time_column, *log_df.columns[:1]
    ).write.parquet(folder)
    return read_parquet_stream(spark, folder, log_df.schema, files_per_batch)


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate by `report_id`. Duplicates can arrive arbitrarily late, so no watermark is set to evict state."""
    return reports_df.dropDuplicates(["report_id"])


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless another provider is configured."""
    with _STREAM_START_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


class StreamJob(ABC):
    """Base class for streaming jobs whose micro-batches update tables in a directory.

    Each micro-batch is staged as a table before it is applied, so updates run as ordinary batch
    plans with known input sizes. Every write is keyed by its batch, which makes replays idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, version: int) -> None:
        """Update the tables with one micro-batch. Versions start at 1."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, passing `trigger_options` to `DataStreamWriter.trigger`. Defaults to `availableNow`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            path = join_path(self.folder, "batches", f"batch={batch_id}")
            write_table(batch_df, path)
            self._apply(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id + 1
            )

        writer = (
            self._prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .trigger(**(trigger_options or {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def _append(self, table_name: str, version: int, df: DataFrame) -> None:
        write_table(df, join_path(self.folder, table_name, f"version={version}"))

    def _appended(self, table_name: str, schema: str) -> DataFrame:
        """Read all appended versions of a table, skipping incomplete writes."""
        table_dir = join_path(self.folder, table_name)
        paths = (join_path(table_dir, name) for name in entries(self.spark, table_dir))
        return self.spark.read.schema(schema).parquet(
            *(path for path in paths if is_write_complete(self.spark, path))
        )
