"""Declared schemas and readers for the listening data warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.session import run_concurrently
from earshot.sources.storage import join_path

PLAYS_SCHEMA = "user_id string, song_id string, listen_count bigint"
SONG_DETAILS_SCHEMA = "title string, artist_name string, album string, release_year int"
SONG_EXPORT_SCHEMA = f"song_id string, {SONG_DETAILS_SCHEMA}"
MERGED_SCHEMA = f"{PLAYS_SCHEMA}, {SONG_DETAILS_SCHEMA}"

SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "songs": f"line_no bigint, {SONG_EXPORT_SCHEMA}",
    "play_feed": f"report_id bigint, {PLAYS_SCHEMA}, played_at timestamp_ntz, sent_at timestamp_ntz",
    "file_lines": "file_name string, line_no bigint, line string",
    "train_ratings": "user_id bigint, item_id bigint, rating int",
    "test_ratings": "user_id bigint, item_id bigint",
    "test_negatives": "user_id bigint, pos int, item_id bigint",
    "song_index": "item_id bigint, song_id string",
    "rec_requests": (
        "request_id bigint, user_id bigint, model string, top_k int, history_limit int, "
        "requested_at timestamp_ntz"
    ),
    "user_vectors": "user_id bigint, vec array<double>",
    "song_vectors": "item_id bigint, vec array<double>",
    "dense_layers": "layer int, unit int, weights array<double>, bias double, activation string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, exact_types: bool = False
) -> DataFrame:
    """Read `<folder>/<name>.parquet` with the table's declared schema.

    Raise ValueError for a missing column, which Spark would read as nulls. With `exact_types`, also
    raise on a type mismatch; otherwise Spark widens the type or fails at read time.
    """
    for column, actual_type in find_schema_mismatches(spark, folder, name).items():
        if actual_type is None:
            raise ValueError(f"{name} in {folder} lacks the column {column}")
        if exact_types:
            raise ValueError(
                f"{name} in {folder} holds the column {column} as {actual_type}"
            )
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(folder, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read several tables from one directory, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in table_names)
    )


def find_schema_mismatches(
    spark: SparkSession, folder: str, name: str
) -> dict[str, str | None]:
    """Map each declared column that does not match the stored table to its actual type, or None if missing."""
    actual_types = dict(spark.read.parquet(join_path(folder, f"{name}.parquet")).dtypes)
    expected_types = (
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(SCHEMAS[name])
    )
    return {
        column: actual_types.get(column)
        for column, dtype in expected_types
        if actual_types.get(column) != dtype
    }
