"""Read, parse and write a dataset's tab-separated train, test and negatives files."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
)

from earshot.functions.arrays import collect_ordered_list
from earshot.session import run_concurrently
from earshot.sources.storage import join_path, exists, safe_overwrite_writer
from earshot.sources.tables import read_tables
from earshot.sources.text_lines import numbered_lines

TRAIN_FILE = "train.rating"
TEST_FILE = "test.rating"
NEGATIVE_FILE = "test.negative"
RATING_FILES = (TRAIN_FILE, TEST_FILE, NEGATIVE_FILE)

# IDs are limited to 18 digits so they always fit in a 64-bit integer.
_ID = "[0-9]{1,18}+"
_RATING_LINE = rf"\A{_ID}\t{_ID}(?:\t|\z)"
_NEGATIVE_LINE = rf"\A{_ID}(?:\t{_ID})*+\z"


class Dataset(NamedTuple):
    """Training and evaluation data for the models.

    Attributes:
        train: `user_id, item_id, rating`, one row per interaction.
        test: `user_id, item_id`, one row per user.
        negatives: `user_id, pos, item_id`, the negative samples each test item is ranked against.
    """

    train: DataFrame
    test: DataFrame
    negatives: DataFrame


def read_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Read the dataset from the Parquet tables in a warehouse directory."""
    return Dataset(
        *read_tables(spark, folder, "train_ratings", "test_ratings", "test_negatives")
    )


def read_lines(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """Read the three rating files as `file_name, line` rows. Each may be a directory of part files.

    If `numbered` is set, include the 1-based line number within each file as `line_no`.
    """
    for name in RATING_FILES:
        if not exists(spark, join_path(folder, name)):
            raise FileNotFoundError(f"{name} is missing from {folder}")

    def read_file(name: str) -> DataFrame:
        path = join_path(folder, name)
        file_name_col = lit(name).alias("file_name")
        if numbered:
            return numbered_lines(spark, path).select(file_name_col, "line_no", "line")
        return spark.read.text(path, lineSep="\n").select(
            file_name_col, col("value").alias("line")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(read_file, name) for name in RATING_FILES)),
    )


def stripped_line() -> Column:
    """Return the `line` column with leading and trailing whitespace trimmed."""
    return btrim("line", lit(" \t\r"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `file_name, line` rows, adding a `good` flag and, if valid, `user_id` with `item_id` or `negatives`.

    A rating line is valid if its first two fields are IDs; a negatives line is valid if all its fields are.
    """
    trimmed_line = stripped_line()
    is_negative = col("file_name") == NEGATIVE_FILE
    fields, is_valid = col("_fields"), col("good")
    flagged_df = lines_df.withColumns(
        {
            "good": when(is_negative, trimmed_line.rlike(_NEGATIVE_LINE)).otherwise(
                trimmed_line.rlike(_RATING_LINE)
            ),
            "_fields": split(trimmed_line, "\t"),
        }
    )
    return flagged_df.withColumns(
        {
            "user_id": when(is_valid, get(fields, 0).try_cast("bigint")),
            "item_id": when(is_valid & ~is_negative, get(fields, 1).try_cast("bigint")),
            "negatives": when(
                is_valid & is_negative,
                F.slice(fields, 2, size(fields)).try_cast("array<bigint>"),
            ),
        }
    ).drop("_fields")


def filter_valid_lines(parsed_df: DataFrame, file_name: str) -> DataFrame:
    """Return the valid parsed lines of the given file."""
    return parsed_df.filter((col("file_name") == file_name) & col("good"))


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines, without the columns added by parsing."""
    return parsed_df.filter(~col("good")).drop(
        "good", "user_id", "item_id", "negatives"
    )


def to_dataset(parsed_df: DataFrame) -> Dataset:
    """Build a `Dataset` from parsed lines. Feedback is implicit, so every train line gets a rating of 1."""
    return Dataset(
        filter_valid_lines(parsed_df, TRAIN_FILE).select(
            "user_id", "item_id", lit(1).alias("rating")
        ),
        filter_valid_lines(parsed_df, TEST_FILE).select("user_id", "item_id"),
        explode_negatives(filter_valid_lines(parsed_df, NEGATIVE_FILE)),
    )


def explode_negatives(negative_lists_df: DataFrame) -> DataFrame:
    """Explode each user's `negatives` array into `user_id, pos, item_id` rows."""
    return negative_lists_df.select(
        "user_id", posexplode("negatives").alias("pos", "item_id")
    )


def collect_negative_lists(negatives_df: DataFrame) -> DataFrame:
    """Collect each user's items into an ordered `negatives` array, matching one line of the negatives file."""
    return negatives_df.groupBy("user_id").agg(
        collect_ordered_list("item_id", by="pos").alias("negatives")
    )


def write_text_files(dfs_by_file: dict[str, DataFrame], folder: str) -> None:
    """Write each single-column DataFrame as text under its file name, overwriting any previous Spark output."""

    def write_file(name: str, lines_df: DataFrame) -> None:
        safe_overwrite_writer(lines_df, join_path(folder, name)).text(
            join_path(folder, name)
        )

    spark = next(iter(dfs_by_file.values())).sparkSession
    run_concurrently(
        spark, *(partial(write_file, *entry) for entry in dfs_by_file.items())
    )


def write_rating_files(
    train_df: DataFrame, test_df: DataFrame, negative_lists_df: DataFrame, folder: str
) -> None:
    """Write the three rating files without headers or padding.

    Both test files are sorted by user, for tools that pair their lines by position.
    """

    def format_lines(df: DataFrame, *cols) -> DataFrame:
        return df.select(concat_ws("\t", "user_id", *cols))

    dfs_by_file = {
        TRAIN_FILE: format_lines(train_df, "item_id", "rating"),
        TEST_FILE: format_lines(test_df.orderBy("user_id"), "item_id"),
        NEGATIVE_FILE: format_lines(
            negative_lists_df.orderBy("user_id"), col("negatives").cast("array<string>")
        ),
    }
    write_text_files(dfs_by_file, folder)


def restore_rating_files(
    lines_df: DataFrame, folder: str, in_order: bool = False
) -> None:
    """Restore the three files from archived `file_name, line_no, line` rows, sorted by `line_no` if `in_order`."""
    dfs_by_file = {
        name: lines_df.filter(col("file_name") == name) for name in RATING_FILES
    }
    output_dfs = {
        name: df.orderBy("line_no") if in_order else df
        for name, df in dfs_by_file.items()
    }
    write_text_files(
        {name: df.select("line") for name, df in output_dfs.items()}, folder
    )
