"""Load and validate rating files."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, when

from earshot.defaults import TEST_NEGATIVES
from earshot.operators.checks import find_invalid_lines
from earshot.operators.interactions import PAIR_KEYS
from earshot.operators.skew import lookup
from earshot.plans.prepare import count_lines
from earshot.session import run_concurrently
from earshot.sources import rating_files
from earshot.sources.rating_files import (
    NEGATIVE_FILE,
    RATING_FILES,
    TEST_FILE,
    TRAIN_FILE,
    Dataset,
)
from earshot.sources.storage import (
    join_path,
    materialize,
    materialize_counted,
    scratch_path,
    write_table_with_metrics,
)

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The result of loading a data folder.

    Attributes:
        quarantine: the lines that could not be parsed.
        shape: a single row of summary statistics for all parsed lines.
        repeated: users with multiple test lines or negative lists. `data` allows one of each per user, so it
            excludes those lines; `plans.evaluate.evaluate_files` evaluates them line by line.
    """

    data: Dataset
    quarantine: DataFrame
    shape: DataFrame
    repeated: DataFrame


class VerificationResult(NamedTuple):
    """The invalid lines in the rating files and the line count of each file."""

    faults: DataFrame
    line_counts: dict[str, int]


def quarantine_bad_lines(parsed: DataFrame, folder: str) -> DataFrame:
    """Write malformed lines to `quarantine.parquet` and return the written table."""
    path = join_path(folder, "quarantine.parquet")
    quarantine, metrics = write_table_with_metrics(
        rating_files.bad_lines(parsed), path, lines=count("*")
    )
    if metrics["lines"]:
        log.warning("quarantined %d bad lines in %s", metrics["lines"], path)
    return quarantine


def load_dataset(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> LoadResult:
    """Load a folder's three rating files into typed tables, parsing them only once.

    Malformed lines are quarantined in `report_folder`, which defaults to a scratch directory.
    Raises FileNotFoundError if a file is missing.
    """
    parsed = rating_files.parse_lines(rating_files.read_lines(spark, folder))
    parsed = materialize(
        parsed.withColumn("line", when(~col("good"), col("line"))), "lines"
    )
    is_eval_line = col("good") & (col("file_name") != TRAIN_FILE)
    duplicates = (
        parsed.filter(is_eval_line)
        .groupBy("file_name", "user_id")
        .count()
        .filter("count > 1")
    )
    quarantine, summary, (duplicate_users, num_duplicate_users) = run_concurrently(
        spark,
        partial(
            quarantine_bad_lines, parsed, report_folder or scratch_path(spark, "report")
        ),
        partial(materialize, _summarize_parsed_lines(parsed), "shape"),
        partial(
            materialize_counted, duplicates.select("user_id").distinct(), "repeated"
        ),
    )
    stats = summary.first()
    log.info("loaded %s: %s", folder, stats.asDict())
    if not stats.aligned:
        log.warning(
            "%d test lines but %d lines of negatives",
            stats.test_lines,
            stats.negative_lines,
        )
    data = rating_files.to_dataset(parsed)
    if num_duplicate_users:
        log.warning(
            "%d users have several test lines or lists and are not tested",
            num_duplicate_users,
        )
        unique_eval_lines = lookup(
            parsed.filter(is_eval_line),
            duplicate_users,
            "user_id",
            "left_anti",
            rescan=True,
        )
        data = rating_files.to_dataset(unique_eval_lines)._replace(train=data.train)
    return LoadResult(data, quarantine, summary, duplicate_users)


def _summarize_parsed_lines(parsed: DataFrame) -> DataFrame:
    pair_counts = parsed.groupBy("file_name", "good", *PAIR_KEYS).agg(
        count("*").alias("lines"), F.sum(array_size("negatives")).alias("negatives")
    )

    def valid_values(file_name: str, column: str) -> Column:
        return when(col("good") & (col("file_name") == file_name), col(column))

    stats = pair_counts.agg(
        (F.max(valid_values(TRAIN_FILE, "user_id")) + 1).alias("num_users"),
        (F.max(valid_values(TRAIN_FILE, "item_id")) + 1).alias("num_items"),
        F.sum(valid_values(TRAIN_FILE, "lines")).alias("train_lines"),
        count(valid_values(TRAIN_FILE, "lines")).alias("interactions"),
        F.sum(valid_values(TEST_FILE, "lines")).alias("test_lines"),
        F.sum(valid_values(NEGATIVE_FILE, "lines")).alias("negative_lines"),
        F.sum("negatives").alias("negatives"),
        F.sum(when(~col("good"), col("lines"))).alias("bad_lines"),
    ).fillna(0)
    is_aligned = (col("test_lines") == col("negative_lines")).alias("aligned")
    return stats.select(*stats.columns[:-1], is_aligned, "bad_lines")


def parse_and_quarantine_lines(
    lines: DataFrame, file_name: str, report_folder: str
) -> DataFrame:
    """Parse one file's archived lines, quarantine the malformed ones and return the valid ones."""
    parsed = rating_files.parse_lines(lines.filter(col("file_name") == file_name))
    quarantine_bad_lines(parsed, report_folder)
    return rating_files.filter_valid_lines(parsed, file_name)


def verify_rating_lines(
    lines: DataFrame, num_negatives: int = TEST_NEGATIVES
) -> VerificationResult:
    """Validate the rating files in `file_name, line_no, line` rows, either archived or read with line numbers."""
    lines = lines.filter(col("file_name").isin(*RATING_FILES))
    return VerificationResult(
        find_invalid_lines(rating_files.parse_lines(lines), num_negatives),
        count_lines(lines),
    )
