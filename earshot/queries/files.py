"""Queries over the tab-separated rating files, whose lines are stored in the warehouse table `file_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.operators.checks import column_types
from earshot.operators.interactions import weighted_pairs
from earshot.operators.numbering import first_within
from earshot.plans import evaluate, load
from earshot.queries import shared_sql as sql
from earshot.sources import rating_files
from earshot.sources.rating_files import (
    NEGATIVE_FILE,
    RATING_FILES,
    TRAIN_FILE,
    read_dataset,
)
from earshot.sources.storage import scratch_path
from earshot.sources.tables import read_table

# Lines shown from each file in a preview.
PREVIEW_LINE_COUNT = 5


def load_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Restore and load the three rating files, and return summary statistics for the dataset."""
    ratings_dir = scratch_path(spark, "files")
    rating_files.restore_rating_files(
        read_table(spark, folder, "file_lines"), ratings_dir
    )
    return load.load_dataset(spark, ratings_dir).shape


LOAD_RATING_FILES_SQL = f"""
WITH {sql.PARSED_LINES},
kinds AS (SELECT ids, good, if(good, file_name, '') AS file FROM parsed)
SELECT coalesce(max(ids[1]) FILTER (file = 'train.rating') + 1, 0) AS num_users,
    coalesce(max(ids[2]) FILTER (file = 'train.rating') + 1, 0) AS num_items,
    count(*) FILTER (file = 'train.rating') AS train_lines,
    count(DISTINCT ids[1:2]) FILTER (file = 'train.rating') AS interactions,
    count(*) FILTER (file = 'test.rating') AS test_lines,
    count(*) FILTER (file = 'test.negative') AS negative_lines,
    coalesce(sum(len(ids) - 1) FILTER (file = 'test.negative'), 0)::BIGINT AS negatives,
    test_lines = negative_lines AS aligned,
    count(*) FILTER (NOT good) AS bad_lines
FROM kinds"""


def verify_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that would break or distort an evaluation, with the failure reason for each."""
    return load.verify_rating_lines(read_table(spark, folder, "file_lines")).faults


VERIFY_RATING_FILES_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT l.file_name, l.line_no,
    CASE WHEN NOT l.good THEN 'malformed'
         WHEN l.file_name = 'train.rating' THEN NULL
         WHEN partner.line_no IS NULL THEN 'unpaired'
         WHEN l.file_name = 'test.rating' THEN NULL
         WHEN l.ids[1] <> partner.ids[1] THEN 'other_user'
         WHEN len(l.ids) <> 100 THEN 'not_99' END AS problem
FROM parsed l LEFT JOIN (SELECT * FROM parsed WHERE good AND file_name <> 'train.rating') partner
    ON partner.line_no = l.line_no AND l.file_name NOT IN (partner.file_name, 'train.rating')
WHERE problem IS NOT NULL"""


def preview_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five lines of each rating file, with a validity flag."""
    lines_df = read_table(spark, folder, "file_lines").filter(
        col("file_name").isin(*RATING_FILES)
    )
    preview_df = first_within(
        lines_df, "file_name", ["line_no"], PREVIEW_LINE_COUNT, "place"
    )
    return rating_files.parse_lines(preview_df).select(
        "file_name", "place", "line", "good"
    )


PREVIEW_RATING_FILES_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place, line, good
FROM parsed JOIN file_lines USING (file_name, line_no) QUALIFY place <= 5"""


def read_train_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the train file as a sparse user-item matrix, weighting each pair by its occurrence count."""
    lines_df = read_table(spark, folder, "file_lines")
    return weighted_pairs(
        load.parse_and_quarantine_lines(
            lines_df, TRAIN_FILE, scratch_path(spark, "report")
        )
    )


READ_TRAIN_MATRIX_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT ids[1] AS user_id, ids[2] AS item_id, count(*) AS weight
FROM parsed WHERE good AND file_name = 'train.rating' GROUP BY ALL"""


def read_negative_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the negatives file as one array of item IDs per line."""
    lines_df = read_table(spark, folder, "file_lines")
    negative_lists_df = load.parse_and_quarantine_lines(
        lines_df, NEGATIVE_FILE, scratch_path(spark, "report")
    )
    return negative_lists_df.select("line_no", "user_id", "negatives")


READ_NEGATIVE_LISTS_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT line_no, ids[1] AS user_id, ids[2:] AS negatives FROM parsed WHERE good AND file_name = 'test.negative'"""


def export_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset's tables as the three rating files and return the written lines."""
    dataset = read_dataset(spark, folder)
    ratings_dir = scratch_path(spark, "files")
    rating_files.write_rating_files(
        dataset.train,
        dataset.test,
        rating_files.collect_negative_lists(dataset.negatives),
        ratings_dir,
    )
    return rating_files.read_lines(spark, ratings_dir)


EXPORT_RATING_FILES_SQL = """
SELECT 'train.rating' AS file_name, concat_ws(chr(9), user_id, item_id, rating) AS line FROM train_ratings
UNION ALL SELECT 'test.rating', concat_ws(chr(9), user_id, item_id) FROM test_ratings
UNION ALL SELECT 'test.negative', user_id || chr(9) || string_agg(item_id, chr(9) ORDER BY pos)
FROM test_negatives GROUP BY user_id"""


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values, inferred type and schema conformance for each declared rating file column."""
    return column_types(read_table(spark, folder, "file_lines", exact_types=True))


CHECK_COLUMN_TYPES_SQL = """
WITH declared(file_name, column_name, place) AS (VALUES
    ('train.rating', 'user_id', 1), ('train.rating', 'song_id', 2), ('train.rating', 'rating', 3),
    ('train.rating', 'timestamp', 4), ('test.rating', 'user_id', 1), ('test.rating', 'song_id', 2),
    ('test.negative', 'user_id', 1), ('test.negative', 'negatives', 2)),
lines AS (SELECT file_name, string_split(trim(line, ' ' || chr(9) || chr(13)), chr(9)) AS parts FROM file_lines),
fields AS (
    SELECT file_name, column_name,
        unnest(if(column_name = 'negatives', parts[2:], [coalesce(parts[place], '')])) AS field
    FROM lines JOIN declared USING (file_name) WHERE parts <> [''])
SELECT file_name, column_name, count(*) FILTER (field = '') AS missing,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}')) AS integers,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}[.][0-9]+')) AS decimals,
    count(field) - missing - integers - decimals AS texts,
    CASE WHEN texts > 0 THEN 'string' WHEN decimals > 0 THEN 'double' WHEN integers > 0 THEN 'bigint'
         ELSE 'empty' END AS found_type,
    texts + decimals + if(column_name = 'timestamp', 0, missing) = 0 AS fits
FROM declared LEFT JOIN fields USING (file_name, column_name) GROUP BY file_name, column_name"""


def evaluate_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each test item with collaborative filtering, joining test and negative lines by position."""
    ratings_dir = scratch_path(spark, "files")
    rating_files.restore_rating_files(
        read_table(spark, folder, "file_lines"), ratings_dir, in_order=True
    )
    return evaluate.evaluate_files(
        spark, ratings_dir, scratch_path(spark, "report")
    ).ranks


EVALUATE_RATING_FILES_SQL = f"""
WITH {sql.PARSED_LINES},
placed AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position FROM parsed QUALIFY good),
paired AS (
    SELECT position, t.ids[1] AS user_id, t.ids[2] AS tested, t.ids[1] = n.ids[1] AS same_user,
        n.ids[2:] || [t.ids[2]] AS items
    FROM placed t JOIN placed n USING (position) WHERE t.file_name = 'test.rating' AND n.file_name = 'test.negative'),
entries AS (
    SELECT position, user_id, tested, same_user, item_id, min(pos) AS pos
    FROM (SELECT *, unnest(items) AS item_id, generate_subscripts(items, 1) AS pos FROM paired) GROUP BY ALL),
{sql.cosines("(SELECT ids[1] AS user_id, ids[2] AS item_id FROM placed WHERE file_name = 'train.rating')")},
{sql.itemcf_scores("entries")}, {sql.ranked("itemcf_scores", "pos", "position")}
SELECT position, user_id, item_id, same_user, rank FROM ranked WHERE item_id = tested"""
