"""Queries on the model dataset: interaction matrix, listening histories, sampling and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.defaults import PREVIEW_SONGS
from earshot.operators import checks, interactions, negatives, sampling
from earshot.operators.evaluation import Candidates
from earshot.operators.histories import build_histories
from earshot.operators.metadata import with_song_metadata
from earshot.plans.evaluate import report_alignment
from earshot.plans.recommend import report_unindexed
from earshot.queries import shared_sql as sql
from earshot.sources.rating_files import read_dataset
from earshot.sources.tables import read_table, read_tables


def _read_train_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_ratings")


def _add_song_metadata(df: DataFrame, folder: str) -> DataFrame:
    return with_song_metadata(
        df, *read_tables(df.sparkSession, folder, "song_index", "songs")
    )


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimensions, nonzero count and density of the user-item matrix."""
    return interactions.matrix_shape(_read_train_ratings(spark, folder))


MATRIX_SHAPE_SQL = """
SELECT coalesce(max(user_id) + 1, 0) AS num_users, coalesce(max(item_id) + 1, 0) AS num_items, count(*) AS ratings,
    count(DISTINCT (user_id, item_id)) AS pairs, pairs / nullif(num_users::DOUBLE * num_items, 0) AS density
FROM train_ratings"""


def item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog item's listener and interaction counts and the L2 norm of its interaction vector."""
    return interactions.item_catalog(
        interactions.weighted_pairs(_read_train_ratings(spark, folder))
    )


ITEM_CATALOG_SQL = """
SELECT item_id, count(*) AS listeners, sum(weight)::BIGINT AS interactions, sqrt(sum(weight * weight)) AS norm
FROM (SELECT user_id, item_id, count(*) AS weight FROM train_ratings GROUP BY ALL) GROUP BY ALL"""


def users_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with 10 to 50 distinct items, the sampling pool for previews and random user selection."""
    return interactions.filter_users_by_activity(_read_train_ratings(spark, folder))


USERS_IN_RANGE_SQL = """
SELECT user_id, count(DISTINCT item_id) AS items FROM train_ratings GROUP BY ALL HAVING items BETWEEN 10 AND 50"""


def listening_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's listening history with song ids, titles and artists."""
    train = _read_train_ratings(spark, folder)
    report_unindexed(train, read_table(spark, folder, "song_index"))
    return _add_song_metadata(interactions.get_history_items(train), folder)


LISTENING_HISTORIES_SQL = f"""
WITH {sql.FIRST_SONG_ROWS}
SELECT user_id, item_id, weight, row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS place,
    song_id, title, artist_name AS artist
FROM (SELECT user_id, item_id, count(*) AS weight FROM train_ratings GROUP BY ALL)
LEFT JOIN song_index USING (item_id) LEFT JOIN first_rows USING (song_id)"""


def history_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three songs in each user's history, by item id, as a preview."""
    return _add_song_metadata(
        interactions.get_first_history_items(
            _read_train_ratings(spark, folder), PREVIEW_SONGS
        ),
        folder,
    )


HISTORY_PREVIEWS_SQL = (
    f"SELECT * EXCLUDE (weight) FROM ({LISTENING_HISTORIES_SQL}) WHERE place <= 3"
)


def sample_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 10 distinct, moderately active users for spot-checking recommendations."""
    return sampling.sample_users(_read_train_ratings(spark, folder))


def preview_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 10 moderately active users to choose from, each with a three-song history preview."""
    return _add_song_metadata(
        sampling.preview_users(_read_train_ratings(spark, folder)), folder
    )


def history_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 15 songs from each user's history and include the full history size."""
    sample = sampling.sample_histories(_read_train_ratings(spark, folder))
    return _add_song_metadata(
        sample.select("user_id", "place", "history_size", "item_id"), folder
    )


def draw_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one item from each user's history as the ground truth for evaluation."""
    return sampling.sample_test_items(_read_train_ratings(spark, folder)).drop("items")


def draw_test_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 99 distinct unseen items per user as negatives to rank the test item against."""
    return negatives.draw_negative_lists(
        build_histories(_read_train_ratings(spark, folder))
    )


def training_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first epoch's labelled instances: each positive pair plus four sampled negatives."""
    return negatives.training_instances(
        build_histories(_read_train_ratings(spark, folder))
    )


def eval_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test user's candidate list: the negatives followed by the test item."""
    data = read_dataset(spark, folder)
    return Candidates.of(data.test, data.negatives).places()


EVAL_CANDIDATES_SQL = f"""
WITH {sql.CANDIDATES}
SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY pos) - 1 AS place, is_positive
FROM candidates"""


def check_test_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who have a test item or a list of negatives, but not both."""
    data = read_dataset(spark, folder)
    report_alignment(data.test, data.negatives)
    return checks.find_unmatched_users(data.test, data.negatives)


CHECK_TEST_ALIGNMENT_SQL = """
SELECT user_id, 'no_negatives' AS problem, item_id AS test_item, 0 AS negatives
FROM test_ratings ANTI JOIN test_negatives USING (user_id)
UNION ALL
SELECT user_id, 'no_test_item', NULL, count(*)
FROM test_negatives ANTI JOIN test_ratings USING (user_id) GROUP BY user_id"""


def check_negative_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Find negative lists that contain the test item or are not exactly 99 distinct, unseen catalog items."""
    return checks.find_invalid_negative_lists(read_dataset(spark, folder))


CHECK_NEGATIVE_LISTS_SQL = """
SELECT n.user_id, count(*) AS negatives, count(*) - count(DISTINCT n.item_id) AS repeats,
    count(DISTINCT h.item_id) AS heard,
    count(DISTINCT n.item_id) FILTER (n.item_id NOT IN (SELECT item_id FROM train_ratings)) AS not_in_catalog,
    count(t.item_id) > 0 AS has_test_item
FROM test_negatives n
LEFT JOIN (SELECT DISTINCT user_id, item_id FROM train_ratings) h ON h.user_id = n.user_id AND h.item_id = n.item_id
LEFT JOIN test_ratings t ON t.user_id = n.user_id AND t.item_id = n.item_id
GROUP BY n.user_id HAVING negatives <> 99 OR repeats + heard + not_in_catalog > 0 OR has_test_item"""


def check_test_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """For each test pair, count the leaked training rows, the user's other items and the item's other listeners."""
    return checks.check_leakage(
        *read_tables(spark, folder, "train_ratings", "test_ratings")
    )


CHECK_TEST_LEAKAGE_SQL = """
SELECT user_id, item_id,
    (SELECT count(*) FROM train_ratings r WHERE r.user_id = t.user_id AND r.item_id = t.item_id) AS leaked_rows,
    (SELECT count(DISTINCT item_id) FROM train_ratings r WHERE r.user_id = t.user_id AND r.item_id <> t.item_id)
        AS other_items,
    (SELECT count(DISTINCT user_id) FROM train_ratings r WHERE r.item_id = t.item_id AND r.user_id <> t.user_id)
        AS other_listeners
FROM test_ratings t"""


def check_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved embeddings and song index with the dataset and return missing or unused ids."""
    tables = read_tables(spark, folder, "user_vectors", "song_vectors", "song_index")
    return checks.find_model_id_mismatches(read_dataset(spark, folder), *tables)


CHECK_MODEL_FIT_SQL = """
WITH needed AS (
    SELECT user_id, item_id FROM train_ratings UNION ALL SELECT user_id, item_id FROM test_ratings
    UNION ALL SELECT user_id, item_id FROM test_negatives)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS id, 'missing' AS problem, count(*) AS uses
    FROM needed ANTI JOIN {table} USING ({key}) GROUP BY {key}
    UNION ALL SELECT '{table}', {key}, 'unused', 0 FROM {table} ANTI JOIN needed USING ({key})"""
    for table, key in (
        ("user_vectors", "user_id"),
        ("song_vectors", "item_id"),
        ("song_index", "item_id"),
    )
)
