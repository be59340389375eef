"""Samples are valid, uniform, deterministic, and independent of input order and partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import rand

from earshot.operators import requests, sampling
from earshot.operators.histories import build_histories
from earshot.operators.interactions import filter_users_by_activity
from earshot.queries import both_models, dataset, exports
from earshot.sources.rating_files import collect_negative_lists
from earshot.sources.tables import read_table
from tests import warehouses
from tests.support import is_uniform, make_ratings_df, rows

CATALOG = list(range(0, 315, 3))

# Users with 0, 1, 98, 99, 100 and 104 unseen items out of 105, plus one whose history has long gaps.
USER_HISTORIES = {
    n_unseen: CATALOG[n_unseen:] for n_unseen in (0, 1, 98, 99, 100, 104)
} | {7: CATALOG[20:50] + CATALOG[70:100:2]}


def shuffle_rows(df):
    return df.orderBy(rand(1)).repartition(5)


@pytest.fixture(scope="module")
def histories(any_spark):
    return build_histories(
        make_ratings_df(any_spark, USER_HISTORIES | {104: CATALOG[104:] * 3})
    )


def test_long_histories_are_split_into_bounded_segments(tight_spark):
    histories = build_histories(make_ratings_df(tight_spark, USER_HISTORIES))
    segments = histories.segments.orderBy("user_id", "part").collect()
    assert histories.split
    assert max(len(segment.positions) for segment in segments) < 24
    for user, items in USER_HISTORIES.items():
        assert [
            CATALOG[position]
            for s in segments
            if s.user_id == user
            for position in s.positions
        ] == items


def test_sample_has_exact_size_and_is_uniform(spark):
    df = spark.range(20_000).selectExpr("nullif(id % 10, 0) AS kind", "id")
    sample = rows(sampling.sample_rows(df, 1_000))
    assert len(set(sample)) == 1_000
    assert is_uniform(Counter(kind for kind, _ in sample).values())
    assert sample == rows(sampling.sample_rows(shuffle_rows(df), 1_000))
    assert sample != rows(sampling.sample_rows(df, 1_000, seed=1))
    assert sampling.sample_rows(df.limit(7)).count() == 7


def test_sampled_test_items_are_weighted_by_pair_frequency(spark):
    ratings = make_ratings_df(spark, {user: [1, 5, 5, 9] for user in range(4_000)})
    sample = rows(sampling.sample_test_items(ratings))
    counts = Counter(item for *_, item in sample)
    assert {row[1:3] for row in sample} == {(4, 3)}
    assert [counts[item] for item in (1, 5, 9)] == pytest.approx(
        [1_000, 2_000, 1_000], abs=130
    )
    assert sample == rows(sampling.sample_test_items(shuffle_rows(ratings)))


def test_history_samples_ignore_duplicates(spark):
    ratings = make_ratings_df(
        spark, {user: [*range(20), 0, 0, 0] for user in range(500)} | {500: [8, 3]}
    )
    sample = rows(
        sampling.sample_histories(ratings, 5).select(
            "user_id", "place", "history_size", "item_id"
        )
    )
    assert sample[-2:] == [(500, 1, 2, 3), (500, 2, 2, 8)]
    assert [row[:3] for row in sample[:-2]] == [
        (user, position, 20) for user in range(500) for position in range(1, 6)
    ]
    assert is_uniform(Counter(item for *_, item in sample).values())


def test_preview_includes_only_moderately_active_users(spark):
    ratings = make_ratings_df(
        spark, {size: [*range(size, 0, -1), 1] for size in (9, 10, 50, 51)}
    )
    preview = rows(sampling.preview_users(ratings))
    assert {(choice, position) for choice, position, _, _ in preview} == {
        (c, p) for c in (1, 2) for p in (1, 2, 3)
    }
    assert {(user, position, item) for _, position, user, item in preview} == {
        (u, p, p) for u in (10, 50) for p in (1, 2, 3)
    }


def test_activity_range_from_zero_includes_unused_user_ids(spark):
    assert rows(
        filter_users_by_activity(make_ratings_df(spark, {0: [1, 2], 2: [1, 1]}), (0, 1))
    ) == [(1, 0), (2, 1)]


def test_previews_and_samples_are_subsets_of_listening_history(spark, odd_warehouse):
    columns = ["user_id", "item_id", "song_id", "title", "artist"]
    history_rows = set(
        rows(
            warehouses.query(odd_warehouse, dataset.LISTENING_HISTORIES_SQL).select(
                columns
            )
        )
    )
    for query in (dataset.preview_users, dataset.history_sample):
        actual = rows(query(spark, odd_warehouse).select(*columns))
        assert actual
        assert set(actual) <= history_rows


def test_leave_one_out_holds_out_one_song_per_user(any_spark, odd_warehouse):
    sql = "SELECT user_id, list(DISTINCT song_id) FROM plays WHERE user_id || song_id IS NOT NULL GROUP BY ALL"
    songs_by_user = dict(rows(warehouses.query(odd_warehouse, sql)))
    split = rows(exports.leave_one_out_split(any_spark, odd_warehouse))
    assert [row[:3] for row in split] == [
        (user, len(songs), max(len(songs) - 1, 1))
        for user, songs in songs_by_user.items()
    ]
    for user, n_songs, _, test_song in split:
        assert test_song in songs_by_user[user] if n_songs > 1 else test_song is None


def test_resolve_requests_applies_defaults_and_sets_status(spark):
    requests_df = spark.sql(
        """SELECT * FROM VALUES (1, 77L, ' MLP ', 3, 0), (2, NULL, '', NULL, NULL), (3, NULL, 'best', 0, 1),
        (4, NULL, NULL, 0, 1), (5, 1L, 'itemcf', 1, -1) AS t(request_id, user_id, model, top_k, history_limit)"""
    )
    assert rows(
        requests.resolve(
            requests_df, make_ratings_df(spark, {4: list(range(10)), 5: [1]})
        )
    ) == [
        (1, 77, "mlp", 3, 0, "named", None),
        (2, None, "both", 10, 15, "picked", 4),
        (3, None, None, 0, 1, "bad_model", None),
        (4, None, "both", 0, 1, "bad_number", None),
        (5, 1, "itemcf", 1, -1, "bad_number", None),
    ]
    assert rows(requests.resolve(requests_df, make_ratings_df(spark, {5: [1]})))[1][
        -2:
    ] == ("no_user", None)


def test_requests_without_user_id_sample_users_uniformly(spark):
    requests_df = spark.range(2_000).selectExpr(
        "id AS request_id",
        "bigint(NULL) AS user_id",
        "'mlp' AS model",
        "1 AS top_k",
        "1 AS history_limit",
    )
    resolved_df = requests.resolve(
        requests_df,
        make_ratings_df(spark, {7 * user: list(range(12)) for user in range(20)}),
    )
    user_counts = Counter(row[-1] for row in rows(resolved_df))
    assert set(user_counts) == set(range(0, 140, 7))
    assert is_uniform(user_counts.values())


def test_request_histories_respect_per_request_limit(any_spark, odd_warehouse):
    interactions = set(
        rows(
            read_table(any_spark, odd_warehouse, "train_ratings").select(
                "user_id", "item_id"
            )
        )
    )
    history_sizes = Counter(user for user, _ in interactions)
    expected = {
        row.request_id: min(
            row.history_limit,
            history_sizes[row.picked_user if row.user_id is None else row.user_id],
        )
        for row in both_models.resolve_requests(any_spark, odd_warehouse).collect()
        if row.status in ("named", "picked")
    }
    actual = (
        both_models.request_histories(any_spark, odd_warehouse).distinct().collect()
    )
    assert Counter(row.request_id for row in actual) == Counter(expected)
    assert all(
        (row.user_id, row.item_id) in interactions
        and row.history_size == history_sizes[row.user_id]
        for row in actual
    )
