"""End-to-end tests of the batch jobs, run through their entry points and the CLI."""

import logging
from pathlib import Path

import pandas as pd
import pytest
from earshot.defaults import SEED
from earshot.plans import load, recommend
from earshot.queries import exports, shared_sql
from earshot.sources.rating_files import read_lines
from earshot.sources.tables import read_tables
from tests import warehouses
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def merged(odd_warehouse):
    return warehouses.query(odd_warehouse, exports.MERGED_PLAYS_SQL).to_pandas()


def profile(plays: pd.DataFrame) -> tuple:
    user_counts = plays.groupby("user_id").song_id.count()
    return (
        len(user_counts),
        plays.song_id.nunique(),
        user_counts.sum(),
        user_counts.mean(),
        user_counts.max(),
    )


def test_sampling_small_table_returns_all_rows(
    spark, odd_warehouse, empty_warehouse, merged
):
    full_stats = profile(merged)
    assert_same_rows(
        exports.analyze_datasets(spark, odd_warehouse),
        [(*full_stats, len(merged), *full_stats)],
    )
    assert rows(exports.analyze_datasets(spark, empty_warehouse)) == [
        (0, 0, 0, None, None, 0, 0, 0, 0, None, None)
    ]
    top_songs = exports.top_songs_from_sample(spark, odd_warehouse)
    assert_same_rows(
        top_songs.drop("sample_rows"),
        warehouses.query(odd_warehouse, exports.TOP_SONGS_SQL),
    )


def test_prepared_files_include_every_user(any_spark, odd_warehouse, merged):
    users, songs = (
        sorted(merged[column].dropna().unique()) for column in ("user_id", "song_id")
    )
    valid_plays = merged.dropna(subset=["user_id", "song_id"])
    items_by_user = (
        valid_plays.song_id.map(songs.index).groupby(valid_plays.user_id).agg(list)
    )
    catalog = set(items_by_user.sum())
    prepared = exports.prepare_model_files(any_spark, odd_warehouse).collect()
    assert sorted(row.original_id for row in prepared) == list(items_by_user.index)
    for row in prepared:
        history = items_by_user[row.original_id]
        assert (users[row.user_id], row.train_rows, row["items"]) == (
            row.original_id,
            len(history),
            sorted(set(history)),
        )
        assert row.test_item in history
        assert (row.negative_count, set(row.negatives)) == (
            len(catalog - set(history)),
            catalog - set(history),
        )


def test_loader_quarantines_malformed_lines_and_flags_line_count_mismatch(
    spark, tmp_path, caplog
):
    # The second line of every file except test.rating is intentionally malformed.
    files = {
        "train.rating": "0\t5\t1\n-1\t2\t1\n",
        "test.rating": "0\t5\n1\t5\n",
        "test.negative": "0\t1\t2\n1\t12.0\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    loaded = load.load_dataset(spark, str(tmp_path))
    assert rows(loaded.shape) == [(1, 6, 1, 1, 2, 1, 2, False, 2)]
    assert rows(loaded.quarantine) == [
        ("test.negative", "1\t12.0"),
        ("train.rating", "-1\t2\t1"),
    ]
    assert "2 test lines but 1 lines of negatives" in caplog.text


def test_session_history_and_recommendations_belong_to_same_user(
    any_spark, odd_warehouse, tmp_path
):
    requests_df, train_df, *song_tables = read_tables(
        any_spark, odd_warehouse, "rec_requests", "train_ratings", "song_index", "songs"
    )
    sessions = recommend.run_sessions(
        requests_df, train_df, *song_tables, odd_warehouse, str(tmp_path)
    )
    items_by_user = train_df.toPandas().groupby("user_id").item_id.agg(set)
    users_sql = f"{shared_sql.TRAIN_USERS} UNION SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL"
    ranked = warehouses.query(
        odd_warehouse,
        f"WITH {shared_sql.both_model_rankings(users_sql)} FROM ranked ORDER BY rank",
    )
    top_items = ranked.to_pandas().groupby(["user_id", "model"]).item_id.agg(list)
    requests_by_id = {row.request_id: row for row in requests_df.collect()}
    summary = sessions.summary().collect()
    assert sorted(
        row.request_id for row in [*summary, *sessions.unanswered.collect()]
    ) == sorted(requests_by_id)
    assert any(row.picked for row in summary)
    for row in summary:
        request = requests_by_id[row.request_id]
        history = items_by_user.get(row.user_id, set())
        assert (
            10 <= len(history) <= 50 and request.user_id is None
            if row.picked
            else request.user_id == row.user_id
        )
        assert row.history == sorted(history & set(row.history))
        assert len(row.history) == min(
            len(history), 15 if request.history_limit is None else request.history_limit
        )
        for model, items in (("MLP", row.mlp_items), ("ItemCF", row.itemcf_items)):
            is_requested = (request.model or "").strip().lower() in (
                "",
                "both",
                model.lower(),
            )
            assert items == (
                top_items.get((row.user_id, model), [])[: request.top_k or 10]
                if is_requested
                else None
            )


def test_bare_output_name_resolves_under_recommendations_folder():
    assert (
        recommend.resolve_output_folder("mine", "s3a://bucket/base")
        == "s3a://bucket/base/recommendations/mine"
    )
    assert recommend.resolve_output_folder("out/mine", "base") == "out/mine"
