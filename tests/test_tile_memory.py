"""Peak memory for scoring a collaborative filtering tile stays close to the size of its matrix block."""

import tracemalloc

import numpy as np
import pyarrow as pa

from earshot.kernels import columns
from earshot.operators import itemcf

USERS, HEARD, ITEMS = 30_000, 100, 102


def make_user_profiles() -> pa.Table:
    """Build histories of consecutive items, starting at item 0 for even user IDs and item 1 for odd ones."""
    user_ids = np.arange(USERS)
    positions = (user_ids[:, None] % 2 + np.arange(HEARD)).astype(np.int32)
    return pa.table({"user_id": user_ids, "positions": columns.vectors(positions)})


def make_sparse_similarity_blocks() -> pa.Table:
    """Build a similarity matrix where only the first and last items are similar."""
    entries = {
        "row": [0, ITEMS - 1],
        "columns": [[ITEMS - 1], [0]],
        "values": [[0.5], [0.5]],
    }
    return pa.table({"user_id": pa.nulls(2, pa.int64()), **entries})


def stacked(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default")


def make_dense_similarity_blocks(num_items: int) -> pa.Table:
    cols = np.tile(np.arange(num_items, dtype=np.int32), (num_items, 1))
    values = np.full((num_items, num_items), 0.25)
    entries = {
        "row": cols[0],
        "columns": columns.vectors(cols),
        "values": columns.vectors(values),
    }
    return pa.table({"user_id": pa.nulls(num_items, pa.int64()), **entries})


def collect_scores_and_peak_memory(batches) -> tuple[list[float], int]:
    """Consume a generator of score batches and return the scores and peak memory usage in bytes."""
    tracemalloc.start()
    scores = np.concatenate(list(batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return scores.tolist(), peak_bytes


def assert_correct_scores_within_memory_limit(batches) -> None:
    scores, peak_bytes = collect_scores_and_peak_memory(batches)
    assert scores == [0.5, 0.0] * (USERS // 2)
    assert peak_bytes < 50_000_000


def test_tile_scoring_unpacks_histories_in_small_batches():
    users = stacked(
        pa.table({"user_id": np.arange(USERS), "asks": np.ones(USERS, bool)}),
        make_user_profiles(),
    )
    batches = itemcf._score_tile(ITEMS, 1, 0, users, make_sparse_similarity_blocks())
    assert_correct_scores_within_memory_limit(
        batch.scores[:, -1].copy() for batch in batches
    )


def test_pair_scoring_unpacks_histories_in_small_batches():
    pairs = pa.table({"user_id": np.arange(USERS), "column": np.full(USERS, ITEMS - 1)})
    batches = itemcf._score_tile_pairs(
        ITEMS,
        1,
        0,
        pairs,
        stacked(make_user_profiles(), make_sparse_similarity_blocks()),
    )
    assert_correct_scores_within_memory_limit(batch["score"] for batch in batches)


def test_tile_scoring_builds_panel_without_extra_copies():
    users = pa.table(
        {"user_id": [1, 1], "asks": [True, None], "positions": [None, np.arange(1_999)]}
    )
    scores, peak_bytes = collect_scores_and_peak_memory(
        batch.scores[:, -1]
        for batch in itemcf._score_tile(
            2_000, 1, 0, users, make_dense_similarity_blocks(2_000)
        )
    )
    assert scores == [1_999 * 0.25]
    assert peak_bytes < 30 * 2_000**2


def test_pair_scoring_avoids_sorted_copy_of_full_panel():
    pairs = pa.table({"user_id": np.ones(2_000, np.int64), "column": np.arange(2_000)})
    model = stacked(
        pa.table({"user_id": [1], "positions": [[3, 5]]}),
        make_dense_similarity_blocks(2_000),
    )
    scores, peak_bytes = collect_scores_and_peak_memory(
        batch["score"] for batch in itemcf._score_tile_pairs(2_000, 1, 0, pairs, model)
    )
    assert scores == [0.5] * 2_000
    assert peak_bytes < 30 * 2_000**2


def test_seen_items_are_excluded_in_every_user_batch():
    users = stacked(
        pa.table({"user_id": np.arange(USERS), "asks": np.ones(USERS, bool)}),
        make_user_profiles(),
    )
    first_item_scores = np.concatenate(
        [
            batch.scores[:, 0]
            for batch in itemcf._score_tile(
                ITEMS, 1, 0, users, make_sparse_similarity_blocks()
            )
        ]
    )
    assert first_item_scores.tolist() == [itemcf.LEFT_OUT, 0.0] * (USERS // 2)
