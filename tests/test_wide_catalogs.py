"""Results stay exact with little shuffle or storage on wide catalogs, where item pairs rarely repeat."""

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from earshot.kernels import parcels
from earshot.operators import cooccurrence, itemcf, neighbors, similarity
from earshot.operators import histories as packing
from earshot.operators.histories import build_histories
from earshot.operators.itemcf import ItemCF
from earshot.operators.neighbors import recommend_from_neighbors
from tests.support import assert_same_rows, dense_cosines, make_ratings_df, rows


@pytest.fixture(scope="module")
def heard():
    """Return synthetic histories with long string user IDs, one item shared by all, and two heavy users first."""
    rng = np.random.default_rng(3)
    item_lists = (
        [0, *rng.choice(400, 150 if user < 2 else 12).tolist()] for user in range(150)
    )
    return {
        hashlib.sha1(bytes([user])).hexdigest(): [f"s{item}" for item in items]
        for user, items in enumerate(item_lists)
    }


@pytest.fixture(scope="module")
def truth(heard):
    return dense_cosines(
        *zip(*((user, item) for user, items in heard.items() for item in items))
    )


@pytest.fixture(scope="module")
def wide(spark, heard):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.earshot.cells_per_task", "2500")
    session.conf.set("spark.earshot.paired_items", "4")
    return build_histories(make_ratings_df(session, heard))


def test_top_k_similar_items_does_not_shuffle_partial_products(
    wide, truth, monkeypatch
):
    monkeypatch.setattr(
        cooccurrence, "_slices", lambda *_: pytest.fail("products were shuffled")
    )
    cosines = truth[1]
    top_k = {
        item: sorted(zip(row.round(9), row.index), reverse=True)[:3]
        for item, row in cosines.iterrows()
    }
    expected = [
        (a, rank, b, cosines.at[a, b])
        for a in top_k
        for rank, (_, b) in enumerate(top_k[a], 1)
    ]
    assert_same_rows(similarity.top_k_similar_items(wide, 3), expected)


def test_string_user_ids_are_dictionary_encoded(wide, heard):
    pairs_df, _, user_mapping_df = packing._materialize_pairs(
        make_ratings_df(wide.spark, heard)
    )
    assert dict(pairs_df.dtypes)["user_id"] == "bigint"
    assert sorted(original_id for _, original_id in rows(user_mapping_df)) == sorted(
        heard
    )
    assert dict(rows(wide.sizes())) == {
        user: len(set(items)) for user, items in heard.items()
    }


def test_position_encoded_neighbor_recommendations_skip_id_lookup(wide, monkeypatch):
    expected = rows(
        recommend_from_neighbors(
            wide, similarity.top_k_similar_items(wide, 5), 5, fill=True
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            packing, "lookup", lambda *_, **__: pytest.fail("ids were looked up")
        )
        encoded = wide.by_position()
        recommendations_df = recommend_from_neighbors(
            encoded, similarity.top_k_similar_items(encoded, 5), 5, fill=True
        )
    assert_same_rows(
        wide.decode(recommendations_df, song_id="item_id").select(
            "user_id", "rank", "song_id", "score"
        ),
        expected,
    )


def test_pair_scoring_does_not_explode_terms_into_rows(wide, heard, truth, monkeypatch):
    monkeypatch.setattr(itemcf, "_MOST_COPIES", 4)
    monkeypatch.setattr(ItemCF, "_terms", lambda *_: pytest.fail("terms were listed"))
    counts, cosines = truth
    expected_scores = ((counts > 0) @ cosines).stack().astype(float)
    candidates = {
        user: [*counts.columns[n % 9 :: 9], "unknown"]
        for n, user in enumerate([*heard, "stranger"])
    }
    actual = rows(ItemCF.fit(wide).score(make_ratings_df(wide.spark, candidates)))
    assert [row[:2] for row in actual] == sorted(
        (user, item) for user, items in candidates.items() for item in items
    )
    assert [row[2] for row in actual] == pytest.approx(
        [expected_scores.get(row[:2], 0) for row in actual], abs=1e-12
    )


def test_recommend_by_bounds_is_exact_without_materializing_matrix(
    wide, truth, monkeypatch
):
    monkeypatch.setattr(
        ItemCF, "stored", lambda _: pytest.fail("the matrix was stored")
    )
    counts, cosines = truth
    scores = ((counts > 0) @ cosines).astype(float).where(counts == 0, -1).loc[:"8"]
    top_k = {
        user: sorted(zip(row.round(9), row.index), reverse=True)[:2]
        for user, row in scores.iterrows()
    }
    expected = [
        (u, rank, item, scores.at[u, item])
        for u in top_k
        for rank, (_, item) in enumerate(top_k[u], 1)
    ]
    assert_same_rows(
        ItemCF.fit(wide).recommend_by_bounds(
            wide.sizes().filter("user_id < '8'"), 2, 100
        ),
        expected,
    )


def test_shortlist_keeps_candidates_within_float32_rounding_error():
    sums = np.array([0.9, 0.9 * (1 - 2.0**-23), 0.5])
    score_matrix = neighbors.CooMatrix(np.zeros(3, np.int64), np.arange(3), sums)
    shortlist = neighbors._shortlist_candidates(
        1, neighbors._NeighborCandidates(np.array([7]), score_matrix, sums, np.zeros(1))
    )
    assert shortlist["position"].tolist() == [0, 1]


def test_sparse_accumulation_uses_bounded_memory_for_few_distinct_keys():
    batches = ((np.arange(100_000) % 1_000, np.ones(100_000)) for _ in range(100))
    tracemalloc.start()
    keys, sums = cooccurrence._accumulate_sparse(batches, 8_000_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert keys.tolist() == list(range(1_000))
    assert (sums == 10_000).all()
    assert peak_bytes < 50_000_000


@pytest.mark.parametrize("panels", [1, 3])
def test_upper_triangle_packing_keeps_all_entries_and_prunes_unused_columns(panels):
    rng = np.random.default_rng(5)
    item_lists = [
        sorted(rng.choice(300, size, replace=False).tolist()) for size in range(1, 25)
    ]
    vectors = {
        "positions": item_lists,
        "values": [[float(user)] * len(items) for user, items in enumerate(item_lists)],
    }
    factors = pa.table(
        vectors | {f"left_{name}": column for name, column in vectors.items()}
    )
    entries = []
    for tile, payload in parcels.pack(factors, 200, panels, upper=True):
        for row in parcels.unpack(payload, tile, 200, panels).to_pylist():
            assert min(row["positions"]) > min(row["left_positions"])
            entries += [
                (row["values"][0], a, b)
                for a in row["left_positions"]
                for b in row["positions"]
                if a < b
            ]
    assert sorted(entries) == [
        (user, a, b)
        for user, items in enumerate(item_lists)
        for a in items
        for b in items
        if a < b
    ]


def test_approx_similar_pairs_is_exact_when_no_user_is_sampled(wide, truth):
    expected = {
        (a, b): sim
        for (a, b), sim in truth[1].stack().items()
        if a < b and round(sim, 9) >= 0.2
    }
    assert {
        (a, b): sim for a, b, sim in rows(similarity.approx_similar_pairs(wide))
    } == pytest.approx(expected, abs=1e-9)
