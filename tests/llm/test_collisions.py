import numpy as np
import pyarrow as pa

from earshot.llm import queries
from earshot.llm.collisions import ProjectionLsh, group_similar_vectors
from earshot.llm.tiles import TileIndices
from tests.llm.corpora import read_stored_rows, make_df
from tests.llm.test_minhash import reference_connected_components
from tests.support import rows

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def brute_force(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def make_pairs_with_cosine(cosine, num_pairs, rng):
    """Return unit vectors where rows `i` and `i + num_pairs` have exactly the given cosine similarity."""
    base, orthogonal = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    return np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])


def test_groups_match_brute_force_with_many_duplicates(any_spark):
    rng = np.random.default_rng(15)
    centers = rng.standard_normal((12, 64))
    noisy_clusters = centers[rng.integers(12, size=300)] + 0.33 * rng.standard_normal(
        (300, 64)
    )
    dense_cluster = centers[0] + 0.02 * rng.standard_normal((150, 64))
    vectors = np.vstack(
        [
            noisy_clusters,
            dense_cluster,
            np.tile(centers[1], (100, 1)),
            3 * centers[1:2],
            make_pairs_with_cosine(0.8999, 20, rng),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result_df = group_similar_vectors(
        make_df(any_spark, zip(ids, vectors), VECTORS_SCHEMA),
        recall=1 - 1e-7,
        cell_size=48,
    )
    assert rows(result_df) == brute_force(ids, vectors)


def test_recall_at_similarity_threshold(spark):
    vectors = make_pairs_with_cosine(0.9001, 1_500, np.random.default_rng(16))
    result = group_similar_vectors(
        make_df(spark, enumerate(vectors), VECTORS_SCHEMA), cell_size=64
    ).collect()
    assert np.mean([row.n_links for row in result]) > 0.995
    assert all(row.component_id == row.vec_id % 1_500 for row in result if row.n_links)


def test_collision_counts_prune_nearly_all_unrelated_pairs():
    vectors = make_pairs_with_cosine(0.9, 400, np.random.default_rng(17))
    lsh = ProjectionLsh.calibrated(0.9, 0.999, cells=1, lines=48, seed=0)
    batches = lsh.candidates(
        vectors, TileIndices(np.arange(400), np.arange(400, 800), False)
    )
    candidate_mask = np.vstack([mask for _, _, mask in batches])
    assert (
        candidate_mask.trace() >= 398
        and candidate_mask.sum() - candidate_mask.trace() < 0.001 * candidate_mask.size
    )


def test_handles_edge_case_vectors(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 0.0],
    ]
    similar = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1.1e-300]),
        (22, [1e-300, 1.1e-300]),
    ]
    result_df = group_similar_vectors(
        make_df(
            spark, [(None, [1.0, 1.0]), *enumerate(isolated), *similar], VECTORS_SCHEMA
        )
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [None, *range(len(isolated))]
    ]
    assert rows(result_df) == expected_singletons + [
        (vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar
    ]


def test_handles_input_without_valid_vectors(spark):
    assert group_similar_vectors(make_df(spark, [], VECTORS_SCHEMA)).count() == 0
    assert rows(
        group_similar_vectors(make_df(spark, [(1, [0.0])], VECTORS_SCHEMA))
    ) == [(1, 0, 1, True)]


def test_query_matches_brute_force(spark, small_warehouse):
    embeddings = read_stored_rows(small_warehouse, "embeddings")
    expected = brute_force(
        [row["vec_id"] for row in embeddings],
        np.array([row["embedding"] for row in embeddings]),
    )
    assert rows(queries.near_duplicate_embeddings(spark, small_warehouse)) == expected
