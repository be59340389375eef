"""Check the NumPy kernels against dense arithmetic and finite differences."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.kernels import dense, sparse
from earshot.kernels.sparse import CooMatrix
from earshot.operators.network import random_layers

seeds = st.integers(0, 2**32)
sizes = st.integers(1, 400)
densities = st.sampled_from([0.0, 0.005, 0.1, 1.0])
hypothesis_settings = settings(
    deadline=None, max_examples=40, database=None, derandomize=True
)


def random_matrix(rng, n_rows, n_cols, density):
    matrix = rng.random((n_rows, n_cols)) * (rng.random((n_rows, n_cols)) < density)
    return matrix, CooMatrix(*np.nonzero(matrix), matrix[matrix > 0])


@hypothesis_settings
@given(seeds, sizes, sizes, sizes, densities, densities)
def test_sparse_products_match_dense_product(
    seed, n_rows, inner_dim, n_cols, left_density, right_density
):
    rng = np.random.default_rng(seed)
    left, left_coo = random_matrix(rng, n_rows, inner_dim, left_density)
    right, right_coo = random_matrix(rng, inner_dim, 8 * n_cols, right_density)
    row_blocks = [
        product
        for _, product in sparse.multiply(left_coo, right_coo, n_rows, 8 * n_cols)
    ]
    np.testing.assert_allclose(np.vstack(row_blocks), left @ right)
    indices = rng.integers(n_rows, size=50), rng.integers(8 * n_cols, size=50)
    np.testing.assert_allclose(
        sparse.product_at(left_coo, right_coo, *indices), (left @ right)[indices]
    )


@hypothesis_settings
@given(seeds, sizes, st.integers(1, 30), st.integers(1, 500), st.booleans())
def test_top_k_dense_orders_by_score_then_column(
    seed, n_cols, k, levels, include_zeros
):
    rng = np.random.default_rng(seed)
    levels = rng.integers(-1, levels, (6, n_cols)) * (
        rng.random((6, n_cols)) < rng.random((6, 1)) ** 3
    )
    scores = levels * (1 + 1e-14 * rng.random(levels.shape))
    top_k, ranks = sparse.top_k_dense(scores, k, include_zeros)
    for row, row_levels in enumerate(levels):
        candidates = [
            (level, column)
            for column, level in enumerate(row_levels)
            if level > 0 or (include_zeros and level == 0)
        ]
        expected = [column for _, column in sorted(candidates, reverse=True)[:k]]
        assert top_k.columns[top_k.rows == row].tolist() == expected
        assert ranks[top_k.rows == row].tolist() == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("largest", [5, 2**62])
def test_stable_argsort_matches_numpy(largest):
    keys = np.random.default_rng(0).integers(largest, size=1_000)
    assert (
        sparse.stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    )


def numeric_gradient(loss_fn, values):
    def central_difference(index):
        delta = np.zeros_like(values)
        delta[index] = 1e-6
        return (loss_fn(values + delta) - loss_fn(values - delta)) / 2e-6

    return np.array(
        [central_difference(index) for index in np.ndindex(values.shape)]
    ).reshape(values.shape)


def test_cross_entropy_is_not_clipped():
    assert dense.cross_entropy(
        np.array([-800.0, 800.0]), np.array([1, 1])
    ).tolist() == [800.0, 0.0]
