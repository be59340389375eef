"""Sums, products and top-k selection on one block of a sparse matrix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from earshot.defaults import SCORE_DECIMALS

# Values per chunk: large enough to amortize NumPy's call overhead, small enough to fit in cache.
CHUNK_SIZE = 1 << 18

# Multiply-adds that BLAS does in the time NumPy scatters one value, and the maximum size of its dense operand.
_BLAS_SPEEDUP = 150
_MAX_DENSE_VALUES = 1 << 24


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, index) -> CooMatrix:
        return CooMatrix(self.rows[index], self.columns[index], self.values[index])


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores to whole numbers for comparison."""
    return np.rint(scores * 10.0**SCORE_DECIMALS)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            [
                np.ones(min(len(sorted_values), 1), bool),
                sorted_values[1:] != sorted_values[:-1],
            ]
        )
    )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def split_by_cost(costs: np.ndarray, budget: int = CHUNK_SIZE) -> list[slice]:
    """Return consecutive slices that each have a total cost of about `budget`."""
    boundaries = run_starts((np.cumsum(costs) - costs) // budget)
    return [slice(start, stop) for start, stop in pairwise([*boundaries, len(costs)])]


def find_key_runs(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each key's run in a sorted array. Missing keys have length 0."""
    starts = np.searchsorted(sorted_keys, keys)
    return starts, np.searchsorted(sorted_keys, keys, side="right") - starts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using a faster plain sort if key and index fit in an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each value array."""
    order = stable_argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], *(np.add.reduceat(array[order], starts) for array in values)


def multiply(
    left: CooMatrix, right: CooMatrix, num_rows: int, num_cols: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Multiply two row-sorted matrices, yielding the product as dense blocks of consecutive rows.

    Hot rows of `right`, which are both long and frequently used (popular songs), are densified for BLAS.
    The remaining rows are accumulated with scatter-add.
    """
    keys, inverse, key_counts = np.unique(
        left.columns, return_inverse=True, return_counts=True
    )
    starts, lengths = find_key_runs(right.rows, keys)
    hot_candidates = np.argsort(-key_counts * lengths)[: _MAX_DENSE_VALUES // num_cols]
    hot_idx = hot_candidates[
        (key_counts * lengths)[hot_candidates] * _BLAS_SPEEDUP > num_rows * num_cols
    ]
    dense_idx = np.full(len(keys), -1)
    dense_idx[hot_idx] = np.arange(len(hot_idx))
    dense_right = np.zeros((len(hot_idx), num_cols))
    for hot_chunk in (hot_idx[chunk] for chunk in split_by_cost(lengths[hot_idx])):
        entry_idx = spans(starts[hot_chunk], lengths[hot_chunk])
        dense_right[
            np.repeat(dense_idx[hot_chunk], lengths[hot_chunk]),
            right.columns[entry_idx],
        ] = right.values[entry_idx]

    rows_per_block = max(1, CHUNK_SIZE // max(num_cols, len(hot_idx)))
    for start_row in range(0, num_rows, rows_per_block):
        row_slice = slice(start_row, min(start_row + rows_per_block, num_rows))
        entry_slice = slice(
            *np.searchsorted(left.rows, [row_slice.start, row_slice.stop])
        )
        rows = left.rows[entry_slice] - start_row
        key_idx = inverse[entry_slice]
        left_values = left.values[entry_slice]
        is_hot = dense_idx[key_idx] >= 0
        dense_left = np.zeros((row_slice.stop - start_row, len(hot_idx)))
        np.add.at(
            dense_left, (rows[is_hot], dense_idx[key_idx[is_hot]]), left_values[is_hot]
        )
        product = dense_left @ dense_right
        counts = np.where(is_hot, 0, lengths[key_idx])
        for chunk in split_by_cost(counts):
            entry_idx = spans(starts[key_idx[chunk]], counts[chunk])
            scatter_idx = (
                np.repeat(rows[chunk] * num_cols, counts[chunk])
                + right.columns[entry_idx]
            )
            np.add.at(
                product.ravel(),
                scatter_idx,
                np.repeat(left_values[chunk], counts[chunk]) * right.values[entry_idx],
            )
        yield row_slice, product


def product_at(
    left: CooMatrix, right: CooMatrix, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute a matrix product at the given coordinates only. `left` must be sorted by row.

    `right` is densified a few columns at a time, so each term takes a single array lookup.
    """
    is_nonempty = np.zeros(
        1 + max(left.columns.max(initial=0), right.rows.max(initial=0)), bool
    )
    is_nonempty[right.rows] = True
    inner_idx = np.cumsum(is_nonempty) - 1
    left = left.take(is_nonempty[left.columns])
    inner_dim = max(1, int(is_nonempty.sum()))
    left = left._replace(columns=inner_idx[left.columns])
    cols_per_block = max(1, CHUNK_SIZE // inner_dim)
    sizes = np.bincount(left.rows, minlength=rows.max(initial=0) + 1)
    starts = np.cumsum(sizes) - sizes
    order = stable_argsort(columns)
    boundaries = np.arange(
        0, columns.max(initial=0) + cols_per_block + 1, cols_per_block
    )
    dense_right = np.zeros(cols_per_block * inner_dim)
    result = np.zeros(len(rows))
    for block, query_range in zip(
        _iter_column_blocks(right, boundaries),
        pairwise(np.searchsorted(columns[order], boundaries)),
    ):
        dense_idx = block.columns % cols_per_block * inner_dim + inner_idx[block.rows]
        query_idx = order[slice(*query_range)]
        dense_right[dense_idx] = block.values
        for chunk in split_by_cost(sizes[rows[query_idx]]):
            output_idx = query_idx[chunk]
            counts = sizes[rows[output_idx]]
            entry_idx = spans(starts[rows[output_idx]], counts)
            gather_idx = (
                np.repeat(columns[output_idx] % cols_per_block * inner_dim, counts)
                + left.columns[entry_idx]
            )
            terms = left.values[entry_idx] * dense_right[gather_idx]
            result[output_idx] = np.bincount(
                np.repeat(np.arange(len(output_idx)), counts), terms, len(output_idx)
            )
        dense_right[dense_idx] = 0
    return result


def _iter_column_blocks(
    matrix: CooMatrix, boundaries: np.ndarray
) -> Iterator[CooMatrix]:
    """Yield the entries between consecutive column boundaries, copying and sorting only a few blocks at a time."""
    blocks_per_batch = max(
        1, 2 * CHUNK_SIZE * len(boundaries) // max(len(matrix.rows), 1)
    )
    for start in range(0, len(boundaries) - 1, blocks_per_batch):
        batch_bounds = boundaries[start : start + blocks_per_batch + 1].tolist()
        entry_idx = np.flatnonzero(
            (matrix.columns >= batch_bounds[0]) & (matrix.columns < batch_bounds[-1])
        )
        sorted_entries = matrix.take(
            entry_idx[stable_argsort(matrix.columns[entry_idx])]
        )
        for entry_range in pairwise(
            np.searchsorted(sorted_entries.columns, batch_bounds)
        ):
            yield sorted_entries.take(slice(*entry_range))


def top_k_sparse(matrix: CooMatrix, k: int) -> tuple[CooMatrix, np.ndarray]:
    """Return each row's top `k` entries and their 1-based ranks, by rounded value then column, both descending.

    Entries must be sorted by row and non-negative.
    """
    keys = quantize_scores(matrix.values)
    starts = run_starts(matrix.rows)
    sizes = np.diff(starts, append=len(keys))
    # Prefilter with a cheap sort on one approximate key, leaving few candidates for the exact three-key sort.
    approx_keys = matrix.rows - keys / (2 * keys.max(initial=0) + 1)
    candidates = np.flatnonzero(
        approx_keys
        <= np.repeat(np.sort(approx_keys)[starts + np.minimum(sizes, k) - 1], sizes)
    )
    sorted_entries = matrix.take(
        candidates[
            np.lexsort(
                (
                    -matrix.columns[candidates],
                    -keys[candidates],
                    matrix.rows[candidates],
                )
            )
        ]
    )
    ranks = np.arange(1, len(candidates) + 1) - np.searchsorted(
        sorted_entries.rows, sorted_entries.rows
    )
    return sorted_entries.take(ranks <= k), ranks[ranks <= k]


def top_k_dense(
    scores: np.ndarray, k: int, zeros: bool = True
) -> tuple[CooMatrix, np.ndarray]:
    """Apply `top_k_sparse` to a dense block, excluding negative scores. Zero scores pad short rows if `zeros` is set."""
    num_rows, num_cols = scores.shape
    # The kth largest column-group maximum is a cheap lower bound on the kth best score.
    num_groups = min(num_cols, 16 * k)
    group_maxima = (
        scores[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    lower_bounds = (
        np.sort(group_maxima, axis=1)[:, [max(num_groups - k, 0)]]
        - 2 * 10.0**-SCORE_DECIMALS
    )
    is_candidate = scores > np.maximum(lower_bounds, 0)
    if zeros:
        needs_padding = lower_bounds[:, 0] <= 0
        reversed_zero_mask = scores[needs_padding, ::-1] == 0
        is_candidate[needs_padding, ::-1] |= reversed_zero_mask & (
            np.cumsum(reversed_zero_mask, axis=1, dtype=np.int32) <= k
        )
    rows, columns = np.divmod(np.flatnonzero(is_candidate), num_cols)
    return top_k_sparse(CooMatrix(rows, columns, scores[rows, columns]), k)
