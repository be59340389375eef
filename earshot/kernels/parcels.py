"""Partition pairs of sparse vectors by the tiles of their outer product and compress them for a shuffle.

Each row of a factor table holds two vectors as `left_positions, left_values` and `positions, values`.
A parcel is the compressed payload that one tile needs from many such rows, at a few bytes per entry.
Indices are delta-encoded within each vector, which yields smaller numbers when positions are ascending.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.kernels import columns, sparse

_SIDES = (("left_positions", "left_values"), ("positions", "values"))


class _EncodedPartition(NamedTuple):
    """Entries of one row or column block, with one run per source row. `codes` index the `distinct` dictionary."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    indices: np.ndarray
    codes: np.ndarray
    distinct: np.ndarray

    def packed(self, runs: np.ndarray) -> list[bytes]:
        entry_idx = sparse.spans(self.starts[runs], self.sizes[runs])
        codes = self.codes[entry_idx]
        is_used = np.zeros(len(self.distinct), bool)
        is_used[codes] = True
        deltas = np.diff(self.indices[entry_idx], prepend=np.int32(0))
        deltas[columns.starts(self.sizes[runs])] = self.indices[self.starts[runs]]
        int_arrays = (
            self.sizes[runs],
            deltas,
            (np.cumsum(is_used, dtype=np.int32) - 1)[codes],
        )
        arrays = (
            *(array.astype("<i4", copy=False) for array in int_arrays),
            self.distinct[is_used].astype("<f8"),
        )
        return [plane for array in arrays for plane in _compress_byte_planes(array)]

    def above(self, runs: np.ndarray, lower_bounds: np.ndarray) -> _EncodedPartition:
        """Return the given runs, each filtered to the indices greater than its lower bound."""
        entry_idx = sparse.spans(self.starts[runs], self.sizes[runs])
        mask = self.indices[entry_idx] > np.repeat(lower_bounds, self.sizes[runs])
        sizes = np.add.reduceat(mask, columns.starts(self.sizes[runs]), dtype=np.int64)
        entry_idx = entry_idx[mask]
        entries = self.indices[entry_idx], self.codes[entry_idx]
        return _EncodedPartition(
            self.owners[runs], columns.starts(sizes), sizes, *entries, self.distinct
        )


def pack(
    factors: pa.Table, num_row_blocks: int, num_col_blocks: int, upper: bool = False
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield `(tile, payload)` for each non-empty tile. Positions are assigned to row and column blocks round-robin.

    If `upper` is set, skip columns that contribute no entry above the diagonal to a tile.
    """
    left_parts, right_parts = (
        list(_partition_entries(factors, *side, num_blocks))
        for side, num_blocks in zip(_SIDES, (num_row_blocks, num_col_blocks))
    )
    min_rows = [
        np.minimum.reduceat(left.indices, left.starts) * num_row_blocks + row_block
        for row_block, left in enumerate(left_parts)
    ]
    for tile, (left, right) in enumerate(product(left_parts, right_parts)):
        match_starts, match_counts = sparse.find_key_runs(right.owners, left.owners)
        left_runs = np.flatnonzero(match_counts)
        right_runs = match_starts[match_counts > 0]
        if upper and len(left_runs):
            row_block, col_block = divmod(tile, num_col_blocks)
            right = right.above(
                right_runs,
                (min_rows[row_block][left_runs] - col_block) // num_col_blocks,
            )
            left_runs = left_runs[right.sizes > 0]
            right_runs = np.flatnonzero(right.sizes)
        if len(left_runs):
            yield tile, left.packed(left_runs) + right.packed(right_runs)


def unpack(
    payload: list[bytes], tile: int, num_row_blocks: int, num_col_blocks: int
) -> pa.RecordBatch:
    """Decode a tile's payload into a record batch of factors."""
    planes, factors = iter(payload), {}
    for (positions_col, values_col), num_blocks, block_id in zip(
        _SIDES, (num_row_blocks, num_col_blocks), divmod(tile, num_col_blocks)
    ):
        starts, indices, values = _decode_vectors(planes)
        factors[positions_col] = columns.to_list_array(
            indices * num_blocks + block_id, starts
        )
        factors[values_col] = columns.to_list_array(values, starts)
    return pa.record_batch(factors)


def pack_vector(
    positions: np.ndarray, values: np.ndarray, num_col_blocks: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Partition a single vector and yield `(col_block, payload)` for each non-empty column block."""
    vector = pa.table(
        {
            "positions": columns.vectors(positions[None]),
            "values": columns.vectors(values[None]),
        }
    )
    for col_block, partition in enumerate(
        _partition_entries(vector, "positions", "values", num_col_blocks)
    ):
        if len(partition.owners):
            yield col_block, partition.packed(partition.owners)


def unpack_vector(payload: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `pack_vector` payload into block-local indices and their values."""
    return _decode_vectors(iter(payload))[1:]


def _decode_vectors(
    planes: Iterator[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the next side's vectors into start offsets, flattened indices and flattened values."""
    sizes, deltas, codes, dictionary = (
        _decompress_byte_planes(planes, np.dtype(dtype))
        for dtype in ("<i4", "<i4", "<i4", "<f8")
    )
    starts = columns.starts(sizes)
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts, dtype=np.int32)[:-1]
    return starts, np.cumsum(deltas, dtype=np.int32), dictionary[codes]


def _partition_entries(
    factors: pa.Table, positions_col: str, values_col: str, num_blocks: int
) -> Iterator[_EncodedPartition]:
    indices, block_ids = np.divmod(columns.flat(factors[positions_col]), num_blocks)
    source_rows = columns.owners(factors[positions_col])
    values = columns.flat(factors[values_col])
    order = sparse.stable_argsort(block_ids)
    for start, stop in pairwise(
        np.searchsorted(block_ids[order], np.arange(num_blocks + 1))
    ):
        entry_idx = order[start:stop]
        starts = sparse.run_starts(source_rows[entry_idx])
        dictionary, codes = np.unique(values[entry_idx], return_inverse=True)
        sizes = np.diff(starts, append=len(entry_idx))
        yield _EncodedPartition(
            source_rows[entry_idx[starts]],
            starts,
            sizes,
            indices[entry_idx],
            codes.astype(np.int32),
            dictionary,
        )


def _compress_byte_planes(array: np.ndarray) -> Iterator[bytes]:
    """Compress each byte plane (the nth byte of every value) separately, for a much better compression ratio."""
    for plane in array.view(np.uint8).reshape(len(array), array.itemsize).T:
        yield len(array).to_bytes(4) + pa.compress(
            plane.tobytes(), "zstd", asbytes=True
        )


def _decompress_byte_planes(planes: Iterator[bytes], dtype: np.dtype) -> np.ndarray:
    decompressed = (
        pa.decompress(blob[4:], int.from_bytes(blob[:4]), "zstd")
        for blob in islice(planes, dtype.itemsize)
    )
    return (
        np.stack([np.frombuffer(plane, np.uint8) for plane in decompressed], axis=1)
        .view(dtype)
        .ravel()
    )
