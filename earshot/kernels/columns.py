"""Conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def named(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    """Return a table's columns keyed by name."""
    return dict(zip(table.column_names, table.columns))


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single array."""
    return np.asarray(pc.list_flatten(column))


def lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return np.asarray(pc.list_value_length(column).fill_null(0), dtype=np.int64)


def starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated lists with the given sizes."""
    return np.cumsum(sizes) - sizes


def owners(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element of `flat(column)`."""
    return np.repeat(np.arange(len(column)), lengths(column))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to matrix rows. Empty lists become rows of zeros."""
    nonempty_rows = flat(column).reshape(-1, width)
    if len(nonempty_rows) == len(column):
        return nonempty_rows
    rows = np.zeros((len(column), width), nonempty_rows.dtype)
    rows[lengths(column) > 0] = nonempty_rows
    return rows


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and start offsets."""
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )


def vectors(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(rows.ravel(), np.arange(len(rows)) * rows.shape[1])
