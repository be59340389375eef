"""Comparison helpers and brute-force reference implementations of the models for small inputs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest


def rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, in a deterministic order robust to floating-point noise."""
    table = table if isinstance(table, pa.Table) else table.toArrow()

    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            *non_float_keys,
            *((True, round(value, 6)) for value in row if isinstance(value, float)),
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = rows(actual)
    expected = expected if isinstance(expected, list) else rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
                for v in expected_row
            )


def make_ratings_df(spark, histories: dict[int, list[int]]):
    """Build a `user_id, item_id` DataFrame from each user's list of items."""
    users = [user for user, items in histories.items() for _ in items]
    items = [item for history in histories.values() for item in history]
    return spark.createDataFrame(pa.table({"user_id": users, "item_id": items}))


def is_uniform(counts) -> bool:
    """Return whether counts look uniform: chi-square is less than five standard deviations above its mean."""
    counts = np.array(list(counts))
    dof = len(counts) - 1
    return ((counts - counts.mean()) ** 2 / counts.mean()).sum() < dof + 5 * np.sqrt(
        2 * dof
    )


def dense_cosines(users, items) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the user-item count matrix and the item-item cosine similarity matrix with a zero diagonal."""
    counts = pd.crosstab(np.asarray(users), np.asarray(items))
    normalized = counts / np.sqrt((counts**2).sum())
    return counts, (normalized.T @ normalized) * (1 - np.eye(counts.shape[1]))


def forward(inputs: np.ndarray, layers) -> np.ndarray:
    """Run the network's forward pass to score rows of concatenated user and item embeddings."""
    for weights, biases in layers[:-1]:
        inputs = np.maximum(inputs @ weights + biases, 0)
    return 1 / (1 + np.exp(-(inputs @ layers[-1][0] + layers[-1][1])[:, 0]))
