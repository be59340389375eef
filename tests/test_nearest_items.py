"""Top-k item similarity is exact on a large catalog, with low shuffle volume into and out of its tiles."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import upper

from earshot.kernels import columns, parcels, sparse
from earshot.operators import cooccurrence, similarity
from earshot.operators.histories import build_histories
from tests.support import assert_same_rows, dense_cosines, make_ratings_df


def listeners(n_heavy_users: int) -> dict[str, list[str]]:
    """Generate synthetic user histories that all share one hot item. The last user plays another song 300 times."""
    rng = np.random.default_rng(11)
    histories = [
        [0, *rng.choice(400, 150 if user < n_heavy_users else 14).tolist()]
        for user in range(150)
    ]
    histories[-1] += [7] * 300
    return {
        f"u{user}": [f"s{item}" for item in history]
        for user, history in enumerate(histories)
    }


def make_histories(spark, items_by_user, **conf_overrides):
    session = spark.newSession()
    for name, value in conf_overrides.items():
        session.conf.set(f"spark.earshot.{name}", str(value))
    return build_histories(make_ratings_df(session, items_by_user))


def expected_top_three(items_by_user) -> list[tuple]:
    _, cosines = dense_cosines(
        *zip(
            *(
                (user, item)
                for user, history in items_by_user.items()
                for item in history
            )
        )
    )
    neighbors = {
        item: sorted(zip(row.round(9), row.index), reverse=True)[:3]
        for item, row in cosines.iterrows()
    }
    return [
        (a, rank, b, cosines.at[a, b])
        for a in neighbors
        for rank, (_, b) in enumerate(neighbors[a], 1)
    ]


def test_only_hot_items_emit_candidates_from_multiple_panels(spark, monkeypatch):
    items_by_user = listeners(0)
    multi_panel_counts = []
    first_within = similarity.first_within
    histories = make_histories(spark, items_by_user, cells_per_task=1_000)

    def first_within_spy(cells, *args):
        multi_panel_counts.append(
            cells.groupBy("row").count().filter("count > 3").count()
        )
        return first_within(cells, *args)

    monkeypatch.setattr(similarity, "first_within", first_within_spy)
    assert_same_rows(
        similarity.top_k_similar_items(histories, 3), expected_top_three(items_by_user)
    )
    assert multi_panel_counts == [2]


def test_items_are_enriched_once_and_top_k_is_exact_with_heavy_users_and_split_histories(
    spark,
):
    items_by_user, enriched_counts = listeners(2), []
    histories = make_histories(
        spark, items_by_user, cells_per_task=190, paired_items=4, segment_items=12
    )

    def add_titles(items):
        enriched_counts.append(items.count())
        return items.withColumn("title", upper("similar_id"))

    expected = [(*row, row[2].upper()) for row in expected_top_three(items_by_user)]
    assert histories.split and histories.collected
    assert_same_rows(similarity.top_k_similar_items(histories, 3, add_titles), expected)
    assert enriched_counts == [histories.items]


def test_heavy_user_is_counted_once_per_row_block():
    n_items, shared_items = 900, list(range(50, 850))
    factor_columns = {
        "positions": [shared_items],
        "values": [[1.0] * len(shared_items)],
    }
    [(_, payload)] = parcels.pack(
        pa.table(
            factor_columns
            | {f"left_{name}": column for name, column in factor_columns.items()}
        ),
        1,
        1,
    )
    heavy_user_columns = {
        "cells": [list(range(n_items))] * 2,
        "values": [[0.5] * n_items] * 2,
    }
    tables = pa.table({"parcel": [payload]}), pa.table(
        {"collector": [1, 1], "is_row": [True, False], **heavy_user_columns}
    )
    batches = pa.concat_tables(tables, promote_options="default").to_batches()
    actual = np.zeros((n_items, n_items))
    expected = np.full((n_items, n_items), 0.25)
    for cells in cooccurrence._compute_cells_by_row(
        0, batches, cooccurrence.Tiling(n_items, 1, 1), cooccurrence.CellFilter()
    ):
        np.add.at(actual, cells[:2], cells.values)
    expected[np.ix_(shared_items, shared_items)] += 1
    assert len(shared_items) ** 2 > 2 * sparse.CHUNK_SIZE
    assert (actual == expected * (1 - np.eye(n_items))).all()


def test_packed_history_uses_about_two_bytes_per_item_in_million_item_catalog():
    positions = np.sort(
        np.random.default_rng(1).integers(2**20, size=(2_000, 60), dtype=np.int32)
    )
    factor_columns = {
        "left_positions": positions[:, :1],
        "left_values": np.ones((2_000, 1)),
    }
    factor_columns |= {"positions": positions, "values": np.ones(positions.shape)}
    factors = pa.table(
        {name: columns.vectors(column) for name, column in factor_columns.items()}
    )
    [(tile, payload)] = parcels.pack(factors, 1, 1)
    assert parcels.unpack(payload, tile, 1, 1).to_pydict() == factors.to_pydict()
    assert sum(map(len, payload)) < 2.1 * positions.size
