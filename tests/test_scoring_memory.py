"""Batch scoring partitions both the pairs and the model across tasks without changing the scores."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, expr

from earshot.kernels import columns
from earshot.operators import network, recommender
from earshot.operators.itemcf import ItemCF
from earshot.operators.sharding import in_tasks
from tests.support import dense_cosines, forward, make_ratings_df, rows

ITEMS, ROWS_PER_TASK = 40, 4_000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.earshot.rows_per_task", str(ROWS_PER_TASK))
    session.conf.set("spark.earshot.paired_items", "4")
    return session


@pytest.fixture
def received(monkeypatch):
    """Capture the pairs and model rows passed to each `in_tasks` call, grouped by task key."""
    calls = []

    def in_tasks_spy(left, right, key, *args):
        calls.append((left.groupBy(key), right.groupBy(key)))
        return in_tasks(left, right, key, *args)

    for module in (network, recommender):
        monkeypatch.setattr(module, "in_tasks", in_tasks_spy)
    return calls


def all_pairs(session, n_users: int):
    return session.range(n_users * ITEMS).selectExpr(
        f"id DIV {ITEMS} AS user_id", f"id % {ITEMS} AS item_id"
    )


def aggregate_per_task(grouped, agg_expr) -> list[int]:
    return [total for _, total in rows(grouped.agg(agg_expr))]


def collect_score_matrix(scored_df) -> np.ndarray:
    return np.array([score for *_, score in rows(scored_df)]).reshape(-1, ITEMS)


@pytest.mark.parametrize(
    ("users", "collector"), [(200, False), (600, False), (200, True)]
)
def test_itemcf_partitions_pairs_and_similarity_matrix_across_tiles(
    session, received, users, collector
):
    rng = np.random.default_rng(0)
    histories = {
        user: [user % ITEMS, *rng.integers(ITEMS, size=4).tolist()]
        for user in range(users)
    }
    ratings = make_ratings_df(
        session, histories | ({0: list(range(ITEMS))} if collector else {})
    )
    counts, cosines = (
        matrix.to_numpy() for matrix in dense_cosines(*zip(*rows(ratings)))
    )
    model = ItemCF.fit(ratings)
    assert bool(model.collectors) == collector
    assert collect_score_matrix(
        model.score(all_pairs(session, users))
    ) == pytest.approx((counts > 0) @ cosines, abs=1e-12)

    [(pairs, model_rows)] = received
    cell_counts = aggregate_per_task(
        model_rows, expr(f"sum(array_size(filter(columns, c -> c < {ITEMS})))")
    )
    assert max(aggregate_per_task(pairs, count("*"))) < ROWS_PER_TASK / 3
    assert max(cell_counts) < np.count_nonzero(cosines) / 3
    assert sum(cell_counts) <= np.count_nonzero(cosines) * users * ITEMS / ROWS_PER_TASK


def make_vector_table(id_column: str, values: np.ndarray) -> pa.Table:
    return pa.table({id_column: np.arange(len(values)), "vec": columns.vectors(values)})


def test_network_partitions_pairs_across_shards(session, received):
    rng = np.random.default_rng(0)
    layers = network.random_layers((4, 8), 0)
    user_vectors = rng.normal(size=(600, 2))
    item_vectors = rng.normal(size=(ITEMS, 2))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    vector_dfs = map(
        session.createDataFrame,
        (
            make_vector_table("user_id", user_vectors),
            make_vector_table("item_id", item_vectors),
        ),
    )
    scored_df = network.Network(*vector_dfs, layers).score(
        all_pairs(session, len(user_vectors))
    )
    inputs = np.hstack(
        [
            np.repeat(user_vectors, ITEMS, axis=0),
            np.tile(item_vectors, (len(user_vectors), 1)),
        ]
    )
    assert collect_score_matrix(scored_df).ravel() == pytest.approx(
        forward(inputs, layers), abs=1e-12
    )

    [(pairs, _)] = received
    assert max(aggregate_per_task(pairs, count("*"))) < ROWS_PER_TASK / 2


def test_network_shard_does_not_copy_all_vectors_of_large_catalog():
    rng = np.random.default_rng(0)
    layers = network.random_layers((64, 32), 0)
    user_vectors = rng.normal(size=(3, 32))
    item_vectors = rng.normal(size=(100_000, 32))
    tables = make_vector_table("user_id", user_vectors), make_vector_table(
        "item_id", item_vectors
    )
    vectors = pa.concat_tables(tables, promote_options="default")
    item_ids = np.arange(len(item_vectors))
    unknown_pairs = pa.table(
        {
            "user_id": [None, 0, len(user_vectors), 0],
            "item_id": [0, None, 0, len(item_vectors)],
        }
    )
    pairs = pa.concat_tables(
        [
            pa.table({"user_id": item_ids % len(user_vectors), "item_id": item_ids}),
            unknown_pairs,
        ]
    )
    tracemalloc.start()
    [scored] = network._score_shard(layers, 0, pairs, vectors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = forward(
        np.hstack([user_vectors[item_ids % len(user_vectors)], item_vectors]), layers
    )
    np.testing.assert_allclose(
        scored["score"],
        np.append(expected, np.zeros(unknown_pairs.num_rows)),
        rtol=1e-12,
    )
    assert peak_bytes < 1.5 * item_vectors.nbytes
