"""Training shuffles few rows per epoch and produces the same weights for any shard-to-task assignment."""

from dataclasses import replace

import numpy as np
import pytest
from earshot.operators.evaluation import Candidates
from earshot.operators.mlp import build_network_ranker
from earshot.operators.network import Network
from tests.support import rows


def weights(training):
    network = training.run()
    return (
        rows(network.user_vectors),
        rows(network.song_vectors),
        rows(network.dense_layers()),
    )


@pytest.mark.parametrize(
    "rival, kind", [(2**15 - 1, "smallint"), (-(2**15) - 1, "int"), (2**31, "bigint")]
)
def test_candidate_ids_are_downcast_to_narrowest_integer_type(
    spark, monkeypatch, rival, kind
):
    candidates_df = spark.sql(
        f"VALUES (1L, {rival}L, 0, false), (1L, 7L, 1, true) AS t(user_id, item_id, pos, is_positive)"
    )
    users_df = spark.sql("SELECT 1L AS user_id, array(0F) AS vec")
    items_df = candidates_df.selectExpr("item_id", "array(float(1 - pos)) AS vec")
    captured_dtypes = []
    original_rank_in_lists = Network.rank_in_lists

    def spy_rank_in_lists(network, lists_df, num_tasks):
        captured_dtypes.append(dict(lists_df.dtypes)["items"])
        return original_rank_in_lists(network, lists_df, num_tasks)

    monkeypatch.setattr(Network, "rank_in_lists", spy_rank_in_lists)
    ranks_df = build_network_ranker(Candidates(candidates_df, hot=False))(
        Network(users_df, items_df, [(np.ones((2, 1)), np.zeros(1))])
    )
    assert rows(ranks_df) == [(1, 2)]
    assert captured_dtypes == [f"array<{kind}>"]
