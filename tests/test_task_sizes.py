"""Task count scales with the number of users while task size stays bounded, even for small catalogs."""

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from earshot.operators import network, recommender
from earshot.operators.itemcf import ItemCF
from earshot.operators.mlp import MlpRecommender
from earshot.operators.sharding import in_tasks
from tests.support import rows

USERS, PER_TASK = 600, 50


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings where each user has two adjacent items from a three-item catalog."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.earshot.users_per_task", str(PER_TASK))
    return session.range(USERS).selectExpr(
        "id AS user_id", "explode(array(id % 3, (id + 1) % 3)) AS item_id"
    )


@pytest.fixture
def fullest(monkeypatch):
    """Record the maximum number of distinct users per task for each `in_tasks` call."""
    max_user_counts = []

    def spy_in_tasks(left, right, key, *args):
        max_user_counts.append(
            max(
                count
                for _, count in rows(left.groupBy(key).agg(count_distinct("user_id")))
            )
        )
        return in_tasks(left, right, key, *args)

    for module in (network, recommender):
        monkeypatch.setattr(module, "in_tasks", spy_in_tasks)
    return max_user_counts


def test_catalog_ranks_limits_user_vectors_per_task(ratings, fullest):
    users_df = ratings.sparkSession.range(USERS).selectExpr(
        "id AS user_id", "array(0D) AS vec"
    )
    items_df = ratings.sparkSession.range(3).selectExpr(
        "id AS item_id", "array(double(id)) AS vec"
    )
    model = MlpRecommender.of(
        network.Network(users_df, items_df, [(np.ones((2, 1)), np.zeros(1))]), ratings
    )
    ranks_df = model.catalog_ranks(
        users_df.selectExpr("user_id", "user_id % 3 AS item_id")
    )
    assert rows(ranks_df) == [
        (user, 1, 2 if user % 3 == 0 else 1) for user in range(USERS)
    ]
    assert len(fullest) == 2
    assert max(fullest) < 2 * PER_TASK


def test_recommend_by_sweep_limits_users_per_task(ratings, fullest):
    model = ItemCF.fit(ratings)
    recommendations_df = model.recommend_by_sweep(model.histories.sizes())
    assert rows(recommendations_df.drop("score")) == [
        (user, 1, (user + 2) % 3) for user in range(USERS)
    ]
    assert max(fullest) < 5 * PER_TASK
