"""Queries that use the saved network, whose weight tables are stored in the warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.defaults import LAYERS
from earshot.operators.evaluation import Candidates
from earshot.operators.mlp import MlpRecommender
from earshot.plans.evaluate import evaluate_network
from earshot.queries import shared_sql as sql
from earshot.sources.storage import scratch_path
from earshot.sources.tables import read_table, read_tables
from earshot.sources.weights import load_network, save_network


def save_and_load_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the network, then summarize each layer's shape and parameters."""
    model_dir = scratch_path(spark, "model")
    save_network(load_network(spark, folder, LAYERS), model_dir)
    return load_network(spark, model_dir, LAYERS).summary()


SAVE_AND_LOAD_WEIGHTS_SQL = """
SELECT 'dense_' || layer AS layer_name, max(len(weights)) AS inputs, count(*) AS outputs, max(activation) AS activation,
    sum(len(weights) + 1)::BIGINT AS parameters, sum(list_dot_product(weights, weights) + bias * bias) AS sum_squares
FROM dense_layers GROUP BY layer
UNION ALL SELECT 'user_embedding', count(*), 32, NULL, count(*) * 32, coalesce(sum(list_dot_product(vec, vec)), 0)
FROM user_vectors
UNION ALL SELECT 'song_embedding', count(*), 32, NULL, count(*) * 32, coalesce(sum(list_dot_product(vec, vec)), 0)
FROM song_vectors"""


def mlp_rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank each test user's candidate items."""
    candidates = Candidates.of(
        *read_tables(spark, folder, "test_ratings", "test_negatives")
    )
    return candidates.ranked(load_network(spark, folder).score)


_RANKED_CANDIDATES = f"WITH {sql.CANDIDATES}, {sql.mlp_scores('candidates')}, {sql.ranked('mlp_scores', 'pos')}"

MLP_RANK_CANDIDATES_SQL = f"{_RANKED_CANDIDATES} SELECT user_id, item_id, score, rank, is_positive FROM ranked"


def evaluate_saved_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit ratio, NDCG and recall at 10 for the saved network."""
    return evaluate_network(
        load_network(spark, folder),
        *read_tables(spark, folder, "test_ratings", "test_negatives"),
    )


EVALUATE_SAVED_MLP_SQL = f"{_RANKED_CANDIDATES} SELECT {sql.METRICS}, hr AS recall FROM ranked WHERE is_positive"


def mlp_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Score the full catalog and return the top 10 unseen items for each user with a history or an embedding."""
    train_df = read_table(spark, folder, "train_ratings")
    network = load_network(spark, folder)
    users_df = (
        train_df.select("user_id")
        .union(network.user_vectors.select("user_id"))
        .distinct()
    )
    return MlpRecommender.of(network, train_df).recommend(users_df)


MLP_RECOMMEND_SQL = f"""
WITH {sql.unheard(f"{sql.TRAIN_USERS} UNION SELECT user_id FROM user_vectors")}, {sql.mlp_scores("unheard")},
{sql.ranked("mlp_scores", "item_id DESC")}
SELECT user_id, rank, item_id, score FROM ranked WHERE rank <= 10"""


def approx_mlp_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's approximate top 10 items by scoring only their cluster's candidate shortlist."""
    train_df = read_table(spark, folder, "train_ratings")
    recommender = MlpRecommender.of(load_network(spark, folder), train_df)
    return recommender.recommend_from_shortlists(train_df.select("user_id").distinct())
