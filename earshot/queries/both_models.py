"""Queries that serve, combine or compare the MLP and ItemCF models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.defaults import MODEL_CHOICES
from earshot.operators import comparison, evaluation, requests
from earshot.operators.evaluation import Candidates
from earshot.operators.metadata import with_song_metadata
from earshot.plans import recommend
from earshot.plans.evaluate import evaluate_scorer
from earshot.queries import shared_sql as sql
from earshot.sources.rating_files import read_dataset
from earshot.sources.storage import materialize, scratch_path
from earshot.sources.tables import read_table, read_tables

_MODELS = MODEL_CHOICES["both"]


def _rank_test_items(spark: SparkSession, folder: str) -> DataFrame:
    data = read_dataset(spark, folder)
    scorers = {
        model.name: model.score
        for model in recommend.prepare_models(data.train, folder)
    }
    return Candidates.of(data.test, data.negatives).model_ranks(scorers)


def _recommend_top_k(train: DataFrame, folder: str) -> DataFrame:
    return comparison.recommend_per_model(
        recommend.prepare_models(train, folder), train.select("user_id").distinct()
    )


def recommend_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top 10 songs per user and model to CSV, with song metadata, and read them back."""
    tables = read_tables(spark, folder, "train_ratings", "song_index", "songs")
    return recommend.recommend_songs(
        *tables, folder, "everyone", base=scratch_path(spark, "output")
    )


RECOMMEND_SONGS_SQL = f"""
WITH {sql.both_model_rankings()}, {sql.FIRST_SONG_ROWS}
SELECT user_id, model, rank, item_id, song_id, title, artist_name AS artist
FROM ranked LEFT JOIN song_index USING (item_id) LEFT JOIN first_rows USING (song_id) WHERE rank <= 10"""


def resolve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate requests and fill in defaults, sampling a moderately active user where none is specified."""
    return requests.resolve(
        *read_tables(spark, folder, "rec_requests", "train_ratings")
    )


def request_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the user's history for each valid request, up to the request's limit, and add song metadata."""
    valid_requests = materialize(
        requests.accepted(resolve_requests(spark, folder)), "requests"
    )
    histories = requests.sample_request_histories(
        valid_requests, read_table(spark, folder, "train_ratings")
    )
    return with_song_metadata(
        histories, *read_tables(spark, folder, "song_index", "songs")
    )


def recommendation_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid request's specified or sampled user, history sample and recommendations per requested model."""
    tables = read_tables(
        spark, folder, "rec_requests", "train_ratings", "song_index", "songs"
    )
    return recommend.run_sessions(
        *tables, folder, scratch_path(spark, "sessions")
    ).summary()


def serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the responses to a batch of requests, each with its own user, models and `top_k`."""
    requests_df, train = read_tables(spark, folder, "rec_requests", "train_ratings")
    responses, _ = recommend.serve(
        requests_df, train, folder, scratch_path(spark, "served")
    )
    return responses


SERVE_REQUESTS_SQL = f"""
WITH {sql.REQUESTED_MODELS}, {sql.both_model_rankings("SELECT user_id FROM wanted")}
SELECT request_id, model, rank, user_id, item_id, score
FROM wanted JOIN ranked USING (user_id, model) WHERE rank <= top_k"""


def rerank_itemcf_with_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank each user's top 100 ItemCF candidates with the MLP and return the top 10."""
    train = read_table(spark, folder, "train_ratings")
    mlp, itemcf = recommend.prepare_models(train, folder)
    reranked = comparison.rerank(itemcf, mlp.score, train.select("user_id").distinct())
    return reranked.toDF(
        "user_id", "rank", "item_id", "itemcf_rank", "itemcf_score", "mlp_score"
    )


RERANK_ITEMCF_WITH_MLP_SQL = f"""
WITH {sql.unheard(sql.TRAIN_USERS)}, {sql.cosines()}, {sql.itemcf_scores("unheard")},
proposed AS (
    SELECT user_id, item_id, score AS itemcf_score,
        row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id DESC) AS itemcf_rank
    FROM itemcf_scores WHERE score > 0 QUALIFY itemcf_rank <= 100),
{sql.mlp_scores("proposed")}, {sql.ranked("mlp_scores", "item_id DESC")}
SELECT user_id, rank, item_id, itemcf_rank, itemcf_score, score AS mlp_score FROM ranked WHERE rank <= 10"""


def evaluate_custom_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit ratio, NDCG and recall at 10 using a popularity baseline as the custom scorer."""
    data = read_dataset(spark, folder)
    return evaluate_scorer(
        evaluation.popularity_scorer(data.train), data.test, data.negatives
    )


EVALUATE_CUSTOM_SCORER_SQL = f"""
WITH {sql.CANDIDATES},
scores AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM train_ratings r WHERE r.item_id = c.item_id) AS score
    FROM candidates c),
{sql.ranked("scores", "pos")}
SELECT {sql.METRICS}, hr AS recall FROM ranked WHERE is_positive"""


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate both models on the same candidates and count the users for whom each ranks the test item higher."""
    return evaluation.compare(_rank_test_items(spark, folder), _MODELS)


COMPARE_MODELS_SQL = f"""
WITH {sql.TEST_RANKS},
judged AS (SELECT *, rank < max(rank) OVER (PARTITION BY user_id) AS won FROM test_ranks)
SELECT model, {sql.METRICS}, hr AS recall, count(*) FILTER (won) AS wins
FROM (VALUES ('MLP'), ('ItemCF')) models(model) LEFT JOIN judged USING (model) GROUP BY model"""


def user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test item's rank, hit and NDCG per test user and model."""
    return evaluation.with_user_metrics(_rank_test_items(spark, folder))


USER_METRICS_SQL = f"WITH {sql.TEST_RANKS} SELECT *, {sql.HIT} AS hit, {sql.NDCG} AS ndcg FROM test_ranks"


def metrics_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's hit ratio and NDCG at every cutoff k from 1 to 20."""
    return evaluation.summarize_by_cutoff(_rank_test_items(spark, folder), _MODELS)


METRICS_BY_CUTOFF_SQL = f"""
WITH {sql.TEST_RANKS}
SELECT model, k, avg((rank <= k)::INT) AS hr, avg((rank <= k)::INT / log2(rank + 1)) AS ndcg
FROM (VALUES ('MLP'), ('ItemCF')) models(model) LEFT JOIN test_ranks USING (model), range(1, 21) cutoffs(k)
GROUP BY ALL"""


def metrics_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's metrics by user activity band: none, light, moderate and heavy."""
    return evaluation.summarize_by_activity(
        _rank_test_items(spark, folder), read_table(spark, folder, "train_ratings")
    )


METRICS_BY_ACTIVITY_SQL = f"""
WITH {sql.TEST_RANKS}
SELECT model,
    CASE WHEN items IS NULL THEN 'none' WHEN items < 10 THEN 'light' WHEN items <= 50 THEN 'moderate' ELSE 'heavy' END
        AS band,
    {sql.METRICS}
FROM test_ranks
LEFT JOIN (SELECT user_id, count(DISTINCT item_id) AS items FROM train_ratings GROUP BY ALL) USING (user_id)
GROUP BY ALL"""


def full_catalog_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each test item against all of the user's unseen items, for both models."""
    train, test = read_tables(spark, folder, "train_ratings", "test_ratings")
    return comparison.rank_catalog_per_model(
        recommend.prepare_models(train, folder, reuse=True), test
    )


FULL_CATALOG_RANKS_SQL = f"""
WITH {sql.unheard("SELECT user_id FROM test_ratings")},
field AS (
    SELECT *, false AS is_test FROM unheard ANTI JOIN test_ratings USING (user_id, item_id)
    UNION ALL SELECT user_id, item_id, true FROM test_ratings),
{sql.both_model_scores("field")}, {sql.ranked("scores", "is_test", "user_id, model")}
SELECT user_id, model, count(*) - 1 AS rivals, (max(rank) FILTER (is_test))::BIGINT AS rank FROM ranked GROUP BY ALL"""


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overlap between the two models' top 10 recommendations for each user."""
    train = read_table(spark, folder, "train_ratings")
    return comparison.compute_list_overlap(
        _recommend_top_k(train, folder), train.select("user_id").distinct()
    )


MODEL_AGREEMENT_SQL = f"""
WITH {sql.both_model_rankings()},
listed AS (SELECT user_id, item_id, count(*) AS lists, max(rank) AS worst FROM ranked WHERE rank <= 10 GROUP BY ALL)
SELECT user_id, (coalesce(sum(lists), 0) // 2)::INT AS list_length,
    coalesce(list(item_id ORDER BY item_id) FILTER (lists = 2), []) AS shared_items, len(shared_items) AS shared,
    count(*) FILTER (lists = 2 AND worst = 1) = 1 AS same_first
FROM (SELECT DISTINCT user_id FROM train_ratings) LEFT JOIN listed USING (user_id) GROUP BY user_id"""


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's recommendation count per model and its distinct listener count."""
    train = read_table(spark, folder, "train_ratings")
    return comparison.compute_item_coverage(_recommend_top_k(train, folder), train)


RECOMMENDATION_COVERAGE_SQL = f"""
WITH {sql.both_model_rankings()}
SELECT item_id, listeners,
    count(*) FILTER (model = 'ItemCF') AS itemcf_lists, count(*) FILTER (model = 'MLP') AS mlp_lists
FROM (SELECT item_id, count(DISTINCT user_id) AS listeners FROM train_ratings GROUP BY ALL)
LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) USING (item_id) GROUP BY ALL"""
