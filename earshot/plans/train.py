"""Training jobs: per-epoch evaluation, holdout evaluation, fine-tuning and hyperparameter search."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by

from earshot.defaults import TOP_K
from earshot.kernels.dense import get_layer_shapes
from earshot.kernels.optimizers import OPTIMIZERS
from earshot.operators.evaluation import Candidates, summarize_metrics
from earshot.operators.histories import Histories, build_histories
from earshot.operators.interactions import PAIR_KEYS, exclude_pairs
from earshot.operators.mlp import MlpRecommender, build_network_ranker
from earshot.operators.network import Network
from earshot.operators.training import Settings, Training
from earshot.plans.evaluate import hold_out
from earshot.session import run_concurrently
from earshot.sources.rating_files import Dataset
from earshot.sources.storage import join_path, materialize, write_table
from earshot.sources.weights import load_network, model_name, save_network

log = logging.getLogger(__name__)

_METRICS_SCHEMA = "users bigint, hr double, ndcg double"

# Returns a network's metrics as a dict matching `_METRICS_SCHEMA`.
Evaluator = Callable[[Network], dict]


def _prepare(data: Dataset) -> tuple[Histories, Evaluator]:
    histories, ranker = run_concurrently(
        data.train.sparkSession,
        partial(build_histories, data.train),
        lambda: build_network_ranker(Candidates.of(data.test, data.negatives)),
    )
    return (
        histories,
        lambda network: summarize_metrics(ranker(network))
        .drop("recall")
        .first()
        .asDict(),
    )


def _report(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows) if rows else [], schema)


def _train_and_evaluate_epochs(
    training: Training, epochs: Iterable[int], judge: Evaluator
) -> DataFrame:
    """Evaluate each epoch while the next one trains and return `epoch, users, hr, ndcg`."""

    @inheritable_thread_target(training.spark)
    def evaluate(epoch: int) -> dict:
        metrics = judge(training.network(epoch, "float"))
        log.info(
            "epoch %d: hit ratio %s, NDCG %s", epoch, metrics["hr"], metrics["ndcg"]
        )
        return {"epoch": epoch, **metrics}

    with ThreadPoolExecutor(2) as pool:
        return _report(
            training.spark,
            list(pool.map(evaluate, epochs)),
            f"epoch int, {_METRICS_SCHEMA}",
        )


def _save_model(training: Training, models_folder: str) -> None:
    folder = join_path(models_folder, model_name(training.settings.layers))
    save_network(training.network(training.settings.epochs), folder)
    log.info("saved the weights in %s", folder)


def train(
    data: Dataset,
    models_folder: str | None,
    settings: Settings = Settings(),
    evaluate_every: int = 1,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Train from randomly initialized weights and return `epoch, instances, loss, hr, ndcg`.

    Args:
        models_folder: where to save the weights, in a subfolder named by layer sizes; None skips saving.
        evaluate_every: evaluation interval in epochs; metrics are null for the other epochs.
        checkpoint_folder: stores a checkpoint per epoch, so an interrupted run can resume without repeating epochs.
    """
    if evaluate_every < 1:
        raise ValueError("the evaluation interval must be positive")
    histories, evaluator = _prepare(data)
    training = Training(histories, settings, checkpoint_folder)
    metrics = _train_and_evaluate_epochs(
        training,
        (epoch for epoch in training.epochs() if epoch % evaluate_every == 0),
        evaluator,
    )
    if models_folder is not None:
        _save_model(training, models_folder)
    return training.losses().join(metrics.drop("users"), "epoch", "left")


def train_with_holdout(
    data: Dataset, models_folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Train with the test pairs held out, save the weights and return `train_pairs, users, hr, ndcg`."""
    spark = data.train.sparkSession
    data, _ = hold_out(data)
    leaked_pairs = data.test.select(*PAIR_KEYS).intersect(data.train.select(*PAIR_KEYS))
    (histories, evaluator), is_leak_free = run_concurrently(
        spark, partial(_prepare, data), leaked_pairs.isEmpty
    )
    if not is_leak_free:
        raise RuntimeError("test pairs are left among the positives")
    training = Training(histories, settings)
    evaluate = partial(evaluator, training.run())
    metrics, _ = run_concurrently(
        spark, evaluate, partial(_save_model, training, models_folder)
    )
    return _report(
        spark,
        [{"train_pairs": histories.pairs, **metrics}],
        f"train_pairs bigint, {_METRICS_SCHEMA}",
    )


def train_and_recommend(
    ratings: DataFrame,
    held_out: DataFrame,
    folder: str,
    settings: Settings = Settings(),
    top_k: int = TOP_K,
) -> DataFrame:
    """Train without the `held_out` pairs, save the model, then reload it and write its recommendations."""
    ratings = materialize(exclude_pairs(ratings, held_out), "holdout")
    histories = build_histories(ratings)
    model_folder = join_path(folder, model_name(settings.layers))
    save_network(Training(histories, settings).run(), model_folder)
    recs = MlpRecommender.of(
        load_network(histories.spark, model_folder), ratings
    ).recommend(histories.sizes(), top_k)
    return write_table(recs, join_path(folder, "recommendations.parquet"))


def fine_tune(
    data: Dataset,
    pretrained: Network,
    models_folder: str,
    settings: Settings = Settings(epochs=3),
) -> DataFrame:
    """Fine-tune a pretrained network, adding any missing embeddings, and save it as a new model.

    Returns `epoch, users, items, hr, ndcg` starting at epoch 0, where `users` and `items` are embedding counts.
    """
    histories, evaluator = _prepare(data)
    training = Training(histories, settings, start=pretrained)
    initial_network = training.network(0)
    metrics, num_users, num_items = run_concurrently(
        training.spark,
        partial(
            _train_and_evaluate_epochs,
            training,
            chain([0], training.epochs()),
            evaluator,
        ),
        initial_network.user_vectors.count,
        initial_network.song_vectors.count,
    )
    _save_model(training, models_folder)
    count_cols = (
        lit(count).cast("bigint").alias(name)
        for name, count in (("users", num_users), ("items", num_items))
    )
    return metrics.select("epoch", *count_cols, "hr", "ndcg")


def _train_variants(
    data: Dataset, variants: Mapping[str, Settings]
) -> dict[str, tuple[Training, dict]]:
    """Train and evaluate several configurations concurrently on the same histories and candidates."""
    histories, evaluator = _prepare(data)

    def train_and_evaluate(settings: Settings) -> tuple[Training, dict]:
        training = Training(histories, settings)
        return training, evaluator(training.run())

    runs = run_concurrently(
        histories.spark,
        *(partial(train_and_evaluate, settings) for settings in variants.values()),
    )
    return dict(zip(variants, runs))


def compare_optimizers(
    data: Dataset,
    optimizers: Iterable[str] = OPTIMIZERS,
    settings: Settings = Settings(epochs=5),
) -> DataFrame:
    """Run each optimizer from the same weights and return `optimizer, instances, first_loss, last_loss, hr, ndcg`."""
    runs = _train_variants(
        data, {name.lower(): replace(settings, optimizer=name) for name in optimizers}
    )
    summaries = (
        training.losses().agg(
            lit(name).alias("optimizer"),
            F.max("instances").alias("instances"),
            min_by("loss", "epoch").alias("first_loss"),
            max_by("loss", "epoch").alias("last_loss"),
            *(
                lit(metrics[metric]).cast("double").alias(metric)
                for metric in ("hr", "ndcg")
            ),
        )
        for name, (training, metrics) in runs.items()
    )
    return reduce(DataFrame.union, summaries)


def search_hyperparameters(
    data: Dataset, variants: Mapping[str, Settings], models_folder: str
) -> DataFrame:
    """Train each variant, save the model with the highest NDCG and return `setting, parameters, hr, ndcg, best`."""
    runs = _train_variants(data, variants)
    best_variant = max(runs, key=lambda name: runs[name][1]["ndcg"] or 0.0)
    _save_model(runs[best_variant][0], models_folder)

    def count_parameters(training: Training) -> int:
        embedding_params = (
            training.histories.users + training.histories.items
        ) * training.settings.width
        return embedding_params + sum(
            (inputs + 1) * units
            for inputs, units in get_layer_shapes(training.settings.sizes)
        )

    rows = [
        {
            "setting": name,
            "parameters": count_parameters(training),
            **metrics,
            "best": name == best_variant,
        }
        for name, (training, metrics) in runs.items()
    ]
    schema = f"setting string, parameters bigint, {_METRICS_SCHEMA}, best boolean"
    return _report(data.train.sparkSession, rows, schema).drop("users")
