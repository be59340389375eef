"""The batch jobs as commands: `python -m earshot <job> ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot import defaults
from earshot.kernels.optimizers import OPTIMIZERS
from earshot.operators import checks, sampling
from earshot.operators.metadata import with_song_metadata
from earshot.operators.training import Settings
from earshot.plans import evaluate, load, prepare, preprocess, recommend, train
from earshot.session import build_session
from earshot.sources.rating_files import read_lines
from earshot.sources.storage import materialize, scratch_path
from earshot.sources.tables import PLAYS_SCHEMA, SONG_DETAILS_SCHEMA
from earshot.sources.weights import load_network

# The most rows of a result that are printed. Whatever a job writes is complete.
MAX_DISPLAY_ROWS = 50

Job = Callable[[SparkSession, argparse.Namespace], Sequence[DataFrame]]


def _create_metrics_df(spark: SparkSession, figures: dict) -> DataFrame:
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in figures.items())
    )


def _read_song_tables(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return prepare.read_mappings(
        spark, options.data
    ).song_index(), preprocess.read_titles(spark, options.data)


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Merge plays.csv with songs.csv into merged.csv, sample.csv and a table of titles."""
    songs = f"song_id string, {options.details}"
    folders = (options.exports, options.data)
    done = preprocess.preprocess(spark, *folders, options.sample, options.seed, songs)
    return [done.sample.limit(defaults.TOP_SONGS_LIMIT)]


def _analyze(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Profile merged.csv and sample.csv."""
    return [
        preprocess.analyze(spark, options.data, f"{PLAYS_SCHEMA}, {options.details}")
    ]


def _prepare(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Turn merged.csv into id mappings and the three rating files."""
    schema = f"{PLAYS_SCHEMA}, {options.details}"
    prepare.prepare(
        spark,
        options.data,
        options.data,
        options.negatives,
        options.seed,
        options.holdout,
        schema,
    )
    return []


def _check(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Show the shape of the rating files, their column types, faulty lines, unmatched users and unsound lists."""
    data, quarantine, shape, repeated = load.load_dataset(spark, options.data)
    lines = read_lines(spark, options.data, numbered=True)
    faults, line_counts = load.verify_rating_lines(lines, options.negatives)
    by_line = [
        _create_metrics_df(spark, line_counts),
        checks.column_types(lines),
        quarantine,
        faults,
    ]
    return [
        shape,
        *by_line,
        repeated,
        checks.find_unmatched_users(data.test, data.negatives),
        checks.find_invalid_negative_lists(data),
    ]


def _train(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Train the network and save its weights."""
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    data = load.load_dataset(spark, options.data).data
    return [
        train.train(
            data, options.models, settings, options.evaluate_every, options.run_folder
        ).orderBy("epoch")
    ]


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Evaluate the network given by --weights, or else collaborative filtering, line by line."""
    model = (
        {"fit": lambda _: load_network(spark, options.weights).score}
        if options.weights
        else {}
    )
    report_folder = options.report or scratch_path(spark, "report")
    found = evaluate.evaluate_files(
        spark, options.data, report_folder, options.top_k, **model
    )
    return [_create_metrics_df(spark, found.metrics)]


def _inspect(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Summarize the layers of a saved network."""
    return [load_network(spark, options.weights).summary()]


def _preview(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Show random users of moderate activity, or with --users a sample of those users' histories."""
    ratings = load.load_dataset(spark, options.data).data.train
    if options.users:
        theirs = ratings.filter(ratings.user_id.isin(options.users))
        shown = sampling.sample_histories(
            theirs, options.history_limit, options.seed
        ).drop("turn")
    else:
        shown = sampling.preview_users(ratings, seed=options.seed)
    return [
        with_song_metadata(shown, *_read_song_tables(spark, options)).orderBy(
            shown.columns[0], "place"
        )
    ]


def _recommend(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Write titled recommendations as CSV: for all, or with histories for --users or --pick random ones."""
    ratings = load.load_dataset(spark, options.data).data.train
    users = None
    if options.users:
        users = spark.createDataFrame(
            [(user,) for user in options.users], "user_id bigint"
        )
    elif options.pick:
        users = materialize(
            sampling.sample_users(ratings, options.pick, options.seed), "picked"
        )
    tables = _read_song_tables(spark, options)
    choices = {"choice": options.model, "top_k": options.top_k, "users": users}
    written = recommend.recommend_songs(
        ratings, *tables, options.weights, options.output, **choices
    )
    if users is None:
        return [written]
    shown = sampling.sample_histories(
        ratings.join(users, "user_id", "left_semi"), options.history_limit, options.seed
    )
    return [
        with_song_metadata(shown.drop("turn"), *tables).orderBy("user_id", "place"),
        written,
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    arguments = {
        "exports": {"help": "folder with plays.csv and songs.csv"},
        "data": {"help": "data folder"},
        "weights": {"help": "model folder"},
        "output": {"help": "output folder; a bare name goes under ./recommendations"},
        "--weights": {"help": "model folder"},
        "--report": {
            "help": "folder for the rank of every test line and the lines set aside"
        },
        "--models": {"help": "folder in which the model is saved"},
        "--run-folder": {"help": "folder that keeps every epoch, to resume from"},
        "--details": {
            "default": SONG_DETAILS_SCHEMA,
            "help": "columns of songs.csv after song_id",
        },
        "--holdout": {
            "action": "store_true",
            "help": "remove the test pairs from train",
        },
        "--sample": {"type": int, "default": defaults.SAMPLE_ROWS},
        "--seed": {"type": int, "default": defaults.SEED},
        "--top-k": {"type": int, "default": defaults.TOP_K},
        "--history-limit": {"type": int, "default": defaults.HISTORY_LIMIT},
        "--users": {"type": int, "nargs": "+"},
        "--pick": {
            "type": int,
            "help": "serve this many random users of moderate activity",
        },
        "--model": {
            "type": str.lower,
            "choices": defaults.MODEL_CHOICES,
            "default": "both",
        },
        "--epochs": {"type": int, "default": Settings.epochs},
        "--batch-size": {"type": int, "default": Settings.batch_size},
        "--layers": {"type": int, "nargs": "+", "default": Settings.layers},
        "--penalties": {"type": float, "nargs": "+", "default": Settings.penalties},
        "--learning-rate": {"type": float, "default": Settings.learning_rate},
        "--optimizer": {
            "type": str.lower,
            "choices": OPTIMIZERS,
            "default": Settings.optimizer,
        },
        "--shard-instances": {"type": int, "default": Settings.shard_instances},
        "--averaging-rounds": {"type": int, "default": Settings.averaging_rounds},
        "--evaluate-every": {"type": int, "default": 1},
        "--negatives": {"type": int},
    }

    def add(job: Job, names: str, **preset: int) -> None:
        command = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        for name in names.split():
            command.add_argument(name, **arguments[name])
        command.set_defaults(job=job, **preset)

    add(_preprocess, "exports data --sample --seed --details")
    add(_analyze, "data --details")
    add(
        _prepare,
        "data --negatives --seed --holdout --details",
        negatives=defaults.TEST_NEGATIVES,
    )
    add(_check, "data --negatives", negatives=defaults.TEST_NEGATIVES)
    add(
        _train,
        "data --models --epochs --batch-size --layers --penalties --negatives --learning-rate --optimizer --seed "
        "--shard-instances --averaging-rounds --evaluate-every --run-folder",
        negatives=defaults.TRAIN_NEGATIVES,
    )
    add(_evaluate, "data --weights --top-k --report")
    add(_inspect, "weights")
    add(_preview, "data --users --history-limit --seed")
    add(
        _recommend,
        "data output --model --weights --top-k --users --pick --history-limit --seed",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print its results."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    for result in options.job(build_session(), options):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
