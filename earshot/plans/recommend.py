"""Build the recommenders and write recommendations for users or batches of requests."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from earshot.defaults import ITEMCF, MLP, MODEL_CHOICES, SEED, TOP_K
from earshot.operators import requests
from earshot.operators.comparison import recommend_per_model
from earshot.operators.itemcf import ItemCF
from earshot.operators.metadata import find_unindexed_items, with_song_metadata
from earshot.operators.mlp import MlpRecommender
from earshot.operators.recommender import Recommender
from earshot.session import run_concurrently
from earshot.sources.csv_files import write_csv
from earshot.sources.storage import join_path, materialize, write_table
from earshot.sources.weights import load_network

log = logging.getLogger(__name__)

RECOMMENDATIONS_FOLDER = "recommendations"
SONGS_FILE = "songs.csv"


def prepare_models(
    ratings: DataFrame,
    model_folder: str | None,
    choice: str = "both",
    reuse: bool = False,
) -> list[Recommender]:
    """Build the recommenders selected by `choice`: 'mlp', 'itemcf' or 'both'.

    Args:
        model_folder: path to the saved network; not required for 'itemcf'.
        reuse: materialize the item similarities, for models that will be applied more than once.
    """
    spark = ratings.sparkSession
    model_names = MODEL_CHOICES.get(choice.strip().lower())
    if model_names is None:
        raise ValueError(
            f"unknown model {choice!r}; choose from {', '.join(MODEL_CHOICES)}"
        )
    if MLP in model_names and model_folder is None:
        raise ValueError(f"the choice {choice!r} needs the folder of a saved network")
    builders = {
        MLP: lambda: MlpRecommender.of(load_network(spark, model_folder), ratings),
        ITEMCF: lambda: ItemCF.fit(ratings).stored() if reuse else ItemCF.fit(ratings),
    }
    return run_concurrently(spark, *(builders[name] for name in model_names))


def resolve_output_folder(output: str, base: str = ".") -> str:
    """Resolve a bare name under `<base>/recommendations`; return a path containing '/' unchanged."""
    return output if "/" in output else join_path(base, RECOMMENDATIONS_FOLDER, output)


def report_unindexed(rows: DataFrame, song_index: DataFrame) -> int:
    """Count the distinct items in `rows` missing from the song index, logging a warning if there are any."""
    count, min_item_id = (
        find_unindexed_items(rows, song_index)
        .agg(F.count("*"), F.min("item_id"))
        .first()
    )
    if count:
        log.warning(
            "%d items are missing from the song index, the lowest being %d",
            count,
            min_item_id,
        )
    return count


def recommend_songs(
    ratings: DataFrame,
    song_index: DataFrame,
    songs: DataFrame,
    model_folder: str | None,
    output: str,
    *,
    choice: str = "both",
    top_k: int = TOP_K,
    users: DataFrame | None = None,
    base: str = ".",
) -> DataFrame:
    """Write recommendations with song metadata to `songs.csv` in the resolved output folder and read them back.

    Columns: `user_id, model, rank, item_id, song_id, title, artist`. `users` defaults to all users
    in `ratings`.
    """
    models = prepare_models(ratings, model_folder, choice)
    target_users = (ratings if users is None else users).select("user_id").distinct()
    recs = materialize(
        recommend_per_model(models, target_users, top_k).drop("score"), "lists"
    )
    output_df, _ = run_concurrently(
        ratings.sparkSession,
        lambda: write_csv(
            with_song_metadata(recs, song_index, songs),
            join_path(resolve_output_folder(output, base), SONGS_FILE),
        ),
        partial(report_unindexed, recs, song_index),
    )
    return output_df


def serve(
    requests_df: DataFrame, ratings: DataFrame, model_folder: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write `answers.parquet` and `unanswered.parquet` for a batch of requests and read both back."""

    def write_responses() -> DataFrame:
        models = prepare_models(ratings, model_folder)
        return write_table(
            requests.serve_requests(requests_df, models),
            join_path(folder, "answers.parquet"),
        )

    write_rejected = partial(
        write_table,
        requests.find_invalid_requests(requests_df),
        join_path(folder, "unanswered.parquet"),
    )
    responses, rejected = run_concurrently(
        requests_df.sparkSession, write_responses, write_rejected
    )
    return responses, rejected


class SessionOutputs(NamedTuple):
    """Outputs of `run_sessions`, read back from storage.

    Attributes:
        accepted: valid requests, with their options and their specified or sampled (`picked`) user.
        histories: sampled listening history for each request, with song metadata and `history_size`.
        songs: recommendations for each request, with song metadata.
        unanswered: rejected requests with their original values and the rejection `reason`.
    """

    accepted: DataFrame
    histories: DataFrame
    songs: DataFrame
    unanswered: DataFrame

    def summary(self) -> DataFrame:
        """Return `request_id, picked, user_id, history, mlp_items, itemcf_items`, with null for unrequested models."""
        history_items = self.histories.selectExpr(
            "request_id", "'history' AS part", "item_id AS rank", "item_id"
        )
        grouped = history_items.union(
            self.songs.select("request_id", "model", "rank", "item_id")
        ).groupBy("request_id")
        col_names = {"history": "history", MLP: "mlp_items", ITEMCF: "itemcf_items"}
        exprs = {
            name: when(col("part") == part, struct("rank", "item_id"))
            for part, name in col_names.items()
        }
        item_lists = grouped.agg(
            *(
                sort_array(collect_list(exprs[name]))["item_id"].alias(name)
                for name in exprs
            )
        )
        choices = {
            part: [
                c for c, models in MODEL_CHOICES.items() if part in ("history", *models)
            ]
            for part in col_names
        }
        list_cols = (
            when(col("model").isin(choices[part]), coalesce(name, array())).alias(name)
            for part, name in col_names.items()
        )
        return self.accepted.join(item_lists, "request_id", "left").select(
            "request_id", "picked", "user_id", *list_cols
        )


def run_sessions(
    requests_df: DataFrame,
    ratings: DataFrame,
    song_index: DataFrame,
    songs: DataFrame,
    model_folder: str,
    folder: str,
    seed: int = SEED,
) -> SessionOutputs:
    """Sample a history and recommend with the requested models for each request's specified or random user.

    Writes `histories.parquet`, `songs.csv` and `unanswered.parquet` to `folder`, overwriting existing outputs.
    """
    spark = requests_df.sparkSession
    resolved, models = run_concurrently(
        spark,
        lambda: materialize(requests.resolve(requests_df, ratings, seed), "requests"),
        partial(prepare_models, ratings, model_folder),
    )
    accepted = requests.accepted(resolved)

    def write_histories() -> DataFrame:
        histories = with_song_metadata(
            requests.sample_request_histories(accepted, ratings, seed),
            song_index,
            songs,
        )
        return write_table(histories, join_path(folder, "histories.parquet"))

    def write_recommendations() -> DataFrame:
        recs = requests.serve_requests(accepted, models).select(
            "request_id", "user_id", "model", "rank", "item_id"
        )
        return write_csv(
            with_song_metadata(recs, song_index, songs), join_path(folder, SONGS_FILE)
        )

    rejected = resolved.join(accepted, "request_id", "left_anti").selectExpr(
        "request_id", "status AS reason"
    )
    write_rejected = partial(
        write_table,
        requests_df.join(rejected, "request_id"),
        join_path(folder, "unanswered.parquet"),
    )
    return SessionOutputs(
        accepted,
        *run_concurrently(
            spark, write_histories, write_recommendations, write_rejected
        ),
    )


def explain(
    ratings: DataFrame,
    song_index: DataFrame,
    songs: DataFrame,
    top_k: int = TOP_K,
    max_contributors: int = 3,
) -> DataFrame:
    """Return the history items that contribute most to each ItemCF recommendation with a positive score.

    Columns: `user_id, rank, item_id`, the contributor's rank (`place`) and id (`heard_item`), its
    `share` of the score, and its `heard_title` and `heard_artist`.
    """
    model = ItemCF.fit(ratings).stored()
    recs = materialize(
        model.recommend(model.histories.sizes(), top_k).filter("score > 0"), "lists"
    )
    contributors = model.reasons(recs, max_contributors).withColumnsRenamed(
        {"item_id": "offered", "heard_item": "item_id"}
    )
    return with_song_metadata(contributors, song_index, songs).selectExpr(
        "user_id",
        "rank",
        "offered AS item_id",
        "place",
        "item_id AS heard_item",
        "cosine / score AS share",
        "title AS heard_title",
        "artist AS heard_artist",
    )
