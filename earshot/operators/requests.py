"""Recommendation requests: option normalization, user assignment and serving."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from earshot.defaults import HISTORY_LIMIT, MODEL_CHOICES, SEED, TOP_K
from earshot.functions.arrays import indices, collect_ordered_list
from earshot.functions.draws import uniform_int, seeded_hash, with_random_subset
from earshot.operators.interactions import get_history_items, filter_users_by_activity
from earshot.operators.numbering import number_rows
from earshot.operators.recommender import Recommender
from earshot.operators.skew import lookup
from earshot.sources.storage import materialize


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill missing options with defaults and normalize `model` to 'mlp', 'itemcf', 'both' or, if unknown, null."""
    normalized_model = coalesce(nullif(lower(trim("model")), lit("")), lit("both"))
    return requests.withColumns(
        {
            "model": when(normalized_model.isin(*MODEL_CHOICES), normalized_model),
            "top_k": coalesce("top_k", lit(TOP_K)),
            "history_limit": coalesce("history_limit", lit(HISTORY_LIMIT)),
        }
    )


def resolve(requests: DataFrame, ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply defaults, add a `status`, and assign a random `picked_user` to valid requests without a user.

    The status is 'bad_model', 'bad_number', 'named', 'no_user' (no eligible users) or 'picked'.
    Users are sampled uniformly from the moderately active ones, independently for each request.
    """
    eligible_users = filter_users_by_activity(ratings).select(
        col("user_id").alias("picked_user")
    )
    indexed_users, num_users = number_rows(eligible_users, ["picked_user"], "choice")
    status = (
        when(isnull("model"), "bad_model")
        .when((col("top_k") < 1) | (col("history_limit") < 0), "bad_number")
        .when(isnotnull("user_id"), "named")
        .otherwise("picked" if num_users else "no_user")
    )
    user_index = when(
        status == "picked",
        uniform_int(seeded_hash(seed, "request", "request_id"), lit(num_users)),
    )
    validated = with_defaults(requests).select(
        "request_id",
        "user_id",
        "model",
        "top_k",
        "history_limit",
        status.alias("status"),
        user_index.alias("choice"),
    )
    return lookup(validated, indexed_users, "choice", rescan=True).drop("choice")


def accepted(resolved: DataFrame) -> DataFrame:
    """Return valid requests with the explicit or sampled user as `user_id`; `picked` flags sampled users."""
    valid_requests = resolved.filter(col("status").isin("named", "picked"))
    user_id = coalesce("user_id", "picked_user").alias("user_id")
    is_picked = (col("status") == "picked").alias("picked")
    return valid_requests.select(
        "request_id", is_picked, user_id, "model", "top_k", "history_limit"
    )


def sample_request_histories(
    requests: DataFrame, ratings: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample up to `history_limit` history items for each materialized, accepted request.

    Returns `request_id, user_id, history_size, item_id`. Each request samples its own positions in
    the user's history and joins only those, so neither a long history nor another request's high
    limit adds to its cost.
    """
    user_ratings = lookup(
        ratings,
        requests.select("user_id").distinct(),
        "user_id",
        "left_semi",
        rescan=True,
    )
    history_items = materialize(
        get_history_items(user_ratings).select("user_id", "place", "item_id"),
        "histories",
    )
    history_sizes = materialize(
        history_items.groupBy("user_id").agg(count("*").alias("history_size")), "sizes"
    )
    with_sizes = lookup(requests, history_sizes, "user_id", "inner", rescan=True)
    request_hash = seeded_hash(seed, "history", "request_id")
    sampled = with_random_subset(
        with_sizes, "places", request_hash, col("history_size"), col("history_limit")
    )
    positions = sampled.select(
        "request_id", "user_id", "history_size", explode_outer("places").alias("place")
    ).dropna()
    sampled_items = lookup(
        positions.withColumn("place", col("place") + 1),
        history_items,
        ["user_id", "place"],
        "inner",
        rescan=True,
    )
    return sampled_items.drop("place")


def _rejection_reason() -> Column:
    return (
        when(isnull("model"), "bad_model")
        .when(col("top_k") < 1, "bad_top_k")
        .when(isnull("user_id"), "no_user")
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their original values and a rejection `reason`."""
    normalized = with_defaults(requests.withColumn("typed", struct("*")))
    return normalized.select("typed.*", _rejection_reason().alias("reason")).filter(
        isnotnull("reason")
    )


def explode_requests_by_model(requests: DataFrame) -> DataFrame:
    """Return one `request_id, user_id, top_k, model` row per valid request and requested model."""
    models_by_choice = create_map(
        *(
            lit(arg)
            for choice, names in MODEL_CHOICES.items()
            for arg in (choice, list(names))
        )
    )
    valid_requests = with_defaults(requests).filter(_rejection_reason().isNull())
    return valid_requests.select(
        "request_id",
        "user_id",
        "top_k",
        explode(models_by_choice[col("model")]).alias("model"),
    )


def serve_requests(requests: DataFrame, models: Sequence[Recommender]) -> DataFrame:
    """Return recommendations for every valid request as `request_id, model, rank, user_id, item_id, score`.

    Each model ranks items once per user, using the largest `top_k` among that user's requests.
    Each request then joins only the ranks it needs.
    """
    model_requests = explode_requests_by_model(requests)

    def recommend_with(model: Recommender) -> DataFrame:
        users = (
            model_requests.filter(col("model") == model.name)
            .groupBy("user_id")
            .agg(F.max("top_k").alias("top_k"))
        )
        return model.recommend(users, col("top_k")).withColumn("model", lit(model.name))

    ranked = materialize(reduce(DataFrame.union, map(recommend_with, models)), "lists")
    capped_top_k = least("top_k", lit(max(model.size.items for model in models)))
    requested_ranks = model_requests.withColumn(
        "rank", explode(indices(capped_top_k))
    ).withColumn("rank", col("rank") + 1)
    responses = lookup(
        requested_ranks, ranked, ["user_id", "model", "rank"], "inner", rescan=True
    )
    return responses.select(
        "request_id", "model", "rank", "user_id", "item_id", "score"
    )


def serve_requests_as_lists(
    requests: DataFrame, models: Sequence[Recommender]
) -> DataFrame:
    """Return `request_id, model, items` with items in rank order; empty if the user has no unseen items."""
    items = collect_ordered_list("item_id", by="rank")
    item_lists = (
        serve_requests(requests, models)
        .groupBy("request_id", "model")
        .agg(items.alias("items"))
    )
    responses = explode_requests_by_model(requests).join(
        item_lists, ["request_id", "model"], "left"
    )
    return responses.select(
        "request_id", "model", coalesce("items", array()).alias("items")
    )
