"""Shared base for both models: pair scoring and tiled scoring of the full catalog.

Full-catalog scoring (a sweep) partitions users into shards and items into panels. Each task scores
one tile, a shard against a panel, in dense blocks and reduces each block immediately, so the
user-item cross join is never materialized in Spark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull
from pyspark.sql.types import StructType

from earshot.defaults import TOP_K
from earshot.functions.metrics import rounded_score_desc
from earshot.kernels import sparse
from earshot.operators.numbering import first_within
from earshot.operators.sharding import (
    Task,
    bucket,
    distribute_to_shards,
    in_tasks,
    replicate,
)
from earshot.operators.skew import is_broadcastable
from earshot.session import TaskLimits, pieces, task_count
from earshot.sources.storage import materialize, materialize_counted

# Sentinel for items that must not be recommended to a user. Real scores are never negative.
LEFT_OUT = -1.0

# Minimum scores per task; below this, task overhead outweighs the added parallelism.
_LEAST_SCORES = 250_000


class SizeEstimate(NamedTuple):
    """Approximate user, item and interaction counts for a model. Used only to size the tiles."""

    users: int
    items: int
    pairs: int

    def for_users(self, users: int) -> SizeEstimate:
        return SizeEstimate(
            users,
            self.items,
            min(self.pairs, users * pieces(self.pairs, max(self.users, 1))),
        )

    def least_shards(self, spark: SparkSession) -> int:
        """Return the minimum shard count for user histories, which are far more compact than rows, to fit a task."""
        return pieces(self.pairs, 4 * TaskLimits.of(spark).rows_per_task)

    def sweep_tasks(self, spark: SparkSession) -> int:
        """Return the task count that keeps scores, user histories and result lists within per-task limits."""
        limits = TaskLimits.of(spark)
        scoring_tasks = task_count(
            spark, self.users * self.items, _LEAST_SCORES, limits.scores_per_task
        )
        return max(
            scoring_tasks,
            self.least_shards(spark),
            pieces(self.users, 4 * limits.users_per_task),
        )


class ScoreBlock(NamedTuple):
    """A dense score matrix with one row per user and one column per panel item. `items` is sorted ascending."""

    users: pa.Table
    items: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class TileGrid:
    """A grid of user shards by item panels. Its methods route rows to tiles by adding a `tile` column."""

    shards: int
    panels: int

    def _tile(self, rows: DataFrame, shard: Column, panel: Column) -> DataFrame:
        return rows.withColumn("tile", shard * self.panels + panel).drop(
            "shard", "panel"
        )

    def for_users(self, rows: DataFrame) -> DataFrame:
        return self._tile(
            replicate(rows, self.panels, "panel"),
            bucket(self.shards, "user_id"),
            col("panel"),
        )

    def for_items(self, rows: DataFrame, panel: Column) -> DataFrame:
        return self._tile(replicate(rows, self.shards, "shard"), col("shard"), panel)

    def for_needs(
        self, rows: DataFrame, required_keys: DataFrame, panel: Column
    ) -> DataFrame:
        """Like `for_items`, but send a shard only the keys its users have in `required_keys` (`user_id, <key>`)."""
        shard_keys = required_keys.withColumn(
            "shard", bucket(self.shards, "user_id")
        ).drop("user_id")
        return self._tile(
            distribute_to_shards(rows, shard_keys, self.shards, fits=False),
            col("shard"),
            panel,
        )

    def for_pairs(self, rows: DataFrame, panel: Column) -> DataFrame:
        return self._tile(rows, bucket(self.shards, "user_id"), panel)

    def apply(
        self, left: DataFrame, right: DataFrame, task: Task, schema: StructType | str
    ) -> DataFrame:
        """Run `task(panel, left rows, right rows)` on every tile that has left rows."""
        num_panels = self.panels
        num_tiles = self.shards * self.panels
        return in_tasks(
            left,
            right,
            "tile",
            num_tiles,
            lambda tile, *rows: task(tile % num_panels, *rows),
            schema,
        )


class ScoringPlan(NamedTuple):
    """A full-catalog scoring plan: the tiled inputs and the function that yields a tile's score blocks."""

    grid: TileGrid
    users: DataFrame
    items: DataFrame
    bands: Callable[[int, pa.Table, pa.Table], Iterator[ScoreBlock]]

    def reduce(self, reducer: Callable[[ScoreBlock], dict], columns: str) -> DataFrame:
        """Apply `reducer` to every score block and return its output as `user_id` and `columns`."""
        score_tile = self.bands
        schema = f"user_id {dict(self.users.dtypes)['user_id']}, {columns}"
        return self.grid.apply(
            self.users,
            self.items,
            lambda *tile: map(reducer, score_tile(*tile)),
            schema,
        )


class Recommender(ABC):
    """A fitted model and the user histories used to exclude already seen items from recommendations."""

    name: str
    size: SizeEstimate

    @abstractmethod
    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a `score` to distinct `user_id, item_id` rows; 0 where the model has insufficient data."""

    @abstractmethod
    def for_users(self, users: DataFrame, count: int) -> Recommender:
        """Return the same model with its histories filtered to the given `count` distinct users."""

    @abstractmethod
    def _sweep(self, users: DataFrame) -> ScoringPlan:
        """Plan the scoring of all unseen items for distinct users, excluding each user's `item_id` if present."""

    @abstractmethod
    def _with_item_ids(self, rows: DataFrame) -> DataFrame:
        """Replace the `item` key used in score blocks with `item_id`."""

    def recommend(self, users: DataFrame, top_k: int | Column = TOP_K) -> DataFrame:
        """Return the top unseen items for distinct users as `user_id, rank, item_id, score`.

        Ties go to the higher item id. Short lists are padded with zero-score items, including for
        unknown users. `top_k` may vary by user.
        """
        return self.recommend_by_sweep(users, top_k)

    def recommend_by_sweep(
        self, users: DataFrame, top_k: int | Column = TOP_K
    ) -> DataFrame:
        """Implement `recommend` by scoring the full catalog for each user."""
        users = users.select("user_id", lit(top_k).cast("int").alias("depth"))
        plan = self._sized_sweep(users)
        ranked = plan.reduce(
            _select_top_k_items, "depth int, rank int, item bigint, score double"
        )
        if plan.grid.panels > 1:
            # Spark can only apply the per-group limit before the shuffle if it is a constant.
            max_k = (
                top_k
                if isinstance(top_k, int)
                else users.agg(zeroifnull(F.max("depth"))).first()[0]
            )
            ranked = first_within(
                ranked, "user_id", [rounded_score_desc("score"), desc("item")], max_k
            ).filter("rank <= depth")
        return self._with_item_ids(ranked).select("user_id", "rank", "item_id", "score")

    def catalog_ranks(self, test: DataFrame) -> DataFrame:
        """Rank each user's test item against all other unseen items, last among ties. Returns `user_id, rivals, rank`."""
        targets = materialize(self.score(test.select("user_id", "item_id")), "targets")
        counts = self._sized_sweep(targets).reduce(
            _count_competing_items, "rivals bigint, ahead bigint"
        )
        padded_counts = counts.union(targets.select("user_id", lit(0), lit(0)))
        return padded_counts.groupBy("user_id").agg(
            F.sum("rivals").alias("rivals"), (F.sum("ahead") + 1).alias("rank")
        )

    def _sized_sweep(self, users: DataFrame) -> ScoringPlan:
        """Plan scoring. Unless the job fits one wave of tasks, count the users and shuffle only their histories."""
        spark = users.sparkSession
        if self.size.sweep_tasks(
            spark
        ) <= spark.sparkContext.defaultParallelism and is_broadcastable(users):
            return self._sweep(users)
        users, count = materialize_counted(users, "users")
        return self.for_users(users.select("user_id"), count)._sweep(users)


def _select_top_k_items(band: ScoreBlock) -> dict:
    k_per_user = np.asarray(band.users["depth"])
    top_entries, ranks = sparse.top_k_dense(band.scores, max(int(k_per_user.max()), 1))
    within_limit = ranks <= k_per_user[top_entries.rows]
    top_entries = top_entries.take(within_limit)
    return {
        "user_id": band.users["user_id"].take(top_entries.rows),
        "depth": k_per_user[top_entries.rows],
        "rank": ranks[within_limit],
        "item": band.items[top_entries.columns],
        "score": top_entries.values,
    }


def _count_competing_items(band: ScoreBlock) -> dict:
    target_scores = sparse.quantize_scores(np.asarray(band.users["score"]))
    return {
        "user_id": band.users["user_id"],
        "rivals": (band.scores != LEFT_OUT).sum(axis=1),
        "ahead": (sparse.quantize_scores(band.scores) >= target_scores[:, None]).sum(
            axis=1
        ),
    }
