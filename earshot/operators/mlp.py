"""MLP recommendations, scored over the full catalog or over a shortlist for each user cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    zeroifnull,
)

from earshot.defaults import MLP, SEED, TOP_K
from earshot.kernels import clusters, columns, dense, sparse
from earshot.operators.evaluation import Candidates
from earshot.operators.interactions import PAIR_KEYS
from earshot.operators.network import BLOCK, Network
from earshot.operators.recommender import (
    LEFT_OUT,
    ScoreBlock,
    TileGrid,
    Recommender,
    SizeEstimate,
    ScoringPlan,
)
from earshot.operators.sampling import sample_rows
from earshot.operators.sharding import PairWorkload, bucket, estimate_scoring_tasks
from earshot.operators.skew import lookup
from earshot.session import TaskLimits, run_concurrently, pieces
from earshot.sources.storage import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Number of user vectors sampled per cluster to fit the k-means centers.
_SAMPLE_PER_CLUSTER = 100


@dataclass(frozen=True)
class MlpRecommender(Recommender):
    """Recommender that scores items with a `Network`. Build it with `MlpRecommender.of`.

    Attributes:
        heard: the distinct `user_id, item_id` pairs to exclude from recommendations.
        catalog: the distinct `item_id`s eligible for recommendation.
    """

    network: Network
    heard: DataFrame
    catalog: DataFrame
    size: SizeEstimate

    name = MLP

    @classmethod
    def of(cls, network: Network, ratings: DataFrame) -> MlpRecommender:
        """Build a recommender over the items in `ratings`, excluding each user's existing interactions."""
        sizes = {
            "users": hll_sketch_estimate(hll_sketch_agg("user_id")),
            "pairs": F.count("*"),
        }
        (heard, sizes), (catalog, num_items) = run_concurrently(
            ratings.sparkSession,
            partial(
                materialize_measured,
                ratings.select(*PAIR_KEYS).distinct(),
                "heard",
                **sizes,
            ),
            partial(
                materialize_counted, ratings.select("item_id").distinct(), "catalog"
            ),
        )
        return cls(network, heard, catalog, SizeEstimate(items=num_items, **sizes))

    def score(self, pairs: DataFrame) -> DataFrame:
        return self.network.score(pairs)

    def for_users(self, users: DataFrame, count: int) -> MlpRecommender:
        heard = lookup(self.heard, users, "user_id", "left_semi", rescan=True)
        return replace(self, heard=heard, size=self.size.for_users(count))

    def _sweep(self, users: DataFrame) -> ScoringPlan:
        spark = users.sparkSession
        limits = TaskLimits.of(users.sparkSession)
        num_panels = pieces(self.size.items, limits.items_per_task)
        # A tile holds one vector per user and a full row per excluded pair.
        num_tiles = max(
            self.size.sweep_tasks(spark), pieces(self.size.pairs, limits.rows_per_task)
        )
        num_shards = max(
            pieces(num_tiles, num_panels),
            pieces(self.size.users, limits.users_per_task),
        )
        grid = TileGrid(num_shards, num_panels)
        panel = bucket(num_panels, "item_id")

        excluded_pairs = (
            self.heard.union(users.select(*PAIR_KEYS))
            if "item_id" in users.columns
            else self.heard
        )
        items = grid.for_items(
            self.catalog.join(self.network.song_vectors, "item_id", "left"), panel
        )
        return ScoringPlan(
            grid,
            grid.for_users(users.join(self.network.user_vectors, "user_id", "left")),
            items.unionByName(
                grid.for_pairs(excluded_pairs, panel), allowMissingColumns=True
            ),
            partial(_score_tile, self.network.layers, self.network.width),
        )

    def _with_item_ids(self, rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("item", "item_id")

    def recommend_from_shortlists(
        self,
        users: DataFrame,
        top_k: int = TOP_K,
        num_clusters: int = 64,
        shortlist_size: int | None = None,
        seed: int = SEED,
    ) -> DataFrame:
        """Approximate `recommend` by scoring only the top items for each user's nearest cluster center.

        This computes `num_clusters` scores per catalog item plus `shortlist_size` scores per user.
        All returned scores are exact. Users with fewer than `top_k` unheard items on their shortlist
        fall back to full-catalog scoring.

        Args:
            num_clusters: the number of k-means clusters of user vectors, fitted on 100 sampled users per cluster.
            shortlist_size: the number of items per shortlist; defaults to `150 + 5 * top_k`.
        """
        spark = users.sparkSession
        network = self.network
        shortlist_size = shortlist_size or 150 + 5 * top_k
        sample = sample_rows(
            network.user_vectors, num_clusters * _SAMPLE_PER_CLUSTER, seed
        ).toArrow()["vec"]
        centers = clusters.k_means(columns.matrix(sample, network.width), num_clusters)
        centers_df = spark.createDataFrame(
            pa.table({"user_id": range(len(centers)), "vec": columns.vectors(centers)})
        )
        size = SizeEstimate(len(centers), self.size.items, 0)
        center_recommender = MlpRecommender(
            replace(network, user_vectors=centers_df),
            self.heard.limit(0),
            self.catalog,
            size,
        )
        per_item = center_recommender.recommend(centers_df, shortlist_size).groupBy(
            "item_id"
        )
        shortlists = materialize(
            per_item.agg(collect_list("user_id").alias("groups")), "shortlists"
        )

        size = self.size._replace(items=min(shortlist_size, self.size.items))
        shortlist_recommender = _ShortlistRecommender(
            network, self.heard, shortlists, size, centers
        )
        recs = materialize(shortlist_recommender.recommend(users, top_k), "lists")
        complete_users = recs.filter(col("rank") == top_k).select("user_id")
        fallback_users, fallback_count = materialize_counted(
            users.join(complete_users, "user_id", "left_anti"), "unfilled"
        )
        return (
            recs.join(complete_users, "user_id").union(
                self.recommend(fallback_users, top_k)
            )
            if fallback_count
            else recs
        )


@dataclass(frozen=True)
class _ShortlistRecommender(MlpRecommender):
    """Recommends only catalog items whose `groups` column contains the user's nearest cluster."""

    centers: np.ndarray

    def _sweep(self, users: DataFrame) -> ScoringPlan:
        plan = super()._sweep(users)
        return plan._replace(
            bands=partial(_score_tile_by_cluster, plan.bands, self.centers)
        )


def build_network_ranker(candidates: Candidates) -> Callable[[Network], DataFrame]:
    """Return a function that computes the test items' `user_id, rank` rows for a given network.

    The candidates are materialized and measured once, then reused across calls.
    """
    if candidates.hot:
        workload = PairWorkload.of_stored(
            *materialize_counted(candidates.rows, "candidates")
        )
        return lambda network: candidates.test_ranks(lambda _: network.score(workload))
    candidate_lists, stats = materialize_measured(
        candidates.lists(),
        "candidates",
        pairs=zeroifnull(F.sum(F.size("items"))),
        lowest=zeroifnull(F.min(array_min("items"))),
        highest=zeroifnull(F.max(array_max("items"))),
    )
    # The lists are shuffled for every network, so downcast the ids to the narrowest type that fits.
    bits = max(stats["highest"], ~stats["lowest"]).bit_length()
    id_type = "smallint" if bits < 16 else "int" if bits < 32 else "bigint"
    candidate_lists = candidate_lists.withColumn(
        "items", col("items").cast(f"array<{id_type}>")
    )
    return lambda network: network.rank_in_lists(
        candidate_lists,
        estimate_scoring_tasks(candidate_lists.sparkSession, stats["pairs"]),
    )


def _score_tile_by_cluster(
    bands: Callable, centers: np.ndarray, panel: int, users: pa.Table, rows: pa.Table
) -> Iterator[ScoreBlock]:
    user_clusters = clusters.assign_clusters(
        columns.matrix(users["vec"], centers.shape[1]), centers
    )
    excluded_pairs = rows.filter(rows["user_id"].is_valid())
    item_indices = columns.owners(rows["groups"])
    item_clusters = columns.flat(rows["groups"])
    for cluster_id in np.unique(user_clusters):
        cluster_users = users.filter(user_clusters == cluster_id)
        cluster_exclusions = excluded_pairs.filter(
            pc.is_in(excluded_pairs["user_id"], cluster_users["user_id"])
        )
        yield from bands(
            panel,
            cluster_users,
            pa.concat_tables(
                [
                    rows.take(item_indices[item_clusters == cluster_id]),
                    cluster_exclusions,
                ]
            ),
        )


def _score_tile(
    layers: dense.Layers, width: int, _: int, users: pa.Table, rows: pa.Table
) -> Iterator[ScoreBlock]:
    """Score one tile. `rows` holds the panel's items (with null `user_id`) and the pairs to exclude."""
    items = rows.filter(rows["user_id"].is_null()).sort_by("item_id")
    if not items.num_rows:
        return
    indices = {
        key: pc.index_in(rows[key], table[key])
        for key, table in (("user_id", users), ("item_id", items))
    }
    excluded_users, excluded_items = map(
        np.asarray, pa.table(indices).drop_null().sort_by("user_id").columns
    )
    user_preacts, item_preacts = dense.compute_preactivations(
        *(columns.matrix(table["vec"], width) for table in (users, items)), layers
    )
    has_user_vector = columns.lengths(users["vec"]) > 0
    has_item_vector = columns.lengths(items["vec"]) > 0
    for batch in sparse.split_by_cost(np.full(users.num_rows, items.num_rows)):
        scores = dense.score_all_pairs(
            user_preacts[:, batch], item_preacts, layers, 2 * BLOCK
        )
        scores *= has_user_vector[batch, None] & has_item_vector
        batch_exclusions = slice(
            *np.searchsorted(excluded_users, [batch.start, batch.stop])
        )
        scores[
            excluded_users[batch_exclusions] - batch.start,
            excluded_items[batch_exclusions],
        ] = LEFT_OUT
        yield ScoreBlock(users[batch], np.asarray(items["item_id"]), scores)
