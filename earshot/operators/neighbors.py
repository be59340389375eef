"""Item-based nearest-neighbor recommendations, with cost linear in the number of user-item interactions.

`neighbors` always holds `item_id, similar_id, sim` rows, as returned by `similarity.top_k_similar_items`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    desc,
    explode,
    lit,
    size,
    struct,
    when,
)

from earshot.defaults import SCORE_DECIMALS, TOP_K
from earshot.functions.metrics import rounded_score_desc
from earshot.kernels import columns, sparse
from earshot.kernels.sparse import CooMatrix
from earshot.operators.histories import Histories
from earshot.operators.negatives import last_unheard
from earshot.operators.numbering import first_within
from earshot.operators.sharding import bucket, distribute_to_shards, in_tasks
from earshot.session import TaskLimits, task_count

NUM_NEIGHBORS = 50

# Minimum number of similarity terms needed to justify the overhead of another task.
_MIN_TERMS = 500_000

# Upper bound on the relative error between two sums of float32 cosine similarities.
_FLOAT32_TOLERANCE = 2.0**-22


class _NeighborCandidates(NamedTuple):
    """Unheard candidate items for a batch of users, taken from the neighbor lists of their heard items.

    Attributes:
        sums: a sparse user-item matrix of similarities summed over the neighbor lists. Each user's
            last few unheard items are always included, so that short results can be padded.
        ceilings: the score upper bound for each entry. Any truncated list that omits the item may
            have dropped a similarity as high as that list's minimum.
        unlisted: per user, the score upper bound for any item with no entry in `sums`.
    """

    user_ids: pa.ChunkedArray
    sums: CooMatrix
    ceilings: np.ndarray
    unlisted: np.ndarray


def recommend_from_neighbors(
    histories: Histories,
    neighbors: DataFrame,
    max_neighbors: int = NUM_NEIGHBORS,
    top_k: int = TOP_K,
    fill: bool = False,
) -> DataFrame:
    """Return each user's top unheard items as `user_id, rank, item_id, score` rows.

    An item's score is the sum of its cosine similarities to the heard items that list it as a neighbor.

    Args:
        max_neighbors: the maximum number of neighbors per item.
        fill: pad short results with the highest-id unheard items, at score 0.
    """
    edges = _build_neighbor_edges(histories, neighbors)
    select_top_k = partial(_select_top_k_candidates, top_k, fill)
    recs = _reduce_candidates(
        histories,
        edges,
        max_neighbors,
        top_k,
        select_top_k,
        "position int, score double, rank int",
    )
    if histories.split:
        recs = recs.unionByName(
            _recommend_from_split_histories(histories, edges, top_k, fill)
        )
    return histories.decode(recs, item_id="position").select(
        "user_id", "rank", "item_id", "score"
    )


def contenders(
    histories: Histories, neighbors: DataFrame, max_neighbors: int, top_k: int
) -> DataFrame:
    """Return `user_id, item_id` shortlists guaranteed to contain each user's exact top k.

    Uses the threshold argument of Fagin, Lotem and Naor (2001): summed neighbor similarities are a lower
    bound on a score, so any item whose upper bound is below the k-th highest lower bound can be pruned.
    Users get no rows if their unlisted items cannot all be pruned, or if their history is split.
    """
    # Cast to float32: bounds need little precision, and the replicated lists dominate the shuffle.
    edges = _build_neighbor_edges(histories, neighbors).withColumn(
        "sim", col("sim").cast("float")
    )
    shortlists = _reduce_candidates(
        histories,
        edges,
        max_neighbors,
        top_k,
        partial(_shortlist_candidates, top_k),
        "position int",
    )
    return histories.decode(shortlists, item_id="position")


def _is_unsplit_history() -> Column:
    return size("positions") == col("size")


def _build_neighbor_edges(histories: Histories, neighbors: DataFrame) -> DataFrame:
    encoded = histories.encode(
        neighbors, "item_id", "heard", uses=histories.partners()
    ).drop("item_id")
    encoded = histories.encode(
        encoded, "similar_id", "position", uses=histories.partners()
    )
    return encoded.select("heard", "position", "sim")


def _reduce_candidates(
    histories: Histories,
    edges: DataFrame,
    max_neighbors: int,
    top_k: int,
    reducer: Callable[[_NeighborCandidates], dict],
    schema: str,
) -> DataFrame:
    """Apply `reducer` to the candidates of unsplit histories. A shard's users share one copy of each neighbor list."""
    limits = TaskLimits.of(histories.spark)
    num_shards = task_count(
        histories.spark,
        histories.pairs * max_neighbors,
        _MIN_TERMS,
        2 * limits.cells_per_task,
    )
    users = histories.segments.filter(_is_unsplit_history()).select(
        "user_id", "positions"
    )
    users = users.withColumn("shard", bucket(num_shards, "user_id"))
    grouped_edges = edges.groupBy("heard").agg(
        collect_list(struct("position", "sim")).alias("list")
    )
    min_similarity = array_min("list.sim").cast("double")
    cutoff = when(
        size("list") >= max_neighbors, min_similarity + 10.0**-SCORE_DECIMALS
    ).otherwise(0.0)
    neighbor_lists = grouped_edges.select(
        "heard", "list.position", "list.sim", cutoff.alias("cut_off")
    )
    required_keys = users.select("shard", explode("positions").alias("heard"))
    sharded_lists = distribute_to_shards(
        neighbor_lists,
        required_keys,
        num_shards,
        fits=histories.items <= limits.items_per_task,
    )
    generate_batches = partial(_generate_candidates, histories.items, top_k)
    schema = f"user_id {dict(users.dtypes)['user_id']}, {schema}"
    return in_tasks(
        users,
        sharded_lists,
        "shard",
        num_shards,
        lambda _, *tables: map(reducer, generate_batches(*tables)),
        schema,
    )


def _generate_candidates(
    items: int, top_k: int, users: pa.Table, lists: pa.Table
) -> Iterator[_NeighborCandidates]:
    lists = lists.sort_by("heard")
    list_indices = columns.owners(lists["sim"])
    source_items = np.asarray(lists["heard"])[list_indices]
    cutoffs = np.asarray(lists["cut_off"])[list_indices]
    neighbor_items = columns.flat(lists["position"])
    similarities = columns.flat(lists["sim"])
    max_list_length = columns.lengths(lists["sim"]).max(initial=1)
    for batch in sparse.split_by_cost(
        columns.lengths(users["positions"]) * max_list_length + top_k
    ):
        histories = users["positions"][batch]
        user_indices = columns.owners(histories)
        heard = columns.flat(histories)
        starts, counts = sparse.find_key_runs(source_items, heard)
        edge_indices = sparse.spans(starts, counts)
        candidate_keys = (
            np.repeat(user_indices * items, counts) + neighbor_items[edge_indices]
        )
        padding_counts = np.minimum(columns.lengths(histories) + top_k, items)
        padding_keys = sparse.spans(
            np.arange(1, len(histories) + 1) * items - padding_counts, padding_counts
        )
        # Add -inf to heard items so that they are filtered out after summing.
        extra_terms = np.concatenate(
            [np.zeros(len(padding_keys)), np.full(len(heard), -np.inf)]
        )
        keys, sums, cutoff_sums = sparse.sum_by_key(
            np.concatenate(
                [candidate_keys, padding_keys, user_indices * items + heard]
            ),
            np.concatenate([similarities[edge_indices], extra_terms]),
            np.concatenate([cutoffs[edge_indices], extra_terms]),
        )
        is_unheard = sums >= 0
        scores = CooMatrix(*np.divmod(keys[is_unheard], items), sums[is_unheard])
        unlisted_bounds = np.bincount(
            user_indices[counts > 0], cutoffs[starts[counts > 0]], len(histories)
        )
        yield _NeighborCandidates(
            users["user_id"][batch],
            scores,
            scores.values + unlisted_bounds[scores.rows] - cutoff_sums[is_unheard],
            unlisted_bounds,
        )


def _select_top_k_candidates(
    top_k: int, fill: bool, reach: _NeighborCandidates
) -> dict:
    top_scores, ranks = sparse.top_k_sparse(
        reach.sums if fill else reach.sums.take(reach.sums.values > 0), top_k
    )
    return {
        "user_id": reach.user_ids.take(top_scores.rows),
        "position": top_scores.columns,
        "score": top_scores.values,
        "rank": ranks,
    }


def _shortlist_candidates(top_k: int, reach: _NeighborCandidates) -> dict:
    top_scores, ranks = sparse.top_k_sparse(reach.sums, top_k)
    thresholds = np.full(len(reach.unlisted), -3 * 10.0**-SCORE_DECIMALS)
    thresholds[top_scores.rows[ranks == top_k]] += top_scores.values[ranks == top_k] * (
        1 - _FLOAT32_TOLERANCE
    )
    can_prune_unlisted = (reach.unlisted == 0) | (reach.unlisted < thresholds)
    shortlist = reach.sums.take(
        can_prune_unlisted[reach.sums.rows]
        & (reach.ceilings >= thresholds[reach.sums.rows])
    )
    return {
        "user_id": reach.user_ids.take(shortlist.rows),
        "position": shortlist.columns,
    }


def _recommend_from_split_histories(
    histories: Histories, edges: DataFrame, top_k: int, fill: bool
) -> DataFrame:
    """Score histories too long for one task with a join and aggregation, distributing the work by item."""
    segments = histories.segments.filter(~_is_unsplit_history())
    pair_keys = ["user_id", "position"]
    heard = segments.select("user_id", explode("positions").alias("heard"))
    terms = heard.join(edges.hint("merge"), "heard").select(*pair_keys, "sim")
    if fill:
        terms = terms.union(
            last_unheard(histories, segments, top_k).select(*pair_keys, lit(0.0))
        )
    scores = terms.groupBy(*pair_keys).agg(F.sum("sim").alias("score"))
    unheard = scores.join(heard.toDF(*pair_keys), pair_keys, "left_anti")
    return first_within(
        unheard, "user_id", [rounded_score_desc("score"), desc("position")], top_k
    )
