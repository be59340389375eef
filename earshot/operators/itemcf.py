"""Item-based collaborative filtering: score an item by summing its cosine similarities to a user's other items.

The model is a sparse symmetric matrix indexed by items followed by heavy users. Item-item entries
hold the regular users' contribution to cosine similarity, and entries between an item and a heavy
user hold that user's normalized weight. Multiplying a history by the matrix gives partial scores
and the user's overlap with each heavy user; multiplying those overlaps by the matrix gives the
remainder of each score. Item pairs are never generated for heavy users, and overlaps are only
computed within a task, for one block of users at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from earshot.defaults import ITEMCF, TOP_K
from earshot.functions.metrics import rounded_score_desc
from earshot.kernels import columns, sparse
from earshot.kernels.sparse import CooMatrix
from earshot.operators.cooccurrence import (
    CellFilter,
    cosine_sums,
    dot_products,
    is_wide,
    explode_packets,
)
from earshot.operators.histories import Histories, build_histories
from earshot.operators.interactions import PAIR_KEYS
from earshot.operators.neighbors import contenders
from earshot.operators.numbering import first_within, number_rows
from earshot.operators.recommender import (
    LEFT_OUT,
    ScoreBlock,
    TileGrid,
    Recommender,
    SizeEstimate,
    ScoringPlan,
)
from earshot.operators.sharding import PairWorkload, bucket, in_tasks, replicate
from earshot.operators.similarity import (
    top_k_similar_items,
    add_heavy_user_dot_products,
)
from earshot.operators.skew import HotKeys, lookup
from earshot.session import TaskLimits, run_concurrently, pieces
from earshot.sources.storage import materialize, materialize_counted

# Matrix rows are replicated per user shard, and histories per column panel. A matrix much larger than
# the histories is therefore split into at least this many panels, which reduces the shard count.
_LEAST_PANELS = 4

# Maximum number of panels each history is replicated to when scoring selected pairs per user.
_MOST_COPIES = 128

# Panel count at which shuffling a wide matrix costs more than computing it in the tasks that use it.
_BULKY_PANELS = 8

# In each partition, `monotonically_increasing_id` starts at a multiple of this value.
_ID_BLOCK = 2**33

# User-item pairs per item at which a shard needs nearly every matrix row, so pruning is not worthwhile.
_NEEDS_ALL_ROWS = 4

# Full-catalog scores per item pair in the model above which pruning candidates first is cheaper.
_SWEEP_BUDGET = 350

# Neighbor list growth factor for users whose top-k could not be resolved with shorter lists.
_LIST_GROWTH = 4


class HeavyUserFactors(NamedTuple):
    """Heavy users' normalized weights as sparse blocks, by user and panel (`rows`) and by item (`holders`)."""

    rows: DataFrame
    holders: DataFrame

    @classmethod
    def of(cls, histories: Histories, panels: int) -> HeavyUserFactors:
        cells = _build_heavy_user_cells(histories)
        rows = _pack_cells(
            cells.withColumn("panel", col("column") % panels), "panel", "row"
        )
        return cls(rows, _pack_cells(cells.toDF("column", "row", "value"), "row"))


@dataclass(frozen=True)
class ItemCF(Recommender):
    """A fitted item-based collaborative filtering model. Create one with `ItemCF.fit`.

    Attributes:
        histories: the training histories.
        segments: the history segments of the users to score.
        matrix: the item-item entries, as sparse blocks keyed by row and panel.
        collectors: the heavy-user entries, or None if there are no heavy users.
    """

    histories: Histories
    segments: DataFrame
    size: SizeEstimate
    matrix: DataFrame
    panels: int
    collectors: HeavyUserFactors | None
    is_stored: bool = False

    name = ITEMCF

    @classmethod
    def fit(cls, ratings: DataFrame | Histories) -> ItemCF:
        """Fit the model to `user_id, item_id` rows. Item vectors hold interaction counts per user."""
        histories = (
            ratings if isinstance(ratings, Histories) else build_histories(ratings)
        )
        return cls._in_panels(histories, _panel_count(histories))

    @classmethod
    def _in_panels(cls, histories: Histories, panels: int) -> ItemCF:
        matrix = dot_products(
            histories, "loadings", CellFilter(collectors=False), panels
        )
        heavy_user_factors = (
            HeavyUserFactors.of(histories, panels) if histories.collected else None
        )
        size = SizeEstimate(histories.users, histories.items, histories.pairs)
        return cls(
            histories, histories.segments, size, matrix, panels, heavy_user_factors
        )

    def stored(self) -> ItemCF:
        """Return the model with its matrix materialized in scratch space for reuse."""
        return (
            self
            if self.is_stored
            else replace(
                self, matrix=materialize(self.matrix, "similarity"), is_stored=True
            )
        )

    def for_users(self, users: DataFrame, count: int) -> ItemCF:
        segments = self.segments.join(users, "user_id", "left_semi")
        return replace(self, segments=segments, size=self.size.for_users(count))

    def recommend(self, users: DataFrame, top_k: int | Column = TOP_K) -> DataFrame:
        """See `Recommender.recommend`. Uses the cheaper of two strategies that return the same rows."""
        if isinstance(top_k, int) and not self._can_sweep(self.size.users):
            users, num_users = materialize_counted(users.select("user_id"), "users")
            if not self._can_sweep(num_users):
                return self.recommend_by_bounds(users, top_k)
        return self.recommend_by_sweep(users, top_k)

    def _can_sweep(self, users: int) -> bool:
        return users * self.size.items <= _SWEEP_BUDGET * (
            self.histories.item_pairs + self.histories.pairs
        )

    def recommend_by_bounds(
        self, users: DataFrame, top_k: int = TOP_K, length: int | None = None
    ) -> DataFrame:
        """Recommend with candidate pruning, so cost scales with observed pairs rather than users times items.

        Neighbor lists of `length` items leave most users with a few candidates, which are scored exactly.
        Unresolved users are retried with longer lists until scoring the full catalog for them is cheaper.
        """
        if not self.histories.positional:
            recommendations = replace(
                self, histories=self.histories.by_position()
            ).recommend_by_bounds(users, top_k, length)
            decoded = self._with_item_ids(
                recommendations.withColumnRenamed("item_id", "item")
            )
            return decoded.select("user_id", "rank", "item_id", "score")
        histories, length = self.histories, length or 100 + 5 * top_k
        user_histories = replace(
            histories, segments=histories.segments.join(users, "user_id", "left_semi")
        )

        def select_candidates() -> DataFrame:
            return materialize(
                contenders(
                    user_histories,
                    top_k_similar_items(histories, length),
                    length,
                    top_k,
                ),
                "contenders",
            )

        model, candidates = (
            (self, select_candidates())
            if self._is_bulky
            else run_concurrently(histories.spark, self.stored, select_candidates)
        )
        top_items = first_within(
            model.score(candidates),
            "user_id",
            [rounded_score_desc("score"), desc("item_id")],
            top_k,
        )
        unresolved = users.select("user_id").join(
            candidates.select("user_id").distinct(), "user_id", "left_anti"
        )
        (remaining_users, num_remaining), next_length = (
            materialize_counted(unresolved, "unsettled"),
            _LIST_GROWTH * length,
        )
        if (
            self._can_sweep(num_remaining)
            or next_length * histories.pairs >= histories.items * histories.users
        ):
            return model.recommend_by_sweep(remaining_users, top_k).unionByName(
                top_items
            )
        return model.recommend_by_bounds(
            remaining_users, top_k, next_length
        ).unionByName(top_items)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a `score` column to distinct `user_id, item_id` rows, excluding each item's self-similarity."""
        workload = PairWorkload.of(pairs)
        if self._is_bulky and not (workload.hot or self.histories.split):
            return self._score_in_place(workload)
        if self.panels > _MOST_COPIES or workload.hot or self.histories.split:
            scores = (
                self._terms(workload.rows)
                .groupBy(*PAIR_KEYS)
                .agg(F.sum("cosine").alias("score"))
            )
            return workload.rows.join(scores, PAIR_KEYS, "left").fillna({"score": 0.0})
        # Extra shards would each need a copy of the matrix. Narrower panels reduce both pairs and cells per tile.
        return self._narrowed(workload.parts)._score_in_tiles(
            workload, self._grid(workload.tasks).shards
        )

    def _narrowed(self, parts: int) -> ItemCF:
        """Return the model with each panel split into up to `parts`. A materialized matrix keeps its panels."""
        panels = min(parts * self.panels, self.histories.items, _MOST_COPIES)
        if self.is_stored or panels <= self.panels:
            return self
        return replace(
            self._in_panels(self.histories, panels),
            segments=self.segments,
            size=self.size,
        )

    def _score_in_tiles(self, workload: PairWorkload, shards: int) -> DataFrame:
        """Score pairs in tiles, each combining one matrix panel with one shard of the histories."""
        grid = TileGrid(shards, self.panels)
        profiles = self._profiles()
        model = grid.for_users(profiles).unionByName(
            self._rows_for(grid, profiles), allowMissingColumns=True
        )
        encoded = self.histories.encode(
            workload.rows, "item_id", "column", "left", rescan=True
        )
        tiled_pairs = grid.for_pairs(
            encoded,
            coalesce(col("column") % self.panels, bucket(self.panels, "item_id")),
        )
        return grid.apply(
            tiled_pairs,
            model,
            partial(_score_tile_pairs, self.histories.items, self.panels),
            workload.scored_schema(),
        )

    @property
    def _is_bulky(self) -> bool:
        return (
            self.panels >= _BULKY_PANELS
            and is_wide(self.histories)
            and not self.is_stored
        )

    def _score_in_place(self, workload: PairWorkload) -> DataFrame:
        """Score pairs without shuffling the matrix, sending each history only to the requested items' tiles."""
        histories = self.histories
        encoded = histories.encode(
            workload.rows, "item_id", "column", "left", rescan=True
        )
        sorted_pairs = encoded.repartition(
            workload.tasks, "user_id"
        ).sortWithinPartitions("user_id")
        indexed_pairs, num_pairs = materialize_counted(
            sorted_pairs.withColumn("_number", monotonically_increasing_id()), "asked"
        )
        items_by_user = indexed_pairs.filter(isnotnull("column")).groupBy("user_id")
        items_by_user = items_by_user.agg(
            expr("collect_list(struct(column, double(_number) AS number)) AS list")
        )
        queries = items_by_user.join(self._profiles(), "user_id").selectExpr(
            "list.column AS left_positions",
            "list.number AS left_values",
            "positions",
            "array_repeat(1D, size(positions)) AS values",
        )
        partial_scores = cosine_sums(
            histories,
            queries,
            num_pairs * self.size.pairs / max(self.size.users, 1),
            _ID_BLOCK,
        )
        pair_blocks = indexed_pairs.drop("column").withColumn(
            "block", expr(f"int(_number DIV {_ID_BLOCK})")
        )
        scored = in_tasks(
            pair_blocks,
            partial_scores,
            "block",
            workload.tasks,
            _sum_partial_scores,
            workload.scored_schema(),
        )
        if not self.collectors:
            return scored
        panels = pieces(
            histories.collected, TaskLimits.of(histories.spark).cells_per_task
        )
        empty_matrix = self.matrix.limit(0)
        heavy_user_factors = HeavyUserFactors.of(histories, panels)
        heavy_user_model = replace(
            self,
            matrix=empty_matrix,
            panels=panels,
            collectors=heavy_user_factors,
            is_stored=True,
        )
        combined = heavy_user_model.score(
            scored.withColumnRenamed("score", "_ordinary")
        )
        return combined.withColumn("score", col("score") + col("_ordinary")).drop(
            "_ordinary"
        )

    def reasons(self, pairs: DataFrame, count: int) -> DataFrame:
        """Return the `count` history items that contribute most to each pair's score.

        `pairs` must contain materialized, distinct `user_id, item_id` rows. Adds `place`, `heard_item`
        and its `cosine`, which is always positive. Ties go to the higher item id.
        """
        terms = (
            self._terms(pairs)
            .filter("cosine > 0")
            .withColumn("pair", struct(*PAIR_KEYS))
        )
        top_terms = first_within(
            terms, "pair", [rounded_score_desc("cosine"), desc("row")], count, "place"
        )
        return self.histories.decode(
            top_terms.select(*pairs.columns, "place", "row", "cosine"), heard_item="row"
        )

    def _terms(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to every other item in the user's history (`row`) and add their `cosine` similarity.

        Salted joins limit each task to a history segment or a share of one cell's users, regardless of skew.
        """
        cell_keys = ["row", "column"]
        encoded = self.histories.encode(pairs, "item_id", "column", rescan=True)
        joined = lookup(
            encoded, self.segments.select("user_id", "positions"), "user_id", "inner"
        )
        item_pairs = (
            joined.withColumn("row", explode("positions"))
            .drop("positions")
            .filter("row != column")
        )
        cell_counts = materialize(item_pairs.groupBy(*cell_keys).count(), "cells")
        if self.collectors:
            heavy_user_weights = self.collectors.holders.select(
                "row", arrays_zip("columns", "values")
            )
            cells = add_heavy_user_dot_products(
                cell_counts, cell_keys, heavy_user_weights
            )
        else:
            cells = cell_counts.withColumn("collected", lit(0.0))
        cosine = (col("collected") + zeroifnull("value")).alias("cosine")
        similarities = cells.join(
            explode_packets(self.matrix).hint("merge"), cell_keys, "left"
        ).select(*cell_keys, cosine)
        return lookup(
            item_pairs,
            similarities,
            cell_keys,
            "inner",
            hot=partial(HotKeys.counted, cell_counts, cell_keys, col("count")),
        )

    def _profiles(self) -> DataFrame:
        """Return `user_id, positions` for single-segment histories."""
        return self.segments.filter(F.size("positions") == col("size")).select(
            "user_id", "positions"
        )

    def _grid(self, num_tiles: int) -> TileGrid:
        histories = self.histories
        shards = self.size.least_shards(self.histories.spark)
        max_cells = TaskLimits.of(histories.spark).cells_per_task
        if histories.collected > max_cells:
            # Heavy-user weights for a shard's items are replicated to each of its tiles and must fit in one task.
            shards = max(
                shards,
                pieces(
                    self.size.pairs * histories.collected / histories.collector_size,
                    max_cells,
                ),
            )
        return TileGrid(max(pieces(num_tiles, self.panels), shards), self.panels)

    def _rows_for(self, grid: TileGrid, profiles: DataFrame) -> DataFrame:
        """Return each tile's panel of the heavy-user rows and of the item rows its profiles reference."""
        panel, sparse_blocks = col("panel"), self.matrix
        required_rows = profiles.select("user_id", explode("positions").alias("row"))
        if self._is_bulky and self.size.pairs < _NEEDS_ALL_ROWS * self.size.items:
            distinct_rows = materialize(required_rows.select("row").distinct(), "rows")
            sparse_blocks = dot_products(
                self.histories,
                "loadings",
                CellFilter(collectors=False),
                self.panels,
                distinct_rows,
            )
        if self.collectors:
            sparse_blocks = sparse_blocks.unionByName(
                replicate(self.collectors.holders, self.panels, "panel")
            )
        if (
            grid.shards == 1
            or self.size.pairs >= _NEEDS_ALL_ROWS * grid.shards * self.size.items
        ):
            tiled = grid.for_items(sparse_blocks, panel)
        else:
            tiled = grid.for_needs(sparse_blocks, required_rows, panel)
        return (
            tiled.unionByName(grid.for_items(self.collectors.rows, panel))
            if self.collectors
            else tiled
        )

    def _split_scores(self) -> DataFrame:
        """Return `user_id, column, value` scores for multi-segment histories, using joins partitioned by item."""
        segments = self.segments.filter(F.size("positions") < col("size"))
        interactions = segments.select(
            "user_id", explode("positions").alias("column"), lit(1.0).alias("value")
        )

        def multiply(factors: DataFrame, packets: DataFrame) -> DataFrame:
            joined = factors.toDF("user_id", "row", "factor").join(
                packets.hint("merge"), "row"
            )
            terms = joined.selectExpr(
                "user_id",
                "factor",
                "inline(arrays_zip(columns, values)) AS (column, value)",
            )
            return terms.groupBy("user_id", "column").agg(
                F.sum(col("factor") * col("value")).alias("value")
            )

        scores = multiply(interactions, self.matrix).union(
            interactions.withColumn("value", lit(-np.inf))
        )
        if self.collectors:
            scores = scores.union(
                multiply(
                    multiply(interactions, self.collectors.holders),
                    self.collectors.rows,
                )
            )
        return scores

    def _sweep(self, users: DataFrame) -> ScoringPlan:
        if self.histories.split and not self.is_stored:
            return self.stored()._sweep(users)
        grid = self._grid(self.size.sweep_tasks(users.sparkSession))
        profiles = self._profiles()
        # Per-user adjustments are added directly to the scores. Negative infinity excludes an item.
        adjustments = [self._split_scores()] if self.histories.split else []
        if "item_id" in users.columns:
            excluded = self.histories.encode(
                users.select(*PAIR_KEYS), "item_id", "column"
            )
            adjustments.append(
                excluded.select("user_id", "column", lit(-np.inf).alias("value"))
            )
        sparse_blocks = self._rows_for(grid, profiles).withColumn(
            "user_id", lit(None).cast(dict(users.dtypes)["user_id"])
        )
        for cells in adjustments:
            adjustment_blocks = _pack_cells(
                cells.withColumn("panel", col("column") % self.panels),
                "user_id",
                "panel",
            )
            sparse_blocks = sparse_blocks.unionByName(
                grid.for_pairs(adjustment_blocks, col("panel")),
                allowMissingColumns=True,
            )
        tiled_users = grid.for_users(
            users.withColumn("asks", lit(True)).unionByName(
                profiles, allowMissingColumns=True
            )
        )
        return ScoringPlan(
            grid,
            tiled_users,
            sparse_blocks,
            partial(_score_tile, self.histories.items, self.panels),
        )

    def _with_item_ids(self, rows: DataFrame) -> DataFrame:
        return self.histories.decode(
            rows.withColumn("item", col("item").cast("int")), item_id="item"
        )


def _panel_count(histories: Histories) -> int:
    limits = TaskLimits.of(histories.spark)
    num_cells = min(histories.item_pairs, histories.items**2) + histories.collected
    min_panels = _LEAST_PANELS if num_cells > _LEAST_PANELS * histories.pairs else 1
    panels = max(
        min_panels,
        pieces(num_cells, limits.cells_per_task),
        pieces(histories.items, limits.items_per_task),
    )
    return min(panels, max(histories.items, 1))


def _build_heavy_user_cells(histories: Histories) -> DataFrame:
    """Materialize heavy users' normalized weights as matrix rows, indexed after the last item."""
    segments = histories.segments.filter(col("size") > histories.collector_size)
    indexed_users, _ = number_rows(
        segments.filter(col("part") == 0).select("user_id"),
        ["user_id"],
        "row",
        histories.items,
    )
    cells = segments.join(indexed_users, "user_id").select(
        col("row").cast("int"),
        inline(arrays_zip("positions", "loadings")).alias("column", "value"),
    )
    return materialize(cells, "collectors")


def _pack_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's `column, value` cells into parallel `columns` and `values` arrays."""
    groups = cells.groupBy(*keys).agg(
        collect_list(struct("column", "value")).alias("cells")
    )
    return groups.select(
        *keys, col("cells.column").alias("columns"), col("cells.value").alias("values")
    )


def _lists_to_coo(
    rows: np.ndarray,
    column_lists: pa.ChunkedArray,
    values: pa.ChunkedArray | None = None,
) -> CooMatrix:
    """Convert lists of column indices to a COO matrix sorted by row.

    Values default to 1. Lists with a negative row index are dropped.
    """
    order = np.argsort(rows, kind="stable")
    sizes = columns.lengths(column_lists) * (rows >= 0)
    offsets = columns.starts(sizes[order])[np.argsort(order)]
    nnz = sizes.sum()
    cells = CooMatrix(
        np.repeat(rows[order], sizes[order]), np.empty(nnz, np.int32), np.ones(nnz)
    )
    # Write each chunk directly to the output to avoid allocating an index or copy of all cells.
    for chunk in sparse.split_by_cost(sizes):
        target_indices = sparse.spans(offsets[chunk], sizes[chunk])
        is_valid = rows[chunk] >= 0
        cells.columns[target_indices] = columns.flat(
            column_lists[chunk].filter(is_valid)
        )
        if values is not None:
            cells.values[target_indices] = columns.flat(values[chunk].filter(is_valid))
    return cells


def _get_user_indices(
    table: pa.Table, user_ids: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each row's user in `user_ids`, or -1 if the user is null or not found."""
    return np.asarray(
        pc.index_in(table["user_id"], user_ids).fill_null(-1), dtype=np.int64
    )


def _slice_rows(cells: CooMatrix, band: slice) -> CooMatrix:
    """Slice the row range `band` from a row-sorted matrix, with row indices relative to its start."""
    sliced = cells.take(slice(*np.searchsorted(cells.rows, [band.start, band.stop])))
    return sliced._replace(rows=sliced.rows - band.start)


class _ModelPanel(NamedTuple):
    """Model data for one tile: `matrix` has panel-local column indices, and `holders` indexes heavy users from 0."""

    items: int
    matrix: CooMatrix
    holders: CooMatrix

    @classmethod
    def of(cls, packets: pa.Table, items: int, panels: int) -> _ModelPanel:
        rows = np.asarray(packets["row"].fill_null(-1))
        arrays = (packets["columns"], packets["values"])
        has_heavy_user_cols = (
            columns.matrix(pc.list_slice(packets["columns"], 0, 1), 1)[:, 0] >= items
        )
        matrix, heavy_user_weights = (
            _lists_to_coo(np.where(mask, rows, -1), *arrays)
            for mask in (~has_heavy_user_cols, has_heavy_user_cols)
        )
        np.floor_divide(matrix.columns, panels, out=matrix.columns)
        return cls(
            items,
            matrix,
            heavy_user_weights._replace(columns=heavy_user_weights.columns - items),
        )

    def blocks(
        self,
        user_indices: np.ndarray,
        item_lists: pa.ChunkedArray,
        row_counts: np.ndarray,
    ) -> Iterator[tuple[slice, CooMatrix]]:
        """Yield blocks of users with their history items and their overlaps with heavy users.

        `item_lists` holds the histories of the users at `user_indices` and is unpacked one block at a time.
        `row_counts` gives each user's number of additional rows, which counts toward the block size.
        """
        is_known = user_indices >= 0
        sizes = np.bincount(
            user_indices[is_known],
            columns.lengths(item_lists)[is_known],
            len(row_counts),
        )
        # Each block scans the panel once, so use larger blocks for larger panels.
        for user_slice in sparse.split_by_cost(
            sizes + row_counts, max(sparse.CHUNK_SIZE, len(self.matrix.rows) // 8)
        ):
            in_slice = (user_indices >= user_slice.start) & (
                user_indices < user_slice.stop
            )
            interactions = _lists_to_coo(
                user_indices[in_slice] - user_slice.start, item_lists.filter(in_slice)
            )
            for block, factors in self._with_overlaps(
                interactions, user_slice.stop - user_slice.start
            ):
                yield slice(
                    user_slice.start + block.start, user_slice.start + block.stop
                ), factors

    def _with_overlaps(
        self, heard: CooMatrix, users: int
    ) -> Iterator[tuple[slice, CooMatrix]]:
        if not len(self.holders.rows):
            yield slice(0, users), heard
            return
        for block, overlaps in sparse.multiply(
            heard, self.holders, users, int(self.holders.columns.max()) + 1
        ):
            rows, heavy_users = np.nonzero(overlaps)
            coo_components = zip(
                _slice_rows(heard, block),
                (rows, heavy_users + self.items, overlaps[rows, heavy_users]),
            )
            factors = CooMatrix(*map(np.concatenate, coo_components))
            yield block, factors.take(sparse.stable_argsort(factors.rows))


def _sum_partial_scores(_: int, pairs: pa.Table, parts: pa.Table) -> Iterator[dict]:
    row_offsets = np.asarray(pairs["_number"]) % _ID_BLOCK
    sums = np.bincount(
        columns.flat(parts["slots"]),
        columns.flat(parts["values"]),
        row_offsets.max() + 1,
    )
    yield {**columns.named(pairs), "score": sums[row_offsets].astype(np.float64)}


def _score_tile_pairs(
    items: int, panels: int, _: int, pairs: pa.Table, model: pa.Table
) -> Iterator[dict]:
    """Score one tile's pairs. `model` holds the panel's sparse blocks (null `user_id`) and the user profiles."""
    user_ids = pc.unique(pairs["user_id"])
    panel = _ModelPanel.of(model, items, panels)
    user_indices = _get_user_indices(pairs, user_ids)
    positions = np.asarray(pairs["column"].fill_null(-1))
    heavy_user_weights = panel.matrix.take(panel.matrix.rows >= items)
    squared_weights = heavy_user_weights._replace(values=heavy_user_weights.values**2)
    scores = np.zeros(pairs.num_rows)
    for block, factors in panel.blocks(
        _get_user_indices(model, user_ids),
        model["positions"],
        np.bincount(user_indices),
    ):
        pair_indices = np.flatnonzero(
            (positions >= 0)
            & (user_indices >= block.start)
            & (user_indices < block.stop)
        )
        rows = user_indices[pair_indices] - block.start
        cols = positions[pair_indices]
        scores[pair_indices] = sparse.product_at(
            factors, panel.matrix, rows, cols // panels
        )
        if len(heavy_user_weights.rows):
            # An item in the user's history contributes to the heavy-user overlaps, so subtract its self-similarity.
            interactions = factors.take(factors.columns < items)
            overlaps = factors.take(factors.columns >= items)
            in_history = np.asarray(
                pc.is_in(
                    rows * items + cols,
                    pa.array(interactions.rows * items + interactions.columns),
                )
            )
            binary_overlaps = overlaps._replace(values=np.ones(len(overlaps.rows)))
            scores[pair_indices[in_history]] -= sparse.product_at(
                binary_overlaps,
                squared_weights,
                rows[in_history],
                cols[in_history] // panels,
            )
    yield {**columns.named(pairs), "score": scores}


def _score_tile(
    items: int, panels: int, number: int, rows: pa.Table, packets: pa.Table
) -> Iterator[ScoreBlock]:
    """Score every item in one tile for the requested users.

    `rows` holds the requested users and the profiles. Rows of `packets` with a `user_id` are score adjustments.
    """
    positions = np.arange(number, items, panels)
    if not len(positions):
        return
    users = rows.filter(rows["asks"].is_valid())
    panel = _ModelPanel.of(packets, items, panels)
    adjustments = _lists_to_coo(
        _get_user_indices(packets, users["user_id"]),
        packets["columns"],
        packets["values"],
    )
    for block, factors in panel.blocks(
        _get_user_indices(rows, users["user_id"]),
        rows["positions"],
        np.ones(users.num_rows),
    ):
        excluded = factors.take(
            (factors.columns < items) & (factors.columns % panels == number)
        )
        for chunk, scores in sparse.multiply(
            factors, panel.matrix, block.stop - block.start, len(positions)
        ):
            user_slice = slice(block.start + chunk.start, block.start + chunk.stop)
            chunk_adjustments = _slice_rows(adjustments, user_slice)
            chunk_excluded = _slice_rows(excluded, chunk)
            np.add.at(
                scores,
                (chunk_adjustments.rows, chunk_adjustments.columns // panels),
                chunk_adjustments.values,
            )
            np.maximum.at(
                scores,
                (chunk_adjustments.rows, chunk_adjustments.columns // panels),
                LEFT_OUT,
            )
            scores[chunk_excluded.rows, chunk_excluded.columns // panels] = LEFT_OUT
            yield ScoreBlock(users[user_slice], positions, scores)
