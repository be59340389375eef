"""Compute the item-item matrix of dot products over users as a tiled map-reduce job.

Each map task computes the pair products of a bounded share of the histories, pre-aggregates them by cell and
shuffles the partial sums by matrix tile; reduce tasks aggregate each tile. This limits skew: a popular item's
listeners reach the reducer only as partial sums, and a long history is spread over many map tasks. Heavy users
(collectors), whose pairs would dominate the shuffle, send each tile only their items in its rows and columns.

In a wide catalog few pairs repeat within a map task, so map-side aggregation would save nothing. The map tasks
instead send each tile its part of the histories as compressed parcels, and the reducer computes the products.
The shuffle is smaller still when only each row's top-k cosines are needed: see `top_k_cosines`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from earshot.kernels import columns, parcels, sparse
from earshot.kernels.sparse import CooMatrix
from earshot.operators.histories import Histories
from earshot.operators.sharding import group_round_robin, in_tasks, replicate
from earshot.operators.skew import lookup
from earshot.session import TaskLimits, pieces, task_count

# Maximum history items that one map row pairs with a whole segment, and maximum cells per shuffled row.
_SLICE = 256
_PACKET = 1_024

# Minimum item pairs per task. Below this, the overhead of another task outweighs the benefit.
_LEAST_PAIRS = 200_000

# Number of cells in a heavy user's dense product that cost as much as one shuffled item pair.
_DENSE_ADVANTAGE = 16

# Number of compressed sum terms that use as much task memory as one cell.
_TERMS_PER_CELL = 4

# Memory, measured in terms, that a tile needs to index one listener's history for one row.
_TERMS_PER_LISTENER = 8

_SUMS = "tile int, cells array<bigint>, values array<double>"
_PARCELS = "tile int, parcel array<binary>"
PACKETS = "panel int, row int, columns array<int>, values array<double>"

# Parallel arrays of cell keys and values.
KeyedSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tiling:
    """A partitioning of the matrix into `bands` of rows and `panels` of columns.

    Positions are assigned round-robin, so consecutive popular items do not share a tile. A cell's key is
    `row_key + column_key`, and sorting by it groups the cells by tile.
    """

    items: int
    bands: int
    panels: int

    @property
    def tiles(self) -> int:
        return self.bands * self.panels

    @property
    def width(self) -> int:
        return pieces(self.items, self.panels)

    @property
    def area(self) -> int:
        return pieces(self.items, self.bands) * self.width

    def row_key(self, positions: np.ndarray) -> np.ndarray:
        index, band = np.divmod(positions.astype(np.int64), self.bands)
        return band * self.panels * self.area + index * self.width

    def column_key(self, positions: np.ndarray) -> np.ndarray:
        index, panel = np.divmod(positions.astype(np.int64), self.panels)
        return panel * self.area + index

    def cells(self, tile: int, keys: np.ndarray, values: np.ndarray) -> CooMatrix:
        band, panel = divmod(tile, self.panels)
        row, column = np.divmod(keys - tile * self.area, self.width)
        return CooMatrix(row * self.bands + band, column * self.panels + panel, values)


@dataclass(frozen=True)
class CellFilter:
    """Criteria for the cells to return. Diagonal and zero cells are always excluded.

    Attributes:
        upper: keep only the upper triangle (row < column).
        floor: minimum value to keep, inclusive.
        depth: keep only this many top cells per row in each panel.
        collectors: whether heavy users contribute to the values.
    """

    upper: bool = False
    floor: float = 0.0
    depth: int | None = None
    collectors: bool = True

    def covers(self, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        return rows < cols if self.upper else rows != cols

    def of_cells(self, cells: CooMatrix) -> CooMatrix:
        if self.floor:
            cells = cells.take(
                sparse.quantize_scores(cells.values)
                >= sparse.quantize_scores(self.floor)
            )
        return (
            cells if self.depth is None else sparse.top_k_sparse(cells, self.depth)[0]
        )


@dataclass(frozen=True)
class _SkewTiling:
    """Separate tilings for hot rows (`hits`, norm above `hit_norm`) and `others`. Hot tiles are numbered first."""

    hit_norm: float
    hits: Tiling
    others: Tiling

    @classmethod
    def of(cls, histories: Histories) -> _SkewTiling:
        spark = histories.spark
        num_items = histories.items
        collected = histories.collected
        max_cells = TaskLimits.of(spark).cells_per_task
        avg_length = max(histories.item_pairs / histories.pairs, 1)
        # A squared norm is an integer no less than the item's listener count. The 0.5 guards against rounding error.
        hit_norm = math.sqrt(max_cells // (2 * avg_length) + 0.5)
        max_terms = _TERMS_PER_CELL * max_cells
        listener_aggs = (zeroifnull(agg_fn("listeners")) for agg_fn in (F.sum, F.max))
        total_listeners, max_listeners = (
            histories.catalog.filter(col("norm") > hit_norm).agg(*listener_aggs).first()
        )
        panels = max(
            panel_count(histories, collected),
            pieces(max_listeners * avg_length, max_terms),
        )
        hot_tiling = (
            _tiling(histories, total_listeners * avg_length, panels=panels)
            if total_listeners
            else Tiling(num_items, 0, 1)
        )

        cost = histories.item_pairs + _TERMS_PER_LISTENER * histories.pairs
        cost += min(collected * histories.longest, num_items**2) / _DENSE_ADVANTAGE
        panels = pieces(max(num_items / 2, collected), max_cells)
        bands = pieces(task_count(spark, cost, _LEAST_PAIRS, max_terms), panels)
        return cls(
            hit_norm, hot_tiling, Tiling(num_items, min(bands, num_items), panels)
        )


def is_wide(histories: Histories) -> bool:
    """Return whether the matrix has too many cells to benefit from map-side aggregation."""
    return histories.items**2 > 2 * TaskLimits.of(histories.spark).cells_per_task


def dot_products(
    histories: Histories,
    values: str,
    cell_filter: CellFilter,
    panels: int | None = None,
    required_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the cells matching `cell_filter` as `PACKETS`: parallel arrays of cells from one matrix row and panel.

    Args:
        values: the segment array column to multiply: 'weights' for dot products, 'loadings' for cosines.
        panels: number of column panels; defaults to the fewest that the task size limit allows.
        required_rows: distinct `row` values; if given, regular (non-heavy) users contribute only to these rows.
    """
    spark = histories.spark
    limits = TaskLimits.of(histories.spark)
    collected = histories.collected if cell_filter.collectors else 0
    cost = (
        histories.item_pairs
        + min(collected * histories.longest, histories.items**2) / _DENSE_ADVANTAGE
    )
    tiling = _tiling(histories, cost, collected, panels)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = (
            chunk
            for batch in batches
            for chunk in _iter_pair_products(batch, tiling, cell_filter)
        )
        for keys, sums in _accumulate_dense(
            products, tiling.bands * tiling.panels * tiling.area
        ):
            starts = np.union1d(
                sparse.run_starts(keys // tiling.area), np.arange(0, len(keys), _PACKET)
            )
            tile = (keys[starts] // tiling.area).astype(np.int32)
            packets = {
                "cells": columns.to_list_array(keys, starts),
                "values": columns.to_list_array(sums, starts),
            }
            yield pa.record_batch({"tile": tile, **packets})

    def reduce_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = key[0].as_py()
        for cells in _compute_tile_cells(
            tile, batches, tiling, cell_filter, limits.cells_per_task
        ):
            yield _cells_to_packets(tile % tiling.panels, cells)

    segments = histories.segments.select(
        "user_id", "part", "size", "positions", col(values).alias("values")
    )
    is_heavy_user = col("size") > histories.collector_size
    num_map_tasks = task_count(
        spark, histories.item_pairs, _LEAST_PAIRS, 8 * limits.cells_per_task
    )
    if is_wide(histories) or required_rows is not None:
        factors = _build_factors(
            segments.filter(~is_heavy_user), histories.split, required_rows
        )
        tile_inputs = _serialize_factors(
            factors.repartition(num_map_tasks, "user_id", "part"),
            tiling,
            cell_filter.upper,
        )
    else:
        tile_inputs = _slices(
            segments.filter(~is_heavy_user), histories.split, num_map_tasks
        ).mapInArrow(compute_partial_sums, _SUMS)
    if collected:
        tile_inputs = tile_inputs.unionByName(
            _build_heavy_user_factors(segments.filter(is_heavy_user), tiling),
            allowMissingColumns=True,
        )
    return group_round_robin(
        tile_inputs, "tile", tiling.bands * tiling.panels
    ).applyInArrow(reduce_tile, PACKETS)


def top_k_cosines(histories: Histories, depth: int) -> DataFrame:
    """Return `PACKETS` that include the top `depth` cosines of every row.

    In a wide catalog a history is shuffled to nearly as many tiles as it has items. It is therefore encoded as
    positions and row counts, and each tile receives its column norms once. A tile holds the histories in memory
    and computes a few rows at a time, so rows need not be split into narrow panels that each return their own
    top-k cells. Only hot rows, whose listeners would not fit in memory, are split and aggregated incrementally.
    """
    spark = histories.spark
    cell_filter = CellFilter(depth=depth)
    if not is_wide(histories):
        return dot_products(histories, "loadings", cell_filter)
    max_cells = TaskLimits.of(spark).cells_per_task
    layout = _SkewTiling.of(histories)

    def reduce_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile, tiling = key[0].as_py(), layout.hits
        if tile < tiling.tiles:
            cell_chunks = _compute_tile_cells(
                tile, batches, tiling, cell_filter, max_cells
            )
        else:
            tile, tiling = tile - tiling.tiles, layout.others
            cell_chunks = _compute_cells_by_row(tile, batches, tiling, cell_filter)
        for cells in cell_chunks:
            yield _cells_to_packets(tile % tiling.panels, cells)

    is_heavy_user = col("size") > histories.collector_size
    factors = _build_factors_with_counts(
        histories.segments.filter(~is_heavy_user), histories.split
    )
    tile_inputs = factors.mapInArrow(
        partial(_pack_row_factor_batches, layout, max_cells // 2), _PARCELS
    ).withColumn("norms", lit(False))
    tile_inputs = tile_inputs.unionByName(
        _norms(histories.catalog, layout).withColumn("norms", lit(True))
    )
    if histories.collected:
        heavy_segments = histories.segments.filter(is_heavy_user).withColumnRenamed(
            "loadings", "values"
        )
        is_hot = col("weights") / col("values") > layout.hit_norm
        heavy_factors = _build_heavy_user_factors(
            heavy_segments, layout.others, ~is_hot
        )
        heavy_factors = heavy_factors.withColumn(
            "tile", col("tile") + layout.hits.tiles
        )
        if layout.hits.tiles:
            heavy_factors = heavy_factors.union(
                _build_heavy_user_factors(heavy_segments, layout.hits, is_hot)
            )
        tile_inputs = tile_inputs.unionByName(heavy_factors, allowMissingColumns=True)
    return group_round_robin(
        tile_inputs, "tile", layout.hits.tiles + layout.others.tiles
    ).applyInArrow(reduce_tile, PACKETS)


def cosine_sums(
    histories: Histories, queries: DataFrame, estimated_terms: float, block_size: int
) -> DataFrame:
    """Sum cosines within each tile, so that no cell is shuffled or stored. Heavy users' contributions are excluded.

    Each row of `queries` requests, for each of its `left_positions`, the sum over its `positions`; `left_values`
    holds the IDs of these sums. `estimated_terms` is their approximate total number of terms. Returns
    `block, slots, values`: parallel arrays of partial sums whose IDs are `block * block_size + slot`.
    """
    max_cells = TaskLimits.of(histories.spark).cells_per_task
    tiling = _tiling(
        histories, max(histories.item_pairs, estimated_terms / _TERMS_PER_CELL)
    )

    def evaluate_queries(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for sum_ids, sums in _compute_tile_query_sums(
            key[0].as_py(), batches, tiling, max_cells // 2
        ):
            blocks, slots = (
                array.astype(np.int32) for array in np.divmod(sum_ids, block_size)
            )
            starts = np.union1d(
                sparse.run_starts(blocks), np.arange(0, len(slots), _PACKET)
            )
            packets = {
                "slots": columns.to_list_array(slots, starts),
                "values": columns.to_list_array(sums, starts),
            }
            yield pa.record_batch({"block": blocks[starts], **packets})

    regular_segments = histories.segments.filter(
        col("size") <= histories.collector_size
    )
    factors = _build_factors(
        regular_segments.selectExpr(
            "user_id", "part", "positions", "loadings AS values"
        ),
        histories.split,
    )
    num_map_tasks = task_count(
        histories.spark, histories.item_pairs, _LEAST_PAIRS, 8 * max_cells
    )
    factor_parcels = _serialize_factors(
        factors.repartition(num_map_tasks, "user_id", "part"), tiling
    ).withColumn("asks", lit(False))
    tile_inputs = factor_parcels.union(
        _serialize_factors(queries, tiling).withColumn("asks", lit(True))
    )
    schema = "block int, slots array<int>, values array<double>"
    return group_round_robin(
        tile_inputs, "tile", tiling.bands * tiling.panels
    ).applyInArrow(evaluate_queries, schema)


def explode_packets(packets: DataFrame) -> DataFrame:
    """Explode packets into one `row, column, value` row per cell."""
    return packets.select(
        "row", inline(arrays_zip("columns", "values")).alias("column", "value")
    )


def panel_count(histories: Histories, collected: int = 0) -> int:
    """Return the fewest panels that let a tile hold several dense rows (as hot items have) and `collected` items."""
    return pieces(
        max(8 * histories.items, collected),
        TaskLimits.of(histories.spark).cells_per_task,
    )


def with_cell_values(
    pairs: DataFrame, packets: DataFrame, panels: int, tasks: int
) -> DataFrame:
    """Add each `row, column` pair's `value`, or 0, from a matrix split into `panels`. Cells are shuffled packed."""

    def assign_task(rows: DataFrame, panel: Column) -> DataFrame:
        return rows.withColumn("task", pmod(F.hash("row", panel), lit(tasks)))

    def look_up_values(
        _: int, task_pairs: pa.Table, task_packets: pa.Table
    ) -> Iterator[dict]:
        rows = np.asarray(task_packets["row"], np.int64)[
            columns.owners(task_packets["columns"])
        ]
        keys = np.append(
            rows << 32 | columns.flat(task_packets["columns"]), np.iinfo(np.int64).max
        )
        order = np.argsort(keys)
        pair_keys = np.asarray(task_pairs["row"], np.int64) << 32 | np.asarray(
            task_pairs["column"]
        )
        idx = order[np.searchsorted(keys[order], pair_keys)]
        yield {
            **columns.named(task_pairs),
            "value": np.append(columns.flat(task_packets["values"]), 0)[idx]
            * (keys[idx] == pair_keys),
        }

    task_inputs = assign_task(pairs, col("column") % panels), assign_task(
        packets, col("panel")
    )
    return in_tasks(
        *task_inputs,
        "task",
        tasks,
        look_up_values,
        StructType(list(pairs.schema)).add("value", "double"),
    )


def _tiling(
    histories: Histories, cost: float, collected: int = 0, panels: int | None = None
) -> Tiling:
    max_cells = TaskLimits.of(histories.spark).cells_per_task
    panels = panels or panel_count(histories, collected)
    num_tiles = task_count(histories.spark, cost, _LEAST_PAIRS, max_cells)
    return Tiling(
        histories.items, min(pieces(num_tiles, panels), max(histories.items, 1)), panels
    )


def _build_factors(
    segments: DataFrame, split: bool, required_rows: DataFrame | None = None
) -> DataFrame:
    """Pair each segment (`left_*`), filtered to `required_rows` if given, with every segment of the same history."""
    if required_rows is None:
        left_df = segments.withColumns(
            {"left_positions": col("positions"), "left_values": col("values")}
        )
        if not split:
            return left_df
    else:
        entries = segments.selectExpr(
            "user_id", "part", "inline(arrays_zip(positions, values)) AS (row, value)"
        )
        grouped = lookup(
            entries, required_rows, "row", "left_semi", rescan=True
        ).groupBy("user_id", "part")
        left_df = grouped.agg(collect_list(struct("row", "value")).alias("kept"))
        left_df = left_df.withColumns(
            {"left_positions": col("kept.row"), "left_values": col("kept.value")}
        )
    return left_df.select("user_id", "left_positions", "left_values").join(
        segments, "user_id"
    )


def _serialize_factors(
    factors: DataFrame, tiling: Tiling, upper: bool = False
) -> DataFrame:
    """Serialize factors to the `_PARCELS` schema."""
    pack = partial(
        _pack_factor_batches,
        tiling,
        upper,
        TaskLimits.of(factors.sparkSession).cells_per_task // 2,
    )
    return factors.select(
        "left_positions", "left_values", "positions", "values"
    ).mapInArrow(pack, _PARCELS)


def _pack_factor_batches(
    tiling: Tiling, upper: bool, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for factors in _coalesce_batches(batches, _count_entries, capacity):
        yield from _to_tile_batches(
            parcels.pack(factors, tiling.bands, tiling.panels, upper)
        )


def _count_entries(factors: pa.RecordBatch) -> int:
    return sum(
        columns.lengths(factors[name]).sum() for name in ("left_positions", "positions")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch],
    size: Callable[[pa.RecordBatch], int],
    capacity: int,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing whenever their total size reaches `capacity`."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size(batch)
        if buffered_size >= capacity:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_tile_batches(
    tile_parcels: Iterable[tuple[int, list[bytes]]], first: int = 0
) -> Iterator[pa.RecordBatch]:
    for tile, parcel in tile_parcels:
        yield pa.record_batch(
            {"tile": pa.array([first + tile], pa.int32()), "parcel": [parcel]}
        )


def _build_factors_with_counts(segments: DataFrame, split: bool) -> DataFrame:
    """Build factors with loadings and `left_weights` on the left, and row counts on the right."""
    left_exprs = [
        "positions AS left_positions",
        "loadings AS left_values",
        "weights AS left_weights",
    ]
    right_exprs = ["positions", "weights AS values"]
    is_full_history = F.size("positions") == col("size")
    factors = segments.filter(is_full_history).selectExpr(*left_exprs, *right_exprs)
    if not split:
        return factors
    left_df, right_df = (
        segments.filter(~is_full_history).selectExpr("user_id", *exprs)
        for exprs in (left_exprs, right_exprs)
    )
    return factors.union(left_df.join(right_df, "user_id").drop("user_id"))


def _pack_row_factor_batches(
    layout: _SkewTiling, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the output of `_build_factors_with_counts` as `_PARCELS`, separating hot rows from the rest."""
    for factors in _coalesce_batches(batches, _count_entries, capacity):
        parent_idx, left_cols = columns.owners(factors["left_positions"]), (
            "left_positions",
            "left_values",
        )
        is_hot = (
            columns.flat(factors["left_weights"]) / columns.flat(factors["left_values"])
            > layout.hit_norm
        )
        for tiling, mask, first_tile in (
            (layout.hits, is_hot, 0),
            (layout.others, ~is_hot, layout.hits.tiles),
        ):
            if mask.any():
                starts = np.searchsorted(parent_idx[mask], np.arange(factors.num_rows))
                left_arrays = {
                    name: columns.to_list_array(
                        columns.flat(factors[name])[mask], starts
                    )
                    for name in left_cols
                }
                filtered_factors = pa.table(columns.named(factors) | left_arrays)
                yield from _to_tile_batches(
                    parcels.pack(filtered_factors, tiling.bands, tiling.panels),
                    first_tile,
                )


def _norms(catalog: DataFrame, layout: _SkewTiling) -> DataFrame:
    """Return `_PARCELS` containing the column norms for every tile."""

    def pack_norms(
        panels: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for items in _coalesce_batches(batches, len, sparse.CHUNK_SIZE):
            yield from _to_tile_batches(
                parcels.pack_vector(*map(np.asarray, items.columns), panels)
            )

    def replicate_to_tiles(tiling: Tiling, first: int) -> DataFrame:
        by_panel = catalog.select("position", "norm").mapInArrow(
            partial(pack_norms, tiling.panels), _PARCELS
        )
        tile = first + col("band") * tiling.panels + col("tile")
        return replicate(by_panel, tiling.bands, "band").select(
            tile.alias("tile"), "parcel"
        )

    other_norms = replicate_to_tiles(layout.others, layout.hits.tiles)
    return (
        other_norms.union(replicate_to_tiles(layout.hits, 0))
        if layout.hits.tiles
        else other_norms
    )


def _unpack_factor_batches(
    tile: int, batch: pa.RecordBatch, tiling: Tiling
) -> Iterator[pa.RecordBatch]:
    return (
        parcels.unpack(parcel.as_py(), tile, tiling.bands, tiling.panels)
        for parcel in batch["parcel"]
    )


def _slices(segments: DataFrame, split: bool, tasks: int) -> DataFrame:
    """Split histories into short slices (`left_*`) and pair each with every segment of the same history."""
    start = col("start")
    sliced = segments.withColumn(
        "start", explode(sequence(lit(1), F.size("positions"), lit(_SLICE)))
    )
    sliced = sliced.withColumns(
        {
            f"left_{name}": F.slice(name, start, _SLICE)
            for name in ("positions", "values")
        }
    )
    if split:
        right_df = segments.select(
            "user_id", col("part").alias("partner"), "positions", "values"
        )
        sliced = sliced.drop("positions", "values").join(right_df, "user_id")
    sliced = sliced.repartition(
        tasks, "user_id", "part", "start", *(["partner"] if split else [])
    )
    return sliced.select("left_positions", "left_values", "positions", "values")


def _build_heavy_user_factors(
    segments: DataFrame, tiling: Tiling, is_row: Column | None = None
) -> DataFrame:
    """Return each heavy user's items in every tile's rows and columns. `is_row` optionally filters the row side."""
    array_cols = (name for name, dtype in segments.dtypes if dtype.startswith("array"))
    entries = segments.select(
        col("user_id").alias("collector"), "part", inline(arrays_zip(*array_cols))
    )

    def build_side(
        df: DataFrame,
        group_col: str,
        num_groups: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        grouped = df.groupBy(
            "collector", "part", (col("positions") % num_groups).alias(group_col)
        )
        packed = grouped.agg(
            collect_list(struct("positions", "values")).alias("entries")
        )
        return replicate(packed, num_replicas, replica_col).select(
            (col("band") * tiling.panels + col("panel")).alias("tile"),
            col("entries.positions").cast("array<bigint>").alias("cells"),
            col("entries.values").alias("values"),
            "collector",
            lit(group_col == "band").alias("is_row"),
        )

    row_factors = build_side(
        entries if is_row is None else entries.filter(is_row),
        "band",
        tiling.bands,
        "panel",
        tiling.panels,
    )
    return row_factors.union(
        build_side(entries, "panel", tiling.panels, "band", tiling.bands)
    )


def _iter_pair_products(
    batch: pa.RecordBatch, tiling: Tiling, cell_filter: CellFilter
) -> Iterator[KeyedSums]:
    """Yield the cell keys and products for a batch of slices, in chunks."""
    left = columns.flat(batch["left_positions"])
    left_values = columns.flat(batch["left_values"])
    right = columns.flat(batch["positions"])
    right_values = columns.flat(batch["values"])
    row_keys = tiling.row_key(left)
    column_keys = tiling.column_key(right)
    sizes = columns.lengths(batch["positions"])
    parent_idx = columns.owners(batch["left_positions"])
    starts = columns.starts(sizes)[parent_idx]
    counts = sizes[parent_idx]
    for chunk in sparse.split_by_cost(counts):
        left_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        right_idx = sparse.spans(starts[chunk], counts[chunk])
        mask = cell_filter.covers(left[left_idx], right[right_idx])
        left_idx = left_idx[mask]
        right_idx = right_idx[mask]
        yield row_keys[left_idx] + column_keys[right_idx], left_values[
            left_idx
        ] * right_values[right_idx]


def _accumulate_dense(parts: Iterable[KeyedSums], cells: int) -> Iterator[KeyedSums]:
    """Sum a narrow matrix's values in a fixed-size dense array, then yield its nonzero cells in chunks."""
    sums = np.zeros(cells)
    for keys, values in parts:
        np.add.at(sums, keys, values)
    for offset in range(0, cells, sparse.CHUNK_SIZE):
        keys = offset + np.flatnonzero(sums[offset : offset + sparse.CHUNK_SIZE])
        yield keys, sums[keys]


def _accumulate_sparse(parts: Iterable[KeyedSums], capacity: int) -> KeyedSums:
    """Sum values by key, merging once `capacity` values are pending, or sooner while there are few distinct keys."""
    buffer = [(np.empty(0, np.int64), np.empty(0))]
    num_pending = 0

    def flush_buffer() -> KeyedSums:
        keys, values = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return sparse.sum_by_key(keys, values)

    for part in parts:
        buffer.append(part)
        num_pending += len(part[0])
        if num_pending >= min(capacity, 2 * sparse.CHUNK_SIZE + 3 * len(buffer[0][0])):
            buffer.append(flush_buffer())
            num_pending = 0
    return flush_buffer()


class _TileSideInputs:
    """Side inputs mixed in with a tile's sums or factors: heavy-user factors (`sides`) and optional column norms."""

    def __init__(self, tiling: Tiling):
        self.sides: list[pa.RecordBatch] = []
        self._tiling, self._norms = tiling, None

    def taken_from(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract and store the side inputs, yielding the remaining rows of each batch."""
        for batch in batches:
            if (
                "collector" in batch.schema.names
                and batch["collector"].null_count < batch.num_rows
            ):
                self.sides.append(batch.filter(batch["collector"].is_valid()))
                batch = batch.filter(batch["collector"].is_null())
            if "norms" in batch.schema.names and batch["norms"].true_count:
                self._norms = (
                    np.ones(self._tiling.width) if self._norms is None else self._norms
                )
                for parcel in batch["parcel"].filter(batch["norms"]):
                    self._norms.put(*parcels.unpack_vector(parcel.as_py()))
                batch = batch.filter(pc.invert(batch["norms"]))
            yield batch

    def normed(self, cells: CooMatrix) -> CooMatrix:
        """Divide the cells by their column norms, if any norms were received."""
        if self._norms is None:
            return cells
        return cells._replace(
            values=cells.values / self._norms[cells.columns // self._tiling.panels]
        )


def _compute_tile_cells(
    tile: int,
    batches: Iterator[pa.RecordBatch],
    tiling: Tiling,
    cell_filter: CellFilter,
    capacity: int,
) -> Iterator[CooMatrix]:
    """Aggregate one tile's streamed partial sums and heavy-user factors, and yield the filtered cells."""
    side_inputs = _TileSideInputs(tiling)

    def iter_partial_sums() -> Iterator[KeyedSums]:
        for batch in side_inputs.taken_from(batches):
            if "parcel" in batch.schema.names:
                for factors in _unpack_factor_batches(tile, batch, tiling):
                    yield from _iter_pair_products(factors, tiling, cell_filter)
            else:
                yield columns.flat(batch["cells"]), columns.flat(batch["values"])

    keys, sums = _accumulate_sparse(iter_partial_sums(), capacity // 2)
    if side_inputs.sides:
        cells = side_inputs.normed(tiling.cells(tile, keys, sums))
        yield from _add_heavy_user_products(
            cells,
            pa.Table.from_batches(side_inputs.sides),
            cell_filter,
            range(tiling.items),
        )
        return
    row_offsets = np.append(sparse.run_starts(keys // tiling.width), len(keys))
    for rows in sparse.split_by_cost(np.diff(row_offsets)):
        chunk = slice(row_offsets[rows.start], row_offsets[rows.stop])
        yield cell_filter.of_cells(
            side_inputs.normed(tiling.cells(tile, keys[chunk], sums[chunk]))
        )


def _materialize_factors(
    factor_batches: Iterable[pa.RecordBatch],
) -> tuple[CooMatrix, np.ndarray, np.ndarray, np.ndarray]:
    """Return the factors as a row-sorted row-by-history matrix, plus the histories' sizes, positions and row counts."""
    left_chunks = [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
    sizes = [np.empty(0, np.int64)]
    positions = bytearray()
    counts = [np.empty(0, np.uint8)]
    history_offset = 0
    for factors in factor_batches:
        rows = factors["left_positions"]
        values = columns.flat(factors["values"])
        left_chunks.append(
            (
                columns.flat(rows),
                history_offset + columns.owners(rows),
                columns.flat(factors["left_values"]),
            )
        )
        sizes.append(columns.lengths(factors["positions"]))
        positions.extend(columns.flat(factors["positions"]).data)
        counts.append(values.astype(np.min_scalar_type(int(values.max()))))
        history_offset += factors.num_rows
    left = CooMatrix(*map(np.concatenate, zip(*left_chunks)))
    left = left.take(sparse.stable_argsort(left.rows))
    return (
        left,
        np.concatenate(sizes),
        np.frombuffer(positions, np.int32),
        np.concatenate(counts),
    )


def _compute_cells_by_row(
    tile: int,
    batches: Iterator[pa.RecordBatch],
    tiling: Tiling,
    cell_filter: CellFilter,
) -> Iterator[CooMatrix]:
    """Yield a tile's filtered cells, holding its histories in memory to materialize only a few rows at a time."""
    side_inputs = _TileSideInputs(tiling)
    factor_batches = (
        factors
        for batch in side_inputs.taken_from(batches)
        for factors in _unpack_factor_batches(tile, batch, tiling)
    )
    left, sizes, positions, counts = _materialize_factors(factor_batches)
    starts = columns.starts(sizes)
    band = tile // tiling.panels
    left = left._replace(rows=left.rows.astype(np.int64) // tiling.bands)
    terms_per_row = np.bincount(
        left.rows, sizes[left.columns], pieces(tiling.items, tiling.bands)
    )
    # Every block scans all heavy-user items, so the block size grows with their count to amortize the scan.
    for block in sparse.split_by_cost(
        terms_per_row,
        sparse.CHUNK_SIZE
        + sum(len(columns.flat(side["cells"])) for side in side_inputs.sides),
    ):
        left_block = left.take(
            slice(*np.searchsorted(left.rows, [block.start, block.stop]))
        )
        lengths = sizes[left_block.columns]
        right_idx = sparse.spans(starts[left_block.columns], lengths)
        keys = (
            np.repeat((left_block.rows - block.start) * tiling.items, lengths)
            + positions[right_idx]
        )
        keys, sums = sparse.sum_by_key(
            keys, np.repeat(left_block.values, lengths) * counts[right_idx]
        )
        rows = keys // tiling.items
        cells = CooMatrix(
            (rows + block.start) * tiling.bands + band, keys - rows * tiling.items, sums
        )
        cells = side_inputs.normed(
            cells.take(cell_filter.covers(cells.rows, cells.columns))
        )
        if side_inputs.sides:
            row_range = range(block.start * tiling.bands, block.stop * tiling.bands)
            yield from _add_heavy_user_products(
                cells, pa.Table.from_batches(side_inputs.sides), cell_filter, row_range
            )
        else:
            yield cell_filter.of_cells(cells)


def _compute_tile_query_sums(
    tile: int, batches: Iterator[pa.RecordBatch], tiling: Tiling, capacity: int
) -> Iterator[KeyedSums]:
    """Yield one tile's partial sums for the queries, which stay compressed until its cells are aggregated."""
    query_batches = []

    def iter_products() -> Iterator[KeyedSums]:
        for batch in batches:
            query_batches.append(batch.filter(batch["asks"]))
            for factors in _unpack_factor_batches(
                tile, batch.filter(pc.invert(batch["asks"])), tiling
            ):
                yield from _iter_pair_products(factors, tiling, CellFilter())

    keys, cosines = _accumulate_sparse(iter_products(), capacity)
    if not len(keys):
        return
    for queries in (
        unpacked
        for batch in query_batches
        for unpacked in _unpack_factor_batches(tile, batch, tiling)
    ):
        rows = columns.flat(queries["left_positions"])
        cols = columns.flat(queries["positions"])
        # Sort the lookups by matrix row for cache locality.
        order = sparse.stable_argsort(rows)
        sizes = columns.lengths(queries["positions"])
        row_keys = tiling.row_key(rows[order])
        column_keys = tiling.column_key(cols)
        parent_idx = columns.owners(queries["left_positions"])[order]
        starts = columns.starts(sizes)[parent_idx]
        counts = sizes[parent_idx]
        sums = np.zeros(len(rows))
        for chunk in sparse.split_by_cost(counts):
            query_keys = (
                np.repeat(row_keys[chunk], counts[chunk])
                + column_keys[sparse.spans(starts[chunk], counts[chunk])]
            )
            idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
            sums[order[chunk]] = np.add.reduceat(
                cosines[idx] * (keys[idx] == query_keys), columns.starts(counts[chunk])
            )
        sum_ids = columns.flat(queries["left_values"]).astype(np.int64)
        yield sum_ids[sums > 0], sums[sums > 0]


def _add_heavy_user_products(
    cells: CooMatrix, heavy_factors: pa.Table, cell_filter: CellFilter, row_range: range
) -> Iterator[CooMatrix]:
    """Add the heavy users' products in `row_range`, band by band. They are dense over those users' rows and columns."""
    parent_idx = columns.owners(heavy_factors["cells"])
    user_idx = np.asarray(
        pc.rank(heavy_factors["collector"], tiebreaker="dense"), dtype=np.int64
    )
    user_items = CooMatrix(
        user_idx[parent_idx],
        columns.flat(heavy_factors["cells"]),
        columns.flat(heavy_factors["values"]),
    )
    is_row = np.asarray(heavy_factors["is_row"])[parent_idx]
    mask = ~is_row | (user_items.columns >= row_range.start) & (
        user_items.columns < row_range.stop
    )
    user_items = user_items.take(mask)
    is_row = is_row[mask]
    rows, row_idx = np.unique(user_items.columns[is_row], return_inverse=True)
    cols, col_idx = np.unique(user_items.columns[~is_row], return_inverse=True)

    in_product = np.isin(cells.rows, rows) & np.isin(cells.columns, cols)
    yield cell_filter.of_cells(cells.take(~in_product))
    if not len(cols):
        return
    cells = cells.take(in_product)
    cells = CooMatrix(
        np.searchsorted(rows, cells.rows),
        np.searchsorted(cols, cells.columns),
        cells.values,
    )
    left = CooMatrix(row_idx, user_items.rows[is_row], user_items.values[is_row]).take(
        np.argsort(row_idx)
    )
    right = CooMatrix(
        user_items.rows[~is_row], col_idx, user_items.values[~is_row]
    ).take(np.argsort(user_items.rows[~is_row]))
    for band, product in sparse.multiply(left, right, len(rows), len(cols)):
        band_cells = cells.take(
            slice(*np.searchsorted(cells.rows, [band.start, band.stop]))
        )
        product[band_cells.rows - band.start, band_cells.columns] += band_cells.values
        product *= cell_filter.covers(rows[band, None], cols)
        if cell_filter.depth is None:
            idx = np.nonzero(
                (product > 0)
                & (
                    sparse.quantize_scores(product)
                    >= sparse.quantize_scores(cell_filter.floor)
                )
            )
        else:
            idx = sparse.top_k_dense(product, cell_filter.depth, zeros=False)[0][:2]
        yield CooMatrix(rows[band][idx[0]], cols[idx[1]], product[idx])


def _cells_to_packets(panel: int, cells: CooMatrix) -> pa.RecordBatch:
    starts = np.union1d(
        sparse.run_starts(cells.rows), np.arange(0, len(cells.rows), _PACKET)
    )
    return pa.record_batch(
        {
            "panel": np.full(len(starts), panel, np.int32),
            "row": cells.rows[starts].astype(np.int32),
            "columns": columns.to_list_array(cells.columns.astype(np.int32), starts),
            "values": columns.to_list_array(cells.values, starts),
        }
    )
