"""Listening histories packed into bounded-length arrays, used as input to sampling and both models."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
)

from earshot.operators.interactions import item_catalog, weighted_pairs
from earshot.operators.numbering import number_rows
from earshot.operators.skew import (
    HotKeys,
    try_repartition_by_key,
    has_hot_key,
    is_broadcastable,
    lookup,
    repartition_if_small,
)
from earshot.session import TaskLimits, task_count
from earshot.sources.storage import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Minimum pairs per task. Below this, task overhead outweighs the gain in parallelism.
_LEAST_PAIRS = 10_000

# String ids rarely repeat within a file, so compressing them requires a codec with entropy coding.
_CODEC = "zstd"


@dataclass(frozen=True)
class Histories:
    """Per-user listening histories, with items indexed consecutively in id order. Ids may be numeric or strings.

    Attributes:
        catalog: `item_id, position, listeners, interactions, norm`.
        segments: one row per user, or several for a very long history. Contains `user_id`, `part`,
            `size` (full history length), `before` (number of items in earlier segments), and three
            parallel arrays: `positions` (ascending), `weights` (interaction counts), and
            `loadings` (weights divided by the item's norm).
        items, users, pairs: counts of distinct items, users and user-item pairs.
        longest: the maximum history length.
        split: whether any history spans multiple segments.
        collector_size: users with more items than this are *heavy users*. Their item pairs would outnumber
            the dataset's user-item pairs, so similarity uses their items without expanding them into pairs.
        collected: the number of user-item pairs that belong to heavy users.
        item_pairs: the number of ordered item pairs within the histories of all other users.
        positional: whether item ids have been replaced by their positions.
    """

    catalog: DataFrame
    segments: DataFrame
    items: int
    users: int
    pairs: int
    longest: int
    split: bool
    collector_size: int
    collected: int
    item_pairs: float
    positional: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.segments.sparkSession

    def sizes(self) -> DataFrame:
        """Return one `user_id, size` row per user."""
        return self.segments.filter(col("part") == 0).select("user_id", "size")

    def by_position(self) -> Histories:
        """Return a copy that uses positions as item ids, so intermediate steps need not carry or look up ids."""
        return replace(
            self,
            catalog=self.catalog.withColumn("item_id", col("position")),
            positional=True,
        )

    def encode(
        self,
        rows: DataFrame,
        column: str,
        output_col: str,
        how: str = "inner",
        rescan: bool = False,
        uses: Column | None = None,
    ) -> DataFrame:
        """Add the position of the item in `column` as `output_col`. See `lookup` and `decode` for the options."""
        if self.positional:
            return rows.withColumn(output_col, col(column))
        get_hot_keys = (
            None
            if uses is None
            else partial(HotKeys.counted, self.catalog, ["item_id"], uses)
        )
        positions = self.catalog.select("item_id", "position").toDF(column, output_col)
        return lookup(rows, positions, column, how, rescan=rescan, hot=get_hot_keys)

    def decode(
        self, rows: DataFrame, uses: Column | None = None, /, **ids: str
    ) -> DataFrame:
        """Replace position columns with item ids. Each keyword maps an output column to a position column.

        `uses` is an expression over the catalog that estimates how many rows reference each item.
        Passing it avoids materializing and counting `rows` to detect hot keys.
        """
        if self.positional:
            return rows.withColumns(
                {id_col: col(position_col) for id_col, position_col in ids.items()}
            ).drop(*ids.values())
        get_hot_keys = (
            None
            if uses is None
            else cache(partial(HotKeys.counted, self.catalog, ["position"], uses))
        )
        for id_col, position_col in ids.items():
            id_mapping = self.catalog.select("position", "item_id").toDF(
                position_col, id_col
            )
            rows = lookup(rows, id_mapping, position_col, hot=get_hot_keys).drop(
                position_col
            )
        return rows

    def partners(self) -> Column:
        """Estimate the number of co-occurring items for each catalog item."""
        return least(
            col("listeners") * (self.item_pairs / max(self.pairs, 1)), lit(self.items)
        )


def build_histories(ratings: DataFrame) -> Histories:
    """Aggregate `user_id, item_id` rows into histories and materialize them in scratch space."""
    spark = ratings.sparkSession
    limits = TaskLimits.of(spark)
    pairs, num_pairs, user_id_mapping = _materialize_pairs(ratings)
    catalog, num_items = number_rows(item_catalog(pairs), ["item_id"], "position")
    catalog = catalog.withColumn("position", col("position").cast("int"))
    entries = lookup(
        pairs, catalog.select("item_id", "position", "norm"), "item_id", rescan=True
    )

    num_tasks = task_count(spark, num_pairs, _LEAST_PAIRS, limits.rows_per_task)
    entry_expr = "struct(position, double(weight) AS weight, weight / norm AS loading)"
    sorted_entries = expr(f"sort_array(collect_list({entry_expr})) AS entries")
    if num_items <= limits.segment_items or not has_hot_key(
        pairs, "user_id", limits.segment_items
    ):
        per_user = (
            entries.repartition(num_tasks, "user_id")
            .groupBy("user_id")
            .agg(count("*").alias("size"), sorted_entries)
        )
        parts = per_user.withColumns({"part": lit(0), "before": lit(0).cast("bigint")})
    else:
        segmented = _assign_segments(entries, limits.segment_items).repartition(
            num_tasks, "user_id", "part"
        )
        size = coalesce(F.max("size"), count("*"))
        parts = segmented.groupBy("user_id", "part").agg(
            F.min("before").alias("before"), size.alias("size"), sorted_entries
        )
    if user_id_mapping is not None:
        parts = parts.join(user_id_mapping.hint("shuffle_hash"), "user_id").withColumn(
            "user_id", col("name")
        )

    heavy_user_threshold = max(limits.paired_items, math.isqrt(num_pairs))
    array_exprs = (
        f"entries.{field} AS {field}s" for field in ("position", "weight", "loading")
    )
    segments, stats = materialize_measured(
        parts.selectExpr("user_id", "part", "before", "size", *array_exprs),
        "histories",
        _CODEC,
        users=expr("count_if(part = 0)"),
        longest=expr("coalesce(max(size), 0)"),
        split=expr("count_if(part > 0) > 0"),
        collected=expr(
            f"coalesce(sum(if(size > {heavy_user_threshold}, size(positions), 0)), 0)"
        ),
        item_pairs=expr(
            f"coalesce(sum(if(size <= {heavy_user_threshold}, double(size) * size(positions), 0)), 0)"
        ),
    )
    return Histories(
        catalog,
        segments,
        items=num_items,
        pairs=num_pairs,
        collector_size=heavy_user_threshold,
        **stats,
    )


def _materialize_pairs(ratings: DataFrame) -> tuple[DataFrame, int, DataFrame | None]:
    """Materialize the weighted pairs and return them with their count and an optional user id mapping.

    If user ids are replaced by numeric surrogate keys, the mapping holds each original id as `name`.
    String ids would otherwise dominate the row size when shuffling by item and then by user.
    """
    use_surrogate_keys = dict(ratings.dtypes)[
        "user_id"
    ] == "string" and not is_broadcastable(ratings)
    by_user = try_repartition_by_key(ratings, "user_id") if use_surrogate_keys else None
    if by_user is None:
        return (
            *materialize_counted(
                weighted_pairs(repartition_if_small(ratings, "item_id")), "pairs"
            ),
            None,
        )
    rows = weighted_pairs(by_user).withColumn("row", monotonically_increasing_id())
    rows = rows.withColumn("number", F.min("row").over(Window.partitionBy("user_id")))
    encoded = rows.selectExpr(
        "if(row = number, user_id, NULL) AS name",
        "number AS user_id",
        "item_id",
        "weight",
    )
    pairs, num_pairs = materialize_counted(encoded, "pairs", _CODEC)
    return (
        pairs.drop("name"),
        num_pairs,
        pairs.filter(isnotnull("name")).select("user_id", "name"),
    )


def _assign_segments(entries: DataFrame, capacity: int) -> DataFrame:
    """Assign each entry a segment (`part`), adding `before` and `size` for histories that must be split.

    Entries are counted in buckets of `capacity` positions, and consecutive buckets share a segment until it
    is full. Only a user's bucket counts go to a single task, and segments stay below twice the capacity.
    """
    entries = materialize(
        entries.withColumn("stretch", floor(col("position") / capacity)), "entries"
    )
    user_window = Window.partitionBy("user_id")
    bucket_counts = entries.groupBy("user_id", "stretch").count()
    bucket_offsets = bucket_counts.select(
        "user_id",
        "stretch",
        (F.sum("count").over(user_window.orderBy("stretch")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(user_window).alias("size"),
    ).filter(col("size") > capacity)
    with_offsets = entries.join(
        materialize(bucket_offsets, "cuts"), ["user_id", "stretch"], "left"
    ).fillna({"before": 0})
    return with_offsets.withColumn("part", floor(col("before") / capacity).cast("int"))
