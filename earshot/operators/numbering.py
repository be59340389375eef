"""Row numbering and top-k selection without sorting a large table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from earshot.operators.skew import is_broadcastable, lookup
from earshot.sources.storage import materialize_measured

SortOrder = Sequence[Column | str]


def _sort_range_partitions(
    partitioned_df: DataFrame, order: SortOrder
) -> tuple[DataFrame, int, int]:
    """Sort and materialize a DataFrame that is range-partitioned by `order`, adding `_range` and `_row`.

    Return the result, the partition count (ignoring trailing empty partitions) and the largest partition's row count.
    """
    # The low 33 bits of the generated id are the row's index within its partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df, max_indices = materialize_measured(
        partitioned_df.sortWithinPartitions(*order).withColumns(
            {"_range": spark_partition_id(), "_row": row_index}
        ),
        "ranges",
        range=coalesce(F.max("_range"), lit(0)),
        row=coalesce(F.max("_row"), lit(-1)),
    )
    return sorted_df, max_indices["range"] + 1, max_indices["row"] + 1


def number_rows(
    rows: DataFrame, order: SortOrder, name: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers in a total `order`; return the numbered rows and their count.

    Range partitions are numbered in parallel and offset by the sizes of the preceding partitions.
    Small tables are coalesced to one partition to skip the sampling pass for range boundaries.
    """
    partitioned_df = (
        rows.coalesce(1) if is_broadcastable(rows) else rows.repartitionByRange(*order)
    )
    sorted_df, num_partitions, max_partition_size = _sort_range_partitions(
        partitioned_df, order
    )
    partition_sizes = (
        dict(sorted_df.groupBy("_range").count().collect())
        if num_partitions > 1
        else {0: max_partition_size}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(num_partitions)),
        initial=start,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_range")
    ]
    return sorted_df.withColumn(name, offset + col("_row")).drop("_range", "_row"), sum(
        partition_sizes.values()
    )


def number_rows_by_key(
    rows: DataFrame, key: str, order: SortOrder, name: str, *, hot: bool
) -> DataFrame:
    """Number each key's rows from 1 in a total `order`.

    Set `hot` if a key may be too large for one window partition; rows are then numbered by range partition.
    This applies even to tables that are small in bytes, because one key's rows can be highly compressible.
    """
    if not hot:
        return rows.withColumn(
            name, row_number().over(Window.partitionBy(key).orderBy(*order))
        )
    sorted_df, _, _ = _sort_range_partitions(
        rows.repartitionByRange(key, *order), [key, *order]
    )
    range_stats = sorted_df.groupBy(key, "_range").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last")
    )
    cumulative_count = F.sum("rows").over(Window.partitionBy(key).orderBy("_range"))
    offsets = range_stats.select(
        key, "_range", (cumulative_count - col("last")).alias("_shift")
    )
    with_offsets = lookup(
        sorted_df, offsets, [key, "_range"], null_safe=True, rescan=True
    )
    return with_offsets.select(
        *rows.columns, (col("_row") + col("_shift")).cast("int").alias(name)
    )


def first_within(
    rows: DataFrame, key: str, order: SortOrder, count: int, name: str = "rank"
) -> DataFrame:
    """Return the top `count` rows per key, ranked from 1. Spark applies the group limit before the shuffle."""
    return number_rows_by_key(rows, key, order, name, hot=False).filter(
        col(name) <= count
    )


def first_rows(
    rows: DataFrame, order: SortOrder, count: int, name: str = "rank"
) -> DataFrame:
    """Return the top `count` rows overall, ranked from 1. The limit is applied before the unpartitioned window."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )
