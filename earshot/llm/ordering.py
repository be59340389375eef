"""Running aggregates over groups that may be too large for a single window partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from earshot.functions.draws import uniform
from earshot.llm.staging import stage, stage_with_metrics
from earshot.operators.numbering import SortOrder, number_rows_by_key
from earshot.operators.skew import has_hot_key
from earshot.session import TaskLimits


def _preceding_rows_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Stage `df` and add `copy`, a one-based row number per key. Return the result and the total row count."""
    indexed = df.withColumn("_arrival", monotonically_increasing_id())
    staged, metrics = stage_with_metrics(indexed, "rows", rows=count("*"))
    rows_per_task = TaskLimits.of(df.sparkSession).rows_per_task
    is_skewed = metrics["rows"] > rows_per_task and has_hot_key(
        staged, key, rows_per_task
    )
    numbered = number_rows_by_key(staged, key, staged.columns, "copy", hot=is_skewed)
    return numbered.drop("_arrival"), metrics["rows"]


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `value`, partitioned by `keys` and ordered by `bucket`, then `order_by`.

    Each bucket is summed independently and offset by the preceding buckets' totals. Keys and buckets must be non-null.
    """
    bucketed = df.withColumn("_cell", bucket)
    group_cols = [*keys, "_cell"]
    totals = bucketed.groupBy(*group_cols).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *group_cols,
        F.sum("_total").over(_preceding_rows_window(keys, ["_cell"])).alias("_shift"),
    )
    prefix_sum = zeroifnull("_shift") + zeroifnull(
        F.sum(value).over(_preceding_rows_window(group_cols, order_by))
    )
    return bucketed.join(offsets, group_cols).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_shuffled_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    shuffle_key: Column,
    max_group_size: int,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Apply `with_prefix_sum` in the random order given by `shuffle_key`, for groups of up to `max_group_size` rows.

    Uses sqrt(`max_group_size`) buckets, which limits each window partition to roughly that many rows.
    """
    random_value = uniform(shuffle_key)
    return with_prefix_sum(
        df,
        keys,
        floor(random_value * math.isqrt(max_group_size)),
        [random_value, *df.columns],
        value,
        output_col,
    )


def with_prefix_extremum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `agg_func` (`min` or `max`) of `value_col` over the preceding rows with the same `keys`.

    `order_by` must define a total order. Rows are range-partitioned evenly, and each partition is
    seeded with the extremum of the preceding partitions.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    extrema = partitioned.groupBy(*keys, "_range").agg(
        agg_func(value_col).alias(value_col)
    )
    seeds = extrema.withColumns(
        {
            value_col: agg_func(value_col).over(
                _preceding_rows_window(keys, ["_range"])
            ),
            "_seed": lit(True),
        }
    )
    seeded = partitioned.unionByName(
        seeds.filter(isnotnull(value_col)), allowMissingColumns=True
    )
    window = _preceding_rows_window(
        [*keys, "_range"], [desc_nulls_last("_seed"), *order_by]
    )
    return (
        seeded.withColumn(output_col, agg_func(value_col).over(window))
        .filter("_seed IS NULL")
        .drop("_range", "_seed")
    )
