"""Partition users into shards and send each shard the model rows its NumPy task needs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.operators.skew import HotKeys, fingerprint, is_broadcastable
from earshot.session import TaskLimits, pieces, task_count
from earshot.sources.storage import materialize_counted

# Above this many copies per row, replication is itself distributed across tasks.
_COPIES_PER_TASK = 256

# Below this many pairs per task, task overhead outweighs the added parallelism.
_MIN_PAIRS_PER_TASK = 40_000

# In-memory copies of a pair during scoring: input, indices, scored pair and output.
_PAIR_COPIES = 4

# Maximum tasks per stage. Beyond this, a task processes several groups sequentially.
_MAX_TASKS = 100_000

Task = Callable[[int, pa.Table, pa.Table], Iterable[dict]]


def estimate_scoring_tasks(spark: SparkSession, num_pairs: int) -> int:
    """Return the number of tasks needed to score `num_pairs` pairs."""
    return task_count(
        spark, num_pairs, _MIN_PAIRS_PER_TASK, TaskLimits.of(spark).rows_per_task
    )


class PairWorkload(NamedTuple):
    """Distinct `user_id, item_id` rows, the number of `tasks` needed to score them, and their `hot` user keys.

    Each task's pairs must be split into `parts` chunks so that the copies made during scoring also fit in memory.
    """

    rows: DataFrame
    tasks: int
    hot: HotKeys
    parts: int = 1

    @classmethod
    def of(cls, pairs: DataFrame) -> PairWorkload:
        """Size the workload for `pairs`, materializing them unless they are small enough to broadcast."""
        spark = pairs.sparkSession
        if is_broadcastable(pairs):
            return cls(pairs, spark.sparkContext.defaultParallelism, HotKeys())
        return cls.of_stored(*materialize_counted(pairs, "pairs"))

    @classmethod
    def of_stored(cls, pairs: DataFrame, num_pairs: int) -> PairWorkload:
        """Size the workload for `num_pairs` already materialized pairs."""
        num_tasks = estimate_scoring_tasks(pairs.sparkSession, num_pairs)
        rows_per_task = TaskLimits.of(pairs.sparkSession).rows_per_task
        return cls(
            pairs,
            num_tasks,
            HotKeys.of(pairs, "user_id"),
            pieces(_PAIR_COPIES * num_pairs, num_tasks * rows_per_task),
        )

    def scored_schema(self) -> StructType:
        """Return the input schema with a `score` column appended."""
        return StructType(list(self.rows.schema)).add("score", "double")

    def sharded(self) -> DataFrame:
        """Add a `shard` column. Each user maps to one shard, except hot users, which are salted across several."""
        base_shard = bucket(self.tasks, "user_id")
        if not self.hot:
            return self.rows.withColumn("shard", base_shard)
        salted = self.hot.scatter(self.rows, ["user_id"], F.hash("item_id"))
        return salted.withColumn(
            "shard", (base_shard + col("_salt")) % self.tasks
        ).drop("_salt")


def bucket(num_buckets: int, key: str) -> Column:
    """Hash the key to a deterministic bucket id in [0, num_buckets)."""
    return pmod(fingerprint(key), lit(num_buckets)).cast("int")


def replicate(df: DataFrame, num_copies: int, index_col: str) -> DataFrame:
    """Replicate each row `num_copies` times, with a zero-based copy index in `index_col`."""
    if num_copies <= _COPIES_PER_TASK:
        return df.withColumn(index_col, explode(sequence(lit(0), lit(num_copies - 1))))
    stride = math.isqrt(num_copies)
    start = col(index_col)
    return (
        df.withColumn(
            index_col, explode(sequence(lit(0), lit(num_copies - 1), lit(stride)))
        )
        .repartition(stride, index_col)
        .withColumn(
            index_col,
            explode(sequence(start, least(start + stride, lit(num_copies)) - 1)),
        )
    )


def distribute_to_shards(
    df: DataFrame, shard_keys: DataFrame, num_shards: int, *, fits: bool
) -> DataFrame:
    """Distribute a table with one row per key to the shards that need its rows, adding `shard`.

    A table that `fits` in one task is replicated to all shards. Otherwise it is joined to
    `shard_keys` (`shard, <key>`), so each shard receives only the rows it needs, once each.
    """
    if fits:
        return replicate(df, num_shards, "shard")
    return df.hint("merge").join(
        shard_keys.distinct(),
        [column for column in shard_keys.columns if column != "shard"],
    )


def group_round_robin(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group by a key in [0, num_groups), assigning groups to partitions round-robin to avoid hash collision skew."""
    # Spark's Arrow writer takes quadratic time on consecutive null arrays, so replace them with empty arrays.
    # Aliasing assigns new expression IDs, so both sides of a cogroup can derive from the same DataFrame.
    select_exprs = (
        (
            f"coalesce(`{name}`, array()) AS `{name}`"
            if dtype.startswith("array")
            else f"`{name}` AS `{name}`"
        )
        for name, dtype in df.dtypes
    )
    return (
        df.selectExpr(*select_exprs)
        .repartitionById(min(num_groups, _MAX_TASKS), key)
        .groupBy(key)
    )


def in_tasks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    num_groups: int,
    task: Task,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by a key in [0, num_groups) and apply `task` to each group.

    `task(key, left rows, right rows)` yields dictionaries of result columns. Groups without left
    rows are skipped.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_group(
        group_key: tuple, left_rows: pa.Table, right_rows: pa.Table
    ) -> pa.Table:
        batches = (
            task(group_key[0].as_py(), left_rows, right_rows)
            if left_rows.num_rows
            else ()
        )
        tables = [pa.table(batch, schema=arrow_schema) for batch in batches]
        return pa.concat_tables([arrow_schema.empty_table(), *tables]).combine_chunks()

    return (
        group_round_robin(left, key, num_groups)
        .cogroup(group_round_robin(right, key, num_groups))
        .applyInArrow(process_group, schema)
    )
