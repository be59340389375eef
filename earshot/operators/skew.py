"""Skew-aware joins and repartitioning for tables with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from earshot.session import TaskLimits, task_count
from earshot.sources.storage import materialize, materialize_counted

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLED_ROWS = 200

# Maximum Bloom filter size in 64-bit words; holds about ten million keys with a low false positive rate.
_FILTER_WORDS = 1 << 20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def fingerprint(*keys: str) -> Column:
    """Hash the keys as strings, so the result matches across tables that use different integer types."""
    return xxhash64(*(col(key).cast("string") for key in keys))


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed the per-task row limit, each with its number of salt buckets. Falsy if there are none.

    Key frequencies are estimates and affect only partitioning.
    """

    salts: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.salts is not None

    @classmethod
    def of(cls, df: DataFrame, *keys: str, capacity: int | None = None) -> HotKeys:
        """Detect hot keys from a sample of `df`.

        `capacity` is the per-task row limit. If omitted, the session's limit applies and
        broadcastable tables are treated as having no hot keys.
        """
        if capacity is None and is_broadcastable(df):
            return cls()
        capacity = capacity or TaskLimits.of(df.sparkSession).rows_per_task
        fraction = min(1.0, _SAMPLED_ROWS / capacity)
        counts = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(F.count("*").alias("_sampled"))
        )
        return cls.counted(counts, keys, col("_sampled") / fraction, capacity)

    @classmethod
    def counted(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        frequency: Column,
        capacity: int | None = None,
    ) -> HotKeys:
        """Detect hot keys from a table with one row per key, where `frequency` is each key's row count."""
        num_salts = ceil(
            frequency / (capacity or TaskLimits.of(df.sparkSession).rows_per_task)
        ).cast("int")
        hot = df.filter(num_salts > 1).select(
            fingerprint(*keys).alias("_hot_key"), num_salts.alias("_salts")
        )
        salts, count = materialize_counted(
            hot.coalesce(df.sparkSession.sparkContext.defaultParallelism), "hot-keys"
        )
        return cls(salts if count else None)

    def _with_salts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Safe to broadcast: each hot key fills a task, so there are fewer keys than tasks, at twelve bytes each.
        joined = df.join(
            broadcast(self.salts), fingerprint(*keys) == col("_hot_key"), "left"
        )
        return joined.drop("_hot_key").fillna(1, "_salts")

    def scatter(
        self, df: DataFrame, keys: Sequence[str], salt_source: Column
    ) -> DataFrame:
        """Add a `_salt` column: `salt_source` modulo the key's number of salt buckets."""
        return (
            self._with_salts(df, keys)
            .withColumn("_salt", pmod(salt_source, col("_salts")))
            .drop("_salts")
        )

    def copy(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per `_salt` value of its key."""
        salts = explode(sequence(lit(0), col("_salts") - 1))
        return self._with_salts(df, keys).withColumn("_salt", salts).drop("_salts")


def has_hot_key(df: DataFrame, key: str, capacity: int | None = None) -> bool:
    """Return whether any key exceeds the per-task row limit."""
    return bool(HotKeys.of(df, key, capacity=capacity))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    rescan: bool = False,
    hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join a DataFrame that may have hot keys, such as a hit song, to a lookup table with few rows per key.

    A lookup table within the broadcast threshold is broadcast, which makes skew harmless. Otherwise,
    each hot key is salted across several tasks and its lookup rows are replicated to each.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        null_safe: treat null join keys as equal.
        rescan: whether the join keys of `df` are cheap to recompute.
        hot: returns the hot keys without scanning `df`, from its source or from known counts. If neither
            this nor `rescan` is set, `df` is materialized before its keys are counted.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        # Hash each row's partition or file position so that exact duplicates can get different salts.
        hashable_cols = (
            col(f"`{name}`") for name, dtype in df.dtypes if "map<" not in dtype
        )
        row_hash = F.hash(*hashable_cols, spark_partition_id())
        if not (rescan or hot):
            df, row_hash = materialize(df, "lookup"), F.hash(
                "_metadata.file_name", "_metadata.row_index"
            )
        if hot_keys := hot() if hot else HotKeys.of(df, *join_keys):
            df = hot_keys.scatter(
                df.withColumn("_salt", row_hash), join_keys, col("_salt")
            )
            lookup_df = hot_keys.copy(lookup_df, join_keys)
            join_keys.append("_salt")
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    equal = equal_null if null_safe else (lambda left, right: left == right)
    join_conditions = [
        equal(col(key), col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())


def try_repartition_by_key(df: DataFrame, key: str) -> DataFrame | None:
    """Repartition by `key` into partitions of bounded size, or return None if any key exceeds the per-task limit.

    Aggregations that group by the key then need no further shuffle and do not spill. Rows with the
    same key are also shuffled together, so long ids compress well.
    """
    rows_per_task = TaskLimits.of(df.sparkSession).rows_per_task
    fraction = min(1.0, _SAMPLED_ROWS / rows_per_task)
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    total_rows, max_key_rows = counts.agg(
        zeroifnull(F.sum("_rows")), zeroifnull(F.max("_rows"))
    ).first()
    return (
        df.repartition(task_count(df.sparkSession, total_rows, 1, rows_per_task), key)
        if max_key_rows <= rows_per_task
        else None
    )


def repartition_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` ahead of aggregations that group by it, unless the key is skewed."""
    repartitioned = (
        repartition_if_small(df, key)
        if is_broadcastable(df)
        else try_repartition_by_key(df, key)
    )
    return df if repartitioned is None else repartitioned


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `keys_df` and rows whose key is not.

    The Bloom filter has a bounded size, so its false positive rate grows with the number of keys.
    """
    key_hash = fingerprint(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table by `keys` across all cores, ahead of an aggregation that groups by them.

    Otherwise a single task would read and aggregate it. Larger tables are returned unchanged so that
    partial aggregation runs before the shuffle.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        if is_broadcastable(df)
        else df
    )
