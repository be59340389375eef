"""Deterministic random sampling based on hashes of a seed and a row's keys.

Unlike `rand`, the values do not depend on row order or partitioning, so they are stable across task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    cos,
    isnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from earshot.functions.arrays import indices


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys. `salt` keeps different samples on the same keys independent."""
    return xxhash64(xxhash64(lit(f"{salt}:{seed}")), *keys)


def seeded_row_hash(seed: int, salt: str, columns: list[str]) -> Column:
    """Return a seeded hash of a whole row. `xxhash64` skips nulls, so null indicators are hashed as well."""
    return seeded_hash(seed, salt, *columns, *(isnull(column) for column in columns))


def uniform_int(hash_col: Column, bound: Column) -> Column:
    """Map a hash to a uniform integer in [0, bound), or null if the bound is 0."""
    return when(bound > 0, pmod(hash_col, bound))


def uniform(hash_col: Column) -> Column:
    """Map a hash to a uniform value strictly between 0 and 1."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / float(2**52)


def normal(hash_col: Column) -> Column:
    """Map a hash to a standard normal value using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(hash_col)))
    return radius * cos(2.0 * math.pi * uniform(xxhash64(hash_col)))


def with_random_subset(
    df: DataFrame, output_col: str, hash_col: Column, bound: Column, count: Column
) -> DataFrame:
    """Add an array of min(count, bound) integers sampled uniformly from [0, bound) without replacement.

    The first `count` distinct values in a sequence of independent draws form a uniform subset. If there are
    too few, which only happens when `bound` is close to `count`, fall back to permuting the full range.
    """
    count = least(count, bound).cast("int")
    candidates = col(output_col)
    # Expect about count^2 / (2 * bound) duplicate draws, so oversample by several times that.
    extra_draws = least(ceil(try_divide(4.0 * count * count, bound)), 2 * count) + 16
    draws = transform(
        sequence(lit(1), extra_draws + count),
        lambda attempt: uniform_int(xxhash64(hash_col, attempt), bound),
    )
    hashed_range = transform(
        indices(bound),
        lambda value: struct(xxhash64(value, hash_col), value.alias("value")),
    )
    shuffled = when(size(candidates) >= count, candidates).otherwise(
        sort_array(hashed_range)["value"]
    )
    return df.withColumn(output_col, array_distinct(draws)).withColumn(
        output_col, F.slice(shuffled, 1, count)
    )
