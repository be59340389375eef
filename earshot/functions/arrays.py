"""Array expressions and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1. Empty when count is 0, where `sequence` would count down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each array element and sum the results."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def collect_ordered_list(value_col: str, by: str) -> Column:
    """Collect each group's values into an array ordered by the `by` column."""
    return sort_array(collect_list(struct(by, value_col)))[value_col]
