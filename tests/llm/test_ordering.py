from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from earshot.llm.ordering import (
    with_prefix_extremum,
    number_duplicates,
    with_prefix_sum,
)
from tests.support import rows


def make_skewed_table(spark):
    rng = np.random.default_rng(18)
    keys = rng.choice([0, 0, 0, 1, 2], 600)
    values = rng.integers(1_000, size=600) + 3 * np.arange(600)
    return (
        keys,
        values,
        spark.createDataFrame(
            pa.table({"at": np.arange(600), "key": keys, "value": values})
        ),
    )


def test_prefix_sum_accumulates_across_buckets(spark):
    keys, values, df = make_skewed_table(spark)
    result_df = with_prefix_sum(
        df, ["key"], floor(col("at") / 50), ["at"], col("value"), "before"
    )
    expected = [
        total
        for key in range(3)
        for total in accumulate(values[keys == key][:-1], initial=0)
    ]
    assert [
        row[-1] for row in rows(result_df.select("key", "at", "before"))
    ] == expected


def test_prefix_extremum_propagates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys, values, df = make_skewed_table(session)
    result_df = with_prefix_extremum(df, ["key"], ["at"], F.max, "value", "before")
    expected = [
        running_max
        for key in range(3)
        for running_max in [None, *accumulate(values[keys == key][:-1], max)]
    ]
    assert len(result_df.inputFiles()) > 3
    assert [
        row[-1] for row in rows(result_df.select("key", "at", "before"))
    ] == expected


def test_numbers_hot_key_duplicates_across_partitions_regardless_of_compression(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.earshot.rows_per_task", "100")
    numbered_df, row_count = number_duplicates(
        session.range(900).select(lit(7).alias("key")), "key"
    )
    assert len(numbered_df.inputFiles()) > 3
    assert (row_count, rows(numbered_df)) == (
        900,
        [(7, copy_number) for copy_number in range(1, 901)],
    )
