"""Salted joins, range-partitioned row numbering and replication match their plain Spark equivalents."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from earshot.operators.numbering import number_rows, number_rows_by_key
from earshot.operators.sharding import PairWorkload, replicate
from earshot.operators.skew import HotKeys, has_hot_key, lookup
from tests.support import rows


@pytest.fixture(scope="module")
def uncoalesced(tight_spark):
    """Yield the session with low limits, with AQE partition coalescing disabled."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    tight_spark.conf.set(config_key, "false")
    yield tight_spark
    tight_spark.conf.unset(config_key)


@pytest.fixture(scope="module")
def skewed(uncoalesced):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    return uncoalesced.range(1_500).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 + 1 END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [True, False])
def test_salted_lookup_matches_plain_join(uncoalesced, skewed, how, null_safe):
    lookup_df = uncoalesced.sql(
        "SELECT * FROM VALUES (0L, 'a'), (0L, 'b'), (7L, 'c'), (NULL, 'd') AS t(key, tag)"
    )
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    expected_df = skewed.join(lookup_df, condition, how).drop(lookup_df.key)
    assert rows(lookup(skewed, lookup_df, "key", how, null_safe=null_safe)) == rows(
        expected_df
    )


def test_lookup_distributes_hot_key_with_mismatched_integer_types(uncoalesced, skewed):
    lookup_df = uncoalesced.range(60).selectExpr("int(id) AS key", "id AS tag")
    joined_df = lookup(skewed, lookup_df, "key", "inner").select(
        "key", spark_partition_id()
    )
    partition_counts = Counter(
        partition for key, partition in rows(joined_df) if key == 0
    )
    assert partition_counts.total() == 500
    assert max(partition_counts.values()) < 250


def test_lookup_distributes_duplicate_rows_across_partitions(uncoalesced, skewed):
    joined_df = lookup(
        skewed.select("key"), uncoalesced.range(60).toDF("key"), "key", "left_semi"
    )
    partition_counts = Counter(
        partition
        for key, partition in rows(joined_df.withColumn("task", spark_partition_id()))
        if key == 0
    )
    assert partition_counts.total() == 500
    assert max(partition_counts.values()) < 250


def test_all_hot_keys_are_salted_regardless_of_count(uncoalesced):
    hot_keys_df = uncoalesced.range(150_000).selectExpr("id % 1500 AS key")
    assert (
        HotKeys.of(hot_keys_df, "key")
        .copy(uncoalesced.range(1_501).toDF("key"), ["key"])
        .count()
        == 2 * 1_500 + 1
    )


def test_hot_user_is_split_across_shards(skewed):
    pairs_df = skewed.dropna().selectExpr("key AS user_id", "id AS item_id")
    assert has_hot_key(pairs_df, "user_id")
    assert not has_hot_key(pairs_df, "item_id")
    assert (
        PairWorkload.of(pairs_df)
        .sharded()
        .filter("user_id = 0")
        .select("shard")
        .distinct()
        .count()
        > 5
    )


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered_df, count = number_rows(
        skewed.select("id"), [desc("id")], "number", start=10
    )
    assert count == 1_500
    assert rows(numbered_df) == [(n, 1_509 - n) for n in range(1_500)]


def test_hot_key_row_numbers_match_window_function(skewed):
    range_df, window_df = (
        number_rows_by_key(skewed, "key", [desc("id")], "place", hot=hot)
        for hot in (True, False)
    )
    assert range_df.dtypes == window_df.dtypes
    assert rows(range_df) == rows(window_df)


@pytest.mark.parametrize("copies", [1, 3, 1_000])
def test_replicate_assigns_index_to_each_copy(spark, copies):
    expected = [
        (row_id, copy_index) for row_id in range(2) for copy_index in range(copies)
    ]
    assert rows(replicate(spark.range(2), copies, "copy")) == expected
