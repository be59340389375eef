"""Check the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest
from earshot.operators.itemcf import ItemCF
from earshot.operators.skew import lookup
from earshot.plans import train
from earshot.queries import dataset, exports, saved_network
from earshot.sources.storage import scratch_path
from tests.support import make_ratings_df, rows


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    conf_key = "spark.sql.maxPlanStringLength"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "1000000")
    yield explain
    spark.conf.set(conf_key, original_value)


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, small_warehouse, plan_of
):
    plan = plan_of(exports.first_row_per_song(spark, small_warehouse))
    assert "ReadSchema: struct<song_id:string>" in plan
    assert "PushedFilters: [IsNotNull(song_id)]" in plan


def test_top_k_applies_window_group_limit_before_shuffle(
    spark, small_warehouse, plan_of
):
    plan = plan_of(dataset.history_sample(spark, small_warehouse), mode="simple")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*15, Partial", plan)


def test_lookup_broadcasts_only_tables_within_threshold(spark, plan_of):
    small_df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(lookup(small_df, spark.range(1_000), "id"))
    assert "Broadcast" not in plan_of(
        lookup(small_df, spark.range(10**9), "id", rescan=True)
    )


@pytest.mark.parametrize("query", [saved_network.mlp_recommend])
def test_plan_has_no_cross_join_or_row_wise_python_udf(
    spark, small_warehouse, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plan_of(query(spark, small_warehouse))
    )


def test_tile_inputs_scale_with_interactions_not_users_times_heavy_users(spark):
    session = spark.newSession()
    session.conf.set("spark.earshot.paired_items", "4")

    def measure_rows_per_pair(n_heavy_users):
        items_by_user = {user: [0, 1 + user % 150] for user in range(2_000)}
        items_by_user |= {-n - 1: list(range(150)) for n in range(n_heavy_users)}
        model = ItemCF.fit(make_ratings_df(session, items_by_user))
        tile_inputs = model._sweep(model.histories.sizes())
        assert model.histories.collected == 150 * n_heavy_users
        return (
            tile_inputs.users.count() + tile_inputs.items.count()
        ) / model.histories.pairs

    assert measure_rows_per_pair(100) <= measure_rows_per_pair(1)
