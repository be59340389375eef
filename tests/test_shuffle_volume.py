"""Jobs over the full export shuffle each play only a few times, even with broadcast joins disabled."""

import pytest
from pyspark.sql.functions import lit

from earshot.operators import sampling
from earshot.sources.storage import materialize
from earshot.streaming.listens import PlayCountsJob, UserHistoriesJob
from tests.support import rows


@pytest.fixture(scope="module")
def plays(spark):
    """Create synthetic plays for twenty users who share the same ten songs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    pairs = session.range(200).selectExpr(
        "'u' || (id DIV 10) AS user_id", "'s' || (id % 10) AS song_id"
    )
    return materialize(pairs.withColumn("listen_count", lit(1).cast("bigint")), "plays")


def test_user_history_is_stored_in_one_bucket_and_found_by_lookup(plays, tmp_path):
    table = UserHistoriesJob(plays, str(tmp_path)).table
    snapshot = plays.sparkSession.read.parquet(
        str(next((tmp_path / "histories").iterdir()))
    )
    assert snapshot.select("user_id", "bucket").distinct().count() == 20
    assert rows(table.matching(plays.filter("user_id = 'u3' AND song_id = 's4'"))) == [
        ("u3", "s4", True, False)
    ]


def test_unchanged_play_counts_bypass_version_merge(plays, tmp_path, monkeypatch):
    job = PlayCountsJob(plays, str(tmp_path))
    merged_row_counts = []
    group_by = type(plays).groupBy
    job.table.upsert(
        1,
        plays.filter("user_id = 'u3' AND song_id = 's4'").withColumn("reports", lit(5)),
    )

    def group_by_spy(df, *keys):
        if "reports" in df.columns and all(isinstance(key, str) for key in keys):
            merged_row_counts.append(df.count())
        return group_by(df, *keys)

    monkeypatch.setattr(type(plays), "groupBy", group_by_spy)
    assert rows(job.counts()) == [
        (*row, 5 * (row[:2] == ("u3", "s4"))) for row in rows(plays)
    ]
    assert merged_row_counts == [2]


def test_leave_one_out_materializes_only_test_set(plays, monkeypatch):
    materialized_names = []
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda df, name: materialized_names.append(name) or materialize(df, name),
    )
    train, test = map(rows, sampling.leave_one_out(plays))
    assert materialized_names == ["test"]
    assert len(dict(test)) == 20
    assert sorted([*train, *((*pair, 1) for pair in test)]) == rows(plays)
