"""Data sources round-trip valid data and reject invalid input."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit
from earshot.operators.network import Network
from earshot.sources import rating_files, storage
from earshot.sources.tables import (
    SCHEMAS,
    read_table,
    read_tables,
    find_schema_mismatches,
)
from earshot.sources.weights import WEIGHT_TABLES, load_network, save_network
from tests.support import make_ratings_df, rows


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that reads files in input splits of only a few lines."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    return session


def test_rating_files_round_trip_and_align_by_line(spark, tmp_path):
    train_df = make_ratings_df(spark, {2: [5, 5], 1: [2**40]}).withColumn(
        "rating", lit(1)
    )
    test_df = make_ratings_df(spark, {2: [5], 1: [2**40]})
    negatives_df = spark.createDataFrame(
        [(1, [9, 3, 9]), (2, [])], "user_id bigint, negatives array<bigint>"
    )
    for _ in range(2):
        rating_files.write_rating_files(train_df, test_df, negatives_df, str(tmp_path))

    def read_output(name):
        return "".join(
            part.read_text() for part in sorted(Path(tmp_path, name).glob("part-*"))
        )

    assert read_output("test.rating") == f"1\t{2**40}\n2\t5\n"
    assert read_output("test.negative") == "1\t9\t3\t9\n2\n"
    loaded = rating_files.to_dataset(
        rating_files.parse_lines(rating_files.read_lines(spark, str(tmp_path)))
    )
    assert list(map(rows, loaded)) == [
        rows(train_df),
        rows(test_df),
        [(1, 0, 9), (1, 1, 3), (1, 2, 9)],
    ]


def test_missing_rating_file_error_includes_file_name(spark, tmp_path):
    for name in ("train.rating", "test.negative"):
        (tmp_path / name).write_text("1\t2\n")
    with pytest.raises(FileNotFoundError, match="test.rating"):
        rating_files.read_lines(spark, str(tmp_path))


def test_stored_tables_are_validated_against_declared_schema(
    spark, small_warehouse, tmp_path
):
    assert not any(
        find_schema_mismatches(spark, small_warehouse, name) for name in SCHEMAS
    )
    spark.sql("SELECT 'u' AS user_id, 1.5D AS listen_count").write.parquet(
        f"{tmp_path}/plays.parquet"
    )
    assert find_schema_mismatches(spark, str(tmp_path), "plays") == {
        "song_id": None,
        "listen_count": "double",
    }
    with pytest.raises(ValueError, match="lacks the column song_id"):
        read_table(spark, str(tmp_path), "plays")
    spark.sql("SELECT 'f' AS file_name, 1 AS line_no, '' AS line").write.parquet(
        f"{tmp_path}/file_lines.parquet"
    )
    assert rows(read_table(spark, str(tmp_path), "file_lines")) == [("f", 1, "")]
    with pytest.raises(ValueError, match="line_no as int"):
        read_table(spark, str(tmp_path), "file_lines", exact_types=True)


def test_saved_weights_round_trip(spark, odd_warehouse, tmp_path):
    save_network(load_network(spark, odd_warehouse), str(tmp_path))
    for name in WEIGHT_TABLES:
        assert rows(read_table(spark, str(tmp_path), name)) == rows(
            read_table(spark, odd_warehouse, name)
        )
    with pytest.raises(ValueError, match="being read"):
        save_network(load_network(spark, str(tmp_path)), str(tmp_path))
    with pytest.raises(ValueError, match="have layers"):
        load_network(spark, str(tmp_path), (32, 16, 8))
    (tmp_path / "song_vectors.parquet" / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="song_vectors"):
        load_network(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="user_vectors"):
        load_network(spark, f"{tmp_path}/nowhere")


@pytest.mark.parametrize(
    ("table", "damage"),
    [
        (
            0,
            lambda vectors_df: vectors_df.withColumn(
                "vec", expr("if(user_id = 5, slice(vec, 1, 31), vec)")
            ),
        ),
        (2, lambda layers_df: layers_df.filter("NOT (layer = 2 AND unit = 3)")),
        (2, lambda layers_df: layers_df.filter("layer < 4")),
        (2, lambda layers_df: layers_df.withColumn("activation", lit("relu"))),
    ],
)
def test_incompatible_weights_are_rejected(spark, odd_warehouse, table, damage):
    tables = read_tables(spark, odd_warehouse, *WEIGHT_TABLES)
    tables[table] = damage(tables[table])
    with pytest.raises(ValueError):
        Network.from_tables(*tables)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.earshot.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        storage.scratch_path(spark, "numbers")
