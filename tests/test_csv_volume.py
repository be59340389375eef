"""CSV exports with one row per play are gzip-compressed and readable by standard CSV parsers."""

import csv
import gzip

from earshot.queries import exports
from tests.support import rows


def records(csv_dir) -> list[dict]:
    csv_rows = []
    for part_file in csv_dir.glob("part-*"):
        with gzip.open(part_file, "rt", newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    return csv_rows


def test_model_files_are_prepared_from_compressed_merged_table(
    spark, odd_warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "scratch_path", lambda _, name: str(tmp_path / name))
    train_counts = rows(
        exports.prepare_model_files(spark, odd_warehouse).select(
            "original_id", "train_rows"
        )
    )
    valid_user_ids = [
        row["user_id"]
        for row in records(tmp_path / "prepared/merged.csv")
        if row["user_id"] and row["song_id"]
    ]
    assert valid_user_ids
    assert train_counts == [
        (user, valid_user_ids.count(user)) for user in sorted(set(valid_user_ids))
    ]


def test_preprocessing_compresses_plays_and_merged_table(
    spark, odd_warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "scratch_path", lambda _, name: str(tmp_path / name))
    titles = sorted(
        title or ""
        for title, in rows(
            exports.preprocess_plays(spark, odd_warehouse).select("title")
        )
    )
    assert (
        sorted(row["title"] for row in records(tmp_path / "preprocessed/merged.csv"))
        == titles
    )
    assert (
        len(records(tmp_path / "exports/plays.csv"))
        == spark.read.parquet(f"{odd_warehouse}/plays.parquet").count()
    )
