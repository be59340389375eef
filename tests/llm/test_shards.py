import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from earshot.llm import queries
from earshot.llm.shards import SlotMap, plan_shards, rebalance, write_shards
from tests.llm.corpora import make_edge_case_documents, uses_python_udf, make_df
from tests.support import rows


def assert_contiguous_positions(positions):
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_edge_case_documents_appear_in_manifest_and_shards(spark, tmp_path):
    docs = make_df(spark, make_edge_case_documents())
    manifest, slot_map = plan_shards(docs, str(tmp_path / "maps"), shards=4)
    encoded = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    manifest_rows = Counter(rows(manifest.select("doc_id", "size", "text_crc32")))
    assert manifest_rows == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert_contiguous_positions(rows(manifest.select("shard", "position")))
    assert not uses_python_udf(manifest)

    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df.drop("shard")) == rows(docs.drop("shard"))
    assert rows(written_df.select("doc_id", "shard")) == rows(
        manifest.select("doc_id", "shard")
    )


def test_slot_map_versions_are_immutable_and_created_only_on_change(spark, tmp_path):
    maps_dir = str(tmp_path)
    docs = make_df(
        spark,
        [(n, "the same text" if n % 3 == 0 else "x" * (n % 50)) for n in range(6_000)],
    )
    before, map_v1 = plan_shards(docs, maps_dir, shards=8)
    assert plan_shards(docs, maps_dir, shards=8)[1] == map_v1
    after, map_v2 = plan_shards(docs, maps_dir, shards=9)
    assert (map_v1.version, map_v2.version) == (1, 2)
    assert (SlotMap.load(spark, maps_dir, 1), SlotMap.load(spark, maps_dir)) == (
        map_v1,
        map_v2,
    )
    with pytest.raises(AnalysisException):
        map_v1.save(spark, maps_dir)

    before, after = (
        manifest.toArrow().to_pandas().set_index("doc_id").sort_index()
        for manifest in (before, after)
    )
    shard_bytes = after.groupby("shard")["size"].sum()
    assert len(shard_bytes) == 9 and shard_bytes.max() < 1.005 * shard_bytes.min()
    assert after["size"][before.shard != after.shard].sum() < 1.1 * shard_bytes.mean()


def test_scale_down_moves_little_data_beyond_removed_shards():
    rng = random.Random(13)
    slot_bytes = {slot: int(rng.lognormvariate(8, 1)) for slot in range(4_096)}
    before = rebalance(tuple(slot % 10 for slot in slot_bytes), slot_bytes, 10, 0.002)
    after = rebalance(before, slot_bytes, 7, 0.002)
    shard_bytes = [
        sum(size for slot, size in slot_bytes.items() if after[slot] == shard)
        for shard in range(7)
    ]
    assert max(after) == 6 and max(shard_bytes) < 1.003 * min(shard_bytes)
    assert sum(
        size for slot, size in slot_bytes.items() if before[slot] != after[slot]
    ) < 0.33 * sum(shard_bytes)


def test_empty_input_assigns_slots_round_robin(spark, tmp_path):
    manifest, slot_map = plan_shards(
        make_df(spark, []), str(tmp_path), shards=3, slots=6
    )
    assert manifest.count() == 0 and slot_map == SlotMap(1, (0, 1, 2, 0, 1, 2))


def test_shard_manifest_query_balances_sixteen_shards(spark, medium_warehouse):
    manifest = queries.shard_manifest(spark, medium_warehouse).toArrow().to_pandas()
    shard_bytes = manifest.groupby("shard")["size"].sum()
    assert (
        list(shard_bytes.index) == list(range(16))
        and shard_bytes.max() < 1.01 * shard_bytes.min()
    )
    assert_contiguous_positions(list(zip(manifest.shard, manifest.slot)))
