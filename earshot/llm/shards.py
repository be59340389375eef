"""Shard records through a fixed set of virtual slots, using only DataFrame functions.

Each record is assigned to a slot by a stable hash. A small, versioned map assigns slots to
shards. Rebalancing updates that map, so only the records in reassigned slots have to move.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    split,
    xxhash64,
)

from earshot.llm.ordering import with_prefix_sum
from earshot.llm.staging import stage
from earshot.llm.words import text_or_empty
from earshot.sources.storage import join_path, entries, is_write_complete


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: `owners[slot]` is the shard that holds the slot's records."""

    version: int
    owners: tuple[int, ...]

    def shard_of(self, slot: Column) -> Column:
        """Return the shard that owns a virtual slot."""
        return split(lit(",".join(map(str, self.owners))), ",").cast("array<int>")[slot]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version as `virtual_slot, shard` rows. Existing versions are never overwritten."""
        slot = col("id").cast("int")
        slots = spark.range(len(self.owners), numPartitions=1)
        assignments = slots.select(
            slot.alias("virtual_slot"), self.shard_of(slot).alias("shard")
        )
        assignments.write.parquet(_version_path(map_dir, self.version))

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version. By default, return the latest fully written version, or None if there is none."""
        if version is None:
            complete_versions = (
                v
                for v in reversed(_list_versions(spark, map_dir))
                if is_write_complete(spark, _version_path(map_dir, v))
            )
            if (version := next(complete_versions, None)) is None:
                return None
        rows = spark.read.parquet(_version_path(map_dir, version)).collect()
        return cls(version, tuple(shard for _, shard in sorted(rows)))


def _version_path(map_dir: str, version: int) -> str:
    return join_path(map_dir, f"version={version}")


def _list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    return sorted(
        int(name.removeprefix("version="))
        for name in entries(spark, map_dir)
        if name.startswith("version=")
    )


def _checksum() -> Column:
    return crc32(text_or_empty().cast("binary"))


def virtual_slot(slots: int) -> Column:
    """Hash `doc_id` to a slot, so duplicate texts spread across slots. Null ids fall back to the `text` checksum."""
    return pmod(
        xxhash64(coalesce(col("doc_id").cast("long"), _checksum())), lit(slots)
    ).cast("int")


def rebalance(
    owners: tuple[int, ...],
    slot_bytes: Mapping[int, int],
    shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    """Reassign a small number of slots so that shard sizes differ by at most `tolerance` times the mean, if possible.

    Slots of removed shards are redistributed first. Each subsequent step moves, from a larger shard to a
    smaller one, the slot closest to half their size difference.
    """
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, owner in enumerate(owners):
        insort(
            slots_by_shard[owner if owner < shards else slot % shards],
            (slot_bytes.get(slot, 0), slot),
        )
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
    max_gap = tolerance * sum(loads) / shards

    def find_best_move() -> tuple[int, int, tuple[int, int]] | None:
        shards_by_load = sorted(range(shards), key=loads.__getitem__)
        for source in reversed(shards_by_load):
            for target in shards_by_load:
                if (gap := loads[source] - loads[target]) <= max_gap:
                    break
                index = bisect_left(slots_by_shard[source], (gap / 2, 0))
                if candidates := [
                    entry
                    for entry in slots_by_shard[source][max(0, index - 1) : index + 1]
                    if 0 < entry[0] < gap
                ]:
                    return (
                        source,
                        target,
                        min(candidates, key=lambda entry: abs(2 * entry[0] - gap)),
                    )
        return None

    while move := find_best_move():
        source, target, entry = move
        slots_by_shard[source].remove(entry)
        insort(slots_by_shard[target], entry)
        loads[source], loads[target] = (
            loads[source] - entry[0],
            loads[target] + entry[0],
        )
    return tuple(
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard, shard_slots in enumerate(slots_by_shard)
            for _, slot in shard_slots
        )
    )


def plan_shards(
    docs: DataFrame,
    map_dir: str,
    shards: int,
    slots: int = 4_096,
    tolerance: float = 0.002,
) -> tuple[DataFrame, SlotMap]:
    """Assign `doc_id, text` rows to shards of nearly equal byte size, starting from the latest map in `map_dir`.

    A new version is saved if the map changes. A row's size is its text's UTF-8 byte length plus one; null
    text is treated as empty. Every row is assigned, and duplicate rows are adjacent. Slots are never split, so a
    text larger than the mean shard size leaves its shard oversized. For empty input, slots are assigned round-robin.

    Args:
        slots: the number of virtual slots in the initial map; ignored if a saved map exists.
        tolerance: the allowed size difference between shards, as a fraction of the mean shard size.

    Returns:
        The manifest and the slot map. The manifest has `doc_id, size, text_crc32, virtual_slot, shard`
        and `position`, the zero-based index within the shard.
    """
    spark = docs.sparkSession
    slot_map = SlotMap.load(spark, map_dir)
    slots = len(slot_map.owners) if slot_map else slots
    if not 1 <= shards <= slots:
        raise ValueError(
            f"the number of shards must be from 1 to that of the slots, {slots}"
        )
    size = octet_length(text_or_empty()).cast("long") + 1
    slot = virtual_slot(slots).alias("virtual_slot")
    records = stage(
        docs.select(
            "doc_id", size.alias("size"), _checksum().alias("text_crc32"), slot
        ),
        "records",
    )
    slot_bytes = dict(records.groupBy("virtual_slot").agg(F.sum("size")).collect())
    initial_owners = (
        slot_map.owners if slot_map else tuple(slot % shards for slot in range(slots))
    )
    owners = rebalance(initial_owners, slot_bytes, shards, tolerance)
    if not slot_map or owners != initial_owners:
        slot_map = SlotMap(max(_list_versions(spark, map_dir), default=0) + 1, owners)
        slot_map.save(spark, map_dir)
    sharded = records.withColumn("shard", slot_map.shard_of(col("virtual_slot")))
    order_by = ["doc_id", "text_crc32", "size"]
    return (
        with_prefix_sum(
            sharded, ["shard"], col("virtual_slot"), order_by, lit(1), "position"
        ),
        slot_map,
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write all columns of `docs` as Parquet to a new directory, partitioned by `shard`.

    An existing `shard` column is overwritten. Range partitioning by slot spreads a large shard over multiple tasks.
    """
    slot = virtual_slot(len(slot_map.owners))
    sharded = docs.withColumn("shard", slot_map.shard_of(slot)).repartitionByRange(
        "shard", slot
    )
    sharded.sortWithinPartitions("shard", slot, "doc_id").write.partitionBy(
        "shard"
    ).parquet(path)
