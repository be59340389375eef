"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified by exact Jaccard similarity.

Texts with identical shingle sets are deduplicated before the search. Each bucket's members are first
compared only with its leader (the minimum id), which connects a group of near-duplicates in linear
time. Buckets that still span several components are then compared tile by tile, skipping pairs within
the largest component. This preserves connectivity without emitting redundant edges, and a few
unrelated documents in the bucket of a very large component cost only one extra pass over it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    first,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from earshot.kernels.columns import to_list_array, matrix, starts
from earshot.llm.components import connected_components, with_component
from earshot.llm.odd_sketches import SketchConfig
from earshot.llm.staging import limit_partitions, stage, stage_with_metrics
from earshot.llm.tiles import (
    TILE_KEYS,
    TileIndices,
    by_tile,
    assign_chunk,
    replicate_to_unresolved_chunks,
)
from earshot.llm.words import iter_text_chunks, text_or_empty
from earshot.operators.skew import lookup

_CHUNK_BYTES = 4_000_000
# A text counts as one chunk member per this many shingles, which also bounds a tile's size in bytes.
_SHINGLES_PER_MEMBER = 1_024

_SKETCHES = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
_CANDIDATES = (
    "bucket bigint, low bigint, high bigint, doc_id bigint, partners array<bigint>"
)
_LINKS = "node bigint, component_id bigint"


def _compute_sketches(texts: DataFrame, config: SketchConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            shingle_sets = config.shingle_sets(chunk["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            signatures = config.samples(
                [shingles for shingles in shingle_sets if len(shingles)]
            )
            offsets = starts(np.sign(sizes))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].combine_chunks(),
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": to_list_array(
                        config.band_keys(signatures).ravel(), offsets * config.bands
                    ),
                    "sketch": to_list_array(
                        config.odd_sketches(signatures).ravel(),
                        offsets * config.sketch_words,
                    ),
                }
            )

    is_valid = isnotnull("doc_id") & (col("n_shingles") > 0)
    return texts.mapInArrow(sketch_batches, _SKETCHES).withColumn(
        "digest", when(is_valid, col("digest"))
    )


def _find_candidate_pairs(tile: pa.Table, config: SketchConfig) -> pa.Table:
    """Return the tile's documents whose sketches are close in Hamming distance, with the `partners` to verify."""
    left, right, is_diagonal = TileIndices.of(tile)
    hamming_distances = np.zeros((len(left), len(right)), np.int32)
    for word in matrix(tile["sketch"], config.sketch_words).view(np.uint64).T:
        hamming_distances += np.bitwise_count(word[left, None] ^ word[right])
    is_candidate = hamming_distances <= config.most_odd_bits()
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if is_diagonal else is_candidate
    )
    left, right = left[rows], right[columns]
    # Skip pairs that are already connected or that collide in an earlier band.
    earlier_bands = matrix(tile["bands"], config.bands).T[: tile["band"][0].as_py()]
    for keys in (tile["component_id"].to_numpy(), *earlier_bands):
        is_new_pair = keys[left] != keys[right]
        left = left[is_new_pair]
        right = right[is_new_pair]
    doc_ids = tile["doc_id"].to_numpy()
    candidate_ids = np.union1d(doc_ids[left], doc_ids[right])
    order = np.argsort(doc_ids[left], kind="stable")
    partners = to_list_array(
        doc_ids[right[order]], np.searchsorted(doc_ids[left[order]], candidate_ids)
    )
    return pa.table(
        {
            **{key: tile[key][: len(candidate_ids)] for key in TILE_KEYS},
            "doc_id": candidate_ids,
            "partners": partners,
        }
    )


def _verify_candidate_pairs(tile: pa.Table, config: SketchConfig) -> pa.Table:
    """Return node-to-root edges for the components formed by candidate pairs that meet the Jaccard threshold."""
    numerator, denominator = config.ratio()

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return denominator * intersection_size >= numerator * (
            len(left) + len(right) - intersection_size
        )

    doc_ids, nodes = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)
    shingle_sets = defaultdict(list)
    roots = np.arange(len(doc_ids))
    for node, shingles in zip(nodes, config.shingle_sets(tile["text"])):
        shingle_sets[node].append(shingles)
    for node, candidates in zip(nodes, tile["partners"]):
        candidates = doc_ids.searchsorted(candidates.values.to_numpy())
        for candidate in candidates[roots[candidates] != roots[node]]:
            low, high = sorted((roots[node], roots[candidate]))
            if low != high and any(
                meets_threshold(*pair)
                for pair in product(shingle_sets[node], shingle_sets[candidate])
            ):
                roots[roots == high] = low
    is_non_root = doc_ids[roots] != doc_ids
    return pa.table(
        {"node": doc_ids[is_non_root], "component_id": doc_ids[roots[is_non_root]]}
    )


def _build_similarity_edges(
    members: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    config: SketchConfig,
) -> tuple[DataFrame, int]:
    """Return the materialized within-tile edges and their count. Texts are shuffled only to tiles with a sketch match."""
    member_sketches = members.join(
        unique_sketches.select("doc_id", "bands", "sketch"), "doc_id"
    )
    candidates = by_tile(member_sketches).applyInArrow(
        lambda tile: _find_candidate_pairs(tile, config), _CANDIDATES
    )
    candidate_tiles = candidates.join(texts, "doc_id").groupBy(*TILE_KEYS)
    edges = candidate_tiles.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, config), _LINKS
    )
    staged_edges, metrics = stage_with_metrics(edges, "links", count=count("*"))
    return staged_edges, metrics["count"]


def _find_colliding_buckets(
    unique_sketches: DataFrame, keys: int, chunk_size: int
) -> DataFrame:
    """Return `doc_id, load, band, bucket, leader, chunks` for multi-member buckets. `keys` is the band key count."""
    load = ceil(col("n_shingles") / _SHINGLES_PER_MEMBER).alias("load")
    entries = unique_sketches.select(
        "doc_id", load, posexplode("bands").alias("band", "bucket")
    )
    num_chunks = ceil(F.sum("load") / chunk_size).alias("chunks")
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("members"), F.min("doc_id").alias("leader"), num_chunks
    )
    buckets = stage(
        limit_partitions(bucket_stats.filter("members > 1").drop("members"), keys),
        "buckets",
    )
    return stage(lookup(entries, buckets, "bucket", "inner", rescan=True), "members")


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each leader, in its own chunk, with the other members of all buckets it leads."""
    pairs = (
        members.filter("doc_id != leader")
        .groupBy("leader", "doc_id")
        .agg(F.max("chunks").alias("chunks"))
    )
    chunk = assign_chunk("doc_id")
    leader_chunk = lit(-1).cast("long")
    followers = pairs.select(
        col("leader").alias("bucket"),
        "doc_id",
        chunk.alias("chunk"),
        leader_chunk.alias("other"),
    )
    leaders = followers.select(
        "bucket", col("bucket").alias("doc_id"), "other", "chunk"
    ).distinct()
    return followers.union(leaders).withColumns(
        {"band": lit(0), "component_id": col("doc_id")}
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, keys: int, chunk_size: int
) -> DataFrame:
    """Build tiles for buckets whose non-leader members still span multiple components.

    If a bucket's largest component exceeds `chunk_size`, it is marked as settled and its internal pairs are skipped.
    """
    followers = stage(
        with_component(members.filter("doc_id != leader"), components, "doc_id"),
        "followers",
    )
    component_loads = limit_partitions(
        followers.groupBy("bucket", "component_id").agg(F.sum("load").alias("load")),
        keys,
    )
    largest = F.max(struct("load", "component_id")).alias("largest")
    unresolved_buckets = (
        component_loads.groupBy("bucket")
        .agg(F.sum("load").alias("load"), largest)
        .filter("largest.load < load")
    )
    settled = when(col("largest.load") > chunk_size, col("largest"))
    settled_load = zeroifnull(settled["load"])
    chunk_counts = unresolved_buckets.select(
        "bucket",
        settled["component_id"].alias("settled_id"),
        ceil(settled_load / chunk_size).alias("settled_chunks"),
        ceil((col("load") - settled_load) / chunk_size).alias("chunks"),
    )
    chunk_counts = stage(limit_partitions(chunk_counts, keys), "divided")
    remaining = lookup(
        followers.drop("load", "chunks"), chunk_counts, "bucket", "inner", rescan=True
    )
    tiles = replicate_to_unresolved_chunks(
        remaining, "doc_id", is_settled=equal_null("component_id", "settled_id")
    )
    return tiles.select("bucket", "doc_id", "chunk", "other", "band", "component_id")


def group_near_duplicates(
    docs: DataFrame, config: SketchConfig = SketchConfig(), chunk_size: int = 1_024
) -> DataFrame:
    """Group `doc_id, text` rows whose shingle sets are similar, directly or transitively.

    Words are ASCII-lowercased, and texts are never truncated. The similarity threshold is inclusive.
    Texts that are null or have no words stay unlinked. Rows with a null id also stay unlinked and are
    marked as kept. Every input row is returned; rows with the same id belong to the same group.

    Args:
        chunk_size: approximate number of bucket members on each side of a task's pairwise comparison.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (minimum id in the group) and `kept` (whether that equals `doc_id`).
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches, metrics = stage_with_metrics(
        _compute_sketches(texts, config), "sketches", count=count("*")
    )
    num_docs = metrics["count"]
    num_keys = metrics["count"] * config.bands
    by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
    first_values = (
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    unique_sketches = stage(
        limit_partitions(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *first_values), num_docs
        ),
        "classes",
    )
    members = _find_colliding_buckets(unique_sketches, num_keys, chunk_size)
    candidate_ids = stage(
        limit_partitions(members.select("doc_id").distinct(), num_docs), "suspects"
    )
    texts = stage(
        lookup(texts, candidate_ids, "doc_id", "left_semi", rescan=True).distinct(),
        "texts",
    )

    components = connected_components(
        _build_similarity_edges(
            _build_leader_tiles(members), unique_sketches, texts, config
        )[0]
    )
    new_edges, num_new_edges = _build_similarity_edges(
        _build_remaining_tiles(members, components, num_keys, chunk_size),
        unique_sketches,
        texts,
        config,
    )
    if num_new_edges:
        components = connected_components(components.union(new_edges))

    groups = stage(
        with_component(
            unique_sketches.select("digest", "doc_id"), components, "doc_id"
        ).drop("doc_id"),
        "groups",
    )
    joined = lookup(
        sketches.select("doc_id", "n_shingles", "digest"), groups, "digest", rescan=True
    )
    component_id = coalesce("component_id", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )
