"""SimHash fingerprints (Charikar, 2002) and Hamming search (Manku et al., 2007), using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline_outer,
    least,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from earshot.functions.arrays import indices
from earshot.llm.staging import stage
from earshot.llm.tiles import assign_chunk
from earshot.llm.words import text_or_empty, words
from earshot.operators.skew import lookup

BITS = 64

# Caps on the term frequency and word length that determine a word's weight.
_TERM_FREQUENCY_CAP = 3
_WORD_LENGTH_CAP = 12

_LANE_BITS = BITS // 2


def fingerprint_texts(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the `keys` and 64-bit `fingerprint` of each full `text`, deduplicating rows and keeping null keys.

    Each bit is a weighted majority vote over the hashes of the lowercased words. A word's weight is
    its length times its term frequency, both capped. Common words tend to be short in any language,
    so this downweights them without corpus statistics and keeps fingerprints independent of the
    corpus. Ties resolve to 0, and a text that is null or has no words gets the fingerprint 0.
    """
    key_aliases = {f"key_{index}": key for index, key in enumerate(keys)}
    texts = docs.select(
        *(col(key).alias(alias) for alias, key in key_aliases.items()),
        xxhash64(text_or_empty()).alias("text_hash"),
        sort_array(words(lower(text_or_empty()))).alias("word"),
    )
    # Words are sorted, so an occurrence exceeds the cap if the same word appears `_TERM_FREQUENCY_CAP` positions earlier.
    lagged_words = concat(array_repeat(lit(""), _TERM_FREQUENCY_CAP), "word").alias(
        "earlier"
    )
    occurrences = texts.select(
        *key_aliases, "text_hash", inline_outer(arrays_zip("word", lagged_words))
    )
    weight = when(
        col("word") != col("earlier"), least(length("word"), lit(_WORD_LENGTH_CAP))
    ).otherwise(0)
    terms = occurrences.select(
        *key_aliases,
        "text_hash",
        xxhash64("word").alias("hash"),
        weight.cast("long").alias("weight"),
    )
    # Pack the counters for two bits into each sum. A counter is at most the text length, so it cannot overflow its lane.
    packed_sums = [
        f"sum((shiftright(hash, {bit}) & {2**_LANE_BITS + 1}) * weight) AS ayes_{bit}"
        for bit in range(_LANE_BITS)
    ]
    votes = terms.groupBy(*key_aliases, "text_hash").agg(
        F.sum("weight").alias("votes"), *map(expr, packed_sums)
    )
    majority_bits = (
        f"shiftleft(bigint(2 * (shiftright(ayes_{bit % _LANE_BITS}, {bit - bit % _LANE_BITS}) & {2**_LANE_BITS - 1}) > votes), {bit})"
        for bit in range(BITS)
    )
    fingerprint = expr(" | ".join(majority_bits)).alias("fingerprint")
    return votes.select(
        *(col(alias).alias(key) for alias, key in key_aliases.items()), fingerprint
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def build_table_masks(radius: int, blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of `blocks - radius` blocks.

    Applying a mask is equivalent to permuting its blocks to the front and taking the prefix.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    block_masks = [
        2 ** (BITS * (block + 1) // blocks) - 2 ** (BITS * block // blocks)
        for block in range(blocks)
    ]
    return [
        (sum(subset) + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)
        for subset in combinations(block_masks, blocks - radius)
    ]


def find_hamming_neighbors(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, chunk_size: int = 256
) -> DataFrame:
    """Find all neighbors within Hamming distance `radius` of each row. Each `fingerprint` must be unique.

    The search is exact: neighbors differ in at most `radius` blocks, so they share a bucket in at least one
    hash table. Only the first matching table emits a pair. Large buckets are compared in pairs of chunks.

    Returns:
        `fingerprint, neighbors`, where `neighbors` is an array of input rows. A fingerprint's neighbors
        may span several output rows, but each appears once.
    """
    masks = [lit(mask).cast("long") for mask in build_table_masks(radius, blocks)]
    tables = fingerprints.select(
        "fingerprint", struct("*").alias("member"), explode(array(*masks)).alias("mask")
    )
    entries = tables.withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))
    collisions = entries.groupBy("mask", "prefix").count().filter("count > 1")
    buckets = stage(
        collisions.select(
            "mask", "prefix", ceil(col("count") / chunk_size).alias("chunks")
        ),
        "buckets",
    )
    members = lookup(entries, buckets, ["mask", "prefix"], "inner", rescan=True)
    chunks = members.groupBy(
        "mask", "prefix", "chunks", assign_chunk("fingerprint").alias("chunk")
    )
    chunks = stage(chunks.agg(collect_list("member").alias("members")), "chunks")
    replicated = chunks.withColumn("other", explode(indices(col("chunks"))))
    queries = replicated.select(
        "mask", "prefix", "chunk", "other", col("members.fingerprint").alias("asking")
    )
    candidates = replicated.select(
        "mask",
        "prefix",
        col("other").alias("chunk"),
        col("chunk").alias("other"),
        "members",
    )
    tiles = queries.join(candidates, ["mask", "prefix", "chunk", "other"])

    def should_emit(member: Column) -> Column:
        diff_bits = member["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_matching_mask = coalesce(
            *(when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
        )
        return bit_count(diff_bits).between(1, radius) & (
            first_matching_mask == col("mask")
        )

    probes = tiles.select("mask", "members", explode("asking").alias("fingerprint"))
    return probes.select(
        "fingerprint", F.filter("members", should_emit).alias("neighbors")
    ).filter("size(neighbors) > 0")


def count_near_duplicates(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add `n_near` and `first_near_id` to materialized `doc_id, fingerprint` rows.

    `n_near` counts the other rows within Hamming distance `radius`, and `first_near_id` is the minimum
    id among those rows and the row itself. Fingerprints are deduplicated before the search, and a null
    fingerprint has no neighbors.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    by_fingerprint = fingerprints.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint"
    )
    exact_counts = stage(
        by_fingerprint.agg(
            count("*").alias("copies"), F.min("doc_id").alias("first_id")
        ),
        "classes",
    )
    neighbor_counts = find_hamming_neighbors(exact_counts, radius, blocks).select(
        "fingerprint",
        aggregate(
            "neighbors.copies", lit(0).cast("long"), lambda acc, copies: acc + copies
        ).alias("copies"),
        array_min("neighbors.first_id").alias("first_id"),
    )
    neighborhoods = exact_counts.unionByName(neighbor_counts).groupBy("fingerprint")
    totals = stage(
        neighborhoods.agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        ),
        "near",
    )
    return lookup(fingerprints, totals, "fingerprint", rescan=True).withColumns(
        {
            "n_near": zeroifnull("n_near"),
            "first_near_id": coalesce("first_near_id", "doc_id"),
        }
    )
