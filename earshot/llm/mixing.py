"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into fixed-size blocks. A golden-ratio sequence assigns a source to each slot of the
training order, so that any contiguous range of slots approximates the target proportions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from earshot.functions.arrays import indices
from earshot.functions.draws import seeded_hash
from earshot.llm.ordering import (
    number_duplicates,
    with_shuffled_prefix_sum,
    with_prefix_sum,
)
from earshot.llm.staging import stage, stage_with_metrics
from earshot.operators.numbering import number_rows
from earshot.operators.skew import lookup

_POINTS_PER_CELL = 256
_NUM_STRIDE_CANDIDATES = 64


@dataclass(frozen=True)
class DataMixture:
    """A training order that interleaves multiple sources.

    Attributes:
        documents: `doc_id, source, size, copy`, one row per input row.
        sources: `source, source_size, target`.
        spans: `slot, offset, doc_id, copy, source, epoch, start, length`. Each row maps `length` document
            tokens beginning at `start` to `offset` in the block at `slot`. Positions are zero-based.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source, first_slot` for each document.

        `taken` is the number of tokens used, including repeats across epochs.
        """
        doc_key = struct("doc_id", "copy").alias("document")
        doc_usage = self.spans.groupBy(doc_key).agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        docs_with_targets = lookup(
            self.documents, self.sources, "source", null_safe=True, rescan=True
        )
        joined = (
            docs_with_targets.withColumn("document", doc_key)
            .join(doc_usage, "document", "left")
            .fillna(0, "taken")
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning `weights` round-robin to sources in code-point order, nulls last."""
    sources, _ = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    return sources.select(
        "source",
        lit([float(w) for w in weights])[col("place") % len(weights)].alias("weight"),
    )


def _int_divide(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))


def _with_targets(
    sources: DataFrame, token_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess from sources capped at `max_epochs`."""
    weight = col("weight")
    max_tokens = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_tokens
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_tokens)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (token_budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(max_tokens, weight * scale)
            return sources.withColumns(
                {"target": target, "quota": floor(least(max_tokens, target + 0.5))}
            )
        scale = next_scale


def find_golden_ratio_stride(num_slots: int) -> int:
    """Return the stride near `num_slots` divided by the golden ratio that covers the grid most evenly.

    The stride is coprime with `num_slots`, so every point is visited once and each source gets its exact
    block count. The discrepancy is bounded by the sum of the continued fraction terms of stride / `num_slots`.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(
        max(1, ideal - _NUM_STRIDE_CANDIDATES), ideal + _NUM_STRIDE_CANDIDATES
    )
    return min(
        (s for s in candidates if math.gcd(s, num_slots) == 1),
        key=lambda s: (discrepancy_bound(s), abs(s - ideal)),
    )


def _build_source_schedule(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign each slot to the source whose interval contains the slot's grid point.

    Returns `slot, first_point, block`, where `block` is the slot's rank among that source's slots.
    """
    point = (
        col("id").cast("decimal(19)") * find_golden_ratio_stride(num_slots) % num_slots
    ).cast("long")
    points = sources.sparkSession.range(num_slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    first = col("first_point")
    last = col("first_point") + col("blocks") - 1
    cells = explode(
        sequence(
            _int_divide(first, _POINTS_PER_CELL), _int_divide(last, _POINTS_PER_CELL)
        )
    )
    intervals = sources.select("first_point", "blocks", cells.alias("cell"))
    joined = points.withColumn(
        "cell", _int_divide(col("point"), _POINTS_PER_CELL)
    ).join(intervals, "cell")
    assignments = joined.filter(col("point").between(first, last)).select(
        "slot", "first_point"
    )
    slot_bucket = _int_divide(col("slot"), math.isqrt(num_slots) + 1)
    return with_prefix_sum(
        assignments, ["first_point"], slot_bucket, ["slot"], lit(1), "block"
    )


def _split_into_blocks(
    documents: DataFrame,
    num_docs: int,
    sources: DataFrame,
    block_tokens: int,
    seed: int,
) -> DataFrame:
    """Split documents at the block boundaries of their source's token stream, reshuffling every epoch."""
    quotas = sources.select("source", "source_size", "quota", "first_point")
    eligible_docs = lookup(
        documents.filter("size > 0"),
        quotas,
        "source",
        "inner",
        null_safe=True,
        rescan=True,
    )
    num_epochs = _int_divide(col("quota") - 1, col("source_size")) + 1
    doc_epochs = stage(
        eligible_docs.withColumn("epoch", explode(indices(num_epochs))), "epochs"
    )
    shuffle_key = seeded_hash(seed, "mix", "doc_id", "copy", "epoch")
    docs_with_offsets = with_shuffled_prefix_sum(
        doc_epochs,
        ["first_point", "epoch"],
        shuffle_key,
        num_docs,
        col("size"),
        "before",
    )
    doc_start = col("epoch") * col("source_size") + col("before")
    doc_end = least(doc_start + col("size"), col("quota"))
    block_ids = sequence(
        _int_divide(doc_start, block_tokens), _int_divide(doc_end - 1, block_tokens)
    )
    block_start = col("block") * block_tokens
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + block_tokens)
    spans = docs_with_offsets.filter(doc_start < doc_end).withColumn(
        "block", explode(block_ids)
    )
    return spans.withColumns(
        {
            "offset": span_start - block_start,
            "start": span_start - doc_start,
            "length": span_end - span_start,
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    token_budget: int | None = None,
    max_epochs: float = 3.0,
    block_tokens: int = 2_048,
    seed: int = 0,
) -> DataMixture:
    """Mix `doc_id, source, size` rows so that each source meets its target, to the nearest token.

    A null source is treated as a regular source. Documents with a null or negative size count as empty
    and contribute no tokens. A document longer than a block continues in the source's next block. Rows with
    duplicate ids, including null, are separate documents, numbered by `copy`. Only a source's last block can
    be partial. The order is deterministic for a given seed and input, regardless of partitioning.

    Args:
        weights: `source, weight` rows. Duplicate sources use the maximum weight. Missing, null, negative
            and non-finite weights are treated as 0.
        token_budget: total tokens in the mixture; defaults to the total size of the documents.
        max_epochs: maximum number of passes over a source.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    documents, num_docs = number_duplicates(
        docs.select("doc_id", "source", size), "doc_id"
    )
    documents = stage(documents, "sizes")
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    sizes_and_weights = documents.select("source", "size").unionByName(
        valid_weights.select("source", "weight"), allowMissingColumns=True
    )
    source_stats = sizes_and_weights.groupBy("source").agg(
        zeroifnull(F.sum("size")).alias("source_size"),
        zeroifnull(F.max("weight")).cast("double").alias("weight"),
    )
    source_stats, source_metrics = stage_with_metrics(
        source_stats, "sources", size=zeroifnull(F.sum("source_size")), count=count("*")
    )
    targets = _with_targets(
        source_stats,
        source_metrics["size"] if token_budget is None else token_budget,
        max_epochs,
    )

    # Each source gets one grid point per block, so its interval matches its share of the cumulative weights.
    active_sources = targets.filter("quota > 0").withColumn(
        "blocks", _int_divide(col("quota") - 1, block_tokens) + 1
    )
    shuffle_key = seeded_hash(seed, "interval", "source")
    intervals = with_shuffled_prefix_sum(
        active_sources,
        [],
        shuffle_key,
        source_metrics["count"],
        col("blocks"),
        "first_point",
    )
    intervals, interval_metrics = stage_with_metrics(
        intervals, "intervals", slots=zeroifnull(F.sum("blocks"))
    )

    blocks = _split_into_blocks(documents, num_docs, intervals, block_tokens, seed)
    spans = blocks.join(
        _build_source_schedule(intervals, interval_metrics["slots"]),
        ["first_point", "block"],
    )
    return DataMixture(
        documents,
        targets.select("source", "source_size", "target"),
        spans.select(
            "slot", "offset", "doc_id", "copy", "source", "epoch", "start", "length"
        ),
    )
