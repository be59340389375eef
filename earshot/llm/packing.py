"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_if,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from earshot.llm.ordering import number_duplicates
from earshot.llm.staging import stage_with_metrics
from earshot.session import pieces

SEQUENCE_LENGTHS = (512, 1_024, 2_048, 4_096, 8_192)

_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "offset")


def estimate_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Estimate the training cost of each sequence length, in token equivalents.

    The cost is a fixed `overhead`, plus the token count, plus a quadratic attention term that equals
    the token count at `attention_parity` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in input order; return each item's bin and offset, and each bin's capacity.

    Each item goes into the open bin with the tightest fit, regardless of capacity. If none fits, a new bin
    is opened at the sufficient capacity with the lowest cost per token. Finally, each bin is shrunk
    to the cheapest capacity that holds its contents. Ties go to the earlier bin and the smaller capacity.
    """
    by_cost_per_token = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, bin_loads = [], [], []
    for size in sizes:
        if (best_fit_index := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(
                capacity for capacity in by_cost_per_token if capacity >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [
            next(capacity for capacity in by_cost if capacity >= load)
            for load in bin_loads
        ],
    )


def pack_documents(
    docs: DataFrame, costs: Mapping[int, float] | None = None, pool_size: int = 4_096
) -> DataFrame:
    """Pack `doc_id, size` rows into sequences using best-fit decreasing.

    Only documents over the maximum sequence length are split, into chunks of that length plus a remainder.
    A null, zero or negative size yields a row of length 0 with no sequence. Rows with duplicate ids, including
    null, are packed separately and numbered by `copy`. Length ties are broken by id, so the result is deterministic.

    Args:
        costs: the cost of each allowed sequence length; defaults to `estimate_training_costs()`.
        pool_size: approximate number of chunks packed together. Chunks are hash-partitioned into pools, so each
            pool is a representative sample of lengths regardless of source, and only its last bin runs out of chunks.

    Returns:
        `doc_id, copy, size, start, length, sequence_id, capacity, offset`. Each row maps `length` document
        tokens beginning at `start` to `offset` in the sequence. Sequence ids are unique but not consecutive.
    """
    costs = estimate_training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    max_length = max(costs)
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    documents, _ = number_duplicates(docs.select("doc_id", size), "doc_id")
    chunk_starts = explode(
        sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(max_length))
    ).alias("start")
    chunks = documents.select("doc_id", "copy", "size", chunk_starts)
    chunks = chunks.withColumn(
        "length", least(col("size") - col("start"), lit(max_length))
    )
    chunks, metrics = stage_with_metrics(
        chunks, "pieces", count=count_if(col("length") > 0)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "descending"),
                *((key, "ascending") for key in ("doc_id", "copy", "start")),
            ]
        )
        bin_ids, offsets, capacities = map(
            np.array, pack_best_fit(pool["length"].to_numpy().tolist(), costs)
        )
        placement = (
            pool["pool"].to_numpy() << 32 | bin_ids,
            capacities[bin_ids],
            offsets,
        )
        chunk_table = pool.drop_columns("pool")
        return pa.table(
            [*chunk_table.columns, *placement],
            [*chunk_table.column_names, *_PLACEMENT_COLUMNS],
        )

    empty_chunks = chunks.filter("length = 0").withColumns(
        {name: lit(None).cast("long") for name in _PLACEMENT_COLUMNS}
    )
    pool_id = pmod(
        xxhash64("doc_id", "copy", "start"), lit(pieces(metrics["count"], pool_size))
    )
    pools = chunks.filter("length > 0").withColumn("pool", pool_id).groupBy("pool")
    return pools.applyInArrow(pack_pool, empty_chunks.schema.toNullable()).unionByName(
        empty_chunks
    )


def build_sequences(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Build the sequences planned by `pack_documents`, given the same documents as `doc_id, tokens` rows.

    `tokens` is an array of ids or words whose length matches the `size` used for packing. Null and empty arrays
    are skipped. Rows with duplicate ids, including null, each match one copy's placements. Documents
    are sliced before the shuffle by sequence, and a group never exceeds the sequence's capacity.

    Returns:
        `sequence_id`, `capacity`, the unpadded `tokens`, and the chunks' `doc_ids` and `offsets`,
        which are needed to build an attention mask.
    """
    # Number duplicates by size, as in packing; duplicates of equal size are interchangeable.
    size = zeroifnull(array_size("tokens")).alias("size")
    documents, _ = number_duplicates(docs.select("doc_id", size, "tokens"), "doc_id")
    nonempty_placements = placements.filter("length > 0").withColumnsRenamed(
        {"doc_id": "placed_id", "copy": "placed_copy"}
    )
    joined = documents.join(
        nonempty_placements,
        equal_null("doc_id", "placed_id") & (col("copy") == col("placed_copy")),
    )
    chunk_tokens = F.slice(
        "tokens", (col("start") + 1).cast("int"), col("length").cast("int")
    ).alias("tokens")
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", chunk_tokens))
    ).alias("held")
    sequences = joined.groupBy("sequence_id", "capacity").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        "capacity",
        "flatten(held.tokens) AS tokens",
        "held.doc_id AS doc_ids",
        "held.offset AS offsets",
    )
