import random
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_size

from earshot.llm import queries
from earshot.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_documents,
    estimate_training_costs,
)
from tests.llm.corpora import read_stored_rows, make_df, split_words
from tests.support import rows

SIZES_SCHEMA = pa.schema({"doc_id": pa.int64(), "size": pa.int64()})
TOKENS_SCHEMA = pa.schema({"doc_id": pa.int64(), "tokens": pa.list_(pa.int64())})


def assert_valid_packing(packed):
    """Assert that chunks cover each document exactly and are contiguous and within capacity in each sequence."""
    chunks = packed.fillna({"doc_id": -1}).sort_values("start")
    by_document = chunks.groupby(["doc_id", "copy"])
    assert (by_document.length.cumsum() - chunks.length == chunks.start).all()
    assert (by_document.length.sum() == by_document["size"].max()).all()
    nonempty_chunks = chunks[chunks.length > 0].sort_values("offset")
    assert (
        nonempty_chunks.groupby("sequence_id").length.cumsum() - nonempty_chunks.length
        == nonempty_chunks.offset
    ).all()
    assert (
        nonempty_chunks.offset + nonempty_chunks.length <= nonempty_chunks.capacity
    ).all()


@given(
    st.lists(st.integers(1, 20), max_size=40),
    st.dictionaries(st.integers(1, 19), st.integers(1, 30), max_size=4),
)
def test_best_fit_matches_exhaustive_bin_search(sizes, costs):
    costs = costs | {20: 25}
    bin_capacities, loads, expected = [], [], []
    for size in sizes:
        candidates = [
            (bin_capacities[i] - loads[i], i)
            for i in range(len(bin_capacities))
            if loads[i] + size <= bin_capacities[i]
        ]
        if not candidates:
            bin_capacities.append(
                min(
                    (cost / capacity, capacity)
                    for capacity, cost in costs.items()
                    if capacity >= size
                )[1]
            )
            loads.append(0)
        expected.append(min(candidates)[1] if candidates else len(bin_capacities) - 1)
        loads[expected[-1]] += size
    bin_ids, _, final_capacities = pack_best_fit(sizes, costs)
    assert bin_ids == expected
    assert final_capacities == [
        min((cost, size) for size, cost in costs.items() if size >= load)[1]
        for load in loads
    ]


def test_opens_bin_with_lowest_cost_per_token_and_downsizes_last_bin():
    costs = {4: 6, 8: 8, 16: 20}
    assert pack_best_fit([12, 5, 4, 3, 2], costs) == (
        [0, 1, 0, 1, 2],
        [0, 0, 12, 5, 0],
        [16, 8, 4],
    )


def test_packs_edge_case_documents_completely_and_deterministically(any_spark):
    rng = random.Random(14)
    docs = [(doc_id, rng.randint(1, 70)) for doc_id in range(300)]
    docs += [
        (400, None),
        (401, 0),
        (402, -1),
        (403, 64),
        (404, 10_000),
        (None, 9),
        (None, 5),
        *[(405, 7)] * 150,
    ]
    docs_df = make_df(any_spark, docs, SIZES_SCHEMA)
    costs = estimate_training_costs([16, 32, 64], 2, 256)
    packed = pack_documents(docs_df, costs, pool_size=100).toArrow()
    assert rows(packed) == rows(
        pack_documents(docs_df.repartition(3), costs, pool_size=100)
    )
    first_chunks = [
        (row["doc_id"], row["size"]) for row in packed.to_pylist() if row["start"] == 0
    ]
    assert Counter(first_chunks) == Counter(
        (doc_id, max(size or 0, 0)) for doc_id, size in docs
    )
    packed = packed.to_pandas()
    assert_valid_packing(packed)
    assert sorted(packed.doc_id[packed.sequence_id.isna()]) == [400, 401, 402]
    assert (packed.length == packed["size"])[packed["size"] <= 64].all()


def test_handles_empty_input(spark):
    assert pack_documents(make_df(spark, [], SIZES_SCHEMA)).count() == 0


def test_query_has_low_padding_and_costs_less_than_fixed_length_packing(
    spark, medium_warehouse
):
    packed = queries.packed_sequences(spark, medium_warehouse).toArrow().to_pandas()
    assert_valid_packing(packed)
    total_words = sum(
        len(split_words(row["text"])) for row in read_stored_rows(medium_warehouse)
    )
    costs = estimate_training_costs()
    capacities = packed.groupby("sequence_id").capacity.max()
    assert 0.99 * capacities.sum() < packed.length.sum() == total_words
    assert capacities.map(costs).sum() < total_words / 8_192 * costs[8_192]


def test_build_sequences_includes_each_chunk_exactly_once(spark):
    doc_sizes = [
        (1, 40),
        (2, 3),
        (2, 9),
        (2, 3),
        (None, 5),
        (None, 7),
        (3, 0),
        (4, 16),
        (5, 2_000),
    ]
    docs = [
        (doc_id, list(range(10_000 * i, 10_000 * i + size)))
        for i, (doc_id, size) in enumerate(doc_sizes)
    ]
    docs.append(docs[0])
    docs_df = make_df(spark, [*docs, (6, None)], TOKENS_SCHEMA)
    placements_df = pack_documents(
        docs_df.withColumn("size", array_size("tokens")),
        estimate_training_costs((8, 16)),
    )
    sequences = build_sequences(docs_df, placements_df).collect()
    chunk_counts = Counter(
        (doc_id, *row.tokens[start:end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )
    assert chunk_counts == Counter(
        (doc_id, *tokens[start : start + 16])
        for doc_id, tokens in docs
        for start in range(0, len(tokens), 16)
    )
    assert all(len(row.tokens) <= row.capacity for row in sequences)
    assert build_sequences(docs_df.limit(0), placements_df.limit(0)).count() == 0
