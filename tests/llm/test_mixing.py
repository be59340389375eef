import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import queries
from earshot.llm.mixing import (
    assign_cyclic_weights,
    find_golden_ratio_stride,
    mix_sources,
)
from tests.llm.corpora import uses_python_udf, read_stored_rows, make_df, split_words
from tests.support import rows

SIZES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source": pa.string(), "size": pa.int64()}
)
WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def capped_targets(sizes, weights):
    capped = set()
    while True:
        tokens_per_weight = (
            sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        ) / sum(weights[s] for s in sizes.keys() - capped)
        targets = {
            source: (
                3 * size if source in capped else tokens_per_weight * weights[source]
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def make_edge_case_sizes():
    rng = random.Random(7)
    docs = [
        (doc_id, rng.choice(["hot"] * 8 + ["b", "b", "c", None]), rng.randint(1, 60))
        for doc_id in range(300)
    ]
    edge_cases = [
        (400, "tiny", 7),
        (401, "b", None),
        (402, "b", -3),
        (403, "void", 0),
        (404, "c", 900),
        (405, "idle", 50),
    ]
    return [*docs, *edge_cases, docs[0], *[(None, "hot", 5)] * 90]


def test_blocks_are_full_evenly_interleaved_and_meet_targets(any_spark):
    docs = make_edge_case_sizes()
    weights = {"hot": 1, "b": 5, "c": 2, None: 2, "tiny": 5, "void": 1, "idle": 0}
    weight_rows = [
        *weights.items(),
        ("b", 1),
        ("idle", float("nan")),
        ("idle", None),
        ("idle", -2),
        ("absent", 9),
    ]
    mix = mix_sources(
        make_df(any_spark, docs, SIZES_SCHEMA),
        make_df(any_spark, weight_rows, WEIGHTS_SCHEMA),
        block_tokens=16,
    )
    sizes = {
        source: sum(
            max(size or 0, 0) for _, doc_source, size in docs if doc_source == source
        )
        for source in weights
    }
    targets = capped_targets(sizes, weights)
    usage = mix.usage().collect()
    assert len(usage) == len(docs) and not uses_python_udf(mix.usage())
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = target / max(sizes[source], 1)
        assert all(
            np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
            for row in source_rows
        )

    spans = (
        mix.spans.toArrow()
        .to_pandas()
        .fillna({"source": "", "doc_id": -1})
        .sort_values(["slot", "offset"])
    )
    assert (spans.groupby("slot").length.cumsum() - spans.length == spans.offset).all()
    assert (
        spans.groupby(["doc_id", "copy", "epoch"]).length.cumsum() - spans.length
        == spans.start
    ).all()
    blocks = spans.groupby(["slot", "source"], as_index=False).length.sum()
    assert list(blocks.slot) == list(range(len(blocks)))
    for source, source_blocks in blocks.groupby("source"):
        assert set(source_blocks.length[:-1]) <= {16}
        source_mask = blocks.source == source
        assert (source_mask - source_mask.mean()).cumsum().abs().max() < 4


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(spark, make_edge_case_sizes(), SIZES_SCHEMA)
    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    assert rows(weights_df) == [
        (None, 5),
        ("b", 5),
        ("c", 2),
        ("hot", 1),
        ("idle", 5),
        ("tiny", 2),
        ("void", 1),
    ]
    baseline = rows(mix_sources(docs_df, weights_df).spans)
    assert baseline == rows(mix_sources(docs_df.repartition(5), weights_df).spans)
    assert baseline != rows(mix_sources(docs_df, weights_df, seed=1).spans)


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_handles_input_without_tokens(spark, docs):
    docs_df = make_df(spark, docs, SIZES_SCHEMA)
    usage_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).usage()
    assert rows(usage_df) == [(1, 0, 0, 0.0, 0, None, None)] * len(docs)


@settings(deadline=None)
@given(st.integers(1, 50_000))
def test_golden_ratio_stride_covers_all_slots_with_low_discrepancy(num_slots):
    points = np.arange(num_slots) * find_golden_ratio_stride(num_slots) % num_slots
    assert len(set(points)) == num_slots
    in_interval = points < 0.37 * num_slots
    assert np.abs(np.cumsum(in_interval - in_interval.mean())).max() <= 1 + np.log(
        num_slots
    )


def test_query_meets_per_source_targets(spark, small_warehouse):
    sizes = Counter()
    for row in read_stored_rows(small_warehouse):
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = capped_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    result = queries.source_mix(spark, small_warehouse).toArrow().to_pandas()
    assert result.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert result.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
    assert (result.taken <= 3 * result["size"]).all()
