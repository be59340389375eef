import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import minhash, queries
from earshot.llm.components import connected_components
from earshot.llm.minhash import group_near_duplicates
from earshot.llm.odd_sketches import SketchConfig
from earshot.llm.tiles import by_tile
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    make_df,
    split_words,
)
from tests.support import rows


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force(docs, shingle_size):
    shingle_sets = []
    for doc_id, text, *_ in docs:
        words = split_words(text)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + shingle_size])
                    for i in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(
            [row for row in shingle_sets if row[0] is not None and row[1]], 2
        )
        if 0.79 < len(left) / len(right) < 1.26
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    result = [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]
    return sorted(result, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))


def make_near_duplicate_corpus():
    """Build synthetic near-duplicates: a cluster near the threshold, an edit chain, a shared passage, and pairs at and below Jaccard 0.8."""
    rng = random.Random(10)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 120)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    unique_words = [f"n{i}" for i in range(300)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(2, 5)) for _ in range(120)),
        *edit_chain,
        *(f"{passage} {generate_text(rng, rng.randint(10, 60))}" for _ in range(60)),
        *[generate_text(rng, 40)] * 150,
        *(
            " ".join(unique_words[start:end])
            for start, end in [(0, 103), (0, 83), (150, 253), (150, 232)]
        ),
        *["ka lo", "KA  lo", "ka lo mi", "ka"],
    ]
    return [
        *zip(rng.sample(range(1_000, 9_000), len(texts)), texts),
        *make_edge_case_documents(),
    ]


def test_groups_match_brute_force(any_spark):
    docs = make_near_duplicate_corpus()
    result_df = group_near_duplicates(
        make_df(any_spark, docs), SketchConfig(shingle_words=4), chunk_size=16
    )
    assert rows(result_df) == brute_force(docs, 4)


def test_few_outliers_add_only_one_pass_over_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(13)
    base_text = generate_text(rng, 300)
    # Synthetic texts: each neighbor matches exactly one document in the cluster, and outliers match none.
    cluster = [apply_random_edits(rng, base_text, 1) for _ in range(400)]
    neighbors = [apply_random_edits(rng, text, 6) for text in cluster[-4:]]
    outliers = [apply_random_edits(rng, base_text, 9) for _ in range(4)]
    docs = list(enumerate(cluster + neighbors + outliers))
    by_tile_inputs = []
    monkeypatch.setattr(
        minhash,
        "by_tile",
        lambda members: by_tile_inputs.append(members) or by_tile(members),
    )

    result = rows(group_near_duplicates(make_df(spark, docs), chunk_size=16))
    assert result == brute_force(docs, 5)
    assert [doc_id for doc_id, _, _, is_canonical in result if is_canonical] == [
        0,
        404,
        405,
        406,
        407,
    ]
    tile_counts = (
        by_tile_inputs[-1]
        .filter("doc_id < 400")
        .groupBy("bucket", "doc_id")
        .count()
        .toArrow()["count"]
        .to_numpy()
    )
    assert len(tile_counts) > len(cluster) and tile_counts.mean() < 1.1


def test_rows_with_same_id_get_same_group(spark):
    rng = random.Random(11)
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 300)
    docs = [
        (5, text_a),
        (5, text_b),
        (7, apply_random_edits(rng, text_a, 1)),
        (3, apply_random_edits(rng, text_b, 1)),
        (None, text_a),
    ]
    assert rows(group_near_duplicates(make_df(spark, docs))) == brute_force(docs, 5)


def test_handles_empty_input_and_blank_texts(spark):
    assert group_near_duplicates(make_df(spark, [])).count() == 0
    assert rows(group_near_duplicates(make_df(spark, [(1, None), (2, " ")]))) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]


def test_query_matches_brute_force(spark, medium_warehouse):
    docs = [(row["doc_id"], row["text"]) for row in read_stored_rows(medium_warehouse)]
    assert rows(
        queries.near_duplicate_documents(spark, medium_warehouse)
    ) == brute_force(docs, 4)


@pytest.mark.parametrize("shared, passing", [(90, 1.0), (80, 1.0), (40, 0.0)])
def test_odd_sketches_estimate_jaccard_similarity(shared, passing):
    config = SketchConfig()
    unions = np.random.default_rng(shared).integers(
        2**64, size=(1_000, 100), dtype=np.uint64
    )
    set_size = (100 + shared) // 2
    left, right = (
        config.samples(list(sets))
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    )
    odd_bits = np.bitwise_count(
        (config.odd_sketches(left) ^ config.odd_sketches(right)).view(np.uint64)
    ).sum(1)
    estimates = 1 + 512 / (4 * len(left)) * np.log(1 - odd_bits / 256)
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert (odd_bits <= config.most_odd_bits()).mean() == pytest.approx(
        passing, abs=0.001
    )
    if passing:
        assert (config.band_keys(left) == config.band_keys(right)).any(axis=1).all()


def test_connected_components_of_long_path_and_star_graph(tight_spark):
    rng = random.Random(12)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(500, 800)),
        (900, 901),
        (901, 900),
    ]
    edges_df = tight_spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(connected_components(edges_df)) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
