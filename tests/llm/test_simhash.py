import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, xxhash64

from earshot.llm.simhash import (
    count_near_duplicates,
    fingerprint_texts,
    find_hamming_neighbors,
    build_table_masks,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
    make_df,
    split_words,
)
from tests.support import rows

FINGERPRINTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints():
    rng = random.Random(8)
    centers = (
        [0, 2**64 - 1]
        + [rng.getrandbits(64)] * 5
        + [rng.getrandbits(64) for _ in range(8)]
    )
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    )
    return [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_simhash(spark):
    docs = make_edge_case_documents()
    term_freqs = {
        doc_id: Counter(split_words((text or "").lower())) for doc_id, text, *_ in docs
    }
    vocabulary = make_df(spark, enumerate(set().union(*term_freqs.values())))
    hashes = dict(vocabulary.select("text", xxhash64("text")).collect())

    def sum_bit_weights(tf, bit):
        return sum(
            min(n, 3) * min(len(word), 12) * (1 if hashes[word] >> bit & 1 else -1)
            for word, n in tf.items()
        )

    result_df = fingerprint_texts(make_df(spark, docs))
    expected = {
        doc_id: to_signed_int64(
            sum(2**bit for bit in range(64) if sum_bit_weights(tf, bit) > 0)
        )
        for doc_id, tf in term_freqs.items()
    }
    assert dict(result_df.collect()) == expected and result_df.count() == len(expected)
    assert not uses_python_udf(result_df)


def test_hamming_distance_separates_near_duplicates_from_unrelated_texts(spark):
    rng = random.Random(9)
    text = generate_text(rng, 400)
    texts = [
        text,
        apply_random_edits(rng, text, 2),
        generate_text(rng, 400),
        generate_text(rng, 400, "bb"),
    ]
    original, edited, *unrelated = (
        fingerprint
        for _, fingerprint in rows(fingerprint_texts(make_df(spark, enumerate(texts))))
    )
    assert hamming_distance(original, edited) <= 6 and all(
        hamming_distance(original, other) > 15 for other in unrelated
    )


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 6)])
def test_finds_each_pair_within_radius_exactly_once(any_spark, radius, blocks):
    fingerprints = sorted(set(make_clustered_fingerprints()))
    fingerprints_df = make_df(any_spark, enumerate(fingerprints), FINGERPRINTS_SCHEMA)
    neighbors_df = find_hamming_neighbors(fingerprints_df, radius, blocks, chunk_size=8)
    pairs = neighbors_df.select(
        "fingerprint", explode("neighbors.fingerprint").alias("neighbor")
    )
    assert rows(pairs) == [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < hamming_distance(a, b) <= radius
    ]


def test_near_duplicate_counts_include_exact_duplicates(spark):
    fingerprints = list(enumerate(make_clustered_fingerprints()))
    fingerprints += [fingerprints[-1]]
    neighborhoods = [
        [doc_id for doc_id, other in fingerprints if hamming_distance(fp, other) <= 3]
        for _, fp in fingerprints
    ]
    result_df = count_near_duplicates(
        make_df(
            spark,
            [*fingerprints, (999, None), (None, 0x0F0F0F0F0F0F0F0F)],
            FINGERPRINTS_SCHEMA,
        )
    )
    expected = [
        (*row, len(doc_ids) - 1, min(doc_ids))
        for row, doc_ids in zip(fingerprints, neighborhoods)
    ]
    assert rows(result_df) == [
        (None, 0x0F0F0F0F0F0F0F0F, 0, None),
        *expected,
        (999, None, 0, 999),
    ]


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert count_near_duplicates(fingerprint_texts(make_df(spark, []))).count() == 0
    with pytest.raises(ValueError):
        build_table_masks(radius=4, blocks=4)
