import random
import string
from collections import Counter

from pyspark.sql.functions import array, create_map, lit, timestamp_seconds

import corpus_pipeline
from earshot.llm.staging import stage
from tests.llm.corpora import (
    SYLLABLES,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    make_df,
    split_words,
)
from tests.llm.test_minhash import brute_force
from tests.llm.test_mixing import capped_targets
from tests.llm.test_packing import assert_valid_packing


def collect_pipeline_outputs(spark, docs_df):
    outputs = [docs_df]
    for name, transform in corpus_pipeline.STAGES:
        outputs.append(stage(transform(spark, outputs[-1], "unused"), name))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs[1:]]


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    return word_counts


def test_each_stage_processes_previous_stage_output(spark):
    docs = make_edge_case_documents()
    long_text = max((text or "" for _, text, *_ in docs), key=len)
    docs += [
        (300, apply_random_edits(random.Random(19), long_text, 50), "aa", "s0"),
        (301, "только чужие слова здесь", None, "s0"),
    ]
    filtered, deduplicated, mixed, packed = collect_pipeline_outputs(
        spark, make_df(spark, docs)
    )

    rejected_ids = {100, 101, 102, 103, 301}
    assert Counter(row.text for row in filtered) == Counter(
        text for doc_id, text, *_ in docs if doc_id not in rejected_ids
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[2] for row in brute_force(filtered, 5)}
    )

    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 3
    source_sizes = count_words_by_source(deduplicated)
    sampled_sizes = count_words_by_source(mixed)
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    for source, target in capped_targets(
        source_sizes, dict(zip(sorted_sources, (5, 2, 1) * 2))
    ).items():
        max_doc_words = max(
            len(split_words(row.text)) for row in deduplicated if row.source == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_words / 2 + 1

    assert Counter(
        (row.doc_id, row.size) for row in packed if row.start == 0
    ) == Counter((row.doc_id, len(split_words(row.text))) for row in mixed)


def test_language_filter_evaluates_each_row_without_shuffle(tight_spark):
    valid_text = generate_text(random.Random(20), 60)
    docs_df = make_df(
        tight_spark,
        [
            *make_edge_case_documents()[:36],
            (500, valid_text, "aa", "s0"),
            (500, "12 34", "aa", "s0"),
        ],
    )
    extra_columns = {
        "tags": create_map(lit("of"), array("source")),
        "seen": timestamp_seconds("doc_id"),
    }
    docs_df = docs_df.withColumns(
        extra_columns | {"carried": lit(1.5).cast("decimal(4, 2)"), "n.words": lit(0)}
    )
    filtered_df = corpus_pipeline.keep_known_languages(tight_spark, docs_df, "unused")
    assert filtered_df.collect() == [
        row for row in docs_df.collect() if row.text != "12 34"
    ]
    assert filtered_df.rdd.toDebugString().count(b"Shuffled") == 0


def test_language_filter_rejects_unknown_languages_with_known_characters(spark):
    rng = random.Random(21)
    letters = "".join(
        syllable for syllables in SYLLABLES.values() for syllable in syllables
    )
    # Synthetic gibberish sampled from all ASCII letters and from the training languages' letters.
    gibberish = [
        " ".join("".join(rng.choices(alphabet, k=7)) for _ in range(150))
        for alphabet in (string.ascii_letters, letters)
    ]
    foreign_text = (
        "tämä teksti on kirjoitettu kielellä jota malli ei ole koskaan nähnyt " * 10
    )
    mixed_text = (
        " ".join(generate_text(rng, 50, lang) for lang in SYLLABLES)
        + " чужие слова" * 20
    )
    train_docs = [
        (i, generate_text(rng, 300, lang), lang, "s0")
        for i, lang in enumerate([*SYLLABLES] * 5)
    ]
    unlabeled_docs = [
        (100 + i, text, None, "s0")
        for i, text in enumerate([mixed_text, foreign_text, *gibberish])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_df(spark, train_docs + unlabeled_docs), "unused"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(len(train_docs)),
        100,
    ]


def test_handles_empty_input(spark):
    assert collect_pipeline_outputs(spark, make_df(spark, [])) == [[]] * 4


def test_packed_word_count_approximates_deduplicated_word_count(spark, small_warehouse):
    packed = corpus_pipeline.run(spark, small_warehouse).toArrow().to_pandas()
    assert_valid_packing(packed)
    total_words = sum(
        len(split_words(text))
        for text in {row["text"] for row in read_stored_rows(small_warehouse)}
    )
    assert 0.85 * total_words < packed.length.sum() < 1.1 * total_words
