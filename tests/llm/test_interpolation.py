import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit, pmod, xxhash64

from earshot.llm import queries
from earshot.llm.interpolation import fit_weights, score_texts
from tests.llm.corpora import (
    make_edge_case_documents,
    read_stored_rows,
    make_df,
    split_words,
)
from tests.support import assert_same_rows

START, END = " start", " end"


def ngrams_per_token(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(order)]
        for i in range(order - 1, len(tokens))
    ]


class NgramCounts:
    def __init__(self, texts, order):
        self.ngrams = Counter(
            ngram
            for text in texts
            for token_ngrams in ngrams_per_token(text, order)
            for ngram in token_ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())
        self.outcomes = 1 + sum(len(ngram) == 1 for ngram in self.ngrams)

    def levels(self, token_ngrams):
        return [self.contexts[ngram[:-1]].bit_length() for ngram in token_ngrams[1:]]

    def estimates(self, token_ngrams):
        return [
            self.ngrams[ngram] / max(self.contexts[ngram[:-1]], 1)
            for ngram in token_ngrams
        ]

    def base(self, text):
        unigram_counts = [
            self.ngrams[token_ngrams[0]] for token_ngrams in ngrams_per_token(text, 1)
        ]
        score = sum(
            math.log10((count + 0.5) / (self.contexts[()] + 0.5 * self.outcomes))
            for count in unigram_counts
        )
        return (
            len(unigram_counts),
            sum(count > 0 for count in unigram_counts),
            self.contexts[()],
            score,
        )

    def probability(self, token_ngrams, mixture):
        nearest = (
            np.abs(mixture.levels - self.levels(token_ngrams)).sum(axis=1).argmin()
        )
        weights = mixture.weights[nearest] * [
            True,
            *(ngram[:-1] in self.contexts for ngram in token_ngrams),
        ]
        return (
            weights @ [1 / self.outcomes, *self.estimates(token_ngrams)] / weights.sum()
        )


def generate_markov_texts(num_texts):
    """Generate synthetic texts from a Markov chain in which each word has three possible successors."""
    rng = random.Random(2)
    sequences = (
        np.cumsum([rng.randrange(60), *rng.choices([1, 7, 20], k=40)]) % 60
        for _ in range(num_texts)
    )
    return [" ".join(f"w{word_id}" for word_id in word_ids) for word_ids in sequences]


@pytest.mark.parametrize(
    "order, division", [(1, {}), (3, {}), (2, {"block_tokens": 2_000, "fan_out": 4})]
)
def test_scores_match_brute_force(spark, order, division):
    docs = make_edge_case_documents()
    train_mask = [doc_id is not None and doc_id % 5 != 0 for doc_id, *_ in docs]
    scores_df, mixture = score_texts(
        make_df(spark, docs), col("doc_id") % 5 != 0, order, **division
    )
    counts = NgramCounts(
        [row[1] for row, is_train in zip(docs, train_mask) if is_train], order
    )
    expected = [
        (
            doc_id,
            is_train,
            *counts.base(text),
            sum(
                math.log10(counts.probability(ngrams, mixture))
                for ngrams in ngrams_per_token(text, order)
            ),
        )
        for (doc_id, text, *_), is_train in zip(docs, train_mask)
    ]
    assert_same_rows(
        scores_df.drop("perplexity"),
        sorted(expected, key=lambda row: (row[0] is not None, row[0])),
    )

    context = ngrams_per_token(docs[1][1], order)[5][-1][:-1]
    vocabulary = [ngram[0] for ngram in counts.ngrams if len(ngram) == 1] + [" unknown"]
    continuations = (
        [(*context, word)[-n:] for n in range(1, order + 1)] for word in vocabulary
    )
    assert sum(
        counts.probability(token_ngrams, mixture) for token_ngrams in continuations
    ) == pytest.approx(1)


def test_weights_match_per_token_em_and_favor_fluent_text(spark):
    texts = generate_markov_texts(200)
    shuffled_text = " ".join(random.Random(3).sample(texts[0].split(), 41))
    docs_df = make_df(spark, [*enumerate(texts), (-1, shuffled_text)])
    scores_df, mixture = score_texts(docs_df, col("doc_id") > 0)
    folds = (
        docs_df.where("doc_id > 0")
        .groupBy(pmod(xxhash64("text"), 2))
        .agg(collect_list("text"))
        .collect()
    )
    held_out_estimates = {}
    for (_, train_texts), (_, held_out_texts) in zip(folds, reversed(folds)):
        counts = NgramCounts(train_texts, 3)
        for token_ngrams in (
            ngrams for text in held_out_texts for ngrams in ngrams_per_token(text, 3)
        ):
            held_out_estimates.setdefault(
                tuple(counts.levels(token_ngrams)), []
            ).append([1 / 62, *counts.estimates(token_ngrams)])
    assert {tuple(levels) for levels in mixture.levels} == set(held_out_estimates)
    for levels, weights in zip(mixture.levels, mixture.weights):
        estimates = np.array(held_out_estimates[tuple(levels)])
        reference_weights = fit_weights(estimates, np.ones(len(estimates)))
        assert (
            np.log(estimates @ weights).mean()
            > np.log(estimates @ reference_weights).mean() - 0.01
        )

    by_id = {row.doc_id: row for row in scores_df.collect()}
    assert (
        by_id[0].score > by_id[0].base_score + 30
        and by_id[-1].score < by_id[0].score - 30
    )
    assert by_id[0].perplexity < 5


def test_em_recovers_known_weights():
    components = np.random.default_rng(0).dirichlet(np.full(50, 0.2), 3).T
    assert fit_weights(components, 1e6 * components @ [0.2, 0.5, 0.3]) == pytest.approx(
        [0.2, 0.5, 0.3], abs=1e-3
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df, _ = score_texts(
        make_df(spark, [(1, "a b"), (2, None)]), lit(False), order=2
    )
    assert_same_rows(
        scores_df,
        [(1, False, 3, 0, 0, 0.0, 0.0, 1.0), (2, False, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_texts(make_df(spark, []), lit(True), order=2)[0].count() == 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_warehouse
):
    texts = {row["doc_id"]: row["text"] for row in read_stored_rows(medium_warehouse)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = NgramCounts(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1
    )
    result = queries.language_model_scores(spark, medium_warehouse).toArrow()
    expected = [
        (doc_id, doc_id in held_out_ids, *counts.base(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_same_rows(result.drop_columns(["score", "perplexity"]), expected)
    held_out_scores = result.filter(result["held_out"]).to_pandas()
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()
