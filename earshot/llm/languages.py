"""Language identification that models each document as a mixture of languages.

Each word is drawn from one language, with a likelihood given by its character n-grams. Expectation-
maximization estimates the mixture weights, and a language is selected for a document only if it
improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014). A background
component models the letters seen in training but treats all longer n-grams as equally likely, so it
absorbs unknown scripts as well as gibberish and unknown languages in a known script.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.words import TokenizedTexts, iter_text_chunks, text_or_empty

UNDETERMINED = "und"

# The model stores one value per language and feature, so this caps the broadcast at 128 MB per executor.
MAX_LANGUAGES = 255
_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4

# Fraction of each language's probability mass that is spread uniformly over all features.
_SMOOTHING = 0.05
# Cap on a single word's log-likelihood ratio, in nats, since names and loanwords are weak evidence.
_WORD_EVIDENCE = 8.0

_EM_MAX_ITERATIONS = 100
_EM_TOLERANCE = 1e-3
_CHUNK_BYTES = 4_000_000
_SPACE = ord(" ")
_MARK, _LETTER = 1, 2
_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "n_words": pa.int64(),
        "known_share": pa.float64(),
        "languages": pa.list_(pa.string()),
        "shares": pa.list_(pa.float64()),
    }
)


class _CharNgramFeatures(NamedTuple):
    """Word offsets and per-position hashed character n-gram features for a concatenated vocabulary.

    Anything but letters and combining marks is a word boundary. `_NUM_FEATURES` marks positions with no n-gram.
    """

    starts: np.ndarray
    features: list[np.ndarray]
    has_letter: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _CharNgramFeatures:
        text = " ".join(["", *vocabulary.to_numpy(zero_copy_only=False)]).lower()
        size = len(text)
        code_points = np.frombuffer(
            (text + " " * _MAX_NGRAM_LENGTH).encode("utf-32-le"), np.uint32
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        category_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
        category_lookup[alphabet] = [
            {"L": _LETTER, "M": _MARK}.get(unicodedata.category(chr(p))[0], 0)
            for p in alphabet
        ]
        categories = category_lookup.take(code_points)
        starts = np.flatnonzero(code_points[:size] == _SPACE)
        is_word_char = categories > 0
        code_points = np.where(is_word_char, code_points, np.uint32(_SPACE))
        hashes = np.zeros(size, np.uint32)
        within_word = np.ones(size, bool)
        features = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + code_points[offset : offset + size]) * np.uint32(
                2**32 / ((1 + math.sqrt(5)) / 2)
            )
            if offset >= 2:
                within_word &= is_word_char[offset - 1 : offset - 1 + size]
            is_valid = (
                within_word
                if offset >= 2
                else is_word_char[:size] | is_word_char[offset : offset + size]
            )
            features.append(
                np.where(
                    is_valid,
                    hashes >> np.uint32(32 - _FEATURE_BITS),
                    np.uint32(_NUM_FEATURES),
                )
            )
        return cls(
            starts,
            features,
            np.logical_or.reduceat(categories[:size] == _LETTER, starts),
        )


def _count_features(texts: pa.ChunkedArray) -> np.ndarray:
    words = TokenizedTexts.of(texts)
    ngrams = _CharNgramFeatures.of(words.vocabulary)
    word_lengths = np.diff(ngrams.starts, append=len(ngrams.features[0]))
    weights = np.repeat(np.bincount(words.ids).astype(float), word_lengths)
    return sum(
        np.bincount(features, weights, _NUM_FEATURES + 1)
        for features in ngrams.features
    )[:_NUM_FEATURES]


def fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit one mixture weight per column with EM, weighting rows by `counts`. Return the weights and log-likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    frequencies = counts / counts.sum()
    for _ in range(_EM_MAX_ITERATIONS):
        prev_weights = weights
        weights = weights * (frequencies / likelihoods.dot(weights)).dot(likelihoods)
        if (weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights, counts.dot(np.log(likelihoods.dot(weights)))


def fit_sparse_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit mixture weights, greedily adding columns whose log-likelihood gain exceeds `penalty`; the rest get 0."""
    dense_weights, max_loglik = fit_mixture_weights(likelihoods, counts)
    first, *candidates = np.argsort(-dense_weights, kind="stable")
    selected = [first]
    weights = 1.0
    loglik = counts.dot(np.log(likelihoods[:, first]))
    for candidate in candidates:
        if max_loglik - loglik <= penalty:
            break
        trial_weights, trial_loglik = fit_mixture_weights(
            likelihoods[:, [*selected, candidate]], counts
        )
        if trial_loglik - loglik > penalty:
            selected = [*selected, candidate]
            weights = trial_weights
            loglik = trial_loglik
    sparse_weights = np.zeros(len(dense_weights))
    sparse_weights[selected] = weights
    return sparse_weights


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model based on hashed character n-gram likelihoods.

    Attributes:
        evidence: feature-by-language matrix of log-likelihood ratios against a uniform distribution. The
            last column is the background component and the last row is the no-n-gram sentinel; both are zero.
    """

    languages: tuple[str, ...]
    evidence: np.ndarray

    @classmethod
    def fit(cls, train_docs: DataFrame) -> LanguageModel:
        """Fit on the n-gram counts of `text, lang` rows, ignoring rows with a null, no letters or the label `und`."""
        train_docs = train_docs.where(col("lang") != UNDETERMINED)
        languages = sorted(
            row.lang
            for row in train_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(lambda: np.zeros(_NUM_FEATURES))
            for chunk in iter_text_chunks(batches, 2 * _CHUNK_BYTES):
                for lang in chunk["lang"].unique():
                    totals[lang.as_py()] += _count_features(
                        chunk["text"].filter(pc.equal(chunk["lang"], lang))
                    )
            for lang, total in totals.items():
                feature_ids = np.flatnonzero(total)
                yield pa.record_batch(
                    {
                        "cell": feature_ids * len(languages) + languages.index(lang),
                        "uses": total[feature_ids],
                    }
                )

        texts = train_docs.select(
            "lang", make_valid_utf8(text_or_empty()).alias("text")
        )
        feature_counts = (
            texts.mapInArrow(count_ngrams, "cell bigint, uses double")
            .groupBy("cell")
            .agg(F.sum("uses").alias("uses"))
        )
        sparse_counts = feature_counts.toArrow()
        counts = np.zeros((_NUM_FEATURES, len(languages)))
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
        observed_langs = np.flatnonzero(counts.any(axis=0))
        ratios = (1 - _SMOOTHING) * _NUM_FEATURES * counts[
            :, observed_langs
        ] / counts.sum(axis=0)[observed_langs] + _SMOOTHING
        log_ratios = np.ascontiguousarray(np.pad(np.log(ratios), (0, 1)), np.float32)
        return cls(tuple(languages[index] for index in observed_langs), log_ratios)

    def identify(
        self, docs: DataFrame, penalty: float = 12.0, carry: str = "doc_id"
    ) -> DataFrame:
        """Predict the languages of every row from its full `text`, including duplicate rows and null ids.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model is empty.
        Ties between languages are broken alphabetically.

        Args:
            penalty: log-likelihood gain, in nats, required to add a language, on top of half the log word count.
            carry: passthrough column returned with each prediction. Passing a struct of the whole row
                lets the caller filter documents without a join.

        Returns:
            `carry`; `lang_pred`, the language with the largest mixture weight; `score`, that weight times
            the probability that its words are not from another language; `n_words`, the number of words
            containing a letter; `known_share`, the fraction of them not assigned to the background; and the
            selected `languages` with their `shares`, in descending order, which sum to `known_share`.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.languages, self.evidence)
        )

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = LanguageModel(*broadcast_model.value)
            for chunk in iter_text_chunks(
                batches, 4 * _CHUNK_BYTES // max(4, len(model.languages))
            ):
                predictions = pa.Table.from_pylist(
                    list(model._predictions(chunk["text"], penalty)), _PREDICTION_SCHEMA
                )
                yield from predictions.add_column(
                    0, carry, pa.concat_arrays(chunk["carried"].chunks)
                ).to_batches()

        texts = docs.select(
            col(carry).alias("carried"), make_valid_utf8(text_or_empty()).alias("text")
        )
        return texts.mapInArrow(
            predict,
            StructType([docs.schema[carry], *from_arrow_schema(_PREDICTION_SCHEMA)]),
        )

    def _predictions(self, texts: pa.ChunkedArray, penalty: float) -> Iterator[dict]:
        words = TokenizedTexts.of(texts)
        ngrams = _CharNgramFeatures.of(words.vocabulary)
        unigram_scores, higher_order_scores = (
            np.add.reduceat(
                sum(self.evidence.take(features, axis=0) for features in feature_group),
                ngrams.starts,
            )
            for feature_group in (ngrams.features[:1], ngrams.features[1:])
        )
        unigram_scores[:, -1] = unigram_scores.max(axis=1)
        # N-grams of different lengths overlap, so their scores are averaged rather than summed.
        logliks = (unigram_scores + higher_order_scores).astype(
            float
        ) / _MAX_NGRAM_LENGTH
        likelihoods = np.exp(
            np.maximum(logliks - logliks.max(axis=1, keepdims=True), -_WORD_EVIDENCE)
        )
        for word_ids in np.split(words.ids, np.cumsum(words.counts)[:-1]):
            unique_ids, counts = np.unique(
                word_ids[ngrams.has_letter[word_ids]], return_counts=True
            )
            yield self._prediction(
                likelihoods.take(unique_ids, axis=0), counts.astype(float), penalty
            )

    def _prediction(
        self, likelihoods: np.ndarray, counts: np.ndarray, penalty: float
    ) -> dict:
        n_words = int(counts.sum())
        if not n_words or not self.languages:
            defaults = {"score": 0.0, "known_share": 0.0, "languages": [], "shares": []}
            return {"lang_pred": UNDETERMINED, "n_words": n_words, **defaults}
        weights = fit_sparse_mixture_weights(
            likelihoods, counts, penalty + math.log(n_words) / 2
        )
        logliks = np.log(likelihoods)
        selected = [
            index
            for index in np.argsort(-weights[:-1], kind="stable")
            if weights[index]
        ]
        best = selected[0] if selected else counts.dot(logliks)[:-1].argmax()
        lang_logliks = (
            counts * weights[best] * likelihoods[:, best] / likelihoods.dot(weights)
        ).dot(logliks)
        odds = np.exp(lang_logliks - lang_logliks.max())
        return {
            "lang_pred": self.languages[best],
            "score": min(1.0, weights[best] * odds[best] / odds.sum()),
            "n_words": n_words,
            "known_share": 1 - weights[-1],
            "languages": [self.languages[index] for index in selected],
            "shares": weights[selected].tolist(),
        }
