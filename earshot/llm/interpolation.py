"""N-gram language model scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution over the vocabulary plus one unknown word
with the maximum-likelihood estimates of every n-gram order. The weights depend on the token's context
counts. They are fitted by expectation-maximization on two folds of the training data, each held out
from the counts in turn. Scoring then uses the counts from both folds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from earshot.kernels.columns import matrix, starts
from earshot.llm.ngram_counts import (
    NON_TRAINING_FOLD,
    Block,
    TokenizedCorpus,
    factorize_hashes,
    unpack_totals,
)
from earshot.llm.staging import releasing_shuffles
from earshot.llm.words import combine_hashes

# Bucket and cell keys pack one log2 bin per n-gram order into an integer, which has room for up to order 5.
_COUNT_BIN_BITS = 6
_NGRAM_ORDERS = range(1, 6)

_EM_MAX_ITERATIONS = 500
_EM_TOLERANCE = 1e-6
_SCORES_SCHEMA = (
    "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class InterpolationModel:
    """Fitted model parameters, excluding the n-gram counts.

    Attributes:
        levels: per bucket, the bit length of each context count, shortest context first.
        weights: per bucket, the interpolation weights of the uniform, unigram, bigram and higher-order estimates.
    """

    train_tokens: int
    vocabulary_size: int
    levels: np.ndarray
    weights: np.ndarray

    def weights_of(self, buckets: np.ndarray) -> np.ndarray:
        """Look up weights by bucket key. Context counts too high to occur in one fold use the nearest bucket."""
        if not len(self.weights):
            return np.ones((len(buckets), self.weights.shape[1]))
        query_bins = _decode_count_bins(buckets, self.levels.shape[1])
        return self.weights[
            [np.abs(self.levels - bins).sum(axis=1).argmin() for bins in query_bins]
        ]


def _decode_count_bins(buckets: np.ndarray, num_contexts: int) -> np.ndarray:
    return (
        buckets[:, None] >> (_COUNT_BIN_BITS * np.arange(num_contexts)[::-1])
    ) % 2**_COUNT_BIN_BITS


def _append_count_bin(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (codes << _COUNT_BIN_BITS) | np.frexp(values)[1]


def _iter_ngram_counts(
    block: Block,
    ngram_totals: pa.Table,
    order: int,
    fold_sizes: tuple[int, int],
    folds: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token n-gram and context counts by increasing order, from the given `folds` or from both if None."""
    context_counts = (
        np.full(len(block.tokens), sum(fold_sizes))
        if folds is None
        else np.take(fold_sizes, folds)
    )
    for length in range(1, order + 1):
        totals, (_, indices) = unpack_totals(
            ngram_totals.filter(pc.field("length") == length)
        ), block.ngrams(length)
        ngram_counts = (
            totals.sum(axis=0).take(indices)
            if folds is None
            else totals.take(folds * totals.shape[1] + indices)
        )
        if length == 1:
            end_token_counts = ngram_counts[np.cumsum(block.lengths) - 1]
        yield ngram_counts, context_counts
        # Each n-gram is the next token's context. The start-of-text count equals the end-token count.
        context_counts = block.previous(ngram_counts, end_token_counts)


def _aggregate_held_out_estimates(
    block: Block, ngram_totals: pa.Table, order: int, fold_sizes: tuple[int, int]
) -> pa.Table:
    """Sum training token estimates from the opposite fold's counts, grouped by bucket and each estimate's log2 bin."""
    folds = np.repeat(block.halves, block.lengths)
    train_indices = np.flatnonzero(folds != NON_TRAINING_FOLD)
    bucket = cell = np.zeros(len(train_indices), np.int64)
    estimates = []
    for ngram_counts, context_counts in _iter_ngram_counts(
        block, ngram_totals, order, fold_sizes, (folds == 0).astype(np.intp)
    ):
        ngram_counts = ngram_counts.take(train_indices)
        context_counts = context_counts.take(train_indices)
        bucket = _append_count_bin(bucket, context_counts) if estimates else bucket
        cell = _append_count_bin(
            cell, (ngram_counts > 0) * context_counts / np.maximum(ngram_counts, 1)
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
    group_ids = (
        factorize_hashes(combine_hashes(bucket.view(np.uint64), cell.view(np.uint64)))[
            1
        ]
        if len(train_indices)
        else train_indices
    )
    token_counts = np.bincount(group_ids)
    representatives = np.empty(len(token_counts), np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    sums = {
        f"sum_{n}": np.bincount(group_ids, estimate).astype(float)
        for n, estimate in enumerate(estimates, 1)
    }
    return pa.table(
        {
            "bucket": bucket[representatives],
            "cell": cell[representatives],
            "tokens": token_counts,
            **sums,
        }
    )


def fit_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit interpolation weights for the columns of `estimates` with EM, weighting rows by `token_counts`.

    A pseudocount of one, split evenly across the columns, keeps every weight positive.
    """
    num_components = estimates.shape[1]
    weights = np.full(num_components, 1 / num_components)
    for _ in range(_EM_MAX_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates)
            + 1 / num_components
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _score_block(
    row: dict,
    ngram_totals: pa.Table,
    fold_sizes: tuple[int, int],
    model: InterpolationModel,
) -> pa.Table:
    block = Block.of(row)
    order = model.weights.shape[1] - 1
    num_outcomes = model.vocabulary_size + 1
    counts = list(_iter_ngram_counts(block, ngram_totals, order, fold_sizes))
    buckets = reduce(
        _append_count_bin,
        (context_counts for _, context_counts in counts[1:]),
        np.zeros(len(block.tokens), np.int64),
    )
    encoded = pa.array(buckets).dictionary_encode()
    weights = model.weights_of(encoded.dictionary.to_numpy()).T
    bucket_indices = encoded.indices.to_numpy().astype(np.intp)
    total_weight = weights[0].take(bucket_indices)
    weighted_sum = total_weight / num_outcomes
    for bucket_weights, (ngram_counts, context_counts) in zip(weights[1:], counts):
        # An unseen context has no estimate, so its weight is redistributed to the other estimates.
        weight = bucket_weights.take(bucket_indices) * (context_counts > 0)
        weighted_sum += weight * ngram_counts / np.maximum(context_counts, 1)
        total_weight += weight
    unigram_counts = counts[0][0]
    doc_offsets = starts(block.lengths)
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "learned": block.halves != NON_TRAINING_FOLD,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_offsets, dtype=np.int64),
            "train_tokens": np.full(len(doc_offsets), model.train_tokens),
            "base_score": np.add.reduceat(
                np.log10(
                    (unigram_counts + 0.5) / (model.train_tokens + 0.5 * num_outcomes)
                ),
                doc_offsets,
            ),
            "score": np.add.reduceat(
                np.log10(weighted_sum / total_weight), doc_offsets
            ),
        }
    )


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    block_tokens: int = 1_000_000,
    fan_out: int = 1_024,
) -> tuple[DataFrame, InterpolationModel]:
    """Score all `doc_id, text` rows with a model trained on the rows where `learn_from` is true.

    Texts are tokenized into ASCII-lowercased words plus an end token. A null or empty text has only the
    end token. A text that exceeds the block size goes into a larger block without being split. Every row
    is counted and returned, including duplicates and null ids. Without training data, all scores are 0.

    Args:
        order: maximum n-gram length, from 1 to 5.
        block_tokens, fan_out: control how counting is partitioned (see `TokenizedCorpus`); they do not affect scores.

    Returns:
        A tuple of the scores and the fitted model. The score columns are `doc_id`, `learned`, `n_tokens`,
        `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 unigram probability with
        add-0.5 smoothing), `score` (log10 probability under the model) and `perplexity`.
    """
    if order not in _NGRAM_ORDERS or fan_out < 2:
        raise ValueError(
            f"order must be from {_NGRAM_ORDERS[0]} to {_NGRAM_ORDERS[-1]}, and fan_out at least 2"
        )
    corpus = TokenizedCorpus.of(docs, learn_from, block_tokens, fan_out)
    counts_by_order = {length: corpus.count(length) for length in range(1, order + 1)}
    fold_sizes = corpus.half_tokens
    vocabulary_size = counts_by_order[1][1]
    ngram_totals = reduce(
        DataFrame.union,
        (df.withColumn("length", lit(n)) for n, (df, _) in counts_by_order.items()),
    )
    blocks = corpus.blocks.groupBy("block").cogroup(ngram_totals.groupBy("sender"))
    sum_cols = [f"sum_{length}" for length in counts_by_order]

    def aggregate_block(block: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        return _aggregate_held_out_estimates(
            Block.of(block.to_pylist()[0]), ngram_totals, order, fold_sizes
        )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        token_counts = cells["tokens"].to_numpy()
        uniform = np.full(len(token_counts), 1 / (vocabulary_size + 1))
        estimates = np.column_stack(
            [uniform, *(cells[name].to_numpy() / token_counts for name in sum_cols)]
        )
        return pa.table(
            {
                "bucket": cells["bucket"][:1],
                "weights": [fit_weights(estimates, token_counts)],
            }
        )

    cell_schema = ", ".join(
        [
            "bucket bigint, cell bigint, tokens bigint",
            *(f"{name} double" for name in sum_cols),
        ]
    )
    cells = blocks.applyInArrow(aggregate_block, cell_schema).groupBy("bucket", "cell")
    cell_totals = cells.agg(
        *(F.sum(name).alias(name) for name in ["tokens", *sum_cols])
    )
    with releasing_shuffles(docs.sparkSession):
        bucket_weights = (
            cell_totals.groupBy("bucket")
            .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
            .toArrow()
        )
    bucket_weights = bucket_weights.sort_by("bucket")
    count_bins = _decode_count_bins(bucket_weights["bucket"].to_numpy(), order - 1)
    model = InterpolationModel(
        sum(fold_sizes),
        vocabulary_size,
        count_bins,
        matrix(bucket_weights["weights"], order + 1),
    )

    def score(block: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        return _score_block(block.to_pylist()[0], ngram_totals, fold_sizes, model)

    scores = blocks.applyInArrow(score, _SCORES_SCHEMA)
    return (
        scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens"))),
        model,
    )
