"""Compute corpus-wide n-gram counts for every token without exploding to one row per token.

The corpus is stored as blocks of about a million tokens. Each block sends the 64-bit hashes of its
distinct n-grams to shards of the hash space, and each shard responds with their totals in the same
order. N-grams are pre-aggregated within each block, so frequent words do not cause shard skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from earshot.kernels.columns import starts
from earshot.llm.staging import stage, stage_with_metrics
from earshot.llm.words import (
    TokenizedTexts,
    combine_hashes,
    iter_text_chunks,
    text_or_empty,
)
from earshot.session import pieces

NON_TRAINING_FOLD = -1

_BYTES_PER_TOKEN = 6
_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, halves array<tinyint>, lengths array<bigint>, vocabulary binary, tokens binary, "
    "n_tokens bigint, half_tokens array<bigint>"
)
_REQUESTS_SCHEMA = "shard bigint, sender bigint, keys binary, counts binary"
_RESPONSES_SCHEMA = "shard bigint, sender bigint, totals binary, learned bigint"


def _pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as compressed byte planes, with the plane count in a one-byte header."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def _unpack_fold_counts(column: pa.ChunkedArray) -> np.ndarray:
    return np.hstack(
        [_unpack(packed).reshape(2, -1) for packed in column.to_pylist()]
    ).view(np.int64)


def _factorize_runs(
    keys: np.ndarray, sort_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sorted_keys = keys.take(sort_indices)
    is_run_start = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    codes = np.empty(len(keys), np.intp)
    codes[sort_indices] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], codes


def factorize_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated hashes, sorted by their high bits, and each key's index into them.

    Sorting with the positions packed into the low bits is five times faster than `argsort`. It can
    occasionally leave a duplicate hash, which is harmless as long as the counts are summed later.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    indexed_keys = (keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    return _factorize_runs(keys, (indexed_keys & index_mask).view(np.int64))


@dataclass(frozen=True)
class Block:
    """Complete texts concatenated into one token stream, each followed by an end token."""

    halves: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        tokens = _unpack(row["tokens"]).view(np.int64)
        return cls(
            np.array(row["halves"], np.int8),
            np.array(row["lengths"]),
            _unpack(row["vocabulary"]),
            tokens,
        )

    def previous(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[starts(self.lengths)] = fill_value
        return shifted

    def ngrams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, in the format of `factorize_hashes`.

        Each text is left-padded with start tokens.
        """
        if ngram_size == 1:
            return self.vocabulary, self.tokens
        keys = unigrams = self.vocabulary.take(self.tokens)
        for _ in range(ngram_size - 1):
            keys = combine_hashes(self.previous(keys, 1), unigrams)
        return factorize_hashes(keys)


def _encode_block(texts: pa.Table) -> dict:
    words = TokenizedTexts.of(texts["text"])
    # Encode the end token as the empty string, which never occurs as a word.
    vocabulary, codes = factorize_hashes(
        np.append(words.hashes(), np.uint64(xxhash.xxh3_64_intdigest(b"")))
    )
    tokens = np.insert(codes.take(words.ids), np.cumsum(words.counts), codes[-1])
    folds = texts["half"].to_numpy()
    lengths = words.counts.astype(np.int64) + 1
    return {
        "doc_ids": pa.array([texts["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "halves": [folds],
        "lengths": [lengths],
        "vocabulary": [_pack(vocabulary)],
        "tokens": [_pack(tokens)],
        "n_tokens": [len(tokens)],
        "half_tokens": [[int(lengths[folds == fold].sum()) for fold in (0, 1)]],
    }


def _build_shard_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    """Partition sorted keys and their per-fold counts by the keys' top `shard_bits` bits, one row per shard."""
    shards = keys >> np.uint64(64 - shard_bits)
    boundaries = np.flatnonzero(shards[1:] != shards[:-1]) + 1
    return pa.table(
        {
            "shard": shards[np.append(0, boundaries)].view(np.int64),
            "sender": np.full(len(boundaries) + 1, sender),
            "keys": [
                run[:1].tobytes() + _pack(np.diff(run, prepend=run[0]))
                for run in np.split(keys, boundaries)
            ],
            "counts": [_pack(run) for run in np.split(counts, boundaries, axis=1)],
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct requested keys, their summed counts, and each request's indices into those keys."""
    runs = [
        np.frombuffer(run[:8], np.uint64) + np.cumsum(_unpack(run[8:]))
        for run in requests["keys"].to_pylist()
    ]
    requested_keys = np.concatenate(runs)
    keys, codes = _factorize_runs(
        requested_keys, np.argsort(requested_keys, kind="stable")
    )
    counts = np.array(
        [
            np.bincount(codes, fold_counts)
            for fold_counts in _unpack_fold_counts(requests["counts"])
        ],
        np.int64,
    )
    return (
        keys,
        counts,
        np.split(codes, np.cumsum([len(run) for run in runs[:-1]], dtype=np.intp)),
    )


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    num_train_ngrams: int = 0,
) -> pa.Table:
    packed = [_pack(totals.take(indices, axis=1)) for indices in key_indices]
    responses = requests.select(["shard", "sender"]).append_column("totals", [packed])
    return responses.append_column(
        "learned", [[num_train_ngrams] + [0] * (len(packed) - 1)]
    )


def _aggregate_and_respond(requests: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(requests)
    return _build_responses(
        requests, totals, key_indices, int(totals.any(axis=0).sum())
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        requests, unpack_totals(answers), _merge_requests(requests)[2]
    )


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Decode a sender's responses into per-fold totals, with one column per requested n-gram."""
    return _unpack_fold_counts(answers.sort_by("shard")["totals"])


@dataclass(frozen=True)
class TokenizedCorpus:
    """Texts stored as token blocks. Training texts are split into two folds that are counted separately.

    Attributes:
        half_tokens: the number of tokens in each fold.
        load: the corpus size in full blocks.
        fan_out: the maximum number of shards per sender. Larger corpora are aggregated through
            relays that merge requests from many senders, so requests never degrade to single keys.
    """

    blocks: DataFrame
    half_tokens: tuple[int, int]
    load: int
    fan_out: int

    @classmethod
    def of(
        cls, docs: DataFrame, is_training: Column, block_tokens: int, fan_out: int
    ) -> TokenizedCorpus:
        """Tokenize `doc_id, text` rows. Folds are assigned by text hash, so duplicates cannot leak across folds."""

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in iter_text_chunks(batches, block_tokens * _BYTES_PER_TOKEN):
                yield pa.record_batch(_encode_block(texts))

        fold = (
            when(is_training, pmod(xxhash64(text_or_empty()), 2))
            .otherwise(NON_TRAINING_FOLD)
            .cast("tinyint")
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"), fold.alias("half"))
        blocks, metrics = stage_with_metrics(
            texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA).withColumn(
                "block", monotonically_increasing_id()
            ),
            "token-blocks",
            tokens=zeroifnull(F.sum("n_tokens")),
            first=zeroifnull(F.sum(col("half_tokens")[0])),
            second=zeroifnull(F.sum(col("half_tokens")[1])),
        )
        return cls(
            blocks,
            (metrics["first"], metrics["second"]),
            pieces(metrics["tokens"], block_tokens),
            fan_out,
        )

    def count(self, ngram_size: int) -> tuple[DataFrame, int]:
        """Count the n-grams of the given size.

        Returns the staged responses, where `sender` is a block id, and the number of distinct training n-grams.
        """
        shard_bits = self._shard_bits(self.load)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                block = Block.of(row)
                keys, codes = block.ngrams(ngram_size)
                folds = np.repeat(block.halves, block.lengths)
                counts = np.array(
                    [
                        np.bincount(codes[folds == fold], minlength=len(keys))
                        for fold in (0, 1)
                    ]
                )
                yield from _build_shard_requests(
                    row["block"], keys, counts, shard_bits
                ).to_batches()

        return self._exchange(
            self.blocks.drop("doc_ids").mapInArrow(build_requests, _REQUESTS_SCHEMA),
            self.load,
            shard_bits,
        )

    def _shard_bits(self, num_senders: int) -> int:
        return max(1, (min(num_senders, self.fan_out) - 1).bit_length())

    def _exchange(
        self, requests: DataFrame, num_senders: int, shard_bits: int
    ) -> tuple[DataFrame, int]:
        if num_senders <= self.fan_out:
            responses = requests.groupBy("shard").applyInArrow(
                _aggregate_and_respond, _RESPONSES_SCHEMA
            )
            responses, metrics = stage_with_metrics(
                responses, "totals", learned=zeroifnull(F.sum("learned"))
            )
            return responses, metrics["learned"]
        num_relays = pieces(num_senders, self.fan_out)
        extra_bits = self._shard_bits(num_relays)

        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, counts, _ = _merge_requests(requests)
            return _build_shard_requests(
                requests["relay"][0].as_py(), keys, counts, shard_bits + extra_bits
            )

        routed_requests = requests.withColumn(
            "relay", pmod(xxhash64("sender"), lit(num_relays))
        )
        grouped_requests = stage(routed_requests, "requests").groupBy("shard", "relay")
        responses, num_train_ngrams = self._exchange(
            grouped_requests.applyInArrow(forward_requests, _REQUESTS_SCHEMA),
            num_relays,
            shard_bits + extra_bits,
        )
        grouped_responses = responses.withColumn(
            "parent", shiftright("shard", extra_bits)
        ).groupBy("parent", "sender")
        return (
            stage(
                grouped_requests.cogroup(grouped_responses).applyInArrow(
                    _relay_responses, _RESPONSES_SCHEMA
                ),
                "totals",
            ),
            num_train_ngrams,
        )
