"""Word tokenization as column expressions and Arrow kernels. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return size(words(text_or_empty(text_col))).cast("long")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables with about `target_bytes` of `text`, which must not be null. Texts are never split."""
    buffer, remaining = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        first = consumed = 0
        while first < len(batch):
            last = min(
                int(np.searchsorted(end_offsets, consumed + remaining)), len(batch) - 1
            )
            buffer.append(batch.slice(first, last + 1 - first))
            first, consumed, remaining = (
                last + 1,
                end_offsets[last],
                remaining - (end_offsets[last] - consumed),
            )
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], target_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each occurrence's vocabulary index, and the word count per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize texts, lowercasing ASCII letters only."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = token_lists.offsets.to_numpy()
        counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_word), offsets))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def combine_hashes(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next value to get a 64-bit hash of the extended sequence."""
    # The multipliers are odd constants from the SplitMix64 generator.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed += values
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed
