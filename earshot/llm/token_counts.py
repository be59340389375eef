"""Token counts for byte-level BPE that run the merges only where they are needed.

Most pre-tokens are a single token. Being in the vocabulary does not prove it, since the merges may
never build that entry, so every entry is encoded once beforehand. Pre-tokens that equal a proven
entry count as one, and only the others are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from earshot.llm.words import text_or_empty

# The split pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_CACHE_SIZE = 500_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    by_bytes = isinstance(splitter, pre_tokenizers.ByteLevel)
    plain_bytes = by_bytes and splitter.use_regex and not splitter.add_prefix_space
    plain_merges = isinstance(model, models.BPE) and not model.dropout
    conditional = any(
        t.lstrip or t.rstrip or t.single_word
        for t in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not plain_bytes
        or not plain_merges
        or conditional
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or stripping"
        )
    return tokenizer


def find_single_token_strings(definition: str) -> frozenset[str]:
    """The texts of the vocabulary entries that the merges of a JSON tokenizer really turn into one token."""
    counter = TokenCounter(definition, frozenset())
    decoder = decoders.ByteLevel()
    texts = {
        decoder.decode([entry])
        for entry in counter.tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(text for text in texts if counter.merged[text] == 1)


class _TokenCountCache(dict):
    """The number of tokens of a pre-token, found by the merges and remembered for a while."""

    def __init__(self, model: models.BPE) -> None:
        self._tokenize = model.tokenize
        # Bytes that are not visible characters of Latin-1 are spelled with the characters from 256 on.
        hidden = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or chr(byte).isspace()
        ]
        self._alphabet = "".join(
            chr(256 + hidden.index(byte) if byte in hidden else byte)
            for byte in range(256)
        )

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= _MERGE_CACHE_SIZE:
            self.clear()
        length = self[pre_token] = len(
            self._tokenize(
                pre_token.encode().decode("latin-1").translate(self._alphabet)
            )
        )
        return length


class TokenCounter:
    """Counts the tokens of texts within one task."""

    def __init__(self, definition: str, whole_tokens: frozenset[str]) -> None:
        self.tokenizer = _load_tokenizer(definition)
        self.whole_tokens = whole_tokens
        self.merged = _TokenCountCache(self.tokenizer.model)
        added = sorted(
            (t.content for t in self.tokenizer.get_added_tokens_decoder().values()),
            key=len,
            reverse=True,
        )
        self._added = regex.compile("|".join(map(regex.escape, added)) or "(?!)")
        self._pattern = regex.compile(_PRE_TOKEN_PATTERN)
        self._agreed = set(map(chr, range(128)))

    def count(self, text: str) -> int:
        """The number of tokens; the string of an added token is one token wherever it stands."""
        stretches = self._added.split(text)
        total = len(stretches) - 1
        for stretch in stretches:
            pre_tokens = (
                self._pattern.findall(stretch)
                if self._is_agreed(stretch)
                else self._split_slowly(stretch)
            )
            rest = list(filterfalse(self.whole_tokens.__contains__, pre_tokens))
            total += (
                len(pre_tokens) - len(rest) + sum(map(self.merged.__getitem__, rest))
            )
        return total

    def _split_slowly(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _is_agreed(self, text: str) -> bool:
        """Whether the fast pattern and the tokenizer, which may know other Unicode versions, class all signs alike."""
        if text.isascii() or self._agreed.issuperset(text):
            return True
        for sign in set(text) - self._agreed:
            probe = f"a{sign} 0{sign} !{sign}"
            if self._pattern.findall(probe) != self._split_slowly(probe):
                return False
            self._agreed.add(sign)
        return True


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`doc_id, n_bytes, n_tokens` for every `doc_id, text` row, repeated rows and null ids included.

    Counts equal those of the `tokenizers` library without added begin or end tokens, truncation or
    padding, however long the text. A null text is empty, and invalid UTF-8 is read as replacement signs.

    Args:
        tokenizer_path: a byte-level BPE in JSON, on the machine that submits the job.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, find_single_token_strings(definition))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or TokenCounter(*shared.value)
            counts = np.fromiter(
                (counter.count(text.as_py()) for text in batch["text"]),
                np.int64,
                len(batch),
            )
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(
        col("doc_id").cast("long"),
        n_bytes,
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
