import json
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import queries
from earshot.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
    resolve_tokenizer_path,
)
from tests.llm.corpora import make_edge_case_documents, read_stored_rows, make_df
from tests.support import rows

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|endoftext",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\xad",
    "'s",
    "'LL",
]


@pytest.fixture(scope="module")
def definition():
    return Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def counter(definition):
    return TokenCounter(definition, find_single_token_strings(definition))


@pytest.fixture(scope="module")
def encoded_length(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.one_of(st.sampled_from(EDGE_CASE_STRINGS), st.text(max_size=6))).map(
        "".join
    )
)
def test_counts_match_full_encoding(counter, encoded_length, text):
    assert counter.count(text) == encoded_length(text)


def test_counts_match_across_unicode_blocks(counter, encoded_length):
    for code_point in (*range(0, 0xD800, 13), *range(0xE000, 0x34000, 13)):
        text = f"a{chr(code_point)}'s  {chr(code_point)}1"
        assert counter.count(text) == encoded_length(text)


def test_unreachable_vocab_entry_is_excluded_from_fast_path(definition):
    # Synthetic vocabulary: "bc" merges first, so the "ab" + "c" merge is unreachable.
    tiny_definition = json.loads(definition) | {"added_tokens": []}
    tiny_definition["model"] |= {
        "vocab": {
            token: token_id
            for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
        },
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    single_token_strings = find_single_token_strings(json.dumps(tiny_definition))
    counter = TokenCounter(json.dumps(tiny_definition), single_token_strings)
    assert single_token_strings == {"a", "b", "c", "bc", "ab"}
    assert (counter.count("abc"), counter.count("ab")) == (2, 1) and list(
        counter.merged
    ) == ["abc"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, encoded_length, docs):
    result_df = count_tokens(
        make_df(spark, docs), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    expected = [
        (doc_id, len((text or "").encode()), encoded_length(text))
        for doc_id, text, *_ in docs
    ]
    assert Counter(rows(result_df)) == Counter(expected)


def test_token_counts_query_matches_full_encoding(
    spark, encoded_length, small_warehouse
):
    counts = [
        (d["doc_id"], len(d["text"].encode()), encoded_length(d["text"]))
        for d in read_stored_rows(small_warehouse)
    ]
    assert rows(queries.document_token_counts(spark, small_warehouse)) == sorted(
        (*c, c[2] > 1_024) for c in counts
    )
