from __future__ import annotations

import os
from functools import cache

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftgate.llm import queries
from liftgate.llm.subwords import Encoder, read_tokenizer
from liftgate.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

TEXTS = st.lists(
    st.text() | st.text("aAbeEhnstéÉßü'.,!1 \n<|>"), min_size=1, max_size=4
)


@cache
def tools(file: str) -> tuple[Tokenizer, TokenCounter, Encoder]:
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return (
        Tokenizer.from_str(tokenizer_json),
        TokenCounter(tokenizer_json),
        Encoder(tokenizer_json),
    )


def assert_matches_reference_tokenizer(texts, reference_tokenizer, counter, encoder):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    utf8_texts = [text.encode() for text in texts]
    ids, counts = encoder.encode(utf8_texts)
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]
    assert (
        counter.count(utf8_texts).tolist()
        == counts.tolist()
        == list(map(len, expected))
    )


def test_bpe_merges_lowest_rank_first_with_leftmost_tie_break():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 3
    assert count_merges("a", {}) == 0


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(texts=TEXTS)
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
@settings(max_examples=300, deadline=None, database=None)
def test_counts_and_ids_match_reference_tokenizer(file, texts):
    assert_matches_reference_tokenizer(texts, *tools(file))


def test_full_word_cache_does_not_affect_results(monkeypatch):
    for module in "subwords", "token_counts":
        monkeypatch.setattr(f"liftgate.llm.{module}.MEMO_WORDS", 16)
    small_cache_tools = tools.__wrapped__("word_bpe_49k.json")
    for seed in range(5):
        assert_matches_reference_tokenizer(
            [" ".join(random_words(seed, 50, 40))], *small_cache_tools
        )


def test_token_limit_is_inclusive(spark):
    docs = documents(spark, enumerate(["a " * 2048, "a " * 2049, None, "é"]))
    rows = count_tokens(docs).select("n_bytes", "n_tokens", "over_limit").collect()
    assert rows == [
        (4096, 2048, False),
        (4098, 2049, True),
        (0, 0, False),
        (2, 1, False),
    ]


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir, library_ids):
    counts_by_id = collect_by_id(queries.document_token_counts(spark, sample_dir))
    for row in queries.read_corpus_table(spark, sample_dir).collect():
        assert counts_by_id[row.doc_id].n_tokens == len(library_ids(row.text))
