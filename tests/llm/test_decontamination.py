from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftgate.llm.decontamination import (
    _SuffixIndex,
    find_contamination,
    remove_contaminated,
)
from liftgate.llm.suffix_array import SuffixArray
from tests.llm.corpora import collect_by_id, documents, random_words


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def maximal_matches(doc_words, item_id, item_words, min_length):
    """Yield the maximal matching word spans by checking every pair of start offsets."""
    for start in range(len(doc_words)):
        for item_start in range(len(item_words)):
            word_matches = [
                a == b for a, b in zip(doc_words[start:], item_words[item_start:])
            ]
            length = [*word_matches, False].index(False)
            extends_left = (
                start
                and item_start
                and doc_words[start - 1] == item_words[item_start - 1]
            )
            if length >= min(min_length, len(item_words)) and not extends_left:
                yield start, length, str(item_id), item_start


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None, database=None)
def test_suffix_array_sorts_all_suffixes(symbols):
    with_sentinel = [*symbols, 0]
    order = SuffixArray(np.array(with_sentinel, np.uint64)).order
    assert order.tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_matches_equal_brute_force(spark, monkeypatch, small_slices, block_bytes):
    monkeypatch.setattr("liftgate.llm.decontamination.BLOCK_BYTES", block_bytes)
    texts = [random_words(n, n, 3) for n in range(70)]
    items = [
        random_words(100 + n, length, 3)
        for n, length in enumerate([0, 3, 5, 12, 30, 40])
    ]
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    results = collect_by_id(
        find_contamination(
            documents(spark, enumerate(map(" ".join, texts))), benchmark_df, 5
        )
    )
    for doc_id, words in enumerate(texts):
        expected = sorted(
            m for item in enumerate(items) for m in maximal_matches(words, *item, 5)
        )
        matched_positions = {
            position
            for start, length, *_ in expected
            for position in range(start, start + length)
        }
        assert (results[doc_id].matches, results[doc_id].n_hit) == (
            expected,
            len(matched_positions),
        )


def test_matching_ignores_ascii_case_and_punctuation_and_respects_document_boundaries(
    spark,
):
    benchmark_df = benchmark(
        spark, [(1, "What is two plus two?"), (1, None), (None, "Né ici"), (3, "?!")]
    )
    texts = [
        "So: WHAT is two-plus\ntwo",
        "what is two",
        "plus two",
        "né ICI.",
        "NÉ ici",
        None,
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    assert sorted(
        collect_by_id(remove_contaminated(docs_df, benchmark_df.union(benchmark_df)))
    ) == [1, 2, 4, 5]
    assert remove_contaminated(docs_df, benchmark(spark, [])).count() == len(texts)


def test_prefix_shared_by_many_items_is_searched_and_joined_once(spark):
    prefix = " ".join(random_words(0, 12))
    items = [(item_id, f"{prefix} question {item_id}") for item_id in range(10_000)]
    texts = [
        " ".join([*random_words(n, n % 7, 9), prefix, "and so on"]) for n in range(800)
    ]
    suffix_index = _SuffixIndex(pa.array([text.encode() for _, text in items]), 10)
    assert len(
        suffix_index.search([text.encode() for text in texts])["hits"].values
    ) == 3 * len(texts)
    docs_df = documents(spark, enumerate([*texts, items[7][1]]))
    contamination_df = find_contamination(docs_df, benchmark(spark, items))
    digest = sha256(",".join(sorted(map(str, range(10_000)))).encode()).hexdigest()
    summary_df = contamination_df.groupBy(
        "n_hit", "longest_match", "n_items", "items_sha256"
    ).count()
    assert sorted(summary_df.collect()) == [
        (12, 12, 10_000, digest, 800),
        (14, 14, 10_000, digest, 1),
    ]
