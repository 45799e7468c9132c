from __future__ import annotations

import random
from collections import Counter

import pytest

from liftgate.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import collect_by_id, documents, random_words


def brute_force_remaining_words(rows, window: int) -> Counter:
    """Count the expected (doc_id, remaining words) pairs by checking every n-gram."""
    tokenized = [(doc_id, tuple((text or "").split())) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(words[start : start + window], doc_id)
    expected = Counter()
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if min_id_by_ngram[words[start : start + window]] < doc_id
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        expected[
            doc_id,
            tuple(
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ),
        ] += 1
    return expected


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_spans(documents(spark, rows), window).collect()
    assert Counter(
        (row.doc_id, tuple(row.text.split())) for row in result
    ) == brute_force_remaining_words(rows, window)
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in result)


def test_removes_repeated_span_and_preserves_layout(spark):
    rows = [
        (2, "Intro\n\none two  three four\nEnd one two"),
        (1, "zero one two three four"),
    ]
    result = collect_by_id(remove_repeated_spans(documents(spark, rows), window=3))
    assert (result[1].text, result[1].removed) == (rows[1][1], [])
    assert (result[2].text, result[2].removed) == ("Intro\n\nEnd one two", [(1, 4)])


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 400), (4, 4), (7, 2)])
def test_handles_branching_and_cyclic_graphs(spark, small_slices, window, vocabulary):
    ids = random.Random(window).sample(range(-50, 50), 60)
    rows = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 40, vocabulary)))
        for doc_id in ids
    ]
    assert_matches_brute_force(spark, rows, window)


@pytest.mark.parametrize("fan_out", [5000, 2])
def test_handles_hot_keys_duplicates_and_edge_case_ids(
    spark, small_slices, monkeypatch, fan_out
):
    monkeypatch.setattr("liftgate.llm.exchange.MAX_FAN_OUT", fan_out)
    passage = random_words(1000, 60)
    rows = [
        (n, " ".join(random_words(n, n % 9) + passage[n % 7 :] + random_words(-n, 5)))
        for n in range(5, 90)
    ]
    rows += [(100 + n, " ".join(random_words(2000, 30))) for n in range(40)]
    rows += [
        rows[3],
        (None, rows[0][1]),
        (6, rows[-1][1]),
        (2**62, rows[9][1] * 2),
        (1, None),
    ]
    assert_matches_brute_force(spark, rows[::-1], window=13)
