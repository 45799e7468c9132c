"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liftgate.llm import turn_edits
from liftgate.llm.conversations import repair_conversations, repair_report
from liftgate.llm.grammar import re_pair
from tests.llm import plain_repair

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
TEXTS = [None, "", " \t\x0b", "Yes.", "Why? \n", "cut off", "naïve 🙂!", "no break. "]


def random_turns(seed: int, length: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice([None, *range(-1, length)]),
            rng.choice(ROLES),
            rng.choice([*TEXTS, *(f"Line {rng.randrange(99)}." for _ in range(12))]),
        )
        for _ in range(length)
    ]


def table(spark, conversations: dict):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(0).shuffle(rows)
    clashing_columns = ("seen", "place", "cost", "audit", "segment", "Symbols", "a.b")
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(clashing_columns, F.lit("own"))
    )


def assert_matches_brute_force(spark, conversations: dict):
    turns_df = table(spark, conversations)
    reports = {row.conv_id: row[1:] for row in repair_report(turns_df).collect()}
    assert reports == {
        conv_id: plain_repair.build_report(rows)
        for conv_id, rows in conversations.items()
    }
    expected = Counter(
        (conv_id, turn, *pair)
        for conv_id, rows in conversations.items()
        for turn, pair in enumerate(
            plain_repair.repair(plain_repair.sort_turns(rows))[2]
        )
    )
    assert (
        Counter(row[:4] for row in repair_conversations(turns_df).collect()) == expected
    )


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=8))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences)

    def expand(symbols):
        return [t for s in symbols for t in (expand(rules[s]) if s in rules else [s])]

    assert [expand(symbols) for symbols in compressed] == sequences
    pair_counts = Counter(pair for symbols in compressed for pair in pairwise(symbols))
    assert max(pair_counts.values(), default=0) < 2


def test_short_sequences_get_min_cost_repair_with_lexicographic_tie_break():
    sequences = [
        "".join(s) for size in range(5) for s in product("suaxSUA-", repeat=size)
    ]
    rows = turn_edits.transition_rows(
        [(s + turn_edits.END, turn_edits.START) for s in sequences]
    )
    for symbols, row in zip(sequences, rows, strict=True):
        turns = [
            (
                n,
                symbol.lower(),
                "" if symbol == "-" else f"{n}" + "." * symbol.islower(),
            )
            for n, symbol in enumerate(symbols)
        ]
        assert (
            turn_edits.path_to(turn_edits.DONE, row) == plain_repair.repair(turns)[:2]
        )


def test_reuses_grammar_rule_products_across_conversations(monkeypatch):
    calls, original_extend = [], turn_edits._extend
    monkeypatch.setattr(
        turn_edits, "_extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    sequences = [
        ("ua" * (500 + n) + "-" + "ua" * 500 + ".", turn_edits.START) for n in range(20)
    ]
    repairs = [
        turn_edits.path_to(turn_edits.DONE, r)
        for r in turn_edits.transition_rows(sequences)
    ]
    assert repairs == [(2, "KK" * (500 + n) + "D" + "KK" * 500) for n in range(20)]
    assert len(calls) < sum(len(symbols) for symbols, _ in sequences) / 100


def test_repairs_duplicate_mislabeled_and_truncated_turns(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi!"),
        (5, "user", "And then"),
    ]
    turns_df = table(spark, {7: turns})
    assert repair_report(turns_df).first()[:-1] == (7, 2, 0, 1, 1, 3, 5, "KKDRD")
    assert repair_conversations(turns_df).orderBy("turn").collect() == [
        (7, 0, "system", "Be brief.", 0),
        (7, 1, "user", "Hello?", 1),
        (7, 2, "assistant", "Hi!", 2),
    ]


def test_edge_case_conversations_match_brute_force(spark):
    conversations = {seed: random_turns(seed, 1 + seed % 14) for seed in range(300)}
    conversations[None] = [*random_turns(0, 6) * 2, (None, None, None)]
    conversations[-1] = [
        (0, "user", "very long " * 100_000 + "?"),
        (1, "assistant", "Yes."),
    ]
    assert_matches_brute_force(spark, conversations)


def test_long_conversations_are_repaired_in_segments(spark, monkeypatch, small_slices):
    monkeypatch.setattr("liftgate.llm.conversations.SEGMENT_ROWS", 7)
    monkeypatch.setattr("liftgate.llm.conversations.SEGMENT_BYTES", 40)
    conversations = {
        seed: random_turns(seed, size) for seed, size in enumerate([3, 8, 40, 120])
    }
    conversations[None] = [*[(1, "user", "Again.")] * 50, (2, "user", "At last.")]
    assert_matches_brute_force(spark, conversations)


@pytest.mark.parametrize("operator", [repair_conversations, repair_report])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, {})).collect() == []


def test_expected_conversation_without_turns_is_reported_as_empty(spark):
    expected_df = table(spark, {1: random_turns(1, 3), 2: random_turns(2, 3)})
    reports = (
        repair_report(expected_df.filter("conv_id = 1"), expected_df)
        .orderBy("conv_id")
        .collect()
    )
    assert [row.conv_id for row in reports] == [1, 2]
    assert reports[1][1:] == plain_repair.build_report([])
