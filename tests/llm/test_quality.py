from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from liftgate.llm import queries
from liftgate.llm.quality import (
    DEFAULT_RULES,
    TextStats,
    Rule,
    RuleProfile,
    judge_quality,
    order_rules,
    profile_rules,
    run_cascade,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

WORDS = random_words(0, 60)
GOOD_TEXT = " ".join(WORDS)

# One synthetic low-quality text per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": "just three words",
    "repeated_passages": f"{GOOD_TEXT} {GOOD_TEXT}",
    "symbols": " | ".join(WORDS),
    "odd_word_length": " ".join(word * 9 for word in WORDS),
    "repeated_lines": GOOD_TEXT + "\nmenu" * 4,
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "few_letters": GOOD_TEXT.replace("w", ""),
    "capitals": GOOD_TEXT.upper(),
    "garbled": GOOD_TEXT + "\ufffd\x01" * 5,
    "bullet_lines": "\n".join(f"- {word}" for word in WORDS),
    "ellipsis_lines": "...\n".join(WORDS),
    "placeholder": f"Lorem ipsum {GOOD_TEXT}",
    "monotonous": "ab " * 500,
}


@pytest.mark.parametrize("rule", DEFAULT_RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_good_text(rule):
    assert list(
        rule.rejects(
            TextStats.of([LOW_QUALITY_TEXTS[rule.name].encode(), GOOD_TEXT.encode()])
        )
    ) == [1, 0]


def test_quality_metrics_match_hand_computed_values(spark):
    text = "a b c d é\n#1 <x>\n \na b c d é\n \n"
    rows = collect_by_id(
        judge_quality(documents(spark, [(1, text), (2, None), (3, GOOD_TEXT)]))
    )
    assert rows[1][2:8] == (12, 15, 3, 1, 10, False)
    assert rows[2][2:8] == (0, 0, 0, 0, 0, False)
    assert (rows[3].kept, rows[3].rejected_by) == (True, None)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    seconds = {"costly": 10.0, "cheap": 1.0, "redundant": 2.0, "idle": 0.5}
    rejections = {frozenset({"cheap", "redundant"}): 30, frozenset({"costly"}): 50}
    ordered = order_rules(
        [Rule(name, None) for name in seconds], RuleProfile(seconds, rejections)
    )
    assert [rule.name for rule in ordered] == ["cheap", "costly", "idle", "redundant"]


def test_profile_measures_cost_and_selectivity(spark):
    rules = [
        Rule("slow", lambda stats: stats.each(lambda text: sum(range(50_000)) < 0)),
        Rule("short", lambda stats: stats.n_words < 10),
    ]
    profile = profile_rules(
        documents(spark, enumerate([GOOD_TEXT] * 30 + ["hi"] * 10)), rules
    )
    assert profile.rejections == {frozenset(): 30, frozenset({"short"}): 10}
    assert profile.seconds["slow"] > profile.seconds["short"]


def test_cascade_short_circuits_and_keeps_same_texts_in_any_rule_order():
    text_stats = TextStats.of(
        [text.encode() for text in ("", GOOD_TEXT, *LOW_QUALITY_TEXTS.values())]
    )
    evaluated_texts = []

    def record_texts(stats: TextStats) -> np.ndarray:
        evaluated_texts.extend(stats.texts)
        return stats.n_words < 0

    forward = run_cascade(text_stats, [*DEFAULT_RULES, Rule("watch", record_texts)])
    backward = run_cascade(text_stats, DEFAULT_RULES[::-1])
    assert evaluated_texts == [GOOD_TEXT.encode()]
    assert list(np.equal(forward, None)) == list(np.equal(backward, None))


def is_low_quality(text: bytes) -> bool:
    """Return whether the text fails any default rule, evaluating all without short-circuiting."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts, n_words = Counter(ngrams), len(words)
    repeated_positions = {
        s + k for s, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    letter_pattern = rb"[A-Za-z\xc3-\xff]"
    decoded_lines = [line.strip().decode() for line in lines]
    failures = [
        n_words < 10,
        len(repeated_positions) * 5 > n_words,
        len(re.findall(rb"[#*$%&|<>]", text)) * 10 > n_words,
        not 2 * n_words <= len(b"".join(words).decode()) <= 15 * n_words,
        len(lines) - len(set(lines)) > max(0.3 * len(lines), 2),
        sum(a == b for a, b in pairwise(words)) > 0.3 * n_words,
        sum(bool(re.search(letter_pattern, word)) for word in words) < 0.6 * n_words,
        len(re.findall(rb"[A-Z]", text)) * 2 > len(re.findall(letter_pattern, text)),
        len(re.findall("[\x00-\x08\x0e-\x1f�]", text.decode())) * 100 > len(text),
        sum(bool(re.match("[-*] |[•·▪◦]", line)) for line in decoded_lines)
        > 0.9 * len(lines),
        sum(line.endswith(("...", "…")) for line in decoded_lines)
        > max(0.3 * len(lines), 1),
        b"lorem ipsum" in text.lower(),
        len(zlib.compress(text, 1)) < 0.15 * len(text),
    ]
    return any(failures)


def test_cascade_matches_reference_filter(spark, sample_dir):
    sample_df = queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    docs = sample_df.union(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]))
    )
    rows = judge_quality(docs).collect()
    assert [row.kept for row in rows] == [
        not is_low_quality((row.text or "").encode()) for row in rows
    ]
