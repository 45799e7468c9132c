"""Quality rules, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects cost but not which documents pass.
Each rule's CPU time and rejections are profiled on a sample. The rule with the most rejections per
second runs first, and each later rule evaluates only the documents that have passed so far.
"""

from __future__ import annotations

import string
import time
import zlib
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from liftgate.functions.sql import aggregate_by
from liftgate.llm.arrays import (
    run_start_mask,
    range_coverage_mask,
    mix64,
    runs,
    argsort_hashes,
)
from liftgate.llm.batches import map_texts, with_text_columns
from liftgate.llm.words import WHITE_SPACE, Words

REPEAT_WINDOW = 5

_SYMBOL_BYTES = b"#*$%&|<>"
_UPPERCASE_BYTES = string.ascii_uppercase.encode()
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0xC3, 0x100))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CONTROL_BYTES = bytes(byte for byte in range(32) if byte not in WHITE_SPACE)
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "·", "▪", "◦"))
_ELLIPSES = (b"...", "…".encode())


class TextStats(NamedTuple):
    """A batch of texts, as an array of bytes objects, with per-document statistics."""

    texts: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextStats:
        """Compute statistics for each text."""
        words = Words(texts)
        return cls(
            np.array(texts, object),
            words.counts,
            np.array(
                [
                    len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
                    for text in texts
                ]
            ),
            np.array([_count_bytes(text, _SYMBOL_BYTES) for text in texts]),
            np.array([len(lines) - len(set(lines)) for lines in map(_lines, texts)]),
            _count_repeated_words(words),
        )

    def take(self, indices: np.ndarray) -> TextStats:
        """Return the selected texts and their statistics."""
        return TextStats(*(column[indices] for column in self))

    def each(self, func: Callable[[bytes], float]) -> np.ndarray:
        """Apply ``func`` to each text and return the numeric or boolean results."""
        return np.array([func(text) for text in self.texts])


class Rule(NamedTuple):
    """A named predicate that returns a mask of the texts to reject."""

    name: str
    rejects: Callable[[TextStats], np.ndarray]


class RuleProfile(NamedTuple):
    """CPU seconds per rule and document counts per set of rejecting rules, measured on a sample."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]


def _count_bytes(text: bytes, byte_set: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW)
    hashes ^= mix64(words.rows[starts])
    order = argsort_hashes(hashes)
    _, sizes = runs(hashes[order])
    repeated_starts = starts[order[np.repeat(sizes > 1, sizes)]]
    return words.totals(range_coverage_mask(repeated_starts, REPEAT_WINDOW, len(words)))


def _has_abnormal_word_length(docs: TextStats) -> np.ndarray:
    return (docs.word_chars < 2 * docs.n_words) | (docs.word_chars > 15 * docs.n_words)


def _has_repeated_lines(docs: TextStats) -> np.ndarray:
    """Flag texts with over 30% duplicate lines. Always allow two, such as a repeated heading."""
    return docs.n_dup_lines > np.maximum(
        0.3 * docs.each(lambda text: len(_lines(text))), 2
    )


def _has_consecutive_duplicate_words(docs: TextStats) -> np.ndarray:
    words = Words(docs.texts)
    return words.totals(~run_start_mask(words.hashes, words.rows)) > 0.3 * docs.n_words


def _has_few_alphabetic_words(docs: TextStats) -> np.ndarray:
    words = Words(docs.texts)
    has_letter = np.logical_or.reduceat(words.marks(_LETTER_BYTES), words.starts)
    return words.totals(has_letter) < 0.6 * docs.n_words


def _is_mostly_uppercase(text: bytes) -> bool:
    return _count_bytes(text, _UPPERCASE_BYTES) > 0.5 * _count_bytes(
        text, _LETTER_BYTES
    )


def _is_garbled(text: bytes) -> bool:
    invalid_count = _count_bytes(text, _CONTROL_BYTES) + text.count(
        "\N{REPLACEMENT CHARACTER}".encode()
    )
    return invalid_count > 0.01 * len(text)


def _is_bullet_list(text: bytes) -> bool:
    lines = _lines(text)
    return sum(line.lstrip().startswith(_BULLETS) for line in lines) > 0.9 * len(lines)


def _has_excess_ellipsis_lines(text: bytes) -> bool:
    lines = _lines(text)
    return sum(line.rstrip().endswith(_ELLIPSES) for line in lines) > max(
        0.3 * len(lines), 1
    )


def _is_highly_compressible(text: bytes) -> bool:
    return len(zlib.compress(text, 1)) < 0.15 * len(text)


# Rules for languages with space-delimited words, mostly based on Rae et al. (2021).
DEFAULT_RULES = (
    Rule("too_few_words", lambda docs: docs.n_words < 10),
    Rule(
        "repeated_passages", lambda docs: 100 * docs.n_repeat_words > 20 * docs.n_words
    ),
    Rule("symbols", lambda docs: 10 * docs.n_symbols > docs.n_words),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("stutter", _has_consecutive_duplicate_words),
    Rule("few_letters", _has_few_alphabetic_words),
    Rule("capitals", lambda docs: docs.each(_is_mostly_uppercase)),
    Rule("garbled", lambda docs: docs.each(_is_garbled)),
    Rule("bullet_lines", lambda docs: docs.each(_is_bullet_list)),
    Rule("ellipsis_lines", lambda docs: docs.each(_has_excess_ellipsis_lines)),
    Rule(
        "placeholder",
        lambda docs: docs.each(lambda text: b"lorem ipsum" in text.lower()),
    ),
    Rule("monotonous", lambda docs: docs.each(_is_highly_compressible)),
)


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add a ``kept`` flag, the ``rejected_by`` rule name and text statistics to each document.

    The statistics are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by
    5-grams that occur more than once in the text). A null or empty text gets 0 for all of them and
    fails the minimum word count.

    A sample of about ``sample_rows`` documents determines the rule order, which affects only which
    rule is reported when several would reject a document. Each row is evaluated independently on
    its full text. Empty input produces empty output.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows))
    stat_columns = TextStats._fields[1:]

    def evaluate_batch(texts: list[bytes]) -> dict[str, object]:
        stats = TextStats.of(texts)
        reasons = run_cascade(stats, ordered_rules)
        results = {"kept": np.equal(reasons, None), "rejected_by": reasons}
        return {name: getattr(stats, name) for name in stat_columns} | results

    schema = ", ".join(
        [*(f"{name} long" for name in stat_columns), "kept boolean, rejected_by string"]
    )
    return with_text_columns(docs, evaluate_batch, schema)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> RuleProfile:
    """Profile every rule on a random sample, within the tasks that scan it."""
    names = [rule.name for rule in rules]

    def profile_batch(texts: list[bytes]) -> dict[str, object]:
        stats = TextStats.of(texts)
        rejecting_rules = [[] for _ in texts]
        seconds = []
        for rule in rules:
            start_time = time.process_time()
            is_rejected = rule.rejects(stats)
            seconds.append((time.process_time() - start_time) / len(texts))
            for row in np.flatnonzero(is_rejected):
                rejecting_rules[row].append(rule.name)
        return {"rejecting": rejecting_rules, "seconds": [seconds] * len(texts)}

    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    profiled = map_texts(
        sample, profile_batch, "rejecting array<string>, seconds array<double>"
    )
    sum_exprs = ", ".join(f"sum(seconds[{i}])" for i in range(len(rules)))
    groups = aggregate_by(
        profiled, ["rejecting"], docs="count(*)", seconds=f"array({sum_exprs})"
    ).collect()
    return RuleProfile(
        {
            name: sum(group.seconds[i] for group in groups)
            for i, name in enumerate(names)
        },
        {frozenset(group.rejecting): group.docs for group in groups},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules by rejections per second, counting only documents that pass the earlier rules.

    Rules that reject no additional documents come last, cheapest first.
    """
    pending, passing_counts, ordered = list(rules), dict(profile.rejections), []

    def score_rule(rule: Rule) -> tuple[float, float]:
        rejected_count = sum(
            count for names, count in passing_counts.items() if rule.name in names
        )
        cost = max(profile.seconds[rule.name], 1e-9)
        return rejected_count / cost, -cost

    while pending:
        best = max(pending, key=score_rule)
        pending.remove(best)
        ordered.append(best)
        passing_counts = {
            names: count
            for names, count in passing_counts.items()
            if best.name not in names
        }
    return ordered


def run_cascade(stats: TextStats, rules: Sequence[Rule]) -> np.ndarray:
    """Return the name of the first rule that rejects each text, or ``None`` if it passes."""
    reasons = np.full(len(stats.texts), None, object)
    remaining_rows = np.arange(len(reasons))
    for rule in rules:
        if not len(remaining_rows):
            break
        is_rejected = rule.rejects(stats.take(remaining_rows))
        reasons[remaining_rows[is_rejected]] = rule.name
        remaining_rows = remaining_rows[~is_rejected]
    return reasons
