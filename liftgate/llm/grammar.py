"""Re-Pair compression (Larsson and Moffat, 2000) of small-integer sequences with one grammar."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

_BORDER, _MERGED = -1, -2


class Grammar(NamedTuple):
    """Production rules, keyed by symbol in dependency order, and the compressed sequences."""

    rules: dict[int, tuple[int, int]]
    sequences: list[list[int]]


def re_pair(sequences: Iterable[Sequence[int]], first_rule_id: int = 256) -> Grammar:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Input symbols must be in ``[0, first_rule_id)``. Pairs never cross sequence boundaries.
    """
    symbols = [
        _BORDER,
        *(symbol for sequence in sequences for symbol in (*sequence, _BORDER)),
    ]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions: dict[tuple[int, int], set[int]] = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(pos)
    heap = [(-len(occurrences), pair) for pair, occurrences in pair_positions.items()]
    heapify(heap)

    def pair_at(pos: int) -> tuple[int, int]:
        return symbols[pos], symbols[next_pos[pos]]

    rules = {}
    while heap:
        neg_count, pair = heappop(heap)
        occurrences = pair_positions[pair]
        if len(occurrences) < 2 or _BORDER in pair:
            continue
        if len(occurrences) < -neg_count:
            heappush(heap, (-len(occurrences), pair))
            continue
        rule_id = first_rule_id + len(rules)
        new_pairs = set()
        rules[rule_id] = pair
        # In a run of identical symbols, each replacement removes the next overlapping occurrence.
        for left in filter(occurrences.__contains__, sorted(occurrences)):
            right = next_pos[left]
            for pos in prev_pos[left], left, right:
                pair_positions[pair_at(pos)].discard(pos)
            symbols[left], symbols[right] = rule_id, _MERGED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in prev_pos[left], left:
                pair_positions[pair_at(pos)].add(pos)
                new_pairs.add(pair_at(pos))
        for new_pair in new_pairs:
            heappush(heap, (-len(pair_positions[new_pair]), new_pair))

    remaining = [symbol for symbol in symbols if symbol != _MERGED]
    boundaries = [pos for pos, symbol in enumerate(remaining) if symbol == _BORDER]
    return Grammar(
        rules, [remaining[start + 1 : end] for start, end in pairwise(boundaries)]
    )
