"""Minimum-cost edits that make the roles of a conversation alternate, via min-plus products.

A small finite automaton accepts the valid role sequences, ``(s?(ua)+)?``. Each segment of turns has
a *transition matrix* holding the minimum-cost edits between every pair of states. The matrix of two
consecutive segments is the min-plus product of their matrices. A grammar rule therefore costs one
product, regardless of its segment's length or how many conversations contain it.

An audit (edit script) is stored as a *rope*, a string or a pair of ropes, and is flattened only at
the end. Audits of one segment end with the edit of its last turn, so none is a prefix of another.
Keeping each matrix row sorted by audit therefore breaks all ties without traversing a rope.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from liftgate.llm.grammar import re_pair

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATION_COST = 5

# A turn's symbol is its role's initial, or OTHER_ROLE, in upper case if its text is truncated.
OTHER_ROLE, UNUSABLE, END = "x", "-", "."

# Approximate number of symbols per grammar. Memory usage scales with this value.
GRAMMAR_SYMBOLS = 1 << 18

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)

# Maps each state to the expected role and the next state.
_EXPECTED_TURNS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_CLOSING_INSERTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


class Path(NamedTuple):
    """The minimum-cost edits that lead to ``state``."""

    state: int
    cost: int
    rope: str | tuple


Row = Sequence[Path]
Matrix = Sequence[Row]


def transition_rows(segments: Sequence[tuple[str, int]]) -> Iterator[Row]:
    """Yield the transition matrix row for each pair of symbols and entry state."""
    offsets = accumulate(len(symbols) for symbols, _ in segments)
    for _, group in groupby(
        zip(offsets, segments), lambda item: item[0] // GRAMMAR_SYMBOLS
    ):
        batch = [segment for _, segment in group]
        distinct = list(dict.fromkeys(symbols for symbols, _ in batch))
        rules, sequences = re_pair(symbols.encode() for symbols in distinct)
        compressed = dict(zip(distinct, sequences))
        matrices = _terminal_matrices()
        for rule, (left, right) in rules.items():
            matrices[rule] = multiply(matrices[left], matrices[right])
        for symbols, entry in batch:
            yield compose_transitions(entry, map(matrices.get, compressed[symbols]))


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Return the min-plus product of the matrices of two consecutive segments."""
    return [_extend(row, right) for row in left]


def compose_transitions(entry: int, matrices: Iterable[Matrix]) -> Row:
    """Return the minimum-cost paths from the state ``entry`` through consecutive segments."""
    return reduce(_extend, matrices, [Path(entry, 0, "")])


def path_to(state: int, row: Row) -> tuple[int, str]:
    """Return the cost and flattened edit script of the row's path to ``state``."""
    _, cost, rope = next(path for path in row if path.state == state)
    edits, stack = [], [rope]
    while stack:
        if isinstance(rope := stack.pop(), str):
            edits.append(rope)
        else:
            stack += rope[::-1]
    return cost, "".join(edits)


def apply_turn_edits(
    symbols: str, audit: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Return each output turn's original index (None if inserted) and new role (None if kept)."""
    turns, index = [], 0
    for edit in audit:
        if edit != "D":
            role, next_state = _EXPECTED_TURNS[state]
            turns.append(
                (None if edit == "I" else index, None if edit == "K" else role)
            )
            state = (
                AFTER_SYSTEM if edit == "K" and symbols[index] in "sS" else next_state
            )
        index += edit != "I"
    return turns


def _extend(row: Row, matrix: Matrix) -> Row:
    """Return the min-plus product of a row and a matrix.

    Candidates are visited in audit order, so keeping the first on a tie picks the smallest audit.
    """
    best: dict[int, Path] = {}
    for via_state, cost, rope in row:
        for state, suffix_cost, suffix in matrix[via_state]:
            if state not in best or cost + suffix_cost < best[state].cost:
                best.pop(state, None)
                best[state] = Path(state, cost + suffix_cost, (rope, suffix))
    return list(best.values())


def _terminal_matrices() -> dict[int, Matrix]:
    initials = "sua" + OTHER_ROLE
    matrices = {
        ord(symbol): [
            _min_cost_paths(_candidate_edits(symbol, state))
            for state in _EXPECTED_TURNS
        ]
        for symbol in initials + initials.upper() + UNUSABLE
    }
    end_matrix = [
        [Path(DONE, COSTS["I"] * count, "I" * count)]
        for count in _CLOSING_INSERTS.values()
    ]
    return matrices | {ord(END): end_matrix}


def _candidate_edits(symbol: str, state: int) -> Iterator[Path]:
    """Yield paths of up to two inserts plus the turn's own edit. A third insert would only cycle."""
    penalty = TRUNCATION_COST * symbol.isupper()
    for n_inserts in range(3):
        audit = "I" * n_inserts
        cost = COSTS["I"] * n_inserts
        role, next_state = _EXPECTED_TURNS[state]
        yield Path(state, cost + COSTS["D"], audit + "D")
        if symbol != UNUSABLE:
            edit = "K" if symbol.lower() == role[0] else "R"
            yield Path(next_state, cost + COSTS[edit] + penalty, audit + edit)
        if state == START and symbol in "sS":
            yield Path(AFTER_SYSTEM, COSTS["K"] + penalty, "K")
        state = next_state


def _min_cost_paths(paths: Iterable[Path]) -> Row:
    by_cost_desc = sorted(paths, key=lambda path: (path.cost, path.rope), reverse=True)
    return sorted(
        {path.state: path for path in by_cost_desc}.values(), key=lambda path: path.rope
    )
