"""Reference conversation repair by searching edit sequences, with no automaton, grammar or matrix."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import pairwise


def sort_turns(rows):
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def find_violations(rows) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def repair(rows) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired (role, text) pairs found by uniform-cost search."""
    violations = find_violations(rows)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (position, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((position, role_initials))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(5, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if position < len(rows):
            (_, role, text), penalty = rows[position], 5 * (
                violations[position] == "truncated"
            )
            edits.append((2, "D", 1, ()))
            if violations[position] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, ((role, text),)))
                edits += [
                    (1 + penalty, "R", 1, ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    repaired + emitted,
                ),
            )


def build_report(rows) -> tuple:
    """Return the report values, excluding ``conv_id``, for rows of (turn, role, text)."""
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    violations = find_violations(rows)
    role_transitions = [(a[1][:1], b[1][:1]) for a, b in pairwise(rows)]
    cost, audit, repaired = repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            violations.count(violation)
            for violation in ("blank", "duplicate", "truncated")
        ),
        sum(
            pair not in [("s", "u"), ("u", "a"), ("a", "u")]
            for pair in role_transitions
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
