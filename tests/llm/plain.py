"""Brute-force reference implementations of periodic run detection and conversation repair."""

import hashlib
import heapq
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_periodic_runs(
    words: Sequence[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return every run as (start, length, period) by comparing words at each candidate period."""
    word_ids = np.unique(list(words), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        mismatches = np.flatnonzero(word_ids[period:] != word_ids[:-period])
        boundaries = np.concatenate([[-1], mismatches, [len(words) - period]])
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: Sequence[str], runs: list[tuple]) -> str:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped)


def summarise_runs(words: Sequence[str]) -> tuple:
    runs = find_periodic_runs(words)
    longest = (None,) * 4
    if runs:
        start, length, period = max(runs, key=lambda run: run[1])
        longest = start, length, period, 1000 * length // period
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return len(runs), *longest, sha256(lines), sha256(collapsed(words, runs))


def find_turn_violations(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns: Sequence[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return (cost, edit script, repaired turns), searching all edits by cost and then by script."""
    violations = find_turn_violations(turns)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, edit_script, position, role_codes, result = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, result
        edits = [("I", 3, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append(("D", 4, []))
            if violations[position] in (None, "truncated"):
                penalty, text = 3 if violations[position] else 0, turns[position][1]
                edits.append(("K", penalty, [turns[position]]))
                edits += [
                    ("R", 3 + penalty, [(role, text)]) for role in ("user", "assistant")
                ]
        for op, op_cost, added_turns in edits:
            added_codes = "".join(role[:1] or "?" for role, _ in added_turns)
            state = (
                position + (op != "I"),
                role_codes + added_codes,
                (*result, *added_turns),
            )
            heapq.heappush(queue, (cost + op_cost, edit_script + op, *state))


def sort_turns(rows: Sequence[tuple]) -> list[tuple[str, str]]:
    """Sort a conversation's (turn, role, text) rows and return their (role, text) pairs."""
    keyed = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ]
    return [row[2:] for row in sorted(keyed)]


def summarise_repair(rows: Sequence[tuple]) -> tuple:
    turns = sort_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    counts = map(find_turn_violations(turns).count, ("blank", "duplicate", "truncated"))
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, edit_script, result = find_min_cost_repair(turns)
    digest = sha256("\n".join(f"{role}:{text}" for role, text in result))
    return (
        gaps if gaps < 2**63 else None,
        *counts,
        invalid_transitions,
        cost,
        edit_script,
        digest,
    )
