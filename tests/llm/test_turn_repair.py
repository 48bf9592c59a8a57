"""Repair of conversations against a search over all edits, turn by turn, and in parts against the whole."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from furrow.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired turns by trying every edit everywhere."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str, tuple[str, ...]]:
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        add = lambda cost, letter, line, rest: options.append((cost + rest[0], letter + rest[1], line + rest[2]))
        for new in (x for x in ("user", "assistant") if x[0] in follow[last]):
            if inserted < 2:
                add(2, "I", (f"{new}:",), best(at, new[0], inserted + 1))
        if at < len(turns):
            role, text = turns[at]
            text_end = text.strip(" \t\n\v\f\r")[-1:]
            add(3, "D", (), best(at + 1, last, 0))
            if text_end and turns[at] not in turns[:at]:
                cut = text_end not in ".!?"
                if role[:1] in follow[last] and role:
                    add(cut, "K", (f"{role}:{text}",), best(at + 1, role[0], 0))
                for new in (x for x in ("user", "assistant") if x[0] in follow[last]):
                    add(2 + cut, "R", (f"{new}:{text}",), best(at + 1, new[0], 0))
        return min(options, default=(10**6, "", ()))
    return best(0, "", 0)


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations of 0 to 14 turns with every kind of fault."""
    rng = random.Random(8)
    rows = []
    for conv in range(300):
        for turn in range(rng.randint(0, 14)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]) if conv % 3 else ("user", "assistant")[turn % 2]
            text = rng.choice(["", " \t", None, "Yes.", "No", f"Turn {turn}!", f"Turn {turn}", f"a\nb {turn}? \n"])
            rows += [(conv if conv else None, None if rng.random() < 0.05 else turn + (turn > 5), role, text, "x")] * rng.choice([1] * 9 + [2])
    return rows


def wanted(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    want = {}
    for conv, turns in groups.items():
        turns.sort()
        numbers, pairs = [x[1] for x in turns if x[0]], [x[2:] for x in turns]
        blank = [not text.strip(" \t\n\v\f\r") for _, text in pairs]
        again = [not b and pair in pairs[:i] for i, (pair, b) in enumerate(zip(pairs, blank))]
        cut = sum(not b and not c and not re.search(r"[.!?]\s*$", text) for (_, text), b, c in zip(pairs, blank, again))
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
        cost, audit, lines = cheapest(pairs)
        want[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, sum(blank), sum(again), cut, illegal, cost, audit,
                      hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return want


@pytest.mark.parametrize("in_parts", [False, True])
def test_repair_finds_the_cheapest_edits(spark, talks, in_parts, monkeypatch):
    if in_parts:
        monkeypatch.setattr(turn_repair, "LONG_ROWS", 5)
        monkeypatch.setattr(turn_repair, "PART", 4)
    turns = spark.createDataFrame(talks, SCHEMA).repartition(5)
    got = {r[0]: tuple(r[1:]) for r in turn_repair.repair_digests(turns).collect()}
    assert got == wanted(talks)


def test_repaired_turns_are_returned(spark):
    # A made-up conversation without its first question.
    rows = [(1, 1, "assistant", "Fine.", "x"), (1, 2, "user", "Why?", "x"), (1, 3, "user", "So it is.", "x")]
    found = turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.audit, r.cost, [tuple(x) for x in r.turns]) for r in found] == [
        ("IKKR", 4, [("user", ""), ("assistant", "Fine."), ("user", "Why?"), ("assistant", "So it is.")])]
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_turns(empty).count() == 0 and turn_repair.repair_digests(empty).count() == 0
