"""Repairs against a search over all roles that may come next."""

from __future__ import annotations

import itertools
import random
from hashlib import sha256

import pytest

from murmurate.llm import conversation_repair as module
from murmurate.llm.conversation_repair import (
    cheapest_edits, conversation_digests, conversation_reports, repaired_turns)

# What may follow each state of a good conversation; it may end at "" and "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(codes):
    """Least (cost, audit), keeping the best way to each state after each turn."""
    def with_inserts(best):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                for role in NEXT[state]:
                    if role != "s":
                        best[role] = min(best.get(role, (10**9, "")), (cost + 5, audit + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for code in codes:
        after = {}
        for state, (cost, audit) in best.items():
            ways = [(state, 2, "D")]
            if code != "d":
                broken = 5 * code.isupper()
                ways += [(role, broken, "K") if role == code.lower() else (role, broken + 1, "R")
                         for role in NEXT[state] if role == code.lower() or role != "s"]
            for role, more, letter in ways:
                after[role] = min(after.get(role, (10**9, "")), (cost + more, audit + letter))
        best = with_inserts(after)
    return min(best[state] for state in ("", "a") if state in best)


def test_every_short_conversation():
    for n in range(5):
        for codes in itertools.product("dsuaxSUAX", repeat=n):
            assert cheapest_edits("".join(codes)) == plain_edits("".join(codes)), codes


@pytest.mark.parametrize("cells", [1 << 24, 300])
def test_long_conversations(monkeypatch, cells):
    monkeypatch.setattr(module, "BLOCK_CELLS", cells)
    cheapest_edits.cache_clear()
    rng = random.Random(4)
    for n in (9, 40, 150):
        for damage in (0.05, 0.3, 1):
            codes = "".join(rng.choice("dsuaxUA") if rng.random() < damage else "ua"[i % 2] for i in range(n))
            assert cheapest_edits(codes) == plain_edits(codes), codes


def repaired(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int, place int")
    reports = conversation_reports(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).checkpoint()
    table = repaired_turns(turns, reports)
    digests = {row.conv_id: row.sha256 for row in conversation_digests(table).collect()}
    left = {}
    for row in sorted(table.collect(), key=lambda row: row.place):
        left.setdefault(row.conv_id, []).append((row.role, row.text))
    for conv_id, lines in left.items():
        assert digests.pop(conv_id) == sha256("\n".join(map(":".join, lines)).encode()).hexdigest()
    assert not digests
    return {row.conv_id: tuple(row)[1:] for row in reports.collect()}, left


def test_faults_and_edits(spark):
    """Invented turns, one conversation for each kind of fault."""
    rows = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Is it?"), (1, 3, "user", "Is it?"), (1, 5, "user", " \t\r\n"),
            (2, None, "system", "Be brief."), (2, 1, "user", "Hm"), (2, 2, "user", "Why? \n"), (2, 3, "user", "So!"),
            (3, 0, "assistant", "Good."), (3, 0, "user", "Well.")]
    reports, left = repaired(spark, [(*row, 1, 1) for row in rows], [3, 9])
    assert reports == {1: (2, 1, 1, 0, 1, 4, "KKDD"), 2: (0, 0, 0, 1, 2, 3, "KDKR"),
                       3: (0, 0, 0, 0, 0, 2, "RR"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert left == {1: [("user", "Is it?"), ("assistant", "Yes.")],
                    2: [("system", "Be brief."), ("user", "Why? \n"), ("assistant", "So!")],
                    3: [("user", "Good."), ("assistant", "Well.")]}


def test_odd_rows(spark):
    assert repaired(spark, []) == ({}, {})
    long = "many words " * 50_000 + "."
    rows = [(None, 1, None, None), (None, 2, "user", long), (None, 2, "user", long), (None, 3, "tool", "Done."),
            (4, None, "", "x."), (4, None, None, "x.")]
    reports, left = repaired(spark, [(*row, None, None) for row in rows])
    assert reports[None] == (0, 1, 1, 0, 3, 5, "DKDR")
    assert left[None] == [("user", long), ("assistant", "Done.")]
    assert reports[4][-2:] == (2, "RR")
