"""The trie against one that holds every start of every conversation."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from murmurate.llm import prefix_trie as module
from murmurate.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, ids int"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda of: sum(len(other) == len(of) + 1 and other[:len(of)] == of for other in below)
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children(node),
                  sum(not children(other) for other in below),
                  sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
                  sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def found_trie(spark, conversations):
    rows = [(conv_id, i, role, text, "x", 1) for conv_id, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    table = prefix_trie(spark.createDataFrame(rows, SCHEMA),
                        spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long"))
    found = [tuple(row) for row in table.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_trie(spark, seed):
    """Invented turns: few different ones, half of the conversations equal, one of 50 turns."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no no", "", "go\ton  then"]))
    same = [turn(), turn(), turn()]
    conversations = {i * 7 % 1000: same if rng.random() < 0.5 else [turn() for _ in range(rng.randint(0, 4))]
                     for i in range(120)}
    conversations[5000] = same + [turn() for _ in range(50)]
    conversations[5001] = conversations[5000][:40]
    assert found_trie(spark, conversations) == plain_trie(conversations)


def test_small_tables(spark):
    assert found_trie(spark, {}) == set()
    for conversations in ({3: []}, {3: [("user", "a b")]}, {3: [], 4: []}, {9: [("u", "x")] * 3, 8: [("u", "x")] * 3}):
        assert found_trie(spark, conversations) == plain_trie(conversations)


def test_nulls_and_order_of_turns(spark):
    rows = [(1, 2, "user", None), (1, None, None, "first"), (None, 1, "user", "of none"), (2, 7, "user", ""),
            (2, 5, "", "first")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((row.depth, row.n_convs, row.conv_id) for row in found) == [(0, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_more_shards_than_conversations(spark, monkeypatch):
    monkeypatch.setattr(module, "TURNS_PER_SHARD", 5)
    conversations = {i: [("user", "a"), ("assistant", "b")] for i in range(40)} | {50: [("user", "a")]}
    assert found_trie(spark, conversations) == plain_trie(conversations)
