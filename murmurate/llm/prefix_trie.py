"""Prefix trie of conversations: what serving or training on shared starts saves.

Each distinct sequence of first turns (role and text) is a node, from the root
without turns. A node's members are the conversations that start with it.

A turn becomes a pair of 64-bit hashes. Conversations are dealt out by ranges of
their hash sequences, so that those with a common start lie together; ``conv_id``
is part of the range, so a group of equal conversations may span any number of
shards. Within a shard, padded matrices of turn ids are put in order, changes from
row to row, accumulated over the columns, mark where nodes start, and one
reduction per depth gives their members. Matrices are ``WIDTH`` turns wide; only
longer conversations go on to the next.

Only the starts of a shard's first and last conversation can be nodes of other
shards as well. These chains, two for each shard, are read in order and joined,
with one chain in memory.

Null roles and texts are empty. Turns are ordered by ``turn`` (null first), those
with the same number by role, then by hash. Rows with a null ``conv_id`` belong to
no conversation. An empty table has no nodes, not even the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmurate.llm.source_mixing import word_count
from murmurate.session import work_root

WIDTH = 16
TURNS_PER_SHARD = 200_000

NODE = ("conv_id long, depth long, parent_ref long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")
CHAIN = ("chain_ref long, chain_ids array<long>, chain array<struct<conv_id: long, n_convs: long, words: long, "
         "n_children: long, n_leaves: long, saved_tokens: long, ends: string>>")
NODE_TYPES = {name: pa.string() if name == "ends_sha256" else pa.int64()
              for name in (column.split()[0] for column in NODE.split(", "))}
CHAIN_TYPES = {"chain_ref": pa.int64(), "chain_ids": pa.list_(pa.int64()), "chain": pa.list_(pa.struct(
    [(name, pa.int64()) for name in ("conv_id", "n_convs", "words", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.string())]))}


def _batch(types: dict[str, pa.DataType], columns: dict[str, object], rows: int) -> pa.RecordBatch:
    """A batch with nulls in the columns that are not given."""
    return pa.RecordBatch.from_pydict(
        {name: pa.array(columns[name], kind) if name in columns else pa.nulls(rows, kind)
         for name, kind in types.items()})


class _Shard:
    """The nodes of a shard's conversations, as arrays with the root first.

    ``end`` is the node of each whole conversation.
    """

    def __init__(self, conv_id: np.ndarray, starts: np.ndarray, ids: np.ndarray, words: np.ndarray) -> None:
        length = np.diff(starts)
        order = np.lexsort((ids[:, 1], ids[:, 0]))
        turn = np.empty(len(ids), np.int64)  # from 1; 0 pads
        turn[order] = 1 + np.cumsum(np.append(False, (ids[order][1:] != ids[order][:-1]).any(axis=1)))[:len(ids)]
        self.end = np.zeros(len(conv_id), np.int64)
        levels = [(np.array([-1]), np.array([len(conv_id)]), np.array([conv_id.min()]), np.array([0]))]
        n_nodes, rows = 1, np.arange(len(conv_id))
        for first in range(0, int(length.max()), WIDTH):
            rows = rows[length[rows] > first]
            at = first + np.arange(WIDTH)
            matrix = np.zeros((len(rows), WIDTH), np.int64)
            there = at < length[rows, None]
            matrix[there] = turn[(starts[rows, None] + at)[there]]
            order = np.lexsort((*matrix.T[::-1], self.end[rows]))
            rows, matrix = rows[order], matrix[order]
            changed = np.ones(matrix.shape, bool)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[1:, 0] |= self.end[rows][1:] != self.end[rows][:-1]
            np.logical_or.accumulate(changed, axis=1, out=changed)
            for column in range(WIDTH):
                here = matrix[:, column] > 0
                if not here.any():
                    break
                members, new = rows[here], changed[here, column]
                begin = np.flatnonzero(new)
                levels.append((self.end[members[begin]], np.diff(np.append(begin, len(members))),
                               np.minimum.reduceat(conv_id[members], begin),
                               words[starts[members[begin]] + first + column]))
                self.end[members] = n_nodes + np.cumsum(new) - 1
                n_nodes += len(begin)
        self.levels = np.cumsum([0] + [len(level[0]) for level in levels])
        self.parent, self.n_convs, self.conv_id, self.words = map(np.concatenate, zip(*levels))
        self.depth = np.repeat(np.arange(len(levels)), np.diff(self.levels))

    def path(self, row: int) -> list[int]:
        """The nodes from the root to a whole conversation."""
        nodes = [int(self.end[row])]
        while nodes[-1]:
            nodes.append(int(self.parent[nodes[-1]]))
        return nodes[::-1]

    def sums(self, own: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """The sum of ``own`` over each subtree, as far as its nodes are ``inner``."""
        total = own.astype(np.int64) * inner
        for begin, stop in zip(self.levels[-2:0:-1], self.levels[:1:-1]):
            np.add.at(total, self.parent[begin:stop], total[begin:stop] * inner[begin:stop])
        return total


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a shard, and its first and last conversation as chains."""
    types = NODE_TYPES | CHAIN_TYPES
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    conv_id = table["conv_id"].to_numpy()
    turns, words = (table[name].combine_chunks() for name in ("ids", "words"))
    ids = turns.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    starts = np.append(0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    shard = _Shard(conv_id, starts, ids, words.flatten().to_numpy(zero_copy_only=False))

    place = lambda row: (ids[starts[row]:starts[row + 1]].ravel().tolist(), int(conv_id[row]))
    edges = [shard.path(row) for row in (min(range(len(conv_id)), key=place), max(range(len(conv_id)), key=place))]
    refs = [2 * TaskContext.get().partitionId() + i for i in range(2)]
    ref = np.full(len(shard.parent), -1)  # of nodes that other shards may have as well
    for nodes, number in reversed(list(zip(edges, refs))):
        ref[nodes] = number
    inner = ref < 0
    n_children = np.bincount(shard.parent[inner], minlength=len(inner))
    n_leaves = shard.sums(n_children == 0, inner)
    saved = shard.sums((shard.n_convs - 1) * shard.words, inner)

    ends = {}
    order = np.lexsort((conv_id, shard.end))
    for members in np.split(order, np.flatnonzero(np.diff(shard.end[order])) + 1):
        ends[int(shard.end[members[0]])] = ",".join(map(str, conv_id[members].tolist()))

    chosen = np.flatnonzero(inner)
    parent = shard.parent[chosen]
    at_edge = ref[parent] >= 0
    yield _batch(types, {
        "conv_id": shard.conv_id[chosen], "depth": shard.depth[chosen],
        "parent_ref": pa.array(ref[parent], mask=~at_edge),
        "parent_conv_id": pa.array(shard.conv_id[parent], mask=at_edge),
        "n_convs": shard.n_convs[chosen], "n_children": n_children[chosen], "n_leaves": n_leaves[chosen],
        "saved_tokens": saved[chosen],
        "ends_sha256": [sha256(ends.get(node, "").encode()).hexdigest() for node in chosen.tolist()]}, len(chosen))

    chains = []
    for nodes, number in zip(edges, refs):
        row = int(np.flatnonzero(shard.end == nodes[-1])[0])
        own = [{"conv_id": int(shard.conv_id[i]), "n_convs": int(shard.n_convs[i]), "words": int(shard.words[i]),
                "n_children": int(n_children[i]), "n_leaves": int(n_leaves[i]), "saved_tokens": int(saved[i]),
                "ends": ends.get(i)} if ref[i] == number else None for i in nodes]
        chains.append((number, place(row)[0], own))
    yield _batch(types, dict(zip(CHAIN_TYPES, zip(*chains))), len(chains))


class _OpenNode:
    """A node whose members are still being read."""

    def __init__(self, key: tuple[int, int] | None, parent_ref: int | None) -> None:
        self.key, self.parent_ref, self.refs = key, parent_ref, []
        self.conv_id = None
        self.n_convs = self.words = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.ends, self.any_end = sha256(), False

    def add(self, ref: int, part: dict[str, object]) -> None:
        self.refs.append(ref)
        self.conv_id = part["conv_id"] if self.conv_id is None else min(self.conv_id, part["conv_id"])
        self.words = part["words"]
        self.n_convs += part["n_convs"]
        self.n_children += part["n_children"]
        self.n_leaves += part["n_leaves"]
        self.saved_tokens += part["saved_tokens"]
        if part["ends"] is not None:
            self.ends.update((b"," if self.any_end else b"") + part["ends"].encode())
            self.any_end = True

    def close(self, parent: _OpenNode | None) -> None:
        self.n_leaves += self.n_children == 0
        self.saved_tokens += (self.n_convs - 1) * self.words
        if parent:
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens


def _join_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all chains, which come in order, each with the chains that have it."""
    types = NODE_TYPES | {"refs": pa.list_(pa.int64())}
    path: list[_OpenNode] = []

    def close(depth: int) -> Iterator[pa.RecordBatch]:
        closed = []
        while len(path) > depth:
            node = path.pop()
            node.close(path[-1] if path else None)
            closed.append({name: getattr(node, name) for name in (
                "conv_id", "parent_ref", "n_convs", "n_children", "n_leaves", "saved_tokens", "refs")}
                | {"depth": len(path), "ends_sha256": node.ends.hexdigest()})
        if closed:
            yield _batch(types, {name: [node[name] for node in closed] for name in closed[0]}, len(closed))

    for batch in batches:
        for row in batch.to_pylist():
            ids = row["chain_ids"]
            keys = [None, *zip(ids[::2], ids[1::2])]
            common = next((i for i, (node, key) in enumerate(zip(path, keys)) if node.key != key),
                          min(len(path), len(keys)))
            yield from close(common)
            for depth, (key, part) in enumerate(zip(keys, row["chain"])):
                if depth >= len(path):
                    path.append(_OpenNode(key, path[-1].refs[0] if path else None))
                if part is not None:
                    path[depth].add(row["chain_ref"], part)
    yield from close(0)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: two hashes and the number of words of each turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    found = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        word_count(text).alias("words")).alias("at"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (found.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
            .select("conv_id", F.flatten(F.transform("at", lambda at: F.array(at["a"], at["b"]))).alias("ids"),
                    F.col("at.words").alias("words")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id``s, which have no turns. Returns
    for each node: ``conv_id``, its smallest member; ``depth`` in turns;
    ``parent_conv_id``, the same of its parent; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, the words that its subtree need not hold more than once; and
    ``ends_sha256``, a digest of the members that end there.
    """
    spark = turns.sparkSession
    work_root(spark)
    sequences = _sequences(turns, conversations).checkpoint()
    n_turns = sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, n_turns // TURNS_PER_SHARD + 1)
    found = (sequences.repartitionByRange(shards, "ids", "conv_id")
             .mapInArrow(_shard_nodes, f"{NODE}, {CHAIN}").checkpoint())
    chains = (found.where("chain_ref IS NOT NULL").select("chain_ref", "chain_ids", "chain")
              .repartition(1).sortWithinPartitions("chain_ref"))
    shared = chains.mapInArrow(_join_chains, f"{NODE}, refs array<long>").checkpoint()
    nodes = found.where("chain_ref IS NULL").drop("chain_ref", "chain_ids", "chain").unionByName(shared.drop("refs"))
    parents = shared.select(F.explode("refs").alias("parent_ref"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("shared_parent"))
    return (nodes.join(parents, ["parent_ref", "depth"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
