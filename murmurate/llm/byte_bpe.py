"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the tokenizer's split pattern, and each distinct
piece is encoded once per worker. Inside a piece, the trie of an Aho-Corasick
automaton (over the bytes read as Latin-1) finds the longest vocabulary entry
at an offset. The encoder walks forward with the longest entries and backtracks
where two neighbours could not stand side by side after the merges. Whether
they can is a fact about the pair alone, so it is memoised, and an offset that
led nowhere is not tried again: the work is linear in the length of the piece,
and the result is the one that merging by rank gives.

Null texts encode like empty ones: no ids, and decoding gives empty bytes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Entries in each half of a worker's memo; a longer piece is not kept.
MEMO_PIECES = 300_000
MEMO_PIECE_CHARS = 64

blank_before_blank = re.compile(r" (?=\s|$)").search


def read_ranks(path: str) -> bytes:
    """The rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return lines.read()


class BytePairEncoder:
    """Encodes and decodes with one rank file. Every single byte must have a rank."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.longest = max(map(len, self.ranks), default=0)
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.trie.add_word(token.decode("latin-1"))
        self.halves: dict[int, tuple[int, ...] | None] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.pieces = _Memo(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes())
        self.after_blank = _Memo(lambda rest: self._encode_split(" " + rest))

    def merge(self, data: bytes, below: int | None = None) -> list[int]:
        """Plain merging of one token's bytes, lowest rank first; only by ranks
        ``below`` a given one, if any."""
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = self.ranks
        end = len(ranks) if below is None else below
        while len(parts) > 1:
            joined = [ranks.get(a + b, end) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best >= end:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[part] for part in parts]

    def _halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens that the last merge of a token joins, or None for a byte."""
        if rank not in self.halves:
            token = self.tokens[rank]
            self.halves[rank] = tuple(self.merge(token, below=rank)) if len(token) > 1 else None
        return self.halves[rank]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side as they are;
        with ``left`` -1, whether merging builds ``right`` at all.

        The merges of both tokens are undone from the latest on. At each point
        the two parts at the border must not merge before the next merge that
        hides one of them; of equal ones, the merge further left comes first.
        """
        if left < 0:
            known = self.merge(self.tokens[right]) == [right]
            return self.neighbours.setdefault((left, right), known)
        a, b, hidden, known = left, right, (len(self.ranks), 0), True
        while True:
            joined = self.ranks.get(self.tokens[a] + self.tokens[b])
            if joined is not None and (joined, 1) < hidden:
                known = False
                break
            parts_a, parts_b = self._halves(a), self._halves(b)
            if parts_a and (not parts_b or a > b):
                a, hidden = parts_a[1], (a, 0)
            elif parts_b:
                b, hidden = parts_b[0], (b, 2)
            else:
                break
        self.neighbours[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        ranks, known = self.ranks, self.neighbours
        whole = ranks.get(piece)
        if whole is not None:
            return (whole,)
        text, end, reach = piece.decode("latin-1"), len(piece), self.longest
        longest_prefix = self.trie.longest_prefix
        dead = bytearray(end + 1)
        path: list[tuple[int, int]] = []  # where each token ends, and its rank
        at, previous = 0, -1
        stop = longest_prefix(text[:reach])
        while at < end:
            while stop > at:
                if not dead[stop]:
                    rank = ranks.get(piece[at:stop])
                    if rank is not None:
                        fits = known.get((previous, rank))
                        if fits or fits is None and self._fits(previous, rank):
                            break
                stop -= 1
            if stop > at:
                path.append((stop, rank))
                at, previous = stop, rank
                stop += longest_prefix(text[at:at + reach])
            else:
                dead[at] = 1
                stop = path.pop()[0] - 1
                at, previous = path[-1] if path else (0, -1)
        return tuple(rank for _, rank in path)

    def _encode_split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """The ids as packed 32-bit integers.

        The pattern always cuts before a blank that something visible follows,
        so where all blanks are such, what stands between them is memoised too.
        """
        if blank_before_blank(text):
            return self._encode_split(text)
        head, *rest = text.split(" ")
        return self._encode_split(head) + b"".join(map(self.after_blank.__getitem__, rest))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Memo(dict[str, bytes]):
    """Packed ids of the strings met lately; a new one is encoded when asked for.

    A full memo becomes the older half, and what is asked for again moves on."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = self.encode(piece)
        if len(piece) <= MEMO_PIECE_CHARS:
            if len(self) >= MEMO_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> BytePairEncoder:
    return BytePairEncoder(rank_lines)


class ByteBpe:
    """Column functions for one rank file, which is read once on the driver."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        small_batches(spark)
        shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(shared.value)
            rows = [encoder.encode(text.as_py() or "") for text in texts]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(rows), np.int32))

        @F.arrow_udf("binary")
        def decode(rows: pa.Array) -> pa.Array:
            encoder = _encoder(shared.value)
            return pa.array([encoder.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                             for ids in rows], pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """The token ids of each text, without special tokens."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that each array of token ids stands for."""
        return self._decode(ids)
