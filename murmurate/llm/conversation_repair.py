"""Repair of conversations whose turns are damaged or out of turn.

A good conversation alternates between user and assistant, in whole pairs, perhaps
after one system turn; an empty one is good as well. A turn is at fault if it is
blank, repeats role and text of an earlier one, or breaks off without a closing
mark; its first fault counts. Edits keep a turn (free), change its role to user or
assistant (1), delete it (2, a must for blank and repeated turns) or insert a turn
without text (5). A turn that breaks off costs 5 more unless it is deleted.

The cheapest edits are those of a Wagner-Fischer alignment of the turns with the
role initials of a good conversation, of every length that may be as cheap as a
first, greedy repair. That cost also bounds how far an alignment strays, so each
row of the table is a narrow (Ukkonen) band. Good conversations of all lengths end
alike, so the table is filled from the end and serves all of them. Of equally cheap
alignments, that with the least audit counts: the initials of Keep, Rerole, Delete
and Insert in order. Only the audits' letters are kept, for a block of turns at a
time. Conversations with the same roles and faults are aligned once.

Null roles and texts count as one blank. Turns are ordered by ``turn`` (null
first), those with the same number by role and text. Rows with a null ``conv_id``
are one conversation. No text is gathered: the first pass reads what is known of
each turn, the second reads texts in order, behind the audit of their conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches

REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
GOOD_PAIRS = ("su", "ua", "au")
BLOCK_CELLS = 1 << 24
FAR = 1 << 40
_ORDER = ("turn", "role", "start", "digest")  # of turns; texts by their start, then by digest
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string")
_TURNS = "conv_id long, place long, turn long, role string, text string"


def _greedy_cost(codes: str) -> int:
    """What it costs to delete whatever does not fit at once."""
    cost, kept, system = 0, 0, False
    for code in codes:
        if code == "s" and not kept and not system:
            system = True
        elif code == "ua"[kept % 2]:
            kept += 1
        else:
            cost += DELETE
    odd = kept % 2
    return cost + DELETE * (odd + (system and kept == odd))


def _band_row(code: str, left: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of the table: the costs to align a turn and all after it with the last
    ``left`` roles of a good conversation, and the least letter to begin with."""
    reroled = np.zeros(len(left), bool)
    if code == "d":
        delete = out = after + DELETE
    else:
        delete = np.append(after[1:], FAR) + DELETE
        reroled = left % 2 != {"u": 0, "a": 1}.get(code.lower(), -1)
        out = np.minimum(delete, np.where(left > 0, after + REROLE * reroled + BROKEN * code.isupper(), FAR))
    slope = INSERT * np.arange(len(left))
    out = np.minimum.accumulate(np.where(left < 0, FAR, out) - slope) + slope
    inserted = np.append(FAR, out[:-1]) + INSERT == out
    return out, np.where(delete == out, ord("D"), np.where(inserted, ord("I"), np.where(reroled, ord("R"), ord("K"))))


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair.

    ``codes`` has a letter for each turn: ``d`` if it must go, else its role's
    initial (``x`` for others than s, u and a), in upper case if it breaks off.
    """
    n = len(codes)
    free = np.cumsum([0] + [code != "d" for code in reversed(codes)])[::-1]  # turns that may stay, from each on
    slack = _greedy_cost(codes) - DELETE * codes.count("d")
    band = np.arange(-(slack // DELETE), slack // INSERT + 1)
    height = max(1, BLOCK_CELLS // len(band))
    costs = np.where(band < 0, FAR, INSERT * band)
    saved, best, starts = {n: costs}, FAR, set()
    for i in range(n, -1, -1):
        if i < n:
            costs, _ = _band_row(codes[i], free[i] + band, costs)
            if i % height == 0:
                saved[i] = costs
        left = free[i] + band
        for first, begins, before in ((i == 0, 0, ""), (i > 0 and codes[i - 1] in "sS", 2, "system")):
            if first:
                spent = DELETE * (i - 1) + BROKEN * (codes[i - 1] == "S") if before else 0
                totals = np.where((left >= begins) & (left % 2 == 0), costs + spent, FAR)
                if totals.min() <= best:
                    starts = starts if totals.min() == best else set()
                    best = int(totals.min())
                    starts |= {("D" * (i - 1) + "K" if before else "", i, int(k)) for k in np.flatnonzero(totals == best)}
    for top in range(0, n, height):
        stop = min(n, top + height)
        costs, letters = saved[stop], [None] * (stop - top)
        for i in range(stop - 1, top - 1, -1):
            costs, row = _band_row(codes[i], free[i] + band, costs)
            letters[i - top] = row.astype(np.uint8).tobytes()
        moved = set()
        for audit, i, k in starts:
            new = []
            while i < stop:
                letter = chr(letters[i - top][k])
                new.append(letter)
                k += (letter == "D" and codes[i] != "d") - (letter == "I")
                i += letter != "I"
            moved.add((audit + "".join(new), i, k))
        least = min(audit for audit, _, _ in moved)
        starts = {start for start in moved if start[0].startswith(least)}
    return best, min(audit + "I" * int(band[k]) for audit, _, k in starts)


class _Conversation:
    """What the turns of one conversation, read in order, add up to."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.codes, self.seen, self.turns = conv_id, [], set(), set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last = None

    def add(self, turn: int | None, initial: str, blank: bool, broken: bool, digest: str) -> None:
        repeated = digest in self.seen
        self.seen.add(digest)
        if turn is not None:
            self.turns.add(turn)
        self.illegal += self.last is not None and self.last + initial not in GOOD_PAIRS
        self.last = initial
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += broken and not blank and not repeated
        code = initial if initial in ("s", "u", "a") else "x"
        self.codes.append("d" if blank or repeated else code.upper() if broken else code)

    def report(self) -> tuple:
        gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                *cheapest_edits("".join(self.codes)))


def _inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A report for each conversation of sorted turns."""
    types = [pa.int64()] * 7 + [pa.string()]
    names = [column.split()[0] for column in _REPORT.split(", ")]
    table = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch[name].to_pylist() for name in (
                "conv_id", "turn", "initial", "blank", "broken", "digest"))):
            if current is None or conv_id != current.conv_id:
                done += [current.report()] if current else []
                current = _Conversation(conv_id)
            if turn[-1] is not None:
                current.add(*turn)
        if done:
            yield table(done)
    if current:
        yield table([current.report()])


def _described(turns: DataFrame) -> DataFrame:
    """Turns without nulls, and what they are ordered by."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    return rows.withColumns({"start": F.left("text", F.lit(64)),
                             "digest": F.md5(F.concat(F.col("role"), F.lit("\0"), F.col("text")).cast("binary"))})


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id``s, which have no turns. Returns
    ``conv_id``; ``gaps`` in the numbers of turns; ``blank``, ``duplicate`` and
    ``truncated`` turns; ``illegal`` neighbours by role; ``cost`` and ``audit``.
    """
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    rows = _described(turns).select("conv_id", *_ORDER, F.left("role", F.lit(1)).alias("initial"),
                                    (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("broken"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER).mapInArrow(_inspect, _REPORT))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's audit comes before its turns."""
    names = [column.split()[0] for column in _TURNS.split(", ")]
    types = [pa.int64()] * 3 + [pa.string()] * 2
    audit, at, place, expected, conv_id = "", 0, 0, "", None
    done: list[tuple] = []

    def put(turn: int | None, role: str, text: str) -> None:
        nonlocal place
        done.append((conv_id, place, turn, role, text))
        place += 1

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            put(None, due(), "")
            at += 1

    def due() -> str:
        return "assistant" if (place - expected) % 2 else "user"

    for batch in batches:
        for conv, plan, turn, role, text in zip(*(batch[name].to_pylist() for name in (
                "conv_id", "audit", "turn", "role", "text"))):
            if plan is not None:
                # An odd number of turns is left only behind a system turn.
                conv_id, audit, at, place, expected = conv, plan, 0, 0, (len(plan) - plan.count("D")) % 2
            else:
                letter = audit[at]
                at += 1
                if letter != "D":
                    put(turn, role if letter == "K" else due(), text)
            insert()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), types)], names)
            done.clear()


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns left and added by the audits of ``conversation_reports``.

    Returns ``conv_id``, ``place`` from 0, ``turn`` (null if inserted), ``role`` and
    ``text``. The turns of a conversation lie together and in order.
    """
    small_batches(turns.sparkSession)
    rows = _described(turns).unionByName(reports.select("conv_id", "audit"), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
            .select("conv_id", "audit", "turn", "role", "text").mapInArrow(_edit, _TURNS))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, current, state = ["conv_id", "sha256"], None, None
    table = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string()))], names)
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "role", "text"))):
            if place == 0:
                done += [(current, state.hexdigest())] if state else []
                current, state = conv_id, sha256()
            state.update((("\n" if place else "") + f"{role}:{text}").encode())
        if done:
            yield table(done)
    if state:
        yield table([(current, state.hexdigest())])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of each conversation that
    has turns; takes the result of ``repaired_turns`` as it is."""
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")
