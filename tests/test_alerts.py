"""Negative-share jumps between consecutive windows, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from murmurate.operators.sentiment import negative_share_jumps

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
STEP = dt.timedelta(minutes=10)


def _brute_force(rows, min_messages, min_jump):
    counts = {}
    for start, tag, neg in rows:
        n, k = counts.get((start, tag), (0, 0))
        counts[(start, tag)] = (n + 1, k + (1 if neg else 0))
    out = set()
    for (start, tag), (n, k) in counts.items():
        prev = counts.get((start - STEP, tag))
        if n < min_messages or prev is None or prev[0] < min_messages:
            continue
        share, prev_share = k / n, prev[1] / prev[0]
        if share - prev_share >= min_jump:
            out.add((start, start + STEP, tag, n, k, share, prev_share))
    return out


def test_jumps_match_brute_force(spark):
    rng = random.Random(7)
    tags = ["#hot", "#a", "#b", "#Ĳ"]
    rows = []
    for w in range(12):
        # A gap at window 6: windows 5 and 7 are not consecutive.
        if w == 6:
            continue
        start = T0 + w * STEP
        for _ in range(rng.randint(0, 40)):
            tag = "#hot" if rng.random() < 0.6 else rng.choice(tags)
            rows.append((start, tag, rng.random() < (0.2 if w % 3 else 0.7)))
    # Exactly 0.25 higher than the window before, at the minimum size.
    rows += [(T0 + 20 * STEP, "#edge", i < 1) for i in range(4)]
    rows += [(T0 + 21 * STEP, "#edge", i < 2) for i in range(4)]
    df = spark.createDataFrame(
        [(s, s + STEP, t, n) for s, t, n in rows],
        "window_start timestamp, window_end timestamp, hashtag string, is_negative boolean")
    for min_messages, min_jump in [(5, 0.25), (1, 0.0), (4, 0.25)]:
        got = {(r.window_start, r.window_end, r.hashtag, r.n_messages, r.n_negative,
                r.negative_share, r.prev_negative_share)
               for r in negative_share_jumps(df, min_messages, min_jump).collect()}
        assert got == _brute_force(rows, min_messages, min_jump)
    edge = negative_share_jumps(df, 4, 0.25).where("hashtag = '#edge'").collect()
    assert [(r.n_messages, r.n_negative, r.share_change) for r in edge] == [(4, 2, 0.25)]


def test_unknown_flag_counts_as_message_only(spark):
    rows = ([(T0, "#x", False)] * 2 + [(T0 + STEP, "#x", True), (T0 + STEP, "#x", None)])
    df = spark.createDataFrame(
        [(s, s + STEP, t, n) for s, t, n in rows],
        "window_start timestamp, window_end timestamp, hashtag string, is_negative boolean")
    got = negative_share_jumps(df, 2, 0.5).collect()
    assert [(r.n_messages, r.n_negative, r.negative_share) for r in got] == [(2, 1, 0.5)]
