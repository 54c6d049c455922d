"""The dashboard's as-of lookup and the keyword rule against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from murmurate.operators import dashboard, ingest

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_current_view_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up result windows with gaps, and polls before, inside and after them.
    trend_ends = sorted({T0 + dt.timedelta(seconds=5 * rng.randint(1, 200)) for _ in range(60)})
    sent_ends = sorted({T0 + dt.timedelta(seconds=10 * rng.randint(1, 100)) for _ in range(30)})
    trend_rows = [(e, p, f"#t{p}", float(10 - p)) for e in trend_ends for p in range(1, 4)]
    sent_rows = [(e, p, f"text {p}", 0.5) for e in sent_ends for p in range(1, 3)]
    polls = [(i, T0 + dt.timedelta(seconds=rng.uniform(-20, 1100)),
              rng.choice(["trends", "sentiment"]), rng.choice([5, 10, 30, 600]))
             for i in range(300)]
    schema = "window_end timestamp, position int, item string, value double"
    results = {"trends": (spark.createDataFrame(trend_rows, schema), 5),
               "sentiment": (spark.createDataFrame(sent_rows, schema), 10)}
    polls_df = spark.createDataFrame(polls, "poll_id long, polled_at timestamp, feed string, max_age_s int")
    got = {tuple(r) for r in dashboard.current_view(polls_df, results).collect()}
    expected = set()
    for pid, at, feed, max_age in polls:
        ends = trend_ends if feed == "trends" else sent_ends
        rows = trend_rows if feed == "trends" else sent_rows
        older = [e for e in ends if e <= at]
        if not older or (at - older[-1]).total_seconds() > max_age:
            continue
        expected |= {(pid, e, p, item, v) for e, p, item, v in rows if e == older[-1]}
    assert got == expected


def test_keyword_rule_matches_python_regex(spark):
    keywords = [(1, "Harbor", "harbor"), (2, "Sky Bridge", "sky bridge"), (3, "c++", "c++"), (4, "Kiwi", "kiwi")]
    # Made-up post texts at the edges of the whole-word rule.
    texts = ["HARBOR view", "harbors", "the_harbor", "harbor_", "#harbor!", "sky  bridge",
             "SKY BRIDGE.", "skybridge", "İharbor", "harbor9", "9 harbor", "über harbor",
             "c++ rocks", "ac++", "", "émharbor", "harbor\tnight", "Harborİ",
             "harbor\u0307", "o\u0307harbor", "kiwi\u0301", "kiwi\u0307", "KIWİ", "kiwi!"]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string")
    got = {(r.line_id, r.keyword_id) for r in ingest.keyword_hits(posts, keywords).collect()}
    expected = set()
    for i, t in enumerate(texts):
        low = t.lower()
        for kid, _, kw in keywords:
            # A combining dot belongs to the i before it, and to no other letter.
            if re.search(r"(?<!\w)(?<!i\u0307)" + re.escape(kw) + r"(?!\w|(?<=i)\u0307)", low):
                expected.add((i, kid))
    assert got == expected
    assert (texts.index("İharbor"), 1) not in got and (texts.index("KIWİ"), 4) not in got
    assert (texts.index("harbor\u0307"), 1) in got
    tracked = {r.line_id for r in ingest.track(posts, keywords).collect()}
    assert tracked == {i for i, _ in expected}


def test_a_large_window_is_numbered_in_parts(spark):
    end = dt.datetime(2026, 3, 2, 1, 0, 10)
    other = end + dt.timedelta(seconds=10)
    ids = random.Random(6).sample(range(10**9), 3000)
    rows = spark.createDataFrame([(end if i % 3 else other, id_, f"text {id_}", 0.5) for i, id_ in enumerate(ids)],
                                 "window_end timestamp, id long, item string, value double")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = dashboard.numbered(rows).where(F.col("window_end") == end).collect()
    finally:
        spark.conf.unset(setting)
    expected = sorted(id_ for i, id_ in enumerate(ids) if i % 3)
    assert [row.id for row in sorted(found, key=lambda row: row.position)] == expected
    assert sorted(row.position for row in found) == list(range(1, len(expected) + 1))
    assert len({row.part for row in found}) > 1

    polls = spark.createDataFrame([(1, "sentiment", end + dt.timedelta(seconds=3), 10)],
                                  "poll_id long, feed string, polled_at timestamp, max_age_s int")
    view = dashboard.current_view(polls, {"sentiment": (rows, 10)}).orderBy("position").collect()
    assert [(row.window_end, row.position, row.item) for row in view] == [
        (end, i, f"text {id_}") for i, id_ in enumerate(expected, 1)]
