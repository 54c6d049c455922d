"""Views of a live feed against counts over all lines."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from murmurate.sources.tables import FEED_LINES, stream_table
from murmurate.streaming import views as vw
from murmurate.streaming.jobs import run_to_end

START = dt.datetime(2026, 3, 2)


def made_up_feed(seed, n=300, span=4000):
    """(line_id, seconds received, seconds created, tags): posts invented for these
    tests, a few of them hours or exactly 900 s late, with a silence in between."""
    rng = random.Random(seed)
    times = sorted(rng.choice([rng.uniform(0, span), rng.uniform(2.5 * span, 3 * span)]) for _ in range(n))
    lines = []
    for i, received in enumerate(times):
        received = round(received) if rng.random() < 0.2 else received
        behind = rng.choice([0, 1, 2, 30, 400, 599, 600, 900, 901, 3000]) if rng.random() < 0.4 else 0
        lines.append((i, received, int(received) - behind, rng.choices(["#a", "#B", "#c!", "#d", "x"], k=rng.randint(0, 3))))
    return lines


def as_rows(lines):
    rows = []
    for i, received, created, tags in lines:
        at = START + dt.timedelta(seconds=created)
        text = {"text": " ".join(tags), "id": i, "created_at": at.strftime("%a %b %d %H:%M:%S +0000 %Y")}
        rows.append((i, START + dt.timedelta(seconds=received), 1, json.dumps(text)))
    return rows


def plain_views(lines, joins, k=10, size=600, slide=5):
    """{(second of the view, rank): (hashtag, count)} of the lines that ``joins`` says."""
    counts = defaultdict(Counter)
    for _, received, created, tags in lines:
        for end in range((created // slide + 1) * slide, created + size + 1, slide):
            if joins(end, received, created):
                counts[end].update(tag.lower() for tag in tags if tag.startswith("#"))
    return {(end, rank): pair for end, tags in counts.items()
            for rank, pair in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}


def found_views(df):
    start = START.replace(tzinfo=dt.timezone.utc).timestamp()
    return {(int(row[0] - start), row[1]): tuple(row[2:])
            for row in df.select(F.unix_seconds(df.columns[0]), *df.columns[1:]).collect()}


def run_in_cuts(spark, folder, lines, cuts, start, views):
    """Land the lines in files cut at ``cuts`` and run the job, stopped after each."""
    for a, b in zip([0, *cuts], [*cuts, len(lines)]):
        spark.createDataFrame(as_rows(lines[a:b]), FEED_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        source = stream_table(spark, f"{folder}/feed", "feed_lines")
        run_to_end(start(source, views, f"{folder}/checkpoint", available_now=True))


@pytest.mark.parametrize("cuts", [[], [1, 120, 121, 250]])
def test_live_views_hold_what_was_received(spark, tmp_path, cuts):
    lines, views = made_up_feed(1), vw.Views(f"{tmp_path}/table", k=3)
    run_in_cuts(spark, tmp_path, lines, cuts, vw.start_live_views, views)
    seen = found_views(vw.read_views(spark, views))
    expected = plain_views(lines, lambda end, received, created: received < end, k=3)
    assert seen and seen == {key: row for key, row in expected.items() if key[0] <= lines[-1][1]}
    for _ in range(2):  # the second time finds nothing left
        vw.publish_rest(spark, views)
        assert found_views(vw.read_views(spark, views)) == expected


def test_a_batch_replayed_after_a_failure_changes_nothing(spark, tmp_path):
    lines, views = made_up_feed(5), vw.Views(f"{tmp_path}/table")
    run_in_cuts(spark, tmp_path, lines, [200], vw.start_live_views, views)
    before = found_views(vw.read_views(spark, views))
    commits = tmp_path / "checkpoint" / "commits"
    for name in ("1", ".1.crc"):  # as if the driver had been lost before it noted the batch as done
        (commits / name).unlink(missing_ok=True)
    run_to_end(vw.start_live_views(stream_table(spark, f"{tmp_path}/feed", "feed_lines"), views,
                                   f"{tmp_path}/checkpoint", available_now=True))
    assert found_views(vw.read_views(spark, views)) == before


def test_views_go_on_while_the_feed_is_silent(spark, tmp_path):
    views = vw.Views(f"{tmp_path}/table", size=8, slide=1)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    line = (1, now, 1, json.dumps({"text": "#now"}))
    spark.createDataFrame([line], FEED_LINES).write.parquet(f"{tmp_path}/feed")
    query = vw.start_live_views(stream_table(spark, f"{tmp_path}/feed", "feed_lines"), views,
                                f"{tmp_path}/checkpoint", ticks=vw.clock(spark))
    try:
        waited = time.monotonic()
        while vw.read_views(spark, views).count() < 8 and time.monotonic() - waited < 60:
            time.sleep(1)
    finally:
        query.stop()
    assert [(row.hashtag, row.cnt) for row in vw.read_views(spark, views).collect()] == [("#now", 1)] * 8


@pytest.mark.parametrize("cuts", [[], [90, 91, 200]])
def test_late_posts_are_left_out_then_folded_in(spark, tmp_path, cuts):
    lines, views = made_up_feed(2), vw.Views(f"{tmp_path}/table", k=3)
    late = [line for line in lines if line[1] - line[2] > 900]
    run_in_cuts(spark, tmp_path, lines, cuts, vw.start_closed_views, views)
    vw.publish_rest(spark, views)
    before = plain_views(lines, lambda end, received, created: received - created <= 900, k=3)
    assert found_views(vw.read_views(spark, views)) == before
    all_late = plain_views(late, lambda *_: True, k=99)
    late_counts = Counter({(end, tag): n for (end, _), (tag, n) in all_late.items()})
    assert found_views(vw.with_late_mentions(spark, views)) == {
        (end, rank): (tag, n, late_counts[end, tag]) for (end, rank), (tag, n) in before.items()}
    reported = vw.read_batches(spark, views.part("late_posts"), vw.LATE_SCHEMA).collect()
    assert sorted(row.line_id for row in reported) == [line[0] for line in late]
    assert all(row.seconds_late > 900 for row in reported)

    after = plain_views(lines, lambda *_: True, k=3)
    changed = {end for end, rank in after if after[end, rank] != before.get((end, rank))}
    assert found_views(vw.fold_late_posts(spark, views)) == {
        (end, rank): (*row, *before.get((end, rank), (None, None))) for (end, rank), row in after.items() if end in changed}
    assert found_views(vw.read_views(spark, views)) == after
    files = lambda: {(path, os.stat(path).st_mtime_ns) for path in map(str, tmp_path.rglob("*"))}
    known = files()
    assert vw.fold_late_posts(spark, views).count() == 0 and files() == known
