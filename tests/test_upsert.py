"""Posts upsert: the same table for any batching, order or replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from murmurate.operators import ingest, upsert
from murmurate.sources.tables import read_table, stream_table
from murmurate.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 1, 0, 0)


def _posts(spark, rows):
    return spark.createDataFrame(
        rows, "line_id long, received_at timestamp, author_id long, post_id long, "
              "text string, created_at timestamp")


def _merge(spark, batches):
    states = None
    for b in batches:
        s = upsert.post_states(_posts(spark, b))
        states = s if states is None else states.unionByName(s)
    return {tuple(r) for r in upsert.posts_table(upsert.merge_states(states)).collect()}


def test_any_batching_order_and_replay_gives_one_table(spark):
    # Made-up deliveries: post 1 three times, post 2 once, a line without id.
    lines = [
        (10, T0, 7, 1, "first text", T0 - dt.timedelta(seconds=3)),
        (11, T0 + dt.timedelta(seconds=1), 8, 2, "other", None),
        (12, T0 + dt.timedelta(seconds=2), None, None, "no id", None),
        (30, T0 + dt.timedelta(seconds=9), 7, 1, "first text", T0 - dt.timedelta(seconds=3)),
        (20, T0 + dt.timedelta(seconds=5), 7, 1, "first text", T0 - dt.timedelta(seconds=3)),
    ]
    expected = {
        (1, 7, "first text", T0 - dt.timedelta(seconds=3), 10, T0, 3),
        (2, 8, "other", None, 11, T0 + dt.timedelta(seconds=1), 1),
    }
    assert _merge(spark, [lines]) == expected
    rng = random.Random(5)
    for _ in range(3):
        shuffled = lines[:]
        rng.shuffle(shuffled)
        cut = rng.randint(1, len(lines) - 1)
        batches = [shuffled[:cut], shuffled[cut:]]
        assert _merge(spark, batches) == expected
        assert _merge(spark, batches + [shuffled[: cut + 1]]) == expected


def test_merge_of_merged_states_is_stable(spark):
    lines = [(i, T0 + dt.timedelta(seconds=i), 1, i % 4, f"t{i % 4}", None) for i in range(1, 40)]
    states = upsert.post_states(_posts(spark, lines))
    once = upsert.merge_states(states)
    twice = upsert.merge_states(once.unionByName(states))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    got = {r.post_id: r.deliveries for r in upsert.posts_table(twice).collect()}
    assert got == {p: sum(1 for i in range(1, 40) if i % 4 == p) for p in range(4)}
    assert upsert.posts_table(twice).where(F.col("first_line_id") > 4).count() == 0


def test_no_row_holds_all_deliveries_of_a_post(spark):
    lines = [(i, T0, 1, 5, "again", None) for i in range(2000)]
    states = upsert.merge_states(upsert.post_states(_posts(spark, lines)).unionByName(
        upsert.post_states(_posts(spark, lines[:900]))))
    assert states.count() == 2000
    assert [row.deliveries for row in upsert.posts_table(states).collect()] == [2000]


@pytest.mark.parametrize("fold_every", [1, 2, 99])
def test_table_is_merged_on_disk_across_stops_and_replays(spark, sf0001, tmp_path, fold_every):
    lines, table = read_table(spark, sf0001, "feed_lines"), f"{tmp_path}/table"
    expected = upsert.posts_table(upsert.post_states(ingest.accepted_posts_with_time(lines)))

    def run(source="feed"):
        feed = stream_table(spark, f"{tmp_path}/feed", "feed_lines")
        jobs.run_to_end(jobs.start_posts_upsert(feed, table, f"{tmp_path}/checkpoint-{source}", source,
                                                available_now=True, fold_every=fold_every))

    def check():
        found = jobs.read_posts(spark, table)
        assert found.count() == expected.count() and found.exceptAll(expected).count() == 0

    for part in range(3):
        lines.where(F.col("line_id") % 3 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        run()
    check()
    commits = tmp_path / "checkpoint-feed" / "commits"
    for name in ("2", ".2.crc"):  # as if the driver had been lost before it noted the batch as done
        (commits / name).unlink(missing_ok=True)
    run()
    run("again")
    check()
    assert jobs.unmerged_posts(spark, table).isEmpty() == (fold_every == 1)
    jobs.fold_posts(spark, table)
    check()
    assert jobs.unmerged_posts(spark, table).isEmpty()
    files = set(tmp_path.rglob("*"))
    jobs.fold_posts(spark, table)
    assert set(tmp_path.rglob("*")) == files
