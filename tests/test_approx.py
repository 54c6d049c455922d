"""Approximate tag statistics against exact counts, within their bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmurate.operators import approx, trends
from murmurate.plans import topic_trends


def test_equally_frequent_tags_fill_the_ranks(spark):
    # Made-up mentions: 300 tags once each in one pane.
    mentions = spark.range(300).select(F.timestamp_seconds(F.lit(1_000_000)).alias("ts"),
                                       F.concat(F.lit("#t"), "id").alias("hashtag"))
    rows = approx.approx_trending(mentions).collect()
    assert len(rows) == 1200
    assert {row.est_cnt for row in rows} == {1} and {row.rank for row in rows} == set(range(1, 11))


def test_heavy_hitters_contract(spark, sf0001):
    mentions = topic_trends.topic_mentions(spark, sf0001)
    exact = {r.hashtag: r.cnt for r in trends.tag_totals(mentions).collect()}
    m = sum(exact.values())
    got = {r.hashtag: r.est_cnt for r in topic_trends.heavy_hitter_hashtags(spark, sf0001).collect()}
    for tag, cnt in exact.items():
        if cnt >= 0.01 * m:
            assert tag in got
        if cnt < 0.009 * m:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * m


def test_approx_trending_contract(spark, sf0001):
    mentions = topic_trends.topic_mentions(spark, sf0001)
    counts = trends.window_counts(mentions).persist()
    exact = {(r.window_end, r.hashtag): r.cnt for r in counts.collect()}
    totals = {r.window_end: r.w for r in counts.groupBy("window_end").agg(F.sum("cnt").alias("w")).collect()}
    tenth = {}
    for r in trends.rank_within(counts, ["window_end"], 10).collect():
        tenth[r.window_end] = min(tenth.get(r.window_end, 1 << 62), r.cnt)
    got = topic_trends.approx_trending_hashtags(spark, sf0001).collect()
    by_window = {}
    for r in got:
        by_window.setdefault(r.window_end, set()).add(r.hashtag)
        w = totals[r.window_end]
        assert abs(r.est_cnt - exact[(r.window_end, r.hashtag)]) <= 0.01 * w
        assert exact[(r.window_end, r.hashtag)] >= tenth[r.window_end] - 0.02 * w
    assert set(by_window) == set(totals)
    for (end, tag), cnt in exact.items():
        if cnt > tenth[end] + 0.02 * totals[end]:
            assert tag in by_window[end]
    counts.unpersist()


def test_approx_distinct_within_five_percent(spark, sf0001):
    mentions = topic_trends.topic_mentions(spark, sf0001)
    pane = mentions.select(F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(5_000_000)))
                           .alias("pane_start"), "hashtag").distinct().withColumn("cnt", F.lit(1))
    exact_rows = trends.window_counts_from_panes(pane, 600, 5, 5)
    exact = {r.window_end: r.n for r in exact_rows.groupBy("window_end")
             .agg(F.countDistinct("hashtag").alias("n")).collect()}
    got = {r.window_end: r.n_distinct
           for r in topic_trends.approx_distinct_hashtags_per_window(spark, sf0001).collect()}
    assert set(got) == set(exact)
    for end, n in exact.items():
        assert abs(got[end] - n) <= 0.05 * n
