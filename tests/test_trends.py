"""Hashtag extraction, pane-based sliding windows and top-k ranking."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from murmurate.operators import trends
from murmurate.plans import topic_trends

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, ts timestamp, text string")


def test_hashtag_pieces_split_on_space_only(spark):
    texts = ["#A #a", "x#y #b, #c\n#d", "# ## #", "  #e\t#f  ", "no tags", "", "#Ĳ #İ"]
    posts = _posts(spark, [(i, T0, t) for i, t in enumerate(texts)])
    got = sorted((r.msg_id, r.pos, r.hashtag)
                 for r in trends.hashtag_pieces(posts, ["msg_id"]).collect())
    expected = sorted(
        (i, pos, piece.lower())
        for i, t in enumerate(texts)
        for pos, piece in enumerate(t.split(" "))
        if piece.startswith("#") and len(piece) > 1)
    # Python's str.lower and Spark's lower agree on these code points.
    assert got == expected
    mentions = sorted((r.msg_id, r.hashtag)
                      for r in trends.hashtag_mentions(posts, ["msg_id"]).collect())
    assert mentions == sorted((i, h) for i, _, h in expected)


def _brute_force_windows(mentions, size, slide):
    w = F.window("ts", f"{size} seconds", f"{slide} seconds")
    return (mentions.groupBy(w.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.end").alias("window_end"), "hashtag", "cnt"))


def test_pane_windows_equal_builtin_sliding_windows(spark):
    # Made-up mentions at irregular times, including exact pane edges and a
    # mention far before the others.
    offsets = [0, 0.5, 4.999999, 5, 9, 17, 17, 33.3, 61, 600, 601, 1234.5, -3600]
    rows = [(i, T0 + dt.timedelta(seconds=s), f"#t{i % 3} #hot") for i, s in enumerate(offsets)]
    mentions = trends.hashtag_mentions(_posts(spark, rows), ["msg_id", "ts"])
    for size, slide in [(600, 5), (60, 15), (30, 10)]:
        ours = trends.window_counts(mentions, size, slide).select("window_end", "hashtag", "cnt")
        brute = _brute_force_windows(mentions, size, slide)
        assert ours.exceptAll(brute).count() == 0
        assert brute.exceptAll(ours).count() == 0


def test_rank_ties_break_by_code_point(spark):
    counts = spark.createDataFrame(
        [(T0, "#b", 3), (T0, "#B", 3), (T0, "#a", 3), (T0, "#z", 9)] +
        [(T0, f"#x{i:02d}", 1) for i in range(20)],
        "window_end timestamp, hashtag string, cnt long")
    ranked = trends.rank_within(counts, ["window_end"], 10).orderBy("rank").collect()
    assert [r.hashtag for r in ranked[:4]] == ["#z", "#B", "#a", "#b"]
    assert [r.rank for r in ranked] == list(range(1, 11))


def test_trending_hashtags_matches_sql(spark, sf0001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW topic_messages AS SELECT * FROM "
                f"read_parquet('{os.path.join(sf0001, 'topic_messages.parquet')}')")
    expected = {(r[0].replace(tzinfo=None), r[1], r[2], r[3])
                for r in con.execute(topic_trends.TRENDING_HASHTAGS_SQL).fetchall()}
    got = topic_trends.trending_hashtags(spark, sf0001).collect()
    assert len(got) == len(expected)
    assert {(r.window_end, r.rank, r.hashtag, r.cnt) for r in got} == expected


def test_top10_and_entrants(spark, sf0001):
    totals = topic_trends.running_hashtag_totals(spark, sf0001)
    top = topic_trends.hashtag_top10(spark, sf0001).orderBy("rank").collect()
    w = Window.orderBy(F.desc("cnt"), F.asc("hashtag"))
    brute = totals.withColumn("rank", F.row_number().over(w)).where("rank <= 10").orderBy("rank")
    assert [(r.hashtag, r.cnt) for r in top] == [(r.hashtag, r.cnt) for r in brute.collect()]
    ranked = topic_trends.trending_hashtags(spark, sf0001)
    entr = topic_trends.trend_entrants(spark, sf0001)
    prev = ranked.select((F.col("window_end") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"),
                         "hashtag")
    inside = entr.join(prev, ["window_end", "hashtag"])
    assert inside.count() == 0
    assert entr.count() <= ranked.count()


def test_sql_over_registered_views(spark, sf0001):
    from murmurate.sources.tables import register_tables
    register_tables(spark, sf0001, ["topic_messages"])
    topic_trends.running_hashtag_totals(spark, sf0001).createOrReplaceTempView("hashtags")
    by_sql = spark.sql("SELECT hashtag, cnt FROM hashtags ORDER BY cnt DESC, hashtag LIMIT 10").collect()
    top = topic_trends.hashtag_top10(spark, sf0001).orderBy("rank").collect()
    assert [(r.hashtag, r.cnt) for r in by_sql] == [(r.hashtag, r.cnt) for r in top]
    n = spark.sql("SELECT count(*) AS n FROM topic_messages").first().n
    assert n == spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet")).count()
