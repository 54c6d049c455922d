"""Approximate tag statistics whose state does not grow with the number of tags.

Counts come from Spark's mergeable frequent-item sketches: one for each group of
mentions, combined over the groups. A sketch that tracks n items is exact while
it meets at most about n tags; beyond that, a count is off by a few n-ths of all
mentions at most.

Distinct counts use Spark's HLL sketches: one sketch per pane, unioned over the
panes of each window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from murmurate.operators import trends

TRACKED_TAGS = 10_000


def heavy_hitters(mentions: DataFrame, share: float = 0.01, tracked: int = TRACKED_TAGS) -> DataFrame:
    """hashtag, est_cnt for tags holding about ``share`` of all mentions.

    One sketch per task, combined at the end. No more than 1 / ``share`` tags can
    hold that share, so the estimate lists twice as many at most.
    """
    found = mentions.agg(
        F.count("*").alias("m"),
        F.expr(f"approx_top_k(hashtag, {int(2 / share)}, {tracked})").alias("top"))
    return (found.select("m", F.explode("top").alias("tag"))
            .where(F.col("tag.count") >= F.col("m") * share)
            .select(F.col("tag.item").alias("hashtag"), F.col("tag.count").alias("est_cnt")))


def approx_trending(mentions: DataFrame, k_top: int = 10, size_seconds: int = 600,
                    slide_seconds: int = 5, tracked: int = TRACKED_TAGS, ts_col: str = "ts") -> DataFrame:
    """window_end, rank, hashtag, est_cnt: top tags of every sliding window.

    One sketch per pane is copied to the windows that cover the pane and combined
    there, so what moves depends on the panes, not on the tags.
    """
    pane = trends.pane_seconds_for(size_seconds, slide_seconds)
    sketches = _by_pane(mentions, pane, ts_col).agg(
        F.expr(f"approx_top_k_accumulate(hashtag, {tracked})").alias("sketch"))
    top = (_to_windows(sketches, size_seconds, slide_seconds, pane).groupBy("window_end")
           .agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
           .select("window_end", F.expr(f"approx_top_k_estimate(sketch, {k_top})").alias("top")))
    ordered = F.array_sort(F.transform("top", lambda tag: F.struct(
        (-tag["count"]).alias("minus"), tag["item"].alias("hashtag"))))
    return (top.select("window_end", F.posexplode(ordered).alias("place", "tag"))
            .select("window_end", (F.col("place") + 1).alias("rank"), "tag.hashtag",
                    (-F.col("tag.minus")).alias("est_cnt")))


def _by_pane(mentions: DataFrame, pane: int, ts_col: str) -> GroupedData:
    us = F.unix_micros(F.col(ts_col))
    start = us - F.pmod(us, F.lit(pane * trends.MICROS))
    return mentions.select(F.timestamp_micros(start).alias("pane_start"), "hashtag").groupBy("pane_start")


def _to_windows(sketches: DataFrame, size_seconds: int, slide_seconds: int, pane: int) -> DataFrame:
    """The ``sketch`` of each pane with the ``window_end`` of every window over it."""
    start = F.unix_micros("pane_start")
    slide = slide_seconds * trends.MICROS

    def floor_to_slide(x: Column) -> Column:
        return x - F.pmod(x, F.lit(slide))

    first = floor_to_slide(start + F.lit(pane * trends.MICROS + slide - 1))
    last = floor_to_slide(start + F.lit(size_seconds * trends.MICROS))
    ends = F.transform(F.sequence(first, last, F.lit(slide).cast("long")), F.timestamp_micros)
    return sketches.select("sketch", F.explode(ends).alias("window_end"))


def approx_distinct_per_window(mentions: DataFrame, size_seconds: int = 600,
                               slide_seconds: int = 5, lg_config_k: int = 14,
                               ts_col: str = "ts") -> DataFrame:
    """window_end, n_distinct: estimated distinct tags of every sliding window.

    One HLL sketch per pane (at most 2^lg_config_k registers, whatever the
    number of tags) is copied to the windows covering the pane and unioned
    there. With lg_config_k = 14 the relative standard error is about 0.8%.
    """
    pane = trends.pane_seconds_for(size_seconds, slide_seconds)
    sketches = _by_pane(mentions, pane, ts_col).agg(F.hll_sketch_agg("hashtag", lg_config_k).alias("sketch"))
    return (_to_windows(sketches, size_seconds, slide_seconds, pane).groupBy("window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct")))
