"""Hashtag mentions, pane counts, sliding windows and top-k ranking.

Sliding windows are computed from panes ("No Pane, No Gain", Li et al.,
SIGMOD Record 2005): mentions are first counted per tag in small tumbling
panes, with map-side partial aggregation, and only those counts are fanned
out to the windows that cover each pane. A built-in sliding ``window`` would
copy every mention size/slide times before any aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmurate.functions.text import hashtags_of, is_hashtag_piece, space_pieces

MICROS = 1_000_000


def hashtag_pieces(posts: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """Every hashtag mention with its piece position (pieces split at U+0020).

    Columns: ``keep`` + ``pos`` + ``hashtag`` (lower-cased, punctuation kept).
    Texts without a '#' are skipped before the split.
    """
    text = F.col(text_col)
    pieces = (posts.where(F.instr(text, "#") > 0)
              .select(*keep, F.posexplode(space_pieces(text)).alias("pos", "piece")))
    return (pieces.where(is_hashtag_piece(F.col("piece")))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    F.lower("piece").alias("hashtag")))


def hashtag_mentions(posts: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per hashtag mention (no position), for counting.

    Extracts only the tags with one regex instead of exploding every word.
    """
    text = F.col(text_col)
    return (posts.where(F.instr(text, "#") > 0)
            .select(*keep, F.explode(hashtags_of(text)).alias("hashtag")))


def tag_totals(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mention count per tag (and grouping columns); partial aggregation runs
    before the shuffle, so a hot tag costs one row per task, not per mention."""
    return mentions.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("cnt"))


def _floor_micros(ts: Column, step_us: int) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(step_us))


def pane_counts(mentions: DataFrame, pane_seconds: int = 5, ts_col: str = "ts",
                by: Sequence[str] = ()) -> DataFrame:
    """Mentions per tag in each epoch-aligned pane [start, start + pane)."""
    step = pane_seconds * MICROS
    return (mentions
            .select(*by, F.timestamp_micros(_floor_micros(F.col(ts_col), step)).alias("pane_start"),
                    "hashtag")
            .groupBy(*by, "pane_start", "hashtag").agg(F.count(F.lit(1)).alias("cnt")))


def pane_seconds_for(size_seconds: int, slide_seconds: int) -> int:
    """The pane length that tiles both the window and the slide."""
    return math.gcd(size_seconds, slide_seconds)


def window_counts_from_panes(panes: DataFrame, size_seconds: int = 600, slide_seconds: int = 5,
                             pane_seconds: int | None = None, by: Sequence[str] = (),
                             value_col: str = "cnt") -> DataFrame:
    """Sum pane counts into sliding windows [end - size, end), end a multiple
    of the slide. A pane [p, p + pane) lies in every window whose end is in
    [p + pane, p + size]; partly filled windows at both edges are kept."""
    pane = pane_seconds or pane_seconds_for(size_seconds, slide_seconds)
    p = F.unix_micros("pane_start")
    slide = slide_seconds * MICROS

    def floor_to_slide(us: Column) -> Column:
        return us - F.pmod(us, F.lit(slide))

    first = floor_to_slide(p + F.lit(pane * MICROS + slide - 1))
    last = floor_to_slide(p + F.lit(size_seconds * MICROS))
    ends = panes.select(*by, "hashtag", value_col,
                        F.explode(F.sequence(first, last, F.lit(slide).cast("long"))).alias("end_us"))
    return (ends.groupBy(*by, F.timestamp_micros("end_us").alias("window_end"), "hashtag")
            .agg(F.sum(value_col).cast("long").alias(value_col)))


def window_counts(mentions: DataFrame, size_seconds: int = 600, slide_seconds: int = 5,
                  ts_col: str = "ts", by: Sequence[str] = ()) -> DataFrame:
    """Mention count of every tag in every sliding window that holds it."""
    pane = pane_seconds_for(size_seconds, slide_seconds)
    panes = pane_counts(mentions, pane, ts_col, by)
    return window_counts_from_panes(panes, size_seconds, slide_seconds, pane, by)


def rank_within(counts: DataFrame, group: Sequence[str], k: int | None = 10,
                value_col: str = "cnt") -> DataFrame:
    """Rank tags within each group by count descending, then tag ascending
    (code point order), ranks 1, 2, 3 ... with no gaps; keep rank <= k.

    Spark plans the ``row_number() <= k`` filter as a WindowGroupLimit, which
    also cuts each group to k rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(value_col), F.asc("hashtag"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def top_k_overall(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k tags with the highest count over the whole input (ties by tag).

    Planned as TakeOrderedAndProject: each task keeps its own top k only.
    """
    top = counts.orderBy(F.desc("cnt"), F.asc("hashtag")).limit(k)
    w = Window.orderBy(F.desc("cnt"), F.asc("hashtag"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", "cnt")


def trending(mentions: DataFrame, k: int = 10, size_seconds: int = 600, slide_seconds: int = 5,
             ts_col: str = "ts") -> DataFrame:
    """Top-k tags of every sliding window: window_end, rank, hashtag, cnt."""
    counts = window_counts(mentions, size_seconds, slide_seconds, ts_col)
    return rank_within(counts, ["window_end"], k).select("window_end", "rank", "hashtag", "cnt")


def pack_ranked(ranked: DataFrame, group: str = "window_end") -> DataFrame:
    """Pack each window's ranked rows into aligned arrays, in rank order.

    At most k rows per window are packed, so the arrays are bounded.
    """
    packed = (ranked.groupBy(group)
              .agg(F.sort_array(F.collect_list(F.struct("rank", "hashtag", "cnt"))).alias("items")))
    return packed.select(group, F.col("items.hashtag").alias("labels"),
                         F.col("items.cnt").alias("counts"))


def entrants(ranked: DataFrame, slide_seconds: int = 5) -> DataFrame:
    """Tags in a window's top k that were not in the top k one slide earlier.

    A left anti join of each window's rows with the previous window's rows,
    matched on (previous end, tag); both sides are bounded by k per window.
    """
    prev = ranked.select(
        (F.col("window_end") + F.make_dt_interval(secs=F.lit(slide_seconds))).alias("window_end"),
        "hashtag")
    return (ranked.join(prev, ["window_end", "hashtag"], "left_anti")
            .select("window_end", "hashtag", "rank", "cnt"))
