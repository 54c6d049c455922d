"""How the feed does over time: lines, rejects, redeliveries and delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _quantiles(delays: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Per interval, the least delay that each share of all delays does not exceed.

    Equal delays are counted first. An interval's different delays are then read in
    order, which spills where they are many; no task holds them all.
    """
    in_order = Window.partitionBy("start_us").orderBy("delay_us")
    counted = (delays.groupBy("start_us", "delay_us").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("up_to", F.sum("n").over(in_order)))
    totals = delays.groupBy("start_us").agg(F.count(F.lit(1)).alias("total"))
    reached = lambda share: F.min(F.when(F.col("up_to") >= share * F.col("total"), F.col("delay_us"))) / MICROS
    return counted.join(totals, "start_us").groupBy("start_us").agg(
        *(reached(share).alias(name) for name, share in shares.items()))


def health_report(checked: DataFrame, interval_seconds: int = 600) -> DataFrame:
    """One row for each interval from the first line to the last, also where there are
    none. ``checked`` is the feed with the outcome of its checks.

    A post is redelivered if an earlier line has its ``post_id``: all lines of an
    interval that have one, less those that are the first with theirs.
    """
    step = interval_seconds * MICROS

    def start(us: Column) -> Column:
        return us - F.pmod(us, F.lit(step))

    lines = checked.select("line_id", "post_id", F.col("reason").isNull().alias("is_post"),
                           start(F.unix_micros("received_at")).alias("start_us"),
                           (F.unix_micros("received_at") - F.unix_micros("created_at")).alias("delay_us"))
    is_known = F.col("is_post") & F.col("post_id").isNotNull()
    counts = lines.groupBy("start_us").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("is_post").alias("n_posts"), F.count_if(is_known).alias("n_known"))
    first = (lines.where(is_known).groupBy("post_id").agg(F.min_by("start_us", "line_id").alias("start_us"))
             .groupBy("start_us").agg(F.count(F.lit(1)).alias("n_first")))
    delays = _quantiles(lines.where(F.col("is_post") & F.col("delay_us").isNotNull()),
                        {"median_delay_s": 0.5, "p95_delay_s": 0.95})
    every = lines.agg(F.min("start_us").alias("a"), F.max("start_us").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.lit(step))).alias("start_us"))
    found = every.join(counts, "start_us", "left").join(first, "start_us", "left").join(delays, "start_us", "left")
    zero = lambda name: F.coalesce(name, F.lit(0))
    return found.select(
        F.timestamp_micros("start_us").alias("interval_start"), zero("n_lines").alias("n_lines"),
        zero("n_posts").alias("n_posts"), (zero("n_lines") - zero("n_posts")).alias("n_rejected"),
        (zero("n_known") - zero("n_first")).alias("n_redelivered"), "median_delay_s", "p95_delay_s")
