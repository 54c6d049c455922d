"""The dashboard's current view: for each poll, the newest result window of
its feed at poll time, unless that window is older than the poll allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmurate.session import work_root

MICROS = 1_000_000


def numbered(rows: DataFrame) -> DataFrame:
    """Add each row's ``position`` by ``id`` within its ``window_end``.

    Rows are dealt out by ranges of ids and numbered within each ``part``, after
    the rows of the parts before it, so a window may have any number of them.
    """
    work_root(rows.sparkSession)
    dealt = (rows.repartitionByRange("window_end", "id")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = (Window.partitionBy("window_end").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (dealt.groupBy("window_end", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("window_end", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("window_end", "part").orderBy("id"))
    return (dealt.withColumn("place", place).join(before, ["window_end", "part"])
            .withColumn("position", (F.col("before") + F.col("place")).cast("int")))


def current_view(polls: DataFrame, results: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """poll_id, window_end, position, item, value.

    ``results`` maps a feed name to its result rows (window_end, position,
    item, value) and the step in seconds that its window ends are aligned
    to. Only windows no older than the poll's ``max_age_s`` can be shown, so
    each poll lists the aligned window ends in [polled_at - max_age,
    polled_at] (at most max_age / step + 1 of them) and equi-joins them with
    the ends that exist: an as-of lookup with no range join.

    Rows with an ``id`` instead of a position are numbered by it, in the
    windows that are shown only.
    """
    views = []
    for feed, (rows, step_seconds) in results.items():
        step = step_seconds * MICROS
        ends = rows.select("window_end").distinct()
        at = F.unix_micros("polled_at")
        oldest = at - F.col("max_age_s").cast("long") * MICROS
        first = oldest + F.pmod(F.lit(step) - F.pmod(oldest, F.lit(step)), F.lit(step))
        last = at - F.pmod(at, F.lit(step))
        candidates = (polls.where(F.col("feed") == feed)
                      .where(first <= last)
                      .select("poll_id", F.explode(F.sequence(first, last, F.lit(step).cast("long")))
                              .alias("end_us"))
                      .select("poll_id", F.timestamp_micros("end_us").alias("window_end")))
        latest = (candidates.join(ends, "window_end")
                  .groupBy("poll_id").agg(F.max("window_end").alias("window_end")))
        if "position" not in rows.columns:
            shown = latest.select("window_end").distinct()
            rows = numbered(rows.join(shown, "window_end", "left_semi"))
        views.append(latest.join(rows, "window_end")
                     .select("poll_id", "window_end", "position", "item", "value"))
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out
