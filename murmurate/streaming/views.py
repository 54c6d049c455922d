"""Trending hashtags of a live feed, by views that are published once.

A view is the top k of the hashtags used in the last ``size`` seconds, at a multiple
of ``slide`` seconds. A mention counts in a first view, in a last one and in all
between. These spans are what a batch hands on to the next (``Snapshots``), summed
per hashtag and dropped after their last view, so they never outgrow ``size``
seconds of mentions. A view goes out when the lines read so far have been received
late enough for it to be whole. That depends on the lines alone, so the same views
come out wherever batches are cut, and a batch replayed from the checkpoint
replaces its own.

* ``start_live_views`` publishes what a viewer sees at that moment. A late post
  joins the next view after its arrival and never changes an earlier one.
* ``start_closed_views`` waits ``LATENESS`` seconds. What is later still counts in no
  view; it goes to a table of late posts, from which ``fold_late_posts`` can mend
  the views afterwards.

On a silent feed no line says that time goes on. ``clock`` does: a second stream,
joined to the feed, whose rows have a time and nothing else.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmurate.functions.text import hashtags_of
from murmurate.operators import ingest, trends
from murmurate.sources.batches import Snapshots, finished_batches, read_batches, write_batch
from murmurate.streaming.jobs import TREND_REFRESH, trigger

LATENESS = 900
MICROS = 1_000_000

VIEW_SCHEMA = "window_end timestamp, rank int, hashtag string, cnt bigint"
SPAN_SCHEMA = "hashtag string, first_us bigint, last_us bigint, cnt bigint"
PANE_SCHEMA = "pane_us bigint, hashtag string, late boolean, cnt bigint"
LATE_SCHEMA = "line_id bigint, ts timestamp, seconds_late double"
MENDED_SCHEMA = VIEW_SCHEMA + ", old_hashtag string, old_cnt bigint"
FOLDED_SCHEMA = "posts_to bigint, views_to_us bigint"


@dataclass(frozen=True)
class Views:
    """Where views are kept, how long a time they look back on, and how often they come."""

    table: str
    size: int = 600
    slide: int = 5
    k: int = 10

    def part(self, name: str) -> str:
        return posixpath.join(self.table, name)

    def floor(self, us: Column) -> Column:
        return us - F.pmod(us, F.lit(self.slide * MICROS))

    def spans(self, panes: DataFrame) -> DataFrame:
        """First and last view of the mentions of each pane, by the pane's start."""
        return panes.select("hashtag", (F.col("pane_us") + self.slide * MICROS).alias("first_us"),
                            (F.col("pane_us") + self.size * MICROS).alias("last_us"), "cnt")

    def each_view(self, spans: DataFrame, after: int | None = None, to: int | None = None) -> DataFrame:
        """Spans as one row for each of their views, in (after, to]."""
        step = self.slide * MICROS
        first, last = F.col("first_us"), F.col("last_us")
        first = first if after is None else F.greatest(first, F.lit(after + step))
        last = last if to is None else F.least(last, F.lit(to))
        return (spans.withColumns({"first_us": first, "last_us": last}).where("first_us <= last_us")
                .withColumn("end_us", F.explode(F.sequence("first_us", "last_us", F.lit(step))))
                .withColumn("window_end", F.timestamp_micros("end_us")).drop("first_us", "last_us", "end_us"))

    def ranked(self, each_view: DataFrame) -> DataFrame:
        counts = each_view.groupBy("window_end", "hashtag").agg(F.sum("cnt").alias("cnt"))
        return trends.rank_within(counts, ["window_end"], self.k).select("window_end", "rank", "hashtag", "cnt")


def clock(spark: SparkSession) -> DataFrame:
    """A stream of the time, one row a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("received_at"))


def timed_posts(feed_lines: DataFrame) -> DataFrame:
    """Posts with the time ``ts`` they were created at, or else received at."""
    return ingest.accepted_posts_with_time(feed_lines).withColumn("ts", F.coalesce("created_at", "received_at"))


class _Publisher:
    """Publishes the views that became whole with a batch, and keeps what later ones need."""

    def __init__(self, spark: SparkSession, views: Views, delay_seconds: float) -> None:
        self.views, self.delay = views, int(delay_seconds * MICROS)
        self.open = Snapshots(spark, views.part("open_spans"), SPAN_SCHEMA)

    def published_to(self, before: int | None = None) -> int | None:
        """The last view that is out; the span without a hashtag holds it."""
        return self.open.read(before).where("hashtag IS NULL").agg(F.max("last_us")).first()[0]

    def publish(self, batch_id: int, spans: DataFrame | None, read_to: int | None) -> None:
        """``read_to``: when the last line was received, in microseconds; None at the
        end of the feed, to publish all that is left."""
        step, done = self.views.slide * MICROS, self.published_to(batch_id)
        known = self.open.read(batch_id).where("hashtag IS NOT NULL")
        spans = (known if spans is None else known.union(spans)).groupBy("hashtag", "first_us", "last_us").agg(
            F.sum("cnt").alias("cnt")).persist()
        try:
            if read_to is None:
                to = max(spans.agg(F.max("last_us")).first()[0] or 0, done + self.delay + self.views.size * MICROS)
            else:
                to = max((read_to - self.delay) // step * step, done or 0)
            write_batch(self.views.ranked(self.views.each_view(spans, done, to)), self.views.part("views"), batch_id)
            mark = spans.sparkSession.createDataFrame([(None, to, to, 0)], SPAN_SCHEMA)
            self.open.write(spans.where(F.col("last_us") > to).union(mark), batch_id)
        finally:
            spans.unpersist()


def _start(feed_lines: DataFrame, publish, checkpoint: str, ticks: DataFrame | None, available_now: bool) -> StreamingQuery:
    if ticks is not None:
        feed_lines = feed_lines.unionByName(ticks, allowMissingColumns=True)
    writer = feed_lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, TREND_REFRESH).start()


def _last_received(lines: DataFrame) -> int:
    return lines.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0


def start_live_views(feed_lines: DataFrame, views: Views, checkpoint: str, ticks: DataFrame | None = None,
                     disorder_seconds: float = 0, available_now: bool = False,
                     posts_of: Callable[[DataFrame], DataFrame] = timed_posts) -> StreamingQuery:
    """Publish the view of each ``slide`` seconds from what has been received before it.

    ``ticks`` (see ``clock``) keeps views coming on a silent feed. Lines must come in
    the order of ``received_at``, up to ``disorder_seconds``; one that is later than
    that counts from the next view on. ``posts_of`` makes posts (``received_at``, ``ts``,
    ``text``) of lines; other streams than the feed need their own.
    """
    publisher = _Publisher(feed_lines.sparkSession, views, disorder_seconds)

    def publish(lines: DataFrame, batch_id: int) -> None:
        seen = F.unix_micros(F.greatest("ts", "received_at"))
        posts = posts_of(lines.where("line_id IS NOT NULL"))
        spans = (posts.select(F.explode(hashtags_of(F.col("text"))).alias("hashtag"),
                              (views.floor(seen) + views.slide * MICROS).alias("first_us"),
                              views.floor(F.unix_micros("ts") + views.size * MICROS).alias("last_us"))
                 .where("first_us <= last_us").groupBy("hashtag", "first_us", "last_us").agg(F.count("*").alias("cnt")))
        publisher.publish(batch_id, spans, _last_received(lines))

    return _start(feed_lines, publish, checkpoint, ticks, available_now)


def start_closed_views(feed_lines: DataFrame, views: Views, checkpoint: str, ticks: DataFrame | None = None,
                       lateness_seconds: int = LATENESS, disorder_seconds: float = 0,
                       available_now: bool = False) -> StreamingQuery:
    """Publish each view once no post may join it any more.

    A post is late if it was received more than ``lateness_seconds`` after its time.
    Late posts count in no view. They are kept in the table ``late_posts``, and their
    mentions beside the others in ``panes``.
    """
    spark = feed_lines.sparkSession
    publisher = _Publisher(spark, views, lateness_seconds + disorder_seconds)

    def publish(lines: DataFrame, batch_id: int) -> None:
        behind = F.unix_micros("received_at") - F.unix_micros("ts")
        posts = (timed_posts(lines.where("line_id IS NOT NULL"))
                 .withColumn("late", behind > lateness_seconds * MICROS).persist())
        try:
            write_batch(posts.where("late").select("line_id", "ts", (behind / MICROS).alias("seconds_late")),
                        views.part("late_posts"), batch_id)
            panes = (posts.select(views.floor(F.unix_micros("ts")).alias("pane_us"), "late",
                                  F.explode(hashtags_of(F.col("text"))).alias("hashtag"))
                     .groupBy("pane_us", "hashtag", "late").agg(F.count("*").alias("cnt")))
            write_batch(panes, views.part("panes"), batch_id)
            publisher.publish(batch_id, views.spans(panes.where("NOT late")), _last_received(lines))
        finally:
            posts.unpersist()

    return _start(feed_lines, publish, checkpoint, ticks, available_now)


def publish_rest(spark: SparkSession, views: Views, lateness_seconds: int = LATENESS) -> None:
    """Publish the views still open at the end of a finite feed.

    They take the place of the next batch. Should the feed go on after all, that
    batch replaces them.
    """
    publisher = _Publisher(spark, views, lateness_seconds)
    if publisher.open.read().where("hashtag IS NOT NULL").head(1):
        publisher.publish(finished_batches(spark, views.part("open_spans"))[-1] + 1, None, None)


def read_views(spark: SparkSession, views: Views) -> DataFrame:
    """The published views, mended ones as they are now."""
    first = read_batches(spark, views.part("views"), VIEW_SCHEMA).withColumn("batch_id", F.lit(-1).cast("long"))
    folds = finished_batches(spark, views.part("folded"))
    if not folds:
        return first.drop("batch_id")
    mended = (read_batches(spark, views.part("mended"), MENDED_SCHEMA, keep_id=True)
              .where(F.col("batch_id") <= folds[-1]).select(first.columns))
    newest = mended.groupBy("window_end").agg(F.max("batch_id").alias("newest"))
    return (first.union(mended).join(newest, "window_end", "left")
            .where(F.col("batch_id") == F.coalesce("newest", F.lit(-1))).select("window_end", "rank", "hashtag", "cnt"))


def with_late_mentions(spark: SparkSession, views: Views) -> DataFrame:
    """The views with ``late_cnt``, how often late posts used the hashtag in that time."""
    late = read_batches(spark, views.part("panes"), PANE_SCHEMA).where("late")
    counts = (views.each_view(views.spans(late)).groupBy("window_end", "hashtag")
              .agg(F.sum("cnt").alias("late_cnt")))
    return (read_views(spark, views).join(counts, ["window_end", "hashtag"], "left")
            .select("window_end", "rank", "hashtag", "cnt", F.coalesce("late_cnt", F.lit(0)).alias("late_cnt")))


def fold_late_posts(spark: SparkSession, views: Views) -> DataFrame:
    """Count late posts in the published views after all; returns what changed.

    Only views that late posts touch are ranked anew, from the panes they cover, and
    only those that change are written, each as a whole. What has been folded in is
    remembered: without new late posts nothing is read but that note, and no file
    changes. Returns all ranks of the changed views, with what they held before
    (``old_hashtag``, ``old_cnt``).
    """
    folds = Snapshots(spark, views.part("folded"), FOLDED_SCHEMA)
    posts_before, views_before = folds.read().first() or (-1, 0)
    posts_to = max(finished_batches(spark, views.part("panes")), default=-1)
    views_to = _Publisher(spark, views, 0).published_to() or 0
    if (posts_to, views_to) == (posts_before, views_before):
        return spark.createDataFrame([], MENDED_SCHEMA)
    fold_id = max(finished_batches(spark, views.part("folded")), default=-1) + 1
    panes = read_batches(spark, views.part("panes"), PANE_SCHEMA, keep_id=True)
    late, is_new = panes.where("late"), F.col("batch_id") > posts_before
    # Posts that were folded in before still touch views published since.
    touched = (views.each_view(views.spans(late.where(is_new)), to=views_to)
               .union(views.each_view(views.spans(late.where(~is_new)), views_before, views_to))
               .select("window_end").distinct())
    new = views.ranked(views.each_view(views.spans(panes)).join(touched, "window_end", "left_semi"))
    old = read_views(spark, views).select("window_end", "rank", F.col("hashtag").alias("old_hashtag"),
                                          F.col("cnt").alias("old_cnt"))
    both = new.join(old, ["window_end", "rank"], "left").persist()
    try:
        same = F.col("hashtag").eqNullSafe(F.col("old_hashtag")) & F.col("cnt").eqNullSafe(F.col("old_cnt"))
        changed = both.where(~same).select("window_end").distinct()
        write_batch(both.join(changed, "window_end", "left_semi")
                    .select("window_end", "rank", "hashtag", "cnt", "old_hashtag", "old_cnt"),
                    views.part("mended"), fold_id)
    finally:
        both.unpersist()
    folds.write(spark.createDataFrame([(posts_to, views_to)], FOLDED_SCHEMA), fold_id)
    return (read_batches(spark, views.part("mended"), MENDED_SCHEMA, keep_id=True)
            .where(F.col("batch_id") == fold_id).drop("batch_id"))
