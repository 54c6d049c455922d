"""Long-running Structured Streaming jobs.

Every job takes a streaming DataFrame (a Kafka topic or a folder of files
with the same columns), writes to a table folder and keeps its progress in a
checkpoint folder, so a stopped or failed job resumes where it left off.

Sinks are idempotent: ``foreachBatch`` writers overwrite the partition of
their own batch id, so a batch replayed after a failure replaces its earlier
output instead of adding to it; plain file sinks are exactly-once through
their commit log.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmurate.functions.text import hashtags_of
from murmurate.operators import ingest, trends, upsert
from murmurate.operators import sentiment as sm
from murmurate.sources.batches import Snapshots, finished_batches, make_folder, read_batches, write_batch

TREND_REFRESH = "5 seconds"
SCORING_REFRESH = "10 seconds"


def trigger(writer, available_now: bool, every: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


# ------------------------------------------------------------------ trends

TREND_SCHEMA = "window_end timestamp, rank int, hashtag string, cnt bigint"


def closed_trend_windows(messages: DataFrame, lateness: str = "20 minutes",
                         size_seconds: int = 600, slide_seconds: int = 5) -> DataFrame:
    """Sliding-window tag counts of a message stream, emitted once per window
    when the watermark passes its end (append mode).

    Two chained time-window aggregations: tags are counted per pane first,
    then closed panes are summed into the sliding windows that cover them.
    Messages later than ``lateness`` behind the newest seen are dropped.
    """
    pane = trends.pane_seconds_for(size_seconds, slide_seconds)
    # Every decoded message advances event time, including one without tags
    # (such as an idle heartbeat): it yields one row with a null tag, counted
    # in its pane like a tag and dropped only when windows are ranked. A
    # filter on the tags would be pushed below the watermark and hide it.
    texts = ingest.decode_messages(messages)
    mentions = (texts.select("ts", F.explode_outer(hashtags_of(F.col("text"))).alias("hashtag"))
                .withWatermark("ts", lateness))
    panes = (mentions
             .groupBy(F.window("ts", f"{pane} seconds").alias("pane"), "hashtag")
             .agg(F.count(F.lit(1)).alias("cnt")))
    windows = (panes.groupBy(F.window(F.window_time("pane"), f"{size_seconds} seconds",
                                      f"{slide_seconds} seconds").alias("w"), "hashtag")
               .agg(F.sum("cnt").alias("cnt")))
    return windows.select(F.col("w.end").alias("window_end"), "hashtag", "cnt")


def start_trending(messages: DataFrame, table: str, checkpoint: str, k: int = 10,
                   lateness: str = "20 minutes", available_now: bool = False,
                   size_seconds: int = 600, slide_seconds: int = 5,
                   query_name: str | None = None) -> StreamingQuery:
    """Rank each closed window's tags and append its top k to the trend table.

    A window arrives whole in exactly one micro-batch, so ranking inside
    ``foreachBatch`` sees all its tags; the batch's rows go to the
    partition of its batch id, overwritten on replay.
    """
    windows = closed_trend_windows(messages, lateness, size_seconds, slide_seconds)

    def publish(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.where(F.col("hashtag").isNotNull())
        ranked = trends.rank_within(tagged, ["window_end"], k).select(
            "window_end", "rank", "hashtag", "cnt")
        write_batch(ranked, table, batch_id)

    writer = (windows.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return trigger(writer, available_now, TREND_REFRESH).start()


# ------------------------------------------------------------------ running totals

TOTALS_SCHEMA = "hashtag string, cnt bigint"


def start_running_totals(messages: DataFrame, table: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """All-time mention count per tag, kept in state (one row per tag).

    Each batch replaces the totals table as a whole, so it has one row per tag at
    any time, and a batch replayed after a failure leaves it as it was.
    """
    mentions = trends.hashtag_mentions(ingest.decode_messages(messages), [])
    totals = mentions.groupBy("hashtag").agg(F.count(F.lit(1)).alias("cnt"))
    table_now = Snapshots(messages.sparkSession, table, TOTALS_SCHEMA)
    writer = (totals.writeStream.outputMode("complete").foreachBatch(table_now.write)
              .option("checkpointLocation", checkpoint))
    return trigger(writer, available_now, TREND_REFRESH).start()


def read_running_totals(spark: SparkSession, table: str) -> DataFrame:
    return Snapshots(spark, table, TOTALS_SCHEMA).read()


# ------------------------------------------------------------------ feed ingest

POSTS_SCHEMA = "line_id bigint, received_at timestamp, author_id bigint, post_id bigint, text string"
QUARANTINE_SCHEMA = "line_id bigint, received_at timestamp, reason string"


def start_feed_ingest(feed_lines: DataFrame, posts_table: str, quarantine_table: str,
                      checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Validate arriving feed lines into a posts table and a quarantine table.

    Each batch is parsed once (persisted), then split into the two tables,
    each written to the batch's own partition.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.checked_lines(batch).persist()
        try:
            write_batch(ingest.accepted_posts(checked), posts_table, batch_id)
            write_batch(ingest.rejected_lines(checked), quarantine_table, batch_id)
        finally:
            checked.unpersist()

    writer = feed_lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, TREND_REFRESH).start()


# ------------------------------------------------------------------ posts upsert

FOLD_EVERY = 20
_FOLDED_SCHEMA = "source string, batch_id bigint"


def _merged(spark: SparkSession, table: str) -> Snapshots:
    return Snapshots(spark, posixpath.join(table, "merged"), upsert.STATE_SCHEMA)


def _folded(spark: SparkSession, table: str) -> Snapshots:
    return Snapshots(spark, posixpath.join(table, "folded"), _FOLDED_SCHEMA)


def unmerged_posts(spark: SparkSession, table: str) -> DataFrame:
    """Post states of the batches since the last merge, with ``source`` and ``batch_id``."""
    path = posixpath.join(table, "changes")
    changes = spark.read.schema(f"{upsert.STATE_SCHEMA}, {_FOLDED_SCHEMA}").parquet(path)
    for source, batch_id in _folded(spark, table).read().collect():
        changes = changes.where((F.col("source") != source) | (F.col("batch_id") > batch_id))
    return changes


def start_posts_upsert(feed_lines: DataFrame, table: str, checkpoint: str, source: str = "feed",
                       available_now: bool = False, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Merge arriving feed lines into the posts table keyed by post id.

    Each batch writes its own post states, to a folder named by the source and the
    batch id (overwritten when that batch is replayed from the checkpoint), so most
    batches cost what they hold. After every ``fold_every`` batches the new states are
    merged into the table (``fold_posts``). A second source replaying lines already
    merged changes nothing. Of several jobs on one table, only one may run at a time.
    """
    spark = feed_lines.sparkSession
    changes = posixpath.join(table, "changes")
    make_folder(spark, changes)

    def publish(batch: DataFrame, batch_id: int) -> None:
        posts = ingest.accepted_posts_with_time(batch)
        write_batch(upsert.post_states(posts), posixpath.join(changes, f"source={source}"), batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_posts(spark, table)

    writer = feed_lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, TREND_REFRESH).start()


def fold_posts(spark: SparkSession, table: str) -> None:
    """Merge the batches since the last time into the table, which is replaced whole.

    Which batches it holds is noted after it is written. Readers look at the note first;
    should they read a batch twice, merging makes up for it.
    """
    merged, folded = _merged(spark, table), _folded(spark, table)
    changes = unmerged_posts(spark, table)
    last = changes.groupBy("source").agg(F.max("batch_id").alias("batch_id")).collect()
    if not last:
        return
    fold_id = max(finished_batches(spark, merged.table), default=-1) + 1
    merged.write(upsert.merge_states(merged.read().unionByName(changes.drop("source", "batch_id"))), fold_id)
    held = {**dict(folded.read().collect()), **dict(last)}
    folded.write(spark.createDataFrame(sorted(held.items()), _FOLDED_SCHEMA), fold_id)


def read_post_states(spark: SparkSession, table: str) -> DataFrame:
    changes = unmerged_posts(spark, table).drop("source", "batch_id")
    return upsert.merge_states(_merged(spark, table).read().unionByName(changes))


def read_posts(spark: SparkSession, table: str) -> DataFrame:
    """The current posts table: what has been merged, and the batches since."""
    return upsert.posts_table(read_post_states(spark, table))


# ------------------------------------------------------------------ publish to the topic

def topic_sink(messages: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, available_now: bool = False,
               every: str = TREND_REFRESH) -> StreamingQuery:
    """Write a stream of messages to a topic.

    With ``fmt="kafka"`` the frame's ``key`` and ``value`` columns go to the
    topic named in ``options`` (``kafka.bootstrap.servers``, ``topic``). With
    a file format the messages are appended to a folder exactly once.
    """
    writer = messages.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt != "kafka":
        writer = writer.option("path", sink)
    return trigger(writer, available_now, every).start()


def start_feed_publish(feed_lines: DataFrame, keywords: Sequence[tuple[int, str, str]],
                       sink: str, checkpoint: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Ingest arriving lines, keep tracked-keyword posts, publish their texts
    as UTF-8 messages without a key. The feed line id travels along as a
    column (a header on Kafka)."""
    posts = ingest.track(ingest.parse_feed(feed_lines), keywords)
    messages = ingest.publish_messages(posts)
    if fmt == "kafka":
        messages = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
            F.array(F.struct(F.lit("line_id").alias("key"),
                             F.col("line_id").cast("string").cast("binary").alias("value"))).alias("headers"))
    return topic_sink(messages, sink, checkpoint, fmt, options, available_now)


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, schema: str | None = None) -> DataFrame:
    """A topic as a stream: Kafka (``fmt="kafka"``) or a folder of files."""
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        return reader.load()
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


# ------------------------------------------------------------------ live scoring

SCORES_SCHEMA = ("msg_id bigint, window_end timestamp, text string, p_negative double, "
                 "p_positive double, is_negative boolean")


def scored_messages(messages: DataFrame, model: PipelineModel, batch_seconds: int = 10) -> DataFrame:
    """Decode, lower-case, drop empty texts, score, round and flag."""
    rows = sm.scoring_input(ingest.decode_messages(messages), batch_seconds)
    return sm.flag(sm.score(model, rows, ["msg_id", "window_end", "text"])).select(
        "msg_id", "window_end", "text", "p_negative", "p_positive", "is_negative")


def start_scoring(messages: DataFrame, model_path: str, table: str, checkpoint: str,
                  batch_seconds: int = 10, available_now: bool = False,
                  model_label: str | None = None) -> StreamingQuery:
    """Score each arriving message with a saved model and append the scored,
    flagged rows to a table. The model is loaded once, when the query starts;
    stop the query and start it again on the same checkpoint and table to
    serve another model: it resumes after the last committed batch, so no
    message is lost or scored twice. With ``model_label`` each row also
    names the model that scored it. Scoring is a stateless projection, so it
    needs no shuffle and no state store."""
    model = sm.load(model_path)
    scored = scored_messages(messages, model, batch_seconds)
    if model_label is not None:
        scored = scored.withColumn("model", F.lit(model_label))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return trigger(writer, available_now, SCORING_REFRESH).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
