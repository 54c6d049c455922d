"""Views over the scored messages: per-window shares, per-tag shares,
negative-only trends, negative-share alerts, dashboard arrays and the
dashboard's current view.

They use the naive Bayes model, whose scores are fully determined by the
corpus. Scoring a table in batch gives the same rows the live scoring job
appends (the same fitted stages run on each row), without stream machinery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurate.functions.text import hashtags_of
from murmurate.operators import dashboard, trends
from murmurate.operators.sentiment import negative_share_jumps
from murmurate.plans import corpus_models as cm
from murmurate.plans.topic_trends import (
    SLIDE_SECONDS, TOP_K, WINDOW_SECONDS, message_texts, trending_hashtags)
from murmurate.sources.tables import read_table
from murmurate.streaming.jobs import scored_messages

# Scoring batches are 10-second tumbling windows.
SCORING_SECONDS = 10
# Alerts compare tumbling windows as long as a trend window; a tag needs at
# least 5 messages in both windows, and its flagged share must rise by 0.25.
ALERT_WINDOW_SECONDS = WINDOW_SECONDS
ALERT_MIN_MESSAGES = 5
ALERT_MIN_JUMP = 0.25


def nb_message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """msg_id, window_end, text, p_negative, p_positive, is_negative."""
    model = cm.serving_model(spark, data_dir, "naive_bayes")
    return scored_messages(read_table(spark, data_dir, "topic_messages"), model)


def negative_share_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return (nb_message_scores(spark, data_dir).groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("is_negative"), True)).alias("n_negative"),
                 F.avg("p_negative").alias("mean_p_negative")))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, scored messages using it and how many of them are flagged.

    Tags are taken from each scored row's own (lower-cased) text, once per
    message, so no join of tags with scores is needed.
    """
    scores = nb_message_scores(spark, data_dir)
    tags = scores.select(F.explode(F.array_distinct(hashtags_of(F.col("text")))).alias("hashtag"),
                         "is_negative")
    return (tags.groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(F.col("is_negative"), True)).alias("n_negative"))
            .withColumn("negative_share", F.col("n_negative") / F.col("n_messages")))


def sentiment_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags whose share of strongly negative messages jumps from one
    10-minute window to the next.

    Each 10-second scoring batch lies inside one alert window (600 is a
    multiple of 10), so a message's window follows from its batch end.
    """
    scores = nb_message_scores(spark, data_dir)
    step = ALERT_WINDOW_SECONDS * 1_000_000
    batch_start = F.unix_micros("window_end") - F.lit(SCORING_SECONDS * 1_000_000)
    start_us = batch_start - F.pmod(batch_start, F.lit(step))
    tagged = scores.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(step)).alias("window_end"),
        F.explode(F.array_distinct(hashtags_of(F.col("text")))).alias("hashtag"),
        "is_negative")
    return negative_share_jumps(tagged, ALERT_MIN_MESSAGES, ALERT_MIN_JUMP)


def trending_negative_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    negative = nb_message_scores(spark, data_dir).where("is_negative").select("msg_id")
    texts = message_texts(spark, data_dir).join(negative, "msg_id", "left_semi")
    mentions = trends.hashtag_mentions(texts, ["msg_id", "ts"])
    return trends.trending(mentions, TOP_K, WINDOW_SECONDS, SLIDE_SECONDS)


def sentiment_snapshot_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring batch as aligned arrays ordered by msg_id.

    A batch spans 10 seconds of messages, so its arrays grow with the
    message rate of those 10 seconds, not with the table.
    """
    scores = nb_message_scores(spark, data_dir)
    packed = (scores.groupBy("window_end")
              .agg(F.sort_array(F.collect_list(
                  F.struct("msg_id", "text", "p_negative", "is_negative"))).alias("items")))
    return packed.select("window_end", F.col("items.text").alias("texts"),
                         F.col("items.p_negative").alias("p_negative"),
                         F.col("items.is_negative").alias("flags"))


def dashboard_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = read_table(spark, data_dir, "dashboard_polls")
    trend_rows = trending_hashtags(spark, data_dir).select(
        "window_end", F.col("rank").alias("position"), F.col("hashtag").alias("item"),
        F.col("cnt").cast("double").alias("value"))
    scores = nb_message_scores(spark, data_dir)
    sentiment_rows = scores.select(
        "window_end", F.col("msg_id").alias("id"), F.col("text").alias("item"), F.col("p_negative").alias("value"))
    return dashboard.current_view(polls, {"trends": (trend_rows, SLIDE_SECONDS),
                                          "sentiment": (sentiment_rows, SCORING_SECONDS)})
