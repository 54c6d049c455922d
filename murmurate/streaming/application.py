"""The application as a whole: from the raw feed to what its dashboard shows.

``start_publishing`` checks arriving feed lines, sets rejected ones aside with a reason
and publishes the posts that mention a tracked keyword to a topic.
``start_serving`` reads that topic twice: one stream ranks hashtags for a view every
5 seconds, the other scores each post with a saved model. All streams keep their own
checkpoint below the application's folder, so it can be stopped and started again at
any time without losing or doubling a post.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmurate.operators import ingest, trends
from murmurate.sources.batches import make_folder
from murmurate.streaming import jobs, views

SCORING_SECONDS = 10
TOPIC_SCHEMA = "line_id bigint, received_at timestamp, msg_key binary, msg_value binary"


@dataclass(frozen=True)
class Application:
    """Where an application keeps its topic, its tables and its checkpoints."""

    folder: str

    def part(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def checkpoint(self, name: str) -> str:
        return posixpath.join(self.folder, "checkpoints", name)

    @property
    def views(self) -> views.Views:
        return views.Views(self.part("trends"))


def start_publishing(feed_lines: DataFrame, keywords: Sequence[tuple[int, str, str]], app: Application,
                     available_now: bool = False) -> list[StreamingQuery]:
    """Fill the tables ``posts`` and ``quarantine`` and the topic. A message has the time
    its line was received at."""
    posts = ingest.track(ingest.parse_feed(feed_lines), keywords)
    received = posts.select("line_id", "received_at", F.lit(None).cast("binary").alias("msg_key"),
                            F.encode("text", "UTF-8").alias("msg_value"))
    return [jobs.start_feed_ingest(feed_lines, app.part("posts"), app.part("quarantine"), app.checkpoint("ingest"),
                                   available_now),
            jobs.topic_sink(received, app.part("topic"), app.checkpoint("publish"), available_now=available_now)]


def _message_posts(messages: DataFrame) -> DataFrame:
    return messages.select("received_at", F.col("received_at").alias("ts"),
                           F.col("msg_value").cast("string").alias("text"))


def start_serving(spark: SparkSession, model_path: str, app: Application, ticks: DataFrame | None = None,
                  available_now: bool = False) -> list[StreamingQuery]:
    """Publish trends and scores of the topic's messages. ``ticks`` (see ``views.clock``)
    keeps trends going while no message comes."""
    make_folder(spark, app.part("topic"))
    read = lambda: jobs.read_topic(spark, app.part("topic"), schema=TOPIC_SCHEMA)
    messages = read().withColumnsRenamed({"line_id": "msg_id", "received_at": "broker_ts"})
    return [views.start_live_views(read(), app.views, app.checkpoint("trends"), ticks, available_now=available_now,
                                   posts_of=_message_posts),
            jobs.start_scoring(messages, model_path, app.part("scores"), app.checkpoint("scores"), SCORING_SECONDS,
                               available_now)]


def dashboard_states(spark: SparkSession, app: Application) -> DataFrame:
    """What the dashboard has to show at each refresh (``view_at``).

    The ranked hashtags of the view (``labels``, ``counts``), and how many posts of the
    last full scoring window were scored and are strongly negative. Each such window is
    shown until the next one is full.
    """
    shown = F.explode(F.sequence(F.lit(0), F.lit(SCORING_SECONDS - 1), F.lit(app.views.slide)))
    scored = (spark.read.schema(jobs.SCORES_SCHEMA).parquet(app.part("scores"))
              .groupBy("window_end").agg(F.count(F.lit(1)).alias("n_scored"), F.count_if("is_negative").alias("n_negative"))
              .select("*", shown.alias("after"))
              .select(F.timestamp_seconds(F.unix_seconds("window_end") + F.col("after")).alias("window_end"),
                      "n_scored", "n_negative"))
    ranked = trends.pack_ranked(views.read_views(spark, app.views))
    none = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    return ranked.join(scored, "window_end", "full").where("window_end IS NOT NULL").select(
        F.col("window_end").alias("view_at"), none("labels", "string"), none("counts", "bigint"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"), F.coalesce("n_negative", F.lit(0)).alias("n_negative"))
