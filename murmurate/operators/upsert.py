"""Posts keyed by post id, merged from any number of ingest batches.

The state is one row per delivery: the post id, the line id that delivered it,
and what the line says. Merging states keeps one row for each post id and line
id, the smallest if they differ. That is commutative, associative and
idempotent, so the merged table is the same for any division of the lines into
batches, any batch order, and any batch merged again after a replay. The table
shows each post's first delivery (the line with the smallest line id) and counts
its lines; a post may have any number of them, as no row holds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_SCHEMA = ("post_id bigint, line_id bigint, received_at timestamp, author_id bigint, "
                "text string, created_at timestamp")


def post_states(posts: DataFrame) -> DataFrame:
    """The state of a batch of ingested posts (with created_at); posts without
    a post id are not merged."""
    return merge_states(posts.where(F.col("post_id").isNotNull()))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge any collection of states into one row per post and line."""
    said = F.struct("received_at", "author_id", "text", "created_at")
    return (states.groupBy("post_id", "line_id").agg(F.min(said).alias("said"))
            .select("post_id", "line_id", "said.*"))


def posts_table(states: DataFrame) -> DataFrame:
    """The posts table of merged states."""
    first = F.struct("line_id", "received_at", "author_id", "text", "created_at")
    posts = states.groupBy("post_id").agg(F.min(first).alias("first"), F.count("line_id").alias("deliveries"))
    return posts.select(
        "post_id", F.col("first.author_id").alias("author_id"), F.col("first.text").alias("text"),
        F.col("first.created_at").alias("created_at"),
        F.col("first.line_id").alias("first_line_id"),
        F.col("first.received_at").alias("first_received_at"), "deliveries")
