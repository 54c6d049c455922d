"""Feed ingest: validate raw JSON lines, keep tracked posts, decode messages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurate.functions.feed_json import let, parsed_payload, post_time
from murmurate.functions.text import decode_utf8, encode_utf8, keyword_regex

POST_COLUMNS = ["line_id", "received_at", "author_id", "post_id", "text"]


def checked_lines(feed_lines: DataFrame) -> DataFrame:
    """Every feed line with its parse result; one pass of the JSON parser.

    Columns: the line's own columns (without the payload) plus ``reason``
    (null when accepted), ``text``, ``post_id`` and ``created_at``.
    """
    # A repeated member name is valid JSON; the last one counts.
    feed_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = feed_lines.select(
        "line_id", "received_at", "author_id",
        parsed_payload(F.col("payload")).alias("p"))
    return parsed.select(
        "line_id", "received_at", "author_id",
        F.col("p.reason").alias("reason"),
        F.col("p.post_id").alias("post_id"),
        F.col("p.text").alias("text"),
        post_time(F.col("p.created_at_text")).alias("created_at"))


def _where_parsed(checked: DataFrame, keep, columns: list[str]) -> DataFrame:
    """Rows of ``checked`` whose parse result passes ``keep``, selected by a
    generator over the computed row.

    A filter on a column computed by a projection is pushed below it with a
    copy of the expression, which would run the JSON parser twice per line;
    a generator reads the projected row as it is.
    """
    fields = columns if "reason" in columns else ["reason", *columns]
    row = F.struct(*[F.col(c) for c in fields])
    return checked.select(F.inline(F.filter(F.array(row), keep))).select(*columns)


def accepted_posts(checked: DataFrame) -> DataFrame:
    """The posts table: lines whose payload is a JSON object with string text."""
    return _where_parsed(checked, lambda r: r["reason"].isNull(), POST_COLUMNS)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The quarantine table: every other line, with the first failed check."""
    return _where_parsed(checked, lambda r: r["reason"].isNotNull(),
                         ["line_id", "received_at", "reason"])


def accepted_posts_with_time(feed_lines: DataFrame) -> DataFrame:
    """Posts with their parsed ``created_at`` as well."""
    return _where_parsed(checked_lines(feed_lines), lambda r: r["reason"].isNull(),
                         POST_COLUMNS + ["created_at"])


def write_feed(feed_lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Write posts and rejected lines from one parse of the feed; returns both tables.

    Every line goes to one of two parts of ``table``: ``is_post=true`` or ``false``.
    """
    checked = checked_lines(feed_lines).withColumn("is_post", F.col("reason").isNull())
    checked.write.partitionBy("is_post").parquet(table)
    lines = feed_lines.sparkSession.read.schema(checked.schema).parquet(table)
    return (lines.where("is_post").select(*POST_COLUMNS),
            lines.where("NOT is_post").select("line_id", "received_at", "reason"))


def parse_feed(feed_lines: DataFrame) -> DataFrame:
    """Posts from raw feed lines (redeliveries kept as their own rows)."""
    return accepted_posts(checked_lines(feed_lines))


def quarantine_feed(feed_lines: DataFrame) -> DataFrame:
    """Rejected feed lines with their reasons."""
    return rejected_lines(checked_lines(feed_lines))


def active_keywords(tracked_keywords: DataFrame) -> list[tuple[int, str, str]]:
    """(keyword_id, keyword, lower-cased keyword) of the active keywords.

    The keyword list is a small configuration table; it is read once so that
    each keyword becomes a constant regex instead of a join with every post.
    """
    rows = (tracked_keywords.where(F.col("active") & F.col("keyword").isNotNull())
            .select("keyword_id", "keyword", F.lower("keyword").alias("lowered"))
            .orderBy("keyword_id").collect())
    return [(r.keyword_id, r.keyword, r.lowered) for r in rows]


def _mentions(lowered: Column, keywords: Iterable[str]) -> Column:
    """Whether a lower-cased text holds any of the keywords as a whole word.

    Few texts hold one at all, and a plain search tells that much faster than the pattern.
    """
    keywords = [keyword for keyword in keywords if keyword]
    found = reduce(Column.__or__, (F.contains(lowered, F.lit(keyword)) for keyword in keywords), F.lit(False))
    return found & F.regexp_like(lowered, F.lit(keyword_regex(keywords)))


def track(posts: DataFrame, keywords: Sequence[tuple[int, str, str]],
          text_col: str = "text") -> DataFrame:
    """Keep posts whose text holds any active keyword as a whole word,
    ignoring case on both sides."""
    return posts.where(let(F.lower(text_col), lambda text: _mentions(text, (k[2] for k in keywords))))


def keyword_hits(posts: DataFrame, keywords: Sequence[tuple[int, str, str]],
                 keep: Sequence[str] = ("line_id",), text_col: str = "text") -> DataFrame:
    """One row per post and active keyword that it mentions.

    Each keyword is tested by its own constant pattern inside one projection,
    so no join or pairing with the keyword table is needed.
    """
    def hits(text: Column) -> Column:
        found = [F.when(_mentions(text, [low]), F.struct(F.lit(kid).cast("bigint").alias("keyword_id"),
                                                         F.lit(kw).alias("keyword"))) for kid, kw, low in keywords]
        none = F.array().cast("array<struct<keyword_id:bigint,keyword:string>>")
        return F.array_compact(F.array(*found)) if found else none

    return (posts.select(*keep, F.explode(let(F.lower(text_col), hits)).alias("k"))
            .select(*keep, "k.keyword_id", "k.keyword"))


def publish_messages(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Topic messages of posts: no key, the text as UTF-8 bytes."""
    return posts.select(
        "line_id",
        F.lit(None).cast("binary").alias("msg_key"),
        encode_utf8(F.col(text_col)).alias("msg_value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Post texts of topic messages; null and invalid UTF-8 values dropped.

    Columns: ``msg_id``, ``ts`` (broker time), ``text``.
    """
    return (messages.where(F.col("msg_value").isNotNull())
            .select("msg_id", F.col("broker_ts").alias("ts"),
                    decode_utf8(F.col("msg_value")).alias("text"))
            .where(F.col("text").isNotNull()))
