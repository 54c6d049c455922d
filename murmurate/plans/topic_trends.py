"""Hashtag jobs over the post topic: extraction, totals, panes, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from murmurate.functions.text import hashtags_of
from murmurate.operators import approx, ingest, tag_history, trends
from murmurate.sources.tables import read_table

# The trend job: 600 s windows every 5 s, top 10 tags per window.
WINDOW_SECONDS = 600
SLIDE_SECONDS = 5
TOP_K = 10


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """msg_id, ts, text of every decodable topic message."""
    return ingest.decode_messages(read_table(spark, data_dir, "topic_messages"))


def message_text_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_texts(spark, data_dir)


def hashtag_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hashtag_pieces(message_texts(spark, data_dir), ["msg_id"])


def topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """msg_id, ts, hashtag: one row per mention."""
    return trends.hashtag_mentions(message_texts(spark, data_dir), ["msg_id", "ts"])


def running_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.tag_totals(topic_mentions(spark, data_dir))


def hashtag_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_k_overall(running_hashtag_totals(spark, data_dir), TOP_K)


def pane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.pane_counts(topic_mentions(spark, data_dir), SLIDE_SECONDS).select(
        "pane_start", "hashtag", "cnt")


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.window_counts(topic_mentions(spark, data_dir), WINDOW_SECONDS, SLIDE_SECONDS)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trending(topic_mentions(spark, data_dir), TOP_K, WINDOW_SECONDS, SLIDE_SECONDS)


def trend_snapshot_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.pack_ranked(trending_hashtags(spark, data_dir))


def trend_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.entrants(trending_hashtags(spark, data_dir), SLIDE_SECONDS)


def trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stay of a hashtag in the top 10."""
    return tag_history.stays(trending_hashtags(spark, data_dir), SLIDE_SECONDS)


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 hashtags furthest above their count of the hour before, every 5 seconds."""
    return tag_history.rising(pane_counts(spark, data_dir), TOP_K, WINDOW_SECONDS, SLIDE_SECONDS)


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hashtag the 5 others most closely tied to it by common messages."""
    tags = F.array_distinct(hashtags_of(F.col("text")))
    return tag_history.related(message_texts(spark, data_dir).select(tags.alias("tags")))


def scoring_batches(spark: SparkSession, data_dir: str, batch_seconds: int = 10) -> DataFrame:
    """Each scorable message (lower-cased, non-empty) with its batch end."""
    from murmurate.operators.sentiment import scoring_input
    return scoring_input(message_texts(spark, data_dir), batch_seconds)


# DuckDB statements over the topic_messages table, used by the tests as an
# independent check of the jobs above (the sliding windows without panes).
# DuckDB's lower() maps U+0130 (dotted capital I) to a plain i; the full
# Unicode lower-case mapping that Spark applies is i followed by U+0307.
_LOWER_W = "lower(replace(w, chr(304), 'i' || chr(775)))"
_LOWER_TEXT = "lower(replace(text, chr(304), 'i' || chr(775)))"

_MESSAGES = r"""
msg AS (
  SELECT * FROM (SELECT msg_id, broker_ts AS ts, try(decode(msg_value)) AS text
  FROM topic_messages WHERE msg_value IS NOT NULL) WHERE text IS NOT NULL),
mentions AS (
  SELECT * FROM (SELECT msg_id, ts, unnest(string_split(text, ' ')) AS w,
                        unnest(range(0, len(string_split(text, ' ')))) AS pos FROM msg)
  WHERE starts_with(w, '#') AND length(w) > 1)"""

MESSAGE_TEXT_DECODE_SQL = "WITH" + _MESSAGES + "\nSELECT msg_id, ts, text FROM msg"

HASHTAG_EXTRACT_SQL = ("WITH" + _MESSAGES +
                       "\nSELECT msg_id, CAST(pos AS INT) AS pos, " + _LOWER_W + " AS hashtag FROM mentions")

RUNNING_HASHTAG_TOTALS_SQL = ("WITH" + _MESSAGES +
                              "\nSELECT " + _LOWER_W + " AS hashtag, count(*) AS cnt FROM mentions GROUP BY 1")

HASHTAG_TOP10_SQL = "WITH" + _MESSAGES + """,
totals AS (SELECT """ + _LOWER_W + r""" AS hashtag, count(*) AS cnt FROM mentions GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, hashtag) AS INT) AS rank, hashtag, cnt
FROM totals QUALIFY rank <= 10
"""

PANE_COUNTS_SQL = "WITH" + _MESSAGES + """
SELECT make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS pane_start, """ + _LOWER_W + r""" AS hashtag,
       count(*) AS cnt
FROM mentions GROUP BY 1, 2
"""

SLIDING_WINDOW_COUNTS_SQL = "WITH" + _MESSAGES + """,
panes AS (SELECT epoch_us(ts) // 5000000 AS pane, """ + _LOWER_W + r""" AS hashtag, count(*) AS n
          FROM mentions GROUP BY 1, 2)
SELECT make_timestamp((pane + i) * 5000000) AS window_end, hashtag, CAST(sum(n) AS BIGINT) AS cnt
FROM panes, range(1, 121) r(i) GROUP BY 1, 2
"""

SCORING_BATCHES_SQL = "WITH" + _MESSAGES + """
SELECT msg_id, make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS window_end,
       """ + _LOWER_TEXT + r""" AS text
FROM msg WHERE length(text) > 0
"""

TRENDING_HASHTAGS_SQL = r"""
WITH msg AS (
  SELECT * FROM (SELECT msg_id, broker_ts AS ts, try(decode(msg_value)) AS text
  FROM topic_messages) WHERE text IS NOT NULL),
tok AS (
  SELECT epoch_us(ts) // 5000000 AS pane, unnest(string_split(text, ' ')) AS w FROM msg),
panes AS (
  SELECT pane, """ + _LOWER_W + r""" AS hashtag, count(*) AS n
  FROM tok WHERE starts_with(w, '#') AND length(w) > 1 GROUP BY 1, 2),
win AS (
  SELECT make_timestamp((pane + i) * 5000000) AS window_end, hashtag, CAST(sum(n) AS BIGINT) AS cnt
  FROM panes, range(1, 121) r(i) GROUP BY 1, 2)
SELECT window_end, CAST(row_number() OVER (
  PARTITION BY window_end ORDER BY cnt DESC, hashtag) AS INT) AS rank, hashtag, cnt
FROM win QUALIFY rank <= 10
"""

TREND_ENTRANTS_SQL = r"""
WITH ranked AS (""" + TRENDING_HASHTAGS_SQL + r""")
SELECT r.window_end, r.hashtag, r.rank, r.cnt FROM ranked r
WHERE NOT EXISTS (SELECT 1 FROM ranked p WHERE p.hashtag = r.hashtag
                  AND p.window_end = r.window_end - INTERVAL 5 SECOND)
"""

TREND_HISTORY_SQL = r"""
WITH ranked AS (""" + TRENDING_HASHTAGS_SQL + r"""),
runs AS (SELECT *, epoch_us(window_end) // 5000000 - row_number() OVER (
           PARTITION BY hashtag ORDER BY window_end) AS run FROM ranked)
SELECT hashtag, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       min(rank) AS best_rank, max(cnt) AS peak_cnt,
       (array_agg(window_end ORDER BY cnt DESC, window_end))[1] AS peak_at
FROM runs GROUP BY hashtag, run
"""

RISING_HASHTAGS_SQL = "WITH" + _MESSAGES + """,
panes AS (SELECT epoch_us(ts) // 5000000 AS pane, """ + _LOWER_W + r""" AS hashtag, count(*) AS n
          FROM mentions GROUP BY 1, 2),
parts AS (SELECT pane + i AS e, hashtag, n AS now, 0 AS past FROM panes, range(1, 121) r(i)
          UNION ALL SELECT pane + i, hashtag, 0, n FROM panes, range(121, 841) r(i)),
sums AS (SELECT e, hashtag, CAST(sum(now) AS BIGINT) AS cnt, sum(past) / 6 AS usual_cnt FROM parts GROUP BY 1, 2),
rises AS (SELECT *, round((cnt - usual_cnt) / sqrt(usual_cnt + 1), 6) AS rise FROM sums
          WHERE e >= (SELECT min(pane) FROM panes) + 840)
SELECT make_timestamp(e * 5000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY e ORDER BY rise DESC, hashtag) AS INT) AS rank, hashtag, cnt, usual_cnt, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10
"""

RELATED_HASHTAGS_SQL = "WITH" + _MESSAGES + """,
tags AS (SELECT DISTINCT msg_id, """ + _LOWER_W + r""" AS tag FROM mentions),
totals AS (SELECT tag, count(*) AS n FROM tags GROUP BY 1),
pairs AS (SELECT a.tag AS a, b.tag AS b, count(*) AS n_both
          FROM tags a JOIN tags b ON a.msg_id = b.msg_id AND a.tag != b.tag GROUP BY 1, 2),
known AS (SELECT a, b, n_both, n_both / (x.n + y.n - n_both) AS similarity
          FROM pairs JOIN totals x ON x.tag = a JOIN totals y ON y.tag = b)
SELECT a AS hashtag, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INT) AS rank,
       b AS related, n_both, similarity
FROM known QUALIFY rank <= 5
"""


def heavy_hitter_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(topic_mentions(spark, data_dir), share=0.01)


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_trending(topic_mentions(spark, data_dir), TOP_K, WINDOW_SECONDS, SLIDE_SECONDS)


def approx_distinct_hashtags_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_per_window(topic_mentions(spark, data_dir), WINDOW_SECONDS, SLIDE_SECONDS)
