"""Feed ingest: which raw lines become posts, and why the others do not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from murmurate.functions import feed_json
from murmurate.operators import ingest
from murmurate.sources.tables import FEED_LINES

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# Made-up feed lines covering the dirty cases of a real feed.
LINES = [
    (1, '{"id": 11, "text": "hello #World", "created_at": "Mon Mar 02 01:02:03 +0000 2026"}', None),
    (2, None, feed_json.NULL_PAYLOAD),
    (3, "", feed_json.EMPTY_PAYLOAD),
    (4, '{"id": 12, "text": "cut', feed_json.BAD_JSON),
    (5, "{'id': 13, 'text': 'single quoted'}", feed_json.BAD_JSON),
    (6, '[1, 2]', feed_json.NOT_OBJECT),
    (7, '{"limit": {"track": 5}}', feed_json.NO_TEXT),
    (8, '{"id": 14, "text": null}', feed_json.TEXT_NOT_STRING),
    (9, '{"id": 15, "text": 42}', feed_json.TEXT_NOT_STRING),
    (10, '{"id": 16, "text": "caf\\u00e9 \\ud83d\\ude00"}', None),
    (11, '{"id": 17, "text": "ok"} trailing', feed_json.BAD_JSON),
    (12, '{"id": 18, "text": ""}', None),
    (30, '{"id": 30, "text": "early end"}] junk', feed_json.BAD_JSON),
    (31, '{"id": 31, "text": "two"}, {"id": 32}', feed_json.BAD_JSON),
    (32, '{"id": 32, "text": "first", "text": "last"}', None),
    (33, '{"id": 33, "text": "mark"},190722] [', feed_json.BAD_JSON),
    (13, '"just a string"', feed_json.NOT_OBJECT),
    (14, '  {"id": 19, "text": "padded"}\n', None),
    (15, '{"id": 1.5, "text": {"a": 1}}', feed_json.TEXT_NOT_STRING),
    (16, '{"user": {"text": "nested only"}}', feed_json.NO_TEXT),
]


def _feed(spark):
    rows = [(i, T0 + dt.timedelta(seconds=i), 7, p) for i, p, _ in LINES]
    return spark.createDataFrame(rows, FEED_LINES)


def test_accepted_and_rejected_partition_the_lines(spark):
    feed = _feed(spark)
    posts = {r.line_id: r for r in ingest.parse_feed(feed).collect()}
    rejected = {r.line_id: r.reason for r in ingest.quarantine_feed(feed).collect()}
    assert set(posts) | set(rejected) == {i for i, _, _ in LINES}
    assert not set(posts) & set(rejected)
    for line_id, _, reason in LINES:
        if reason is None:
            assert line_id in posts
        else:
            assert rejected[line_id] == reason, line_id


def test_both_tables_are_written_from_one_parse(spark, tmp_path):
    posts, rejected = ingest.write_feed(_feed(spark), str(tmp_path / "feed"))
    assert sorted(posts.collect()) == sorted(ingest.parse_feed(_feed(spark)).collect())
    assert sorted(rejected.collect()) == sorted(ingest.quarantine_feed(_feed(spark)).collect())


def test_post_fields(spark):
    posts = {r.line_id: r for r in ingest.parse_feed(_feed(spark)).collect()}
    assert posts[1].text == "hello #World" and posts[1].post_id == 11
    assert posts[10].text == "café \U0001F600"
    assert posts[12].text == ""
    assert posts[14].text == "padded"


def test_created_at_parsing(spark):
    df = spark.createDataFrame(
        [("Mon Mar 02 01:02:03 +0000 2026",), ("Mon Mar 02 01:02:03 +0200 2026",),
         ("2026-03-02",), (None,)], "t string")
    got = [r.ts for r in df.select(feed_json.post_time(F.col("t")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 1, 2, 3)
    assert got[1] == dt.datetime(2026, 3, 1, 23, 2, 3)
    assert got[2] is None and got[3] is None


def test_decode_messages_drops_null_and_invalid_utf8(spark):
    rows = [(1, 0, 1, T0, None, "a #b".encode()), (2, 0, 2, T0, None, None),
            (3, 0, 3, T0, None, b"\xff\xfe bad"), (4, 0, 4, T0, None, b"")]
    msgs = spark.createDataFrame(rows, "msg_id long, topic_partition int, msg_offset long, "
                                       "broker_ts timestamp, msg_key binary, msg_value binary")
    got = {r.msg_id: r.text for r in ingest.decode_messages(msgs).collect()}
    assert got == {1: "a #b", 4: ""}
