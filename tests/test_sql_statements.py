"""Each job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from murmurate.plans import corpus_models as cm
from murmurate.plans import topic_trends as tt

CASES = [
    ("message_text_decode", tt.message_text_decode, tt.MESSAGE_TEXT_DECODE_SQL),
    ("hashtag_extract", tt.hashtag_extract, tt.HASHTAG_EXTRACT_SQL),
    ("running_hashtag_totals", tt.running_hashtag_totals, tt.RUNNING_HASHTAG_TOTALS_SQL),
    ("hashtag_top10", tt.hashtag_top10, tt.HASHTAG_TOP10_SQL),
    ("pane_counts", tt.pane_counts, tt.PANE_COUNTS_SQL),
    ("sliding_window_counts", tt.sliding_window_counts, tt.SLIDING_WINDOW_COUNTS_SQL),
    ("scoring_batches", tt.scoring_batches, tt.SCORING_BATCHES_SQL),
    ("trend_entrants", tt.trend_entrants, tt.TREND_ENTRANTS_SQL),
    ("trend_history", tt.trend_history, tt.TREND_HISTORY_SQL),
    ("rising_hashtags", tt.rising_hashtags, tt.RISING_HASHTAGS_SQL),
    ("related_hashtags", tt.related_hashtags, tt.RELATED_HASHTAGS_SQL),
    ("corpus_scan", cm.corpus_scan, cm.CORPUS_SCAN_SQL),
    ("train_validation_split", cm.train_validation_split, cm.TRAIN_VALIDATION_SPLIT_SQL),
    ("label_index", cm.label_index, cm.LABEL_INDEX_SQL),
]


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_statement(spark, data_root, name, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("topic_messages", "train_rows"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(data_dir, table + '.parquet')}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = sorted((tuple(_plain(v) for v in r) for r in result.fetchall()), key=repr)
    df = job(spark, data_dir)
    assert df.columns == columns
    got = sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
