"""The corpus CSV round trip keeps every text exactly."""

from __future__ import annotations

import os

import pytest

from murmurate.plans import corpus_models
from murmurate.sources import corpus_csv
from murmurate.sources.tables import TRAIN_ROWS

# Made-up corpus rows with the characters that break naive CSV handling.
TEXTS = ['plain', 'a, "quoted" phrase', '  lead and trail  ', 'tab\there', 'two\nlines',
         'cr\r\nlf', '"', '""', '', None, 'café Ã© 日本 😀', '\\"backslash', ' ', ',', 'end\\']


def test_odd_texts_survive(spark, tmp_path):
    rows = spark.createDataFrame(
        [(i, 4 if i % 2 else 0, 100 + i, "Tue Aug 12 03:04:05 PDT 2025", "NO_QUERY", f"u{i}", t)
         for i, t in enumerate(TEXTS)], TRAIN_ROWS)
    path = str(tmp_path / "csv")
    corpus_csv.write_corpus_csv(rows.repartition(3), path)
    back = corpus_csv.corpus_pairs(corpus_csv.read_corpus_csv(spark, path))
    got = sorted((r["class"], r.text) for r in back.collect())
    expected = sorted((4 if i % 2 else 0, t or "") for i, t in enumerate(TEXTS))
    assert got == expected


def test_roundtrip_equals_corpus_scan(spark, sf0001):
    a = corpus_models.corpus_csv_roundtrip(spark, sf0001)
    b = corpus_models.corpus_scan(spark, sf0001).select("class", "text")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_odd_tables_roundtrip(spark, odd_dir):
    if not os.path.isdir(odd_dir):
        pytest.skip("there are no odd tables beside the test data")
    a = corpus_models.corpus_csv_roundtrip(spark, odd_dir)
    b = corpus_models.corpus_scan(spark, odd_dir).select("class", "text")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
