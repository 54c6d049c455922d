"""Benchmark phrases against a plain search, exact and with gaps."""

from __future__ import annotations

import re

import pytest

from murmurate.llm.decontamination import contamination, find_phrases


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_contamination(docs, items, size=10):
    """For each document: words, words hit, and the items."""
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    lengths = {len(window) for window in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return out


PASSAGE = "The quick-brown FOX jumps over thirteen lazy dogs while the naïve café owner sleeps near 42 boats"


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, PASSAGE), (2, "Short answer: 42"), (3, PASSAGE.lower()), (4, None), (5, ""), (6, "...!"), (None, "x y z")]
    return spark.createDataFrame(rows, "item_id long, text string"), [row for row in rows if row[0] is not None]


def test_windows_against_a_plain_search(documents, odd_texts, items):
    texts = [*odd_texts, PASSAGE, f"before {PASSAGE} after. {PASSAGE}", " ".join(PASSAGE.split()[:9]),
             " ".join(PASSAGE.split()[3:14]), "so, short ANSWER — 42!", "short answer 4 2"]
    rows = [*enumerate(texts), (9, PASSAGE), (9, PASSAGE), (None, PASSAGE), (0, "short answer 42")]
    found = contamination(documents(rows), items[0], 10).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(row) for row in found), key=key) == sorted(plain_contamination(rows, items[1]), key=key)


def test_blocks_give_the_same(spark, documents):
    wanted = spark.createDataFrame([(f"w{i} w{i + 1} w{i + 2}", [str(i)]) for i in range(40)],
                                   "phrase string, items array<string>")
    docs = documents([(i, " ".join(f"w{k}" for k in range(i, i + 6))) for i in range(20)])
    one, many = (sorted(tuple(row) for row in find_phrases(docs, wanted, block_phrases=n).selectExpr(
        "doc_id", "n_words", "array_sort(matches)").collect()) for n in (1000, 7))
    assert one == many
    assert all(len(matches) == 4 for _, _, matches in one)


def test_phrases_with_gaps(spark, documents):
    wanted = spark.createDataFrame([("red green blue", ["1"])], "phrase string, items array<string>")
    texts = ["red green blue", "red and green blue", "red a b green blue", "green red blue", "red green red blue"]
    rows = find_phrases(documents(list(enumerate(texts))), wanted, slop=1).collect()
    assert {row.doc_id for row in rows if row.matches} == {0, 1, 4}


def test_empty_tables(documents, items):
    assert contamination(documents([]), items[0], 10).count() == 0
    row = contamination(documents([(1, "some words")]), items[0].limit(0), 10).first()
    assert tuple(row) == (1, 2, 0, [])
