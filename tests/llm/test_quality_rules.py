"""Quality rules: counts against plain Python, and planted outliers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from murmurate.llm import quality_rules
from murmurate.llm.quality_rules import judge_quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def check_counts(rows, texts):
    for row in rows:
        expected = plain_counts(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected, row.doc_id
        failed = expected["n_words"] < 10 or 100 * expected["n_repeat_words"] > 20 * expected["n_words"]
        assert row.base_failed == failed
        assert not (failed and row.kept)


def test_counts_of_odd_texts(documents, odd_texts):
    texts = dict(enumerate([*odd_texts, "a b c d e f a b c d e f g", "# $ % & | < > * x y z w"]))
    docs = documents([*texts.items(), (8, texts[8])])
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts) + 1
    check_counts(rows, texts)


def test_outliers_of_a_group_go_and_the_rest_stays(documents):
    draw = np.random.default_rng(3)
    vocabulary = ["".join(draw.choice(list("abcdefghij"), draw.integers(3, 9))) for _ in range(3000)]
    rows = [(i, " ".join(draw.choice(vocabulary, draw.integers(60, 200))), "en", None) for i in range(300)]
    rows += [(1000 + i, " ".join("$" * 40 + word for word in draw.choice(vocabulary, 80)), "en", None) for i in range(9)]
    kept = {row.doc_id: row.kept for row in judge_quality(documents(rows)).collect()}
    assert not any(kept[1000 + i] for i in range(9))
    assert sum(kept[i] for i in range(300)) >= 297


def test_small_sources_are_judged_by_their_language_or_by_all(documents, monkeypatch):
    monkeypatch.setattr(quality_rules, "PART_ROWS", 70)
    draw = np.random.default_rng(4)
    vocabulary = ["".join(draw.choice(list("abcdefghij"), draw.integers(3, 9))) for _ in range(3000)]
    sources = [("en", "large")] * 200 + [("en", "small")] * 20 + [("de", "small")] * 5 + [(None, None)]
    rows = [(i, " ".join(draw.choice(vocabulary, draw.integers(60, 200))), *of) for i, of in enumerate(sources)]
    rows += [(1000 + i, " ".join("$" * 40 + word for word in draw.choice(vocabulary, 80)), *of)
             for i, of in enumerate([("en", "small"), ("de", "small"), ("fr", None)])]
    found = judge_quality(documents(rows)).collect()
    assert sorted(row.doc_id for row in found) == [row[0] for row in rows]
    assert all(row.distance is not None for row in found)
    assert not any(row.kept for row in found if row.doc_id >= 1000)
    assert sum(row.kept for row in found) >= len(sources) - 3


def test_few_documents_are_judged_too(documents):
    rows = judge_quality(documents([(i, f"these are ten different words of an invented text {i}") for i in range(3)])).collect()
    assert [(row.distance < 1, row.kept) for row in rows] == [(True, True)] * 3


def test_empty_table(documents):
    assert judge_quality(documents([])).count() == 0
