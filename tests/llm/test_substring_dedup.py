"""Copied passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

from murmurate.llm.substring_dedup import copied_passages


def plain_kept(docs, window=50):
    """For each document: words, and the words left."""
    words = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in docs]
    first = {}
    for doc_id, own in words:
        for i in range(len(own) - window + 1):
            if doc_id is not None:
                at = tuple(own[i:i + window])
                first[at] = min(first.get(at, doc_id), doc_id)
    out = []
    for doc_id, own in words:
        gone = {i + k for i in range(len(own) - window + 1) for k in range(window)
                if doc_id is not None and first[tuple(own[i:i + window])] < doc_id}
        out.append((doc_id, len(own), " ".join(word for i, word in enumerate(own) if i not in gone)))
    return out


def test_against_all_windows(documents, odd_texts):
    draw = random.Random(5)
    fresh = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 120, 300)]
    rows = list(enumerate(odd_texts[:-1]))
    for doc_id in range(100, 160):
        parts = [draw.choice([fresh(draw.randrange(30)), draw.choice(passages), draw.choice(passages)[-60:]])
                 for _ in range(4)]
        rows.append((doc_id, draw.choice([" ", "\n"]).join(word for part in parts for word in part)))
    rows += [(200 + i, "same " * 70) for i in range(3)] + [(300, rows[-1][1]), (100, rows[60][1]), (None, rows[30][1])]
    draw.shuffle(rows)
    found = [(row.doc_id, row.n_words, bytes(row.kept).decode()) for row in copied_passages(documents(rows)).collect()]
    key = lambda row: (str(row[0]), *row[1:])
    assert sorted(found, key=key) == sorted(plain_kept(rows), key=key)


def test_factors_name_their_source(documents):
    passage = " ".join(f"p{i}" for i in range(80))
    rows = {row.doc_id: row for row in copied_passages(
        documents([(1, "a b " + passage), (2, passage + " c"), (3, "d e f " + passage + " g")])).collect()}
    assert [tuple(factor) for factor in rows[3].factors] == [(3, 83, 1, 2)]
    assert rows[2].n_removed == 80 and rows[1].n_removed == 0


def test_empty_table(documents):
    assert copied_passages(documents([])).count() == 0
