"""SimHash groups against a comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from murmurate.llm.simhash import close_pairs, near_duplicates


def plain_fingerprint(text, size=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(docs, distance=2):
    """(doc_id, fingerprint, smallest id reachable) of each document."""
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text in docs]
    root = {value: value for _, value in prints}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    values = list(root)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    first = {}
    for doc_id, value in prints:
        first[find(value)] = min(first.get(find(value), doc_id), doc_id)
    return [(doc_id, value, first[find(value)]) for doc_id, value in prints]


def test_groups_against_all_pairs(documents, odd_texts):
    draw = random.Random(1)
    base = [[f"w{draw.randrange(10**5)}" for _ in range(400)] for _ in range(6)]
    texts = [*odd_texts]
    for _ in range(80):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(400)] = "Changed"
        texts.append(" ".join(words))
    rows = [(i * 3 % 101, text) for i, text in enumerate(texts)]
    rows.append(rows[20])
    found = [(row.doc_id, row.fingerprint % (1 << 64), row.component_id)
             for row in near_duplicates(documents(rows), 3, 2).collect()]
    assert sorted(found) == sorted(plain_groups(rows))


@pytest.mark.parametrize("distance, segments", [(0, 2), (2, 2), (3, 2), (3, 4), (4, 3), (1, 3)])
def test_no_pair_is_missed(spark, distance, segments):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) - (1 << 63) for _ in range(20)}
    for value in list(values):
        for _ in range(6):
            near = value % (1 << 64)
            for bit in draw.sample(range(64), draw.randrange(1, 6)):
                near ^= 1 << bit
            values.add(near - (1 << 64) if near >> 63 else near)
    table = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = {tuple(row) for row in close_pairs(table, distance, segments).collect()}
    assert found == {(a, b) for a in values for b in values
                     if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_null_ids_and_an_empty_table(documents):
    rows = near_duplicates(documents([(None, "a b c d"), (5, "a b c d"), (None, "x")]), 3, 2).collect()
    assert sorted((str(row.doc_id), row.component_id) for row in rows if row.component_id) == [("5", 5), ("None", 5)]
    assert near_duplicates(documents([]), 3, 2).count() == 0
