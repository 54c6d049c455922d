"""Text features: hashed term counts, tokens, split and the blocklist stage."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from murmurate.operators import features as fx
from murmurate.plans import corpus_models as cm
from murmurate.sources.tables import MODEL_RECIPES, TRAIN_ROWS


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86_32, written out for the test."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(k: int) -> int:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        h ^= mix(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    if len(data) > n:
        h ^= mix(int.from_bytes(data[n:], "little"))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_match_murmur3(spark):
    docs = [["a", "ab", "abc", "abcd", "abcde", "a"], ["café", "日本語", "😀x", "http:", "#tag,"], []]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "row_no long, terms array<string>")
    got = {(r.row_no, r.bucket): r.tf for r in fx.hashed_counts(rows, "terms", ["row_no"]).collect()}
    expected = Counter()
    for i, d in enumerate(docs):
        for t in d:
            expected[(i, murmur3_32(t.encode("utf-8")) % 65536)] += 1
    assert got == dict(expected)


def test_tokenizer_splits_at_each_white_space(spark):
    texts = ["Hello  World", " lead\ttab\nnew ", "", "ÇA İ"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row_no long, text string")
    got = {r.row_no: r.tokens for r in fx.tokenizer().transform(rows).collect()}
    assert got[0] == ["hello", "", "world"]
    assert got[1] == ["", "lead", "tab", "new"]


def test_split_is_deterministic_and_near_80_percent(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "row_no")
    a = fx.with_split(ids).groupBy("split").count().collect()
    b = fx.with_split(ids.repartition(7)).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    train = {r.split: r["count"] for r in a}["train"]
    assert 15600 < train < 16400


def test_blocklist_drops_rows_with_exact_token(spark):
    rows = spark.createDataFrame(
        [(1, "see http: cut"), (2, "see http://x.y"), (3, "HTTP: caps"), (4, "nohttp:")],
        "row_no long, text string")
    kept = fx.TokenBlocklist(inputCol="text", blocked=["http:"]).transform(rows)
    assert sorted(r.row_no for r in kept.collect()) == [2, 4]
    assert kept.where(F.col("row_no") == 2).count() == 1


def test_only_the_vocabulary_is_sent_to_the_driver(spark, monkeypatch):
    rows = spark.createDataFrame([(["b", "a", "b"],), (["c", "a", "d"],), (["d", "e"],)], "terms array<string>").repartition(3)
    collected = []
    plain = type(rows).toPandas
    monkeypatch.setattr(type(rows), "toPandas", lambda df: collected.append(df) or plain(df))
    model = fx.RankedVocabularies(inputCols=["terms"], outputCols=["tf"], vocabSize=3).fit(rows)
    assert model.stages[0].vocabulary == ["a", "b", "d"]
    # As the last step, this operator collects the best terms of every task.
    (last,) = [df._jdf.queryExecution().sparkPlan().nodeName() for df in collected]
    assert last != "TakeOrderedAndProject"


def test_terms_of_several_lists_are_counted_in_compiled_code(spark):
    rows = spark.createDataFrame([(["a", "b", "a"], ["a b", "b a"]), ([], ["a b"]), (["b"], [])],
                                 "one array<string>, two array<string>")
    totals = fx.term_totals(rows, ["one", "two"])
    assert sorted(map(tuple, totals.collect())) == [(0, "a", 2), (0, "b", 2), (1, "a b", 2), (1, "b a", 1)]
    # Functions of single terms are interpreted, term by term.
    assert "lambdafunction" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_assembled_features_shuffle_indices_of_known_terms_only(spark, tmp_path):
    # Two rows have one number; their terms count together.
    texts = [(i, f"a b{i % 3} a") for i in range(20)] + [(3, "a b1 c"), (20, ""), (21, None), (22, "x")]
    spark.createDataFrame([(i, 0, i, "", "", "", text) for i, text in texts], TRAIN_ROWS).write.parquet(
        f"{tmp_path}/train_rows.parquet")
    spark.createDataFrame([("ngrams", 2, 3, 5, False, "logistic")], MODEL_RECIPES).write.parquet(
        f"{tmp_path}/model_recipes.parquet")
    found = cm.assembled_features(spark, str(tmp_path))

    train = {r.row_no for r in cm.train_validation_split(spark, str(tmp_path)).where("split = 'train'").collect()}
    n_train = sum(i in train for i, _ in texts)
    expected, offset = Counter(), 0
    for n in (1, 2):
        grams = []
        for i, text in texts:
            tokens = (text or "").split(" ")
            grams.append((i, [" ".join(tokens[k:k + n]) for k in range(len(tokens) - n + 1)]))
        totals = Counter(t for i, terms in grams if i in train for t in terms)
        kept = sorted(totals, key=lambda t: (-totals[t], t))[:3]
        in_rows = Counter(t for i, terms in grams if i in train for t in set(terms))
        for i, terms in grams:
            for t in (t for t in terms if t in kept):
                idf = math.log((n_train + 1) / (in_rows[t] + 1)) if in_rows[t] >= 5 else 0.0
                expected[i, offset + kept.index(t)] += idf
        offset += len(kept)
    rows = found.collect()
    assert len(rows) == len(expected)
    assert {(r.row_no, r.feature_index): r.weight for r in rows} == pytest.approx(dict(expected))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row_no" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "term#" in line]
