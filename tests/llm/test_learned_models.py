"""Language and toxicity models: accuracy on documents they did not learn from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from murmurate.llm import jobs, language_id, toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "n_chars")
    rows = (jobs.document_languages(spark, folder).where("held_out AND lang_pred != 'und'")
            .join(known, "doc_id").where("lang IS NOT NULL AND n_chars > 100").collect())
    assert len(rows) > 100
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.9 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_dictionaries_learn_from_all_of_each_text(documents):
    words = [a + b for a in "бвгджзклмн" for b in ("арбуз", "огонь", "улица")]
    rows = [(i, "всем привет " * 200 + f"{word} " * 300, "ru", None) for i, word in enumerate(words)]
    learned = language_id.fit_dictionaries(documents(rows), len(rows), 1000 * len(rows))["ru"]
    assert len(learned) <= 1000 * len(rows)
    assert all(word in learned.decode() for word in ["привет", *words])
    again = language_id.fit_dictionaries(documents([(1, *row[1:]) for row in rows]), 10, 10_000)["ru"]
    assert len(again) <= 10_000 and all(word in again.decode() for word in words)


def test_languages_of_odd_texts(spark, documents, odd_texts):
    identify = language_id.language_identifier(spark, {"en": b"the lorem word ipsum", "cs": "žluťoučký kůň".encode()})
    found = documents(list(enumerate(odd_texts))).select("text", identify("text").alias("found")).collect()
    for row in found:
        assert (row.found.lang == "und") == (not any(map(str.isalpha, row.text or "")))
    assert language_id.fit_dictionaries(documents([])) == {}
    nothing = language_id.language_identifier(spark, {})
    assert documents([(1, "word")]).select(nothing("text").lang).first()[0] == "und"


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [row.score for row in rows if row.toxic]
    clean = [row.score for row in rows if not row.toxic]
    ahead = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert ahead >= 0.9
    assert sum(score >= toxicity.BOUNDARY for score in clean) <= 0.05 * len(clean)


def test_toxicity_without_examples(spark, documents, odd_texts):
    docs = documents(list(enumerate(odd_texts)))
    model = toxicity.fit(docs.where(F.lit(False)), docs, 0.1)
    assert {row[0] for row in docs.select(toxicity.toxicity_scorer(spark, model)("text")).collect()} == {0.0}
