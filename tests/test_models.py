"""Sentiment recipes: the fitted naive Bayes model against its parameters
computed as plain aggregations, the save/load round trip, and accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel

from murmurate.operators import sentiment as sm
from murmurate.plans import corpus_models as cm


def test_nb_parameters_equal_fitted_model(spark, sf0001):
    model, _ = cm.fit_recipe(spark, sf0001, "naive_bayes")
    nb = model.stages[-1]
    vocab = sm.vocabulary(model)
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    rows = cm.nb_model_params(spark, sf0001).collect()
    assert len(rows) == 2 * len(vocab)
    for r in rows:
        label = int(r.label)
        assert r.term == vocab[r.term_index]
        assert math.isclose(math.log(r.prior), pi[label], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(math.log(r.likelihood), theta[label][r.term_index],
                            rel_tol=1e-9, abs_tol=1e-12)


def test_saved_model_scores_like_the_one_in_memory(spark, sf0001):
    out = cm.model_save_load_roundtrip(spark, sf0001)
    model, rows = cm.fit_recipe(spark, sf0001, "naive_bayes")
    direct = cm._scores(model, rows.where("split = 'validation'")).select(
        "row_no", "p_negative", "prediction")
    assert out.exceptAll(direct).count() == 0 and direct.exceptAll(out).count() == 0


def test_training_reports_both_splits(spark, sf0001):
    acc = {r.split: r for r in cm.train_naive_bayes_model(spark, sf0001).collect()}
    assert set(acc) == {"train", "validation"}
    total = spark.read.parquet(f"{sf0001}/train_rows.parquet").count()
    assert acc["train"].n + acc["validation"].n == total
    assert acc["train"].accuracy > 0.5


def test_given_rows_are_worked_out_once(spark, sf0001):
    from pyspark.sql import functions as F

    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text_of(text):
        worked_out.add(1)
        return text

    rows = cm.corpus(spark, sf0001)
    given = rows.withColumn("text", text_of("text"))
    found = cm.train_job(spark, sf0001, "naive_bayes", model_name="given_rows", rows=given)
    assert worked_out.value == rows.count()
    assert sorted(found.collect()) == sorted(cm.train_naive_bayes_model(spark, sf0001).collect())
    assert not given.is_cached


def test_long_form_features_equal_fitted_stages(spark, sf0001):
    from pyspark.ml.feature import IDFModel
    from pyspark.sql import functions as F

    model, rows = cm.fit_recipe(spark, sf0001, "naive_bayes")
    cv = next(s for s in model.stages if isinstance(s, PipelineModel)).stages[0]
    idf_model = next(s for s in model.stages if isinstance(s, IDFModel))
    vocab = (cm.vocabulary(spark, sf0001).where((F.col("recipe") == "naive_bayes") & (F.col("n") == 1))
             .orderBy("term_index").collect())
    assert [r.term for r in vocab] == list(cv.vocabulary)
    idf = {r.term_index: r.idf for r in cm.idf_weights(spark, sf0001)
           .where(F.col("recipe") == "naive_bayes").collect()}
    fitted = idf_model.idf.toArray()
    assert len(idf) == len(fitted)
    for i, v in idf.items():
        assert math.isclose(v, fitted[i], rel_tol=1e-9, abs_tol=1e-12)
    # Per-row counts against the fitted vectorizer applied to the same rows.
    tokenize, drop_stop_words = model.stages[0], model.stages[1]
    tf = cv.transform(drop_stop_words.transform(tokenize.transform(rows)))
    vectors = {r.row_no: r.tf_1 for r in tf.select("row_no", "tf_1").collect()}
    counts = {}
    for r in cm.term_counts(spark, sf0001).collect():
        counts.setdefault(r.row_no, {})[r.term_index] = r.tf
    for row_no, vec in vectors.items():
        expected = {int(i): int(v) for i, v in zip(vec.indices, vec.values)}
        assert counts.get(row_no, {}) == expected


def test_labels_do_not_depend_on_the_classes_present(spark):
    index = sm.label_indexer()
    positive = spark.createDataFrame([(4,)], "class int")
    assert [row.label for row in index.transform(positive).collect()] == [1.0]
    with pytest.raises(Exception, match="(?i)unseen label"):
        index.transform(spark.createDataFrame([(0,), (2,)], "class int")).collect()


def test_saved_model_serves_until_the_corpus_changes(spark, sf0001, tmp_path, monkeypatch):
    recipe, rows = cm.recipes(spark, sf0001)["naive_bayes"], cm.corpus(spark, sf0001)
    path = str(tmp_path / "model")
    fits = []
    fit = sm.fit
    monkeypatch.setattr(sm, "fit", lambda *args: fits.append(1) or fit(*args))
    assert sm.serving_model(path, rows, recipe)[1]
    assert not sm.serving_model(path, rows.orderBy("text"), recipe)[1]
    assert len(fits) == 1
    first = rows.agg({"row_no": "min"}).first()[0]
    assert sm.serving_model(path, rows.where(rows.row_no != first), recipe)[1]
    assert sm.serving_model(path, rows, recipe)[1]  # the model of the smaller corpus took the place
    (tmp_path / "model" / "corpus" / "_SUCCESS").unlink()  # as if saving had been cut short
    assert sm.serving_model(path, rows, recipe)[1]


def test_views_train_once(spark, sf0001, monkeypatch):
    from murmurate.plans import sentiment_views as sv

    sv.negative_share_per_window(spark, sf0001).count()
    monkeypatch.setattr(sm, "fit", None)
    assert sv.negative_share_per_window(spark, sf0001).count() > 0
    assert cm.nb_scores(spark, sf0001).count() > 0


def test_classifier_reads_kept_term_counts(spark, monkeypatch):
    rows = spark.createDataFrame([(0, "so bad"), (4, "so good")], "class int, text string")
    read, fit = [], sm.NaiveBayes.fit
    monkeypatch.setattr(sm.NaiveBayes, "fit", lambda stage, df: read.append(
        df._jdf.queryExecution().withCachedData().toString()) or fit(stage, df))
    sm.fit(sm.Recipe("small"), rows)
    (plan,) = read
    assert "tf_1#" in plan.split("InMemoryRelation [")[1].split("]")[0]
