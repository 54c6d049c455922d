"""Model reports against direct counts and the models' own scores."""

from __future__ import annotations

import math
import random
import threading

import pytest
from pyspark.sql import functions as F

from murmurate.operators import sentiment as sm
from murmurate.plans import corpus_models as cm
from murmurate.plans import model_reports as reports
from murmurate.plans.sentiment_views import nb_message_scores


def test_thresholds_equal_direct_counts(spark):
    rng = random.Random(3)
    rows = [(name, rng.random() < 0.5, rng.choice([0.0, 1.0, 0.9, 0.07, 0.28999, 0.29001, rng.random()]))
            for name in ("one", "two") for _ in range(300)] + [("none", False, 0.5)]
    found = reports.threshold_counts(spark.createDataFrame(rows, "recipe string, is_first boolean, p_negative double"))
    found = {(row.recipe, round(row.threshold * 100)): row for row in found.collect()}
    assert len(found) == 300
    for (name, at), row in found.items():
        mine = [(first, round(p, 5)) for recipe, first, p in rows if recipe == name]
        flagged = [first for first, p in mine if round(p * 1e5) > at * 1000]
        positives = sum(first for first, _ in mine)
        assert row.n_flagged == len(flagged)
        assert row.precision == (pytest.approx(sum(flagged) / len(flagged)) if flagged else None)
        assert row.recall == (pytest.approx(sum(flagged) / positives) if positives else None)


def test_report_of_the_saved_models(spark, sf0001):
    rows = reports.flag_threshold_report(spark, sf0001).collect()
    assert len(rows) == 300
    nb = cm.nb_scores(spark, sf0001).where("split = 'validation'")
    at_90 = next(row for row in rows if row.recipe == "naive_bayes" and row.threshold == 0.9)
    assert at_90.n_flagged == nb.where(F.round("p_negative", 5) > 0.9).count()


def test_models_are_trained_side_by_side(spark, sf0001, monkeypatch):
    all_three = threading.Barrier(3)

    def train(spark, data_dir, name):
        all_three.wait(timeout=60)
        return f"model of {name}"

    monkeypatch.setattr(cm, "serving_model", train)
    assert cm.serving_models(spark, sf0001) == {
        name: f"model of {name}" for name in ("lr", "naive_bayes", "ngrams")}


def test_terms_add_up_to_the_score(spark, sf0001):
    model = cm.serving_model(spark, sf0001, "naive_bayes")
    flagged = nb_message_scores(spark, sf0001).where("is_negative")
    every = reports.flag_reasons(flagged, model, k=10**6)
    scores = sm.score(model, flagged.select("msg_id", "text"), ["msg_id"]).collect()
    # Terms that speak for the other label are left out, so compare with all of them.
    pushes = {row.term: row.push for row in reports.term_pushes(model).collect()}
    tokens = {row.msg_id: row.terms for row in model.stages[1].transform(
        model.stages[0].transform(flagged.select("msg_id", "text"))).collect()}
    prior = model.stages[-1].pi[0] - model.stages[-1].pi[1]
    for row in scores:
        total = prior + sum(pushes.get(term, 0.0) for term in tokens[row.msg_id])
        assert 1 / (1 + math.exp(-total)) == pytest.approx(row.p_negative, abs=1e-9)
    expected = {}
    for msg_id, terms in tokens.items():
        sums = {term: round(terms.count(term) * pushes[term], 6) for term in set(terms) if term in pushes}
        expected[msg_id] = sorted(((-push, term) for term, push in sums.items() if push > 0))
    found = {}
    for row in every.orderBy("msg_id", "rank").collect():
        found.setdefault(row.msg_id, []).append((pytest.approx(-row.push, abs=2e-6), row.term))
        assert row.rank == len(found[row.msg_id])
    assert {key: [term for _, term in value] for key, value in found.items()} == {
        key: [term for _, term in value] for key, value in expected.items() if value}
    top = reports.negative_flag_reasons(spark, sf0001)
    assert top.count() == every.where("rank <= 3").count()


def test_tuned_model_is_saved(spark, sf0001):
    rows = {row.r: row for row in reports.tune_ngrams_model(spark, sf0001).collect()}
    assert rows[0.01].train_loss <= rows[0.1].train_loss <= rows[1.0].train_loss
    (chosen,) = (row for row in rows.values() if row.chosen)
    assert chosen.validation_loss == min(row.validation_loss for row in rows.values())
    model = sm.load(cm.model_path(spark, sf0001, "ngrams_tuned"))
    scored = sm.score(model, cm.corpus(spark, sf0001), ["split"])
    accuracy = {row.split: row.accuracy for row in sm.accuracy_by_split(scored).collect()}
    assert accuracy["validation"] == pytest.approx(chosen.accuracy)


def test_drift_equals_direct_counts(spark):
    rng = random.Random(4)
    draw = lambda: rng.choice([0.0, 1.0, 0.5, 0.123456, rng.random()])
    base = [draw() for _ in range(50)]
    live = [(hour, draw() ** (hour + 1)) for hour in range(3) for _ in range(40)] + [(9, 1.0)]
    table = spark.createDataFrame(live, "hour_start int, p_negative double")
    found = reports.score_shifts(table, spark.createDataFrame([(p,) for p in base], "p_negative double")).collect()
    share = lambda values, v: sum(round(p, 5) <= v for p in values) / len(values)
    for row in found:
        mine = [p for hour, p in live if hour == row.hour_start]
        every = {round(p, 5) for p in base + mine}
        assert row.n_scored == len(mine)
        assert row.score_shift == pytest.approx(max(abs(share(mine, v) - share(base, v)) for v in every))
    assert len(found) == 4
    (alone,) = reports.score_shifts(table.where("hour_start = 9"), spark.createDataFrame([], "p_negative double")).collect()
    assert (alone.n_scored, alone.score_shift) == (1, None)
    terms = spark.createDataFrame([(1, ["a", "b", "b", ""]), (1, ["a"]), (2, []), (3, ["c"])], "hour int, terms array<string>")
    assert dict(reports.unknown_shares(terms, ["a", ""], ["hour"]).collect()) == {1: pytest.approx(0.4), 3: 1.0}


def test_drift_report_of_the_saved_model(spark, sf0001):
    rows = reports.scoring_drift_report(spark, sf0001).collect()
    assert sum(row.n_scored for row in rows) == nb_message_scores(spark, sf0001).count() > 0
    assert len({row.base_unknown_share for row in rows}) == 1
    for row in rows:
        assert row.hour_start.minute == row.hour_start.second == 0
        assert all(0 <= share <= 1 for share in (row.unknown_share, row.base_unknown_share, row.score_shift))
