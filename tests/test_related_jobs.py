"""Jobs whose results must agree with those of another job, or with plain counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from murmurate.plans import corpus_models as cm
from murmurate.plans import document_models, sentiment_views, topic_trends
from murmurate.streaming.jobs import SCORES_SCHEMA


def same_rows(a, b):
    return Counter(map(repr, a.collect())) == Counter(map(repr, b.select(a.columns).collect()))


def test_packed_trends_hold_the_ranked_ones(spark, sf0001):
    packed = topic_trends.trend_snapshot_arrays(spark, sf0001)
    items = packed.select("window_end", F.posexplode(F.arrays_zip("labels", "counts")).alias("at", "item"))
    assert same_rows(items.select("window_end", (F.col("at") + 1).alias("rank"), F.col("item.labels").alias("hashtag"),
                                  F.col("item.counts").alias("cnt")), topic_trends.trending_hashtags(spark, sf0001))


def test_views_of_the_scores_add_up(spark, sf0001):
    scores = sentiment_views.nb_message_scores(spark, sf0001).collect()
    shares = {row.window_end: row for row in sentiment_views.negative_share_per_window(spark, sf0001).collect()}
    packed = {row.window_end: row for row in sentiment_views.sentiment_snapshot_arrays(spark, sf0001).collect()}
    n, negative = Counter(row.window_end for row in scores), Counter(row.window_end for row in scores if row.is_negative)
    assert set(n) == set(shares) == set(packed)
    for end, row in shares.items():
        assert (row.n, row.n_negative) == (n[end], negative[end]) == (len(packed[end].texts), sum(packed[end].flags))
        assert row.mean_p_negative == pytest.approx(sum(packed[end].p_negative) / n[end])
    every = {(row.window_end, row.hashtag): row.cnt for row in topic_trends.sliding_window_counts(spark, sf0001).collect()}
    found = sentiment_views.trending_negative_hashtags(spark, sf0001).collect()
    assert found and all(row.cnt <= every[row.window_end, row.hashtag] for row in found)


def test_terms_of_the_corpus(spark, sf0001):
    tokens = cm.tokens(spark, sf0001).collect()
    rows = {}
    for row in sorted(tokens):
        rows.setdefault(row.row_no, []).append(row.token)
    grams = Counter((row.row_no, row.n, row.pos, row.term) for row in cm.ngram_terms(spark, sf0001).collect())
    assert grams == Counter((row_no, n, at, " ".join(words[at:at + n])) for row_no, words in rows.items()
                            for n in (1, 2, 3) for at in range(len(words) - n + 1))
    kept = Counter((row.row_no, row.token) for row in cm.tokens_no_stopwords(spark, sf0001).collect())
    every = Counter((row.row_no, row.token) for row in tokens)
    assert kept < every and all("the" != token for _, token in kept)
    assert all(every[key] == n for key, n in kept.items())  # a word goes everywhere or nowhere


def test_weights_are_counts_times_idf(spark, sf0001):
    idf = {row.term: row.idf for row in cm.idf_weights(spark, sf0001).where("recipe = 'naive_bayes'").collect()}
    counts = {(row.row_no, row.term_index): row.tf * idf[row.term] for row in cm.term_counts(spark, sf0001).collect()}
    weights = {(row.row_no, row.term_index): row.weight for row in cm.tfidf_weights(spark, sf0001).collect()}
    assert weights and weights == {key: pytest.approx(weight) for key, weight in counts.items() if key in weights}
    assert all(counts[key] == 0 for key in counts.keys() - weights.keys())


def test_models_report_their_own_accuracy(spark, sf0001):
    report = {(row.recipe, row.split): row for row in cm.model_comparison(spark, sf0001).collect()}
    labels = {row.row_no: row["class"] for row in cm.corpus_scan(spark, sf0001).collect()}
    for name, job in (("lr", cm.lr_scores), ("ngrams", cm.ngram_lr_scores), ("naive_bayes", cm.nb_scores)):
        scored = [row for row in job(spark, sf0001).collect() if row.split == "validation"]
        right = sum((row.prediction == 1) == (labels[row.row_no] == 4) for row in scored)
        assert report[name, "validation"].n == len(scored)
        assert report[name, "validation"].accuracy == pytest.approx(right / len(scored))
    losses = [row.loss for row in sorted(cm.lr_fit_history(spark, sf0001).collect())]
    assert losses[-1] < losses[0]


@pytest.mark.parametrize("job", [cm.hashed_nb_model, cm.nb_with_blocklist_stage, document_models.toxicity_nb_documents,
                                 document_models.quality_lr_documents])
def test_other_models_beat_a_coin_in_training(spark, sf0001, job):
    found = {row.split: row for row in job(spark, sf0001).collect()}
    assert set(found) == {"train", "validation"} and found["train"].accuracy > 0.6
