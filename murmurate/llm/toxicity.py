"""Toxicity scores from positive-unlabelled learning.

Confirmed toxic texts and texts of unknown kind train a linear classifier in
numpy. The unlabelled texts hold toxic ones too, in the share ``prior``, so the
loss on the negative side is what the unlabelled texts cost as negatives less
``prior`` times what the confirmed ones would; where a batch makes that estimate
negative, which only overfitting does, the step goes back up (the non-negative
estimator). The same estimate of the 0-1 loss places the decision boundary,
which the scores put at ``BOUNDARY``.

A text is the set of byte n-grams of its words, hashed; the classifier keeps the
``KEPT_GRAMS`` that set confirmed texts apart most clearly. Null and empty texts
have no n-grams and get the score of the intercept. Without a confirmed example
nothing counts as toxic and every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches

# Bounds of the sample that a model is fitted on.
MAX_POSITIVES = 3_000
MAX_UNLABELLED = 6_000

GRAM_BYTES = 6
HASH_BITS = 20
KEPT_GRAMS = 512
MIN_Z = 4.0
MIN_POSITIVE_TEXTS = 3
EPOCHS, BATCH, STEP, L2 = 15, 512, 0.03, 1e-3
BOUNDARY = 0.7

_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(GRAM_BYTES)], np.uint64)


def gram_hashes(text: str | None) -> np.ndarray:
    """Hashes of all byte n-grams of the lower-case words, blanks included."""
    words = (text or "").encode().lower().translate(_WORD_BYTES).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    n = len(data) - GRAM_BYTES + 1
    if n < 1:
        return np.empty(0, np.int32)
    mixed = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        mixed += data[k:k + n] * factor
    mixed ^= mixed >> np.uint64(29)
    mixed *= _FACTORS[1]
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _gram_sets(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(gram_hashes(text.as_py())).tobytes() for text in texts], pa.binary())


@dataclass(frozen=True)
class ToxicityModel:
    grams: np.ndarray
    weights: np.ndarray
    offset: float  # added to the weights; the boundary is at logit(BOUNDARY)

    def score(self, logits: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(logits + self.offset)))


def _sample(docs: DataFrame, ids: DataFrame, bound: int) -> list[np.ndarray]:
    """The n-gram sets of ``bound`` texts at most, in the order of a hash of their ids.

    They are chosen by id alone, so that no other text leaves the task that reads it.
    """
    ids = (ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    gram_set = F.arrow_udf(_gram_sets, "binary")
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .select("doc_id", gram_set("text").alias("grams")).toArrow())
    rows = rows.sort_by([("doc_id", "ascending"), ("grams", "ascending")])
    return [np.frombuffer(grams.as_py(), np.int32) for grams in rows.column("grams")]


def _choose_grams(positives: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """The n-grams whose share of confirmed texts lies furthest above that of the others."""
    size = 1 << HASH_BITS
    in_positive = np.bincount(np.concatenate(positives), minlength=size)
    in_unlabelled = np.bincount(np.concatenate(unlabelled), minlength=size)
    p, u = len(positives), len(unlabelled)
    pooled = (in_positive + in_unlabelled) / (p + u)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / p + 1 / u)) + 1e-12
    z = np.where(in_positive >= MIN_POSITIVE_TEXTS, (in_positive / p - in_unlabelled / u) / spread, 0)
    best = np.argsort(-z, kind="stable")[:KEPT_GRAMS]
    return np.sort(best[z[best] > MIN_Z])


def _boundary(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The logit with the least estimated 0-1 loss: the middle of the best ones."""
    seen = np.unique(np.concatenate([positive, unlabelled]))
    cuts = np.append((seen[1:] + seen[:-1]) / 2, seen[-1] + 1)
    caught = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    called = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    loss = prior * (1 - caught) + np.maximum(0, called - prior * caught)
    best = np.flatnonzero(loss <= loss.min() + 1e-12)
    return float(cuts[best[len(best) // 2]])


def fit(positives: DataFrame, unlabelled: DataFrame, prior: float,
        max_positives: int = MAX_POSITIVES, max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fit on bounded samples of ``unlabelled``, with ``doc_id`` and ``text``.

    ``positives`` has the ``doc_id``s of the confirmed ones among them, and
    ``prior`` is the share of toxic texts among all.
    """
    confirmed = unlabelled.select("doc_id").join(positives.select("doc_id"), "doc_id", "left_semi")
    sets_p = _sample(unlabelled, confirmed, max_positives)
    sets_u = _sample(unlabelled, unlabelled, max_unlabelled) if sets_p else []
    none = ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    if not sets_p or not sets_u or not prior:
        return none
    grams = _choose_grams(sets_p, sets_u)
    if not len(grams):
        return none
    rows_p, rows_u = (np.array([np.isin(grams, found) for found in sets], np.float64)
                      for sets in (sets_p, sets_u))
    weights, bias = np.zeros(len(grams)), 0.0
    mean, square, steps = np.zeros(len(grams) + 1), np.zeros(len(grams) + 1), 0
    order = np.random.default_rng(0)
    sigmoid = lambda z: 1.0 / (1.0 + np.exp(-z))
    for _ in range(EPOCHS):
        batches = max(1, len(rows_u) // BATCH)
        for some_p, some_u in zip(np.array_split(order.permutation(len(rows_p)), batches),
                                  np.array_split(order.permutation(len(rows_u)), batches)):
            if not len(some_p):
                continue
            x_p, x_u = rows_p[some_p], rows_u[some_u]
            z_p, z_u = x_p @ weights + bias, x_u @ weights + bias
            as_negative_p = prior * sigmoid(z_p) / len(z_p)  # slopes of the two parts
            as_negative_u = sigmoid(z_u) / len(z_u)
            if np.logaddexp(0, z_u).mean() >= prior * np.logaddexp(0, z_p).mean():
                slope_p = -prior * sigmoid(-z_p) / len(z_p) - as_negative_p
                slope_u = as_negative_u
            else:
                slope_p, slope_u = as_negative_p, -as_negative_u
            slope = np.append(slope_p @ x_p + slope_u @ x_u + L2 * weights,
                              slope_p.sum() + slope_u.sum())
            steps += 1
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope * slope
            move = STEP * mean / (1 - 0.9 ** steps) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
            weights, bias = weights - move[:-1], bias - move[-1]
    cut = _boundary(rows_p @ weights, rows_u @ weights, prior)
    return ToxicityModel(grams, weights, float(np.log(BOUNDARY / (1 - BOUNDARY)) - cut))


@lru_cache(maxsize=1)
def _weight_of(shared: Broadcast) -> np.ndarray:
    table = np.zeros(1 << HASH_BITS)
    table[shared.value.grams] = shared.value.weights
    return table


def toxicity_scorer(spark: SparkSession, model: ToxicityModel):
    """A column function: text to its toxicity from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)
    small_batches(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = _weight_of(shared)
        logits = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = gram_hashes(text.as_py())
            logits[i] = table[np.unique(found[table[found] != 0])].sum()
        return pa.array(shared.value.score(logits))

    return score
