"""Sentiment recipes: build, fit, evaluate, save, load and score.

A recipe is one row of the model_recipes table: n-gram orders 1..max_n,
vocabulary size per order, IDF minimum document frequency, whether English
stop words are removed, and the classifier. Every stage is a Spark ML stage,
so scoring is a projection that runs the same on batch and streaming input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurate.operators.features import (
    RankedVocabularies, TokenBlocklist, ngrams, stop_word_remover, tokenizer)
from murmurate.sources.batches import is_committed

# Score threshold of the strong-negative flag (after rounding to 5 places).
NEGATIVE_THRESHOLD = 0.9
ROUND_PLACES = 5
CORPUS_CLASSES = (0, 4)  # negative and positive posts of the labeled corpus


@dataclass(frozen=True)
class Recipe:
    recipe: str
    max_n: int = 1
    vocab_size: int = 1 << 18
    min_doc_freq: int = 5
    stop_words: bool = True
    classifier: str = "multinomial_nb"


def read_recipes(model_recipes: DataFrame) -> dict[str, Recipe]:
    """The recipes of a (small, fixed-size) configuration table."""
    return {r.recipe: Recipe(r.recipe, r.max_n, r.vocab_size, r.min_doc_freq,
                             bool(r.stop_words), r.classifier)
            for r in model_recipes.collect()}


def label_indexer(classes: tuple[int, int] = CORPUS_CLASSES) -> StringIndexerModel:
    """Column ``class`` to ``label``: the first of ``classes`` gives 0.0, the
    second 1.0, whichever of them the rows hold; any other class is an error."""
    return StringIndexerModel.from_labels([str(c) for c in classes], inputCol="class",
                                          outputCol="label", handleInvalid="error")


def classifier_stage(recipe: Recipe):
    if recipe.classifier == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                  regParam=0.0, elasticNetParam=0.0, tol=1e-6, threshold=0.5,
                                  fitIntercept=True, standardization=True, family="auto",
                                  aggregationDepth=2)
    if recipe.classifier == "multinomial_nb":
        return NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                          smoothing=1.0)
    raise ValueError(f"unknown classifier {recipe.classifier!r}")


def feature_stages(recipe: Recipe, text_col: str = "text", hashed_features: int | None = None):
    """Tokenize, optionally drop stop words, n-grams, vocabularies, assemble, IDF."""
    stages = [tokenizer(text_col, "tokens")]
    terms = "tokens"
    if recipe.stop_words:
        stages.append(stop_word_remover("tokens", "terms"))
        terms = "terms"
    if hashed_features:
        stages += [HashingTF(inputCol=terms, outputCol="tf_1", numFeatures=hashed_features),
                   IDF(inputCol="tf_1", outputCol="features", minDocFreq=recipe.min_doc_freq)]
        return stages
    orders = range(1, recipe.max_n + 1)
    columns = [terms]
    if recipe.max_n > 1:
        columns = [f"grams_{n}" for n in orders]
        stages += [ngrams(n, terms, grams) for n, grams in zip(orders, columns)]
    counts = [f"tf_{n}" for n in orders]
    stages.append(RankedVocabularies(inputCols=columns, outputCols=counts, vocabSize=recipe.vocab_size))
    if recipe.max_n > 1:
        stages.append(VectorAssembler(inputCols=counts, outputCol="tf"))
    return [*stages, IDF(inputCol="tf" if recipe.max_n > 1 else "tf_1", outputCol="features",
                         minDocFreq=recipe.min_doc_freq)]


def recipe_pipeline(recipe: Recipe, text_col: str = "text", blocklist: bool = False,
                    hashed_features: int | None = None,
                    classes: tuple[int, int] = CORPUS_CLASSES) -> Pipeline:
    stages = []
    if blocklist:
        stages.append(TokenBlocklist(inputCol=text_col, blocked=["http:"]))
    stages += feature_stages(recipe, text_col, hashed_features)
    stages += [label_indexer(classes), classifier_stage(recipe)]
    return Pipeline(stages=stages)


def fit(recipe: Recipe, train: DataFrame, **kwargs) -> PipelineModel:
    """Fit a recipe on the training rows (class, text).

    The rows are spread over all cores and persisted for the duration of the fit, and so are
    their term counts: texts are cut into terms once for the vocabulary and once for the
    counts, which the IDF and the classifier read several times. If an executor is lost
    the blocks are recomputed from the source scan.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    stages = recipe_pipeline(recipe, **kwargs).getStages()
    weigh = next(i for i, stage in enumerate(stages) if isinstance(stage, IDF))
    rows = train.select("class", "text").repartition(cores).persist()
    try:
        counting = Pipeline(stages=stages[:weigh]).fit(rows)
        counts = counting.transform(rows).select("class", stages[weigh].getInputCol()).persist()
        try:
            return PipelineModel([*counting.stages, *Pipeline(stages=stages[weigh:]).fit(counts).stages])
        finally:
            counts.unpersist()
    finally:
        rows.unpersist()


def save(model: PipelineModel, path: str, corpus: str | None = None) -> None:
    """Save a model, and last the fingerprint of what it was trained on, so that one
    that was only half saved never serves."""
    model.write().overwrite().save(path)
    if corpus:
        spark = SparkSession.active()
        spark.createDataFrame([(corpus,)], "value string").coalesce(1).write.text(f"{path}/corpus")


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def vocabulary(model: PipelineModel) -> list[str]:
    """The terms of a fitted recipe in the order of its features."""
    parts = (stage for stage in model.stages if isinstance(stage, PipelineModel))
    return [term for part in parts for counter in part.stages for term in counter.vocabulary]


def corpus_fingerprint(rows: DataFrame, recipe: Recipe) -> str:
    """What a model is trained on: the same for the same recipe and rows (``row_no``,
    ``class``, ``text``) in any order, and different otherwise.

    Sums of two independent 64-bit hashes per row, and the number of rows.
    """
    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "row_no", "class", "text").cast("decimal(38,0)"))

    n, first, second = rows.agg(F.count(F.lit(1)), total(1), total(2)).first()
    return f"{n} rows {first} {second} {recipe}"


def serving_model(path: str, rows: DataFrame, recipe: Recipe) -> tuple[PipelineModel, bool]:
    """The model at ``path`` if it was trained on these rows, else a new one in its place.

    ``rows`` is the labeled corpus with its ``split``. Returns the model and whether
    it was trained now.
    """
    spark, note = rows.sparkSession, f"{path}/corpus"
    wanted = corpus_fingerprint(rows, recipe)
    if is_committed(spark, note) and spark.read.text(note).first()[0] == wanted:
        return load(path), False
    model = fit(recipe, rows.where("split = 'train'"))
    save(model, path, wanted)
    return model, True


def score_summary(scored: DataFrame) -> DataFrame:
    """One row: how many messages were scored and flagged, and their mean score."""
    return scored.agg(F.count(F.lit(1)).alias("n_scored"), F.count_if("is_negative").alias("n_negative"),
                      F.avg("p_negative").alias("mean_p_negative"))


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """keep + label (if a class column is present) + p_negative + prediction."""
    scored = model.transform(rows)
    probs = vector_to_array(F.col("probability"))
    cols = list(keep)
    if "label" in scored.columns:
        cols.append("label")
    return scored.select(*cols, probs[0].alias("p_negative"), probs[1].alias("p_positive"),
                         F.col("prediction"))


def accuracy_by_split(scored: DataFrame) -> DataFrame:
    """split, n, accuracy (share of rows whose prediction equals the label)."""
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))


def flag(scored: DataFrame) -> DataFrame:
    """Round both probabilities to 5 places and flag strong negatives
    (rounded p_negative strictly above 0.9). Rows are marked, not dropped."""
    p_neg = F.round(F.col("p_negative"), ROUND_PLACES)
    return (scored.withColumn("p_negative", p_neg)
            .withColumn("p_positive", F.round(F.col("p_positive"), ROUND_PLACES))
            .withColumn("is_negative", p_neg > F.lit(NEGATIVE_THRESHOLD)))


def scoring_input(messages: DataFrame, batch_seconds: int = 10) -> DataFrame:
    """Messages as the live scorer sees them: lower-cased text, zero-length
    texts dropped (white space alone stays), and the end of the epoch-aligned
    ``batch_seconds`` window holding ``ts``."""
    step = batch_seconds * 1_000_000
    us = F.unix_micros("ts")
    window_end = F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))
    return (messages.select("msg_id", window_end.alias("window_end"), F.lower("text").alias("text"))
            .where(F.length("text") > 0))


def negative_share_jumps(tagged: DataFrame, min_messages: int = 5,
                         min_jump: float = 0.25) -> DataFrame:
    """Tags whose share of flagged messages rises by at least ``min_jump``
    from one window to the next.

    ``tagged`` holds one row per (message, distinct tag): window_start,
    window_seconds-aligned, hashtag, is_negative. Both windows need at least
    ``min_messages`` messages with the tag. Counting runs per (window, tag)
    with partial aggregation before the shuffle. Each count row is then sent
    both to its own window and, as the previous share, to the next window, and
    a second aggregation on (window, tag) pairs them: the scored input is
    planned once, and a tag used by most messages costs one row per window.
    """
    counts = (tagged.groupBy("window_start", "window_end", "hashtag")
              .agg(F.count(F.lit(1)).alias("n_messages"),
                   F.count(F.when(F.col("is_negative"), True)).alias("n_negative"))
              .where(F.col("n_messages") >= min_messages))
    length = F.col("window_end") - F.col("window_start")
    as_current = F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end"),
                          F.col("n_messages").alias("n"), F.col("n_negative").alias("neg"),
                          F.lit(False).alias("is_prev"))
    as_previous = F.struct(F.col("window_end").alias("start"),
                           (F.col("window_end") + length).alias("end"),
                           F.col("n_messages").alias("n"), F.col("n_negative").alias("neg"),
                           F.lit(True).alias("is_prev"))
    sides = counts.select("hashtag", F.explode(F.array(as_current, as_previous)).alias("s"))
    cur = ~F.col("s.is_prev")
    paired = (sides.groupBy(F.col("s.start").alias("window_start"),
                            F.col("s.end").alias("window_end"), "hashtag")
              .agg(F.max(F.when(cur, F.col("s.n"))).alias("n_messages"),
                   F.max(F.when(cur, F.col("s.neg"))).alias("n_negative"),
                   F.max(F.when(~cur, F.col("s.neg") / F.col("s.n"))).alias("prev_negative_share"))
              .where(F.col("n_messages").isNotNull() & F.col("prev_negative_share").isNotNull()))
    return (paired.withColumn("negative_share", F.col("n_negative") / F.col("n_messages"))
            .withColumn("share_change", F.col("negative_share") - F.col("prev_negative_share"))
            .where(F.col("share_change") >= F.lit(min_jump))
            .select("window_start", "window_end", "hashtag", "n_messages", "n_negative",
                    "negative_share", "prev_negative_share", "share_change"))
