"""Reports on the sentiment models: which strength of regularization serves best, why a
message was flagged, what each flag threshold would catch, and when to train anew."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurate.operators import ingest
from murmurate.operators import sentiment as sm
from murmurate.plans import corpus_models as cm
from murmurate.plans.sentiment_views import SCORING_SECONDS, nb_message_scores
from murmurate.sources.tables import read_table

STRENGTHS = (0.01, 0.1, 1.0)
REASONS = 3
THRESHOLDS = 100  # steps of 0.01
HOUR_MICROS = 3_600_000_000


def tune_ngrams_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log losses of the ngrams recipe at several strengths of an L2 penalty; the
    model with the least validation loss is saved, to serve as ``ngrams_tuned``.

    Vocabularies, IDF and features are made once and shared by all fits.
    """
    rows, recipe = cm.corpus(spark, data_dir), cm.recipes(spark, data_dir)["ngrams"]
    is_training = F.col("split") == "train"
    stages = Pipeline(stages=[*sm.feature_stages(recipe), sm.label_indexer()]).fit(
        rows.where(is_training).select("class", "text")).stages
    features = (PipelineModel(stages).transform(rows).select("split", "label", "features")
                .repartition(spark.sparkContext.defaultParallelism).persist())
    fits = []
    try:
        for r in STRENGTHS:
            # The penalty applies to features divided by their standard deviation.
            model = LogisticRegression(regParam=r, elasticNetParam=0.0, standardization=True, fitIntercept=True,
                                       maxIter=500, tol=1e-9, family="binomial").fit(features.where(is_training))
            right = F.when(F.col("label") == 1, vector_to_array("probability")[1]).otherwise(
                vector_to_array("probability")[0])
            loss = lambda where: F.avg(F.when(where, -F.log(right)))
            fits.append((model, r, *model.transform(features).agg(
                loss(is_training), loss(~is_training),
                F.avg(F.when(~is_training, (F.col("prediction") == F.col("label")).cast("double")))).first()))
    finally:
        features.unpersist()
    best = min(fits, key=lambda fit: (float("inf") if fit[3] is None else fit[3], -fit[1]))
    sm.save(PipelineModel([*stages, best[0]]), cm.model_path(spark, data_dir, "ngrams_tuned"))
    return spark.createDataFrame(
        [(*fit[1:], fit is best) for fit in fits],
        "r double, train_loss double, validation_loss double, accuracy double, chosen boolean")


def term_pushes(model: PipelineModel) -> DataFrame:
    """How far one occurrence of each vocabulary term moves a naive Bayes model
    towards the first label: IDF times the difference of the log likelihoods.

    One row per term, as many as the recipe's vocabulary may have.
    """
    idf = next(stage for stage in model.stages if hasattr(stage, "idf")).idf.toArray()
    first, second = model.stages[-1].theta.toArray()
    return SparkSession.active().createDataFrame(
        list(zip(sm.vocabulary(model), (idf * (first - second)).tolist())), "term string, push double")


def flag_reasons(flagged: DataFrame, model: PipelineModel, k: int = REASONS) -> DataFrame:
    """For each ``msg_id`` the terms of its ``text`` that did most for the first label."""
    terms = flagged
    for stage in model.stages:
        if isinstance(stage, PipelineModel):
            (counter,) = stage.stages
            break
        terms = stage.transform(terms)
    counts = (terms.select("msg_id", F.explode(counter.getInputCol()).alias("term"))
              .groupBy("msg_id", "term").agg(F.count(F.lit(1)).alias("times")))
    pushes = (counts.join(term_pushes(model), "term")
              .select("msg_id", "term", F.round(F.col("times") * F.col("push"), 6).alias("push")).where("push > 0"))
    place = F.row_number().over(Window.partitionBy("msg_id").orderBy(F.desc("push"), "term"))
    return pushes.withColumn("rank", place).where(F.col("rank") <= k).select("msg_id", "rank", "term", "push")


def negative_flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 terms that did most to have each strongly negative message flagged."""
    flagged = nb_message_scores(spark, data_dir).where("is_negative").select("msg_id", "text")
    return flag_reasons(flagged, cm.serving_model(spark, data_dir, "naive_bayes"))


def threshold_counts(scored: DataFrame) -> DataFrame:
    """What is flagged at thresholds 0.00 to 0.99, by ``recipe``.

    ``scored`` has ``recipe``, ``is_first`` (whether the row has the class to be
    flagged) and ``p_negative``. Each row counts once, at the highest threshold below
    its score; only these counts, 101 for each recipe at most, meet all thresholds.
    """
    units = F.round(F.round("p_negative", sm.ROUND_PLACES) * 10 ** sm.ROUND_PLACES).cast("long")
    per_step = 10 ** sm.ROUND_PLACES // THRESHOLDS
    highest = F.least(F.floor((units - 1 + per_step) / per_step), F.lit(THRESHOLDS)) - 1
    levels = (scored.groupBy("recipe", highest.cast("int").alias("highest"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_first").alias("n_first")))
    at = levels.select("*", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLDS - 1))).alias("at"))
    flagged = F.col("at") <= F.col("highest")
    sums = at.groupBy("recipe", "at").agg(
        F.sum(F.when(flagged, F.col("n")).otherwise(0)).alias("n_flagged"),
        F.sum(F.when(flagged, F.col("n_first")).otherwise(0)).alias("hits"), F.sum("n_first").alias("n_first"))
    return sums.select("recipe", (F.col("at") / THRESHOLDS).alias("threshold"), "n_flagged",
                       F.expr("try_divide(hits, n_flagged)").alias("precision"),
                       F.expr("try_divide(hits, n_first)").alias("recall"))


def flag_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the strong-negative flag at each threshold, by recipe."""
    rows = cm.corpus(spark, data_dir).where("split = 'validation'")
    scored = [sm.score(model, rows, ["row_no"]).select(
        F.lit(name).alias("recipe"), (F.col("label") == 0).alias("is_first"), "p_negative")
        for name, model in cm.serving_models(spark, data_dir).items()]
    return threshold_counts(reduce(DataFrame.unionByName, scored))


def unknown_shares(rows: DataFrame, vocabulary: list[str], by: list[str]) -> DataFrame:
    """For each ``by``: the share of all ``terms`` that are not in the vocabulary."""
    known = rows.sparkSession.createDataFrame([(term, True) for term in vocabulary], "term string, known boolean")
    counts = rows.select(*by, F.explode("terms").alias("term")).groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))
    unknown = F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0))
    return counts.join(known, "term", "left").groupBy(*by).agg(F.try_divide(unknown, F.sum("n")).alias("unknown_share"))


def score_shifts(live: DataFrame, base: DataFrame) -> DataFrame:
    """``n_scored`` and ``score_shift`` of each ``hour_start``: how many messages it has, and
    the largest difference between the shares of its and of the base's rows up to any
    ``p_negative``.

    Scores are rounded, so both sides become counts of at most 100,001 values first. The
    difference is largest at a value of the hour or just below one.
    """
    top = 10 ** sm.ROUND_PLACES
    value = F.round(F.round("p_negative", sm.ROUND_PLACES) * top).cast("long").alias("value")
    up_to = lambda n, *by: F.sum(n).over(Window.partitionBy(*by).orderBy("value"))
    of_all = lambda n, *by: F.sum(n).over(Window.partitionBy(*by))
    counts = base.groupBy(value).agg(F.count(F.lit(1)).alias("n_base"))
    every = live.sparkSession.range(top + 1).withColumnRenamed("id", "value").join(counts, "value", "left").fillna(0, "n_base")
    one = F.lit(0)  # all values are one group, of fixed size
    base_shares = every.select(
        "value", F.try_divide(up_to("n_base", one), of_all("n_base", one)).alias("base_to"),
        F.try_divide(up_to("n_base", one) - F.col("n_base"), of_all("n_base", one)).alias("base_below"))
    hours = live.groupBy("hour_start", value).agg(F.count(F.lit(1)).alias("n"))
    shares = hours.select("hour_start", "value", "n", (up_to("n", "hour_start") / of_all("n", "hour_start")).alias("to"),
                          ((up_to("n", "hour_start") - F.col("n")) / of_all("n", "hour_start")).alias("below"))
    apart = F.greatest(F.abs(F.col("to") - F.col("base_to")), F.abs(F.col("below") - F.col("base_below")))
    return shares.join(base_shares, "value").groupBy("hour_start").agg(
        F.sum("n").alias("n_scored"), F.max(apart).alias("score_shift"))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each hour's messages are from the corpus that the model was trained on."""
    model = cm.serving_model(spark, data_dir, "naive_bayes")

    def scored(rows: DataFrame, keep: list[str]) -> DataFrame:
        return sm.score(model, rows, [*keep, "terms"])

    base = scored(cm.corpus(spark, data_dir).where("split = 'validation' AND length(text) > 0"), [])
    messages = sm.scoring_input(ingest.decode_messages(read_table(spark, data_dir, "topic_messages")), SCORING_SECONDS)
    sent = F.unix_micros("window_end") - SCORING_SECONDS * 1_000_000  # the start of the batch, which is within one hour
    live = (scored(messages, ["window_end"]).where("window_end IS NOT NULL")
            .withColumn("hour_start", F.timestamp_micros(sent - F.pmod(sent, F.lit(HOUR_MICROS)))))
    vocabulary = sm.vocabulary(model)
    (base_share,) = unknown_shares(base, vocabulary, []).first()
    return score_shifts(live, base).join(unknown_shares(live, vocabulary, ["hour_start"]), "hour_start", "left").select(
        "hour_start", "n_scored", "unknown_share", F.lit(base_share).cast("double").alias("base_unknown_share"), "score_shift")
