"""The sentiment training jobs reused on another labeled text table.

Documents joined to their labels become (row_no, class, text) rows with the
document id as row number, so the same deterministic split, recipes, saving
and accuracy report apply: toxicity with naive Bayes, quality with logistic
regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurate.operators import features as fx
from murmurate.plans import corpus_models as cm
from murmurate.sources.tables import read_table


def labeled_documents(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """row_no (the doc_id), class (the label), text, split: one row per labels
    row whose document exists; a null text reads as ''."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", label)
    rows = (labels.join(docs, "doc_id")
            .select(F.col("doc_id").alias("row_no"), F.col(label).cast("int").alias("class"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
            .where(F.col("class").isNotNull()))
    return fx.with_split(rows)


def toxicity_nb_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labeled_documents(spark, data_dir, "toxic")
    return cm.train_job(spark, data_dir, "naive_bayes", model_name="naive_bayes_toxicity", rows=rows, classes=(0, 1))


def quality_lr_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labeled_documents(spark, data_dir, "quality")
    return cm.train_job(spark, data_dir, "lr", model_name="lr_quality", rows=rows, classes=(0, 1))
