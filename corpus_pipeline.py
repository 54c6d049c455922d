"""From raw documents to token ids, in five stages.

Toxic documents go, then lines that repeat earlier lines, then all but one
document of each group of near duplicates, then documents with passages of the
benchmark; what is left is encoded. Each stage takes (spark, docs, data_dir) and
works on all that the one before it kept. ``run`` writes every stage as Parquet
below the shared work folder and reads it again, so a lost executor costs one
stage at most.

Decisions are made by ``doc_id``. Other columns of ``docs`` pass through, whatever
their names, up to the last stage. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurate.llm import decontamination, jobs, line_dedup, simhash, toxicity
from murmurate.llm.byte_bpe import ByteBpe
from murmurate.session import new_run_path
from murmurate.sources.tables import table_path


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` as one column ``row``, joined to ``found`` by ``doc_id``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    found = found.withColumnRenamed("doc_id", "found_id")
    return rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("found_id")), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents under the toxicity boundary."""
    model = jobs.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity.toxicity_scorer(spark, model)(docs["text"]) < toxicity.BOUNDARY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line; every document stays,
    if need be with an empty text."""
    found = line_dedup.later_lines(docs).where("doc_id IS NOT NULL")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        line_dedup.without_lines(F.col("row.text"), F.col("removed")))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return _joined(docs, found, "left").select(row.alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = simhash.near_duplicates(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_DISTANCE)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return _joined(docs, first, "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = decontamination.contamination(
        docs, spark.read.parquet(table_path(data_dir, "benchmark")), jobs.BENCHMARK_WINDOW)
    hit = found.where("n_hit > 0").select("doc_id").distinct()
    return _joined(docs, hit, "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.BPE_RANKS))
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode(docs["text"]).alias("token_ids"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          (bpe.decode(F.col("token_ids")) == text).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
