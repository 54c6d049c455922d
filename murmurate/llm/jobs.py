"""The operators applied to the shared tables; each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurate.llm import (
    decontamination, language_id, line_dedup, quality_rules, simhash, source_mixing,
    substring_dedup, toxicity, url_filter)
from murmurate.llm.byte_bpe import ByteBpe
from murmurate.llm.token_counts import MergeCounter, token_counter
from murmurate.sources.tables import table_path

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
BENCHMARK_WINDOW = 10
ALLOWED_URLS = ["example.net/en/", "org/fr/"]
BLOCKED_URLS = ["net/", "example.com/de/"]
SIMHASH_SHINGLE = 3
SIMHASH_DISTANCE = 2
MIX_WEIGHTS = [5, 2, 1]  # of the sources in the order of their names, repeating


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One of three folds by the id's checksum; models never learn from it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bpe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and digests of its ids and decoded bytes."""
    bpe = ByteBpe(spark, _tokenizer_file(BPE_RANKS))
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by dictionaries from the folds not held out."""
    docs = _table(spark, data_dir, "documents")
    identify = language_id.language_identifier(
        spark, language_id.fit_dictionaries(docs.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.reliable"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model from the folds not held out: labelled toxic documents
    are the confirmed ones, all documents the unlabelled ones, and the toxic
    share of the labels the class prior."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id").distinct()
    return toxicity.fit(toxic, docs.where(~held_out()).select("doc_id", "text"), prior)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document and the verdict at the model's boundary."""
    docs = _table(spark, data_dir, "documents")
    score = toxicity.toxicity_scorer(spark, fit_toxicity(docs, _table(spark, data_dir, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.BOUNDARY).cast("int")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens that the piece model cuts each document into."""
    count = token_counter(spark, _tokenizer_file(PIECE_MODEL), MergeCounter)
    return _table(spark, data_dir, "documents").select("doc_id", count("text").alias("n_tokens"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item, or all of a
    shorter one, with the share hit and a digest of the items."""
    found = decontamination.contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and its group of near duplicates."""
    found = simhash.near_duplicates(
        _table(spark, data_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of each document, and whether it is kept."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, with a digest
    of the rest."""
    found = substring_dedup.copied_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that nearly repeat a line of an earlier one."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources as large as
    all documents."""
    docs = _table(spark, data_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().select(
        "source", F.get(F.array(*map(F.lit, MIX_WEIGHTS)), place % len(MIX_WEIGHTS)).alias("weight"))
    return source_mixing.mix_sources(docs, weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
