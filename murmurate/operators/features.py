"""Corpus scan, deterministic split and the text-feature stages.

The feature stages are Spark ML stages, plus two stages of our own:
``RankedVocabularies`` (vocabularies ranked by total count with ties broken by
term, so they do not depend on partitioning) and ``TokenBlocklist`` (a row
filter that can sit inside a saved pipeline).
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF, NGram, StopWordsRemover, Tokenizer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_SEED = 42
TRAIN_PERCENT = 80


def corpus_rows(train_rows: DataFrame) -> DataFrame:
    """row_no, class, text of the labeled corpus; a null text reads as ''."""
    return train_rows.select(
        "row_no", F.col("polarity").cast("int").alias("class"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"))


def split_of(id_col: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'validation' from an MD5 bucket of '<seed>:<id>'.

    The first 8 hex digits of the digest, read as an unsigned integer, modulo
    100, below ``train_percent`` means train. It depends on the id alone, so
    it is the same under any partitioning, order or engine.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("validation"))


def with_split(df: DataFrame, id_col: str = "row_no") -> DataFrame:
    return df.withColumn("split", split_of(F.col(id_col)))


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    """Lower-case and split at each white-space character (Spark's Tokenizer)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(input_col: str = "tokens", output_col: str = "terms") -> StopWordsRemover:
    """Spark's default 181-word English list, case-insensitive."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"),
                            locale="en_US")


def ngrams(n: int, input_col: str, output_col: str) -> NGram:
    return NGram(n=n, inputCol=input_col, outputCol=output_col)


def term_totals(df: DataFrame, terms_cols: list[str]) -> DataFrame:
    """list_no, term, total (occurrences over all rows) of some lists of terms,
    counted in one pass with partial counts per task first."""
    lists = df.select(F.posexplode(F.array(*terms_cols)).alias("list_no", "terms"))
    return (lists.select("list_no", F.explode("terms").alias("term"))
            .groupBy("list_no", "term").agg(F.count(F.lit(1)).alias("total")))


def term_stats(df: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """term, total, doc_freq over the rows of ``df``.

    Each row contributes one (term, 1, 0) per occurrence and one (term, 0, 1)
    per distinct term, built inside the row; a single aggregation on the term
    (partial sums before the shuffle) then gives both counts. ``id_col`` names
    the row but is not needed for the counts.
    """
    terms = F.col(terms_col)
    marks = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(terms),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    return (df.select(F.inline(marks))
            .groupBy("term").agg(F.sum("occ").cast("long").alias("total"),
                                 F.sum("doc").cast("long").alias("doc_freq")))


def rank_terms(stats: DataFrame, vocab_size: int) -> DataFrame:
    """Rank terms by total descending, then term ascending (code point order);
    term_index is the 0-based rank; keep term_index < vocab_size.

    The top ``vocab_size`` terms are selected first (TakeOrderedAndProject:
    each task keeps only its own top terms in a bounded queue), so only
    those rows, bounded by the recipe, are numbered in one partition; the
    full term list is never sorted in a single task.
    """
    order = [F.desc("total"), F.asc("term")]
    top = stats.orderBy(*order).limit(vocab_size)
    return top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


SPARSE_VECTOR = "struct<v:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


def sparse_entries(vector: Column) -> Column:
    """The (index, value) entries of a sparse ML vector as an array of
    structs, unpacked in the JVM through the vector's JSON form."""
    s = F.from_json(F.to_json(F.struct(vector.alias("v"))), SPARSE_VECTOR).getField("v")
    return F.arrays_zip(s.getField("indices").alias("index"), s.getField("values").alias("value"))


def hashed_counts(rows: DataFrame, terms_col: str, keep: list[str],
                  num_features: int = 1 << 16) -> DataFrame:
    """keep + bucket + tf: per row, the number of its terms in each hashed
    bucket that has any. The bucket is Spark's HashingTF index: 32-bit
    MurmurHash3 (x86, seed 42) of the term's UTF-8 bytes, modulo
    ``num_features`` made non-negative."""
    tf = HashingTF(inputCol=terms_col, outputCol="_tf", numFeatures=num_features).transform(rows)
    return (tf.select(*keep, F.explode(sparse_entries(F.col("_tf"))).alias("e"))
            .select(*keep, F.col("e.index").alias("bucket"), F.col("e.value").cast("long").alias("tf")))


class RankedVocabularies(Estimator, HasInputCols, HasOutputCols,
                         DefaultParamsReadable, DefaultParamsWritable):
    """CountVectorizers whose vocabularies are chosen deterministically.

    The terms of each input column are ranked by total count over the fitting
    rows, ties broken by term; the top ``vocabSize`` terms form its vocabulary.
    All columns are counted in one distributed aggregation; only the kept terms
    (at most ``vocabSize`` each) reach the driver, which is what a vocabulary
    model holds anyway.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum number of terms",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None,
                 vocabSize: int = 1 << 18) -> None:
        super().__init__()
        self._setDefault(vocabSize=1 << 18)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        totals = term_totals(dataset, self.getInputCols()).persist()
        models = []
        for i, (terms, counts) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            # One task merges the best terms of all others. Collected at once, each of
            # them would send the driver as many terms as the vocabulary may have.
            top = (totals.where(F.col("list_no") == i).orderBy(F.desc("total"), F.asc("term"))
                   .limit(self.getOrDefault(self.vocabSize)).coalesce(1))
            # A vocabulary needs one entry; a single white-space character is a
            # term that the tokenizer never produces.
            vocabulary = top.toPandas()["term"].tolist() or [" "]
            models.append(CountVectorizerModel.from_vocabulary(vocabulary, inputCol=terms, outputCol=counts))
        totals.unpersist()
        return PipelineModel(models)


class TokenBlocklist(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Drop whole rows whose token list holds any blocked token exactly.

    It is a pipeline stage, so the filter is saved and loaded with the model
    and applies both when fitting and when scoring.
    """

    blocked = Param(Params._dummy(), "blocked", "tokens that drop a row",
                    typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, blocked: list[str] | None = None) -> None:
        super().__init__()
        self._setDefault(blocked=["http:"])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = F.col(self.getInputCol())
        if isinstance(dataset.schema[self.getInputCol()].dataType, T.StringType):
            # Raw text: tokenize as the Tokenizer stage does (lower-case, split
            # at each white-space character), so the filter can come first.
            tokens = F.split(F.lower(tokens), r"[ \t\n\x0B\f\r]", -1)
        keep = F.lit(True)
        for token in self.getOrDefault(self.blocked):
            keep = keep & ~F.array_contains(tokens, F.lit(token))
        return dataset.where(keep)
