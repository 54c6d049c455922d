"""The labeled corpus as headerless six-field CSV files, written and read.

Fields in order: polarity, src_id, posted, query_tag, handle, text. Every
field is quoted and a quote inside a field is doubled, so commas, quotes,
tabs, newlines and blanks at either end survive; files are UTF-8. Reading
declares the schema (no inference pass) and parses records that span lines.
Such files are read whole by one task each, so a corpus is written as many
files, one per partition, to keep the scan parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_FIELDS = ("polarity", "src_id", "posted", "query_tag", "handle", "text")
CSV_SCHEMA = ("polarity int, src_id bigint, posted string, query_tag string, handle string, "
              "text string")

_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_corpus_csv(train_rows: DataFrame, path: str) -> None:
    """Write the corpus rows as CSV files under ``path`` (overwriting)."""
    (train_rows.select(*CSV_FIELDS).write.mode("overwrite")
     .options(**_OPTIONS).option("quoteAll", "true").csv(path))


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """The six fields of every CSV record under ``path``."""
    return (spark.read.schema(CSV_SCHEMA).options(**_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def corpus_pairs(rows: DataFrame) -> DataFrame:
    """class, text with an empty or null text read as ''."""
    return rows.select(F.col("polarity").cast("int").alias("class"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))
