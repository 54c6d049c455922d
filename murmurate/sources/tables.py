"""Declared schemas and scans of the input tables.

Every scan names its schema up front, so Spark never samples files to infer
one, and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("author_id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("broker_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

TRAIN_ROWS = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("polarity", T.IntegerType(), False),
    T.StructField("src_id", T.LongType(), False),
    T.StructField("posted", T.StringType(), False),
    T.StructField("query_tag", T.StringType(), False),
    T.StructField("handle", T.StringType(), False),
    T.StructField("text", T.StringType()),
])

DASHBOARD_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("polled_at", T.TimestampType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("max_age_s", T.IntegerType(), False),
])

TRACKED_KEYWORDS = T.StructType([
    T.StructField("keyword_id", T.LongType(), False),
    T.StructField("keyword", T.StringType(), False),
    T.StructField("active", T.BooleanType(), False),
])

MODEL_RECIPES = T.StructType([
    T.StructField("recipe", T.StringType(), False),
    T.StructField("max_n", T.IntegerType(), False),
    T.StructField("vocab_size", T.IntegerType(), False),
    T.StructField("min_doc_freq", T.IntegerType(), False),
    T.StructField("stop_words", T.BooleanType(), False),
    T.StructField("classifier", T.StringType(), False),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])

SCHEMAS = {
    "feed_lines": FEED_LINES,
    "topic_messages": TOPIC_MESSAGES,
    "train_rows": TRAIN_ROWS,
    "dashboard_polls": DASHBOARD_POLLS,
    "tracked_keywords": TRACKED_KEYWORDS,
    "model_recipes": MODEL_RECIPES,
    "events": EVENTS,
    "documents": DOCUMENTS,
    "labels": LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None, single_file: bool | None = None) -> DataFrame:
    """Streaming scan of one table's Parquet files: a folder that files land
    in, a glob, or one file (``*.parquet``).

    The file stream source treats a plain path as a folder, so a single file
    is passed as a one-file glob (its last character in brackets).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    path = path.rstrip("/")
    if single_file if single_file is not None else path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose input tables as temporary views under their own names, so that
    they (and job results registered the same way) can be queried in SQL."""
    names = names or sorted(SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
