"""How many rows a Python worker gets at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT = "10000"
TEXTS = "1000"


def small_batches(spark: SparkSession) -> None:
    """Texts can be long, so workers get ``TEXTS`` rows at a time, unless the
    session has a number of its own."""
    if spark.conf.get(ROWS_SETTING) == SPARK_DEFAULT:
        spark.conf.set(ROWS_SETTING, TEXTS)
