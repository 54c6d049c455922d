"""Mixing sources: how often each document goes into a mix of given proportions.

Every source gets a share of all words by its weight. No source may exceed
``MOST_COPIES`` times its own words; what it can't take goes to the others by
weight. A source's target divided by its words is the number of copies that each
of its documents should have. The whole part is certain. The rest is an inclusion
probability, which differs between sources, and is settled by Pareto order
sampling: documents are ranked by random odds divided by inclusion odds, and each
source takes its lowest ranks until its words are used up. One document of the
size that is still missing closes the gap, so a source misses its target by less
than a document.

The random numbers are hashes of ``doc_id``: reruns agree, whatever the
partitioning. Rows that repeat a ``doc_id`` are ranked by size after that; each
of them counts. A null text has size 0, and a null source is a source. Documents
of size 0 are never drawn for their words and take 0. An empty table gives none.

A source may hold any share of the rows. Its ranks are cut into ``BUCKETS``, whose
words are added up first, and only the bucket with the cut is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmurate.session import work_root

MOST_COPIES = 3
BUCKETS = 4096
SALTS = 64  # parts that a source's rows are joined in
SEED = 7
ROUNDING = 1e-9


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space; 0 for null."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets are proportional to the weights below a common level. A source whose
    limit lies under its share at that level gets its limit. In the order of limit
    to weight, the level is the highest that any source would set if it and all
    after it shared what the ones before leave.
    """
    limit = (F.col("source_size") * most_copies).cast("double")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum(F.col("source_size").cast("double")).over(Window.partitionBy()) - F.coalesce(
        F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy())
    return (sources.withColumn("level", left / sharing)
            .withColumn("target", F.least(limit, level * F.col("weight"))).drop("level"))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add what is known of each row's source, which meets numbered rows in ``SALTS`` places."""
    salt = F.pmod("row", F.lit(SALTS)) if "row" in rows.columns else F.lit(0)
    sources = (sources.withColumnRenamed("source", "of_source")
               .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("salt") == salt),
                     "left").drop("of_source", "salt")


def _ranked(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Every row with its copies, its ``rank`` in the order of the sample and the
    ``bucket`` of that rank."""
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("whole", F.floor(copies + ROUNDING))
               .withColumn("chance", F.greatest(copies - F.col("whole"), F.lit(0.0)))
               .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 11) + 0.5) / float(1 << 53)
    odds = draw / (1 - draw) * (1 - F.col("chance")) / F.col("chance")
    return (_join_sources(sizes, sources).withColumn("odds", F.when(F.col("chance") > ROUNDING, odds))
            .withColumn("rank", F.when(F.col("odds").isNotNull(), F.struct("odds", "size", "row")))
            .withColumn("bucket", F.floor(BUCKETS * F.col("odds") / (1 + F.col("odds")))))


def _cuts(ranked: DataFrame) -> DataFrame:
    """For each source the last ``rank`` that still fits, and the words then missing."""
    drawn = ranked.where(F.col("rank").isNotNull())
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    buckets = (drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
               .withColumn("before", F.sum("words").over(by_bucket) - F.col("words"))
               .where(F.col("before") + F.col("words") > F.col("wanted")))
    crossed = buckets.groupBy("source").agg(F.min(F.struct("bucket", "before")).alias("cut"))
    in_order = Window.partitionBy("source").orderBy("rank")
    inside = (_join_sources(drawn, crossed).where(F.col("bucket") == F.col("cut.bucket"))
              .withColumn("words", F.col("cut.before") + F.sum("size").over(in_order)))
    fits = F.col("words") <= F.col("wanted")
    return inside.groupBy("source").agg(
        F.any_value("cut.bucket").alias("cut"), F.max(F.when(fits, F.col("rank"))).alias("last"),
        (F.any_value("wanted") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.any_value("cut.before")))
        .alias("missing"))


def mix_sources(docs: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``text``, ``source``) a mix takes.

    ``weights`` has one row for each ``source`` with its ``weight``, above 0; a
    source without one gets no share. Returns ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, ``target`` (words the mix should take from the source),
    ``copies`` and ``taken``, the words of all copies.
    """
    work_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    weights = weights.select("source", F.col("weight").cast("double").alias("weight"))
    totals = _join_sources(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    shares = source_targets(totals.where("weight > 0"), most_copies).select("source", "target")
    sources = (_join_sources(totals, shares).select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))
               .checkpoint())
    ranked = _ranked(sizes, sources)
    cuts = _cuts(ranked).checkpoint()
    placed = _join_sources(ranked, cuts)
    # A source without a cut has room for all that it drew from.
    inside = F.col("rank").isNotNull() & (F.col("cut").isNull() | (F.col("bucket") < F.col("cut"))
                                          | F.coalesce(F.col("rank") <= F.col("last"), F.lit(False)))
    off = F.abs(F.col("size") - F.col("missing"))
    closing = (placed.where(F.col("rank").isNotNull() & ~inside & (off < F.col("missing")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank")).alias("closing"))
               .select("source", F.col("closing.rank.row").alias("closing")))
    copies = F.col("whole") + (inside | F.coalesce(F.col("row") == F.col("closing"), F.lit(False))).cast("long")
    return (_join_sources(placed, closing).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
