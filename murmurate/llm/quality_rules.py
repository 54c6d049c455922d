"""Quality rules: outliers among documents of the same language and source.

Each text gives a few counts. Texts that are too short or repeat themselves fail
at once. The others become vectors of transformed counts, and the location and
scatter of each language and source are estimated robustly: from the
three quarters of its documents whose covariance has the least determinant. A document far from its
group by Mahalanobis distance is rejected.

The search for them starts at the medians and repeats concentration steps:
take the closest share of the documents, estimate anew. Only means, products and
quantile sketches per group are gathered, so a group may be of any size. Sources
under ``MIN_GROUP`` documents are pooled by language. If a pool is too small as
well, its documents are judged by all documents of the language, and if those are
too few, by all documents there are.

A null text has no words and fails. Null languages and sources are groups too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurate.llm.columns import let
from murmurate.session import work_root

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

SHARE = 0.75  # of a group that the estimate rests on
STEPS = 5
MIN_GROUP = 50
PART_ROWS = 10_000  # of a group that are joined in one place, about
# Spread that every statistic is granted, so that a group of equal texts rejects
# nothing for a small difference.
LEAST_SPREAD = 0.15
# Squared distance: of normal vectors with five dimensions, about 1 in 100,000
# lies beyond it.
MAX_DISTANCE = 30.0

# Scaled so that a difference of LEAST_SPREAD is slight in each.
STATISTICS = {
    "x0": lambda: F.log1p("n_words") / 6,
    "x1": lambda: F.log(F.col("word_chars") / F.col("n_words")),
    "x2": lambda: F.log1p(5 * F.col("n_symbols") / F.col("n_words")),
    "x3": lambda: F.log1p("n_dup_lines") / 4,
    "x4": lambda: F.col("n_repeat_words") / F.col("n_words"),
}
DIMENSIONS = range(len(STATISTICS))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more in the array."""
    n = REPEAT_WINDOW

    def windows(words: Column) -> Column:
        return F.when(F.size(words) >= n, F.transform(
            F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))
        ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = let(placed, lambda all_: F.filter(all_, lambda one, i: (
            (F.get(all_, i - 1)["hash"] == one["hash"]) | (F.get(all_, i + 1)["hash"] == one["hash"]))))
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda one: one["at"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda so_far, at: F.struct((at + n).alias("end"), (
                so_far["n"] + at + n - F.greatest(so_far["end"], at)).alias("n")),
            lambda total: total["n"])

    return let(words, lambda w: let(windows(w), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def text_counts(text: Column) -> Column:
    """The counts of a text as a struct of longs."""
    def counts(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
        return let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words")))

    return counts(F.coalesce(text, F.lit("")))


def _with_factor(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of the scatter ``s_i_j``."""
    for j in DIMENSIONS:
        for i in DIMENSIONS[j:]:
            rest = F.col(f"s_{i}_{j}") - sum(
                (F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return groups.select("group", *(f"m_{i}" for i in DIMENSIONS),
                         *(f"l_{i}_{j}" for i in DIMENSIONS for j in range(i + 1)))


def _join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add what is known of each row's group, which has a copy for each of its parts."""
    return rows.join(groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "group.last_part"))),
                     ["group", "part"])


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from the group's location."""
    found = _join_groups(rows, groups)
    for i in DIMENSIONS:
        off = F.col(f"x{i}") - F.col(f"m_{i}") - sum(
            (F.col(f"l_{i}_{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        found = found.withColumn(f"y{i}", off / F.col(f"l_{i}_{i}"))
    squares = reduce(lambda a, b: a + b, (F.col(f"y{i}") * F.col(f"y{i}") for i in DIMENSIONS))
    return found.select(*rows.columns, squares.alias("distance"))


def robust_groups(rows: DataFrame) -> DataFrame:
    """Location and scatter factor of each ``group`` of vectors ``x0``, ``x1``, ...;
    ``part`` deals out the rows of large groups."""
    floor = LEAST_SPREAD ** 2
    middle = rows.groupBy("group").agg(*(F.percentile_approx(f"x{i}", 0.5).alias(f"m_{i}") for i in DIMENSIONS))
    spread = (_join_groups(rows, middle).groupBy("group", *middle.columns[1:])
              .agg(*(F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m_{i}")), 0.5).alias(f"d_{i}")
                     for i in DIMENSIONS)))
    groups = _with_factor(spread.select("*", *(
        (F.pow(1.4826 * F.col(f"d_{i}"), 2) + floor if i == j else F.lit(0.0)).alias(f"s_{i}_{j}")
        for i in DIMENSIONS for j in range(i + 1)))).checkpoint()
    for _ in range(STEPS):
        measured = _with_distance(rows, groups)
        cut = measured.groupBy("group").agg(F.percentile_approx("distance", SHARE).alias("cut"))
        close = _join_groups(measured, cut).where("distance <= cut")
        moments = close.groupBy("group").agg(
            *(F.avg(f"x{i}").alias(f"m_{i}") for i in DIMENSIONS),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c_{i}_{j}") for i in DIMENSIONS for j in range(i + 1)))
        groups = _with_factor(moments.select("*", *(
            (F.col(f"c_{i}_{j}") + (floor if i == j else 0.0)).alias(f"s_{i}_{j}")
            for i in DIMENSIONS for j in range(i + 1)))).checkpoint()
    return groups


def _group(level: int, lang: Column | None = None, source: Column | None = None) -> Column:
    """The key of a group; lower levels are narrower."""
    none = F.lit(None).cast("string")
    return F.struct(F.lit(level).alias("level"), (none if lang is None else lang).alias("lang"),
                    (none if source is None else source).alias("source"))


def _groups_of_sources(sizes: DataFrame) -> DataFrame:
    """The groups that the documents of each language and source (``own``) are in,
    and whether the ``group`` ``judges`` them: the narrowest that is large enough
    does. Groups that judge nothing are left out.

    ``sizes`` has ``lang``, ``source`` and their number ``n`` of documents.
    """
    lang, source = F.col("lang"), F.col("source")
    own, pool, language, everything = _group(0, lang, source), _group(1, lang), _group(2, lang), _group(3)
    levels = sizes.select("n", own.alias("own"), F.explode(F.when(
        F.col("n") < MIN_GROUP, F.array(own, pool, language, everything)
    ).otherwise(F.array(own, language, everything))).alias("group"))
    large = (levels.groupBy("group").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= MIN_GROUP) | (F.col("group.level") == 3)))
    levels = levels.drop("n").join(large, "group").checkpoint()
    nearest = levels.groupBy("own").agg(F.min("group").alias("nearest"))
    judging = nearest.select(F.col("nearest").alias("group")).distinct()
    return levels.join(judging, "group").join(nearest, "own").select(
        "own", (F.col("group") == F.col("nearest")).alias("judges"),
        F.col("group").withField("last_part", F.floor(F.col("n") / PART_ROWS)).alias("group"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of each row of ``docs`` (``doc_id``, ``text``, ``lang``,
    ``source``), ``base_failed``, ``distance`` (null if that is true) and ``kept``."""
    work_root(docs.sparkSession)
    counted = (docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts"))
               .select("doc_id", "lang", "source", "counts.*")
               .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                   100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
               .checkpoint())
    sizes = counted.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    groups = _groups_of_sources(sizes).checkpoint()
    counts = [name for name in counted.columns if name not in ("lang", "source")]
    passed = counted.where("NOT base_failed").select(
        *counts, _group(0, F.col("lang"), F.col("source")).alias("own"),
        *(vector().alias(name) for name, vector in STATISTICS.items()))
    rows = passed.join(groups, "own").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("group.last_part") + 1))
    judged = _with_distance(rows.where("judges"), robust_groups(rows.select("group", "part", *STATISTICS)))
    failed = counted.where("base_failed").select(*counts, F.lit(None).cast("double").alias("distance"))
    return judged.select(*counts, "distance").unionByName(failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
