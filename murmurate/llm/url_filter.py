"""URL verdicts from rules and, where none fits, from two character models.

URLs that a rule decides train two smoothed variable-order Markov models, one of
accepted and one of rejected URLs. A character's probability after its context
mixes the counts of the longest context with the estimate for the next shorter
one, weighted by how many kinds of characters have followed (Witten-Bell). A URL
is judged by the mean log-likelihood difference of its characters; the boundary
is where a third of the decided URLs, which the models do not see, are told apart
best, both kinds counting alike.

The counts stay distributed: the differences are worked out for each distinct
character and context, and joined to the URLs. Without decided URLs of both
kinds, what no rule decides is allowed. The models read all that follows the
scheme, with query and fragment. A URL without ``://`` has an empty host and path
and is read as it is; a null URL is an empty text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurate.session import work_root

CONTEXT = 4  # characters before the one that is predicted
START, END = "\x02", "\x03"
ALPHABET = 256  # the last resort is one in this many
UNIT = 1_000_000  # differences are summed as whole millionths, in any order alike
BINS = 200  # of the calibration, for each unit of log-likelihood
WIDEST = 20.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def model_text(url: Column) -> Column:
    """What the models read: the URL from its host on (ASCII letters of it in lower
    case), or all of it if it has no scheme."""
    after_host = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.concat(url_parts(url)[0], after_host)).otherwise(url), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null: the host or a
    subdomain of it, and a path that starts like the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """Each character of a text, and its end, after its context."""
    padded = F.concat(F.lit(START * CONTEXT), text, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1),
                       lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))


def _log_ratios(examples: DataFrame, grams: DataFrame) -> DataFrame:
    """``ratio``, in millionths, of each distinct ``gram``; ``examples`` has
    ``gram`` and the boolean ``accepted``."""
    counts = examples.groupBy("gram").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).checkpoint()
    out = grams.select("gram", F.substring("gram", CONTEXT + 1, 1).alias("next"),
                       F.lit(1.0 / ALPHABET).alias("p_accepted"), F.lit(1.0 / ALPHABET).alias("p_rejected"))
    for order in range(CONTEXT + 1):
        after = (counts.select(F.substring("gram", CONTEXT + 1 - order, order).alias("context"),
                               F.substring("gram", CONTEXT + 1, 1).alias("char"), "accepted", "rejected")
                 .groupBy("context", "char").agg(F.sum("accepted").alias("accepted"),
                                                 F.sum("rejected").alias("rejected"))
                 .groupBy("context").agg(
                     *(f(kind).alias(f"{name}_{kind}") for kind in ("accepted", "rejected")
                       for name, f in (("n", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))),
                     F.map_from_entries(F.collect_list(F.struct(
                         "char", F.struct("accepted", "rejected")))).alias("chars")))
        out = out.withColumn("context", F.substring("gram", CONTEXT + 1 - order, order)).join(after, "context", "left")

        def mixed(kind: str) -> Column:
            seen = F.coalesce(F.try_element_at("chars", F.col("next"))[kind], F.lit(0))
            n, kinds = F.coalesce(f"n_{kind}", F.lit(0)), F.coalesce(f"kinds_{kind}", F.lit(0))
            shorter = F.col(f"p_{kind}")
            return F.when(n > 0, (seen + kinds * shorter) / (n + kinds)).otherwise(shorter)

        out = out.select("gram", "next", mixed("accepted").alias("p_accepted"), mixed("rejected").alias("p_rejected"))
    return out.select("gram", F.round(UNIT * F.log(F.col("p_accepted") / F.col("p_rejected"))).cast("long").alias("ratio"))


def _boundary(decided: DataFrame) -> float | None:
    """The score that tells accepted from rejected best, each kind counting alike."""
    binned = F.round(F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), "score")) * BINS).cast("int")
    rows = sorted((row.bin, row.yes, row.no) for row in decided.groupBy(binned.alias("bin")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).collect())
    all_yes, all_no = (sum(row[i] for row in rows) for i in (1, 2))
    if not all_yes or not all_no:
        return None
    best, at, lost, passed = 1.0, rows[0][0] - 1, 0, all_no  # everything is accepted
    for (place, yes, no), following in zip(rows, [*rows[1:], (rows[-1][0] + 1,)]):
        lost, passed = lost + yes, passed - no
        if lost / all_yes + passed / all_no < best:
            best, at = lost / all_yes + passed / all_no, (place + following[0]) / 2
    return at / BINS


def judge_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (null
    where the models have nothing to tell) for each row of ``pages``."""
    work_root(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    parts = (pages.select("page_id", host.alias("host"), path.alias("path"), model_text(F.col("url")).alias("text"))
             .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block])))
    texts = (parts.select("text", F.when(F.col("rule").isNotNull(), F.col("rule").isin(allow)).alias("accepted"))
             .distinct().withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(3))).checkpoint())
    grams = texts.select("text", "accepted", "fold", F.explode(_grams(F.col("text"))).alias("gram"))
    learned = grams.where("accepted IS NOT NULL AND fold != 0").select("gram", "accepted")
    ratios = _log_ratios(learned, grams.select("gram").distinct()).checkpoint()
    scores = (grams.select("text", "gram").join(ratios, "gram").groupBy("text")
              .agg((F.sum("ratio") / F.count("*") / UNIT).alias("score")).checkpoint())
    boundary = _boundary(texts.where("accepted IS NOT NULL AND fold = 0").join(scores, "text"))
    method = F.lit("allow") if boundary is None else F.when(F.col("score") > boundary, "allow").otherwise("block")
    verdict = F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isNotNull(), "block").otherwise(method)
    return parts.join(scores, "text").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
