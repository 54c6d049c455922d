"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles. To find all fingerprints within a distance,
each is cut into segments: two that differ in few bits differ in fewer still in
one of the segments. A table holds every fingerprint under each of its segments,
and every fingerprint looks up the small Hamming ball around each of its own.
What is found there is compared in full.

Equal fingerprints are looked up once. Texts without words, and null texts, have
the fingerprint zero and are linked like any other. Rows with a null ``doc_id``
take part; a group of nothing else has a null component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches
from murmurate.llm.components import connected_components
from murmurate.session import work_root

HASH_SEED = 42
SEGMENTS = 2
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()  # ASCII letters and blanks only
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles),
                         "<u8", len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def close_pairs(fingerprints: DataFrame, max_distance: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fingerprint`` that differ in
    ``max_distance`` bits or fewer."""
    width = 64 // segments
    starts = range(0, width * segments, width)
    radius = max_distance // segments
    bits = [min(width, 64 - start) if start != starts[-1] else 64 - start for start in starts]
    balls = [[sum(1 << bit for bit in flipped) for size in range(radius + 1)
              for flipped in combinations(range(n), size)] for n in bits]

    def segment(name: str, start: int, n: int) -> Column:
        shifted = F.shiftrightunsigned(F.col(name), start)
        return shifted.bitwiseAND(F.lit((1 << n) - 1)) if n < 64 else shifted

    def keyed(name: str, ball: bool) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("segment"),
                         (segment("fingerprint", start, n).bitwiseXOR(F.col("flip"))).alias("key"))
                for i, (start, n) in enumerate(zip(starts, bits))]
        rows = fingerprints.select("fingerprint")
        parts = [rows.withColumn("flip", F.explode(F.array(*map(F.lit, balls[i]))) if ball
                                 else F.lit(0).cast("long"))
                 .select(F.col("fingerprint").alias(name), keys[i].alias("at")) for i in range(segments)]
        out = parts[0]
        for part in parts[1:]:
            out = out.union(part)
        return out.select(name, "at.segment", "at.key")

    found = keyed("a", ball=True).join(keyed("b", ball=False), ["segment", "key"])
    return (found.where((F.col("a") < F.col("b"))
                        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in ``max_distance`` bits or fewer are
    linked; the component is the smallest ``doc_id`` that links lead to.
    """
    work_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(close_pairs(values, max_distance))
    rooted = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(first, "root").select("fingerprint", "component_id").checkpoint()
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
