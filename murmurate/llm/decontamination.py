"""Benchmark phrases in documents, found with a positional inverted index.

The terms of the phrases are counted over all documents. Each phrase is then
searched from its two rarest terms: their postings (document and position),
moved back by the terms' places in the phrase, are intersected, and what is left
is compared with the text word by word. With ``slop`` 0 only exact phrases
match; otherwise also phrases whose words stand in order with up to ``slop``
other words between them.

Phrases are searched in blocks of ``BLOCK_PHRASES``, so what is sent to every
executor stays bounded however many there are. Null texts have no words. Rows
that repeat a ``doc_id`` are searched each by its own text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches

BLOCK_PHRASES = 50_000

# Lower-case letters, digits and all bytes of non-ASCII characters make words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


def phrases(text: Column, size: int) -> Column:
    """All runs of ``size`` words, joined by blanks; a shorter text is one run."""
    @F.arrow_udf("array<string>")
    def runs(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = split_words(text.as_py())
            last = max(1, len(words) - size + 1) if words else 0
            out.append([b" ".join(words[i:i + size]).decode() for i in range(last)])
        return pa.array(out, pa.list_(pa.string()))

    return runs(text)


def _term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """How often each of ``terms`` occurs in the documents, if it does."""
    shared = docs.sparkSession.sparkContext.broadcast({term.encode() for term in terms})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(filter(shared.value.__contains__, split_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"term": [term.decode() for term in seen],
                                          "n": pa.array(seen.values(), pa.int64())})

    return (docs.select("text").mapInArrow(count, "term string, n long")
            .groupBy("term").agg(F.sum("n").alias("n")))


def _postings(docs: DataFrame, terms: list[str]) -> DataFrame:
    """The index of ``terms``: ``term``, ``doc_id`` and ``position`` of each use."""
    shared = docs.sparkSession.sparkContext.broadcast({term.encode(): term for term in terms})

    @F.arrow_udf("array<struct<position: int, term: string>>")
    def find(texts: pa.Array) -> pa.Array:
        known = shared.value
        return pa.array([[{"position": i, "term": known[word]}
                          for i, word in enumerate(split_words(text.as_py())) if word in known]
                         for text in texts],
                        pa.list_(pa.struct([("position", pa.int32()), ("term", pa.string())])))

    return docs.select("doc_id", F.explode(find("text")).alias("use")).select("doc_id", "use.*")


def _candidates(docs: DataFrame, block: DataFrame, slop: int) -> DataFrame:
    """Where the two rarest terms of a phrase stand as the phrase has them."""
    texts = [row.phrase for row in block.select("phrase").collect()]
    counts = {row.term: row.n for row in _term_counts(
        docs, sorted({term for text in texts for term in text.split(" ")})).collect()}
    probes = []
    for text in texts:
        rarest = sorted((counts.get(term, 0), i, term) for i, term in enumerate(text.split(" ")))
        if rarest[0][0]:  # else a word of it is in no document
            probes.append((text, *rarest[0][1:], *rarest[min(1, len(rarest) - 1)][1:]))
    spark = docs.sparkSession
    table = F.broadcast(spark.createDataFrame(
        probes, "phrase string, offset_1 int, term_1 string, offset_2 int, term_2 string"))
    uses = _postings(docs, sorted({term for probe in probes for term in (probe[2], probe[4])}))

    def starts(n: int, shifts: Column) -> DataFrame:
        return (uses.join(table, F.col("term") == F.col(f"term_{n}"))
                .select("doc_id", "phrase", F.explode(shifts).alias("shift"),
                        (F.col("position") - F.col(f"offset_{n}")).alias("start"))
                .select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id"),
                        "phrase", (F.col("start") + F.col("shift")).alias("start")))

    near = F.array(*(F.lit(i) for i in range(-slop, slop + 1)))
    return starts(1, F.array(F.lit(0))).join(starts(2, near), ["id", "no_id", "phrase", "start"], "left_semi")


def _match_end(words: list[bytes], phrase: list[bytes], start: int, slop: int) -> int:
    """Where a match that begins at ``start`` ends, or 0."""
    end = start + len(phrase)
    if start < 0:
        return 0
    if words[start:end] == phrase:
        return end
    if not slop or words[start:start + 1] != phrase[:1]:
        return 0
    at = start
    for word in phrase:
        try:
            at = words.index(word, at, end + slop) + 1
        except ValueError:
            return 0
    return at


def find_phrases(docs: DataFrame, wanted: DataFrame, slop: int = 0,
                 block_phrases: int = BLOCK_PHRASES) -> DataFrame:
    """Search ``docs`` (``doc_id``, ``text``) for the phrases in ``wanted``: one
    row for each ``phrase``, with the ``items`` (array of strings) that it is from.

    Returns for each row of ``docs`` its ``doc_id``, ``n_words`` and ``matches``,
    an array of items, first word and the word after the last.
    """
    docs = docs.select("doc_id", "text")
    small_batches(docs.sparkSession)
    blocks = max(1, math.ceil(wanted.count() / block_phrases))
    found = None
    for block in range(blocks):
        part = _candidates(docs, wanted.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block), slop)
        found = part if found is None else found.union(part)
    # A phrase with gaps may begin up to ``slop`` words before its adjusted start.
    found = (found.join(wanted, "phrase").select("id", "no_id", "phrase", "items", F.explode(
                 F.sequence(F.col("start") - slop, F.col("start"))).alias("start"))
             .groupBy("id", "no_id").agg(F.array_sort(F.collect_set(F.struct("start", "phrase", "items"))).alias("at")))

    @F.arrow_udf("n_words long, matches array<struct<items: array<string>, start: int, end: int>>")
    def compare(texts: pa.Array, places: pa.Array) -> pa.Array:
        counts, matches = [], []
        for text, at in zip(texts, places):
            words = split_words(text.as_py())
            counts.append(len(words))
            rows = []
            for place in at.as_py() or ():
                end = _match_end(words, place["phrase"].encode().split(b" "), place["start"], slop)
                if end:
                    rows.append({"items": place["items"], "start": place["start"], "end": end})
            matches.append(rows)
        kind = pa.struct([("items", pa.list_(pa.string())), ("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(matches, pa.list_(kind))], names=["n_words", "matches"])

    same = (F.coalesce("doc_id", F.lit(0)) == F.col("id")) & (F.isnull("doc_id") == F.col("no_id"))
    return (docs.join(found, same, "left").select("doc_id", compare("text", "at").alias("found"))
            .select("doc_id", "found.n_words", "found.matches"))


def contamination(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Which ``items`` (``item_id``, ``text``) share a run of ``window_words``
    words with each document; a shorter item must be in it whole.

    Returns for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (its
    words inside a shared run) and ``items``, the sorted ids as strings.
    """
    windows = (items.select(F.col("item_id").cast("string").alias("item"),
                            F.explode(phrases(F.col("text"), window_words)).alias("phrase"))
               .where("item IS NOT NULL")
               .groupBy("phrase").agg(F.collect_set("item").alias("items")))
    hit_words = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["end"] - 1)))
    return find_phrases(docs, windows).select(
        "doc_id", "n_words", F.size(F.array_distinct(hit_words)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("matches.items"))).alias("items"))
