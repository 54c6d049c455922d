"""Removal of passages that documents copy from earlier ones.

Each document is parsed, Lempel-Ziv fashion, into factors copied from documents
with smaller ids; a factor of ``window`` words or more is a duplicate span. The
documents that may serve as reference are not scanned one by one. Their windows
are an index, kept in blocks by hash, and a window of a document is looked up
in the one block that can hold it. The first document that has it, and the place
there, start a factor, which grows while the next windows follow on in the same
place. As every window is looked up, also those across the ends of factors, the
spans are exact.

Three things keep the index small. Of documents with the same words only the
first is indexed; the others are duplicates as a whole. Every window has an
anchor, the short run of words in it with the smallest hash, so equal windows
have equal anchors; only windows whose anchor two texts share are indexed. And
texts travel compressed.

Words are separated by ASCII white space and compared unchanged. Null texts have
no words. Rows with a null ``doc_id`` come before nothing: they lose no words and
are no reference. Rows that repeat a ``doc_id`` are one document to each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches
from murmurate.session import new_run_path, work_root

WINDOW = 50
ANCHOR = 16  # words of an anchor; a window has at least two places for one
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def _run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * _BASE + hashes[i:i + n]
    return _mixed(runs)


def _anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all short runs, and where the anchor of each window starts."""
    size = min(ANCHOR, window)
    runs = _run_hashes(words, size)
    if len(words) < window:
        return runs, np.empty(0, np.int64)
    choices = np.lib.stride_tricks.sliding_window_view(runs, window - size + 1)
    return runs, choices.argmin(axis=1) + np.arange(len(choices))


def _window_hashes(runs: np.ndarray, window: int) -> np.ndarray:
    """A hash of each window, from the short runs that cover it."""
    size = min(ANCHOR, window)
    last = window - size
    n = len(runs) - last
    out = np.zeros(n, np.uint64)
    for at in [*range(0, last, size), last]:
        out = _mixed(out * _BASE + runs[at:at + n])
    return out


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode().split()


def _packed(text: Column) -> Column:
    """``struct<key, words>``: a hash of all words, and the words compressed."""
    @F.arrow_udf("key long, words binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        keys, rows = [], []
        for text in texts:
            words = b" ".join(_words(text))
            keys.append(xxhash.xxh3_64_intdigest(words))
            rows.append(compress(words))
        return pa.StructArray.from_arrays(
            [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(rows, pa.binary())], names=["key", "words"])

    return pack(text)


def _unpack(words: pa.Scalar) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(words.as_py()).split()


def _profiles(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``key`` and the distinct ``anchors`` of documents with a window."""
    @F.arrow_udf("key long, anchors array<long>")
    def profile(texts: pa.Array) -> pa.Array:
        keys, rows = [], []
        for text in texts:
            words = _words(text)
            runs, places = _anchors(words, window)
            keys.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
            rows.append(np.unique(runs[places]).view(np.int64))
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(keys, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.empty(0, np.int64)]))],
            names=["key", "anchors"])

    return (docs.where("doc_id IS NOT NULL").select("doc_id", profile("text").alias("found"))
            .select("doc_id", "found.*").where(F.size("anchors") > 0))


def _shared_windows(texts: DataFrame, window: int) -> DataFrame:
    """``hash`` and ``start`` of the windows whose anchor is among ``anchors``."""
    @F.arrow_udf("array<struct<hash: long, start: int>>")
    def find(packed: pa.Array, wanted: pa.Array) -> pa.Array:
        hashes, starts = [], []
        for words, anchors in zip(packed, wanted):
            runs, places = _anchors(_unpack(words), window)
            known = np.asarray(anchors.values).view(np.uint64)
            at = np.flatnonzero(np.isin(runs, known)[places])
            hashes.append(_window_hashes(runs, window)[at].view(np.int64))
            starts.append(at.astype(np.int32))
        offsets = np.cumsum([0, *map(len, starts)], dtype=np.int32)
        rows = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*hashes, np.empty(0, np.int64)])),
             pa.array(np.concatenate([*starts, np.empty(0, np.int32)]))], names=["hash", "start"])
        return pa.ListArray.from_arrays(offsets, rows)

    return texts.select("doc_id", "key", F.explode(find("words", "anchors")).alias("at")).select("doc_id", "key", "at.*")


def _factors(copied: list[dict], window: int) -> list[dict]:
    """Join windows that follow on both here and in their source."""
    out: list[dict] = []
    for at in sorted(copied, key=lambda row: row["start"]):
        start, source = at["start"], at["source"]
        if out and out[-1]["source"] == source["doc_id"] and out[-1]["end"] == start + window - 1 \
                and start - out[-1]["start"] == source["start"] - out[-1]["source_start"]:
            out[-1]["end"] += 1
        else:
            out.append({"start": start, "end": start + window, "source": source["doc_id"],
                        "source_start": source["start"]})
    return out


def copied_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find and remove what documents copy from earlier ones.

    Returns for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_words``, ``n_removed``, ``kept`` (the other words, joined by blanks, as
    UTF-8) and ``factors``, the copied spans with their first source; a document
    with the words of an earlier one is one factor.
    """
    spark = docs.sparkSession
    small_batches(spark)
    work_root(spark)
    profiles = _profiles(docs, window).checkpoint()
    firsts = profiles.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.any_value("anchors").alias("anchors"))
    anchors = firsts.select("doc_id", "key", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor").checkpoint()
    wanted = anchors.join(shared, "anchor").groupBy("doc_id", "key").agg(F.collect_list("anchor").alias("anchors"))
    packed = docs.select("doc_id", _packed(F.col("text")).alias("packed")).select("doc_id", "packed.*")
    index = new_run_path(spark, "copied-passages")
    _shared_windows(packed.join(wanted, ["doc_id", "key"]), window).write.parquet(index)
    windows = spark.read.parquet(index)

    earliest = windows.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("source"))
    copied = (windows.join(earliest, "hash").where("source.doc_id < doc_id")
              .groupBy("doc_id", "key").agg(F.collect_set(F.struct("start", "source")).alias("copied")))
    whole = (profiles.select("doc_id", "key").join(firsts.select("key", F.col("doc_id").alias("original")), "key")
             .where("original < doc_id").distinct())
    found = whole.join(copied, ["doc_id", "key"], "full")

    @F.arrow_udf("n_words long, n_removed long, kept binary, "
                 "factors array<struct<start: int, end: int, source: long, source_start: int>>")
    def remove(texts: pa.Array, originals: pa.Array, copies: pa.Array) -> pa.Array:
        out = []
        for text, original, copy in zip(texts, originals, copies):
            words = _unpack(text)
            if original.is_valid:
                factors = [{"start": 0, "end": len(words), "source": original.as_py(), "source_start": 0}]
            else:
                factors = _factors(copy.as_py() or [], window)
            keep, at = [], 0
            for factor in factors:
                keep += words[at:factor["start"]]
                at = max(at, factor["end"])
            keep += words[at:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(keep),
                        "kept": b" ".join(keep), "factors": factors})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()),
            ("factors", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                            ("source", pa.int64()), ("source_start", pa.int32())])))]))

    return (packed.join(found, ["doc_id", "key"], "left")
            .select("doc_id", remove("words", "original", "copied").alias("result")).select("doc_id", "result.*"))
