"""Language identification by compression.

Each language has a Zstandard dictionary of raw text. A text is encoded with
every dictionary, and the language whose dictionary makes it smallest wins.
Only lower-case words count, not digits or signs. Long texts are encoded in
blocks, each started afresh, so that a text cannot become its own dictionary;
every block counts.

The score is how much smaller the winner is than the runner-up, as a share of
the runner-up's size. Below ``MIN_MARGIN`` the answer is marked unreliable.
Null texts, and texts without a letter, are ``und`` with score 0.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches

UNDETERMINED = "und"
SAMPLE_DOCS = 128  # texts per language that a dictionary is made of
DICTIONARY_BYTES = 128 * 1024
PIECE_BYTES = 128  # of a text that are taken in a row, about
BLOCK_BYTES = 2 * 1024
MIN_MARGIN = 0.02
LEVEL = 7

has_letter = regex.compile(r"\p{L}").search
between_words = regex.compile(r"[^\p{L}\p{M}]+").sub


def normalize(text: str) -> bytes:
    """Lower-case words with single blanks between them."""
    return between_words(" ", text.lower()).encode()


def spread_pieces(data: bytes, size: int) -> bytes:
    """``data``, or if it is longer than ``size`` bytes, pieces of it that are spread
    evenly from its start to its end and fit into them."""
    if len(data) <= size:
        return data
    n = max(1, size // PIECE_BYTES)
    length = max(0, size // n - 1)
    starts = ((len(data) - length) * i // max(1, n - 1) for i in range(n))
    return b" ".join(data[at:at + length].decode(errors="ignore").encode() for at in starts)


def fit_dictionaries(docs: DataFrame, sample_docs: int = SAMPLE_DOCS,
                     dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw dictionaries from rows with ``doc_id``, ``text`` and ``lang``.

    Up to ``sample_docs`` texts of each language are taken, in the order of a
    hash of their ids, and each gives up to an equal part of the dictionary, from
    all over the text, as many texts may open alike. Rows without a text or
    language teach nothing; without any such row there are no dictionaries.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = [row.doc_id for row in known.select("lang", "doc_id")
           .withColumn("place", F.row_number().over(order))
           .where(F.col("place") <= sample_docs).select("doc_id").distinct().collect()]
    part = dictionary_bytes // sample_docs - 1  # and a line end
    small_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def pieces(texts: pa.Array) -> pa.Array:
        return pa.array([spread_pieces(normalize(text.as_py()), part) for text in texts], pa.binary())

    samples: dict[str, list[bytes]] = {}
    for row in (known.where(F.col("doc_id").isin(ids))
                .select("lang", "doc_id", pieces("text").alias("text"))
                .distinct().orderBy("lang", "doc_id", "text").collect()):
        samples.setdefault(row.lang, []).append(bytes(row.text))
    # Ids that occur more than once bring more texts, each with a smaller part.
    return {lang: b"\n".join(spread_pieces(text, min(part, dictionary_bytes // len(texts) - 1)) for text in texts)
            for lang, texts in samples.items()}


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = sorted(dictionaries)
        self.compressors = []
        for lang in self.langs:
            raw = zstandard.ZstdCompressionDict(
                dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=raw, write_content_size=False, write_dict_id=False).compress)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.langs or not has_letter(text):
            return UNDETERMINED, 0.0
        data = normalize(text)
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(compress(block)) for block in blocks), lang)
                       for compress, lang in zip(self.compressors, self.langs))
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


@lru_cache(maxsize=1)
def _classifier(shared: Broadcast) -> CompressionClassifier:
    return CompressionClassifier(shared.value)


def language_identifier(spark, dictionaries: dict[str, bytes]):
    """A column function: text to ``struct<lang, score, reliable>``."""
    shared = spark.sparkContext.broadcast(dictionaries)
    small_batches(spark)

    @F.arrow_udf("lang string, score double, reliable boolean")
    def identify(texts: pa.Array) -> pa.Array:
        predict = _classifier(shared).predict
        found = [predict(text.as_py()) for text in texts]
        scores = pa.array([score for _, score in found], pa.float64())
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), scores,
             pa.array([score >= MIN_MARGIN for _, score in found], pa.bool_())],
            names=["lang", "score", "reliable"])

    return identify
