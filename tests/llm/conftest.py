"""Tables of invented documents for the tests of the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function: (doc_id, text) or (doc_id, text, lang, source) rows to a table
    with columns whose names the operators use for themselves."""
    def table(rows):
        rows = [(row[0], row[1], *(row[2:] or ("en", "web")), None if row[1] is None else len(row[1])) for row in rows]
        docs = spark.createDataFrame(rows, SCHEMA)
        return docs.select("*", *(F.lit(7).alias(name) for name in (
            "key", "words", "found", "row", "at", "id", "start", "group", "fingerprint", "n", "removed")))

    return table


@pytest.fixture(scope="session")
def odd_texts():
    """Texts at the edges: none, empty, blanks alone, other white space, one
    word, other scripts, and a very long one."""
    return [None, "", " \t\n ", "\u00a0\u2003", "word", "naïve café, ŽLUŤOUČKÝ kůň\n日本語 テキスト 🙂",
            "a\n\na\n a\n", "it's 'll 123  456   x\r\n\t$$", "lorem ipsum dolor " * 20_000]
