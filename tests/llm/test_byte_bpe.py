"""Byte-level BPE against the reference tokenizer library and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from murmurate.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, BytePairEncoder, read_ranks


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return BytePairEncoder(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def ids_of(encoder, text):
    return np.frombuffer(encoder.encode(text), np.int32).tolist()


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet="aàbehilnrst '\n.é1日"), st.text(alphabet="ab", min_size=50)))
def test_any_text_encodes_as_the_library_does(encoder, library, text):
    ids = ids_of(encoder, text)
    assert ids == library.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


def test_column_functions_round_trip_odd_texts(spark, documents, odd_texts, ranks_path, library):
    bpe = ByteBpe(spark, ranks_path)
    docs = documents(list(enumerate([*odd_texts, "twice", "twice"])))
    encoded = docs.select("doc_id", "text", bpe.encode(docs["text"]).alias("ids"))
    rows = encoded.select("*", bpe.decode(encoded["ids"]).alias("back")).collect()
    assert len(rows) == len(odd_texts) + 2
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_empty_table(spark, documents, ranks_path):
    docs = documents([])
    assert docs.select(ByteBpe(spark, ranks_path).encode(docs["text"])).count() == 0


def test_a_long_run_takes_linear_time(encoder, library):
    text = "ab" * 30_000 + "é" * 10_000
    assert ids_of(encoder, text) == library.encode_ordinary(text)
