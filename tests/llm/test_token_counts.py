"""Token counts against the tokenizer libraries, which build the tokens of whole texts."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from murmurate.llm.token_counts import MergeCounter, UnigramCounter, read_pieces, token_counter

SMALL = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "ba": -4.0, "aba": -6.0, "▁a": -4.0, "▁ab": -5.5, "bb": -3.5,
         "▁▁": -5.0}
CROSSING = {**SMALL, "b▁a": -4.5}  # a piece that begins in one word and ends in the next


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab xé\n", max_size=30), st.sampled_from([SMALL, CROSSING]))
def test_unigram_ties_blanks_and_unknown_characters(text, pieces):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback=False))
    expected = len(tokenizer.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids) if text else 0
    assert UnigramCounter(pieces, False).count(text) == expected


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path):
    return MergeCounter(*read_pieces(model_path))


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet="   athe▁ringso\n", max_size=80)))
def test_merges_of_any_text(library, counter, text):
    assert counter.count(text) == len(library.encode(text))


def test_long_runs_of_blanks(library, counter):
    for n in range(70):
        for text in (" " * n, " " * n + "word", "word" + " " * n):
            assert counter.count(text) == len(library.encode(text))


def test_column_function_over_odd_texts(spark, documents, odd_texts, model_path, library):
    docs = documents(list(enumerate([*odd_texts, "a word like others" * 5_000, "x" * 50_000])))
    count = token_counter(spark, model_path, MergeCounter)
    found = docs.select("text", count("text").alias("n")).collect()
    assert len(found) == len(odd_texts) + 2
    for row in found:
        assert row.n == len(library.encode(row.text or ""))
    assert documents([]).select(count("text")).count() == 0
