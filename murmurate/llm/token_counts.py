"""Token counts under a vocabulary of pieces, without building the tokens.

An Aho-Corasick automaton enumerates the vocabulary pieces that end at each
character, and a Viterbi pass carries only what the next step needs: the best way
to each place and its number of tokens. Which way is best is the tokenizer's rule:

* ``UnigramCounter``: the highest total score. Ties go to the longer last piece.
* ``MergeCounter``: the one way that merging pairs by score leads to. Exactly one
  piece that ends at a place can stand beside the last piece of the way it
  continues. Whether two can is a fact about them alone, so it is memoised.

Blanks become the mark ``▁``, and a text gets one more in front. Where no piece
crosses from a word to the marks after it, marks and the word they precede are
counted by themselves and memoised. A character that no piece covers counts one
token for each UTF-8 byte if the vocabulary has byte pieces, else one for each run
of such characters; in the unigram rule it costs the lowest score less 10.

Null texts count like empty ones: no tokens.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from murmurate.llm.batches import small_batches

MARK = "▁"
UNKNOWN_PENALTY = 10.0
MEMO_WORDS = 1_000_000
MEMO_WORD_CHARS = 64


class PieceCounter(ABC):
    """Counts tokens with scored ``pieces``; ``byte_fallback`` as described above."""

    def __init__(self, pieces: dict[str, float], byte_fallback: bool):
        self.pieces = pieces
        self.byte_fallback = byte_fallback
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in pieces:
            self.automaton.add_word(piece)
        if pieces:
            self.automaton.make_automaton()
        separate = MARK in pieces and not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.cut = re.compile(f"{MARK}+[^{MARK}]*" if separate else "(?s:.+)").findall
        self.words: dict[str, int] = {}

    def _endings(self, word: str) -> Iterator[tuple[int, list[int]]]:
        """Each place after a character, and the lengths of the pieces that end there,
        the longest first."""
        place, lengths = 1, []
        for last, length in self.automaton.iter(word) if self.pieces else ():
            while place <= last:
                yield place, lengths
                place, lengths = place + 1, []
            lengths.append(length)
        while place <= len(word):
            yield place, lengths
            place, lengths = place + 1, []

    def _uncovered(self, character: str, after_uncovered: bool) -> int:
        return len(character.encode()) if self.byte_fallback else int(not after_uncovered)

    @abstractmethod
    def count_word(self, word: str) -> int:
        """The number of tokens of a string in which blanks are marks already."""

    def count(self, text: str) -> int:
        if not text:
            return 0
        total, words = 0, self.words
        for word in self.cut(MARK + text.replace(" ", MARK)):
            found = words.get(word)
            if found is None:
                found = self.count_word(word)
                if len(word) <= MEMO_WORD_CHARS:
                    if len(words) >= MEMO_WORDS:
                        words.clear()
                    words[word] = found
            total += found
        return total


class UnigramCounter(PieceCounter):
    """For vocabularies whose scores are log-probabilities."""

    def count_word(self, word: str) -> int:
        unknown = min(self.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        best, count, uncovered = [0.0], [0], [False]
        for end, lengths in self._endings(word):
            top, tokens, alone = None, 0, False
            for length in lengths:
                total = best[end - length] + self.pieces[word[end - length:end]]
                if top is None or total > top:
                    top, tokens = total, count[end - length] + 1
            if not lengths or lengths[-1] != 1:
                total = best[end - 1] + unknown
                if top is None or total > top:
                    top, alone = total, True
                    tokens = count[end - 1] + self._uncovered(word[end - 1], uncovered[end - 1])
            best.append(top)
            count.append(tokens)
            uncovered.append(alone)
        return count[-1]


class MergeCounter(PieceCounter):
    """For byte-pair vocabularies: of two neighbours whose union is a piece, those with
    the highest score merge first, of equal ones those further left."""

    def __init__(self, pieces: dict[str, float], byte_fallback: bool):
        super().__init__(pieces, byte_fallback)
        self.neighbours: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """What plain merging makes of a short string."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.pieces.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves two pieces side by side; with no ``left``, whether it
        builds ``right``."""
        fits = self.merged(left + right) == ([left, right] if left else [right])
        if len(self.neighbours) >= MEMO_WORDS:
            self.neighbours.clear()
        self.neighbours[left, right] = fits
        return fits

    def count_word(self, word: str) -> int:
        last, count, known = [""], [0], self.neighbours
        for end, lengths in self._endings(word):
            for length in lengths:
                piece, before = word[end - length:end], last[end - length]
                fits = known.get((before, piece))
                if fits or fits is None and self._fits(before, piece):
                    tokens = count[end - length] + 1
                    break
            else:
                piece = word[end - 1]
                tokens = count[end - 1] + self._uncovered(piece, end > 1 and last[end - 1] not in self.pieces)
            last.append(piece)
            count.append(tokens)
        return count[-1]


def read_pieces(model_path: str) -> tuple[dict[str, float], bool]:
    """The ordinary pieces of a SentencePiece model with their scores as they
    stand in the file, and whether it also has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                      or model.is_unused(i))}
    return pieces, any(map(model.is_byte, ids))


@lru_cache(maxsize=1)
def _counter(rule: type[PieceCounter], shared: Broadcast) -> PieceCounter:
    return rule(*shared.value)


def token_counter(spark: SparkSession, model_path: str, rule: type[PieceCounter]):
    """A column function: text to its number of tokens (long). ``rule`` is the counter
    for the kind of model in the file; the model must leave texts as they are but
    for blanks."""
    shared = spark.sparkContext.broadcast(read_pieces(model_path))
    small_batches(spark)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(rule, shared)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return count
