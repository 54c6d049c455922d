"""Text column expressions: message decoding, hashtag pieces, keyword rules.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is a piece of the text between U+0020 spaces that starts with '#'
# and has at least one more character. Only the space character separates
# pieces, so tabs, newlines and punctuation stay inside the tag.
HASHTAG_PIECE = r"(?<![^ ])#[^ ]+"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Text to UTF-8 bytes, unchanged otherwise."""
    return F.encode(text, "UTF-8")


def space_pieces(text: Column) -> Column:
    """Split at every U+0020, keeping empty pieces (leading, inner, trailing)."""
    return F.split(text, " ", -1)


def is_hashtag_piece(piece: Column) -> Column:
    return piece.startswith("#") & (F.length(piece) > 1)


def hashtags_of(text: Column) -> Column:
    """Lower-cased hashtag mentions of a text, in order, as an array.

    Equivalent to splitting at spaces and keeping the pieces that pass
    ``is_hashtag_piece``, but it materialises only the tags, not every word.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(HASHTAG_PIECE), 0)


# Characters a keyword match may not touch: Unicode letters, digits, underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"
# A dotted capital I in lower case is an i and a combining dot: still one letter.
_DOTTED_I = r"(?<=i)\x{307}"


def keyword_regex(keywords: Iterable[str]) -> str:
    """One Java regex matching any of the (already lower-cased) keywords as a
    whole word. Each keyword is quoted with \\Q...\\E, so spaces and
    punctuation in it match literally."""
    alternatives = sorted({k for k in keywords if k}, key=lambda k: (-len(k), k))
    if not alternatives:
        return r"(?!)"
    body = "|".join(r"\Q" + k.replace(r"\E", r"\E\\E\Q") + r"\E" for k in alternatives)
    return rf"(?<!{_WORD_CHAR})(?<!i\x{{307}})(?:{body})(?!{_WORD_CHAR}|{_DOTTED_I})"
