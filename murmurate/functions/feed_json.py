"""Strict validation of raw feed payloads with Spark's VARIANT parser.

``try_parse_json`` alone stops after the first complete value, so
``{"text": "a"} junk`` would pass. Wrapping the payload in ``[`` ... ``]`` and
requiring exactly one array element makes the whole line strict: trailing
text, a second value or a dangling comma all break the array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
EMPTY_PAYLOAD = "empty_payload"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
NO_TEXT = "no_text"
TEXT_NOT_STRING = "text_not_string"

REASONS = (NULL_PAYLOAD, EMPTY_PAYLOAD, BAD_JSON, NOT_OBJECT, NO_TEXT, TEXT_NOT_STRING)


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``.

    Column expressions built in Python inline a shared sub-expression at
    every use, so the JSON parser would run once per reference. A
    one-element ``transform`` evaluates ``value`` a single time and hands it
    to the body as a lambda variable.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _checked(payload: Column, value: Column, members: Column) -> Column:
    text_v = members.getField("text")
    id_v = members.getField("id")
    created_v = members.getField("created_at")
    reason = (F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
              .when(F.length(payload) == 0, F.lit(EMPTY_PAYLOAD))
              .when(value.isNull(), F.lit(BAD_JSON))
              .when(members.isNull(), F.lit(NOT_OBJECT))
              .when(text_v.isNull(), F.lit(NO_TEXT))
              .when(F.schema_of_variant(text_v) != F.lit("STRING"), F.lit(TEXT_NOT_STRING)))
    post_id = F.when(F.schema_of_variant(id_v) == F.lit("BIGINT"),
                     F.try_variant_get(id_v, "$", "bigint"))
    created_at = F.when(F.schema_of_variant(created_v) == F.lit("STRING"),
                        F.try_variant_get(created_v, "$", "string"))
    return F.struct(
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(text_v, "$", "string")).alias("text"),
        post_id.alias("post_id"),
        created_at.alias("created_at_text"),
    )


def parsed_payload(payload: Column) -> Column:
    """A struct of the checks and extracted members of one raw payload.

    Fields: ``reason`` (null when accepted), ``text``, ``post_id``,
    ``created_at_text``. The payload is parsed once, as the first of two array
    elements: whatever closes the array early, or adds to it, moves the mark
    that must come second, a hash of the payload. The parse, the element and the object's members are
    each bound by ``let``.
    """
    mark = F.xxhash64(payload).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark, F.lit("]")))

    def with_elements(elements: Column) -> Column:
        single = F.when(
            (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, 1), "$", "string") == mark),
            F.get(elements, 0))
        return let(single, lambda value: let(
            F.try_variant_get(value, "$", "struct<text variant, id variant, created_at variant>"),
            lambda members: _checked(payload, value, members)))

    return let(F.try_variant_get(wrapped, "$", "array<variant>"), with_elements)


def post_time(created_at_text: Column) -> Column:
    """Parse the feed's ``created_at`` text (``Mon Mar 02 01:02:03 +0000 2026``)
    as an instant, applying its numeric offset; null when not in that form.

    Spark's parser does not accept day-of-week fields, so the leading English
    day abbreviation is checked by a pattern and cut off before parsing.
    """
    well_formed = F.regexp_like(
        created_at_text,
        F.lit(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"))
    return F.when(well_formed, F.try_to_timestamp(F.substring(created_at_text, 5, 1 << 20),
                                                  F.lit("MMM dd HH:mm:ss Z yyyy")))
