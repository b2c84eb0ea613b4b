"""Strict JSON parsing with Spark's VARIANT type.

Spark's parser limits depth and length and rounds long numbers, and copying a VARIANT that is close to
the depth limit overflows the stack. The few affected inputs fall back to a Python parser.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_valid_utf8,
    is_variant_null,
    lit,
    octet_length,
    regexp_count,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from wakeline.functions.json_texts import outline

# Any JSON value can be cast to a string. These cast targets each accept one JSON type, and the last two copy no data.
ONLY_STRINGS = "binary"
ONLY_OBJECTS = "struct<>"
ONLY_ARRAYS = "array<struct<>>"

# A VARIANT of this depth is safe to copy, and inputs of up to twice as many bytes cannot hit a Spark parser limit.
_SAFE_DEPTH = 500

# Random, so that a producer cannot spoof it at the end of its input. It never appears in the output.
_SENTINEL = secrets.token_hex(8)

# A Unicode escape without four hex digits. Spark's parser accepts some non-ASCII letters as digits.
_INVALID_ESCAPE_PATTERN = r"\\(?<!\\\\)(?:\\\\)*+u(?![0-9A-Fa-f]{4})"


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` as the first element of an array whose second element is a sentinel; see ``unwrap_json``.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the
    second element only if the input is exactly one value, which avoids a separate validation pass.
    Input with enough brackets to be too deep to copy is not parsed; see ``with_python_fallback``.
    """
    has_invalid_escape = text.contains(r"\u") & text.rlike(_INVALID_ESCAPE_PATTERN)
    may_be_deep = may_exceed_parser_limits(text) & (
        regexp_count(text, lit(r"[\[{]")) > _SAFE_DEPTH
    )
    return when(
        ~has_invalid_escape & ~may_be_deep,
        try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]'))),
    )


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether ``text`` is long enough that ``parse_with_sentinel`` might reject it even if it is valid JSON."""
    return octet_length(text) > 2 * _SAFE_DEPTH


def with_python_fallback(
    sealed: Column,
    text: Column,
    keys: Collection[str],
    numbers_as_text: Collection[str],
) -> Column:
    """Return ``sealed``, falling back to the Python ``outline`` of ``text`` where Spark could not parse it accurately.

    The fallback applies to long input that was rejected, possibly only for its depth or the length of a key,
    string or number, and to input where a number under a key in ``numbers_as_text`` was rounded to a double.
    """
    needs_fallback = may_exceed_parser_limits(text) & ~is_valid_json(sealed)
    for key in numbers_as_text:
        needs_fallback |= (
            schema_of_variant(get_field(sealed, key, "variant")) == "DOUBLE"
        )
    return coalesce(
        outline(
            when(needs_fallback & is_valid_utf8(text), text),
            keys,
            numbers_as_text,
            _SENTINEL,
        ),
        sealed,
    )


def is_valid_json(sealed: Column) -> Column:
    """Check whether the parsed input was exactly one JSON value."""
    return try_variant_get(sealed, "$[1]", ONLY_STRINGS).eqNullSafe(_SENTINEL.encode())


def unwrap_json(sealed: Column, data_type: str) -> Column:
    """Cast the value parsed by ``parse_with_sentinel`` to ``data_type``; null if the JSON is invalid or the cast fails."""
    return when(is_valid_json(sealed), try_variant_get(sealed, "$[0]", data_type))


def get_field(sealed: Column, key: str, data_type: str) -> Column:
    """Return a top-level field as ``data_type`` without checking the sentinel; null if it is missing or the cast fails."""
    # A JSON path to the key would also work, but Spark throws and catches an exception for each missing key.
    return try_variant_get(sealed, "$[0]", f"`{key}` {data_type}")[key]


def json_type(value: Column) -> Column:
    """Return the type of a JSON value: string, number, boolean, null, object or array."""
    # Only evaluated for scalars; on an object or array it would infer the entire nested schema.
    scalar_type = schema_of_variant(value)
    return (
        when(value.try_cast(ONLY_OBJECTS).isNotNull(), "object")
        .when(value.try_cast(ONLY_ARRAYS).isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def get_field_text(sealed: Column, key: str) -> Column:
    """Return a top-level scalar as text: a string's content, true, false, or a number in plain decimal notation.

    The result is null for JSON null, an object, an array, a missing key, or input that is not a JSON object.
    ``sealed`` must come from ``with_python_fallback``, with the key included in ``numbers_as_text``.
    """
    number_or_boolean = when(
        get_field(sealed, key, "double").isNotNull(), get_field(sealed, key, "string")
    )
    return when(
        is_valid_json(sealed),
        coalesce(
            get_field(sealed, key, ONLY_STRINGS).cast("string"), number_or_boolean
        ),
    )
