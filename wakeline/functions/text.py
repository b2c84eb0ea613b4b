"""Parsing and normalization of an envelope's string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    sha2,
    substring_index,
    unhex,
    when,
)

# Unicode whitespace, plus the four ASCII separator control characters.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_PATTERN = r"^[+-]?\d+(?:\.0+)?\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in trim removes only U+0020."""
    return btrim(text, lit(WHITESPACE))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign, surrounding whitespace and an all-zero fraction; null if invalid."""
    trimmed = trim_whitespace(text)
    return when(
        trimmed.rlike(INTEGER_PATTERN),
        substring_index(trimmed, ".", 1).try_cast("bigint"),
    )


def mask_numbers(text: Column) -> Column:
    """Replace each run of ASCII digits with a single #."""
    return regexp_replace(text, "[0-9]+", "#")


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 of ``text``, to shuffle and compare instead of the full string."""
    return unhex(sha2(text, 256))
