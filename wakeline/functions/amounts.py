"""Money amounts as decimal(38,9), exact over that type's whole range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, try_divide, try_mod, when

from wakeline.schemas import AMOUNT_TYPE

# Matches a decimal number with optional surrounding spaces, sign and exponent.
NUMERIC_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to scale 9. Return null for non-numeric input or overflow."""
    # Rescaling a decimal such as 1e-999999999 would take hours, and it rounds to zero anyway.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-10
    return when(
        text.rlike(NUMERIC_PATTERN),
        when(rounds_to_zero, "0").otherwise(text).try_cast(AMOUNT_TYPE),
    )


def subtract_amounts(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two amounts exactly. Spark's ``-`` operator would lose the ninth decimal place."""
    return _from_unscaled(_to_unscaled(minuend) - _to_unscaled(subtrahend))


def mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded once, half away from zero, to scale 9, or null if ``count`` is 0.

    Spark's ``avg`` first rounds to scale 13 and overflows for amounts of 1e25 or more.
    """
    remainder = try_mod(total, count)
    quotient = try_divide(total - remainder, count)
    fraction = F.round(
        try_divide(remainder.cast("decimal(22,9)"), count.cast("decimal(13,0)")), 9
    )
    return _from_unscaled(_to_unscaled(quotient) + _to_unscaled(fraction))


def _to_unscaled(amount: Column) -> Column:
    return concat(amount.try_cast("string"), lit("E9")).try_cast("decimal(38,0)")


def _from_unscaled(unscaled: Column) -> Column:
    return concat(unscaled.try_cast("string"), lit("E-9")).try_cast(AMOUNT_TYPE)
