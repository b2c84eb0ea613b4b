"""Strict parsing of JSON columns of any depth or length, evaluated once per row."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct

from wakeline.functions.json_values import (
    get_field_text,
    is_valid_json,
    parse_with_sentinel,
    with_python_fallback,
)


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push a filter below the generator that produces its input.
    """
    return df.withColumn(name, explode(array(expression)))


def with_sealed_variants(
    df: DataFrame,
    keys: Collection[str] = (),
    numbers_as_text: Collection[str] = (),
    **json_columns: str,
) -> DataFrame:
    """Parse each of ``json_columns`` into a VARIANT with a sentinel, for reading ``keys``; see ``with_python_fallback``."""
    context = df.sparkSession.sparkContext
    column_pairs = [
        _build_parse_columns(context, name, text, tuple(keys), tuple(numbers_as_text))
        for name, text in json_columns.items()
    ]
    jvm_columns, fallback_columns = zip(*column_pairs)
    return df.select("*", *jvm_columns).select(
        *df.columns, inline(array(struct(*fallback_columns)))
    )


def with_fields(df: DataFrame, text: str, **keys: str) -> DataFrame:
    """Add ``is_json`` and extract text fields from a JSON column. ``keys`` maps output column names to JSON keys."""
    variant = col("sealed")
    fields = {name: get_field_text(variant, key) for name, key in keys.items()}
    parsed = with_sealed_variants(df, keys.values(), keys.values(), sealed=text)
    return parsed.withColumns({"is_json": is_valid_json(variant), **fields}).drop(
        "sealed"
    )


@cache
def _build_parse_columns(
    context: SparkContext, name: str, text: str, keys: tuple, numbers_as_text: tuple
) -> tuple[Column, Column]:
    """Build the JVM parse expression and its Python fallback.

    Cached because building them takes many JVM calls, and keyed by context because a Python UDF is bound to one.
    """
    source = col(text).cast("string")
    return parse_with_sentinel(source).alias(name), with_python_fallback(
        col(name), source, keys, numbers_as_text
    ).alias(name)
