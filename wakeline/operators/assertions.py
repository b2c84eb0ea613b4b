"""Unique-key and not-null assertions on warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from wakeline.sources.records import JSON_OPTIONS

UNIQUE_KEY = "unique_key"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class Assertions:
    """Data quality constraints for one table."""

    unique_key: tuple[str, ...]
    not_null: tuple[str, ...]


ASSERTIONS = {
    "bronze": Assertions(
        ("event_id",),
        ("event_id", "event_timestamp", "source_table", "business_key", "operation"),
    ),
    "silver": Assertions(("business_key",), ("business_key", "effective_at")),
    "gold": Assertions(
        ("order_date", "region"),
        ("order_date", "region", "order_count", "total_amount"),
    ),
}


def repeated_keys(layer: str, table: DataFrame) -> DataFrame:
    """Return one violation per duplicate key. ``evidence`` holds the key values joined by ``|``."""
    key_cols = ASSERTIONS[layer].unique_key
    key_values = (coalesce(col(name).cast("string"), lit("")) for name in key_cols)
    return (
        table.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
        .select(
            lit(layer).alias("layer"),
            lit(UNIQUE_KEY).alias("assertion"),
            lit(",".join(key_cols)).alias("subject"),
            concat_ws("|", *key_values).alias("evidence"),
            "row_count",
        )
    )


def rows_with_nulls(layer: str, table: DataFrame) -> DataFrame:
    """Return one violation per row with a null in a required column. ``evidence`` holds the full row as JSON."""
    required_cols = ASSERTIONS[layer].not_null
    return table.filter(
        " OR ".join(f"{name} IS NULL" for name in required_cols)
    ).select(
        lit(layer).alias("layer"),
        lit(NOT_NULL).alias("assertion"),
        concat_ws(
            ",", *(when(col(name).isNull(), name) for name in required_cols)
        ).alias("subject"),
        to_json(struct("*"), JSON_OPTIONS).alias("evidence"),
        lit(1).cast("bigint").alias("row_count"),
    )


CHECKS = {UNIQUE_KEY: repeated_keys, NOT_NULL: rows_with_nulls}


def violations(
    tables: Mapping[str, DataFrame], assertions: tuple[str, ...] = tuple(CHECKS)
) -> DataFrame:
    """Return all violations of the selected assertions in the given layers."""
    violation_dfs = (
        CHECKS[assertion](layer, table)
        for layer, table in tables.items()
        for assertion in assertions
    )
    return reduce(DataFrame.union, violation_dfs)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count of each required column in the given layers, scanning each table once."""

    def count_nulls(layer: str, table: DataFrame) -> DataFrame:
        col_stats = (
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
            )
            for name in ASSERTIONS[layer].not_null
        )
        return table.agg(array(*col_stats).alias("columns")).select(
            lit(layer).alias("layer"), inline("columns")
        )

    counts = reduce(
        DataFrame.union, (count_nulls(layer, table) for layer, table in tables.items())
    )
    return counts.withColumn("passed", col("null_count") == 0)
