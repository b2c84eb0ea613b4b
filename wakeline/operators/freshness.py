"""Data freshness metrics based on the lag between event time and ingestion time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
)

from wakeline.functions.times import HOUR, floor_time, lag_minutes, utc_date

MAX_LAG_MINUTES = 30


def lag_histogram(raw: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count ``rows`` per group and whole minute of lag."""
    return raw.groupBy(*group_keys, lag_minutes().alias("lag_minutes")).agg(
        count("*").alias("rows")
    )


def percentiles(
    histogram: DataFrame, group_keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank lag percentiles per group, at rank ``ceil(pct / 100 * row_count)`` for each integer percent.

    Lag in whole minutes has low cardinality, so its histogram is about as small as a quantile sketch,
    is cheaper to build, and gives exact results.
    """
    window = Window.partitionBy(*group_keys)
    ranked = histogram.withColumns(
        {
            "row_count": F.sum("rows").over(window),
            "last_rank": F.sum("rows").over(window.orderBy("lag_minutes")),
        }
    )

    def is_in_bucket(percent: Column) -> Column:
        rank = greatest(
            call_function("div", percent * col("row_count") + 99, lit(100)), lit(1)
        )
        return rank.between(col("last_rank") - col("rows") + 1, col("last_rank"))

    percent_array = expr(f"array({', '.join(map(str, percents))})")
    return ranked.select(
        *group_keys,
        explode(F.filter(percent_array, is_in_bucket)).alias("pct"),
        "row_count",
        "lag_minutes",
    )


def hourly_freshness(
    raw: DataFrame, max_lag_minutes: int = MAX_LAG_MINUTES
) -> DataFrame:
    """Compute p95 lag per ingestion hour and flag hours above ``max_lag_minutes`` as stale."""
    histogram = lag_histogram(raw, floor_time("ingested_at", HOUR).alias("hour_start"))
    p95 = col("lag_minutes")
    return percentiles(histogram, ["hour_start"], [95]).select(
        "hour_start",
        "row_count",
        p95.alias("p95_minutes"),
        (p95 > max_lag_minutes).alias("stale"),
    )


def lag_distribution(raw: DataFrame) -> DataFrame:
    """Compute lag percentiles 0 to 100 per source table and overall (with a null ``source_table``)."""
    table = col("source_table")
    lag = col("lag_minutes")
    grouped = lag_histogram(raw, table).groupingSets([[table, lag], [lag]], table, lag)
    return percentiles(
        grouped.agg(F.sum("rows").alias("rows")), ["source_table"], range(101)
    )


def lag_profile(raw: DataFrame, max_lag_minutes: int = MAX_LAG_MINUTES) -> DataFrame:
    """Report min, max and mean lag, threshold breaches and future-dated rows per ingestion date and source table."""
    lag = lag_minutes()
    return raw.groupBy(
        utc_date("ingested_at").alias("ingest_date"), "source_table"
    ).agg(
        count("*").alias("row_count"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        avg(lag).alias("avg_lag"),
        count_if(lag > max_lag_minutes).alias("over_limit"),
        count_if(col("ingested_at") < col("event_timestamp")).alias("early_rows"),
    )
