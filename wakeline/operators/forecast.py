"""Seasonal baseline forecast of each source table's hourly volume.

The model is ``level x weekday factor x hour-of-day share``, fitted on all prior days with
exponentially decaying weights. Outage and spike days are excluded as outliers, since including
them in the baseline would mask the next anomaly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lead,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from wakeline.functions.times import HOUR, MICROSECOND, elapsed, floor_time, instant
from wakeline.operators.volume import MAX_TABLE_DEVIATION

HALF_LIFE_DAYS = 14
YARDSTICK_DAYS = 14

# Outlier days deviate from the daily median by more than this fraction plus three standard deviations of Poisson noise.
_ORDINARY_SPREAD = 0.35

# Shrink weekday factors toward 1 with a prior of one average day plus this many rows, observed one half-life ago.
_PRIOR_ROWS = 50


def forecast_hourly_volume(
    raw: DataFrame,
    start: datetime,
    hours: int = 168,
    limit: float = MAX_TABLE_DEVIATION,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``hours`` hours from an hour-aligned ``start`` using only earlier rows, and compare with actuals.

    ``hour_mean``, the unweighted mean for that hour of day over the prior two weeks, is included as a benchmark.
    """
    hour, row_count = col("hour"), col("n")
    day = floor(hour / 24)
    table_window = Window.partitionBy("source_table")
    day_window = Window.partitionBy("source_table", day)
    weekday_window = Window.partitionBy("source_table", pmod(day, 7))
    hour_window = Window.partitionBy("source_table", pmod(hour, 24))
    day_rows = col("day_rows")
    median_day = col("median_day")

    def mask_outliers(value: Column) -> Column:
        return when(
            F.abs(day_rows - median_day)
            <= _ORDINARY_SPREAD * median_day + 3 * sqrt(median_day + 1),
            value,
        )

    def weighted_sum(value: Column, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(mask_outliers(value * col("weight"))).over(window), lit(0.0)
        )

    grid = (
        _hourly_grid(raw, start, hours, 0.5 ** (1 / half_life_days))
        .withColumn("day_rows", when(hour < 0, F.sum(row_count).over(day_window)))
        .withColumn(
            "median_day",
            percentile(day_rows, 0.5, ceil(col("weight") * 1e9)).over(table_window),
        )
    )
    hourly_rate = try_divide(
        weighted_sum(row_count, table_window), weighted_sum(lit(1), table_window)
    )
    level = 24 * hourly_rate
    prior = (24 * hourly_rate + _PRIOR_ROWS) / 2
    weekday_hours = weighted_sum(lit(1), weekday_window)
    weekday_factor = (weighted_sum(row_count, weekday_window) + prior) / (
        weekday_hours * hourly_rate + prior
    )
    hour_share = try_divide(
        weighted_sum(row_count, hour_window), weighted_sum(row_count, table_window)
    )
    # Approximate the Poisson median. It is 0 for hours that are usually empty, so those never alert.
    expected = floor(
        coalesce(level * weekday_factor * hour_share, lit(0.0)) + 1 / 3
    ).cast("double")
    hour_mean = (
        F.sum(when(hour.between(-24 * YARDSTICK_DAYS, -1), row_count)).over(hour_window)
        / YARDSTICK_DAYS
    )
    forecast = grid.withColumns({"expected": expected, "hour_mean": hour_mean}).filter(
        hour.between(0, hours - 1)
    )
    relative_error = try_divide(F.abs(row_count - col("expected")), col("expected"))
    return forecast.select(
        "source_table",
        timestamp_micros(
            unix_micros(instant(start)) + hour * (HOUR // MICROSECOND)
        ).alias("hour_start"),
        row_count.alias("actual"),
        "hour_mean",
        "expected",
        coalesce(relative_error > limit, lit(False)).alias("alert"),
    )


def _hourly_grid(
    raw: DataFrame, start: datetime, hours: int, decay: float
) -> DataFrame:
    """Build an hourly grid of row count ``n`` and ``weight`` for each table seen before ``start`` (hour 0).

    Weights shrink by a factor of ``decay`` per day of age. Only the last two weeks of a gap are zero-filled;
    those days also carry the weight of the matching earlier days in the gap, so an outlier date adds few rows.
    Rows per table, and therefore window sizes, are bounded by the calendar regardless of data volume.
    """
    hour = elapsed(instant(start), floor_time("event_timestamp", HOUR), HOUR)
    day = col("day")
    fill_days = YARDSTICK_DAYS
    counts = (
        raw.filter(hour < hours)
        .groupBy("source_table", hour.alias("hour"))
        .agg(count("*").alias("n"))
    )
    active_days = (
        counts.filter("hour < 0")
        .select("source_table", floor(col("hour") / 24).alias("active"))
        .distinct()
    )

    active_day = col("active")
    next_active = col("next_active")
    gap_days = sequence(greatest(active_day, next_active - fill_days), next_active - 1)
    forecast_days = when(
        next_active == 0, sequence(next_active, lit((hours - 1) // 24))
    ).otherwise(array())
    next_active_expr = lead("active", default=0).over(
        Window.partitionBy("source_table").orderBy("active")
    )
    days = active_days.withColumn("next_active", next_active_expr)
    days = days.withColumn(
        "day", explode(array_union(array(active_day), concat(gap_days, forecast_days)))
    )

    num_periods = greatest(ceil((day - active_day) / fill_days), lit(1))
    weight = (
        F.pow(lit(decay), -1 - day)
        * (1 - F.pow(lit(decay**fill_days), num_periods))
        / (1 - decay**fill_days)
    )
    hours_of_day = explode(sequence(day * 24, day * 24 + 23)).alias("hour")
    grid = days.select(
        "source_table",
        when(day < 0, weight).otherwise(0.0).alias("weight"),
        hours_of_day,
    )
    return grid.join(counts, ["source_table", "hour"], "left").fillna({"n": 0})
