"""Change volume monitoring: baseline checks, capture gaps, key cardinality and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    map_from_entries,
    sequence,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from wakeline.functions.times import MINUTE, elapsed, floor_time, shift_time

BASELINE_DAYS = 7
MAX_DEVIATION = 0.30
MAX_TABLE_DEVIATION = 0.40
MAX_CAPTURE_GAP = timedelta(minutes=30)

# A theta sketch of 2^14 hashes has a standard error of 0.8%, and is exact below that many keys.
_LOG_SKETCH_SIZE = 14

# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def deviation(count: Column, baseline_rows: Column, baseline_days: Column) -> Column:
    """Return the absolute deviation of ``count`` as a fraction of the baseline mean, or null without a baseline."""
    return try_divide(F.abs(count * baseline_days - baseline_rows), baseline_rows)


def exceeds_deviation_limit(
    count: Column, baseline_rows: Column, baseline_days: Column, limit: float
) -> Column:
    """Check whether ``deviation`` exceeds ``limit``. Uses integer arithmetic, so exactly 30% does not exceed 0.30."""
    ratio = Fraction(str(limit)).limit_denominator(1_000_000)
    exceeds_limit = (
        F.abs(count * baseline_days - baseline_rows) * ratio.denominator
        > baseline_rows * ratio.numerator
    )
    return coalesce(exceeds_limit, lit(False))


def daily_count_check(
    raw: DataFrame, per: Sequence[str] = (), limit: float = MAX_DEVIATION
) -> DataFrame:
    """Compare each day's row count with the mean of the previous seven days, excluding empty days.

    With ``per``, each group has its own baseline. Every group is checked on every day in the
    table's date range, so a group that stops receiving data is reported with a count of 0.
    """
    counts = raw.groupBy(*per, "event_date").agg(F.count("*").alias("n"))
    # Referencing n prevents column pruning, so the date range reuses the counts' shuffle instead of rescanning.
    day = when(col("n") > 0, col("event_date"))
    date_range = counts.agg(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    # Each group has at most one entry per calendar day, which bounds this map and the window below.
    counts_by_day = map_from_entries(collect_list(struct("event_date", "n")))
    group_counts = counts.groupBy(*per).agg(counts_by_day.alias("counts"))
    days = group_counts.withColumn("span", date_range).withColumn(
        "event_date", explode(sequence("span.first", "span.last"))
    )
    days = days.select(
        *per, "event_date", try_element_at("counts", "event_date").alias("rows")
    )
    window = (
        Window.partitionBy(*per).orderBy("event_date").rowsBetween(-BASELINE_DAYS, -1)
    )
    n = coalesce("rows", lit(0))
    baseline_rows = F.sum("rows").over(window)
    baseline_days = F.count("rows").over(window)
    return days.select(
        *per,
        "event_date",
        n.alias("n"),
        baseline_days.alias("baseline_days"),
        try_divide(baseline_rows, baseline_days).alias("avg_n"),
        deviation(n, baseline_rows, baseline_days).alias("deviation"),
        exceeds_deviation_limit(n, baseline_rows, baseline_days, limit).alias("alert"),
    )


def daily_duplicate_check(raw: DataFrame) -> DataFrame:
    """Count the duplicated event ids and surplus rows within each day."""
    copies = col("count")
    duplicate_count = count_if(copies > 1)
    return (
        raw.groupBy("event_date", "event_id")
        .count()
        .groupBy("event_date")
        .agg(
            F.sum(copies).alias("row_count"),
            duplicate_count.alias("duplicate_count"),
            F.sum(copies - 1).alias("surplus_rows"),
            (duplicate_count > 0).alias("alert"),
        )
    )


def silences(raw: DataFrame, longer_than: timedelta = MAX_CAPTURE_GAP) -> DataFrame:
    """Find gaps between a source table's consecutive changes that exceed ``longer_than``."""
    # Such a gap cannot fit inside a bucket of width longer_than, so only each bucket's first and last
    # timestamps are needed. The window then sorts buckets instead of individual events.
    buckets = raw.groupBy(
        "source_table", floor_time("event_timestamp", longer_than).alias("bucket")
    ).agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")
    )
    previous_last = lag("last").over(
        Window.partitionBy("source_table").orderBy("bucket")
    )
    return (
        buckets.select(
            "source_table",
            previous_last.alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .filter(col("gap_end") > shift_time("gap_start", longer_than))
        .withColumn("gap_minutes", elapsed("gap_start", "gap_end", MINUTE))
    )


def changed_key_counts(raw: DataFrame) -> DataFrame:
    """Estimate the distinct changed keys per source table, daily and over a rolling seven-day window.

    Each daily sketch keeps the smallest key hashes, so estimates are unaffected by row order or
    duplicates. Weekly estimates union the daily sketches without a second scan.
    """
    daily_sketches = raw.groupBy("source_table", "event_date").agg(
        F.count("*").alias("row_count"),
        # Hash first, because the sketch would ignore an empty key.
        theta_sketch_agg(xxhash64("business_key"), _LOG_SKETCH_SIZE).alias("keys"),
    )
    window_7d = (
        Window.partitionBy("source_table")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "source_table",
        "event_date",
        "row_count",
        theta_sketch_estimate("keys").alias("keys_day"),
        theta_sketch_estimate(
            theta_union_agg("keys", _LOG_SKETCH_SIZE).over(window_7d)
        ).alias("keys_7d"),
    )


def hot_keys(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every key with at least ``share`` of its source table's rows, and none with less than half of that.

    A single scan builds frequent-items sketches with an error below a quarter of ``share``. Only
    sketches are shuffled, regardless of key cardinality.
    """
    max_tracked = round(20 / share)
    top_k = round(2 / share)
    grouped = raw.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = grouped.groupBy("source_table", "merge_group").agg(
        F.count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(business_key, {max_tracked})").alias("sketch"),
    )
    table_sketches = partial_sketches.groupBy("source_table").agg(
        F.sum("rows").alias("table_rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    return (
        table_sketches.select(
            "source_table",
            "table_rows",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(col("count") >= col("table_rows") * share * 0.75)
        .select(
            "source_table",
            col("item").alias("business_key"),
            "table_rows",
            col("count").alias("est_rows"),
        )
    )
