"""Bronze layer: raw events with parsed payloads, plus incremental load filters and audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    xxhash64,
)

from wakeline.functions.json_values import is_valid_json
from wakeline.functions.times import HOUR, instant, shift_time, utc_date
from wakeline.operators.parsing import with_sealed_variants
from wakeline.schemas import BRONZE, EVENT_HEADER

# Lookback windows to evaluate, from no lookback up to two weeks.
LOOKBACK_HOURS = (0, 1, 6, 24, 72, 168, 336)


def to_bronze(raw: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Convert all raw rows to the bronze schema, flagging whether each payload parses as strict JSON."""
    json_columns = {
        "payload_parsed": "payload_json",
        "before_parsed": "payload_before_json",
    }
    parse_flags = {name: is_valid_json(col(name)) for name in json_columns}
    parsed = with_sealed_variants(raw, **json_columns).withColumns(
        {**parse_flags, "bronze_loaded_at": instant(run_time)}
    )
    return parsed.select(*BRONZE.columns)


def newer_than(raw: DataFrame, epoch_micros: int) -> DataFrame:
    """Return rows with an event time after ``epoch_micros``. The date predicate enables partition pruning."""
    watermark = timestamp_micros(lit(epoch_micros))
    return raw.filter(
        (col("event_date") >= utc_date(watermark))
        & (col("event_timestamp") > watermark)
    )


def daily_run_losses(raw: DataFrame) -> DataFrame:
    """Count the rows a daily high-watermark load would ingest and those it would permanently skip."""
    is_skipped = col("event_timestamp") <= col("mark_before")
    return (
        _with_daily_watermarks(raw)
        .groupBy("run_day", "mark_before")
        .agg(
            count("*").alias("rows_arrived"),
            (count("*") - count_if(is_skipped)).alias("rows_loaded"),
            count_if(is_skipped).alias("rows_skipped"),
            count_if(is_skipped & (col("operation") == "delete")).alias(
                "deletes_skipped"
            ),
            F.max("mark_after").alias("mark_after"),
        )
    )


def lookback_coverage(
    raw: DataFrame, hours: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """Count the late-arriving rows that daily loads would still miss with each lookback window."""

    def build_coverage_stats(lookback_hours: int) -> Column:
        is_missed = col("event_timestamp") <= shift_time(
            "mark_before", -lookback_hours * HOUR
        )
        return struct(
            lit(lookback_hours).alias("lookback_hours"),
            count("*").alias("row_count"),
            count_if(is_missed).alias("rows_missed"),
            count_if(is_missed & (col("operation") == "delete")).alias(
                "deletes_missed"
            ),
            try_divide(count_if(is_missed), count("*")).alias("missed_share"),
        )

    return (
        _with_daily_watermarks(raw)
        .agg(array(*map(build_coverage_stats, hours)).alias("lengths"))
        .select(inline("lengths"))
    )


def daily_drift(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile raw and bronze per day by row count and header checksum, without reading payloads."""

    def to_signed_hashes(events: DataFrame, sign: int) -> DataFrame:
        fingerprint = xxhash64(*EVENT_HEADER).cast("decimal(20,0)")
        return events.select(
            "event_date",
            lit(sign).alias("sign"),
            (fingerprint * sign).alias("fingerprint"),
        )

    sign = col("sign")
    return (
        to_signed_hashes(raw, 1)
        .union(to_signed_hashes(bronze, -1))
        .groupBy("event_date")
        .agg(
            count_if(sign > 0).alias("raw_rows"),
            count_if(sign < 0).alias("bronze_rows"),
            ((F.sum(sign) != 0) | (F.sum("fingerprint") != 0)).alias("drifted"),
        )
    )


def load_profile(bronze: DataFrame) -> DataFrame:
    """Count total, late (ingested on a later day) and unparsed rows per event date and source table."""
    return bronze.groupBy("event_date", "source_table").agg(
        count("*").alias("row_count"),
        count_if(utc_date("ingested_at") > col("event_date")).alias("late_rows"),
        count_if(~col("payload_parsed")).alias("unparsed_payloads"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _with_daily_watermarks(raw: DataFrame) -> DataFrame:
    """Add each row's ingestion date as ``run_day``, and the bronze watermark before and after that day's load."""
    arrivals = raw.withColumn("run_day", utc_date("ingested_at"))
    # Skipped rows never exceed the watermark, so it can be computed as a running max over all arrivals.
    # There is one row per calendar day, which bounds both the window and the broadcast.
    run_window = Window.orderBy("run_day")
    max_event_time = F.max(F.max("event_timestamp"))
    watermarks = arrivals.groupBy("run_day").agg(
        max_event_time.over(
            run_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("mark_before"),
        max_event_time.over(run_window).alias("mark_after"),
    )
    return arrivals.join(broadcast(watermarks), "run_day")
