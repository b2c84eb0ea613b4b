"""Audit reports on producer data quality and ingestion outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    size,
    when,
)

from wakeline.functions.times import (
    floor_time,
    classify_time_format,
    utc_date,
    local_date,
)
from wakeline.operators.envelopes import (
    FIELDS,
    decode,
    parse_messages,
    is_valid,
    valid_envelopes,
    violations,
)
from wakeline.operators.skew import with_group_aggregates
from wakeline.operators.versions import DEDUP_WINDOW, version

COUNTERS = (
    "envelopes_decoded_ok",
    "envelopes_decoded_fail",
    "events_dedup_kept",
    "events_dedup_dropped",
    "events_invalid_timestamp",
)


def field_violations(messages: DataFrame) -> DataFrame:
    """Count messages per failed check and problem type, and how many of them have no other violation."""
    return (
        decode(messages, violations().alias("violations"))
        .filter(~is_valid())
        .select((size("violations") == 1).alias("is_sole"), inline_outer("violations"))
        .groupBy("test_name", "problem")
        .agg(F.count("*").alias("row_count"), count_if("is_sole").alias("sole_count"))
    )


def event_times(messages: DataFrame) -> DataFrame:
    """Return the event timestamp's format, parsed value and dates for each message that is a JSON object."""
    timestamp_text = FIELDS["event_timestamp"].text
    valid = ~FIELDS["event_timestamp"].fails
    event_time = when(valid, col("event_timestamp"))
    return (
        parse_messages(messages)
        .filter(col("syntax_error").isNull())
        .select(
            "message_id",
            when(valid, classify_time_format(timestamp_text))
            .otherwise("invalid")
            .alias("form"),
            event_time.alias("event_timestamp"),
            when(valid, local_date(timestamp_text, event_time)).alias("partition_date"),
            utc_date(event_time).alias("event_date"),
        )
    )


def padded_keys(messages: DataFrame) -> DataFrame:
    """Find business keys that have leading or trailing whitespace in at least one valid message."""
    raw_key = col("spelling")
    return (
        valid_envelopes(decode(messages, FIELDS["business_key"].text.alias("spelling")))
        .groupBy("business_key")
        .agg(
            F.count("*").alias("row_count"),
            count_if(raw_key != col("business_key")).alias("padded_count"),
            count_distinct(raw_key).alias("spelling_count"),
        )
        .filter(col("padded_count") > 0)
    )


def file_summaries(lines: DataFrame) -> DataFrame:
    """Summarize each export file: total, valid and rejected lines, distinct events and event time range."""
    valid = is_valid()
    event_time = when(valid, col("event_timestamp"))
    return (
        decode(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            count_if(valid).alias("valid_count"),
            count_if(~valid).alias("rejected_count"),
            count_distinct(when(valid, col("event_id"))).alias("distinct_events"),
            F.min(event_time).alias("first_event"),
            F.max(event_time).alias("last_event"),
        )
    )


def distinct_changes(
    messages: DataFrame, window: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Return deduplicated valid messages, without payloads, with the start of their publish window."""
    return (
        valid_envelopes(decode(messages))
        .select(
            "message_id",
            floor_time("publish_time", window).alias("window_start"),
            "business_key",
            "source_table",
            "event_id",
            "operation",
            "event_timestamp",
        )
        .distinct()
    )


def superseded(changes: DataFrame) -> DataFrame:
    """Return the ``distinct_changes`` superseded within their window, with the retained event's ID and the cause."""
    dedup_keys = ["window_start", "business_key"]
    event_version = version(through="event_id")
    is_tie = col("event_timestamp") == col("winner.event_timestamp")
    return (
        with_group_aggregates(
            changes,
            dedup_keys,
            F.max(event_version).alias("winner"),
            spread_by="message_id",
        )
        .filter(event_version < col("winner"))
        .select(
            "message_id",
            *dedup_keys,
            "source_table",
            "event_id",
            "operation",
            col("winner.event_id").alias("winner_event_id"),
            when(is_tie, "tie").otherwise("older").alias("cause"),
        )
    )


def ingest_counters(
    decoded: DataFrame, dedup_keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``COUNTERS`` for a load that deduplicates envelopes on ``dedup_keys``.

    Returns one row overall, or one for each ``per`` group. For streaming input, ``per`` must be the time window.
    """
    grouped = decoded.groupBy(
        *per, "reason", *(when(is_valid(), col(key)).alias(key) for key in dedup_keys)
    )
    key_counts = grouped.agg(
        F.count("*").alias("copies"), F.max("partition_date").alias("partition_date")
    )
    return key_counts.groupBy(*per).agg(*_counter_totals())


def _counter_totals() -> list[Column]:
    """Build the ``COUNTERS`` aggregates over deduplicated and invalid rows, each representing ``copies`` input rows."""
    valid, copies = is_valid(), col("copies")

    def sum_if(condition: Column, value: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    counts = (
        sum_if(valid, copies),
        sum_if(~valid, copies),
        count_if(valid),
        sum_if(valid, copies - 1),
        count_if(valid & col("partition_date").isNull()),
    )
    return [count.alias(name) for name, count in zip(COUNTERS, counts)]
