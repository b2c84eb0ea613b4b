"""Audits of event identity, ordering and partitioning in the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    map_values,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.json_texts import diff_json_fields
from wakeline.functions.text import digest
from wakeline.functions.times import SECOND, elapsed, utc_date
from wakeline.operators.envelopes import OPERATIONS
from wakeline.operators.lookups import KeyPrefilter
from wakeline.operators.parsing import with_pushdown_barrier
from wakeline.operators.skew import SkewAwareWindow
from wakeline.operators.versions import EVENT_CONTENT, ROW_KEY, latest
from wakeline.session import materialize

# These columns identify an event within one source row; rows that share them are deliveries of the same event.
EVENT_ORDER = ("event_timestamp", "event_id")

_EVENT_KEY = ("source_table", "business_key", *EVENT_ORDER)


def table_profile(raw: DataFrame) -> DataFrame:
    """Return row counts by operation, distinct key count and key range per day and source table."""
    key_counts = raw.groupBy("event_date", *ROW_KEY).agg(
        count("*").alias("row_count"),
        *(count_if(col("operation") == name).alias(f"{name}s") for name in OPERATIONS),
    )
    return key_counts.groupBy("event_date", "source_table").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "inserts", "updates", "deletes")
        ),
        count("*").alias("key_count"),
        F.min("business_key").alias("min_key"),
        F.max("business_key").alias("max_key"),
    )


def partition_date_shifts(raw: DataFrame) -> DataFrame:
    """Return the distribution of each UTC day's rows over partition dates, which use the source's UTC offset."""
    date_counts = raw.groupBy("event_date", "partition_date").agg(
        count("*").alias("row_count")
    )
    return date_counts.select(
        "event_date",
        "partition_date",
        datediff("partition_date", "event_date").alias("day_shift"),
        "row_count",
        (
            col("row_count") / F.sum("row_count").over(Window.partitionBy("event_date"))
        ).alias("share"),
    )


def reused_event_ids(raw: DataFrame) -> DataFrame:
    """Find event IDs shared by rows with different content, as opposed to redeliveries of one event."""
    payload_columns = ("payload_json", "payload_before_json")
    metadata_columns = [name for name in EVENT_CONTENT if name not in payload_columns]
    # Reused IDs are usually rare, so a narrow hash-based first pass lets most rows skip the exact comparison.
    fingerprint = xxhash64(*EVENT_CONTENT)
    ids = raw.groupBy("event_id").agg(
        (F.min(fingerprint) < F.max(fingerprint)).alias("is_reused")
    )
    prefilter = KeyPrefilter(
        materialize(ids.filter("is_reused"), "reused-ids"), "event_id"
    )
    variants = (
        prefilter.possible_matches(raw)
        .groupBy(*metadata_columns, *map(digest, payload_columns))
        .agg(count("*").alias("copies"))
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variant_count"),
            count_distinct(*ROW_KEY).alias("key_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
        .filter(col("variant_count") > 1)
    )


def shared_keys(raw: DataFrame) -> DataFrame:
    """Find business keys used by multiple source tables, and count the rows masked by deduplicating on key alone."""
    latest_per_table = latest(raw, ROW_KEY, through="ingested_at")
    latest_event = F.max(struct(*EVENT_ORDER, "ingested_at", "source_table", "copies"))
    return (
        latest_per_table.groupBy("business_key")
        .agg(
            count("*").alias("table_count"),
            F.sum("copies").alias("row_count"),
            latest_event["source_table"].alias("winning_table"),
            (F.sum("copies") - latest_event["copies"]).alias("hidden_rows"),
        )
        .filter(col("table_count") > 1)
    )


def sequence_anomalies(raw: DataFrame) -> DataFrame:
    """Find events whose operation is an invalid transition from the previous event for the same source row."""
    events = _event_timelines(raw, through="operation").previous(
        "previous", "operation"
    )
    previous_operation = col("previous.operation")
    is_insert = col("operation") == "insert"
    anomaly = (
        when(previous_operation.isNull() & ~is_insert, "no_insert")
        .when((previous_operation != "delete") & is_insert, "insert_on_live")
        .when((previous_operation == "delete") & ~is_insert, "change_after_delete")
    )
    labelled = events.select(
        *_EVENT_KEY,
        "operation",
        previous_operation.alias("previous_operation"),
        anomaly.alias("anomaly"),
    )
    return labelled.filter(col("anomaly").isNotNull())


def broken_before_images(raw: DataFrame) -> DataFrame:
    """Find events whose before image differs from the previous event's after image, indicating a lost change."""
    events = _event_timelines(raw, through="payload_before_json").previous(
        "previous", "operation", "payload_json"
    )
    # Identical strings are equal as JSON, so only the few pairs that differ need parsing.
    candidates = events.filter(
        col("operation").isin("update", "delete")
        & (col("previous.operation") != "delete")
        & (col("payload_before_json") != col("previous.payload_json"))
    )
    changes = diff_json_fields("previous.payload_json", "payload_before_json")
    differences = array_remove(map_values(changes), "unchanged")
    return (
        with_pushdown_barrier(
            candidates, "differing_fields", array_size(differences).cast("bigint")
        )
        .filter(col("differing_fields") > 0)
        .select(
            *_EVENT_KEY,
            col("previous.event_id").alias("previous_event_id"),
            col("previous.event_timestamp").alias("previous_timestamp"),
            "differing_fields",
        )
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Count the rows that arrived after a newer change to the same key, per ingest date and source table."""
    # Break ingestion time ties by event time, so rows that arrive together cannot mark each other as late.
    arrival_order = ("ingested_at", "event_timestamp")

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*ROW_KEY, *arrival_order).agg(count("*").alias("copies"))

    # Include the count so that a hot key's slice summaries need the same columns as its rows and reuse their scan.
    change = struct("event_timestamp", "copies")
    arrivals = SkewAwareWindow(raw, ROW_KEY, arrival_order, count_copies).running_max(
        "newest", change
    )
    arrivals = arrivals.withColumn("newest", col("newest.event_timestamp"))
    is_late = col("event_timestamp") < col("newest")
    return arrivals.groupBy(
        utc_date("ingested_at").alias("ingest_date"), "source_table"
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum(when(is_late, col("copies")).otherwise(0)).alias("out_of_order"),
        F.max(when(is_late, elapsed("event_timestamp", "newest", SECOND))).alias(
            "max_behind_seconds"
        ),
    )


def _event_timelines(raw: DataFrame, through: str) -> SkewAwareWindow:
    """Build a window over each source row's events, keeping each event's top-ranked delivery and columns up to ``through``."""
    return SkewAwareWindow(
        raw,
        ROW_KEY,
        EVENT_ORDER,
        lambda df: latest(df, [*ROW_KEY, *EVENT_ORDER], through),
    )
