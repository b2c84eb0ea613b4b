"""Reconciliation of captured data against the source.

Events are unioned and aggregated rather than joined, so duplicates on either side collapse before the shuffle.
Orders are joined, since both sides already have one row per key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from wakeline.functions.json_texts import merge_json_objects, json_digest
from wakeline.functions.times import epoch_micros, instant, utc_date
from wakeline.operators.envelopes import DEFAULT_SCHEMA_VERSION
from wakeline.operators.silver import ORDERS, is_not_deleted, with_order_fields
from wakeline.operators.versions import distinct_days
from wakeline.schemas import AMOUNT_TYPE, SOURCE_ORDER

EVENT_KEY = ("source_table", "business_key", "event_id")
CHANGE_COLUMNS = (*EVENT_KEY, "event_timestamp", "operation")
SIDES = ("source", "target")
SNAPSHOT_FIELDS = ("amount", "region", "status")


def daily_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return counts and checksums of distinct changes per day and source table, for dates in the source.

    ``matched`` compares the changes directly. The checksums are for comparison across runs.
    """
    changes = (
        _union_sides(source, target, *CHANGE_COLUMNS)
        .groupBy("event_date", *CHANGE_COLUMNS)
        .agg(*_presence_flags())
    )
    fingerprint = xxhash64(*CHANGE_COLUMNS).cast("decimal(38,0)")

    def compute_checksum(side: str) -> Column:
        return md5(concat_ws(":", count_if(side), F.sum(when(col(side), fingerprint))))

    return changes.groupBy("event_date", "source_table").agg(
        *(count_if(side).alias(f"{side}_count") for side in SIDES),
        *(compute_checksum(side).alias(f"{side}_checksum") for side in SIDES),
        bool_and(col("source") & col("target")).alias("matched"),
    )


def hash_event_payloads(events: DataFrame) -> DataFrame:
    """Return each change with a digest of its parsed payload as ``content`` (null for invalid JSON)."""
    return events.select(
        "event_date", *CHANGE_COLUMNS, json_digest("payload_json").alias("content")
    )


def event_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find events that are missing, unexpected or altered in the target, for dates in the source.

    Both inputs come from ``hash_event_payloads``. An event is altered if none of its rows match
    across the two sides on timestamp, operation and payload.
    """
    contents = (
        _union_sides(source, target, *CHANGE_COLUMNS, "content")
        .groupBy(*CHANGE_COLUMNS, "content")
        .agg(*_presence_flags())
    )
    events = contents.groupBy(*EVENT_KEY).agg(
        bool_or(col("source") & col("target") & col("content").isNotNull()).alias(
            "agrees"
        ),
        *(
            F.min(when(col(side), col("event_timestamp"))).alias(f"{side}_timestamp")
            for side in SIDES
        ),
    )
    finding = _classify_difference(
        col("source_timestamp"), col("target_timestamp"), "altered"
    )
    return events.filter(~col("agrees")).select(
        *EVENT_KEY, finding, "source_timestamp", "target_timestamp"
    )


def order_differences(snapshot: DataFrame, silver: DataFrame) -> DataFrame:
    """Find orders that are missing, unexpected or different in silver compared with a source snapshot."""
    captured = col("captured")
    source = col("source")
    differing_fields = (
        when(~captured[name].eqNullSafe(source[name]), name) for name in SNAPSHOT_FIELDS
    )
    return _find_snapshot_mismatches(snapshot, silver).select(
        col("business_key").alias("order_key"),
        _classify_difference(source, captured, "different"),
        when(
            captured.isNotNull() & source.isNotNull(), concat_ws(",", *differing_fields)
        ).alias("differing"),
        source["amount"].alias("source_amount"),
        captured["amount"].alias("silver_amount"),
    )


def build_correction_events(
    snapshot: DataFrame,
    snapshot_time: datetime,
    state: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build raw events, timestamped ``snapshot_time``, that reconcile an ``order_state`` with a source snapshot.

    Orders changed at or after that time are skipped. Updates preserve the payload's other fields.
    """
    snapshot_ts = instant(snapshot_time)
    key = col("business_key")
    source = col("source")
    stale_orders = _find_snapshot_mismatches(snapshot, state).filter(
        coalesce(col("event_timestamp") < snapshot_ts, lit(True))
    )
    before_image = merge_json_objects(
        when(col("captured").isNotNull(), col("payload_json")), lit("{}")
    )
    after_image = merge_json_objects(
        coalesce("payload_before_json", lit("{}")),
        when(source.isNotNull(), _snapshot_values()),
    )
    return stale_orders.withColumn("payload_before_json", before_image).select(
        concat(lit(f"snapshot-{epoch_micros(snapshot_time)}-"), key).alias("event_id"),
        snapshot_ts.alias("event_timestamp"),
        instant(run_time).alias("ingested_at"),
        lit(ORDERS).alias("source_table"),
        key,
        when(source.isNull(), "delete")
        .when(isnull("captured"), "insert")
        .otherwise("update")
        .alias("operation"),
        coalesce(after_image, lit("{}")).alias("payload_json"),
        "payload_before_json",
        lit(DEFAULT_SCHEMA_VERSION).cast("bigint").alias("schema_version"),
        *(
            utc_date(snapshot_ts).alias(name)
            for name in ("partition_date", "event_date")
        ),
    )


def _find_snapshot_mismatches(snapshot: DataFrame, orders: DataFrame) -> DataFrame:
    """Find keys whose ``source`` and ``captured`` values differ. Either struct is null if that side has no order."""
    values = struct(*SNAPSHOT_FIELDS)
    source = snapshot.withColumn("amount", col("amount").cast(AMOUNT_TYPE)).select(
        col("order_key").alias("business_key"), "customer_key", values.alias("source")
    )
    captured = with_order_fields(orders).withColumn(
        "captured", when(is_not_deleted(), values)
    )
    return source.join(captured, "business_key", "full").filter(
        ~col("captured").eqNullSafe(col("source"))
    )


def _snapshot_values() -> Column:
    """Serialize the payload fields available in the snapshot as JSON."""
    amount = col("source.amount").cast(SOURCE_ORDER["amount"])
    # Many JSON parsers read numbers as doubles, which hold 15 digits. Write longer amounts as strings to keep precision.
    json_amount = when(F.abs(amount) < 10**13, amount.cast("variant")).otherwise(
        amount.cast("string").cast("variant")
    )
    string_fields = {
        "id": "business_key",
        "customer": "customer_key",
        "region": "source.region",
        "status": "source.status",
    }
    values = struct(
        json_amount.alias("amount"),
        *(col(column).alias(key) for key, column in string_fields.items()),
    )
    return to_json(values, {"ignoreNullFields": "false"})


def _union_sides(source: DataFrame, target: DataFrame, *columns: str) -> DataFrame:
    target = target.filter(col("event_date").isin(distinct_days(source, "event_date")))
    return source.select("event_date", *columns, lit("source").alias("side")).union(
        target.select("event_date", *columns, lit("target"))
    )


def _presence_flags() -> list[Column]:
    return [bool_or(col("side") == side).alias(side) for side in SIDES]


def _classify_difference(
    source_value: Column, target_value: Column, mismatch_label: str
) -> Column:
    finding = (
        when(target_value.isNull(), "missing")
        .when(source_value.isNull(), "unexpected")
        .otherwise(mismatch_label)
    )
    return finding.alias("finding")
