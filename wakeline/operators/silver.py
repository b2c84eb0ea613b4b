"""Silver layer: the current state of source rows, resolved by last-write-wins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, struct, when, xxhash64

from wakeline.functions.amounts import parse_amount
from wakeline.functions.times import instant, utc_date
from wakeline.operators.parsing import with_fields
from wakeline.operators.versions import ROW_KEY, latest, version
from wakeline.schemas import ALL_TABLES_SILVER, ORDER_STATE, SILVER

ORDERS = "orders"


def is_not_deleted() -> Column:
    """Return a predicate matching rows whose operation is not a delete."""
    return col("operation") != "delete"


def filter_source_table(events: DataFrame, source_table: str = ORDERS) -> DataFrame:
    """Filter events to one source table by exact name match."""
    return events.filter(col("source_table") == source_table)


def order_state(events: DataFrame) -> DataFrame:
    """Return each order's latest change. Deletes are kept as tombstones so a late, older change cannot restore an order."""
    latest_versions = latest(
        filter_source_table(events), ["business_key"], through="payload_json"
    )
    derived_columns = {
        "payload_hash": xxhash64("payload_json"),
        "effective_date": utc_date("event_timestamp"),
    }
    return latest_versions.withColumns(derived_columns).select(*ORDER_STATE)


def live_orders(state: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build silver rows from the non-deleted orders in an ``order_state``, setting invalid JSON payloads to null."""
    orders = with_order_fields(state.filter(is_not_deleted()))
    orders = orders.withColumn("payload", when(col("is_json"), col("payload_json")))
    timestamp_columns = {
        "effective_at": col("event_timestamp"),
        "silver_loaded_at": instant(run_time),
    }
    return orders.withColumns(timestamp_columns).select(*SILVER.columns)


def current_orders(events: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build silver from raw or bronze events, dropping orders whose latest change is a delete."""
    return live_orders(order_state(events), run_time)


def current_rows(events: DataFrame) -> DataFrame:
    """Return the current state of every source table, with each row's first-seen timestamp."""
    latest_versions = events.groupBy(*ROW_KEY).agg(
        F.max(version(through="payload_json", without=ROW_KEY)).alias("winner"),
        F.min("event_timestamp").alias("first_seen_at"),
    )
    return (
        latest_versions.select(
            "*", "winner.*", md5("source_table").alias("table_digest")
        )
        .filter(is_not_deleted())
        .withColumnRenamed("event_timestamp", "effective_at")
        .select(*ALL_TABLES_SILVER.columns)
    )


def with_order_fields(orders: DataFrame) -> DataFrame:
    """Add ``region``, ``status``, ``amount_text`` and the numeric ``amount`` from ``payload_json``, null where missing.

    ``is_json`` flags whether the payload parses. A DataFrame that already has ``amount`` is returned unchanged.
    """
    if "amount" in orders.columns:
        return orders
    parsed = with_fields(
        orders, "payload_json", region="region", status="status", amount_text="amount"
    )
    return parsed.withColumn("amount", parse_amount(col("amount_text")))


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each order that is live in either ``order_state`` version as inserted, deleted, updated or unchanged."""
    event = struct("event_timestamp", "event_id")
    previous_orders = before.filter(is_not_deleted()).select(
        "business_key", event.alias("earlier_event")
    )
    existed_before = col("earlier_event").isNotNull()
    action = (
        when(~existed_before, "inserted")
        .when(~is_not_deleted(), "deleted")
        .when(event != col("earlier_event"), "updated")
        .otherwise("unchanged")
    )
    orders = with_order_fields(
        after.join(previous_orders, "business_key", "left").filter(
            existed_before | is_not_deleted()
        )
    )
    effective_at = col("event_timestamp").alias("effective_at")
    return orders.select(
        "business_key", action.alias("merge_action"), effective_at, "event_id", "amount"
    )
