"""Explicit schemas for every input and table. The library never infers a schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from wakeline.functions.times import utc_date

Columns = Mapping[str, str]

AMOUNT_TYPE = "decimal(38,9)"

RAW_EVENT = {
    "event_id": "string",
    "event_timestamp": "timestamp",
    "ingested_at": "timestamp",
    "source_table": "string",
    "business_key": "string",
    "operation": "string",
    "payload_json": "string",
    "payload_before_json": "string",
    "schema_version": "bigint",
    "partition_date": "date",
}

# Columns that identify a change event, excluding its payloads.
EVENT_HEADER = (
    "event_id",
    "event_timestamp",
    "ingested_at",
    "source_table",
    "business_key",
    "operation",
)

BUS_MESSAGE = {"message_id": "bigint", "publish_time": "timestamp", "body": "binary"}

EXPORT_LINE = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

DEAD_LETTER = {
    "letter_id": "bigint",
    "failed_at": "timestamp",
    "raw_text": "string",
    "error_text": "string",
}

# Output schema for invalid input: a dead letter plus the first validation check it failed.
REJECTED_RECORD = DEAD_LETTER | {"reason": "string"}

SOURCE_ORDER = {
    "order_key": "string",
    "customer_key": "string",
    "region": "string",
    "status": "string",
    "amount": "decimal(18,2)",
    "updated_at": "timestamp",
}

VALIDATION_REQUEST = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "body": "string",
}

VALIDATION_ALERT = {
    "request_id": "bigint",
    "kind": "string",
    "target_date": "date",
    "observed": "double",
    "threshold": "double",
    "message": "string",
}

VIOLATION = {
    "layer": "string",
    "assertion": "string",
    "subject": "string",
    "evidence": "string",
    "row_count": "bigint",
    "checked_at": "timestamp",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partition column, and the clustering columns that sort rows within a file.

    Rows with a null in a ``required`` column are rejected. ``day_of`` names the timestamp column whose UTC date
    is the partition value.
    """

    columns: Columns
    partition_by: str
    cluster_by: tuple[str, ...]
    required: tuple[str, ...] = ()
    day_of: str | None = None

    def partition_value(self) -> Column:
        return utc_date(self.day_of) if self.day_of else col(self.partition_by)


RAW = TableSpec(
    RAW_EVENT | {"event_date": "date"},
    "event_date",
    ("source_table", "business_key"),
    required=tuple(name for name in RAW_EVENT if name != "payload_before_json"),
    day_of="event_timestamp",
)

# Payloads are stored as strings to preserve arbitrary nesting and full numeric precision.
# The flags indicate whether each payload is strict JSON.
BRONZE = TableSpec(
    RAW_EVENT
    | {
        "payload_parsed": "boolean",
        "before_parsed": "boolean",
        "bronze_loaded_at": "timestamp",
        "event_date": "date",
    },
    "event_date",
    ("source_table", "business_key"),
)

ORDER_FIELDS = {
    "region": "string",
    "status": "string",
    "amount_text": "string",
    "amount": AMOUNT_TYPE,
}

# The payload is null unless it is strict JSON. Its main fields are extracted into columns, so gold need not read it.
SILVER = TableSpec(
    {
        "business_key": "string",
        "operation": "string",
        "effective_at": "timestamp",
        "event_id": "string",
    }
    | {
        "payload": "string",
        **ORDER_FIELDS,
        "silver_loaded_at": "timestamp",
        "effective_date": "date",
    },
    "effective_date",
    ("business_key",),
)

# The latest change event per order, including deletes.
ORDER_STATE = {name: RAW_EVENT[name] for name in (*EVENT_HEADER, "payload_json")}
ORDER_STATE |= {"payload_hash": "bigint", "effective_date": "date"}

# Silver layout for incremental merges: one row per order revision, with the previous revision's contribution to gold.
ORDER_REVISIONS = TableSpec(
    {**ORDER_STATE, "is_json": "boolean", **ORDER_FIELDS, "revision": "bigint"}
    | {
        "ended_effective_date": "date",
        "ended_region": "string",
        "ended_amount": AMOUNT_TYPE,
    },
    "effective_date",
    ("business_key",),
)

ORDER_LINES = TableSpec(
    {
        "business_key": "string",
        "line_no": "int",
        "sku": "string",
        "quantity": AMOUNT_TYPE,
        "effective_date": "date",
    },
    "effective_date",
    ("business_key", "line_no"),
)

# Table names may be empty or differ only in case, so partition directories use a hash of the name.
ALL_TABLES_SILVER = TableSpec(
    {
        "source_table": "string",
        "business_key": "string",
        "operation": "string",
        "effective_at": "timestamp",
        "event_id": "string",
        "payload_json": "string",
        "first_seen_at": "timestamp",
        "table_digest": "string",
    },
    "table_digest",
    ("business_key",),
)

ORDER_HISTORY = TableSpec(
    {
        "business_key": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        "ended_by_delete": "boolean",
        "event_id": "string",
        "region": "string",
        "amount": AMOUNT_TYPE,
        "valid_from_date": "date",
    },
    "valid_from_date",
    ("business_key", "valid_from"),
)

GOLD = TableSpec(
    {
        "order_date": "date",
        "region": "string",
        "order_count": "bigint",
        "total_amount": AMOUNT_TYPE,
        "avg_amount": AMOUNT_TYPE,
        "gold_loaded_at": "timestamp",
    },
    "order_date",
    ("region",),
)

# Counting orders with a non-null amount allows the average to be updated incrementally too.
LIVE_GOLD = TableSpec(
    GOLD.columns | {"priced_count": "bigint"}, GOLD.partition_by, GOLD.cluster_by
)

PRODUCT_DEMAND = TableSpec(
    {
        "sku": "string",
        "line_count": "bigint",
        "order_count": "bigint",
        "total_qty": AMOUNT_TYPE,
    }
    | {"in_inventory": "boolean", "on_hand": AMOUNT_TYPE, "loaded_date": "date"},
    "loaded_date",
    ("sku",),
)
