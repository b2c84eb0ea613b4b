"""Registry of reports that depend only on the raw table, and SQL views of the raw and warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wakeline.operators import (
    bronze,
    freshness,
    order_history,
    payloads,
    raw_audits,
    volume,
)
from wakeline.plans.warehouse import Warehouse
from wakeline.sources.tables import Table

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "profile": raw_audits.table_profile,
    "row-counts": volume.daily_count_check,
    "table-row-counts": partial(
        volume.daily_count_check, per=["source_table"], limit=volume.MAX_TABLE_DEVIATION
    ),
    "duplicates": volume.daily_duplicate_check,
    "silences": volume.silences,
    "changed-keys": volume.changed_key_counts,
    "hot-keys": volume.hot_keys,
    "freshness": freshness.hourly_freshness,
    "lag-profile": freshness.lag_profile,
    "lag-distribution": freshness.lag_distribution,
    "late-arrivals": raw_audits.late_arrivals,
    "skipped-events": bronze.daily_run_losses,
    "lookback-coverage": bronze.lookback_coverage,
    "reused-ids": raw_audits.reused_event_ids,
    "shared-keys": raw_audits.shared_keys,
    "date-shifts": raw_audits.partition_date_shifts,
    "sequence-anomalies": raw_audits.sequence_anomalies,
    "lost-changes": raw_audits.broken_before_images,
    "field-changes": payloads.field_changes,
    "payload-schema": payloads.observed_schema,
    "order-balance": order_history.daily_balance,
    "order-customers": order_history.with_customer_state,
}


def create_views(raw_table: Table, warehouse: Warehouse) -> None:
    """Register the current snapshots of raw, bronze, silver and gold as temporary views for ``spark.sql``."""
    views = {
        "raw_events": raw_table,
        "bronze_events": warehouse.bronze,
        "silver_orders_current": warehouse.silver,
        "gold_orders_daily": warehouse.gold,
    }
    for name, table in views.items():
        table.read().createOrReplaceTempView(name)
