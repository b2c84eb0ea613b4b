"""Jobs that repair data quality issues found in the raw table. Both are idempotent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from wakeline.operators.reconciliation import build_correction_events
from wakeline.operators.silver import order_state
from wakeline.operators.versions import (
    EVENT_CONTENT,
    distinct_days,
    deduplicate_deliveries,
)
from wakeline.sources.tables import Partitions, Table


def drop_redeliveries(raw: Table, days: Partitions | None = None) -> list[str]:
    """Remove duplicate deliveries, keeping the first of each event, and return the rewritten days.

    Distinct changes that share an event id are all kept, so the duplicate check may still report them.
    """
    manifest = raw.manifest()
    # A hash is enough to find the affected days. The rewrite itself compares full rows.
    delivery_counts = (
        raw.read(days, manifest).groupBy("event_date", xxhash64(*EVENT_CONTENT)).count()
    )
    if affected_days := distinct_days(
        delivery_counts.filter(col("count") > 1), "event_date"
    ):
        raw.replace(
            deduplicate_deliveries(raw.read(affected_days, manifest)),
            affected_days,
            based_on=manifest,
        )
    return affected_days


def apply_snapshot(
    snapshot: DataFrame,
    taken_at: datetime,
    raw: Table,
    run_time: datetime | None = None,
) -> None:
    """Append a correction event for each order whose CDC state differs from a snapshot of the source table."""
    raw.append(
        build_correction_events(snapshot, taken_at, order_state(raw.read()), run_time)
    )
