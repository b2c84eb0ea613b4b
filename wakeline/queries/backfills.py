"""Backfill from source export files and reconcile the raw table against the source."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.times import floor_time
from wakeline.operators.envelopes import (
    decode,
    raw_events,
    rejects,
    latest_canonical_events,
    valid_envelopes,
    with_default_ingested_at,
)
from wakeline.operators.ingest_audits import file_summaries
from wakeline.operators.reconciliation import (
    hash_event_payloads,
    event_differences,
    order_differences,
)
from wakeline.operators.silver import current_orders
from wakeline.operators.versions import DEDUP_WINDOW, ROW_KEY, latest
from wakeline.plans.backfill import backfill, merge_missing, reload_days
from wakeline.plans.checks import reconcile
from wakeline.plans.repairs import apply_snapshot
from wakeline.queries import RUN_TIME
from wakeline.schemas import EVENT_HEADER, RAW, RAW_EVENT, REJECTED_RECORD
from wakeline.session import materialize, run_together, new_scratch_path
from wakeline.sources.datasets import Dataset
from wakeline.sources.exports import read_exports, write_exports
from wakeline.sources.records import append_records, read_records
from wakeline.sources.tables import Table

# Defaults for the dates to reload and the source snapshot time.
OUTAGE_DAYS = (date(2026, 3, 11), date(2026, 3, 12), date(2026, 3, 13))
SNAPSHOT_TIME = datetime(2026, 3, 30, tzinfo=UTC)


def batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty raw table with the latest exported event per business key, and return its rows."""
    work_dir = new_scratch_path(spark, "backfill")
    export_glob = write_exports(
        Dataset(spark, data_dir).export_lines(), f"{work_dir}/exports"
    )
    backfill(
        spark, export_glob, f"{work_dir}/raw", f"{work_dir}/errors", run_time=RUN_TIME
    )
    return Table(spark, f"{work_dir}/raw", RAW).read().select(*RAW_EVENT)


def backfill_error_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's invalid lines to error files, then read the records back and return them."""
    work_dir = new_scratch_path(spark, "error-files")
    export_glob = write_exports(
        Dataset(spark, data_dir).export_lines(), f"{work_dir}/exports"
    )
    append_records(
        rejects(decode(read_exports(spark, export_glob)), run_time=RUN_TIME),
        f"{work_dir}/errors",
    )
    return read_records(spark, f"{work_dir}/errors", REJECTED_RECORD).select(
        "raw_text", "reason"
    )


def backfill_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line, reject and distinct event counts and the time range per export file, as a pre-load audit."""
    return file_summaries(Dataset(spark, data_dir).export_lines())


def backfill_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with history by keeping the latest event per key in each ten-minute event-time window."""
    events_df = raw_events(decode(Dataset(spark, data_dir).export_lines()), RUN_TIME)
    events_df = events_df.withColumn(
        "window_start", floor_time("event_timestamp", DEDUP_WINDOW)
    )
    latest_df = latest(events_df, ["window_start", "business_key"], through="operation")
    return latest_df.select(
        "window_start", *EVENT_HEADER, (col("copies") - 1).alias("dropped")
    )


def backfill_per_table_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export by source table and business key, so keys shared across tables do not collide."""
    valid_df = with_default_ingested_at(
        valid_envelopes(decode(Dataset(spark, data_dir).export_lines())), RUN_TIME
    )
    return latest_canonical_events(
        materialize(valid_df.drop("error_text"), "decoded-lines"), ROW_KEY
    ).select(*RAW_EVENT)


def backfill_partition_reload(
    spark: SparkSession, data_dir: str, days: Collection[date] = OUTAGE_DAYS
) -> DataFrame:
    """Reload date partitions of a raw table copy from the export and return all rows. Runs twice to test idempotency."""
    work_dir = new_scratch_path(spark, "reload")
    raw_table, export_glob = restore_raw_and_exports(Dataset(spark, data_dir), work_dir)
    for _ in range(2):
        reload_days(
            spark,
            export_glob,
            raw_table.path,
            f"{work_dir}/errors",
            days,
            run_time=RUN_TIME,
        )
    return raw_table.read().select("event_date", *EVENT_HEADER)


def raw_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing export events into a raw table copy and return the new rows. Runs twice to test idempotency."""
    work_dir = new_scratch_path(spark, "merge")
    raw_table, export_glob = restore_raw_and_exports(Dataset(spark, data_dir), work_dir)
    base_manifest = raw_table.manifest()
    for _ in range(2):
        merge_missing(
            spark, export_glob, raw_table.path, f"{work_dir}/errors", run_time=RUN_TIME
        )
    return raw_table.read(
        at=raw_table.changes(base_manifest.version, raw_table.manifest())[0]
    ).select(*RAW_EVENT)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare export and raw table counts and checksums per day and source table, alerting on mismatches."""
    dataset = Dataset(spark, data_dir)
    return reconcile(
        dataset.export_lines(), dataset.raw_events(), new_scratch_path(spark, "alerts")
    )


def reconcile_event_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that cause reconciliation mismatches: missing, unexpected or altered in the raw table."""
    dataset = Dataset(spark, data_dir)
    source_df = materialize(
        hash_event_payloads(raw_events(decode(dataset.export_lines()))),
        "exported-events",
    )
    return event_differences(
        source_df, hash_event_payloads(dataset.raw_events(spread=True))
    )


def reconcile_orders_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that differ between silver and a snapshot of the source table."""
    dataset = Dataset(spark, data_dir)
    return order_differences(
        dataset.source_orders(), current_orders(dataset.raw_events())
    )


def orders_snapshot_repair(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Repair a copy of the raw table so its orders match the source snapshot, and return the new rows."""
    dataset = Dataset(spark, data_dir)
    raw_table = Table(spark, new_scratch_path(spark, "raw"), RAW)
    raw_table.append(dataset.raw_events())
    base_manifest = raw_table.manifest()
    apply_snapshot(dataset.source_orders(), snapshot_time, raw_table, RUN_TIME)
    return raw_table.read(
        at=raw_table.changes(base_manifest.version, raw_table.manifest())[0]
    ).select(*RAW_EVENT)


def restore_raw_and_exports(dataset: Dataset, work_dir: str) -> tuple[Table, str]:
    """Write the dataset's raw table and export files under ``work_dir``; return the table and the export glob."""
    raw_table = Table(dataset.spark, f"{work_dir}/raw", RAW)
    export_glob, _ = run_together(
        dataset.spark,
        lambda: write_exports(dataset.export_lines(), f"{work_dir}/exports"),
        lambda: raw_table.append(dataset.raw_events()),
    )
    return raw_table, export_glob
