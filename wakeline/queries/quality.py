"""Volume, duplicate and freshness checks on the raw table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import freshness, volume
from wakeline.operators.forecast import forecast_hourly_volume
from wakeline.plans.checks import validate_requests, validate_tables
from wakeline.schemas import VALIDATION_ALERT
from wakeline.session import new_scratch_path
from wakeline.sources.datasets import Dataset
from wakeline.sources.records import read_records

FORECAST_START = datetime(2026, 3, 23, tzinfo=UTC)


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each validation request against the rows ingested by its request time, and write any alerts."""
    dataset = Dataset(spark, data_dir)
    alerts_path = new_scratch_path(spark, "alerts")
    return validate_requests(
        dataset.validation_requests(), dataset.raw_events(), alerts_path
    ).drop("deviation")


def validation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every validation request, and return the stored alert records."""
    dataset = Dataset(spark, data_dir)
    alerts_path = new_scratch_path(spark, "alerts")
    validate_requests(dataset.validation_requests(), dataset.raw_events(), alerts_path)
    return read_records(spark, alerts_path, VALIDATION_ALERT)


def validation_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row counts per source table for every validation request, and write any alerts."""
    dataset = Dataset(spark, data_dir)
    return validate_tables(
        dataset.validation_requests(),
        dataset.raw_events(),
        new_scratch_path(spark, "alerts"),
    )


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's row count with the mean of the previous seven days, and flag deviations above 30%."""
    return volume.daily_count_check(Dataset(spark, data_dir).raw_events())


def row_count_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily row counts per source table with a 40% threshold, to detect tables that stop sending events."""
    return volume.daily_count_check(
        Dataset(spark, data_dir).raw_events(),
        ["source_table"],
        volume.MAX_TABLE_DEVIATION,
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event IDs that are duplicated within each day."""
    return volume.daily_duplicate_check(Dataset(spark, data_dir).raw_events())


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 30 minutes between a source table's events, which are candidates for a backfill."""
    return volume.silences(Dataset(spark, data_dir).raw_events())


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys per source table, daily and over the trailing week."""
    return volume.changed_key_counts(Dataset(spark, data_dir).raw_events())


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business keys that account for about 1% or more of their source table's changes."""
    return volume.hot_keys(Dataset(spark, data_dir).raw_events())


def volume_baseline_learned(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Compare each source table's hourly volume in the week from ``start`` with a forecast trained on prior data."""
    return forecast_hourly_volume(Dataset(spark, data_dir).raw_events(), start)


def freshness_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly p95 ingestion lag, and flag an hour as stale when it exceeds 30 minutes."""
    return freshness.hourly_freshness(Dataset(spark, data_dir).raw_events())


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag per day and source table, including threshold breaches and signs of clock skew."""
    return freshness.lag_profile(Dataset(spark, data_dir).raw_events())


def lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lag quantiles in whole minutes, per source table and overall, for tuning thresholds and lookbacks."""
    return freshness.lag_distribution(Dataset(spark, data_dir).raw_events())
