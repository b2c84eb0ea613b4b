"""Jobs that validate a load and raise alerts."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wakeline.functions.times import epoch_micros, instant
from wakeline.operators import validation
from wakeline.operators.envelopes import decode, valid_envelopes
from wakeline.operators.reconciliation import CHANGE_COLUMNS, daily_totals
from wakeline.operators.validation import Thresholds
from wakeline.session import cached, materialize
from wakeline.sources.records import append_records
from wakeline.sources.topics import FailureOutput, send_alerts

log = logging.getLogger(__name__)


def create_request(
    spark: SparkSession, target_date: date | None = None, now: datetime | None = None
) -> DataFrame:
    """Create a validation request for one day (default: yesterday). Its id is its timestamp in epoch microseconds."""
    now = now or datetime.now(UTC)
    return spark.range(1, numPartitions=1).select(
        lit(epoch_micros(now)).cast("bigint").alias("request_id"),
        instant(now).alias("requested_at"),
        lit(f'{{"target_date": "{target_date}"}}' if target_date else "{}").alias(
            "body"
        ),
    )


def validate(
    raw: DataFrame,
    alert_sink: FailureOutput,
    target_date: date | None = None,
    thresholds: Thresholds = Thresholds(),
    now: datetime | None = None,
) -> DataFrame:
    """Validate one day (default: yesterday) and the last hour's freshness. See ``validate_requests``."""
    return validate_requests(
        create_request(raw.sparkSession, target_date, now), raw, alert_sink, thresholds
    )


def validate_requests(
    requests: DataFrame,
    raw: DataFrame,
    alert_sink: FailureOutput,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run all three checks for every request and return their results.

    Each failed check is sent to ``alert_sink`` (a directory or a topic) and logged as an error.
    """
    results = materialize(
        validation.run_checks(validation.with_target_dates(requests), raw, thresholds),
        "validation",
    )
    _publish_alerts(validation.to_alerts(results, thresholds), alert_sink)
    return results


def validate_tables(
    requests: DataFrame,
    raw: DataFrame,
    alert_sink: FailureOutput,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Check each source table's row count for every request; alerts are raised as in ``validate_requests``."""
    table_checks = validation.run_table_checks(
        validation.with_target_dates(requests), raw, thresholds
    )
    results = materialize(table_checks, "table-validation")
    _publish_alerts(validation.to_table_alerts(results, thresholds), alert_sink)
    return results


def reconcile(export_lines: DataFrame, raw: DataFrame, alerts_path: str) -> DataFrame:
    """Compare the raw table with an export per day and source table, and append an alert for each mismatch."""
    with cached(
        valid_envelopes(decode(export_lines)).select("event_date", *CHANGE_COLUMNS)
    ) as source:
        totals = materialize(daily_totals(source, raw), "reconciliation")
    mismatches = totals.filter(~col("matched")).drop("matched")
    append_records(
        mismatches.select(lit("source_mismatch").alias("kind"), "*"), alerts_path
    )
    return totals


def _publish_alerts(alerts: DataFrame, alert_sink: FailureOutput) -> None:
    send_alerts(alerts, alert_sink)
    # Alert volume scales with request count, not table size, and the driver fetches one partition at a time.
    for request_id, message in alerts.select("request_id", "message").toLocalIterator():
        log.error("check failed for request %s: %s", request_id, message)
