"""Post-load row count, duplicate and freshness checks, evaluated for many requests at once.

Each request is evaluated against the raw table as of its ``requested_at``, so past requests can be audited.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from wakeline.functions.json_values import get_field_text, is_valid_json, get_field
from wakeline.functions.times import HOUR, floor_time, parse_date, shift_time, utc_date
from wakeline.operators.freshness import MAX_LAG_MINUTES, lag_histogram, percentiles
from wakeline.operators.parsing import with_pushdown_barrier, with_sealed_variants
from wakeline.operators.versions import distinct_days
from wakeline.operators.volume import (
    BASELINE_DAYS,
    MAX_DEVIATION,
    MAX_TABLE_DEVIATION,
    exceeds_deviation_limit,
    deviation,
)
from wakeline.session import materialize

# Request timestamps are broadcast to avoid a skewed shuffle on high-volume hours of the raw table.
# Larger request sets are processed in multiple batches.
REQUESTS_PER_PASS = 100_000


@dataclass(frozen=True)
class Thresholds:
    """The limits above which a check fails. Any duplicate fails the duplicate check."""

    max_deviation: float = MAX_DEVIATION
    max_lag_minutes: int = MAX_LAG_MINUTES
    max_table_deviation: float = MAX_TABLE_DEVIATION


def with_target_dates(requests: DataFrame) -> DataFrame:
    """Replace each request's JSON ``body`` with its ``target_date``.

    Defaults to the day before the request if the body specifies no date. An invalid date yields null.
    """
    body = col("parsed_body")
    yesterday = date_sub(utc_date("requested_at"), 1)
    explicit_date = parse_date(get_field_text(body, "target_date"))
    target = when(
        ~is_valid_json(body) | get_field(body, "target_date", "variant").isNull(),
        yesterday,
    ).otherwise(explicit_date)
    dated_requests = with_pushdown_barrier(
        with_sealed_variants(requests, ["target_date"], parsed_body="body"),
        "target_date",
        target,
    )
    return dated_requests.select("request_id", "requested_at", "target_date")


def run_checks(
    requests: DataFrame, raw: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per request from ``with_target_dates``, with metrics and alert flags for all three checks.

    A request without a target date is ``rejected`` and has null results; it does not affect other requests.
    """
    is_accepted = col("target_date").isNotNull()

    def compute_metrics(batch: DataFrame) -> DataFrame:
        accepted = batch.filter(is_accepted)
        return batch.join(_measure_volume(accepted, raw), "request_id", "left").join(
            _measure_p95_lag(accepted, raw), "requested_at", "left"
        )

    duplicate_count = coalesce("duplicate_count", lit(0))
    result_columns = _row_count_metrics() | {
        "duplicate_count": duplicate_count,
        "p95_minutes": col("p95_minutes"),
        "row_count_alert": exceeds_deviation_limit(
            *_count_and_baseline(), thresholds.max_deviation
        ),
        "duplicate_alert": duplicate_count > 0,
        "stale_alert": coalesce(
            col("p95_minutes") > thresholds.max_lag_minutes, lit(False)
        ),
    }
    return _measure_in_batches(requests, compute_metrics).select(
        "request_id",
        when(is_accepted, "ok").otherwise("rejected").alias("status"),
        "target_date",
        *(
            when(is_accepted, value).alias(name)
            for name, value in result_columns.items()
        ),
    )


def run_table_checks(
    requests: DataFrame, raw: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Run each request's row count check for every source table with rows on the target day or in its baseline.

    A small table can stop receiving data without changing the daily total enough to fail ``run_checks``.
    """
    group_keys = ["request_id", "target_date", "source_table"]

    def compute_metrics(batch: DataFrame) -> DataFrame:
        counts = _row_counts_as_of_request(
            batch,
            _filter_target_days(
                raw, distinct_days(batch, "target_date"), BASELINE_DAYS
            ),
            "source_table",
        )
        return counts.groupBy(*group_keys).agg(*_row_count_aggregates(col("rows")))

    metrics = _measure_in_batches(
        requests.filter(col("target_date").isNotNull()), compute_metrics
    )
    alert = exceeds_deviation_limit(
        *_count_and_baseline(), thresholds.max_table_deviation
    )
    return metrics.withColumns(_row_count_metrics() | {"alert": alert}).select(
        *group_keys, "n", "avg_n", "deviation", "alert"
    )


def to_alerts(results: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return one alert per failed check from ``run_checks``, with a JSON ``message`` for integrations."""
    day = col("target_date").alias("date")
    max_lag = thresholds.max_lag_minutes
    alerts = {
        "row_count_alert": _build_count_alert(
            "row_count_deviation", thresholds.max_deviation
        ),
        "duplicate_alert": _build_alert(
            "duplicate_event_ids", "duplicate_count", 0, day, "duplicate_count"
        ),
        "stale_alert": _build_alert(
            "stale_pipeline",
            "p95_minutes",
            max_lag,
            "p95_minutes",
            _threshold_column(max_lag),
        ),
    }
    triggered_alerts = array_compact(
        array(*(when(col(flag), alert) for flag, alert in alerts.items()))
    )
    return results.select("request_id", inline(triggered_alerts))


def to_table_alerts(
    results: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one alert per failed row from ``run_table_checks``, with the same schema as ``to_alerts``."""
    alert = _build_count_alert(
        "table_count_deviation", thresholds.max_table_deviation, "source_table"
    )
    return results.filter("alert").select("request_id", inline(array(alert)))


def _measure_in_batches(
    requests: DataFrame, compute_metrics: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute metrics for all requests in batches of about ``REQUESTS_PER_PASS``."""
    num_batches = math.ceil(requests.count() / REQUESTS_PER_PASS)
    if num_batches <= 1:
        return compute_metrics(requests)
    batch_id = pmod(xxhash64("request_id"), num_batches)
    # Materialize each batch before starting the next, so only one batch's broadcasts are held at a time.
    results = (
        materialize(compute_metrics(requests.filter(batch_id == i)), "validation-pass")
        for i in range(num_batches)
    )
    return reduce(DataFrame.union, results)


def _build_alert(
    kind: str, observed: str, threshold: float, *details: Column | str
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        "target_date",
        col(observed).cast("double").alias("observed"),
        _threshold_column(float(threshold)),
        to_json(struct(lit(kind).alias("kind"), *details)).alias("message"),
    )


def _build_count_alert(kind: str, threshold: float, *subject: str) -> Column:
    day = col("target_date").alias("date")
    deviation_pct = col("deviation").alias("deviation_pct")
    return _build_alert(
        kind,
        "deviation",
        threshold,
        *subject,
        day,
        "n",
        "avg_n",
        deviation_pct,
        _threshold_column(threshold),
    )


def _threshold_column(threshold: float) -> Column:
    return lit(threshold).alias("threshold")


def _row_count_aggregates(row_count: Column) -> list[Column]:
    """Build aggregates over ``_row_counts_as_of_request``: target day rows, baseline rows and baseline days."""
    target_count = when(col("is_target"), row_count)
    baseline_count = when(~col("is_target"), row_count)
    return [
        F.sum(target_count).alias("n"),
        F.sum(baseline_count).alias("baseline_rows"),
        count(baseline_count).alias("baseline_days"),
    ]


def _count_and_baseline() -> tuple[Column, Column, Column]:
    return coalesce("n", lit(0)), col("baseline_rows"), col("baseline_days")


def _row_count_metrics() -> dict[str, Column]:
    n, *baseline = _count_and_baseline()
    return {
        "n": n,
        "avg_n": try_divide(*baseline),
        "deviation": deviation(n, *baseline),
    }


def _measure_volume(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute each request's ``_row_count_aggregates`` and the number of duplicated event ids on its target day."""
    # An id becomes a duplicate when its second row arrives. Spark also applies the row number limit
    # before the shuffle, so each task shuffles at most two rows per id.
    arrival_number = row_number().over(
        Window.partitionBy("event_id", "event_date").orderBy("ingested_at")
    )
    target_days = distinct_days(requests, "target_date")
    second_rows = (
        _filter_target_days(raw, target_days)
        .withColumn("nth", arrival_number)
        .filter(col("nth") == 2)
    )
    all_rows = _filter_target_days(raw, target_days, BASELINE_DAYS)
    arrivals = all_rows.select(
        "event_date", "ingested_at", lit(False).alias("is_second")
    ).union(second_rows.select("event_date", "ingested_at", lit(True)))
    is_second = col("is_second")
    row_count = col("rows")
    duplicate_count = F.sum(when(is_second & col("is_target"), row_count)).alias(
        "duplicate_count"
    )
    counts = _row_counts_as_of_request(requests, arrivals, "is_second")
    return counts.groupBy("request_id").agg(
        *_row_count_aggregates(when(~is_second, row_count)), duplicate_count
    )


def _filter_target_days(
    raw: DataFrame, target_days: Sequence[str], lookback_days: int = 0
) -> DataFrame:
    """Filter to the target days and the ``lookback_days`` before each. All other partitions are pruned."""
    ordinals = {
        date.fromisoformat(day).toordinal() - offset
        for day in target_days
        for offset in range(lookback_days + 1)
    }
    return raw.filter(
        col("event_date").isin(
            [str(date.fromordinal(ordinal)) for ordinal in ordinals if ordinal > 0]
        )
    )


def _row_counts_as_of_request(
    requests: DataFrame, arrivals: DataFrame, group_column: str
) -> DataFrame:
    """Count the ``rows`` ingested as of each request, per target or baseline day and ``group_column`` value."""
    bucket_counts = (
        _with_first_seen(arrivals, requests)
        .groupBy("event_date", "first_seen", group_column)
        .count()
    )
    target = col("target_date")
    return (
        requests.withColumn(
            "event_date", explode(sequence(date_sub(target, BASELINE_DAYS), target))
        )
        .join(bucket_counts, "event_date")
        .filter(col("first_seen") <= col("requested_at"))
        .groupBy("request_id", "target_date", "event_date", group_column)
        .agg(F.sum("count").alias("rows"))
        .withColumn("is_target", col("event_date") == target)
    )


def _with_first_seen(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``first_seen``: ``ingested_at`` rounded up to the next request in its hour, or to the end of the hour.

    Rows with the same ``first_seen`` are visible to the same requests, so they can be pre-aggregated
    before the join instead of being counted once per request.
    """
    request_times = requests.select(
        floor_time("requested_at", HOUR).alias("hour"), "requested_at"
    ).distinct()
    intervals = request_times.select(
        col("hour").alias("span_hour"),
        lag("requested_at")
        .over(Window.partitionBy("hour").orderBy("requested_at"))
        .alias("after"),
        col("requested_at").alias("until"),
    )
    ingested_at = col("ingested_at")
    hour = floor_time("ingested_at", HOUR)
    in_interval = (col("after").isNull() | (ingested_at > col("after"))) & (
        ingested_at <= col("until")
    )
    joined = df.join(
        broadcast(intervals), (hour == col("span_hour")) & in_interval, "left"
    )
    return joined.withColumn("first_seen", coalesce("until", shift_time(hour, HOUR)))


def _measure_p95_lag(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the p95 lag over the hour before each request time. That window overlaps two clock hours."""
    requested_at = col("requested_at")
    ingested_at = col("ingested_at")
    window_start = shift_time(requested_at, -HOUR)
    hours = explode(
        array(floor_time(window_start, HOUR), floor_time(requested_at, HOUR))
    )
    # The lower bound is pushed down to the scan, which uses file statistics to skip earlier loads.
    recent = (
        raw.filter(ingested_at >= requests.agg(F.min(window_start)).scalar())
        .withColumn("hour", floor_time(ingested_at, HOUR))
        .join(
            broadcast(
                requests.select(requested_at).distinct().withColumn("hour", hours)
            ),
            "hour",
        )
        .filter(ingested_at.between(window_start, requested_at))
    )
    p95 = percentiles(lag_histogram(recent, requested_at), ["requested_at"], [95])
    return p95.select(requested_at, col("lag_minutes").alias("p95_minutes"))
