"""Tests for validation, reconciliation, key estimates, volume forecasting and dead-letter clustering."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tests.support import (
    ABSENT,
    at,
    collect_dicts,
    make_envelope,
    event,
    make_events_df,
    make_df,
    collect_sorted_tuples,
)
from wakeline.functions.times import instant
from wakeline.operators.fault_clusters import fault_clusters, fault_patterns
from wakeline.operators.forecast import forecast_hourly_volume
from wakeline.operators.validation import Thresholds
from wakeline.operators.volume import changed_key_counts, daily_count_check, hot_keys
from wakeline.plans.checks import reconcile, create_request, validate, validate_tables
from wakeline.queries.quality import FORECAST_START
from wakeline.schemas import DEAD_LETTER, VALIDATION_ALERT
from wakeline.sources.datasets import Dataset
from wakeline.sources.records import read_records


def make_daily_events(counts):
    return [
        event(f"k-{i}", f"03-{day:02} 10:00")
        for day, count in counts.items()
        for i in range(count)
    ]


def test_daily_count_check_allows_exactly_thirty_percent_and_excludes_empty_days_from_baseline(
    spark,
):
    checks_df = daily_count_check(
        make_events_df(spark, make_daily_events({1: 10, 3: 13, 11: 5}))
    )
    by_day = {
        day.day: tuple(values)
        for day, *values in collect_sorted_tuples(
            checks_df, "event_date", "n", "avg_n", "alert"
        )
    }
    assert len(by_day) == 11
    assert [by_day[day] for day in (1, 2, 3, 4, 11)] == [
        (10, None, False),
        (0, 10, True),
        (13, 10, False),
        (0, 11.5, True),
        (5, None, False),
    ]


def test_validation_defaults_to_yesterday_and_runs_every_check(
    spark, tmp_path, raw_table, caplog
):
    delayed_event = event("slow", "03-04 07:00", ingested_at=at("03-04 07:31"))
    raw_table.append(
        make_events_df(
            spark,
            make_daily_events({2: 10, 3: 3})
            + make_daily_events({3: 1})
            + [delayed_event],
        )
    )
    alerts_path = str(tmp_path / "alerts")
    now = at("03-04 08:31")
    result_df = validate(raw_table.read(), alerts_path, now=now)
    assert collect_sorted_tuples(
        result_df, "status", "target_date", "n", "duplicate_count"
    ) == [("ok", date(2026, 3, 3), 4, 1)]
    assert collect_sorted_tuples(
        read_records(spark, alerts_path, VALIDATION_ALERT), "kind", "observed"
    ) == [
        ("duplicate_event_ids", 1),
        ("row_count_deviation", 0.6),
        ("stale_pipeline", 31),
    ]
    assert sum(record.levelname == "ERROR" for record in caplog.records) == 3

    validate(
        raw_table.read(),
        alerts_path,
        date(2026, 3, 4),
        Thresholds(max_deviation=0.9, max_lag_minutes=31),
        now,
    )
    assert read_records(spark, alerts_path, VALIDATION_ALERT).count() == 3


def test_small_table_without_events_alerts_even_when_total_count_passes(
    spark, tmp_path
):
    raw_df = make_events_df(
        spark,
        [
            *make_daily_events({2: 10, 3: 14}),
            event("coupon", "03-02 10:00", source_table="coupons"),
        ],
    )
    alerts_path = str(tmp_path)
    now = at("03-04 08:00")
    validate(raw_df, alerts_path, now=now)
    results_df = validate_tables(create_request(spark, now=now), raw_df, alerts_path)
    assert collect_sorted_tuples(results_df, "source_table", "deviation", "alert") == [
        ("coupons", 1, True),
        ("orders", 0.4, False),
    ]
    ((alert_json,),) = collect_sorted_tuples(
        read_records(spark, alerts_path, VALIDATION_ALERT), "message"
    )
    assert json.loads(alert_json) == {
        "kind": "table_count_deviation",
        "source_table": "coupons",
        "date": "2026-03-03",
        "n": 0,
        "avg_n": 1,
        "deviation_pct": 1,
        "threshold": 0.4,
    }


def test_reconciliation_alerts_when_counts_match_but_events_differ(spark, tmp_path):
    source_lines = [
        make_envelope(event_id="a"),
        make_envelope(event_id="a"),
        make_envelope(event_id="b", source_table="shipments"),
    ]
    target_events = [
        event(event_id="a", operation="insert"),
        event(event_id="c", source_table="shipments", operation="insert"),
    ]
    totals_df = reconcile(
        make_df(spark, [{"body": line} for line in source_lines], {"body": "string"}),
        make_events_df(spark, target_events),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        totals_df, "source_table", "source_count", "target_count", "matched"
    ) == [
        ("orders", 1, 1, True),
        ("shipments", 1, 1, False),
    ]
    (alert,) = [
        json.loads(line)
        for file in tmp_path.glob("*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert (alert["kind"], alert["source_table"]) == ("source_mismatch", "shipments")


def make_large_events_df(spark, key_expr):
    return spark.range(400_000).select(
        lit("orders").alias("source_table"),
        date_add(lit("2026-03-02"), (col("id") / 100_000).cast("int")).alias(
            "event_date"
        ),
        key_expr.cast("string").alias("business_key"),
    )


def test_key_estimates_above_sketch_size_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    events_df = make_large_events_df(spark, col("id") % 250_000)
    estimates = collect_sorted_tuples(
        changed_key_counts(events_df), "event_date", "keys_day", "keys_7d"
    )
    assert [daily_keys for _, daily_keys, _ in estimates] == pytest.approx(
        [100_000] * 4, rel=0.03
    )
    assert [weekly_keys for _, _, weekly_keys in estimates] == pytest.approx(
        [100_000, 200_000, 250_000, 250_000], rel=0.03
    )
    assert (
        collect_sorted_tuples(
            changed_key_counts(events_df.union(events_df).repartition(3)),
            "event_date",
            "keys_day",
            "keys_7d",
        )
        == estimates
    )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    events_df = make_large_events_df(
        spark,
        when(bucket < 330, -1)
        .when(bucket < 340, -2)
        .when(bucket < 344, -3)
        .otherwise(col("id")),
    )
    estimates = dict(
        collect_sorted_tuples(hot_keys(events_df), "business_key", "est_rows")
    )
    assert estimates == pytest.approx({"-1": 132_000, "-2": 4_000}, abs=1_000)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_hourly_mean_on_holdout_week(spark, test_data, scale):
    rows = collect_dicts(
        forecast_hourly_volume(
            Dataset(spark, test_data / scale).raw_events(), FORECAST_START
        )
    )
    errors = {
        name: sum(abs(row["actual"] - row[name]) for row in rows)
        for name in ("expected", "hour_mean")
    }
    assert errors["expected"] < errors["hour_mean"]


def test_forecast_weights_full_history_and_tolerates_outlier_date(spark):
    def run_forecast(old_rows_per_day, outlier_times=()):
        days = [FORECAST_START - timedelta(days=age, hours=14) for age in range(60)]
        times = [
            day
            for age, day in enumerate(days)
            for _ in range(20 if age < 30 else old_rows_per_day)
        ]
        events_df = make_events_df(
            spark, [event(time=time) for time in [*times, *outlier_times]]
        )
        return collect_sorted_tuples(
            forecast_hourly_volume(events_df, FORECAST_START, hours=24).filter(
                "expected > 0"
            ),
            "expected",
        )

    assert run_forecast(20) == [(20,)]
    # The empty days after the outlier carry the combined weight of all history older than 60 days (5%).
    assert run_forecast(20, [at("0001-01-01 10:00")]) == [(19,)]
    assert run_forecast(36) > [(21,)]


def test_forecast_ignores_rows_after_training_cutoff(spark, test_data):
    raw_df = Dataset(spark, test_data / "sf0.01").raw_events()
    training_df = raw_df.filter(col("event_timestamp") < instant(FORECAST_START))
    with_future_df, without_future_df = (
        forecast_hourly_volume(df, FORECAST_START).drop("actual", "alert")
        for df in (raw_df, training_df)
    )
    assert collect_sorted_tuples(with_future_df) == collect_sorted_tuples(
        without_future_df
    )


def test_each_injected_fault_forms_one_cluster(spark):
    # The failed messages and their error texts are synthetic.
    fault_factories = [
        lambda n: (
            make_envelope(event_id=f"e{n}")[: 30 + n],
            f"unreadable text near offset {n}",
        ),
        lambda n: (
            make_envelope(event_id=f"e{n}").replace('"', "'"),
            f"unreadable text near offset {n}",
        ),
        lambda n: (
            make_envelope(event_timestamp=f"{n + 1}/03/2026"),
            f'field refused\n  got "{n + 1}/03/2026"',
        ),
        lambda n: (
            make_envelope(event_timestamp=f"2026-{n + 1}"),
            f'field refused\n  got "2026-{n + 1}"',
        ),
        lambda n: (
            make_envelope(operation="x" * (n + 1)),
            f'field refused\n  got "{"x " * n}"',
        ),
        lambda n: (make_envelope(event_id=ABSENT), None),
        lambda n: (
            make_envelope(event_id=f"e{n}"),
            f"sink {'abcdefghijkl'[n]} busy for {n} s",
        ),
        lambda n: (make_envelope(event_id=f"e{n}"), f"gave up after {n} deliveries"),
    ]
    dead_letters = [
        dict(
            zip(DEAD_LETTER, (100 * fault_index + n, at("03-02 10:00"), *make_fault(n)))
        )
        for fault_index, make_fault in enumerate(fault_factories)
        for n in range(12)
    ]
    clusters_df = fault_clusters(
        fault_patterns(make_df(spark, dead_letters + dead_letters[:5], DEAD_LETTER))
    )
    clusters = collect_sorted_tuples(
        clusters_df,
        "example_letter_id",
        "letter_count",
        "message_shape",
        "error_template",
    )
    assert [row[:2] for row in clusters] == [
        (100 * fault_index, 12) for fault_index in range(len(fault_factories))
    ]
    assert clusters[2][2] == "event_timestamp is string #/#/#"
    assert clusters[6][2:] == ("valid envelope", "sink <*> busy for # s")


def test_dead_letters_without_error_text_are_clustered_by_shape_only_if_unambiguous(
    spark,
):
    # The failed messages and their error texts are synthetic.
    failures = [
        (make_envelope(event_id=7), "wrong type"),
        (make_envelope(event_id=8, operation="also wrong"), None),
    ]
    failures += [
        (make_envelope(), error) for error in ("timeout", "sink is busy", None)
    ]
    dead_letters = [
        dict(zip(DEAD_LETTER, (letter_id, at("03-02 10:00"), *failure)))
        for letter_id, failure in enumerate(failures)
    ]
    clusters_df = fault_clusters(
        fault_patterns(make_df(spark, dead_letters, DEAD_LETTER))
    )
    assert collect_sorted_tuples(
        clusters_df, "example_letter_id", "letter_count", "error_template"
    ) == [
        (0, 2, "wrong type"),
        (2, 1, "timeout"),
        (3, 1, "sink is busy"),
        (4, 1, ""),
    ]


def test_rare_error_forms_separate_cluster_only_for_valid_messages(spark):
    # The failed messages and their error texts are synthetic.
    failures = [
        (body, error)
        for body in (make_envelope(event_id=7), make_envelope())
        for error in ["refused"] * 9 + ["disk is full"]
    ]
    dead_letters = [
        dict(zip(DEAD_LETTER, (letter_id, at("03-02 10:00"), *failure)))
        for letter_id, failure in enumerate(failures)
    ]
    clusters_df = fault_clusters(
        fault_patterns(make_df(spark, dead_letters, DEAD_LETTER))
    )
    assert collect_sorted_tuples(clusters_df, "example_letter_id", "letter_count") == [
        (0, 10),
        (10, 9),
        (19, 1),
    ]
