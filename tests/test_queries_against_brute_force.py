"""Compare queries that cannot be expressed in SQL with plain Python reference implementations on every dataset."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Context, Decimal, localcontext
from itertools import pairwise

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    canonicalize_json,
    read_table,
    run_sql,
    write_dataset,
)
from wakeline.operators.versions import VERSION_ORDER
from wakeline.queries import (
    backfills,
    backfills_sql,
    common_sql,
    envelopes,
    models,
    models_sql,
    quality,
    quality_sql,
    raw_table,
    streams,
)


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def day_of(row):
    return row["event_timestamp"].date()


def try_parse_json(text):
    try:
        return canonicalize_json(text)
    except (TypeError, ValueError):
        return None


def members(text):
    """Return the fields of a JSON object as a dict, or None if the text is not a JSON object."""
    value = try_parse_json(text)
    return dict(value) if isinstance(value, frozenset) else None


def read_source_and_raw_rows(data_dir):
    source_rows = brute_force.valid_rows(
        read_table(data_dir, "backfill_lines"), "line_text"
    )
    source_dates = set(map(day_of, source_rows))
    return source_rows, [
        row for row in read_table(data_dir, "raw_events") if day_of(row) in source_dates
    ]


def test_canonical_payload_matches_reference_byte_for_byte(spark, data_dir):
    valid_rows = brute_force.valid_rows(read_table(data_dir, "bus_messages"), "body")
    expected = [
        {
            name: row[name]
            for name in ("message_id", "payload_json", "payload_before_json")
        }
        for row in valid_rows
    ]
    assert_same_rows(
        collect_dicts(envelopes.canonical_payload(spark, data_dir)), expected
    )


def test_stream_dead_letters_include_every_invalid_message(spark, data_dir):
    expected = [
        {
            "message_id": row["message_id"],
            "raw_text": row["body"].decode(errors="replace"),
            "reason": reason,
        }
        for row in read_table(data_dir, "bus_messages")
        if (reason := brute_force.reason(row["body"]))
    ]
    assert_same_rows(
        collect_dicts(streams.stream_dead_letters(spark, data_dir)), expected
    )


def test_stream_freshness_monitor_p95_rank_error_is_within_one_percent(spark, data_dir):
    slide = timedelta(minutes=10)
    lags_by_window = defaultdict(list)
    for row in brute_force.valid_rows(read_table(data_dir, "bus_messages"), "body"):
        start = row["publish_time"] - (row["publish_time"] - brute_force.EPOCH) % slide
        for offset in range(1, 7):
            lags_by_window[start + offset * slide].append(
                int(
                    (row["publish_time"] - row["event_timestamp"])
                    / timedelta(minutes=1)
                )
            )
    windows = collect_dicts(streams.stream_freshness_monitor(spark, data_dir))
    assert sorted(row["window_end"] for row in windows) == sorted(lags_by_window)
    for row in windows:
        sorted_lags = sorted(lags_by_window[row["window_end"]])
        assert row["row_count"] == len(sorted_lags)
        min_rank, max_rank = (
            math.ceil(percentile * len(sorted_lags) / 100) for percentile in (94, 96)
        )
        assert row["p95_minutes"] in sorted_lags[min_rank - 1 : max_rank]
        assert row["stale"] == (row["p95_minutes"] > 30)


def test_source_reconciliation_matches_only_when_change_sets_are_equal(spark, data_dir):
    def get_distinct_changes(rows):
        return {
            (
                row["event_id"],
                row["event_timestamp"],
                row["business_key"],
                row["operation"],
            )
            for row in rows
        }

    source, target = (
        group_rows(side, lambda row: (day_of(row), row["source_table"]))
        for side in read_source_and_raw_rows(data_dir)
    )
    totals = collect_dicts(backfills.source_reconciliation(spark, data_dir))
    assert sorted((row["event_date"], row["source_table"]) for row in totals) == sorted(
        {*source, *target}
    )
    for row in totals:
        target_set, source_set = (
            get_distinct_changes(side[row["event_date"], row["source_table"]])
            for side in (target, source)
        )
        assert (row["source_count"], row["target_count"], row["matched"]) == (
            len(source_set),
            len(target_set),
            target_set == source_set,
        )
        assert row["source_checksum"] and row["target_checksum"]
        assert (row["source_checksum"] == row["target_checksum"]) == row["matched"]


def test_reconcile_event_diff_reports_every_difference(spark, data_dir):
    def get_event_contents(rows):
        return {
            (r["event_timestamp"], r["operation"], v)
            for r in rows
            if (v := try_parse_json(r["payload_json"])) is not None
        }

    key_columns = ("source_table", "business_key", "event_id")
    source, target = (
        group_rows(side, lambda row: tuple(row[name] for name in key_columns))
        for side in read_source_and_raw_rows(data_dir)
    )
    expected = [
        dict(zip(key_columns, key))
        | {
            "finding": (
                "missing"
                if not target[key]
                else "altered" if source[key] else "unexpected"
            ),
            "source_timestamp": min(
                (row["event_timestamp"] for row in source[key]), default=None
            ),
            "target_timestamp": min(
                (row["event_timestamp"] for row in target[key]), default=None
            ),
        }
        for key in {*source, *target}
        if not get_event_contents(source[key]) & get_event_contents(target[key])
    ]
    assert_same_rows(
        collect_dicts(backfills.reconcile_event_diff(spark, data_dir)), expected
    )


def test_orders_snapshot_repair_fixes_each_pre_snapshot_mismatch_with_one_change(
    spark, data_dir, tmp_path
):
    operation_by_finding = {
        "missing": "insert",
        "different": "update",
        "unexpected": "delete",
    }
    findings = run_sql(data_dir, backfills_sql.RECONCILE_ORDERS_SNAPSHOT).to_pylist()
    orders = [
        row
        for row in read_table(data_dir, "raw_events")
        if row["source_table"] == "orders"
    ]
    post_snapshot_keys = {
        row["business_key"]
        for row in orders
        if row["event_timestamp"] >= backfills.SNAPSHOT_TIME
    }
    changes = collect_dicts(backfills.orders_snapshot_repair(spark, data_dir))
    assert sorted((row["business_key"], row["operation"]) for row in changes) == sorted(
        (row["order_key"], operation_by_finding[row["finding"]])
        for row in findings
        if row["order_key"] not in post_snapshot_keys
    )
    repaired_dir = write_dataset(
        tmp_path,
        raw_events=read_table(data_dir, "raw_events") + changes,
        source_orders=read_table(data_dir, "source_orders"),
    )
    remaining_findings = run_sql(
        repaired_dir, backfills_sql.RECONCILE_ORDERS_SNAPSHOT
    ).to_pylist()
    assert_same_rows(
        remaining_findings,
        [row for row in findings if row["order_key"] in post_snapshot_keys],
    )


def test_before_image_breaks(spark, data_dir):
    raw_rows = read_table(data_dir, "raw_events")
    expected = []
    for rows in group_rows(
        raw_rows, lambda row: (row["source_table"], row["business_key"])
    ).values():
        rows.sort(
            key=lambda row: [
                (row[name] is not None, row[name]) for name in VERSION_ORDER
            ]
        )
        events = {(row["event_timestamp"], row["event_id"]): row for row in rows}
        for previous, row in pairwise(events.values()):
            previous_image, before_image = members(previous["payload_json"]), members(
                row["payload_before_json"]
            )
            should_compare = (
                row["operation"] in ("update", "delete")
                and previous["operation"] != "delete"
            )
            if (
                should_compare
                and None not in (previous_image, before_image)
                and previous_image != before_image
            ):
                expected.append(
                    {
                        name: row[name]
                        for name in (
                            "source_table",
                            "business_key",
                            "event_timestamp",
                            "event_id",
                        )
                    }
                    | {
                        "previous_event_id": previous["event_id"],
                        "previous_timestamp": previous["event_timestamp"],
                        "differing_fields": sum(
                            previous_image.get(key) != before_image.get(key)
                            for key in previous_image | before_image
                        ),
                    }
                )
    assert_same_rows(
        collect_dicts(raw_table.before_image_breaks(spark, data_dir)), expected
    )


def test_payload_field_changes(spark, data_dir):
    counts = defaultdict(
        lambda: dict.fromkeys(("added", "removed", "changed", "unchanged"), 0)
    )
    for row in read_table(data_dir, "raw_events"):
        before = members(row["payload_before_json"])
        after = members(row["payload_json"])
        if row["operation"] == "update" and None not in (before, after):
            for field in before | after:
                if field in before and field in after:
                    change_type = (
                        "unchanged" if before[field] == after[field] else "changed"
                    )
                else:
                    change_type = "added" if field in after else "removed"
                counts[row["source_table"], field][change_type] += 1
    expected = [
        {"source_table": table, "field": field} | field_counts
        for (table, field), field_counts in counts.items()
    ]
    assert_same_rows(
        collect_dicts(raw_table.payload_field_changes(spark, data_dir)), expected
    )


def test_raw_compaction_preserves_rows_without_increasing_file_count(spark, data_dir):
    events_by_date = group_rows(read_table(data_dir, "raw_events"), day_of)
    report = collect_dicts(raw_table.raw_compaction(spark, data_dir))
    assert sorted(row["event_date"] for row in report) == sorted(events_by_date)
    for row in report:
        events = events_by_date[row["event_date"]]
        assert row["row_count"] == len(events)
        assert row["key_count"] == len(
            {(event["source_table"], event["business_key"]) for event in events}
        )
        assert row["load_days"] == len(
            {event["ingested_at"].date() for event in events}
        )
        assert row["files_before"] >= row["load_days"]
        assert 1 <= row["files_after"] <= row["files_before"]


def test_validation_alerts_report_failed_checks(spark, data_dir):
    expected = {}
    for row in run_sql(data_dir, quality_sql.POST_LOAD_VALIDATION).to_pylist():
        request_id = row["request_id"]
        day = row["target_date"]
        if row["row_count_alert"]:
            deviation = abs(row["n"] - row["avg_n"]) / row["avg_n"]
            details = {
                "date": str(day),
                "n": row["n"],
                "avg_n": row["avg_n"],
                "deviation_pct": deviation,
                "threshold": 0.3,
            }
            expected[request_id, "row_count_deviation"] = day, deviation, 0.3, details
        if row["duplicate_alert"]:
            details = {"date": str(day), "duplicate_count": row["duplicate_count"]}
            expected[request_id, "duplicate_event_ids"] = (
                day,
                row["duplicate_count"],
                0,
                details,
            )
        if row["stale_alert"]:
            details = {"p95_minutes": row["p95_minutes"], "threshold": 30}
            expected[request_id, "stale_pipeline"] = (
                day,
                row["p95_minutes"],
                30,
                details,
            )
    alerts = collect_dicts(quality.validation_alerts(spark, data_dir))
    assert sorted((alert["request_id"], alert["kind"]) for alert in alerts) == sorted(
        expected
    )
    for alert in alerts:
        day, observed, threshold, details = expected[alert["request_id"], alert["kind"]]
        assert (alert["target_date"], alert["observed"], alert["threshold"]) == (
            day,
            pytest.approx(observed),
            threshold,
        )
        assert json.loads(alert["message"]) == pytest.approx(
            {"kind": alert["kind"]} | details
        )


def test_distinct_keys_approx_is_within_five_percent(spark, data_dir):
    daily_events = group_rows(
        read_table(data_dir, "raw_events"),
        lambda row: (row["source_table"], day_of(row)),
    )
    estimates = collect_dicts(quality.distinct_keys_approx(spark, data_dir))
    assert sorted(
        (row["source_table"], row["event_date"]) for row in estimates
    ) == sorted(daily_events)
    for row in estimates:
        table, day = row["source_table"], row["event_date"]
        assert row["row_count"] == len(daily_events[table, day])
        for column, window_days in (("keys_day", 1), ("keys_7d", 7)):
            keys = {
                event["business_key"]
                for days_ago in range(window_days)
                for event in daily_events[table, day - timedelta(days_ago)]
            }
            assert abs(row[column] - len(keys)) <= 0.05 * len(keys)


def test_hot_keys_approx_finds_every_key_above_one_percent(spark, data_dir):
    raw_rows = read_table(data_dir, "raw_events")
    table_counts = Counter(row["source_table"] for row in raw_rows)
    key_counts = Counter((row["source_table"], row["business_key"]) for row in raw_rows)
    hot_keys = {
        (row["source_table"], row["business_key"]): row
        for row in collect_dicts(quality.hot_keys_approx(spark, data_dir))
    }
    assert {
        key for key, count in key_counts.items() if count * 100 >= table_counts[key[0]]
    } <= set(hot_keys)
    for key, row in hot_keys.items():
        assert row["table_rows"] == table_counts[key[0]]
        assert (
            key_counts[key] * 200
            >= row["table_rows"]
            >= abs(row["est_rows"] - key_counts[key]) * 200
        )


def test_volume_baseline_learned_covers_every_forecast_hour(spark, data_dir):
    start = quality.FORECAST_START
    hour = timedelta(hours=1)
    hourly_counts = Counter(
        (row["source_table"], (row["event_timestamp"] - start) // hour)
        for row in read_table(data_dir, "raw_events")
    )
    training_tables = {table for table, hour_offset in hourly_counts if hour_offset < 0}
    rows = collect_dicts(quality.volume_baseline_learned(spark, data_dir))
    assert sorted((row["source_table"], row["hour_start"]) for row in rows) == sorted(
        (table, start + hour_offset * hour)
        for table in training_tables
        for hour_offset in range(168)
    )
    for row in rows:
        table, hour_offset, expected = (
            row["source_table"],
            (row["hour_start"] - start) // hour,
            row["expected"],
        )
        assert row["actual"] == hourly_counts[table, hour_offset]
        assert row["hour_mean"] == pytest.approx(
            sum(
                hourly_counts[table, hour_offset % 24 - 24 * days_ago]
                for days_ago in range(1, 15)
            )
            / 14
        )
        assert 0 <= expected < math.inf
        assert row["alert"] == (
            expected > 0 and abs(row["actual"] - expected) / expected > 0.4
        )


def test_dead_letter_clusters_count_each_dead_letter_once(spark, data_dir):
    letter_ids = {row["letter_id"] for row in read_table(data_dir, "dead_letters")}
    clusters = collect_dicts(envelopes.dead_letter_clusters(spark, data_dir))
    assert sum(cluster["letter_count"] for cluster in clusters) == len(letter_ids)
    assert len({cluster["cluster_id"] for cluster in clusters}) == len(clusters)
    assert {cluster["example_letter_id"] for cluster in clusters} <= letter_ids


def test_ingest_failure_diagnosis(spark, data_dir):
    failure_exprs = ", ".join(
        f"'{name}:' || {name}_problem" for name in common_sql.FIELD_NAMES
    )
    sql = f"""SELECT DISTINCT message_id, body, coalesce(syntax_error || ':bad', concat_ws(',', {failure_exprs})) AS failures
        FROM {common_sql.DECODED_BUS} WHERE reason IS NOT NULL ORDER BY message_id"""
    messages_by_signature = group_rows(
        run_sql(data_dir, sql).to_pylist(),
        lambda row: re.sub("[0-9]+", "#", row["failures"]),
    )
    expected = [
        {
            "signature": signature,
            "letter_count": len(messages),
            "distinct_texts": len(
                {message["body"].decode(errors="replace") for message in messages}
            ),
            "first_letter_id": messages[0]["message_id"],
            "first_raw_text": messages[0]["body"].decode(errors="replace"),
            "first_error_text": messages[0]["failures"],
        }
        for signature, messages in messages_by_signature.items()
    ]
    rows = collect_dicts(streams.ingest_failure_diagnosis(spark, data_dir))
    assert_same_rows(
        [
            row | {"first_error_text": row["first_error_text"].split("\n")[0]}
            for row in rows
        ],
        expected,
    )


def test_failure_topics_publish(spark, data_dir):
    records_by_topic = group_rows(
        collect_dicts(streams.failure_topics_publish(spark, data_dir)),
        lambda row: row["topic"],
    )
    dead_letters = records_by_topic["cdc-events-dlq"]
    alerts = records_by_topic["cdc-validation-alerts"]
    assert Counter(
        (row["record_key"], row["label"], row["raw_text"]) for row in dead_letters
    ) == Counter(
        (str(row["message_id"]), reason, row["body"].decode(errors="replace"))
        for row in read_table(data_dir, "bus_messages")
        if (reason := brute_force.reason(row["body"]))
    )
    assert all(
        json.loads(row["record_value"]).keys() == {"raw", "error", "ts"}
        for row in dead_letters
    )
    published_alerts = Counter(
        (row["record_key"], row["record_value"], row["label"], row["observed"])
        for row in alerts
    )
    assert published_alerts == Counter(
        (str(row["request_id"]), row["message"], row["kind"], row["observed"])
        for row in collect_dicts(quality.validation_alerts(spark, data_dir))
    )


def test_typed_replica_tables(spark, data_dir):
    def fits_numeric_type(value, scale, limit):
        return (
            isinstance(value, Decimal)
            and -limit <= value < limit
            and value == round(value, scale)
        )

    type_checks = {
        "boolean": lambda value: isinstance(value, bool),
        "bigint": lambda value: fits_numeric_type(value, 0, 2**63),
        "decimal": lambda value: fits_numeric_type(value, 9, 10**29),
    }
    current_rows = run_sql(data_dir, models_sql.SILVER_ALL_TABLES_CURRENT).to_pylist()
    expected = []
    for table, rows in group_rows(
        current_rows, lambda row: row["source_table"]
    ).items():
        payload_texts = [
            row["payload_json"] for row in rows if members(row["payload_json"])
        ]
        payloads = [
            json.loads(text, parse_int=Decimal, parse_float=Decimal)
            for text in payload_texts
        ]
        for field in set().union(*payloads):
            values = [
                payload[field] for payload in payloads if payload.get(field) is not None
            ]
            with localcontext(Context(prec=80)):
                data_type = next(
                    (
                        name
                        for name, check in type_checks.items()
                        if values and all(map(check, values))
                    ),
                    "string",
                )
                total = None if data_type == "string" else sum(values)
            expected.append((table, field, data_type, len(rows), len(values), total))
    profiles = collect_dicts(models.typed_replica_tables(spark, data_dir))
    assert Counter(tuple(row.values()) for row in profiles) == Counter(expected)
