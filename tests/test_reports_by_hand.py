"""Edge-case tests for each report, using small inputs and hand-computed expected results.

The invalid messages and error strings are synthetic test data.
"""

from datetime import date

import pytest

from tests.support import (
    ABSENT,
    at,
    make_envelope,
    event,
    make_events_df,
    make_df,
    message,
    collect_sorted_tuples,
)
from wakeline.operators import (
    bronze,
    dead_letters,
    freshness,
    gold,
    ingest_audits,
    order_history,
    payloads,
    raw_audits,
)
from wakeline.operators.silver import current_orders
from wakeline.schemas import BUS_MESSAGE, DEAD_LETTER


def march(day):
    return date(2026, 3, day)


def order(key, time, amount, region="north", **overrides):
    return event(key, time, {"amount": amount, "region": region}, **overrides)


def test_changes_are_superseded_only_within_same_window(spark):
    messages = [
        message(1, "04-01 10:00", event_id="older", event_timestamp="2026-03-01"),
        message(2, "04-01 10:01", event_id="a"),
        message(2, "04-01 10:01", event_id="a"),
        message(3, "04-01 10:09:59.999999", event_id="b", source_table="shipments"),
        message(4, "04-01 10:02", event_id="b"),
        message(5, "04-01 10:10", event_id="c"),
    ]
    superseded_df = ingest_audits.superseded(
        ingest_audits.distinct_changes(make_df(spark, messages, BUS_MESSAGE))
    )
    assert collect_sorted_tuples(
        superseded_df, "message_id", "winner_event_id", "cause"
    ) == [(1, "b", "older"), (2, "b", "tie")]


def test_field_violations_count_total_and_single_field_failures(spark):
    bodies = [
        make_envelope(event_id=ABSENT, payload=None),
        make_envelope(payload=None),
        make_envelope(payload_before=None),
        "{",
    ]
    messages_df = make_df(
        spark, [message(1, "04-01 10:00", body) for body in bodies], BUS_MESSAGE
    )
    expected = [
        ("event_id", "absent", 1, 0),
        ("json", "bad", 1, 1),
        ("payload", "null", 2, 1),
    ]
    assert (
        collect_sorted_tuples(ingest_audits.field_violations(messages_df)) == expected
    )


def test_padded_keys_count_whitespace_variants_in_valid_messages(spark):
    messages = [
        message(1, "04-01 10:00", business_key=key)
        for key in ("k", " k", " k", "k\t", "plain")
    ]
    messages.append(message(2, "04-01 10:00", business_key=" plain", operation="merge"))
    assert collect_sorted_tuples(
        ingest_audits.padded_keys(make_df(spark, messages, BUS_MESSAGE))
    ) == [("k", 4, 3, 3)]


def test_file_summaries_use_timestamps_from_valid_lines_only(spark):
    invalid_line = make_envelope(event_timestamp="2030-01-01", operation="")
    lines = [
        ("a", make_envelope()),
        ("a", make_envelope()),
        ("a", invalid_line),
        ("b", ""),
    ]
    summaries_df = ingest_audits.file_summaries(
        spark.createDataFrame(lines, "file_name string, body string")
    )
    assert collect_sorted_tuples(summaries_df) == [
        ("a", 3, 2, 1, 1, at("03-02 10:00"), at("03-02 10:00")),
        ("b", 1, 0, 1, 0, None, None),
    ]


def test_triage_masks_numbers_and_deduplicates_redelivered_dead_letters(spark):
    rows = [
        (2, "03-02 09:00", "x", "code 12\nmore"),
        (1, "03-02 10:00", "x", "code 7"),
        (3, "03-03 00:00", "y", None),
    ]
    dead_letters_df = make_df(
        spark,
        [
            dict(zip(DEAD_LETTER, (letter_id, at(time), *rest)))
            for letter_id, time, *rest in rows * 2
        ],
        DEAD_LETTER,
    )
    assert collect_sorted_tuples(dead_letters.triage(dead_letters_df)) == [
        (march(2), "code #", 2, 1, at("03-02 09:00"), at("03-02 10:00"), 2),
        (march(3), None, 1, 1, at("03-03 00:00"), at("03-03 00:00"), 3),
    ]


@pytest.fixture
def arrivals(spark):
    next_day = {"ingested_at": at("03-03 00:00")}
    rows = [
        event(time="03-02 10:00"),
        event(time="03-02 10:00", **next_day),
        event(time="03-02 10:01", **next_day),
    ]
    return make_events_df(
        spark, [*rows, event(time="03-02 09:00", operation="delete", **next_day)]
    )


def test_daily_load_skips_rows_at_or_before_watermark(arrivals):
    assert collect_sorted_tuples(bronze.daily_run_losses(arrivals)) == [
        (march(2), None, 1, 1, 0, 0, at("03-02 10:00")),
        (march(3), at("03-02 10:00"), 3, 1, 2, 1, at("03-02 10:01")),
    ]


def test_lookback_excludes_row_on_boundary(arrivals):
    expected = [(0, 4, 2, 1, 0.5), (1, 4, 1, 1, 0.25), (2, 4, 0, 0, 0)]
    assert (
        collect_sorted_tuples(bronze.lookback_coverage(arrivals, [0, 1, 2])) == expected
    )


def test_late_arrivals_count_only_rows_older_than_previously_ingested_events(arrivals):
    expected = [(march(2), "orders", 1, 0, None), (march(3), "orders", 3, 1, 3600)]
    assert collect_sorted_tuples(raw_audits.late_arrivals(arrivals)) == expected


def test_lags_truncate_to_minutes_and_percentiles_use_nearest_rank(spark):
    ingest_times = ("09:59:30", "10:03", "10:30:59", "10:31")
    events_df = make_events_df(
        spark, [event(ingested_at=at(f"03-02 {t}")) for t in ingest_times]
    )
    assert collect_sorted_tuples(freshness.lag_profile(events_df)) == [
        (march(2), "orders", 4, 0, 31, 16.0, 1, 1)
    ]
    overall_lags = dict(
        collect_sorted_tuples(
            freshness.lag_distribution(events_df).filter("source_table IS NULL"),
            "pct",
            "lag_minutes",
        )
    )
    assert [overall_lags[percentile] for percentile in (0, 25, 26, 75, 76, 100)] == [
        0,
        0,
        3,
        30,
        31,
        31,
    ]


@pytest.fixture
def history(spark):
    rows = [
        order("a", "03-02 10:00", 1, event_id="loses the tie"),
        order(
            "a",
            "03-02 10:00",
            2,
            event_id="wins the tie",
            ingested_at=at("03-02 10:01"),
        ),
        order("a", "03-03 00:00", 3, "south"),
        order("a", "03-05 00:00", 0, operation="delete"),
        order("b", "03-02 09:00", "n/a"),
    ]
    return make_events_df(spark, rows)


def test_state_as_of_is_inclusive_and_flags_rows_ingested_by_cutoff(history):
    state_df = order_history.state_as_of(history, at("03-02 10:00"))
    assert collect_sorted_tuples(state_df, "business_key", "amount", "known_then") == [
        ("a", 2, False),
        ("b", None, True),
    ]
    assert collect_sorted_tuples(
        order_history.state_as_of(history, at("03-05 00:00")), "business_key"
    ) == [("b",)]


def test_each_version_is_valid_until_the_next_change(history):
    intervals_df = order_history.validity_intervals(history)
    assert collect_sorted_tuples(
        intervals_df,
        "business_key",
        "amount",
        "valid_to",
        "is_current",
        "ended_by_delete",
    ) == [
        ("a", 2, at("03-03 00:00"), False, False),
        ("a", 3, at("03-05 00:00"), False, True),
        ("b", None, None, True, False),
    ]


def test_daily_balance_forward_fills_days_without_changes(history):
    assert collect_sorted_tuples(order_history.daily_balance(history)) == [
        (march(2), "north", 2, 2),
        (march(3), "north", 1, None),
        (march(3), "south", 1, 3),
        (march(4), "north", 1, None),
        (march(4), "south", 1, 3),
        (march(5), "north", 1, None),
    ]


def test_customer_as_of_join_is_inclusive_and_excludes_deleted_customers(spark):
    rows = [
        event("O-1", f"03-02 {hour:02}:00", {"customer": "C-1"})
        for hour in (9, 10, 11, 12)
    ]
    rows.append(event("C-1", "03-02 10:00", {"tier": "gold"}, source_table="customers"))
    rows.append(
        event("C-1", "03-02 12:00", source_table="customers", operation="delete")
    )
    joined_rows = collect_sorted_tuples(
        order_history.with_customer_state(make_events_df(spark, rows)),
        "event_timestamp",
        "tier",
    )
    assert [tier for _, tier in joined_rows] == [None, "gold", "gold", None]


def test_rejected_amounts_preserve_full_precision(spark):
    expected_by_input = {
        "1e400": "1" + "0" * 400,
        "1234567890" * 4: "1234567890" * 4,
        "true": "true",
    }
    rows = [
        event(text, payload=f'{{"amount": {text}}}')
        for text in [*expected_by_input, "1e2", "null"]
    ]
    rejected_df = gold.amount_rejects(current_orders(make_events_df(spark, rows)))
    assert collect_sorted_tuples(rejected_df, "business_key", "amount_text") == sorted(
        expected_by_input.items()
    )


def test_observed_schema_includes_deeply_nested_values_and_long_keys(spark):
    payload_texts = [
        f'{{"deep": {"[" * depth}{"]" * depth}}}' for depth in (2, 499, 990, 2000)
    ]
    payload_texts += [f'{{"{"k" * 50_001}": 1e400}}', payload_texts[-1][:-1], "[]"]
    schema_df = payloads.observed_schema(
        make_events_df(spark, [event(payload=text) for text in payload_texts])
    )
    assert collect_sorted_tuples(schema_df, "field", "json_type", "share") == [
        ("deep", "array", 0.8),
        ("k" * 50_001, "number", 0.2),
    ]
