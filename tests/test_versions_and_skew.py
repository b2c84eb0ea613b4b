"""Tests for last-write-wins deduplication and the skew-aware operators that distribute hot keys across tasks."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from tests.support import (
    at,
    collect_dicts,
    event,
    make_events_df,
    collect_sorted_tuples,
)
from wakeline.operators.skew import SkewAwareWindow, with_group_aggregates
from wakeline.operators.versions import (
    VERSION_ORDER,
    first_arrivals,
    latest_candidates,
    latest,
)

ORDER = ["event_timestamp", "event_id"]


def test_latest_breaks_ties_in_column_order(spark):
    greater_values = {
        "event_timestamp": at("03-02 10:05"),
        "event_id": "\N{GRINNING FACE}",
        "ingested_at": at("03-02 11:00"),
        "source_table": "shipments",
        "operation": "update",
        "payload_json": '{"v": 2}',
        "payload_before_json": "",
        "schema_version": 2,
        "partition_date": at("03-03 00:00").date(),
    }
    rows, latest_rows = [], []
    for i, column in enumerate(greater_values):
        base_event = event(
            column, payload={"v": 1}, event_id="\N{FULLWIDTH TILDE}", operation="insert"
        )
        latest_rows.append(base_event | {column: greater_values[column], "copies": 2})
        rows += [
            latest_rows[-1],
            base_event | dict(list(greater_values.items())[i + 1 :]),
        ]
    expected = sorted(latest_rows, key=lambda row: row["business_key"])
    for input_rows in (rows, rows[::-1]):
        assert (
            collect_dicts(
                latest(make_events_df(spark, input_rows), ["business_key"]).orderBy(
                    "business_key"
                )
            )
            == expected
        )


def test_two_stage_deduplication_matches_single_pass(spark, busy_events):
    events_df = make_events_df(spark, busy_events)
    partial_df = latest(
        events_df.withColumn("part", xxhash64("event_id") < 0), ["part", "business_key"]
    )
    expected_df = latest(events_df, ["business_key"])
    assert collect_sorted_tuples(
        latest(partial_df.union(partial_df), ["business_key"]), *VERSION_ORDER
    ) == collect_sorted_tuples(expected_df, *VERSION_ORDER)


def test_first_arrivals_prioritize_ingestion_time_over_event_time(spark):
    rows = [
        event("A", "03-02 09:00", event_id="", ingested_at=at("03-02 12:00")),
        event("B", "03-02 10:00", event_id="", ingested_at=at("03-02 11:00")),
    ]
    assert collect_sorted_tuples(
        first_arrivals(make_events_df(spark, rows)), "business_key", "copies"
    ) == [("B", 2)]


@pytest.fixture(scope="module")
def busy_events():
    """Generate skewed events: two hot keys with about a third of the rows each, one with a single timestamp."""
    rng, rows = random.Random(5), []
    for i in range(6000):
        key = rng.choice(["busy", "burst", f"quiet-{rng.randrange(700)}"])
        event_time = at("03-02 00:00") + timedelta(
            seconds=0 if key == "burst" else rng.randrange(3000)
        )
        rows.append(
            event(
                key, event_time, event_id=f"e-{i}", schema_version=rng.randrange(10**6)
            )
        )
    return rows


def group_histories_by_key(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["business_key"], row["event_timestamp"], row["event_id"]),
    )
    return [
        list(history)
        for _, history in groupby(sorted_rows, key=lambda row: row["business_key"])
    ]


def test_lag_and_lead_are_correct_across_slices(spark, busy_events):
    events_df = make_events_df(spark, busy_events)
    window = SkewAwareWindow(events_df, ["business_key"], ORDER)
    lag_lead_df = SkewAwareWindow(
        window.previous("before"), ["business_key"], ORDER
    ).following("after")
    expected = []
    for history in group_histories_by_key(busy_events):
        ids = [row["event_id"] for row in history]
        expected += zip(ids, [None, *ids], [*ids[1:], None])
    result_df = lag_lead_df.select(
        "event_id",
        col("before.event_id").alias("before"),
        col("after.event_id").alias("after"),
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_running_max_propagates_across_all_null_slices(spark, busy_events):
    events_df = make_events_df(spark, busy_events)
    sparse_col = when(col("schema_version") < 3000, col("schema_version"))
    result_df = SkewAwareWindow(events_df, ["business_key"], ORDER).running_max(
        "best", sparse_col
    )
    expected = []
    for history in group_histories_by_key(busy_events):
        values = [
            row["schema_version"] if row["schema_version"] < 3000 else -1
            for row in history
        ]
        expected += zip(
            [row["event_id"] for row in history], accumulate(values, max, initial=-1)
        )
    assert collect_sorted_tuples(
        result_df.fillna({"best": -1}), "event_id", "best"
    ) == sorted(expected)


def test_deduplication_and_window_share_one_shuffle_without_hot_keys(spark, capsys):
    events_df = make_events_df(spark, [event(f"quiet-{i // 2}") for i in range(2000)])
    window = SkewAwareWindow(
        events_df,
        ["business_key"],
        ORDER,
        lambda df: latest(df, ["business_key", *ORDER]),
    )
    result_df = window.previous("before")
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_tuples(result_df, "copies", "before") == [(2, None)] * 1000


def test_hot_keys_are_split_into_small_slices(spark, busy_events):
    events_df = make_events_df(spark, busy_events)
    slice_counts_df = events_df.groupBy(
        "business_key", SkewAwareWindow(events_df, ["business_key"], ORDER).slice_number
    ).count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < len(busy_events) / 12


def test_salted_group_aggregates_match_unsalted_join(spark, busy_events):
    events_df = make_events_df(spark, busy_events).select("business_key", "event_id")
    aggregates = count("*").alias("rows"), F.max("event_id").alias("last_id")
    salted_df = with_group_aggregates(
        events_df, ["business_key"], *aggregates, spread_by="event_id"
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        events_df.join(
            events_df.groupBy("business_key").agg(*aggregates), "business_key"
        )
    )


def test_latest_candidates_keep_duplicates_and_match_null_keys_and_versions(spark):
    rows = [
        event(key, time, event_id=None)
        for key in (None, "")
        for time in ("03-02 10:00", "03-03 10:00")
    ]
    rows += [rows[1], event("", "03-03 10:00", event_id="", ingested_at=None)]
    candidates_df = latest_candidates(make_events_df(spark, rows), ["business_key"])
    assert collect_sorted_tuples(
        candidates_df, "business_key", "event_id", "group_size"
    ) == [(None, None, 3), (None, None, 3), ("", "", 3)]
