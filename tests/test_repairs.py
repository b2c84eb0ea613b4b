"""Tests for raw table repairs: deduplicating redelivered events and applying a source snapshot."""

from datetime import date
from decimal import Decimal

from tests.support import at, event, make_events_df, make_df, collect_sorted_tuples
from wakeline.plans.repairs import apply_snapshot, drop_redeliveries
from wakeline.schemas import SOURCE_ORDER


def test_drops_redeliveries_but_keeps_distinct_changes_with_same_id(spark, raw_table):
    original = event(event_id="e")
    other_change = event(event_id="e", payload={"other": "change"})
    rows = [
        original | {"ingested_at": at("03-05 00:00")},
        original,
        original,
        other_change,
        event(time="03-03 10:00"),
    ]
    raw_table.append(make_events_df(spark, rows))
    unaffected_dirs = raw_table.folders([date(2026, 3, 3)])
    assert drop_redeliveries(raw_table) == ["2026-03-02"]
    assert collect_sorted_tuples(raw_table.read()) == collect_sorted_tuples(
        make_events_df(spark, rows[2:])
    )
    assert raw_table.folders([date(2026, 3, 3)]) == unaffected_dirs
    assert drop_redeliveries(raw_table) == []


def test_apply_snapshot_repairs_stale_rows_idempotently_and_preserves_extra_fields(
    spark, raw_table
):
    raw_table.append(
        make_events_df(
            spark,
            [
                event("edited", payload={"amount": 1, "lines": [2], "region": "north"}),
                event("newer", "03-09 00:00", {"amount": 1}),
                event("purged", payload={"amount": 1}),
                event("revived", payload={"note": "old"}, operation="delete"),
            ],
        )
    )
    amounts = {"edited": "12.50", "newer": "5", "revived": "9999999999999999.99"}
    snapshot_df = make_df(
        spark,
        [{"order_key": key, "amount": Decimal(text)} for key, text in amounts.items()],
        SOURCE_ORDER,
    )
    for _ in range(2):
        apply_snapshot(snapshot_df, at("03-05 00:00"), raw_table)
    assert collect_sorted_tuples(
        raw_table.read([date(2026, 3, 5)]),
        "operation",
        "payload_json",
        "payload_before_json",
    ) == [
        ("delete", "{}", '{"amount": 1}'),
        (
            "insert",
            '{"amount": "9999999999999999.99", "customer": null, "id": "revived", "region": null, "status": null}',
            None,
        ),
        (
            "update",
            '{"amount": 12.5, "customer": null, "id": "edited", "lines": [2], "region": null, "status": null}',
            '{"amount": 1, "lines": [2], "region": "north"}',
        ),
    ]


def test_apply_snapshot_skips_matching_nested_payloads_and_preserves_depth_on_update(
    spark, raw_table
):
    def make_payload(amount, depth, extra_fields=""):
        return f'{{"amount": {amount}, {extra_fields}"x": {"[" * depth}{"]" * depth}}}'

    orders = {
        f"{amount}-{depth}": make_payload(amount, depth)
        for amount in (5, 6)
        for depth in (501, 990)
    }
    raw_table.append(
        make_events_df(
            spark, [event(key, payload=text) for key, text in orders.items()]
        )
    )
    snapshot_df = make_df(
        spark,
        [{"order_key": key, "amount": Decimal(5)} for key in orders],
        SOURCE_ORDER,
    )
    apply_snapshot(snapshot_df, at("03-05 00:00"), raw_table)
    assert collect_sorted_tuples(
        raw_table.read([date(2026, 3, 5)]), "payload_json"
    ) == [
        (
            make_payload(
                5,
                depth,
                f'"customer": null, "id": "6-{depth}", "region": null, "status": null, ',
            ),
        )
        for depth in (501, 990)
    ]
