"""Tests for full builds, incremental loads and merges of the bronze, silver and gold layers."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import at, event, make_events_df, collect_sorted_tuples
from wakeline.operators.gold import orders_daily
from wakeline.operators.silver import current_orders, order_state
from wakeline.plans.incremental import OrdersMart
from wakeline.plans.warehouse import BadAmountError, Warehouse
from wakeline.schemas import ORDER_STATE

NOW = at("04-06 00:00")
GOLD_COLUMNS = ("order_date", "region", "order_count", "total_amount", "avg_amount")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def mart(spark, tmp_path):
    return OrdersMart(spark, str(tmp_path))


def order(key, time, amount=1, region="north", **columns):
    return event(key, time, {"amount": amount, "region": region}, **columns)


def test_deleted_order_is_excluded_until_a_later_change(spark):
    rows = [
        order("gone", "03-02 10:00"),
        order("gone", "03-02 11:00", operation="delete"),
        order("back", "03-02 10:00", operation="delete"),
        order("back", "03-02 11:00"),
        order("kept", "03-02 10:00"),
        order("kept", "03-02 11:00", operation="delete", source_table="shipments"),
    ]
    assert collect_sorted_tuples(
        current_orders(make_events_df(spark, rows)), "business_key"
    ) == [("back",), ("kept",)]


def test_failed_assertions_are_stored_and_logged_without_failing_the_run(
    spark, warehouse, caplog
):
    rows = [order("a", "03-02 10:00", 5)] * 2 + [
        order("b", "03-02 10:00", "n/a", region=None)
    ]
    results = warehouse.run(make_events_df(spark, rows), run_time=NOW)
    assert len(results) == 6
    assert [
        (result.layer, result.assertion) for result in results if not result.passed
    ] == [("bronze", "unique_key"), ("gold", "not_null")]
    assert sum(record.levelname == "ERROR" for record in caplog.records) == 2
    duplicate_violation, null_violation = collect_sorted_tuples(
        warehouse.stored_violations(), "layer", "subject", "evidence", "row_count"
    )
    assert duplicate_violation == ("bronze", "event_id", rows[0]["event_id"], 2)
    assert (null_violation[1], json.loads(null_violation[2])["order_date"]) == (
        "region,total_amount",
        "2026-03-02",
    )
    assert collect_sorted_tuples(
        warehouse.stored_amount_rejects(), "business_key", "amount_text"
    ) == [("b", "n/a")]
    for layer, count in {"bronze": 3, "silver": 2, "gold": 2}.items():
        assert (
            collect_sorted_tuples(
                getattr(warehouse, layer).read(), f"{layer}_loaded_at"
            )
            == [(NOW,)] * count
        )


def test_unique_key_assertion_treats_nulls_as_equal(spark, warehouse):
    gold_df = orders_daily(
        current_orders(make_events_df(spark, [order("a", "03-02 10:00", region=None)]))
    )
    warehouse.check({"gold": gold_df.union(gold_df)}, ("unique_key",))
    assert collect_sorted_tuples(
        warehouse.stored_violations(), "evidence", "row_count"
    ) == [("2026-03-02|", 2)]


def test_strict_gold_fails_on_invalid_current_amount_and_preserves_existing_mart(
    spark, warehouse
):
    rows = [order("a", "03-02 09:00", "n/a"), order("a", "03-02 10:00", 5)]
    warehouse.build_gold(current_orders(make_events_df(spark, rows)), strict=True)
    with pytest.raises(BadAmountError):
        warehouse.build_gold(
            current_orders(make_events_df(spark, rows[:1])), strict=True
        )
    assert collect_sorted_tuples(warehouse.gold.read(), "total_amount") == [
        (Decimal(5),)
    ]


@pytest.mark.parametrize(
    ("lookback", "loaded"),
    [
        (None, ["first", "newer", "newer"]),
        (timedelta(hours=2), ["equal", "first", "late", "newer"]),
    ],
    ids=["high-water mark", "lookback"],
)
def test_incremental_bronze_load_is_idempotent(spark, warehouse, lookback, loaded):
    event_times = {
        "first": "03-02 10:00",
        "equal": "03-02 10:00",
        "late": "03-02 08:01",
        "lost": "03-02 08:00",
    }
    rows = [event(key, time) for key, time in event_times.items()] + [
        event("newer", "03-03 00:00")
    ] * 2
    warehouse.load_bronze(make_events_df(spark, rows[:1]), lookback=lookback)
    initial_files = set(warehouse.bronze.read().inputFiles())
    for _ in range(2):
        warehouse.load_bronze(make_events_df(spark, rows), lookback=lookback)
        assert [
            key
            for (key,) in collect_sorted_tuples(warehouse.bronze.read(), "business_key")
        ] == loaded
    assert initial_files < set(warehouse.bronze.read().inputFiles())
    warehouse.load_bronze(make_events_df(spark, rows), full_refresh=True)
    assert warehouse.bronze.read().count() == len(rows)


def test_bronze_files_are_clustered(spark, warehouse):
    warehouse.load_bronze(
        make_events_df(
            spark, [event(key, source_table=table) for key in "bca" for table in "ts"]
        )
    )
    (file,) = warehouse.bronze.read().inputFiles()
    stored_rows = (
        pq.ParquetFile(file.removeprefix("file://"))
        .read(["source_table", "business_key"])
        .to_pylist()
    )
    assert ["".join(row.values()) for row in stored_rows] == [
        "sa",
        "sb",
        "sc",
        "ta",
        "tb",
        "tc",
    ]


def test_catch_up_reloads_only_drifted_partitions(spark, warehouse):
    def make_daily_events_df(keys_by_day):
        return make_events_df(
            spark,
            [
                event(key, f"03-0{day} 10:00")
                for day, keys in keys_by_day.items()
                for key in keys
            ],
        )

    warehouse.load_bronze(
        make_daily_events_df({1: "a", 2: "ab", 3: "a", 4: "aab", 5: "a"})
    )
    unchanged_folders = warehouse.bronze.folders([date(2026, 3, 1), date(2026, 3, 2)])
    raw_df = make_daily_events_df({1: "ab", 2: "ba", 3: "aa", 4: "abb", 6: "a"})
    drift_df = warehouse.catch_up_bronze(raw_df, since=date(2026, 3, 2))
    assert [
        day.day
        for (day,) in collect_sorted_tuples(drift_df.filter("drifted"), "event_date")
    ] == [3, 4, 5, 6]
    assert (
        warehouse.bronze.folders([date(2026, 3, 1), date(2026, 3, 2)])
        == unchanged_folders
    )

    warehouse.catch_up_bronze(raw_df)
    assert collect_sorted_tuples(
        warehouse.bronze.read(), "event_id"
    ) == collect_sorted_tuples(raw_df, "event_id")
    manifest_before_rerun = warehouse.bronze.manifest()
    warehouse.catch_up_bronze(raw_df)
    assert warehouse.bronze.manifest() == manifest_before_rerun


def test_each_source_table_can_be_read_independently(spark, warehouse):
    table_names = ["orders", "Orders", "orders ", "", "a/b"]
    warehouse.build_all_tables(
        make_events_df(spark, [event(source_table=name) for name in table_names])
    )
    assert len(warehouse.all_tables.folders()) == len(table_names)
    for name in table_names:
        assert collect_sorted_tuples(
            warehouse.current_rows_of(name), "source_table"
        ) == [(name,)]


def test_late_change_does_not_override_newer_update_or_delete(spark, mart):
    mart.merge(
        make_events_df(
            spark,
            [
                order("newer", "03-05 10:00"),
                order("gone", "03-05 10:00", operation="delete"),
            ],
        )
    )
    # The late changes fall on a date that the merge rewrites for another order; the newer versions do not.
    mart.merge(
        make_events_df(
            spark, [order(key, "03-02 10:00") for key in ("newer", "gone", "other")]
        )
    )
    assert collect_sorted_tuples(
        mart.current_orders(), "business_key", "effective_at"
    ) == [
        ("newer", at("03-05 10:00")),
        ("other", at("03-02 10:00")),
    ]


def test_refresh_rewrites_only_affected_partitions_and_removes_empty_ones(spark, mart):
    mart.merge(
        make_events_df(
            spark, [order("moves", "03-02 10:00"), order("stays", "03-03 10:00")]
        )
    )
    mart.refresh_gold()
    unchanged_folders = mart.gold.folders([date(2026, 3, 3)])
    change_df = make_events_df(spark, [order("moves", "03-04 10:00", 7, "south")])
    mart.merge(change_df)
    assert mart.refresh_gold() == {"2026-03-02", "2026-03-04"}
    assert collect_sorted_tuples(mart.gold.read(), "order_date", "region") == [
        (date(2026, 3, 3), "north"),
        (date(2026, 3, 4), "south"),
    ]
    assert mart.gold.folders([date(2026, 3, 3)]) == unchanged_folders

    manifests_before_rerun = mart.revisions.manifest(), mart.gold.manifest()
    mart.merge(change_df)
    mart.refresh_gold()
    assert (mart.revisions.manifest(), mart.gold.manifest()) == manifests_before_rerun


def test_out_of_order_merges_with_crashes_match_full_build(
    spark, mart, crash_before_publishing
):
    random_choice = random.Random(11).choice
    rows = [
        order(
            f"O-{random_choice(range(12))}",
            f"03-{random_choice(range(10, 28, 3))} 10:00",
            random_choice([1, 2, "n/a"]),
            random_choice(["north", None]),
            operation=random_choice(["update", "update", "delete"]),
        )
        for _ in range(100)
    ]
    for batch_id, batch in enumerate([rows[:70], rows[70:73], rows[73:77], rows[60:]]):
        changes_df = make_events_df(
            spark, [*batch, order(f"new-{batch_id}", "03-10 10:00")]
        )
        with crash_before_publishing():
            mart.merge(changes_df)
        mart.merge(changes_df)
        with crash_before_publishing():
            mart.refresh_gold()
        if batch_id != 1:
            mart.refresh_gold()
        if batch_id == 2:
            mart.fold()
    all_events_df = make_events_df(
        spark, rows + [order(f"new-{batch_id}", "03-10 10:00") for batch_id in range(4)]
    )
    assert collect_sorted_tuples(mart.state(), *ORDER_STATE) == collect_sorted_tuples(
        order_state(all_events_df)
    )
    assert collect_sorted_tuples(
        mart.gold.read(), *GOLD_COLUMNS
    ) == collect_sorted_tuples(
        orders_daily(current_orders(all_events_df)), *GOLD_COLUMNS
    )


def test_merge_breaks_ties_by_payload(spark, mart):
    for amount in (2, 3, 1):
        mart.merge(make_events_df(spark, [order("a", "03-02 10:00", amount)]))
    assert collect_sorted_tuples(mart.state(), "payload_json") == [
        ('{"amount": 3, "region": "north"}',)
    ]


def test_merge_writes_one_row_per_changed_order_and_compaction_drops_old_revisions(
    spark, mart
):
    mart.merge(
        make_events_df(spark, [order(f"O-{i}", "03-02 10:00") for i in range(300)])
    )
    previous_version = mart.revisions.manifest().version
    changes = [
        order("O-1", "03-02 11:00", 5),
        order("O-1", "03-02 12:00", 7),
        order("O-2", "03-02 09:00", 9),
    ]
    mart.merge(
        make_events_df(
            spark, [*changes, order("O-3", "03-03 10:00", operation="delete")]
        )
    )
    appended_manifest, rewritten_partitions = mart.revisions.changes(
        previous_version, mart.revisions.manifest()
    )
    assert (
        collect_sorted_tuples(
            mart.revisions.read(at=appended_manifest), "business_key"
        ),
        rewritten_partitions,
    ) == ([("O-1",), ("O-3",)], set())

    expected_state = collect_sorted_tuples(mart.state(), *ORDER_STATE)
    mart.fold()
    assert (
        mart.revisions.read().count(),
        collect_sorted_tuples(mart.state(), *ORDER_STATE),
    ) == (300, expected_state)
    assert not mart.refresh_gold()
    assert collect_sorted_tuples(mart.gold.read(), "order_count", "total_amount") == [
        (299, 305)
    ]


def test_deeply_nested_payloads_and_high_precision_amounts_are_preserved_across_layers(
    spark, warehouse
):
    amount = "12345678901234567890.1234567890123456789"
    payloads = [f'{{"amount": {amount}, "region": "r"}}']
    payloads += [
        f'{{"amount": 5, "region": "r", "x": {"[" * depth}{"]" * depth}}}'
        for depth in (501, 990, 20_000)
    ]
    rows = [
        event(f"O-{i}", payload=payload, payload_before_json=payload)
        for i, payload in enumerate(payloads)
    ]
    warehouse.run(make_events_df(spark, rows))
    assert (
        collect_sorted_tuples(
            warehouse.bronze.read(), "payload_parsed", "before_parsed"
        )
        == [(True, True)] * 4
    )
    assert [
        payload
        for _, payload in collect_sorted_tuples(
            warehouse.silver.read(), "business_key", "payload"
        )
    ] == payloads
    assert collect_sorted_tuples(warehouse.gold.read(), "region", "total_amount") == [
        ("r", Decimal("12345678901234567905.123456789"))
    ]


def test_replicas_infer_first_compatible_type_for_each_field(spark, warehouse):
    first_payload = '{"b": true, "i": 12.0, "d": 9223372036854775808, "tiny": 1e-10, "mix": 1, "none": null, "o": {"k": [1]}}'
    second_payload = '{"b": null, "i": -3, "d": 0.5, "mix": "1", "I": "x", "a.b": 1, "business_key": "own"}'
    rows = [
        event("1", payload=first_payload),
        event("2", payload=second_payload),
        event("3", payload="[]"),
    ]
    warehouse.build_all_tables(
        make_events_df(spark, [*rows, event(source_table="Orders")])
    )
    warehouse.replicas.build(warehouse.all_tables.read())

    replicas = warehouse.replicas.tables()
    orders_df, fields = replicas["orders"]
    actual = {
        f.field: (
            f.column_type,
            [
                v
                for _, v in collect_sorted_tuples(
                    orders_df, "business_key", f.column_name
                )
            ],
        )
        for f in fields
    }
    assert actual == {
        "b": ("boolean", [True, None, None]),
        "i": ("bigint", [12, -3, None]),
        "d": ("decimal", [2**63, Decimal("0.5"), None]),
        "tiny": ("string", ["0.0000000001", None, None]),
        "mix": ("string", ["1", "1", None]),
        "none": ("string", [None, None, None]),
        "o": ("string", ['{"k": [1]}', None, None]),
        "I": ("string", [None, "x", None]),
        "a.b": ("bigint", [None, 1, None]),
        "business_key": ("string", [None, "own", None]),
    }
    assert (replicas["Orders"][0].count(), replicas["Orders"][1]) == (1, [])


def test_product_demand_aggregates_current_order_lines_and_joins_current_stock(
    spark, warehouse
):
    line_item = {"sku": "A", "qty": 2}
    rows = [
        event("1", "03-02 09:00", {"lines": [{"sku": "superseded"}]}),
        event(
            "1",
            payload={"lines": [line_item, line_item, 7, {"sku": 1.50, "qty": "n/a"}]},
        ),
        event("2", payload={"lines": [{"sku": "A", "qty": " 0.5"}, {"sku": "B"}]}),
        event("3", payload={"lines": [line_item]}, operation="delete"),
        event("4", payload={"lines": line_item}),
        event("A", payload={"on_hand": 9}, source_table="inventory"),
        event(
            "B", payload={"on_hand": 1}, source_table="inventory", operation="delete"
        ),
    ]
    warehouse.build_product_demand(make_events_df(spark, rows * 2))
    assert collect_sorted_tuples(
        warehouse.order_lines.read().filter("business_key = '2'"), "line_no", "sku"
    ) == [(1, "A"), (2, "B")]
    assert collect_sorted_tuples(
        warehouse.product_demand.read().drop("loaded_date")
    ) == [
        (None, 1, 1, None, False, None),
        ("1.5", 1, 1, None, False, None),
        ("A", 3, 2, Decimal("4.5"), True, 9),
        ("B", 1, 1, None, False, None),
    ]
