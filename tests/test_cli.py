"""End-to-end tests that run CLI commands in sequence against shared directories, as an operator would."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    at,
    make_envelope,
    event,
    make_events_df,
    message,
    collect_sorted_tuples,
)
from wakeline.cli import main
from wakeline.plans.incremental import OrdersMart
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import BUS_MESSAGE, DEAD_LETTER, SOURCE_ORDER, VALIDATION_ALERT
from wakeline.sources.records import read_records
from wakeline.sources.topics import StoredTopic
from wakeline.streaming.deduplication import LATE_EVENT, DeduplicationResult
from wakeline.streaming.monitors import TRAFFIC


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to the test's temporary directory."""

    def run_command(command):
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]) == 0
        )

    return run_command


def test_pipeline_loads_exports_and_bus_messages_into_gold(
    spark, tmp_path, raw_table, run
):
    def make_order_envelope(order_id, amount):
        payload = {"region": "north", "amount": amount}
        return make_envelope(
            event_id=order_id,
            business_key=order_id,
            ingested_at="2026-03-02T10:01Z",
            payload=payload,
        )

    (tmp_path / "bus").mkdir()
    for order_id, amount in {"first": 1, "missed": 10, "watched": 100}.items():
        (tmp_path / f"{order_id}.jsonl").write_text(
            make_order_envelope(order_id, amount)
        )
    pq.write_table(
        make_arrow_table(
            [message(1, "03-02 10:01", make_order_envelope("sent", 1000))], BUS_MESSAGE
        ),
        tmp_path / "bus/0.parquet",
    )
    dead_letter = {
        "letter_id": 1,
        "failed_at": at("03-02 10:01"),
        "raw_text": make_order_envelope("failed", 10000),
    }
    pq.write_table(
        make_arrow_table([dead_letter], DEAD_LETTER), tmp_path / "letters.parquet"
    )

    run("backfill --input ~/first.jsonl --raw ~/raw --errors ~/errors --per-table")
    run("reload --input ~/first.jsonl --raw ~/raw --errors ~/errors --days 2026-03-02")
    run("fill --input ~/{first,missed}.jsonl --raw ~/raw --errors ~/errors")
    run(
        "watch --input ~/watched*.jsonl --raw ~/raw --errors ~/watch-errors --checkpoint ~/watch"
    )
    run("tick --messages ~/bus --through 2026-03-02T10:10")
    run(
        "ingest --messages ~/bus --ticks --raw ~/raw --errors ~/dead-letters --checkpoint ~/ingest"
    )
    run("monitor --messages ~/bus --ticks --output ~/monitors --checkpoint ~/monitor")
    run("replay --input ~/letters.parquet --raw ~/raw --errors ~/still-invalid")
    run("compact --raw ~/raw")
    run("validate --raw ~/raw --alerts ~/alerts --target-date 2026-03-03")
    run("reconcile --input ~/*.jsonl --raw ~/raw --alerts ~/mismatches")
    run("models --raw ~/raw --warehouse ~/built --strict")
    run("follow --raw ~/raw --warehouse ~/followed --checkpoint ~/follow")

    for gold in (
        Warehouse(spark, f"{tmp_path}/built").gold,
        OrdersMart(spark, f"{tmp_path}/followed").gold,
    ):
        assert collect_sorted_tuples(gold.read(), "order_count", "total_amount") == [
            (5, 11111)
        ]
    assert len(raw_table.read().inputFiles()) == 1
    assert collect_sorted_tuples(
        read_records(spark, f"{tmp_path}/alerts", VALIDATION_ALERT), "kind"
    ) == [("row_count_deviation",)]
    assert collect_sorted_tuples(
        read_records(spark, f"{tmp_path}/monitors/traffic", TRAFFIC), "deliveries"
    ) == [(1,)]
    assert collect_sorted_tuples(
        read_records(spark, f"{tmp_path}/mismatches", {"target_count": "bigint"})
    ) == [(5,)]


def test_corrected_error_record_is_replayed_into_downstream_models(
    spark, tmp_path, raw_table, run, capsys
):
    raw_table.append(make_events_df(spark, [event("newer", "03-02 11:00")]))
    run("models --raw ~/raw --warehouse ~/built")
    corrected_envelope = make_envelope(
        business_key="late", ingested_at="2026-03-02T12:00Z"
    )
    (tmp_path / "corrected.json").write_text(
        json.dumps({"raw_text": corrected_envelope, "reason": "json"})
    )
    run(
        "replay --input ~/corrected.json --format json --raw ~/raw --errors ~/still-invalid"
    )
    run("catch-up --raw ~/raw --warehouse ~/built")
    run("history --warehouse ~/built")
    run("replicas --warehouse ~/built")
    run("demand --warehouse ~/built")
    run("refused --raw ~/raw --output ~/refused")
    run(
        "sql --raw ~/raw --warehouse ~/built --output ~/keys 'SELECT business_key FROM bronze_events'"
    )
    run("report duplicates --raw ~/raw --output ~/report --days 2026-03-02")
    run(
        "validate --raw ~/raw --alerts ~/alerts --target-date 2026-03-03 --by-table --max-deviation 1"
    )
    run("unused --raw ~/raw --warehouse ~/built")

    warehouse = Warehouse(spark, f"{tmp_path}/built")
    for df in (
        spark.read.parquet(f"{tmp_path}/keys"),
        warehouse.order_history.read(),
        warehouse.all_tables.read(),
    ):
        assert collect_sorted_tuples(df, "business_key") == [("late",), ("newer",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report"), "row_count", "alert"
    ) == [(2, False)]
    assert collect_sorted_tuples(
        read_records(spark, f"{tmp_path}/alerts", VALIDATION_ALERT), "kind"
    ) == [("table_count_deviation",)]
    assert capsys.readouterr().out.split() == warehouse.bronze.folders(
        at=warehouse.bronze.manifest(1)
    )


def test_ingest_dead_letters_can_be_triaged_clustered_and_published(
    spark, tmp_path, run
):
    (tmp_path / "bus").mkdir()
    # The invalid messages are synthetic.
    messages = [message(n, "03-02 10:00", operation="merge") for n in (1, 2, 2)] + [
        message(3, "03-02 10:00", "")
    ]
    pq.write_table(make_arrow_table(messages, BUS_MESSAGE), tmp_path / "bus/0.parquet")
    run(
        "ingest --messages ~/bus --ticks --raw ~/raw --errors ~/letters --late ~/late --checkpoint ~/ingest"
    )
    run("triage --input ~/letters --format json --output ~/triage")
    run("clusters --input ~/letters --format json --output ~/clusters")
    run("recover --raw ~/raw --late ~/late")
    run(
        "ingest --messages ~/bus --ticks --raw ~/raw --errors ~/topics --topic failed --checkpoint ~/publish"
    )
    triage_df = spark.read.parquet(f"{tmp_path}/triage")
    assert collect_sorted_tuples(triage_df, "signature", "letter_count") == [
        ("json:bad", 1),
        ("operation:bad", 2),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/clusters"), "letter_count"
    ) == [(1,), (2,)]
    published_df = StoredTopic("failed", f"{tmp_path}/topics").read(spark)
    assert collect_sorted_tuples(published_df, "key") == [
        (b"1",),
        (b"2",),
        (b"2",),
        (b"3",),
    ]


def test_repair_commands_deduplicate_and_add_missing_deletes(
    spark, tmp_path, raw_table, run
):
    raw_table.append(make_events_df(spark, [event("purged")] * 2))
    pq.write_table(make_arrow_table([], SOURCE_ORDER), tmp_path / "snapshot.parquet")
    run("drop-redeliveries --raw ~/raw")
    run("repair --input ~/snapshot.parquet --taken-at 2026-03-30 --raw ~/raw")
    assert collect_sorted_tuples(raw_table.read(), "operation") == [
        ("delete",),
        ("update",),
    ]


def test_streaming_deduplication_event_window_and_upsert_commands(spark, tmp_path, run):
    (tmp_path / "bus").mkdir()
    messages = [message(1, "03-02 10:09"), message(2, "03-02 10:11")]
    pq.write_table(make_arrow_table(messages, BUS_MESSAGE), tmp_path / "bus/0.parquet")
    run("tick --messages ~/bus --through 2026-03-02T11:00")
    run(
        "drop-resends --messages ~/bus --ticks --output ~/firsts --checkpoint ~/resends"
    )
    run(
        "event-windows --messages ~/bus --ticks --output ~/winners --late ~/late --checkpoint ~/windows"
    )
    run(
        "upsert --messages ~/bus --warehouse ~/live --errors ~/dead-letters --checkpoint ~/upsert"
    )
    assert collect_sorted_tuples(
        DeduplicationResult(spark, f"{tmp_path}/firsts").read(), "message_id", "copies"
    ) == [(1, 2)]
    assert collect_sorted_tuples(
        read_records(spark, f"{tmp_path}/late", LATE_EVENT), "message_id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        OrdersMart(spark, f"{tmp_path}/live").current_orders(), "business_key"
    ) == [("O-1",)]


@pytest.mark.parametrize(
    "arguments",
    ["", "backfill --raw r", "backfill --input i --raw r --errors e --window 0"],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
