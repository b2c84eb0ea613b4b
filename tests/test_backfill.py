"""Tests for backfilling from export files and replaying dead letters. Invalid lines are synthetic."""

import gzip
import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import raise_error, when

from tests.support import (
    at,
    make_envelope,
    event,
    make_events_df,
    make_df,
    collect_sorted_tuples,
)
from wakeline.functions.json_texts import canonical_payloads
from wakeline.operators import envelopes, lookups
from wakeline.operators.versions import ROW_KEY
from wakeline.plans.backfill import backfill, merge_missing, reload_days
from wakeline.plans.replay import replay_dead_letters
from wakeline.schemas import DEAD_LETTER, REJECTED_RECORD
from wakeline.sources.exports import read_exports, write_exports
from wakeline.sources.records import read_records

NOW = at("04-06 00:00")

LINES = [
    make_envelope(event_id="a", event_timestamp="2026-03-02T10:00Z"),
    make_envelope(
        event_id="b", event_timestamp="2026-03-02T10:05Z", business_key=" O-1 "
    ),
    make_envelope(
        event_id="c", event_timestamp="2026-03-03T10:00Z", source_table="shipments"
    ),
    make_envelope(event_id="d", business_key="O-2", operation="delete"),
    "",
    'not "JSON" ñ',
]


@pytest.fixture
def load(spark, tmp_path, raw_table):
    """Return a runner that loads LINES (half gzipped, with CRLF endings) and returns the stored IDs and job result."""
    (tmp_path / "one.jsonl").write_bytes("\n".join(LINES[3:]).encode() + b"\n\xff")
    (tmp_path / "two.jsonl.gz").write_bytes(
        gzip.compress("\r\n".join(LINES[:3]).encode())
    )
    (tmp_path / "unrelated.txt").write_text("never read")

    def run_job(job, *args, **kwargs):
        result = job(
            spark,
            f"{tmp_path}/*.jsonl*",
            raw_table.path,
            f"{tmp_path}/errors",
            *args,
            run_time=NOW,
            **kwargs,
        )
        return (
            "".join(
                event_id
                for (event_id,) in collect_sorted_tuples(raw_table.read(), "event_id")
            ),
            result,
        )

    return run_job


def test_backfill_keeps_latest_events_reports_counters_and_quarantines_invalid_lines(
    load, tmp_path
):
    stored_ids, counters = load(backfill)
    assert stored_ids == "cd"
    assert counters == {
        "envelopes_decoded_ok": 4,
        "envelopes_decoded_fail": 3,
        "events_dedup_kept": 2,
        "events_dedup_dropped": 2,
        "events_invalid_timestamp": 0,
    }
    records = [
        json.loads(line)
        for file in (tmp_path / "errors").glob("*/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(
        (r["raw_text"], r["reason"], r["error_text"].split("\n")[0], r["failed_at"])
        for r in records
    ) == [
        (text, reason, f"{reason}:bad", "2026-04-06T00:00:00.000000Z")
        for text, reason in [
            ("", "json"),
            (LINES[-1], "json"),
            ("\N{REPLACEMENT CHARACTER}", "utf8"),
        ]
    ]
    assert len({record["letter_id"] for record in records}) == 3


def test_backfill_breaks_ties_by_greatest_canonical_payload(spark, tmp_path, raw_table):
    payloads = [{"b": 1, "a": 1}, {"a": 3, "b": 0}, {"b": 9, "a": 2}, {"a": 3, "b": 0}]
    older_envelope = make_envelope(event_timestamp="2026-03-01", payload={"a": 9})
    (tmp_path / "ties.jsonl").write_text(
        "\n".join(
            [older_envelope, *(make_envelope(payload=payload) for payload in payloads)]
        )
    )
    backfill(spark, f"{tmp_path}/ties.jsonl", raw_table.path, f"{tmp_path}/errors")
    assert collect_sorted_tuples(raw_table.read(), "payload_json") == [
        ('{"a": 3, "b": 0}',)
    ]


def test_long_invalid_line_is_not_truncated(spark, tmp_path, raw_table):
    line = 'ñ"' + "x" * 20_000_000
    (tmp_path / "long.jsonl").write_text(f"{line}\nshort")
    backfill(
        spark,
        f"{tmp_path}/long.jsonl",
        raw_table.path,
        f"{tmp_path}/errors",
        run_time=NOW,
    )
    short_row, long_row = collect_sorted_tuples(
        read_records(spark, f"{tmp_path}/errors", REJECTED_RECORD),
        "raw_text",
        "reason",
        "failed_at",
    )
    assert (short_row, long_row[0] == line, long_row[1:]) == (
        ("short", "json", NOW),
        True,
        ("json", NOW),
    )


def test_backfill_appends_to_an_existing_table(spark, load, raw_table):
    raw_table.append(make_events_df(spark, [event(event_id="z")]))
    assert load(backfill)[0] == "cdz"


@pytest.mark.parametrize(
    "options",
    [{"keys": ROW_KEY}, {"window": timedelta(minutes=10)}],
    ids=["per table", "windows"],
)
def test_backfill_deduplicates_per_table_or_time_window(load, options):
    stored_ids, counters = load(backfill, **options)
    assert (stored_ids, counters["events_dedup_kept"]) == ("bcd", 3)


def test_reload_overwrites_only_requested_partitions_and_is_idempotent(
    spark, load, raw_table
):
    existing_events = [
        event(time=f"03-0{day} 10:00", event_id=event_id)
        for day, event_id in zip("2334", "wxxy")
    ]
    raw_table.append(make_events_df(spark, existing_events))
    original_files = raw_table.read([date(2026, 3, 3)]).inputFiles()
    for _ in range(2):
        assert load(reload_days, [date(2026, 3, 2), date(2026, 3, 4)])[0] == "bdxx"
    assert raw_table.read([date(2026, 3, 3)]).inputFiles() == original_files


def test_merge_inserts_only_ids_missing_from_all_partitions(spark, load, raw_table):
    raw_table.append(
        make_events_df(spark, [event(time="01-01 00:00", event_id="b")] * 2)
    )
    for _ in range(2):
        assert load(merge_missing)[0] == "abbcd"


@pytest.mark.parametrize(
    "limit", [lookups.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"]
)
def test_merge_skips_canonicalization_for_existing_events(
    spark, load, raw_table, monkeypatch, limit
):
    def canonicalize_or_fail_if_stored(text, **kwargs):
        return canonical_payloads(
            when(text.contains('"b"'), raise_error("spelled")).otherwise(text), **kwargs
        )

    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(envelopes, "canonical_payloads", canonicalize_or_fail_if_stored)
    raw_table.append(make_events_df(spark, [event(event_id="b")]))
    assert load(merge_missing)[0] == "abcd"


def test_merge_keeps_latest_event_for_duplicate_or_empty_ids_and_rejects_null_ids(
    spark, tmp_path, raw_table
):
    lines = [
        make_envelope(event_id=event_id, payload={"a": a})
        for event_id in ("", "new", "known", None)
        for a in (1, 2, 2)
    ]
    lines.append(
        make_envelope(event_id="new", event_timestamp="2026-03-01", payload={"a": 9})
    )
    (tmp_path / "odd.jsonl").write_text("\n".join(lines))
    raw_table.append(make_events_df(spark, [event(event_id="known")]))
    for run_number in (1, 2):
        merge_missing(
            spark, f"{tmp_path}/odd.jsonl", raw_table.path, f"{tmp_path}/errors"
        )
        stored_rows = collect_sorted_tuples(
            raw_table.read(), "event_id", "payload_json"
        )
        assert stored_rows == [("", '{"a": 2}'), ("known", "{}"), ("new", '{"a": 2}')]
        assert (
            collect_sorted_tuples(
                read_records(spark, f"{tmp_path}/errors", REJECTED_RECORD), "reason"
            )
            == [("event_id",)] * 3 * run_number
        )


def test_replay_loads_each_missing_event_once(spark, tmp_path, raw_table):
    raw_table.append(make_events_df(spark, [event(event_id="known")]))
    texts = {
        1: make_envelope(event_id="known"),
        2: make_envelope(event_id="new", operation="x"),
        3: make_envelope(event_id="new"),
    }
    texts[4] = make_envelope(event_id="new", business_key="O-9")
    rows = [
        {"letter_id": letter_id, "failed_at": NOW, "raw_text": text}
        for letter_id, text in texts.items()
    ]
    dead_letters_df = make_df(spark, rows * 2, DEAD_LETTER)
    invalid_path = str(tmp_path / "invalid")
    for new_event_outcomes in (["replayed", "repeat"], ["present", "present"]):
        outcomes_df = replay_dead_letters(
            dead_letters_df, raw_table.path, invalid_path, run_time=NOW
        )
        assert collect_sorted_tuples(outcomes_df, "letter_id", "outcome") == list(
            enumerate(["present", "invalid", *new_event_outcomes], 1)
        )
        assert collect_sorted_tuples(
            raw_table.read(), "event_id", "business_key", "ingested_at"
        )[1:] == [("new", "O-1", NOW)]
        rejected_df = read_records(spark, invalid_path, REJECTED_RECORD).drop(
            "error_text"
        )
        assert collect_sorted_tuples(rejected_df) == [(2, NOW, texts[2], "operation")]


def test_export_round_trip_preserves_lines(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}first",
        "",
        " a\rb ",
        "\N{LINE SEPARATOR}",
        "\N{BYTE ORDER MARK}later",
    ]
    lines_df = make_df(
        spark, [{"body": line} for line in lines], {"body": "string"}
    ).coalesce(1)
    assert collect_sorted_tuples(
        read_exports(spark, write_exports(lines_df, str(tmp_path)))
    ) == [(line,) for line in sorted(lines)]
