"""Tests for physical plan properties that affect scalability."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest
from pyspark.sql.functions import lit, parse_json, when

from tests.support import at, event, make_events_df
from wakeline.functions import json_values
from wakeline.functions.times import epoch_micros
from wakeline.operators.bronze import newer_than
from wakeline.operators.envelopes import (
    decode,
    raw_events,
    rejects,
    latest_canonical_events,
    to_raw,
    valid_envelopes,
    with_default_ingested_at,
)
from wakeline.operators.gold import amount_rejects
from wakeline.operators.payloads import observed_schema
from wakeline.operators.raw_audits import late_arrivals
from wakeline.operators.silver import current_orders
from wakeline.operators.validation import run_checks, with_target_dates
from wakeline.operators.versions import latest_candidates
from wakeline.plans.checks import create_request
from wakeline.plans.reports import REPORTS
from wakeline.schemas import EVENT_HEADER
from wakeline.sources.datasets import Dataset

PAYLOAD_REPORTS = {
    "reused-ids",
    "lost-changes",
    "field-changes",
    "payload-schema",
    "order-balance",
    "order-customers",
}

MAX_JIT_METHOD_BYTES = 8000


def explain_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def raw(spark, raw_table):
    raw_table.append(
        make_events_df(spark, [event(time="03-02 10:00"), event(time="03-03 10:00")])
    )
    return raw_table.read()


@pytest.fixture
def messages(spark, test_data):
    return spark.read.parquet(str(test_data / "sf0.001" / "bus_messages.parquet"))


def test_json_is_parsed_once_regardless_of_filters(messages, raw):
    decoded_df = decode(messages)
    for df in (
        raw_events(decoded_df),
        rejects(decoded_df),
        amount_rejects(current_orders(raw)),
    ):
        assert explain_plan(df).count("parseJson") == 1


def test_payloads_are_canonicalized_only_when_selected(messages):
    events_df = raw_events(decode(messages))
    assert "spell_payloads" in explain_plan(events_df)
    assert "spell_payloads" not in explain_plan(events_df.select(*EVENT_HEADER))


def test_superseded_versions_are_dropped_before_canonicalization_udf(messages):
    latest_df = latest_canonical_events(
        with_default_ingested_at(valid_envelopes(decode(messages))), ["business_key"]
    )
    downstream_plan, upstream_plan = explain_plan(latest_df, "simple").split(
        "spell_payloads"
    )
    assert "Join" not in downstream_plan
    assert "Join" in upstream_plan and "partial_max" in upstream_plan


def test_latest_candidates_joins_on_full_version_without_shuffling_duplicate_columns(
    raw,
):
    plan = explain_plan(latest_candidates(raw.hint("merge"), ["business_key"]))
    (shuffle,) = (
        block
        for block in plan.split("\n\n")
        if re.match(r"\(\d+\) Exchange\n.*payload_json", block)
    )
    assert f"Input [{len(raw.columns)}]" in shuffle
    assert all(
        name in shuffle.partition("hashpartitioning")[2] for name in EVENT_HEADER
    )


def test_merging_previous_latest_events_adds_no_shuffle(messages, raw):
    valid_df = with_default_ingested_at(valid_envelopes(decode(messages)))
    previous_df = raw.withColumn("copies", lit(1))
    baseline_plan, merged_plan = (
        explain_plan(latest_canonical_events(valid_df, ["business_key"], earlier=df))
        for df in (None, previous_df)
    )
    assert merged_plan.count("hashpartitioning") == baseline_plan.count(
        "hashpartitioning"
    )


def test_python_fallback_runs_only_for_json_the_jvm_cannot_parse_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(
        json_values,
        "outline",
        lambda text, *_: when(text.isNotNull(), parse_json(lit("0"))),
    )
    jvm_inputs = [
        '{"a": 1.5}',
        '{"a": "1e2", "b": 1e2}',
        f'{{"a": "{"x" * 5000}"}}',
        "{",
    ]
    fallback_inputs = ['{"a": 1e2}', "[" * 2000]
    input_df = spark.createDataFrame(
        [(text,) for text in jvm_inputs + fallback_inputs], "text string"
    )
    parsed_col = json_values.with_python_fallback(
        json_values.parse_with_sentinel(input_df.text), input_df.text, ["a"], ["a"]
    )
    parsed_df = input_df.withColumn("sealed", parsed_col)
    assert [
        row.text
        for row in parsed_df.filter("to_json(sealed) = '0'").select("text").collect()
    ] == fallback_inputs


@pytest.mark.parametrize(
    "output", [raw_events, rejects, to_raw, lambda decoded_df: decoded_df.drop("body")]
)
def test_decode_codegen_stays_below_jit_method_size_limit(messages, output):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(output(decode(messages)), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_silver_pushes_down_filters_and_partially_aggregates_before_single_shuffle(raw):
    plan = explain_plan(current_orders(raw))
    assert "EqualTo(source_table,orders)" in plan
    assert "payload_before_json" not in plan
    assert "partial_max" in plan
    assert plan.count("hashpartitioning") == 1


def test_incremental_load_prunes_older_partitions(raw):
    plan = explain_plan(newer_than(raw, epoch_micros(at("03-03 05:00"))))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2026-03-03", plan)


def test_validation_scans_only_required_dates(spark, raw):
    request_df = with_target_dates(
        create_request(spark, date(2026, 3, 3), at("03-04 00:00"))
    )
    plan = explain_plan(run_checks(request_df, raw))
    scans = [
        block
        for block in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Scan parquet", block)
    ]
    partition_pruned_scans = [
        scan for scan in scans if re.search(r"PartitionFilters: .*2026-03-03", scan)
    ]
    ingest_time_scans = [
        scan for scan in scans if "GreaterThanOrEqual(ingested_at" in scan
    ]
    assert (len(scans), len(partition_pruned_scans), len(ingest_time_scans)) == (
        3,
        2,
        1,
    )


def test_payload_schema_is_inferred_in_single_pass(spark, test_data):
    report_df = observed_schema(Dataset(spark, test_data / "sf0.001").raw_events())
    report_df.collect()
    assert "ReusedExchange" in explain_plan(report_df)


def test_late_arrivals_scans_once_for_regular_keys_and_once_for_hot_keys(
    spark, test_data
):
    report_df = late_arrivals(Dataset(spark, test_data / "sf0.001").raw_events())
    report_df.collect()
    final_plan = explain_plan(report_df, "simple").partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), "ReusedExchange" in final_plan) == (2, True)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_read_payloads_only_when_required(raw, name):
    plan = explain_plan(REPORTS[name](raw))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert name in PAYLOAD_REPORTS or "payload_json" not in plan
