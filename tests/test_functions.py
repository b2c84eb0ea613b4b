"""Tests for JSON, amount and timestamp column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, struct

from tests.support import at, collect_dicts, make_df
from wakeline.functions.amounts import subtract_amounts, mean, parse_amount
from wakeline.functions.json_texts import json_digest
from wakeline.functions.times import HOUR, floor_time, lag_minutes, utc_date
from wakeline.operators.parsing import with_fields
from wakeline.schemas import AMOUNT_TYPE

MAX_AMOUNT = "9" * 29 + "." + "9" * 9


def evaluate(spark, schema, inputs, expression, transform=lambda df: df):
    input_df = make_df(spark, [dict(zip(schema, values)) for values in inputs], schema)
    return [
        row["result"]
        for row in collect_dicts(transform(input_df).select(expression.alias("result")))
    ]


def extract_field_values(spark, json_strings, key):
    inputs = [[text] for text in json_strings]
    return evaluate(
        spark,
        {"text": "string"},
        inputs,
        col("it"),
        lambda df: with_fields(df, "text", it=key),
    )


def test_extracts_json_field_as_string(spark):
    expected_by_literal = {
        '" x "': " x ",
        '""': "",
        '"{}"': "{}",
        "true": "true",
        "12.50": "12.5",
        "100.0": "100",
        "1e2": "100",
        "-0e0": "0",
        "1.5E-7": "0.00000015",
        "0.00000001": "0.00000001",
        "1e40": "1" + "0" * 40,
        "12345678901234567890.123456789": "12345678901234567890.123456789",
        "12345678901234567890.1234567890123456789": "12345678901234567890.1234567890123456789",
        "1234567890" * 4: "1234567890" * 4,
        "1e400": "1" + "0" * 400,
        "1.234567890123456789e2": "123.4567890123456789",
        "1e-999999999": "1e-999999999",
        "null": None,
        "{}": None,
        "[1]": None,
    }
    expected_by_payload = {
        f'{{"a.b": {literal}}}': text for literal, text in expected_by_literal.items()
    }
    expected_by_payload |= dict.fromkeys(
        [
            '{"A.b": 1}',
            '{"a": {"b": 1}}',
            '[{"a.b": 1}]',
            '{"a.b": 1',
            '{"a.b": 1}}',
            "",
            None,
        ]
    )
    assert extract_field_values(spark, expected_by_payload, "a.b") == list(
        expected_by_payload.values()
    )


def test_parses_json_at_any_nesting_depth(spark):
    json_strings = [
        '{"b": 7, "a":' * depth + "1" + "}" * depth
        for depth in (500, 501, 990, 1001, 20_000)
    ] * 10
    assert extract_field_values(spark, json_strings, "b") == ["7"] * 50
    assert extract_field_values(spark, json_strings, "a") == [None] * 50
    assert (
        extract_field_values(spark, [text[:-1] for text in json_strings[:5]], "b")
        == [None] * 5
    )


def test_json_digests_match_only_for_equivalent_values(spark):
    equivalence_classes = [
        ["12", "12.0", "1.2e1", " 120E-1 "],
        ['"12"'],
        [
            '{"a": [1e-7, "1.0"], "b": 1e16}',
            '{"b":10000000000000000,"a":[0.0000001,"1.0"]}',
        ],
        ['{"a": [1e-7, "1"], "b": 1e16}'],
        ["[1, 2]"],
        ["[2, 1]"],
        ["0", "-0.0", "-0e0"],
        ["1"],
        ["true"],
        ['{"a": null}'],
        ["{}"],
        ["9007199254740993"],
        ["9007199254740992"],
    ]
    inputs = [[text] for json_strings in equivalence_classes for text in json_strings]
    digests = iter(evaluate(spark, {"text": "string"}, inputs, json_digest("text")))
    digest_sets = [
        {next(digests) for _ in json_strings} for json_strings in equivalence_classes
    ]
    assert all(len(digest_set) == 1 for digest_set in digest_sets)
    assert len(set.union(*digest_sets)) == len(equivalence_classes)


def test_parse_amount_returns_decimal_or_null(spark):
    valid_amounts = {
        " 12.5 ": "12.5",
        "+.5": "0.5",
        "5.": "5",
        "1.5E3": "1500",
        "0.0000000005": "1e-9",
        "-0.0000000005": "-1e-9",
        "0.00000000049999999999999999999999999999999999999": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 60 + "7": "7",
        MAX_AMOUNT: MAX_AMOUNT,
    }
    invalid_amounts = [
        "",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "true",
        "1,5",
        "\t1",
        "1\n",
        "1d",
        "0x1",
        "1e29",
        "1e999999999",
        MAX_AMOUNT + "5",
        None,
    ]
    results = evaluate(
        spark,
        {"text": "string"},
        [[text] for text in [*valid_amounts, *invalid_amounts]],
        parse_amount(col("text")),
    )
    assert results == [
        *map(Decimal, valid_amounts.values()),
        *[None] * len(invalid_amounts),
    ]


def test_mean_rounds_once_across_full_decimal_range(spark):
    cases = {
        ("10", 3): "3.333333333",
        ("-20", 3): "-6.666666667",
        ("0.000000001", 2): "0.000000001",
        ("-0.000000001", 2): "-0.000000001",
        ("0.000499999", 1_000_000): "0",
        ("1.999999999", 2): "1",
        (MAX_AMOUNT, 1): MAX_AMOUNT,
        (MAX_AMOUNT, 9): MAX_AMOUNT.replace("9", "1"),
    }
    inputs = [(Decimal(total), count) for total, count in cases] + [(None, 0)]
    results = evaluate(
        spark,
        {"total": AMOUNT_TYPE, "n": "bigint"},
        inputs,
        mean(col("total"), col("n")),
    )
    assert results == [*map(Decimal, cases.values()), None]


def test_subtract_amounts_preserves_precision(spark):
    inputs = [(Decimal(0), Decimal(MAX_AMOUNT)), (Decimal("3e-9"), Decimal("1e-9"))]
    results = evaluate(
        spark,
        {"a": AMOUNT_TYPE, "b": AMOUNT_TYPE},
        inputs,
        subtract_amounts(col("a"), col("b")),
    )
    assert results == [Decimal("-" + MAX_AMOUNT), Decimal("2e-9")]


def test_days_and_hours_round_down_before_1970(spark):
    day_and_hour = struct(
        utc_date("time").alias("day"), floor_time("time", HOUR).alias("hour")
    )
    assert evaluate(
        spark, {"time": "timestamp"}, [[at("1969-12-31 23:59:59.999999")]], day_and_hour
    ) == [{"day": date(1969, 12, 31), "hour": at("1969-12-31 23:00")}]


def test_lag_truncates_toward_zero_and_ignores_dst_transitions(spark):
    lag_by_ingest_time = {
        "03-08 00:01:59": 1,
        "03-07 23:59:01": 0,
        "03-07 23:58:01": -1,
        "03-09 00:00": 1440,
    }
    schema = {"event_timestamp": "timestamp", "ingested_at": "timestamp"}
    inputs = [
        (at("03-08 00:00"), at(ingest_time)) for ingest_time in lag_by_ingest_time
    ]
    assert evaluate(spark, schema, inputs, lag_minutes()) == list(
        lag_by_ingest_time.values()
    )
