"""Tests for envelope decoding: accepted inputs, decoded values and rejection reasons.

All messages, including the corrupted ones, are synthetic.
"""

import json
import random
from datetime import date

import pytest

from tests import brute_force
from tests.support import (
    ABSENT,
    at,
    collect_dicts,
    make_envelope,
    make_df,
    message,
    collect_sorted_tuples,
)
from wakeline.operators.envelopes import (
    FIELDS,
    decode,
    raw_events,
    rejects,
    with_canonical_payloads,
)
from wakeline.operators.ingest_audits import event_times
from wakeline.schemas import BUS_MESSAGE, RAW_EVENT


def envelope_with_literal(field: str, literal: str) -> str:
    """Build an envelope with the given literal inserted verbatim as the value of one field."""
    return make_envelope(**{field: "@"}).replace('"@"', literal)


VALID_TIMESTAMPS = {
    '"2026-06-01T10:00:00Z"': ("2026-06-01 10:00", "2026-06-01", "zoned"),
    '"2026-06-01t10:00:00z"': ("2026-06-01 10:00", "2026-06-01", "zoned"),
    '"2026-06-01_10:00"': ("2026-06-01 10:00", "2026-06-01", "plain"),
    '"2026-03-08 02:30:00"': ("2026-03-08 02:30", "2026-03-08", "plain"),
    '"2026-06-01"': ("2026-06-01 00:00", "2026-06-01", "date"),
    '"2026-05-20T23:59:00-05:00"': ("2026-05-21 04:59", "2026-05-20", "zoned"),
    '"2026-06-01T00:10+0530"': ("2026-05-31 18:40", "2026-06-01", "zoned"),
    '"2026-06-01T00:00-00:30"': ("2026-06-01 00:30", "2026-06-01", "zoned"),
    '"2026-06-01T23:59:00+23:59"': ("2026-06-01 00:00", "2026-06-01", "zoned"),
    '"2026-06-01T10:00:00.1234569999999Z"': (
        "2026-06-01 10:00:00.123456",
        "2026-06-01",
        "zoned",
    ),
    '"2024-02-29T10:00:00.5"': ("2024-02-29 10:00:00.5", "2024-02-29", "plain"),
    '"0001-01-01"': ("0001-01-01 00:00", "0001-01-01", "date"),
    '"1582-10-10"': ("1582-10-10 00:00", "1582-10-10", "date"),
    '"9999-12-31T23:59:59.999999Z"': (
        "9999-12-31 23:59:59.999999",
        "9999-12-31",
        "zoned",
    ),
    '"2026"': ("1970-01-01 00:33:46", "1970-01-01", "epoch_seconds"),
    '"+1700000000.5"': ("2023-11-14 22:13:20.5", "2023-11-14", "epoch_seconds"),
    "1.7e9": ("2023-11-14 22:13:20", "2023-11-14", "epoch_seconds"),
    "-0.0000016": ("1969-12-31 23:59:59.999998", "1969-12-31", "epoch_seconds"),
    "20000000000": ("2603-10-11 11:33:20", "2603-10-11", "epoch_seconds"),
    "20000000001": ("1970-08-20 11:33:20.001", "1970-08-20", "epoch_millis"),
    '"-20000000001"': ("1969-05-14 12:26:39.999", "1969-05-14", "epoch_millis"),
}

INVALID_FIELD_VALUES = {
    "event_id": [ABSENT, None, 7, True, ["e"]],
    "event_timestamp": [
        *(
            ABSENT,
            None,
            True,
            {},
            "",
            "2026-06",
            "2026-6-1",
            "2026-06-01T10",
            "10:00:00",
            "2026-06-01Z",
        ),
        *(
            " 2026-06-01",
            "2026-06-01\n",
            "2026-06-01 10:00:00 UTC",
            "2026-02-29",
            "2026-06-01T24:00",
            "0000-12-31",
        ),
        *(
            "2026-06-01T10:00:60Z",
            "2026-06-01T10:00+24:00",
            "2026-06-01T10:00+05",
            "2026-06-01T10:00:00.Z",
        ),
        *(
            "1e9",
            "1700000000 ",
            "\N{ARABIC-INDIC DIGIT ONE}",
            1700000000000000,
            10**40,
            1e300,
            "now",
        ),
        *("9999-12-31T23:00:00-05:00", "0001-01-01T00:00:00+01:00"),
    ],
    "ingested_at": ["", "pending", False, {}],
    "source_table": [ABSENT, None, 12, []],
    "business_key": [
        ABSENT,
        None,
        7,
        "",
        "   ",
        "\t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\x1f",
    ],
    "operation": [ABSENT, None, "upsert", "UPDATE", " delete", ["insert"]],
    "payload": [None, [], 0, "{}"],
    "payload_before": [[], False, ""],
    "schema_version": [
        None,
        1.5,
        2e10 + 0.5,
        "v2",
        "1e2",
        "true",
        "1.",
        "",
        2**63,
        "9223372036854775808",
        [1],
    ],
}

NOT_JSON_OBJECTS = [
    *(
        "",
        " ",
        "not-a-json",
        "null",
        "[]",
        f"[{make_envelope()}]",
        json.dumps(make_envelope()),
        make_envelope()[:-1],
    ),
    *(
        make_envelope() + suffix
        for suffix in (" x", "}", "]", ",", ",1]", "\0", make_envelope())
    ),
    *(
        "\N{BYTE ORDER MARK}" + make_envelope(),
        make_envelope()[:-1] + ",}",
        make_envelope().replace('"', "'"),
    ),
    *(
        envelope_with_literal("payload", literal)
        for literal in ('{"a": 01}', '{"a": "\t"}', '{"a": 1 /* note */}')
    ),
    *(
        envelope_with_literal("event_id", '"' + "\\" * count + 'u00İİ"')
        for count in (1, 3)
    ),
]

NOT_UTF8 = [
    b"\xff\xfe{}",
    make_envelope().encode().replace(b"O-1", b"\xf0\x9f\x98"),
    b"\xed\xa0\x80",
    b"\xc0\xaf",
]

REJECTION_CASES = (
    [
        (make_envelope(**{field: value}), field)
        for field, values in INVALID_FIELD_VALUES.items()
        for value in values
    ]
    + [(text, "json") for text in NOT_JSON_OBJECTS]
    + [(body, "utf8") for body in NOT_UTF8]
    + [(make_envelope(event_timestamp=None, operation="merge"), "event_timestamp")]
)


def make_messages_df(spark, bodies):
    return make_df(
        spark,
        [
            message(message_id, "04-01 00:00", body)
            for message_id, body in enumerate(bodies)
        ],
        BUS_MESSAGE,
    )


def decode_bodies(spark, bodies, exact=True):
    return collect_dicts(
        with_canonical_payloads(
            decode(make_messages_df(spark, bodies)), exact=exact
        ).orderBy("message_id")
    )


def test_minimal_envelope_uses_defaults(spark):
    events_df = raw_events(
        decode(make_messages_df(spark, [make_envelope(Operation="SYNC", origin={})])),
        at("04-06 00:00"),
    )
    assert collect_dicts(events_df.select(*RAW_EVENT)) == [
        {
            "event_id": "e-1",
            "event_timestamp": at("03-02 10:00"),
            "ingested_at": at("04-06 00:00"),
            "source_table": "orders",
            "business_key": "O-1",
            "operation": "insert",
            "payload_json": "{}",
            "payload_before_json": None,
            "schema_version": 1,
            "partition_date": date(2026, 3, 2),
        }
    ]


def test_rejected_messages_report_first_failure_and_preserve_raw_text(spark):
    dead_letters_df = rejects(
        decode(make_messages_df(spark, [body for body, _ in REJECTION_CASES])),
        "message_id",
    )
    assert collect_sorted_tuples(
        dead_letters_df, "letter_id", "raw_text", "reason"
    ) == [
        (
            letter_id,
            body if isinstance(body, str) else body.decode(errors="replace"),
            reason,
        )
        for letter_id, (body, reason) in enumerate(REJECTION_CASES)
    ]


def test_parses_supported_timestamp_formats(spark):
    messages_df = make_messages_df(
        spark,
        [
            envelope_with_literal("event_timestamp", literal)
            for literal in VALID_TIMESTAMPS
        ],
    )
    assert collect_sorted_tuples(event_times(messages_df)) == [
        (
            message_id,
            time_format,
            at(utc_time),
            date.fromisoformat(local_date),
            at(utc_time).date(),
        )
        for message_id, (utc_time, local_date, time_format) in enumerate(
            VALID_TIMESTAMPS.values()
        )
    ]


def test_accepts_integer_valued_schema_versions(spark):
    versions = {
        "true": 1,
        "false": 0,
        "2.0": 2,
        "1e2": 100,
        '" -3.00 "': -3,
        '"+07"': 7,
        str(2**63 - 1): 2**63 - 1,
    }
    rows = decode_bodies(
        spark,
        [envelope_with_literal("schema_version", literal) for literal in versions],
    )
    assert [row["schema_version"] for row in rows] == list(versions.values())


def test_rejects_schema_versions_with_any_nonzero_fraction(spark):
    fractional_versions = [
        "1.00000000000000000001",
        "1e-30",
        "1." + "0" * 60 + "1",
        "1.000000000000000000001e0",
        "1e-999999999",
    ]
    integer_versions = {"1." + "0" * 1500: 1, "9.223372036854775807e18": 2**63 - 1}
    rows = decode_bodies(
        spark,
        [
            envelope_with_literal("schema_version", literal)
            for literal in [*fractional_versions, *integer_versions]
        ],
    )
    assert [row["reason"] or row["schema_version"] for row in rows] == [
        "schema_version"
    ] * 5 + [*integer_versions.values()]


def test_payloads_preserve_numeric_values_and_remain_strict_json(spark):
    expected_by_literal = {
        "1234567890123456.78": ("1234567890123456.78", "1234567890123456.8"),
        "1e400": ("1e400", "1e400"),
        "-1e-400": ("-1e-400", "-0.0"),
        "12.50": ("12.5", "12.5"),
        "7" * 5000: ("7" * 5000, "7" * 5000),
    }
    bodies = [
        envelope_with_literal("payload", f'{{"b":{number},"a":1e2}}')
        for number in expected_by_literal
    ]
    for exact, expected_numbers in zip(
        (True, False), zip(*expected_by_literal.values())
    ):
        payloads = [row["payload_json"] for row in decode_bodies(spark, bodies, exact)]
        assert payloads == [
            f'{{"a": 100.0, "b": {number}}}' for number in expected_numbers
        ]


def test_decodes_envelopes_exceeding_spark_parser_limits(spark):
    payloads = [
        '{"a": ' + "[" * 30_000 + "]" * 30_000 + "}",
        json.dumps({"k" * 50_001: 1}),
    ]
    long_id = "e" * 20_000_001
    extra_field_body = envelope_with_literal("origin", "[" * 1001 + "]" * 1001)
    valid_bodies = [
        *(envelope_with_literal("payload", payload) for payload in payloads),
        extra_field_body,
        make_envelope(event_id=long_id),
    ]
    extra_comma_body = valid_bodies[0].replace("[]", "[,]")
    invalid_bodies = [
        extra_field_body[:-1],
        extra_field_body.replace("[]", "[NaN]"),
        extra_field_body.replace('"e-1"', "1"),
        extra_comma_body,
    ]
    rows = decode_bodies(spark, valid_bodies + invalid_bodies)
    assert [row["reason"] for row in rows] == [None] * 4 + [
        "json",
        "json",
        "event_id",
        "json",
    ]
    assert [row["payload_json"] for row in rows[:4]] == [*payloads, "{}", "{}"]
    assert len(rows[3]["event_id"]) == len(long_id)


def test_dead_letter_lists_every_violation_and_its_rule(spark):
    body = make_envelope(event_id=ABSENT, operation="merge", payload=None)
    assert collect_sorted_tuples(
        rejects(decode(make_messages_df(spark, [body, b"\xff"]))), "error_text"
    ) == [
        (
            "event_id:absent,operation:bad,payload:null\nevent_id must be a string.\n"
            "operation must be insert, update or delete.\npayload must be an object or absent.",
        ),
        ("utf8:bad\nThe message must be UTF-8.",),
    ]


def test_trims_only_surrounding_whitespace_from_business_keys(spark):
    whitespace = "".join(filter(str.isspace, map(chr, range(0x10000))))
    expected_keys = ["a b", "\N{ZERO WIDTH SPACE}k", "\N{BYTE ORDER MARK}k", "K\0"]
    rows = decode_bodies(
        spark,
        [
            make_envelope(
                business_key=whitespace + key + whitespace, source_table=" t "
            )
            for key in expected_keys
        ],
    )
    assert [(row["business_key"], row["source_table"]) for row in rows] == [
        (key, " t ") for key in expected_keys
    ]


@pytest.mark.parametrize(
    ("sent", "stored"),
    [
        (
            '{"b":[1,{"d":null,"c":true}],\n"a":"x,y:z"}',
            '{"a": "x,y:z", "b": [1, {"c": true, "d": null}]}',
        ),
        (
            '{"a":12.50,"b":1e2,"c":1.0,"d":1,"e":-0.0}',
            '{"a": 12.5, "b": 100.0, "c": 1.0, "d": 1, "e": -0.0}',
        ),
        (
            f'{{"a":{10**45 + 1},"b":0.30000000000000001}}',
            f'{{"a": {10**45 + 1}, "b": 0.3}}',
        ),
        (json.dumps({"a": 'ñ/"\b\x1f\x7f'}), '{"a": "ñ/\\"\\b\\' + 'u001f\x7f"}'),
        (
            json.dumps({"\N{GRINNING FACE}": 1, "～": 2}),
            '{"～": 2, "\N{GRINNING FACE}": 1}',
        ),
        (json.dumps({"a": chr(0xD83D)}), json.dumps({"a": chr(0xD83D)})),
        ('{"a":' + "[" * 900 + "]" * 900 + "}", '{"a": ' + "[" * 900 + "]" * 900 + "}"),
    ],
    ids=[
        "layout",
        "floats",
        "long numbers",
        "escapes",
        "key order",
        "lone surrogate",
        "deep nesting",
    ],
)
def test_payloads_are_canonicalized(spark, sent, stored):
    assert (
        decode_bodies(spark, [envelope_with_literal("payload", sent)], exact=False)[0][
            "payload_json"
        ]
        == stored
    )


def test_escaped_backslash_does_not_start_escape_sequence(spark):
    assert (
        decode_bodies(spark, [envelope_with_literal("event_id", r'"\\u00İİ"')])[0][
            "event_id"
        ]
        == r"\u00İİ"
    )


def test_deep_nesting_in_any_field_does_not_crash_decoder(spark):
    nested_json = '{"a":' * 990 + "1" + "}" * 990
    rows = decode_bodies(
        spark, [envelope_with_literal(field, nested_json) for field in FIELDS] * 20
    )
    assert [row["reason"] for row in rows] == [
        None if field.startswith("payload") else field for field in FIELDS
    ] * 20
    assert {
        row["reason"]
        for row in decode_bodies(spark, [f"{make_envelope()},{nested_json}"] * 20)
    } == {"json"}


def test_decoding_fuzzed_envelopes_matches_python_reference(spark):
    rng, bodies = random.Random(3), []
    valid_bodies = [
        envelope_with_literal("event_timestamp", time)[:-1]
        + f', "ingested_at": {time}, "schema_version": "2.0", "payload": {{"a": 1.5}}}}'
        for time in VALID_TIMESTAMPS
    ]
    for _ in range(20_000):
        body = bytearray(rng.choice(valid_bodies).encode())
        offset = rng.randrange(len(body) + 1)
        body[offset : offset + rng.randrange(2)] = rng.choices(
            b'0123456789-+:.TZe_ "{}[],\n\xc3', k=rng.randrange(2)
        )
        bodies.append(bytes(body))
    for body, row in zip(bodies, decode_bodies(spark, bodies), strict=True):
        assert row["reason"] == brute_force.reason(body), body
        if row["reason"] is None:
            assert {name: row[name] for name in RAW_EVENT} == brute_force.decode(
                body
            ), body
