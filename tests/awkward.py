"""A small edge-case dataset. All data, including the corrupted text, is synthetic.

Values are drawn from small pools, so ties, duplicates, reused ids and boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import ABSENT, at, make_envelope, event, message

BUSINESS_KEYS = ["O-hot"] * 12 + [f"O-{n}" for n in range(20)]
BUSINESS_KEYS += [
    "o-1",
    "C-1",
    "C-2",
    "鍵",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "a\0b",
]
TABLES = (
    ["orders"] * 8
    + ["customers"] * 3
    + ["shipments", "Orders", "orders ", "", "a/b=c%", "\n"]
)
OPERATIONS = ["insert", "update", "update", "update", "delete"]
REGIONS = [
    "north",
    "north",
    "south",
    "North",
    "north ",
    "",
    None,
    7,
    1.5,
    True,
    {"code": "n"},
    ["n"],
    ABSENT,
]
REGIONS += ["é", "e\N{COMBINING ACUTE ACCENT}", "null", 100.0, 0.000125]
AMOUNTS = [
    10,
    12.5,
    12.0,
    -3,
    "7.25",
    " 1e2 ",
    "0.0000000005",
    ".5",
    "n/a",
    "",
    "1.204,50",
    "1e40",
    True,
    None,
    [1],
    ABSENT,
]
AMOUNTS += [
    1e-7,
    0,
    "+.5e1",
    "12345678901234567890123456.123456789",
    123456789012345678,
    "\N{FULLWIDTH DIGIT ONE}",
]
MALFORMED_PAYLOADS = [
    "",
    "[]",
    "null",
    "7",
    '{"amount": 1',
    '{"amount": 1} x',
    '{"amount": 1,}',
    '{"amount": 1}{"amount": 2}',
]
MALFORMED_PAYLOADS += ['"text"', "1,2", '{"a": 1}]', "\N{BYTE ORDER MARK}{}"]
EDGE_CASE_PAYLOADS = [
    r'{"": 1, "Region": "x", "\u0072egion": "escaped", "AMOUNT": 3}',
    ' \n{"amount": 2.50}\t',
    '{"note": "' + "x" * 100_000 + '", "amount": 1E+2}',
]

RAW_DAYS = [
    "03-02",
    "03-06",
    "03-08",
    "03-09",
    "03-11",
    "03-13",
    "03-16",
    "03-20",
    "03-21",
    "03-23",
    "03-28",
    "03-29",
]
TIME_OFFSETS = [timedelta(microseconds=n) for n in (-1, 0, 0, 0, 1)] + [
    timedelta(minutes=n) for n in (-60, 5, 10, 20, 30, 31)
]
LAGS = [timedelta(seconds=n) for n in (-90, -1, 0, 0, 0, 59, 60, 1800, 1860)] + [
    timedelta(days=n) for n in (1, 3, 9)
]

INVALID_ENVELOPES = [
    "",
    "  ",
    "heartbeat",
    "[]",
    make_envelope() + " x",
    make_envelope() + make_envelope(),
    make_envelope()[:-1] + ",}",
    make_envelope()[:40],
    "\N{BYTE ORDER MARK}" + make_envelope(),
    make_envelope(event_id=7),
    make_envelope(event_timestamp="2026-02-30"),
    make_envelope(event_timestamp=None, operation="merge", payload=None),
    make_envelope(ingested_at=""),
    make_envelope(source_table=ABSENT),
    make_envelope(business_key=" \t"),
    make_envelope(operation="UPDATE"),
    make_envelope(payload="{}"),
    make_envelope(payload_before=[]),
    make_envelope(schema_version=1.5),
    make_envelope() + "]",
    "\r",
    "\0",
]

EDGE_CASE_ENVELOPES = [
    make_envelope() + "\r",
    " " + make_envelope().replace("event_id", r"event\u005fid"),
    make_envelope(
        payload={
            "a": "\N{GRINNING FACE}\N{LINE SEPARATOR}",
            "": {"b": [1e2, 10**30, 0.1]},
        },
        payload_before={},
    ),
    make_envelope(event_timestamp="9999-12-31T23:59:59Z", business_key="far"),
    make_envelope(event_timestamp="0001-01-01", business_key="old"),
    make_envelope(event_timestamp=-1.5, schema_version=str(-(2**63))),
    make_envelope(event_id="null", source_table="null"),
]


def awkward_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table, keyed by table name."""
    choice = random.Random(7).choice

    def make_payload() -> dict:
        fields = {
            "amount": choice(AMOUNTS),
            "customer": choice(["C-1", "C-1", "C-2", "O-hot", "nobody", None, ABSENT]),
            "lines": choice(
                [[], [{"qty": 1, "sku": "a"}], [{"qty": 1.0, "sku": "a"}], ABSENT]
            ),
            "region": choice(REGIONS),
            "status": choice(["new", "paid", None]),
            "tax.rate": choice([0.2, ABSENT, ABSENT]),
            "tier": choice(["gold", "basic", 3, ABSENT]),
        }
        return {name: value for name, value in fields.items() if value is not ABSENT}

    def make_payload_json() -> str:
        return choice(
            [json.dumps(make_payload())] * 6
            + ["{}", choice(MALFORMED_PAYLOADS), choice(EDGE_CASE_PAYLOADS)]
        )

    def make_event_id() -> str:
        return choice(["", "e", "E"] + [f"e-{choice(range(400))}"] * 12)

    def make_message_body(event_time) -> str:
        timestamp_variants = [event_time.isoformat()] * 4 + [
            (event_time + timedelta(hours=20)).strftime("%Y-%m-%d_%H:%M:%S.%f+2000"),
            event_time.strftime("%Y-%m-%d %H:%M"),
            event_time.strftime("%Y-%m-%d"),
            int(event_time.timestamp()),
            str(int(event_time.timestamp()) * 1000),
            choice(
                [
                    "1969-12-31T23:59:59Z",
                    "2036-01-01T00:00:00Z",
                    event_time.isoformat(),
                    event_time.isoformat(),
                ]
            ),
        ]
        valid_envelope = make_envelope(
            event_id=make_event_id(),
            event_timestamp=choice(timestamp_variants),
            ingested_at=choice(
                [ABSENT, None, (event_time + timedelta(seconds=7)).isoformat()]
            ),
            source_table=choice(TABLES),
            business_key=choice(["", "", " ", "\N{NO-BREAK SPACE}"])
            + choice(BUSINESS_KEYS)
            + choice(["", "", "\n"]),
            operation=choice(OPERATIONS),
            payload=choice([make_payload(), make_payload(), ABSENT]),
            payload_before=choice([make_payload(), None, ABSENT]),
            schema_version=choice([1, 2, "2.0", True, ABSENT]),
        )
        return choice(
            [valid_envelope] * 9
            + [choice(INVALID_ENVELOPES)] * 2
            + [choice(EDGE_CASE_ENVELOPES)]
        )

    raw_events = [
        event(
            "O-later",
            "04-30 00:00",
            {"amount": 1},
            ingested_at=at("1969-12-31 23:59:59.5"),
        )
    ]
    for _ in range(350):
        event_time = at(choice(RAW_DAYS) + " 00:00") + choice(TIME_OFFSETS)
        row = event(
            choice(
                [
                    choice(BUSINESS_KEYS),
                    choice(BUSINESS_KEYS),
                    f"O-{choice(range(80))}",
                    "",
                    " O-1",
                ]
            ),
            event_time,
            make_payload_json(),
            event_id=make_event_id(),
            ingested_at=event_time + choice(LAGS),
            source_table=choice(TABLES),
            operation=choice([*OPERATIONS * 4, "DELETE"]),
            payload_before_json=choice([None, make_payload_json()]),
            schema_version=choice([1, 2]),
            partition_date=event_time.date() + timedelta(days=choice([0, 0, -1, 1])),
        )
        duplicates = [
            row,
            row | {"ingested_at": event_time + choice(LAGS)},
            row | {"payload_json": make_payload_json()},
        ]
        raw_events += [
            row,
            *choice(
                [
                    [],
                    [],
                    [choice(duplicates)],
                    [
                        row | {"payload_before_json": None},
                        row | {"operation": "delete"},
                    ],
                ]
            ),
        ]

    bus_messages = [
        message(0, "04-02 12:00", b"\xff\xfe{}"),
        message(1, "04-02 12:00", b'{"a": "\xf0\x9f\x98"}'),
    ]
    bus_messages += [
        message(-1, at("1969-12-31 23:55")),
        message(-2, at("1969-12-31 20:00"), "x"),
    ]
    bus_messages += [
        message(-3, at("1969-01-01 00:00")),
        message(2**63 - 1, at("2200-01-01 00:00")),
    ]
    for i in range(2, 260):
        published_at = at(
            choice(["04-02 11:50", "04-02 12:00", "04-02 12:05", "04-05 23:40"])
        ) + choice(TIME_OFFSETS)
        bus_messages += [
            message(i, published_at, make_message_body(published_at - choice(LAGS)))
        ] * choice([1, 1, 1, 3])

    backfill_lines = [
        make_message_body(
            at(choice(["03-09", "03-11", "03-12", "03-16"]) + " 01:00")
            + choice(TIME_OFFSETS)
        )
        for _ in range(200)
    ]
    backfill_lines += [
        make_envelope(
            event_timestamp=row["event_timestamp"].isoformat(),
            payload=json.loads(
                choice([row["payload_json"]] * 3 + ["{}"])
                if row["payload_json"] not in MALFORMED_PAYLOADS
                else "{}"
            ),
            **{
                name: row[name]
                for name in ("event_id", "source_table", "business_key", "operation")
            },
        )
        for row in raw_events
        if row["event_timestamp"].day in (9, 16)
    ]
    backfill_lines = (
        ["\N{BYTE ORDER MARK}" + make_envelope()] * 20
        + backfill_lines
        + backfill_lines[:20]
        + INVALID_ENVELOPES
        + EDGE_CASE_ENVELOPES
    )

    dead_letters = []
    for i in range(80):
        error = choice(
            [
                None,
                "",
                "gave up after 5 tries",
                "gave up after 12 tries",
                "bad field\n got 7",
                "\nlate",
            ]
        )
        failed_at = at(choice(["03-02", "03-03"]) + " 00:00") + choice(TIME_OFFSETS)
        text = choice(
            [make_message_body(failed_at)] * 3
            + [make_envelope(event_id="never loaded")]
        )
        dead_letter = {
            "letter_id": i,
            "failed_at": failed_at,
            "raw_text": text,
            "error_text": error,
        }
        dead_letters += [dead_letter] * choice([1, 1, 2])

    target_dates = [
        '"2026-03-09"',
        '"2026-03-21"',
        '"2026-02-30"',
        '"0000-01-01"',
        '"2026-03-09\\n"',
        '"2026-3-9"',
        "null",
        "9",
    ]
    target_dates += ['"0001-01-02"', '"9999-12-31"', '["2026-03-09"]']
    request_bodies = [None, "", "{}", "[]", '{"target_date": "2026-03-09"} x']
    request_bodies += [f'{{"target_date": {day}}}' for day in target_dates]
    return {
        "raw_events": raw_events,
        "bus_messages": bus_messages,
        "backfill_lines": [
            {
                "file_name": choice(["a.jsonl", "a.jsonl", "_b", "c/d e", ""]),
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(backfill_lines, 1)
        ]
        + [{"file_name": "all bad", "line_no": 1, "line_text": ""}],
        "dead_letters": dead_letters,
        "source_orders": [
            {
                "order_key": f"O-{order_id}",
                "region": choice(["north", "7", None]),
                "status": choice(["new", "paid", None]),
                "amount": choice([Decimal("10"), Decimal("12.50"), None]),
            }
            for order_id in range(10, 90)
        ],
        "validation_requests": [
            {
                "request_id": request_id,
                "requested_at": at(choice([*RAW_DAYS, "03-10", "03-22"]) + " 00:00")
                + choice(TIME_OFFSETS),
                "body": choice([None, choice(request_bodies)]),
            }
            for request_id in range(90)
        ],
    }
