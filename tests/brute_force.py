"""Row-by-row Python reference implementation of envelope parsing and validation, used to check Spark's results."""

from __future__ import annotations

import json
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

CALENDAR_TIME_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:[Tt_ ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:[Zz]|([+-])(\d\d):?(\d\d))?)?",
    re.ASCII,
)


class InvalidEnvelopeError(Exception):
    """Raised with the name of the first validation check that a message fails."""


def is_number(value: object) -> bool:
    return isinstance(value, int | Decimal) and not isinstance(value, bool)


def parse_timestamp(value: object) -> tuple[datetime, date] | None:
    """Return the UTC timestamp and the date in the input's own time zone, or None if the value is invalid."""
    try:
        if (
            is_number(value)
            or isinstance(value, str)
            and re.fullmatch(r"[+-]?\d+(\.\d+)?", value, re.ASCII)
        ):
            epoch_value = Decimal(value)
            micros = (
                epoch_value * (10**6 if abs(epoch_value) <= 2 * 10**10 else 10**3)
            ).to_integral_value(ROUND_HALF_UP)
            timestamp = EPOCH + timedelta(microseconds=int(micros))
            return timestamp, timestamp.date()
        if isinstance(value, str) and (match := CALENDAR_TIME_PATTERN.fullmatch(value)):
            *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
            local_time = datetime(
                *map(int, datetime_parts), int(fraction.ljust(6, "0")[:6]), tzinfo=UTC
            )
            offset = timedelta(hours=int(hours), minutes=int(minutes))
            if int(hours) < 24 and int(minutes) < 60:
                return (
                    local_time + offset if sign == "-" else local_time - offset
                ), local_time.date()
    except (ValueError, OverflowError):
        pass
    return None


def parse_integer(value: object) -> int | None:
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?\d+(\.0+)?", value.strip(), re.ASCII
    ):
        value = Decimal(value.strip())
    if (
        isinstance(value, int | Decimal)
        and value == int(value)
        and -(2**63) <= value < 2**63
    ):
        return int(value)
    return None


def decode(body: bytes | str) -> dict:
    """The raw columns of a valid envelope, with a null ``ingested_at`` where it gives none."""

    def require(check_name: str, condition: object) -> None:
        if not condition:
            raise InvalidEnvelopeError(check_name)

    try:
        text = body if isinstance(body, str) else body.decode()
    except UnicodeDecodeError:
        raise InvalidEnvelopeError("utf8") from None
    try:
        envelope = json.loads(text, parse_float=Decimal)
    except ValueError:
        envelope = None
    require("json", isinstance(envelope, dict))
    require("event_id", isinstance(envelope.get("event_id"), str))
    require(
        "event_timestamp",
        event_time := parse_timestamp(envelope.get("event_timestamp")),
    )
    require(
        "ingested_at",
        (ingestion_time := parse_timestamp(envelope.get("ingested_at")))
        or envelope.get("ingested_at") is None,
    )
    require("source_table", isinstance(envelope.get("source_table"), str))
    require(
        "business_key",
        isinstance(envelope.get("business_key"), str)
        and envelope["business_key"].strip(),
    )
    require("operation", envelope.get("operation") in ("insert", "update", "delete"))
    require("payload", isinstance(envelope.get("payload", {}), dict))
    require("payload_before", isinstance(envelope.get("payload_before"), dict | None))
    require(
        "schema_version",
        (version := parse_integer(envelope.get("schema_version", 1))) is not None,
    )

    def serialize_payload(payload: dict | None) -> str | None:
        return (
            None
            if payload is None
            else json.dumps(payload, sort_keys=True, ensure_ascii=False, default=float)
        )

    return {
        "event_id": envelope["event_id"],
        "event_timestamp": event_time[0],
        "ingested_at": ingestion_time and ingestion_time[0],
        "source_table": envelope["source_table"],
        "business_key": envelope["business_key"].strip(),
        "operation": envelope["operation"],
        "payload_json": serialize_payload(envelope.get("payload", {})),
        "payload_before_json": serialize_payload(envelope.get("payload_before")),
        "schema_version": version,
        "partition_date": event_time[1],
    }


def reason(body: bytes | str) -> str | None:
    try:
        decode(body)
    except InvalidEnvelopeError as error:
        return error.args[0]
    return None


def valid_rows(rows: list[dict], column: str) -> list[dict]:
    """The rows whose ``column`` holds a valid envelope, with its raw columns added."""
    return [row | decode(row[column]) for row in rows if reason(row[column]) is None]
