"""Helpers for timestamps, UTC dates, ingestion lag, and the timestamp formats accepted in envelopes."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    length,
    lit,
    pmod,
    regexp_extract,
    replace,
    substr,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Accepted formats: a date with an optional time of day and UTC offset, or an epoch number.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[Tt_ ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"[Zz]|[+-](?:[01]\d|2[0-3]):?[0-5]\d"
CALENDAR_TIME_PATTERN = rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:{_OFFSET_PATTERN})?)?\z"
EPOCH_TIME_PATTERN = r"^[+-]?\d+(?:\.\d+)?\z"

# The common ISO 8601 format, which Spark can cast directly.
_ISO_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"

# Epoch values of greater magnitude are interpreted as milliseconds.
MAX_EPOCH_SECONDS = 20_000_000_000

_DATE_LENGTH = len("YYYY-MM-DD")
_MINUTE_LENGTH = len("YYYY-MM-DDThh:mm")


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return (
        (moment if moment.tzinfo else moment.replace(tzinfo=UTC)) - EPOCH
    ) // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def instant(moment: datetime | None) -> Column:
    """Return ``moment`` as a timestamp column, or the query's current timestamp if it is None."""
    return (
        current_timestamp()
        if moment is None
        else timestamp_micros(lit(epoch_micros(moment)))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned ``interval``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, interval // MICROSECOND))


def shift_time(time: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving in the session time zone."""
    return timestamp_micros(unix_micros(time) + offset // MICROSECOND)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(unit // MICROSECOND)
    )


def lag_minutes(arrival_col: str = "ingested_at") -> Column:
    """Return the lag from event time to arrival in whole minutes; negative if the source's clock is ahead."""
    return elapsed("event_timestamp", arrival_col, MINUTE)


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format; null if invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column, is_string: Column) -> Column:
    """Parse a timestamp in any accepted format; null if invalid. Values without an offset are treated as UTC.

    ``is_string`` distinguishes a JSON string from the text of a JSON number, which may have an exponent.
    """
    return (
        when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
        .when(
            text.rlike(CALENDAR_TIME_PATTERN), timestamp_micros(_calendar_micros(text))
        )
        .when(
            ~is_string | text.rlike(EPOCH_TIME_PATTERN),
            timestamp_micros(_epoch_number_micros(text)),
        )
    )


def in_calendar(time: Column) -> Column:
    """Check whether a timestamp falls within the years 1 to 9999."""
    return unix_micros(time).between(
        epoch_micros(datetime.min), epoch_micros(datetime.max)
    )


def local_date(text: Column, time: Column) -> Column:
    """Return the date of ``time`` in the UTC offset given in ``text``, or in UTC for an epoch number."""
    return when(
        _has_date(text), substring(text, 1, _DATE_LENGTH).try_cast("date")
    ).otherwise(utc_date(time))


def classify_time_format(text: Column) -> Column:
    """Return the name of the format that a valid timestamp string uses."""
    return (
        when(
            ~_has_date(text),
            when(_is_epoch_seconds(text), "epoch_seconds").otherwise("epoch_millis"),
        )
        .when(length(text) == _DATE_LENGTH, "date")
        .when(_extract_offset(text) == "", "plain")
        .otherwise("zoned")
    )


def _has_date(text: Column) -> Column:
    return (substring(text, len("YYYY-"), 1) == "-") & (
        substring(text, len("YYYY-MM-"), 1) == "-"
    )


def _extract_offset(text: Column) -> Column:
    return regexp_extract(text, rf"^.{{{_MINUTE_LENGTH}}}[:.\d]*+(.*)", 1)


def _calendar_micros(text: Column) -> Column:
    # Apply the offset manually because Spark's parser only supports offsets of up to 18 hours.
    time_part = regexp_extract(text, rf"^.{{{_DATE_LENGTH + 1}}}([:.\d]*)", 1)
    time_padding = substr(lit("00:00:00"), length(time_part) + 1)
    as_utc = concat(
        substring(text, 1, _DATE_LENGTH), lit("T"), time_part, time_padding, lit("Z")
    )
    hhmm = replace(_extract_offset(text), lit(":")).try_cast("bigint")
    offset = when(
        length(_extract_offset(text)) > 1,
        call_function("div", hhmm, lit(100)) * 60 + hhmm % 100,
    ).otherwise(0)
    return unix_micros(as_utc.try_cast("timestamp")) - offset * (MINUTE // MICROSECOND)


def _epoch_number(text: Column) -> Column:
    return text.try_cast("decimal(30,15)")


def _is_epoch_seconds(text: Column) -> Column:
    return F.abs(_epoch_number(text)) <= MAX_EPOCH_SECONDS


def _epoch_number_micros(text: Column) -> Column:
    micros_per_unit = (
        when(_is_epoch_seconds(text), 1_000_000).otherwise(1_000).cast("decimal(7,0)")
    )
    return F.round(_epoch_number(text) * micros_per_unit).try_cast("bigint")
