"""Decode and validate CDC envelopes. Invalid input gets a reject reason and never raises an exception.

Batch and streaming jobs use the same three steps::

    decoded = decode(messages)
    events, errors = raw_events(decoded), rejects(decoded)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.functions.json_texts import canonical_payloads
from wakeline.functions.json_values import (
    ONLY_OBJECTS,
    ONLY_STRINGS,
    get_field,
    unwrap_json,
)
from wakeline.functions.text import trim_whitespace, parse_integer
from wakeline.functions.times import (
    in_calendar,
    instant,
    parse_time,
    utc_date,
    local_date,
)
from wakeline.operators.parsing import with_pushdown_barrier, with_sealed_variants
from wakeline.operators.versions import latest_candidates, latest, merge_latest
from wakeline.schemas import EVENT_HEADER

OPERATIONS = ("insert", "update", "delete")
DEFAULT_SCHEMA_VERSION = 1


@dataclass(frozen=True)
class FieldType:
    """An envelope field type: the Spark type for the initial cast and a function that reads the typed value."""

    cast_to: str
    read: Callable[[Field], Column]


def _parse_integer_field(field: Field) -> Column:
    is_boolean = field.cast.isNull() & field.text.isin("true", "false")
    return when(is_boolean, (field.text == "true").cast("bigint")).otherwise(
        parse_integer(field.text)
    )


STRING = FieldType(ONLY_STRINGS, lambda field: field.cast.cast("string"))
TRIMMED_STRING = FieldType(
    ONLY_STRINGS, lambda field: trim_whitespace(field.cast.cast("string"))
)
TIME = FieldType(
    ONLY_STRINGS, lambda field: parse_time(field.text, is_string=field.cast.isNotNull())
)
INTEGER = FieldType(ONLY_STRINGS, _parse_integer_field)
OBJECT = FieldType(ONLY_OBJECTS, lambda field: field.cast)


@dataclass(frozen=True)
class Field:
    """Validation rule for an envelope field: its type, an ``accepts`` predicate and a description for errors.

    The properties are column expressions over the output of ``parse_messages``. They are cached because
    building them takes many JVM calls.
    """

    name: str
    kind: FieldType
    must_be: str
    accepts: Callable[[Column], Column] = isnotnull
    may_be_absent: bool = False
    may_be_null: bool = False

    def sent_as(self, data_type: str) -> Column:
        """Return the raw value cast to ``data_type``, or null if it is absent or cannot be cast."""
        return get_field(col("sealed"), self.name, data_type)

    @cached_property
    def cast(self) -> Column:
        """The value cast to ``kind.cast_to``. All fields are cast in a single step."""
        return col("casts")[self.name]

    @cached_property
    def sent(self) -> Column:
        """The raw JSON value as a variant, or SQL null if the field is absent."""
        return self.sent_as("variant")

    @cached_property
    def text(self) -> Column:
        """The value as text: strings as is, numbers and booleans as formatted by Spark."""
        return col(f"{self.name}_text")

    @cached_property
    def value(self) -> Column:
        """The typed value, or null if the raw value does not match the field's type."""
        return self.kind.read(self)

    @cached_property
    def fails(self) -> Column:
        """Whether the envelope violates this rule."""
        passes = self.accepts(col(self.name))
        if self.may_be_absent:
            passes |= self.sent.isNull()
        if self.may_be_null:
            passes |= is_variant_null(self.sent)
        return ~passes.eqNullSafe(True)


# Listed in validation order: the first failing field becomes the envelope's reject reason.
FIELDS = {
    field.name: field
    for field in (
        Field("event_id", STRING, "a string"),
        Field(
            "event_timestamp",
            TIME,
            "an ISO or epoch time in the years 1 to 9999",
            in_calendar,
        ),
        Field(
            "ingested_at",
            TIME,
            "a time, null or absent",
            in_calendar,
            may_be_absent=True,
            may_be_null=True,
        ),
        Field("source_table", STRING, "a string"),
        Field(
            "business_key",
            TRIMMED_STRING,
            "a string that is not blank",
            lambda key: key != "",
        ),
        Field(
            "operation",
            STRING,
            "insert, update or delete",
            lambda operation: operation.isin(*OPERATIONS),
        ),
        Field("payload", OBJECT, "an object or absent", may_be_absent=True),
        Field(
            "payload_before",
            OBJECT,
            "an object, null or absent",
            may_be_absent=True,
            may_be_null=True,
        ),
        Field(
            "schema_version",
            INTEGER,
            "a whole number of 64 bits or absent",
            may_be_absent=True,
        ),
    )
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the binary or string ``body`` column without validating its fields.

    Adds ``syntax_error`` (utf8, json or null) and one column per envelope field.
    """
    cast_schema = ", ".join(
        f"{name} {field.kind.cast_to}" for name, field in FIELDS.items()
    )
    # Timestamps and integers also accept digit strings, so a JSON outline can pass them as strings losslessly.
    numeric_fields = [
        name for name, field in FIELDS.items() if field.kind in (TIME, INTEGER)
    ]
    parsed = with_sealed_variants(messages, FIELDS, numeric_fields, sealed="body")
    parsed = parsed.withColumn("casts", unwrap_json(col("sealed"), cast_schema))
    parsed = parsed.select("*", *map(_text, FIELDS.values()))
    # Parse each timestamp in its own step so that codegen emits a separate method for it. A single method
    # for all fields would reach about 8,000 bytes, the limit above which the JVM skips JIT compilation.
    for name, field in FIELDS.items():
        if field.kind is TIME:
            parsed = with_pushdown_barrier(parsed, name, field.value)
    non_time_columns = {
        name: field.value for name, field in FIELDS.items() if field.kind is not TIME
    }
    syntax_error = when(~is_valid_utf8(_body_text()), "utf8").when(
        isnull("casts"), "json"
    )
    return parsed.withColumns({"syntax_error": syntax_error, **non_time_columns})


def decode(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse and validate messages, adding the typed envelope fields other than the payloads.

    Valid rows have a null ``reason``. For invalid rows, ``reason`` names the first failed check,
    ``error_text`` describes all failures, and the field values are undefined. ``extra_columns`` are
    additional expressions over the output of ``parse_messages``.
    """
    validated = with_pushdown_barrier(
        parse_messages(messages), "reason", _reject_reason()
    )
    return validated.select(
        *messages.columns,
        *EVENT_HEADER,
        *_derived_columns(),
        "reason",
        _error_text(),
        *extra_columns,
    )


@cache
def failed_fields() -> Column:
    """Return the invalid fields of a ``parse_messages`` row as an array of (``name``, ``sent``) structs."""

    def build_failure(field: Field) -> Column:
        return when(
            field.fails, struct(lit(field.name).alias("name"), field.sent.alias("sent"))
        )

    return array_compact(array(*map(build_failure, FIELDS.values())))


@cache
def violations() -> Column:
    """Return the failed checks of a ``parse_messages`` row as ``test_name`` and ``problem`` (absent, null or bad)."""

    def build_violation(test_name: Column, problem: Column) -> Column:
        return struct(test_name.alias("test_name"), problem.alias("problem"))

    def classify_failure(failure: Column) -> Column:
        problem = when(failure["sent"].isNull(), "absent").when(
            is_variant_null(failure["sent"]), "null"
        )
        return build_violation(failure["name"], problem.otherwise("bad"))

    syntax_violations = array(build_violation(col("syntax_error"), lit("bad")))
    return when(
        isnull("syntax_error"), transform(failed_fields(), classify_failure)
    ).otherwise(syntax_violations)


def is_valid() -> Column:
    """Whether a row of ``decode`` holds a valid envelope."""
    return col("reason").isNull()


def valid_envelopes(decoded: DataFrame) -> DataFrame:
    """Filter the output of ``decode`` to valid rows."""
    return decoded.filter(is_valid())


def with_canonical_payloads(decoded: DataFrame, *, exact: bool = True) -> DataFrame:
    """Add the ``canonical_payloads`` columns for each valid decoded row.

    This is the only step that sends every body through Python. Spark prunes it if no payload column is used.
    """
    canonicalized = decoded.withColumn(
        "payloads", canonical_payloads(when(is_valid(), _body_text()), exact=exact)
    )
    return canonicalized.select("*", "payloads.*").drop("payloads")


def with_default_ingested_at(
    decoded: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Fill null ``ingested_at`` values with the run time."""
    return decoded.withColumn("ingested_at", coalesce("ingested_at", instant(run_time)))


def to_raw(decoded: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Populate the raw table columns and null out ``body`` for valid rows. Invalid rows keep their body."""
    return with_canonical_payloads(
        with_default_ingested_at(decoded, run_time)
    ).withColumn("body", when(~is_valid(), col("body")))


def raw_events(decoded: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Return the valid decoded rows in raw table format."""
    return to_raw(valid_envelopes(decoded), run_time).drop(
        "body", "reason", "error_text"
    )


def latest_canonical_events(
    envelopes: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the ``latest`` event per key in raw table format.

    ``envelopes`` must be valid rows from ``with_default_ingested_at``. They are read twice and should be cached.
    Payloads are canonicalized only for the latest rows and those that tie with them on everything but payload.
    If given, ``among`` restricts the input to its keys, and ``earlier`` supplies previous results to merge with.
    """
    canonicalized = with_canonical_payloads(latest_candidates(envelopes, keys, among))
    if earlier is not None:
        return merge_latest(canonicalized, earlier, keys)
    return (
        latest(canonicalized, [*keys, "group_size"])
        .drop("copies")
        .withColumnRenamed("group_size", "copies")
    )


def rejects(
    decoded: DataFrame, id_column: str | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Return the invalid decoded rows as dead letters, with their ``reason``.

    Invalid UTF-8 bytes are replaced with U+FFFD. Without an ``id_column``, ``letter_id`` is a
    hash of the body, the run time and the row's position in the input.
    """
    generated_id = xxhash64("body", instant(run_time), monotonically_increasing_id())
    return decoded.filter(~is_valid()).select(
        (col(id_column) if id_column else generated_id).alias("letter_id"),
        instant(run_time).alias("failed_at"),
        make_valid_utf8(_body_text()).alias("raw_text"),
        "error_text",
        "reason",
    )


def _body_text() -> Column:
    return col("body").cast("string")


@cache
def _text(field: Field) -> Column:
    number_or_boolean = when(
        field.sent_as("double").isNotNull(), field.sent_as("string")
    )
    return coalesce(field.cast.cast("string"), number_or_boolean).alias(
        f"{field.name}_text"
    )


@cache
def _reject_reason() -> Column:
    return coalesce(
        "syntax_error", *(when(field.fails, name) for name, field in FIELDS.items())
    )


@cache
def _error_text() -> Column:
    """Build the error message: a summary line of ``violations``, then one line per violated rule."""
    rules = {
        "utf8": "The message must be UTF-8.",
        "json": "The message must be exactly one JSON object.",
    }
    rules |= {
        name: f"{name} must be {field.must_be}." for name, field in FIELDS.items()
    }
    rule_map = map_from_arrays(lit(list(rules)), lit(list(rules.values())))

    def format_errors(errors: Column) -> Column:
        summary = array_join(
            transform(
                errors,
                lambda error: concat_ws(":", error["test_name"], error["problem"]),
            ),
            ",",
        )
        return concat_ws(
            "\n", summary, transform(errors, lambda error: rule_map[error["test_name"]])
        )

    return when(~is_valid(), transform(array(violations()), format_errors)[0]).alias(
        "error_text"
    )


@cache
def _derived_columns() -> tuple[Column, ...]:
    return (
        coalesce("schema_version", lit(DEFAULT_SCHEMA_VERSION)).alias("schema_version"),
        local_date(FIELDS["event_timestamp"].text, col("event_timestamp")).alias(
            "partition_date"
        ),
        utc_date("event_timestamp").alias("event_date"),
    )
