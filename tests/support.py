"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.operators.versions import with_event_date

TABLE_SCHEMAS = {
    "raw_events": schemas.RAW_EVENT,
    "bus_messages": schemas.BUS_MESSAGE,
    "backfill_lines": schemas.EXPORT_LINE,
    "dead_letters": schemas.DEAD_LETTER,
    "source_orders": schemas.SOURCE_ORDER,
    "validation_requests": schemas.VALIDATION_REQUEST,
}

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(38,9)": pa.decimal128(38, 9),
}

ABSENT = object()


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The year defaults to 2026 if omitted, as in ``03-02 10:00``."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2026-{text}").replace(
        tzinfo=UTC
    )


def event(
    key: str = "O-1",
    time: str | datetime = "03-02 10:00",
    payload: object = None,
    **columns,
) -> dict:
    """Build a raw event row. String payloads are stored verbatim; others are serialized to JSON."""
    time = at(time) if isinstance(time, str) else time
    payload_json = (
        payload
        if isinstance(payload, str)
        else json.dumps(payload or {}, sort_keys=True, ensure_ascii=False)
    )
    return {
        "event_id": f"{key}@{time.isoformat()}",
        "event_timestamp": time,
        "ingested_at": time,
        "source_table": "orders",
        "business_key": key,
        "operation": "update",
        "payload_json": payload_json,
        "payload_before_json": None,
        "schema_version": 1,
        "partition_date": time.date(),
    } | columns


def make_envelope(**overrides) -> str:
    """The text of a valid envelope, with some fields replaced or left out as ``ABSENT``."""
    defaults = {
        "event_id": "e-1",
        "event_timestamp": "2026-03-02T10:00:00Z",
        "source_table": "orders",
        "business_key": "O-1",
        "operation": "insert",
    }
    return json.dumps(
        {
            name: value
            for name, value in (defaults | overrides).items()
            if value is not ABSENT
        }
    )


def message(
    message_id: int,
    publish_time: str | datetime,
    body: str | bytes | None = None,
    **fields,
) -> dict:
    """Build a bus message. The body defaults to ``make_envelope(**fields)``."""
    body = make_envelope(**fields) if body is None else body
    return {
        "message_id": message_id,
        "publish_time": (
            at(publish_time) if isinstance(publish_time, str) else publish_time
        ),
        "body": body.encode() if isinstance(body, str) else body,
    }


def make_arrow_table(rows: Iterable[Mapping], columns: schemas.Columns) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], columns: schemas.Columns
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns))


def make_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return with_event_date(make_df(spark, rows, schemas.RAW_EVENT))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a directory of two Parquet files. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                make_arrow_table(rows, columns),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def canonicalize_json(text: str) -> object:
    """Parse strict JSON into a hashable form where numbers compare by value and never equal booleans."""

    def to_hashable(value: object) -> object:
        if isinstance(value, dict):
            return frozenset((key, to_hashable(item)) for key, item in value.items())
        if isinstance(value, list):
            return "array", *map(to_hashable, value)
        return type(value).__name__, value

    return to_hashable(
        json.loads(
            text,
            parse_int=Fraction,
            parse_float=lambda literal: Fraction(Decimal(literal)),
        )
    )


def assert_same_rows(
    actual: Iterable[Mapping],
    expected: Iterable[Mapping],
    json_columns: Iterable[str] = (),
) -> None:
    """Assert rows are equal as multisets, comparing floats to 12 significant digits and ``json_columns`` by value."""

    def normalize_value(name: str, value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return (
            canonicalize_json(value)
            if name in json_columns and value is not None
            else value
        )

    def count_rows(rows: Iterable[Mapping]) -> Counter:
        return Counter(
            tuple((name, normalize_value(name, row[name])) for name in sorted(row))
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; {len(missing)} missing, such as {missing[:2]}"
