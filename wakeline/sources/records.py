"""Append-only JSON Lines directories for error files, dead letters, alerts and violations."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    trim,
    when,
)

from wakeline.functions.json_texts import members
from wakeline.schemas import Columns, to_ddl
from wakeline.sources.folders import Folder

# By default, Spark would truncate timestamps to milliseconds and format them in the session time zone.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

# The JVM's JSON parser rejects longer strings.
_MAX_JSON_STRING_LENGTH = 20_000_000


def append_records(records: DataFrame, path: str, load: str | None = None) -> None:
    """Append one JSON object per row; see ``append_load``."""
    append_load(
        Folder(records.sparkSession, path),
        records.write.options(**JSON_OPTIONS).json,
        load,
    )


def append_load(
    folder: Folder, write_fn: Callable[[str], None], load: str | None = None
) -> None:
    """Atomically publish the output of ``write_fn`` to its own subdirectory, so that jobs can share ``folder``.

    Pass a ``load`` ID to make retries idempotent: the write is skipped if an earlier attempt succeeded.
    """
    attempt_id = uuid.uuid4()
    staging_dir = f"_staged-{attempt_id}"
    target_dir = f"load={load or attempt_id}"
    if not folder.exists(target_dir):
        write_fn(f"{folder.path}/{staging_dir}")
        folder.rename(staging_dir, target_dir)


def read_records(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read all records under ``path``, regardless of length. Return an empty DataFrame if none were written yet."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, columns)
    lines = spark.read.schema("value string").text(path).filter(trim("value") != "")
    json_fields = {
        name: data_type
        for name, data_type in columns.items()
        if name not in lines.columns
    }
    return parse_json_column(lines, "value", json_fields).select(*columns)


def parse_json_column(df: DataFrame, json_col: str, columns: Columns) -> DataFrame:
    """Parse the JSON in ``json_col`` and add its fields as ``columns``. A malformed record fails the job."""
    is_oversized = octet_length(json_col) > _MAX_JSON_STRING_LENGTH
    df = df.withColumn("long_record", members(when(is_oversized, col(json_col))))
    parsed_record = from_json(
        when(isnull("long_record"), col(json_col)),
        to_ddl(columns),
        JSON_OPTIONS | {"mode": "FAILFAST"},
    )
    fallback_fields = map_from_arrays("long_record.key", "long_record.text")
    field_exprs = {
        name: coalesce(col("record")[name], fallback_fields[name].cast(data_type))
        for name, data_type in columns.items()
    }
    return (
        df.withColumn("record", parsed_record)
        .withColumns(field_exprs)
        .drop("record", "long_record")
    )


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            [
                lit(None).cast(data_type).alias(name)
                for name, data_type in columns.items()
            ]
        )
    )
