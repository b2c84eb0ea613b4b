"""Replicas of the captured tables with a typed column for every payload field, for analysts to query directly."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import partial
from itertools import batched, chain, groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    inline_outer,
    map_from_arrays,
    trunc,
    when,
)

from wakeline.functions.json_texts import members
from wakeline.functions.times import utc_date
from wakeline.schemas import AMOUNT_TYPE, TableSpec, to_ddl
from wakeline.session import run_together, new_scratch_path
from wakeline.sources.tables import Table

COLUMN_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "decimal": AMOUNT_TYPE,
    "string": "string",
}
MAX_CONCURRENT_TABLES = 8

_BASE_COLUMNS = {
    "business_key": "string",
    "effective_at": "timestamp",
    "effective_month": "date",
}
_FIELD_SCHEMA = dict.fromkeys(
    ("source_table", "field", "column_type", "column_name", "table_digest"), "string"
)
_CATALOG_LAYOUT = TableSpec(
    _FIELD_SCHEMA | {"table_version": "bigint"}, "table_digest", ("field",)
)

# Fixed-point numbers that fit in decimal(38,9) without loss of precision.
_DECIMAL_PATTERN = r"^-?\d{1,29}(?:\.\d{1,9})?\z"


class Replicas:
    """One replica per source table, plus a ``catalog`` that maps payload fields to column names and types.

    The catalog is committed last and pins each table's version, so readers see each build atomically.
    A table without fields has one catalog row with a null ``field``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.catalog = Table(spark, f"{path}/catalog", _CATALOG_LAYOUT)

    def build(self, current_df: DataFrame) -> None:
        """Overwrite all replicas with the ``current_rows`` of the source tables. Each payload is parsed once."""
        parsed_df = current_df.select(
            "table_digest",
            "source_table",
            "business_key",
            "effective_at",
            members("payload_json").alias("members"),
        )
        staging_path = new_scratch_path(self.spark, "replica-members")
        parsed_df.hint("rebalance", "table_digest").write.partitionBy(
            "table_digest"
        ).parquet(staging_path)
        parsed_df = self.spark.read.schema(parsed_df.schema).parquet(staging_path)

        # Safe to collect: one row per column per table, which the driver needs for the schemas anyway.
        fields = (
            _infer_field_types(parsed_df).orderBy("table_digest", "field").collect()
        )
        table_schemas = [
            list(table_fields)
            for _, table_fields in groupby(fields, lambda field: field.table_digest)
        ]
        entries = []
        for batch in batched(table_schemas, MAX_CONCURRENT_TABLES):
            entries += chain(
                *run_together(
                    self.spark,
                    *(partial(self._write, parsed_df, schema) for schema in batch),
                )
            )
        self.catalog.replace(
            self.spark.createDataFrame(entries, to_ddl(_CATALOG_LAYOUT.columns))
        )

    def tables(self) -> dict[str, tuple[DataFrame, list[Row]]]:
        """Map each source table name to its replica DataFrame and the catalog rows for its fields."""
        replicas = {}
        entries = self.catalog.read().orderBy("source_table", "field").collect()
        for table_name, table_entries in groupby(
            entries, lambda entry: entry.source_table
        ):
            first, *rest = table_entries
            fields = [entry for entry in (first, *rest) if entry.field is not None]
            table = self._table(
                first.table_digest,
                {entry.column_name: entry.column_type for entry in fields},
            )
            replicas[table_name] = (
                table.read(at=table.manifest(first.table_version)),
                fields,
            )
        return replicas

    def _table(self, digest: str, column_types: dict[str, str]) -> Table:
        columns = _BASE_COLUMNS | {
            name: COLUMN_TYPES[type_name] for name, type_name in column_types.items()
        }
        return Table(
            self.spark,
            f"{self.path}/{digest}",
            TableSpec(columns, "effective_month", ("business_key",)),
        )

    def _write(self, parsed_df: DataFrame, schema_rows: list[Row]) -> list[tuple]:
        digest = schema_rows[0].table_digest
        fields = [row for row in schema_rows if row.field is not None]
        names = column_names([row.field for row in fields])
        table = self._table(
            digest, {names[row.field]: row.column_type for row in fields}
        )
        payload_map = map_from_arrays("members.key", "members.text")
        columns = {
            names[row.field]: col("texts")[row.field].cast(
                COLUMN_TYPES[row.column_type]
            )
            for row in fields
        }
        columns["effective_month"] = trunc(utc_date("effective_at"), "month")
        table_df = parsed_df.filter(col("table_digest") == digest).withColumn(
            "texts", payload_map
        )
        table.replace(
            table_df.select(
                "business_key",
                "effective_at",
                *(c.alias(name) for name, c in columns.items()),
            )
        )
        version = table.manifest().version
        catalog_fields = fields or schema_rows
        return [
            (
                r.source_table,
                r.field,
                r.column_type,
                names.get(r.field),
                digest,
                version,
            )
            for r in catalog_fields
        ]


def column_names(fields: list[str]) -> dict[str, str]:
    """Map each field to a lowercase column name that needs no quoting, adding a hash suffix on collision."""
    names = {
        field: re.sub(
            r"^(?![a-z])", "field_", re.sub(r"[^a-z0-9]+", "_", field.lower())
        )[:64]
        for field in fields
    }
    name_counts = Counter([*_BASE_COLUMNS, *names.values()])

    def get_suffix(field: str) -> str:
        can_keep_name = (
            name_counts[names[field]] == 1
            or names[field] == field
            and field not in _BASE_COLUMNS
        )
        return (
            ""
            if can_keep_name
            else "__" + hashlib.sha256(field.encode()).hexdigest()[:12]
        )

    return {field: names[field] + get_suffix(field) for field in fields}


def _infer_field_types(parsed_df: DataFrame) -> DataFrame:
    """For each table and field, pick the first type in ``COLUMN_TYPES`` that represents all values losslessly."""

    def all_non_null_match(condition: Column) -> Column:
        return bool_and(when(col("type") != "null", condition))

    text = col("text")
    is_number = col("type") == "number"
    column_type = (
        when(all_non_null_match(col("type") == "boolean"), "boolean")
        .when(
            all_non_null_match(
                is_number & ~text.contains(".") & text.try_cast("bigint").isNotNull()
            ),
            "bigint",
        )
        .when(all_non_null_match(is_number & text.rlike(_DECIMAL_PATTERN)), "decimal")
        .otherwise("string")
    )
    exploded_df = parsed_df.select(
        "table_digest", "source_table", inline_outer("members")
    )
    grouped_by_field = exploded_df.groupBy(
        "table_digest", "source_table", col("key").alias("field")
    )
    return grouped_by_field.agg(column_type.alias("column_type"))
