"""Payload profiling: observed fields, their JSON types, and field-level changes in updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    posexplode_outer,
    struct,
    transform_values,
    when,
)

from wakeline.functions.json_texts import CHANGE_KINDS, diff_json_fields, members
from wakeline.functions.json_values import (
    may_exceed_parser_limits,
    json_type,
    parse_with_sentinel,
    unwrap_json,
)
from wakeline.operators.parsing import with_pushdown_barrier


def field_changes(raw: DataFrame) -> DataFrame:
    """Count the updates that added, removed, changed or kept each top-level field, per source table."""
    updates = raw.filter(
        (col("operation") == "update") & col("payload_before_json").isNotNull()
    )
    changes = explode(diff_json_fields("payload_before_json", "payload_json")).alias(
        "field", "change"
    )
    return (
        updates.select("source_table", changes)
        .groupBy("source_table", "field")
        .agg(*(count_if(col("change") == kind).alias(kind) for kind in CHANGE_KINDS))
    )


def observed_schema(raw: DataFrame) -> DataFrame:
    """Report each top-level field's JSON types, frequency and time range, per source table and schema version."""
    schema_keys = ["source_table", "schema_version"]
    payload = col("payload_json")
    types = col("types")
    values = unwrap_json(col("sealed"), "map<string,variant>")
    typed = with_pushdown_barrier(raw, "sealed", parse_with_sentinel(payload))
    typed = with_pushdown_barrier(
        typed, "types", transform_values(values, lambda _, value: json_type(value))
    )
    typed = typed.withColumn(
        "listed",
        members(when(types.isNull() & may_exceed_parser_limits(payload), payload)),
    )
    fields = (
        with_pushdown_barrier(
            typed,
            "types",
            coalesce(types, map_from_arrays("listed.key", "listed.type")),
        )
        .filter(
            types.isNotNull()
            & col("source_table").isNotNull()
            & col("schema_version").isNotNull()
        )
        .select(
            *schema_keys,
            "event_timestamp",
            posexplode_outer(types).alias("place", "field", "json_type"),
        )
    )
    # Count each payload once, at its first key or at the null key emitted for an empty object. The
    # measures share one struct so that both branches below need all of them and reuse one shuffle.
    measures = struct(
        count("*").alias("row_count"),
        count_if(coalesce("place", lit(0)) == 0).alias("payloads"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    group_keys = [*schema_keys, "field", "json_type"]
    counts = (
        fields.groupBy(*group_keys)
        .agg(measures.alias("measures"))
        .select(*group_keys, inline(array("measures")))
    )
    totals = counts.groupBy(*schema_keys).agg(F.sum("payloads").alias("total"))
    return (
        counts.join(totals, schema_keys)
        .filter(when(col("field").isNotNull(), col("row_count")) > 0)
        .select(
            *group_keys,
            "row_count",
            (col("row_count") / col("total")).alias("share"),
            "first_seen",
            "last_seen",
        )
    )
