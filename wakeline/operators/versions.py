"""Deduplication of row versions, by last write or by first arrival.

Versions are selected with plain aggregates. Partial aggregation reduces each key to one row per task
before the shuffle, so hot keys cause no skew, and the same code works for streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from wakeline.functions.times import utc_date

# Versions are ordered by time, then id. The remaining columns are tie-breakers that keep results
# deterministic regardless of read order.
VERSION_ORDER = (
    "event_timestamp",
    "event_id",
    "ingested_at",
    "source_table",
    "business_key",
    "operation",
    "payload_json",
    "payload_before_json",
    "schema_version",
    "partition_date",
)

# Rows that match on these columns are duplicate deliveries of the same event.
EVENT_CONTENT = tuple(name for name in VERSION_ORDER if name != "ingested_at")

DEDUP_WINDOW = timedelta(seconds=600)

# Identifies a row in the source database. Spark sorts faster with the higher-cardinality column first.
ROW_KEY = ("business_key", "source_table")

# Default deduplication key for ingestion. Rows from different tables with the same key overwrite each other.
INGEST_KEY = ("business_key",)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC date that partitions event tables. ``partition_date`` is the date in the source's UTC offset."""
    return events.withColumn("event_date", utc_date("event_timestamp"))


def distinct_days(df: DataFrame, *columns: str) -> list[str]:
    """Collect the distinct dates in ``columns`` as string literals for partition pruning. One per day keeps the list small."""
    days = df.select(explode(array(*columns)).alias("day"))
    return days.agg(sort_array(collect_set("day")).cast("array<string>")).first()[0]


def version(through: str = VERSION_ORDER[-1], without: Sequence[str] = ()) -> Column:
    """Build a sort key struct of the version columns up to and including ``through``, excluding ``without``."""
    return struct(
        *(
            name
            for name in VERSION_ORDER[: VERSION_ORDER.index(through) + 1]
            if name not in without
        )
    )


def latest(
    events: DataFrame, keys: Sequence[str], through: str = VERSION_ORDER[-1]
) -> DataFrame:
    """Return the latest version of each key, with the number of rows it represents as ``copies``.

    Only the version columns up to ``through`` are read, shuffled and returned. Later tie-breakers
    cannot affect their values.
    """
    return _select_per_key(events, keys, F.max(version(through, without=keys)))


def latest_candidates(
    events: DataFrame, keys: Sequence[str], key_filter: DataFrame | None = None
) -> DataFrame:
    """Return each key's latest rows before tie-breaking on payload, with the key's ``group_size``.

    ``events`` is read twice. Joining on the version columns spreads a hot key across all tasks.
    If ``key_filter`` is given, only the keys it contains are kept.
    """
    sort_key = version(through="operation", without=keys)
    max_versions = events.groupBy(*keys).agg(
        F.max(sort_key).alias("rank"), count("*").alias("group_size")
    )
    if key_filter is not None:
        max_versions = max_versions.join(key_filter, list(keys), "left_semi")
    max_versions = max_versions.select("rank.*", *keys, "group_size").alias("leader")
    # A join on structs would shuffle these columns twice, and Spark sorts structs slowly.
    join_conditions = [
        col(f"event.{name}").eqNullSafe(col(f"leader.{name}"))
        for name in max_versions.columns[:-1]
    ]
    return (
        events.alias("event")
        .join(max_versions, join_conditions)
        .select("event.*", "group_size")
    )


def merge_latest(
    candidates: DataFrame, previous_latest: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``latest`` of ``latest_candidates`` rows and ``previous_latest`` in one shuffle, summing ``copies``."""
    full_version = version(without=keys).alias("version")
    incoming = candidates.select(
        *keys, full_version, "group_size", lit(0).alias("copies")
    )
    combined = incoming.union(
        previous_latest.select(*keys, full_version, lit(0), "copies")
    )
    # Tied candidates each carry the full group size, so take the max to avoid double counting.
    copies = F.max("group_size") + F.sum("copies")
    grouped = combined.groupBy(*keys).agg(
        F.max("version").alias("chosen"), copies.alias("copies")
    )
    return grouped.select(*keys, "chosen.*", "copies")


def first_arrivals(events: DataFrame) -> DataFrame:
    """Return the earliest ingested row per event id, with its ``copies``. Ties go to the lowest version."""
    tie_breakers = (
        name for name in VERSION_ORDER if name not in ("event_id", "ingested_at")
    )
    return _select_per_key(
        events, ["event_id"], F.min(struct("ingested_at", *tie_breakers))
    )


def deduplicate_deliveries(events: DataFrame) -> DataFrame:
    """Keep the first delivery of each event. Unlike ``first_arrivals``, this keeps distinct changes that share an id."""
    return events.groupBy(*EVENT_CONTENT, "event_date").agg(
        F.min("ingested_at").alias("ingested_at")
    )


def _select_per_key(
    events: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    copies = F.sum("copies") if "copies" in events.columns else count("*")
    grouped = events.groupBy(*keys).agg(
        agg_expr.alias("chosen"), copies.alias("copies")
    )
    return grouped.select(*keys, "chosen.*", "copies")
