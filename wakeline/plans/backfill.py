"""Jobs that load export files into the raw table: append, reload selected days, or insert missing events.

All three read the files once, validate them by the same rules as the streaming job, and write each
invalid line to JSON-lines error files under ``error_prefix``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.times import floor_time
from wakeline.operators.envelopes import (
    decode,
    is_valid,
    rejects,
    latest_canonical_events,
    valid_envelopes,
    with_default_ingested_at,
)
from wakeline.operators.ingest_audits import ingest_counters
from wakeline.operators.lookups import KeyPrefilter, filter_new_events
from wakeline.operators.versions import INGEST_KEY, with_event_date
from wakeline.schemas import RAW
from wakeline.session import cached, run_together
from wakeline.sources.exports import read_exports
from wakeline.sources.records import append_records
from wakeline.sources.tables import Table

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    input_pattern: str,
    raw_path: str,
    error_prefix: str,
    *,
    keys: Sequence[str] = INGEST_KEY,
    window: timedelta | None = None,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Append the latest event for each key and return the ingest counters.

    Add ``source_table`` to ``keys`` if tables share business keys. With ``window``, events are
    deduplicated within each event-time window instead of across the whole input.
    """
    raw = Table(spark, raw_path, RAW)
    lines = decode(read_exports(spark, input_pattern))
    if window:
        lines, keys = lines.withColumn(
            "window_start", floor_time("event_timestamp", window)
        ), [*keys, "window_start"]
    return _load(
        lines,
        keys,
        lambda valid_df: raw.append(_latest_raw_events(valid_df, keys)),
        error_prefix,
        run_time,
    )


def reload_days(
    spark: SparkSession,
    input_pattern: str,
    raw_path: str,
    error_prefix: str,
    days: Collection[date],
    *,
    keys: Sequence[str] = INGEST_KEY,
    run_time: datetime | None = None,
) -> None:
    """Idempotently overwrite the selected UTC days with the latest event per key and day.

    A selected day with no input data ends up empty. Other partitions are left untouched.
    """
    raw = Table(spark, raw_path, RAW)
    dedup_keys = [*keys, "event_date"]
    is_selected_day = col("event_date").isin([day.isoformat() for day in days])
    lines = decode(read_exports(spark, input_pattern)).filter(
        is_selected_day | ~is_valid()
    )
    _load(
        lines,
        dedup_keys,
        lambda valid_df: raw.replace(_latest_raw_events(valid_df, dedup_keys), days),
        error_prefix,
        run_time,
    )


def merge_missing(
    spark: SparkSession,
    input_pattern: str,
    raw_path: str,
    error_prefix: str,
    *,
    run_time: datetime | None = None,
) -> None:
    """Idempotently append one row for each event id missing from the table."""
    raw = Table(spark, raw_path, RAW)
    keys = ["event_id"]

    def append_missing(valid_df: DataFrame) -> None:
        # Look up the ids first to avoid deduplicating and canonicalizing events that are already stored.
        with cached(valid_df.select(*keys).distinct()) as ids, cached(
            filter_new_events(ids, raw.read())
        ) as new_ids:
            prefilter = KeyPrefilter(new_ids, "event_id")
            raw.append(
                _latest_raw_events(
                    prefilter.possible_matches(valid_df), keys, among=new_ids
                )
                if prefilter.size
                else None
            )

    _load(
        decode(read_exports(spark, input_pattern)),
        keys,
        append_missing,
        error_prefix,
        run_time,
    )


def _latest_raw_events(
    valid_df: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    return with_event_date(latest_canonical_events(valid_df, keys, among))


def _load(
    lines: DataFrame,
    keys: Sequence[str],
    write_valid: Callable[[DataFrame], None],
    error_prefix: str,
    run_time: datetime | None,
) -> dict[str, int]:
    """Compute ingest counters by ``keys``, pass valid lines to ``write_valid``, and write the error files."""
    with cached(with_default_ingested_at(lines, run_time)) as decoded:
        # Populate the cache first, or the concurrent steps would decode the same lines on several executors.
        decoded.count()
        counters, *_ = run_together(
            lines.sparkSession,
            lambda: ingest_counters(decoded, keys).first().asDict(),
            lambda: write_valid(valid_envelopes(decoded)),
            lambda: append_records(rejects(decoded, run_time=run_time), error_prefix),
        )
    log.info("loaded export files: %s", counters)
    return counters
