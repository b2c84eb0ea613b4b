"""Streaming ingestion into the raw table, from the message bus or from a directory of export files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from wakeline.functions.times import floor_time, shift_time
from wakeline.operators.envelopes import (
    decode,
    is_valid,
    rejects,
    to_raw,
    valid_envelopes,
    with_default_ingested_at,
)
from wakeline.operators.versions import DEDUP_WINDOW, INGEST_KEY
from wakeline.plans.late_messages import LateMessages
from wakeline.schemas import RAW
from wakeline.session import cached
from wakeline.sources.bus import deliveries
from wakeline.sources.tables import Table
from wakeline.sources.topics import FailureOutput
from wakeline.streaming.holding import (
    CANDIDATE,
    StatefulBatch,
    with_deadline_partition,
    close_windows,
    process_stateful_batches,
)
from wakeline.streaming.runner import MicroBatch, StreamingJob

log = logging.getLogger(__name__)

LATE_MESSAGES = "messages_late"


def ingest_messages(
    job: StreamingJob,
    messages: DataFrame,
    raw_path: str,
    dead_letter_sink: FailureOutput,
    *,
    late_path: str | None = None,
    window: timedelta = DEDUP_WINDOW,
    allowed_lateness: timedelta = timedelta(0),
    keys: Sequence[str] = INGEST_KEY,
    run_time: datetime | None = None,
) -> StreamingJob:
    """Append the latest event per key and publish-time window to the raw table; dead-letter invalid messages.

    ``messages`` must carry a watermark (see ``wakeline.sources.bus``). A window is emitted and evicted from
    state when the watermark is ``allowed_lateness`` past its end. ``job.wait()`` returns the ingest counters.

    A valid message is late if it arrives after its window closes, or if its optional ``delivered_at`` is at or
    after the window's deadline. Late messages are stored in full in the ``LateMessages`` store at ``late_path``,
    or dead-lettered for replay if no path is given.
    """
    spark = messages.sparkSession
    raw = Table(spark, raw_path, RAW)
    late_store = late_path and LateMessages(spark, late_path)
    deadline = shift_time(floor_time("publish_time", window), window + allowed_lateness)
    is_delivered_late = (
        col("delivered_at") >= col("deadline")
        if "delivered_at" in messages.columns
        else lit(False)
    )

    def build_counter_conditions(was_due: Column) -> dict[str, Column]:
        return {
            "envelopes_decoded_ok": is_valid(),
            # Exclude heartbeat ticks, which also fail decoding but have no message ID.
            "envelopes_decoded_fail": ~is_valid() & col("message_id").isNotNull(),
            LATE_MESSAGES: is_valid() & (was_due | is_delivered_late.eqNullSafe(True)),
        }

    def process_batch(state: StatefulBatch) -> None:
        batch = state.batch
        batch_df = deliveries(state.batch.rows)
        is_late = build_counter_conditions(state.was_due())[LATE_MESSAGES]

        def write_side_outputs() -> None:
            job.count(**state.counts)
            failed_count = state.counts["envelopes_decoded_fail"]
            late_count = state.counts[LATE_MESSAGES]
            if late_count:
                log.error(
                    "%d messages came after their window had closed, and were set aside",
                    late_count,
                )
            if late_count and late_store:
                batch.append_to_table(
                    with_deadline_partition(batch_df.filter(is_late)),
                    late_store.messages,
                )
            if failed_count or late_count and not late_store:
                flagged_df = (
                    _mark_late_as_failures(batch_df, is_late)
                    if late_count and not late_store
                    else batch_df
                )
                batch.send_letters(
                    rejects(flagged_df, "message_id", run_time), dead_letter_sink
                )

        def emit(latest_events: DataFrame) -> None:
            job.count(**_append_and_count(batch, latest_events, raw))
            if late_store:
                batch.append_to_table(
                    with_deadline_partition(latest_events), late_store.on_time
                )

        close_windows(
            state,
            batch_df.filter(is_valid() & ~is_late),
            list(keys),
            emit,
            write_side_outputs,
            cache=bool(late_store),
        )

    decoded = with_default_ingested_at(decode(messages), run_time).withColumn(
        "deadline", deadline
    )
    return process_stateful_batches(
        job, "raw", decoded, CANDIDATE, process_batch, counted=build_counter_conditions
    )


def route_dead_letters(
    job: StreamingJob,
    messages: DataFrame,
    sink: FailureOutput,
    run_time: datetime | None = None,
) -> StreamingJob:
    """Dead-letter invalid messages as ``ingest_messages`` does, for a bus whose valid messages are loaded elsewhere."""
    dead_letters = rejects(deliveries(decode(messages)), "message_id", run_time)
    return job.apply_batches(
        "dead-letters", dead_letters, lambda batch: batch.send_letters(batch.rows, sink)
    )


def ingest_exports(
    job: StreamingJob,
    lines: DataFrame,
    raw_path: str,
    error_prefix: str,
    *,
    run_time: datetime | None = None,
) -> StreamingJob:
    """Append every valid line of incoming export files to the raw table, without deduplication."""
    raw = Table(lines.sparkSession, raw_path, RAW)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as decoded:
            batch.send_letters(rejects(decoded, run_time=run_time), error_prefix)
            batch.append_to_table(valid_envelopes(decoded), raw)

    return job.apply_batches("exports", to_raw(decode(lines), run_time), process_batch)


def _append_and_count(
    batch: MicroBatch, latest_events: DataFrame, raw: Table
) -> dict[str, int]:
    observation = Observation()
    observed_df = raw.gather(latest_events).observe(
        observation,
        count("*").alias("events_dedup_kept"),
        F.sum(col("copies") - 1).alias("events_dedup_dropped"),
        count_if(col("partition_date").isNull()).alias("events_invalid_timestamp"),
    )
    return (
        observation.get
        if batch.append_to_table(observed_df, raw, gathered=True)
        else {}
    )


def _mark_late_as_failures(decoded: DataFrame, is_late: Column) -> DataFrame:
    error_fields = {
        "reason": "late",
        "error_text": "late:window_closed\nThe message's window had already been written.",
    }
    return decoded.withColumns(
        {
            name: when(is_late, text).otherwise(col(name))
            for name, text in error_fields.items()
        }
    )
