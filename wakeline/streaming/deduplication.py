"""Alternative deduplication strategies for the message bus: by event ID or by event-time window.

Both require messages that carry a watermark (see ``wakeline.sources.bus``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from wakeline.functions.times import floor_time, shift_time, utc_date
from wakeline.operators.envelopes import (
    decode,
    raw_events,
    valid_envelopes,
    with_default_ingested_at,
)
from wakeline.operators.versions import DEDUP_WINDOW
from wakeline.schemas import RAW, RAW_EVENT, TableSpec
from wakeline.session import cached
from wakeline.sources.tables import Table
from wakeline.streaming.holding import (
    CANDIDATE,
    StatefulBatch,
    close_windows,
    process_stateful_batches,
)
from wakeline.streaming.runner import StreamingJob

_DELIVERY_FIELDS = {"message_id": "bigint", "publish_time": "timestamp"}

WINDOW_LATEST_EVENTS = TableSpec(
    {"window_start": "timestamp", **RAW.columns, "copies": "bigint"},
    "event_date",
    RAW.cluster_by,
)
LATE_EVENT = {"window_start": "timestamp"} | _DELIVERY_FIELDS | RAW_EVENT

# A row with a body is a message buffered until the watermark reaches it. A row without one is the
# already emitted first message of an open session.
DEDUP_STATE = _DELIVERY_FIELDS | {
    "event_id": "string",
    "body": "binary",
    "copies": "bigint",
}


class DeduplicationResult:
    """Output tables: the deduplicated ``events``, and the number of ``copies`` of each once its session closes."""

    def __init__(self, spark: SparkSession, path: str):
        counts_schema = _DELIVERY_FIELDS | {"copies": "bigint", "publish_date": "date"}
        self.events = Table(
            spark,
            f"{path}/events",
            TableSpec(_DELIVERY_FIELDS | RAW.columns, "event_date", RAW.cluster_by),
        )
        self.copies = Table(
            spark,
            f"{path}/copies",
            TableSpec(counts_schema, "publish_date", ("message_id",)),
        )

    def read(self) -> DataFrame:
        """Return the events with their ``copies`` count, which is null while duplicates may still arrive."""
        totals = (
            self.copies.read()
            .groupBy("message_id")
            .agg(F.sum("copies").alias("copies"))
        )
        return self.events.read().join(totals, "message_id", "left")


def drop_resends(
    job: StreamingJob,
    messages: DataFrame,
    path: str,
    *,
    within: timedelta = DEDUP_WINDOW,
    run_time: datetime | None = None,
) -> StreamingJob:
    """Deduplicate valid messages by event ID and write them to the ``DeduplicationResult`` at ``path``.

    Messages published at most ``within`` after the previous one share a session window, and only the first
    is kept. Unlike ``dropDuplicatesWithinWatermark``, this keeps the same message regardless of arrival order.
    It is emitted as soon as the watermark reaches it, and its state is evicted when the session closes.
    A message behind the watermark joins a session that is still open, or is otherwise emitted as a new event.
    """
    output = DeduplicationResult(messages.sparkSession, path)

    def process_batch(state: StatefulBatch) -> None:
        columns = [*DEDUP_STATE, "deadline"]
        candidates = (
            valid_envelopes(state.batch.rows)
            .select(*columns)
            .union(state.held().select(*columns))
        )
        is_ready = unix_micros("publish_time") <= state.now
        with cached(
            _sessionize_duplicates(candidates.filter(is_ready), within).select(*columns)
        ) as sessions:
            new_count, closed_count = sessions.agg(
                count("body"), count_if(state.is_due())
            ).first()
            if new_count:
                first_messages = sessions.filter(col("body").isNotNull()).select(
                    *_DELIVERY_FIELDS, "body"
                )
                state.batch.append_to_table(
                    raw_events(decode(first_messages), run_time), output.events
                )
            if closed_count:
                counts = sessions.filter(state.is_due()).withColumn(
                    "publish_date", utc_date("publish_time")
                )
                state.batch.append_to_table(counts, output.copies)
            open_sessions = sessions.filter(~state.is_due()).withColumn(
                "body", lit(None).cast("binary")
            )
            state.finish(open_sessions.union(candidates.filter(~is_ready)))

    # Session gaps can be measured between deadlines because each is a fixed offset from its publish time.
    state_columns = {
        "deadline": shift_time("publish_time", within),
        "copies": lit(1).cast("bigint"),
    }
    decoded = (
        decode(messages)
        .withColumns(state_columns)
        .select(*DEDUP_STATE, "deadline", "reason", "complete_until")
    )
    return process_stateful_batches(
        job, "first-sends", decoded, DEDUP_STATE, process_batch
    )


def _sessionize_duplicates(messages: DataFrame, within: timedelta) -> DataFrame:
    """Return each session's first (or already emitted) message, with its total ``copies`` and latest ``deadline``.

    Messages in the same time bucket of length ``within`` always share a session. Pre-aggregating them
    reduces a heavily duplicated event ID to one row per bucket.
    """
    message = struct(
        col("body").isNotNull().alias("is_unwritten"),
        "publish_time",
        "message_id",
        "body",
    )
    aggregations = (
        F.min("first").alias("first"),
        F.sum("copies").alias("copies"),
        F.max("deadline").alias("deadline"),
    )
    buckets = messages.withColumn("first", message).groupBy(
        "event_id", floor_time("deadline", within).alias("period")
    )
    buckets = buckets.agg(F.min("deadline").alias("opening"), *aggregations)
    window_spec = Window.partitionBy("event_id").orderBy("period")
    with_gap_flag = buckets.withColumn(
        "paused", col("opening") > shift_time(lag("deadline").over(window_spec), within)
    )
    sessions = (
        with_gap_flag.withColumn("run", count_if("paused").over(window_spec))
        .groupBy("event_id", "run")
        .agg(*aggregations)
    )
    return sessions.select("*", "first.*")


def resolve_by_event_time(
    job: StreamingJob,
    messages: DataFrame,
    output_path: str,
    late_path: str,
    *,
    window: timedelta = DEDUP_WINDOW,
    allowed_lateness: timedelta = timedelta(0),
    run_time: datetime | None = None,
) -> StreamingJob:
    """Append the latest event per key and event-time window to a ``WINDOW_LATEST_EVENTS`` table.

    A window accepts messages until the bus watermark is ``allowed_lateness`` past its end, so one
    producer's clock skew cannot close windows early for the others. Messages published or delivered
    after that are written to ``late_path`` as ``LATE_EVENT`` records.
    """
    output_table = Table(messages.sparkSession, output_path, WINDOW_LATEST_EVENTS)
    deadline_offset = window + allowed_lateness

    def with_window_start(df: DataFrame) -> DataFrame:
        return df.withColumn("window_start", shift_time("deadline", -deadline_offset))

    def process_batch(state: StatefulBatch) -> None:
        events = valid_envelopes(state.batch.rows)
        is_late = (col("publish_time") >= col("deadline")) | state.was_due()
        late_events = with_window_start(raw_events(events.filter(is_late))).select(
            *LATE_EVENT
        )
        close_windows(
            state,
            events.filter(~is_late),
            ["business_key"],
            lambda latest_events: state.batch.append_to_table(
                with_window_start(latest_events), output_table
            ),
            lambda: state.batch.append_records(late_events, late_path),
        )

    deadline = shift_time(floor_time("event_timestamp", window), deadline_offset)
    decoded = with_default_ingested_at(decode(messages), run_time).withColumn(
        "deadline", when(isnull("reason"), deadline)
    )
    return process_stateful_batches(job, "winners", decoded, CANDIDATE, process_batch)


def summarize_windows(latest_events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Combine both outputs of ``resolve_by_event_time`` into one row per window and key."""
    join_keys = ["window_start", "business_key"]
    return latest_events.join(
        late_events.groupBy(*join_keys).count(), join_keys, "full"
    ).select(
        *join_keys,
        coalesce("copies", lit(0)).alias("on_time_count"),
        coalesce("count", lit(0)).alias("late_count"),
        "event_id",
        "event_timestamp",
        "operation",
    )
