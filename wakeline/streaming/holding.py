"""Stateful processing that buffers rows until the bus watermark passes them, without dropping late data.

Spark's stateful operators drop rows behind the watermark, and a query has only one sink. Jobs that must
account for every message therefore buffer pending rows in a state table alongside their checkpoint, and
process each micro-batch as a batch job with access to the previous and current watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, unix_micros, when

from wakeline.functions.times import epoch_micros, utc_date
from wakeline.operators.envelopes import is_valid, latest_canonical_events
from wakeline.operators.versions import with_event_date
from wakeline.schemas import RAW_EVENT, Columns, TableSpec
from wakeline.session import cached, run_together, table_write_settings
from wakeline.sources.tables import Manifest, Table
from wakeline.streaming.runner import MicroBatch, StreamingJob

CANDIDATE = RAW_EVENT | {"copies": "bigint"}

_MIN_WATERMARK = epoch_micros(datetime.min) - 1


@dataclass(frozen=True)
class StatefulBatch:
    """A micro-batch of decoded rows, each with a ``deadline``, and the state buffered by earlier batches.

    Times are in epoch microseconds. ``before`` and ``now`` are the previous and current watermark. ``first``
    and ``last`` are the earliest and latest deadline among valid and buffered rows, or None if there are none.
    For ``counts``, see ``process_stateful_batches``.
    """

    batch: MicroBatch
    table: Table
    start: Manifest
    has_valid_rows: bool
    before: int
    now: int
    first: int | None
    last: int | None
    counts: Mapping[str, int]

    def held(self) -> DataFrame:
        return self.table.read(at=self.start)

    def was_due(self) -> Column:
        """Return whether a row's deadline is at or before the previous watermark."""
        return unix_micros("deadline") <= self.before

    def is_due(self) -> Column:
        """Return whether a row's deadline is at or before the current watermark."""
        return unix_micros("deadline") <= self.now

    def finish(self, pending_df: DataFrame | None, *, keeps_held: bool = False) -> None:
        """Commit the batch, overwriting the state with ``pending_df``, or appending to it if ``keeps_held`` is set."""
        has_pending_rows = (
            pending_df is not None and self.last is not None and self.last > self.now
        )
        write_state = self.table.append if keeps_held else self.table.replace
        write_state(
            with_deadline_partition(pending_df) if has_pending_rows else None,
            progress={"batch": self.batch.number, "clock": self.now},
        )


def with_deadline_partition(df: DataFrame) -> DataFrame:
    """Add the ``deadline_date`` partition column, derived from ``deadline``."""
    return df.withColumn(
        "deadline_date", least(utc_date("deadline"), lit("9999-12-31").cast("date"))
    )


def get_state_table(
    spark: SparkSession,
    job: StreamingJob,
    query_name: str,
    columns: Columns = CANDIDATE,
) -> Table:
    """Return the state table in which the job's named query buffers pending rows."""
    layout = TableSpec(
        {**columns, "deadline": "timestamp", "deadline_date": "date"},
        "deadline_date",
        ("deadline",),
    )
    return Table(spark, f"{job.checkpoint_path}/{query_name}-held", layout)


def process_stateful_batches(
    job: StreamingJob,
    query_name: str,
    decoded: DataFrame,
    state_columns: Columns,
    batch_handler: Callable[[StatefulBatch], None],
    counted: Callable[[Column], Mapping[str, Column]] | None = None,
) -> StreamingJob:
    """Call ``batch_handler`` on each micro-batch, caching the rows so they are decoded only once.

    The handler must call ``StatefulBatch.finish`` after all its other writes.

    ``counted`` takes the ``was_due`` predicate and returns named conditions. Rows matching each condition
    are counted in the same pass that computes the watermark, and exposed as ``StatefulBatch.counts``.
    """
    state_table = get_state_table(decoded.sparkSession, job, query_name, state_columns)

    def process_batch(batch: MicroBatch) -> None:
        snapshot = state_table.manifest()
        if batch.number <= snapshot.progress.get("batch", -1):
            return
        with cached(batch.rows) as batch_df:
            prev_watermark = snapshot.progress.get("clock", _MIN_WATERMARK)
            deadline = unix_micros("deadline")
            conditions = counted(deadline <= prev_watermark) if counted else {}
            timing_df = batch_df.select(
                when(is_valid(), col("deadline")).alias("deadline"),
                "complete_until",
                is_valid().alias("is_new"),
                *(condition.alias(label) for label, condition in conditions.items()),
            )
            if snapshot.partitions:
                timing_df = timing_df.unionByName(
                    state_table.read(at=snapshot).select("deadline"),
                    allowMissingColumns=True,
                )
            watermark_expr = greatest(
                F.max(unix_micros("complete_until")), lit(prev_watermark)
            )
            aggregations = (
                count_if("is_new") > 0,
                watermark_expr,
                F.min(deadline),
                F.max(deadline),
            )
            has_valid_rows, watermark, min_deadline, max_deadline, *counts = (
                timing_df.agg(*aggregations, *map(count_if, conditions)).first()
            )
            batch_handler(
                StatefulBatch(
                    batch,
                    state_table,
                    snapshot,
                    has_valid_rows,
                    prev_watermark,
                    watermark,
                    min_deadline,
                    max_deadline,
                    dict(zip(conditions, counts)),
                )
            )

    return job.apply_batches(query_name, decoded, process_batch)


def close_windows(
    state: StatefulBatch,
    on_time_events: DataFrame,
    keys: list[str],
    emit: Callable[[DataFrame], object],
    write_side_outputs: Callable[[], None],
    *,
    cache: bool = False,
) -> None:
    """Emit the latest event per key for each closed window, buffer the open windows, and commit the batch.

    ``write_side_outputs`` performs the batch's other writes. If no window closes, the state is only appended to.
    Set ``cache`` if ``emit`` reads its input more than once; closed and open windows are then deduplicated together.
    """
    spark = on_time_events.sparkSession
    group_keys = [*keys, "deadline"]
    if state.first is None or state.first > state.now or state.now == state.before:
        write_side_outputs()
        state.finish(
            (
                latest_canonical_events(on_time_events, group_keys)
                if state.has_valid_rows
                else None
            ),
            keeps_held=True,
        )
        return

    def get_latest_events(condition: Column) -> DataFrame:
        buffered_events = (
            state.held().filter(condition) if state.start.partitions else None
        )
        return latest_canonical_events(
            on_time_events.filter(condition), group_keys, earlier=buffered_events
        ).select(*CANDIDATE, "deadline")

    def emit_and_commit(select_events: Callable[[Column], DataFrame]) -> None:
        run_together(
            spark,
            lambda: emit(with_event_date(select_events(state.is_due()))),
            write_side_outputs,
        )
        state.finish(select_events(~state.is_due()) if state.last > state.now else None)

    if cache:
        with table_write_settings(spark), cached(
            get_latest_events(lit(True))
        ) as latest_events:
            emit_and_commit(latest_events.where)
    else:
        emit_and_commit(get_latest_events)
