"""Start streaming queries with exactly-once sinks and await their termination."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.functions.times import format_interval
from wakeline.session import is_local, preferring
from wakeline.sources.records import JSON_OPTIONS, append_records
from wakeline.sources.tables import Table
from wakeline.sources.topics import FailureOutput, send_letters

log = logging.getLogger(__name__)

STREAM_SETTINGS = {
    # Use RocksDB because the state of open windows may exceed an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Keep partitions small: each is cached as one block, and decoded messages are several times their size on disk.
SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

LATE_GROUPS = "groups_behind_watermark"

_POLL_SECONDS = 5


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent write methods, which skip completed writes when it is replayed after a crash."""

    rows: DataFrame
    query_id: str
    number: int

    def append_to_table(
        self, df: DataFrame, table: Table, *, gathered: bool = False
    ) -> bool:
        """Append rows derived from this batch and return whether any were written."""
        writer_id = f"stream-{self.query_id}"
        manifest = table.manifest()
        if self.number <= manifest.progress.get(writer_id, -1):
            return False
        return table.append(df, progress={writer_id: self.number}, gathered=gathered)

    def send_letters(self, dead_letters_df: DataFrame, output: FailureOutput) -> None:
        """Write this batch's dead-letter records."""
        send_letters(dead_letters_df, output, f"{self.query_id}-{self.number}")

    def append_records(self, df: DataFrame, path: str) -> None:
        """Append JSON records derived from this batch."""
        append_records(df, path, f"{self.query_id}-{self.number}")


class StreamingJob:
    """Manage a job's streaming queries, each with its own checkpoint under ``checkpoint_path``.

    If ``every`` is set, micro-batches are triggered at that interval until the job is stopped. Otherwise
    the job processes all available data and terminates, and a later run resumes from the same checkpoint.

    ``SCAN_SETTINGS`` apply as session defaults until ``wait`` or ``stop`` returns; explicit settings take precedence.
    """

    def __init__(self, checkpoint_path: str, every: timedelta | None = None):
        self.checkpoint_path = checkpoint_path
        self.every = every
        self.queries: list[StreamingQuery] = []
        self._totals: Counter[str] = Counter()
        self._counting = threading.Lock()
        self._while_running = ExitStack()

    def count(self, **increments: int | None) -> None:
        """Increment the counters returned by ``wait``."""
        with self._counting:
            self._totals.update(
                {name: increment or 0 for name, increment in increments.items()}
            )

    def append_records(
        self, name: str, df: DataFrame, path: str, *partition_by: str
    ) -> StreamingJob:
        """Start a query that writes JSON Lines. The file sink's metadata log guarantees exactly-once output."""
        writer = (
            df.writeStream.format("json")
            .options(**JSON_OPTIONS, path=path)
            .partitionBy(*partition_by)
        )
        return self._start(name, df, writer)

    def apply_batches(
        self, name: str, df: DataFrame, handler: Callable[[MicroBatch], None]
    ) -> StreamingJob:
        """Start a query that calls ``handler`` on each micro-batch. The last batch may be replayed after a crash."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                MicroBatch(
                    batch_df,
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                )
            )

        return self._start(name, df, df.writeStream.foreachBatch(process_batch))

    def wait(self) -> Counter[str]:
        """Block until all queries terminate and return the counters for this run.

        If one query fails, the others are stopped and its error is raised.
        """
        last_batch_ids = {query.id: -1 for query in self.queries}
        try:
            running = True
            while running:
                if active_queries := [
                    query for query in self.queries if query.isActive
                ]:
                    active_queries[0].awaitTermination(_POLL_SECONDS)
                running = any(query.isActive for query in self.queries)
                for query in self.queries:
                    if error := query.exception():
                        raise error
                    last_batch_ids[query.id] = self._report(
                        query, after=last_batch_ids[query.id]
                    )
        finally:
            self.stop()
        return self._totals

    def stop(self) -> None:
        """Stop all queries. Their offsets and window state remain in the checkpoints."""
        with self._while_running:
            for query in self.queries:
                query.stop()

    def _report(self, query: StreamingQuery, after: int) -> int:
        """Log progress and count late groups for batch IDs above ``after``, and return the last reported ID."""
        for progress in query.recentProgress:
            if progress.batchId > after and "addBatch" in progress.durationMs:
                after = progress.batchId
                if late_count := sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ):
                    self.count(**{LATE_GROUPS: late_count})
                    log.error(
                        "%d groups of messages came too late for the monitor of their window",
                        late_count,
                    )
                log.info(
                    "batch %d of query %s done; totals of this run: %s",
                    after,
                    query.id,
                    dict(self._totals),
                )
        return after

    def _start(
        self, name: str, df: DataFrame, writer: DataStreamWriter
    ) -> StreamingJob:
        trigger = (
            {"processingTime": format_interval(self.every)}
            if self.every
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.checkpoint_path}/{name}"
        ).trigger(**trigger)
        # A query copies the session config at startup, but its file sources read the live config on every batch.
        self._while_running.enter_context(preferring(df.sparkSession, SCAN_SETTINGS))
        try:
            with preferring(df.sparkSession, _stream_settings(df.sparkSession)):
                self.queries.append(writer.start())
        except Exception:
            self.stop()
            raise
        return self


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return STREAM_SETTINGS
    return STREAM_SETTINGS | {
        # Each state partition writes files on every batch, and AQE cannot coalesce state partitions.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # On a local filesystem, the default checkpoint file manager spawns several processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
