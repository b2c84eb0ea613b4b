"""Streaming updates to the bronze, silver and gold layers. All accept arbitrarily late data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.operators.bronze import to_bronze
from wakeline.operators.envelopes import (
    decode,
    is_valid,
    rejects,
    to_raw,
    valid_envelopes,
)
from wakeline.operators.silver import ORDERS
from wakeline.plans.incremental import OrdersMart
from wakeline.schemas import EVENT_HEADER
from wakeline.session import cached, run_together
from wakeline.sources.bus import deliveries
from wakeline.sources.tables import Manifest, Table
from wakeline.streaming.runner import MicroBatch, StreamingJob

# The only columns a merge reads. Projections and filters inside a micro-batch are not pushed down to the
# source, so the job applies them to the stream.
_MERGED_COLUMNS = (*EVENT_HEADER, "payload_json")

VERSIONS_PER_BATCH = 500

_RAW_VERSION = "raw-version"


def sync_from_raw(
    job: StreamingJob,
    raw: Table,
    bronze: Table | None,
    mart: OrdersMart | None,
    *,
    versions_per_batch: int = VERSIONS_PER_BATCH,
    run_time: datetime | None = None,
) -> StreamingJob:
    """Incrementally update bronze and the orders mart to match a full rebuild after any change to the raw table.

    Appends are propagated, reloaded or repaired date partitions are restated, and compactions are
    skipped. Each target commits the last raw version it processed atomically with its rows.
    """

    def update_bronze(snapshot: Manifest) -> None:
        if (
            bronze is None
            or (synced_version := bronze.manifest().progress.get(_RAW_VERSION, 0))
            >= snapshot.version
        ):
            return
        appends, restated = raw.changes(synced_version, snapshot)
        if restated:
            bronze.replace(
                to_bronze(bronze.gather(raw.read(restated, snapshot)), run_time),
                restated,
                gathered=True,
            )
        bronze_df = (
            to_bronze(bronze.gather(raw.read(at=appends)), run_time)
            if appends.partitions
            else None
        )
        bronze.append(
            bronze_df, progress={_RAW_VERSION: snapshot.version}, gathered=True
        )

    def update_mart(snapshot: Manifest) -> None:
        if mart is None:
            return
        if (
            synced_version := mart.revisions.manifest().progress.get(_RAW_VERSION, 0)
        ) < snapshot.version:
            (appends, restated), progress = raw.changes(synced_version, snapshot), {
                _RAW_VERSION: snapshot.version
            }
            if restated:
                mart.restate(restated, raw.read(at=snapshot))
            if appends.partitions:
                mart.merge(raw.read(at=appends), progress)
            else:
                mart.revisions.append(None, progress=progress)
        mart.refresh_gold(run_time)

    def process_batch(batch: MicroBatch) -> None:
        snapshot = raw.manifest(batch.rows.agg(F.max("version")).first()[0] or 0)
        run_together(
            raw.spark, lambda: update_bronze(snapshot), lambda: update_mart(snapshot)
        )

    return job.apply_batches(
        "follow", raw.watch_versions(versions_per_batch), process_batch
    )


def append_bronze(
    job: StreamingJob,
    raw_df: DataFrame,
    bronze: Table,
    *,
    run_time: datetime | None = None,
) -> StreamingJob:
    """Append every row of a stream of raw events to bronze once. The checkpoint takes the high-water mark's place."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append_to_table(
            to_bronze(bronze.gather(batch.rows), run_time), bronze, gathered=True
        )

    return job.apply_batches("bronze", raw_df, process_batch)


def upsert_orders(
    job: StreamingJob,
    messages: DataFrame,
    mart: OrdersMart,
    dead_letter_path: str,
    *,
    run_time: datetime | None = None,
) -> StreamingJob:
    """Upsert order changes from the bus into the mart as they arrive; dead-letter invalid messages."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as decoded:
            batch.send_letters(
                rejects(deliveries(decoded), "message_id", run_time), dead_letter_path
            )
            mart.merge(valid_envelopes(decoded))

    filtered_df = to_raw(
        decode(messages).filter(~is_valid() | (col("source_table") == ORDERS)), run_time
    )
    filtered_df = filtered_df.select(
        *_MERGED_COLUMNS, "message_id", "body", "reason", "error_text"
    )
    return job.apply_batches("orders", filtered_df, process_batch)
