"""Recovery of late messages that reached the ingest job after their window had been written."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.operators.envelopes import decode, raw_events
from wakeline.operators.versions import (
    INGEST_KEY,
    ROW_KEY,
    latest,
    version,
    with_event_date,
)
from wakeline.schemas import BUS_MESSAGE, RAW_EVENT, TableSpec
from wakeline.sources.tables import Table

# A window is identified by its deadline: the time at which it closes.
_CHANGE_SCHEMA = {
    name: RAW_EVENT[name] for name in (*ROW_KEY, "event_timestamp", "event_id")
}
_CHANGE_SCHEMA |= {"deadline": "timestamp", "deadline_date": "date"}


class LateMessages:
    """Stores full late ``messages`` and the changes each window wrote ``on_time``, which the raw table does not track."""

    def __init__(self, spark: SparkSession, path: str):
        self.messages = Table(
            spark,
            f"{path}/messages",
            TableSpec(BUS_MESSAGE | _CHANGE_SCHEMA, "deadline_date", ("deadline",)),
        )
        self.on_time = Table(
            spark,
            f"{path}/on_time",
            TableSpec(_CHANGE_SCHEMA, "deadline_date", ("deadline",)),
        )

    def recover(
        self,
        raw: Table,
        keys: Sequence[str] = INGEST_KEY,
        run_time: datetime | None = None,
    ) -> None:
        """Append the latest late change per window and key, unless an equal or newer version was already written.

        Only unprocessed messages are decoded, and only their date partitions are read, so recovery
        is idempotent.
        """
        progress_key = f"recovery-{self.messages.path}"
        dedup_keys = [*keys, "deadline"]
        manifest = self.messages.manifest()
        processed_version = raw.manifest().progress.get(progress_key, 0)
        pending_manifest, _ = self.messages.changes(processed_version, manifest)
        if not (days := pending_manifest.partitions):
            return

        def select_ranks(changes: DataFrame) -> DataFrame:
            return changes.select(
                *dedup_keys, version(through="event_id").alias("rank")
            )

        written = select_ranks(self.on_time.read(days)).union(
            select_ranks(
                self.messages.read(days, self.messages.manifest(processed_version))
            )
        )
        late_events = latest(
            raw_events(
                decode(
                    self.messages.read(at=pending_manifest).select("body", "deadline")
                ),
                run_time,
            ),
            dedup_keys,
        )
        newer_events = late_events.join(
            written.groupBy(*dedup_keys).agg(F.max("rank").alias("rank")),
            dedup_keys,
            "left",
        ).filter(col("rank").isNull() | (version(through="event_id") > col("rank")))
        raw.append(
            with_event_date(newer_events), progress={progress_key: manifest.version}
        )
