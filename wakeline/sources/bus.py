"""Message bus source: a stream of ``message_id``, ``publish_time`` and ``body``, and its watermark.

Windowed jobs close a window when the watermark passes it. There are two watermark strategies:
``with_heartbeat_watermark`` for any arrival order, and ``with_publish_watermark`` for a live bus with bounded
out-of-order delivery. Both add ``complete_until``, the time to which a row advances the watermark, and
``clock_time``, the offset publish time that carries the watermark.
"""

from __future__ import annotations

import io
import time
import uuid
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
    xxhash64,
)

from wakeline.functions.times import (
    MICROSECOND,
    epoch_micros,
    format_interval,
    shift_time,
)
from wakeline.schemas import BUS_MESSAGE, Columns, to_ddl
from wakeline.session import new_scratch_path
from wakeline.sources.folders import MAX_BATCH_BYTES, Folder, build_rate_limited_reader

# Later than the end of any window containing a valid timestamp.
END_OF_TIME = epoch_micros(datetime.max) + timedelta(days=36500) // MICROSECOND

MAX_BATCH_OFFSETS = 250_000_000

# A task reads whole row groups. At Parquet's default of 128 MB, most files could not be split across tasks.
ROW_GROUP_BYTES = 2 << 20

# Spark's watermarks start at 1970 and drop anything earlier, so watermark time is shifted forward by 2000 years.
_WATERMARK_OFFSET = datetime(3970, 1, 1) - datetime(1970, 1, 1)


def read_message_stream(
    spark: SparkSession,
    pattern: str,
    max_bytes: int = MAX_BATCH_BYTES,
    columns: Columns = BUS_MESSAGE,
) -> DataFrame:
    """Stream messages from matching Parquet files, oldest files first and ``max_bytes`` per micro-batch."""
    return (
        build_rate_limited_reader(spark, max_bytes=max_bytes)
        .schema(to_ddl(columns))
        .parquet(pattern)
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, max_offsets: int = MAX_BATCH_OFFSETS
) -> DataFrame:
    """Stream messages from a Kafka topic, starting at the earliest offsets. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**options, maxOffsetsPerTrigger=max_offsets)
        .load()
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to bus messages. Tombstones get an empty body."""
    return records.select(
        xxhash64("topic", "partition", "offset").alias("message_id"),
        col("timestamp").alias("publish_time"),
        coalesce("value", lit(b"")).alias("body"),
    )


def from_watermark_time(watermark_time: Column | str) -> Column:
    """Remove the watermark offset from a timestamp, such as the start or end of a ``publish_window``."""
    return shift_time(watermark_time, -_WATERMARK_OFFSET)


def publish_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Return a message's epoch-aligned, end-exclusive publish-time window. Pass ``slide`` for sliding windows."""
    slide = slide or duration
    return window(
        "clock_time",
        format_interval(duration),
        format_interval(slide),
        format_interval(_WATERMARK_OFFSET % slide),
    )


def with_publish_watermark(messages: DataFrame, max_delay: timedelta) -> DataFrame:
    """Add a watermark that trails the latest publish time by ``max_delay``."""
    return _with_watermark(messages, shift_time("publish_time", -max_delay))


def with_heartbeat_watermark(messages: DataFrame) -> DataFrame:
    """Add a watermark that only ``Inbox`` heartbeats advance, so messages may arrive in any order."""
    return _with_watermark(
        messages, when(col("message_id").isNull(), col("publish_time"))
    )


def deliveries(decoded_df: DataFrame) -> DataFrame:
    """Filter out heartbeats, which have no message ID and fail decoding."""
    # Referencing ``reason`` prevents predicate pushdown below the watermark, which must see the heartbeats.
    return decoded_df.filter(col("reason").isNull() | col("message_id").isNotNull())


class Inbox:
    """A directory of message files, to which the producer adds heartbeats marking how far delivery is complete.

    A heartbeat (tick) is a message with only a publish time. Files are read oldest first, so regardless of
    rate limits, a heartbeat follows the messages written before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._folder.create()
        self.path = self._folder.path

    def deliver(self, messages: DataFrame) -> None:
        """Append messages as files that split evenly across tasks, regardless of how ``messages`` is partitioned."""
        messages.write.mode("append").option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).parquet(self.path)

    def advance(self, complete_until: datetime) -> None:
        """Signal that every message published at or before ``complete_until`` has been delivered."""
        self._tick(epoch_micros(complete_until))

    def close(self) -> None:
        """Signal the end of the stream, so that every window closes."""
        self._tick(END_OF_TIME)

    def replay(
        self, messages: DataFrame, num_slices: int, order_by: str = "publish_time"
    ) -> DataFrame:
        """Write captured messages in time slices, each followed by a heartbeat; stream about one per micro-batch.

        This limits a job's window state to about one slice instead of the whole capture.
        """
        spark = messages.sparkSession
        micros = unix_micros(order_by)
        quantiles = [i / num_slices for i in range(1, num_slices + 1)]
        upper_bounds = [
            *sorted(
                set(messages.agg(approx_percentile(micros, quantiles)).first()[0] or [])
            )[:-1],
            END_OF_TIME,
        ]
        staging_path = new_scratch_path(spark, "slices")
        slice_end = get(F.filter(lit(upper_bounds), lambda bound: bound >= micros), 0)
        messages.withColumn("slice", slice_end).write.partitionBy("slice").parquet(
            staging_path
        )
        cumulative_bytes = [self._folder.size()]
        for bound in upper_bounds:
            if Folder(
                spark, partition_path := f"{staging_path}/slice={bound}"
            ).exists():
                self.deliver(spark.read.schema(messages.schema).parquet(partition_path))
            self._tick(bound)
            cumulative_bytes.append(self._folder.size())
        max_slice_bytes = max(
            after - before for before, after in pairwise(cumulative_bytes)
        )
        return read_message_stream(
            spark, self.path, max_slice_bytes, dict(messages.dtypes)
        )

    def _tick(self, micros: int) -> None:
        file_name = f"tick-{uuid.uuid4().hex}.parquet"
        buffer = io.BytesIO()
        pq.write_table(
            pa.table({"publish_time": pa.array([micros], pa.timestamp("us", "UTC"))}),
            buffer,
        )
        # Modification times are coarse. Rewrite until the mtime changes, so the heartbeat sorts strictly
        # after all earlier files.
        mtimes: set[int] = set()
        while len(mtimes) < 2:
            time.sleep(0.002)
            self._folder.write_bytes(f"_{file_name}", buffer.getvalue())
            mtimes.add(self._folder.modified_at(f"_{file_name}"))
        self._folder.rename(f"_{file_name}", file_name)


def _with_watermark(messages: DataFrame, complete_until: Column) -> DataFrame:
    # Derive the watermark from ``complete_until``, then propagate it to the publish time via column metadata.
    watermark_time = coalesce(
        shift_time("complete_until", _WATERMARK_OFFSET), timestamp_micros(lit(0))
    )
    df = messages.withColumn("complete_until", complete_until).withColumn(
        "clock_time", watermark_time
    )
    df = df.withWatermark("clock_time", "0 seconds")
    shifted_publish_time = shift_time("publish_time", _WATERMARK_OFFSET).alias(
        "clock_time", metadata=df.schema["clock_time"].metadata
    )
    return df.select(*messages.columns, "complete_until", shifted_publish_time)
