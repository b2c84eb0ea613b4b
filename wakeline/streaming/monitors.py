"""Streaming monitors for the message bus. Each writes one JSON record per window when the window closes.

All require messages that carry a watermark (see ``wakeline.sources.bus``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    octet_length,
    when,
)

from wakeline.functions.times import HOUR, lag_minutes
from wakeline.operators.envelopes import decode, valid_envelopes
from wakeline.operators.freshness import MAX_LAG_MINUTES
from wakeline.operators.ingest_audits import COUNTERS, ingest_counters
from wakeline.operators.versions import DEDUP_WINDOW
from wakeline.sources.bus import deliveries, from_watermark_time, publish_window
from wakeline.streaming.runner import StreamingJob

FRESHNESS = {
    "window_end": "timestamp",
    "row_count": "bigint",
    "p95_minutes": "bigint",
    "stale": "boolean",
    "threshold": "bigint",
    "kind": "string",
}
TRAFFIC = {
    "window_start": "timestamp",
    "deliveries": "bigint",
    "body_bytes": "bigint",
    "redeliveries": "bigint",
    "rejected": "bigint",
    "reject_rate": "double",
}
WINDOW_COUNTERS = {"window_start": "timestamp"} | dict.fromkeys(COUNTERS, "bigint")

MEASUREMENT = "freshness"
STALE_ALERT = "stale_pipeline"


def monitor_freshness(
    job: StreamingJob,
    messages: DataFrame,
    path: str,
    *,
    window: timedelta = HOUR,
    slide: timedelta = timedelta(minutes=10),
    max_lag_minutes: int = MAX_LAG_MINUTES,
) -> StreamingJob:
    """Record p95 lag over a sliding publish-time ``window`` that advances every ``slide``.

    Records go to ``<path>/kind=freshness``, and one alert per stale window to ``<path>/kind=stale_pipeline``.
    """
    p95 = approx_percentile(lag_minutes("publish_time"), 0.95)
    window_metrics = (
        valid_envelopes(decode(messages))
        .groupBy(publish_window(window, slide))
        .agg(count("*").alias("row_count"), p95.alias("p95_minutes"))
    )
    is_stale = col("p95_minutes") > max_lag_minutes
    kinds = array_compact(array(lit(MEASUREMENT), when(is_stale, STALE_ALERT)))
    status_columns = {
        "window_end": from_watermark_time("window.end"),
        "stale": is_stale,
        "threshold": lit(max_lag_minutes),
    }
    records = window_metrics.withColumns(status_columns).withColumn(
        "kind", explode(kinds)
    )
    return job.append_records("freshness", records.select(*FRESHNESS), path, "kind")


def monitor_traffic(
    job: StreamingJob,
    messages: DataFrame,
    path: str,
    *,
    window: timedelta = DEDUP_WINDOW,
) -> StreamingJob:
    """Record deliveries, bytes, redeliveries and the reject rate per publish-time window."""
    decoded = deliveries(
        decode(messages.withColumn("body_bytes", octet_length("body")))
    )
    # Structured Streaming does not support exact distinct counts, so aggregate per message first.
    message_metrics = decoded.groupBy(publish_window(window), "message_id").agg(
        count("*").alias("deliveries"),
        F.sum("body_bytes").alias("body_bytes"),
        count("reason").alias("rejected"),
    )
    window_metrics = message_metrics.groupBy("window").agg(
        *(F.sum(name).alias(name) for name in ("deliveries", "body_bytes", "rejected")),
        (F.sum("deliveries") - count("*")).alias("redeliveries"),
        (F.sum("rejected") / F.sum("deliveries")).alias("reject_rate"),
    )
    records = window_metrics.withColumn(
        "window_start", from_watermark_time("window.start")
    )
    return job.append_records("traffic", records.select(*TRAFFIC), path)


def monitor_ingest(
    job: StreamingJob,
    messages: DataFrame,
    path: str,
    *,
    window: timedelta = DEDUP_WINDOW,
) -> StreamingJob:
    """Record the ingest counters per window.

    The ingest job's own metrics reset on each run and may double-count a retried task.
    These records are exact.
    """
    decoded = deliveries(decode(messages)).withColumn("window", publish_window(window))
    counters = ingest_counters(decoded, ["business_key"], per=["window"])
    records = counters.withColumn("window_start", from_watermark_time("window.start"))
    return job.append_records("counters", records.select(*WINDOW_COUNTERS), path)
