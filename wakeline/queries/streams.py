"""Streaming jobs that run to completion over a captured dataset."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    substring_index,
    xxhash64,
)

from wakeline.functions.times import MICROSECOND, instant
from wakeline.operators import dead_letters, ingest_audits
from wakeline.operators.bronze import load_profile
from wakeline.operators.envelopes import decode
from wakeline.plans.backfill import backfill, reload_days
from wakeline.plans.checks import validate, validate_requests
from wakeline.plans.compaction import compact
from wakeline.plans.incremental import OrdersMart
from wakeline.plans.warehouse import Warehouse
from wakeline.queries import RUN_TIME
from wakeline.queries.backfills import OUTAGE_DAYS, restore_raw_and_exports
from wakeline.queries.models import arrived_before
from wakeline.schemas import RAW, RAW_EVENT, REJECTED_RECORD
from wakeline.session import run_together, new_scratch_path
from wakeline.sources.bus import Inbox, with_heartbeat_watermark, read_message_stream
from wakeline.sources.datasets import Dataset
from wakeline.sources.exports import read_export_stream, write_exports
from wakeline.sources.folders import MAX_BATCH_BYTES
from wakeline.sources.records import read_records, parse_json_column
from wakeline.sources.tables import Table
from wakeline.sources.topics import (
    ALERT_TOPIC,
    DEAD_LETTER_TOPIC,
    FailureOutput,
    StoredTopic,
)
from wakeline.streaming import deduplication, models, monitors
from wakeline.streaming.ingest import (
    ingest_exports,
    ingest_messages,
    route_dead_letters,
)
from wakeline.streaming.runner import StreamingJob

log = logging.getLogger(__name__)

# Default times at which jobs are stopped and restarted.
INGEST_STOP = datetime(2026, 4, 2, 12, 5, tzinfo=UTC)
GOLD_STOPS = (datetime(2026, 3, 12, tzinfo=UTC), datetime(2026, 3, 22, tzinfo=UTC))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bus messages into an empty raw table and return it: the latest event per key and publish window."""
    work_dir = new_scratch_path(spark, "ingest")
    _ingest(_replay_bus(Dataset(spark, data_dir), work_dir), work_dir)
    return Table(spark, f"{work_dir}/raw", RAW).read().select(*RAW_EVENT)


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = INGEST_STOP
) -> DataFrame:
    """Ingest up to ``stop_at``, restart for the rest, then restart with no new data; return both sinks' row counts."""
    work_dir = new_scratch_path(spark, "ingest")
    messages = Dataset(spark, data_dir).bus_messages()
    inbox = Inbox(spark, f"{work_dir}/inbox")
    is_before_stop = col("publish_time") < instant(stop_at)

    def run_ingest() -> None:
        _ingest(
            with_heartbeat_watermark(read_message_stream(spark, inbox.path)), work_dir
        )

    inbox.deliver(messages.filter(is_before_stop))
    inbox.advance(stop_at - MICROSECOND)
    run_ingest()
    inbox.deliver(messages.filter(~is_before_stop))
    inbox.close()
    run_ingest()
    run_ingest()

    raw_df = Table(spark, f"{work_dir}/raw", RAW).read()
    rejected_df = read_records(spark, f"{work_dir}/dead-letters", REJECTED_RECORD)
    output_df = raw_df.select(
        lit("raw").alias("sink"), "event_date", col("source_table").alias("label")
    ).unionByName(
        rejected_df.select(
            lit("dead_letter").alias("sink"), col("reason").alias("label")
        ),
        allowMissingColumns=True,
    )
    return output_df.groupBy("sink", "event_date", "label").agg(
        count("*").alias("row_count")
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid bus messages to the dead-letter sink and return the records read back from it."""
    work_dir = new_scratch_path(spark, "dead-letters")
    route_dead_letters(
        _create_job(work_dir),
        Dataset(spark, data_dir).bus_stream(),
        f"{work_dir}/dead-letters",
        RUN_TIME,
    ).wait()
    rejected_df = read_records(spark, f"{work_dir}/dead-letters", REJECTED_RECORD)
    return rejected_df.select(
        col("letter_id").alias("message_id"), "raw_text", "reason"
    )


def ingest_failure_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bus messages and triage the resulting dead letters into one row per failure signature, with a sample."""
    work_dir = new_scratch_path(spark, "ingest")
    _ingest(_replay_bus(Dataset(spark, data_dir), work_dir), work_dir)
    rejected_df = read_records(spark, f"{work_dir}/dead-letters", REJECTED_RECORD)
    return dead_letters.with_sample_dead_letters(
        dead_letters.triage(rejected_df), rejected_df
    ).select(
        "signature",
        "letter_count",
        "distinct_texts",
        "first_letter_id",
        "first_raw_text",
        "first_error_text",
    )


def failure_topics_publish(
    spark: SparkSession,
    data_dir: str,
    dead_letter_topic: str = DEAD_LETTER_TOPIC,
    alert_topic: str = ALERT_TOPIC,
) -> DataFrame:
    """Ingest and validate with topics as failure sinks, and return the records as a consumer would read them."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "topics")
    dead_letter_sink = StoredTopic(dead_letter_topic, f"{work_dir}/letters")
    alert_sink = StoredTopic(alert_topic, f"{work_dir}/alerts")
    run_together(
        spark,
        lambda: _ingest(_replay_bus(dataset, work_dir), work_dir, dead_letter_sink),
        lambda: validate_requests(
            dataset.validation_requests(), dataset.raw_events(), alert_sink
        ),
    )
    string_cols = (
        col(name).cast("string").alias(f"record_{name}") for name in ("key", "value")
    )
    records = (
        dead_letter_sink.read(spark)
        .union(alert_sink.read(spark))
        .select("topic", *string_cols)
    )
    metric_fields = dict.fromkeys(
        ("deviation_pct", "duplicate_count", "p95_minutes"), "double"
    )
    return parse_json_column(
        records,
        "record_value",
        dict.fromkeys(("raw", "error", "kind"), "string") | metric_fields,
    ).select(
        *records.columns,
        coalesce("kind", substring_index("error", ":", 1)).alias("label"),
        col("raw").alias("raw_text"),
        coalesce(*metric_fields).alias("observed"),
    )


def stream_event_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by event ID, dropping resends within ten minutes, and return the remaining messages."""
    work_dir = new_scratch_path(spark, "first-sends")
    messages = _replay_bus(Dataset(spark, data_dir), work_dir)
    deduplication.drop_resends(
        _create_job(work_dir), messages, f"{work_dir}/events", run_time=RUN_TIME
    ).wait()
    deduplicated_df = deduplication.DeduplicationResult(
        spark, f"{work_dir}/events"
    ).read()
    return deduplicated_df.select(
        "message_id",
        "publish_time",
        "event_id",
        "event_timestamp",
        "business_key",
        "copies",
    )


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per key and event-time window, with on-time and late message counts."""
    work_dir = new_scratch_path(spark, "event-time")
    job = _create_job(work_dir)
    messages = _replay_bus(Dataset(spark, data_dir), work_dir)
    deduplication.resolve_by_event_time(
        job, messages, f"{work_dir}/winners", f"{work_dir}/late", run_time=RUN_TIME
    ).wait()
    latest_df = Table(
        spark, f"{work_dir}/winners", deduplication.WINDOW_LATEST_EVENTS
    ).read()
    return deduplication.summarize_windows(
        latest_df, read_records(spark, f"{work_dir}/late", deduplication.LATE_EVENT)
    )


def stream_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive, half before a restart and half after, and profile the raw table."""
    work_dir = new_scratch_path(spark, "export-folder")
    lines = Dataset(spark, data_dir).export_lines()
    in_first_batch = xxhash64("file_name") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        stream = read_export_stream(
            spark, write_exports(lines.filter(batch_filter), f"{work_dir}/exports")
        )
        ingest_exports(
            _create_job(work_dir),
            stream,
            f"{work_dir}/raw",
            f"{work_dir}/errors",
            run_time=RUN_TIME,
        ).wait()
    return (
        Table(spark, f"{work_dir}/raw", RAW)
        .read()
        .groupBy("event_date", "source_table", "operation")
        .agg(
            count("*").alias("row_count"),
            count_distinct("business_key").alias("key_count"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table into bronze, including late events, and profile the bronze table."""
    work_dir = new_scratch_path(spark, "warehouse")
    bronze = Warehouse(spark, work_dir).bronze
    models.append_bronze(
        _create_job(work_dir),
        Dataset(spark, data_dir).raw_stream(),
        bronze,
        run_time=RUN_TIME,
    ).wait()
    return load_profile(bronze.read())


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap silver from the raw table, upsert the bus stream into it, and return the current orders."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "mart")
    mart = OrdersMart(spark, work_dir)
    messages = dataset.bus_stream()
    mart.merge(dataset.raw_events())
    models.upsert_orders(
        _create_job(work_dir),
        messages,
        mart,
        f"{work_dir}/dead-letters",
        run_time=RUN_TIME,
    ).wait()
    return mart.current_orders().select(
        "business_key", "operation", "effective_at", "event_id", "region", "amount"
    )


def stream_gold_daily(
    spark: SparkSession, data_dir: str, stop_times: Sequence[datetime] = GOLD_STOPS
) -> DataFrame:
    """Incrementally update the daily mart as the raw table grows, restarting at ``stop_times``; return the mart."""
    work_dir = new_scratch_path(spark, "mart")
    pending_df = Dataset(spark, data_dir).raw_events()
    raw = Table(spark, f"{work_dir}/raw", RAW)
    mart = OrdersMart(spark, work_dir)
    for has_arrived in (*map(arrived_before, stop_times), lit(True)):
        raw.append(pending_df.filter(has_arrived))
        pending_df = pending_df.filter(~has_arrived)
        models.sync_from_raw(
            _create_job(work_dir), raw, None, mart, run_time=RUN_TIME
        ).wait()
    return mart.gold.read().drop("gold_loaded_at", "priced_count")


def reload_to_gold(
    spark: SparkSession, data_dir: str, days: Collection[date] = OUTAGE_DAYS
) -> DataFrame:
    """Reload ``days`` after an outage and compact, syncing all layers from raw at each step; profile the layers."""
    work_dir = new_scratch_path(spark, "lakehouse")
    raw, pattern = restore_raw_and_exports(Dataset(spark, data_dir), work_dir)
    bronze = Warehouse(spark, work_dir).bronze
    mart = OrdersMart(spark, work_dir)

    def sync_layers() -> None:
        models.sync_from_raw(
            _create_job(work_dir), raw, bronze, mart, run_time=RUN_TIME
        ).wait()

    sync_layers()
    reload_days(spark, pattern, raw.path, f"{work_dir}/errors", days, run_time=RUN_TIME)
    sync_layers()
    compact(raw)
    sync_layers()

    def count_rows(
        layer: str, df: DataFrame, date_col: str, label_col: str
    ) -> DataFrame:
        return (
            df.groupBy(date_col, label_col).count().select(lit(layer), "*", lit(None))
        )

    return (
        mart.gold.read()
        .select(lit("gold"), "order_date", "region", "order_count", "total_amount")
        .union(
            count_rows("silver", mart.current_orders(), "effective_date", "operation")
        )
        .union(count_rows("bronze", bronze.read(), "event_date", "source_table"))
        .toDF("layer", "table_day", "label", "row_count", "total_amount")
    )


def stream_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p95 bus lag over one-hour windows sliding every ten minutes. Stale windows trigger alerts."""
    work_dir = new_scratch_path(spark, "monitor")
    monitors.monitor_freshness(
        _create_job(work_dir),
        _replay_bus(Dataset(spark, data_dir), work_dir),
        f"{work_dir}/records",
    ).wait()
    records = read_records(spark, f"{work_dir}/records", monitors.FRESHNESS)
    return records.filter(col("kind") == monitors.MEASUREMENT).drop("threshold", "kind")


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus throughput, redelivery count and reject rate per ten-minute window."""
    work_dir = new_scratch_path(spark, "monitor")
    monitors.monitor_traffic(
        _create_job(work_dir),
        _replay_bus(Dataset(spark, data_dir), work_dir),
        f"{work_dir}/records",
    ).wait()
    return read_records(spark, f"{work_dir}/records", monitors.TRAFFIC)


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five ingest counters for streaming all bus messages and for backfilling the full export."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "monitor")
    monitors.monitor_ingest(
        _create_job(work_dir), _replay_bus(dataset, work_dir), f"{work_dir}/records"
    ).wait()
    stream_counters = read_records(
        spark, f"{work_dir}/records", monitors.WINDOW_COUNTERS
    ).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ingest_audits.COUNTERS)
    )
    backfill_counters = ingest_audits.ingest_counters(
        decode(dataset.export_lines()), ["business_key"]
    )
    return stream_counters.select(lit("stream").alias("job"), "*").union(
        backfill_counters.select(lit("backfill"), "*")
    )


def changes_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and stream into one raw table concurrently, validate it, build the models, and return gold."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "lakehouse")
    raw, pattern = restore_raw_and_exports(dataset, work_dir)
    run_together(
        spark,
        lambda: backfill(
            spark, pattern, raw.path, f"{work_dir}/errors", run_time=RUN_TIME
        ),
        lambda: _ingest(_replay_bus(dataset, work_dir), work_dir),
    )
    events = raw.read()
    warehouse = Warehouse(spark, work_dir)
    run_together(
        spark,
        lambda: validate(events, f"{work_dir}/alerts", now=RUN_TIME),
        lambda: warehouse.run(events, run_time=RUN_TIME),
    )
    return warehouse.gold.read().drop("gold_loaded_at")


def _create_job(work_dir: str) -> StreamingJob:
    return StreamingJob(f"{work_dir}/checkpoints")


def _replay_bus(dataset: Dataset, work_dir: str) -> DataFrame:
    """Replay the captured messages as a stream whose final heartbeat closes every window.

    A capture larger than one micro-batch is replayed in publish-time order, so that windows close incrementally.
    """
    inbox = Inbox(dataset.spark, f"{work_dir}/inbox")
    num_slices = dataset.size_of("bus_messages") // MAX_BATCH_BYTES + 1
    if num_slices > 1:
        return with_heartbeat_watermark(
            inbox.replay(dataset.bus_messages(), num_slices)
        )
    inbox.close()
    return with_heartbeat_watermark(
        dataset.bus_stream(paced=False).union(
            read_message_stream(dataset.spark, inbox.path)
        )
    )


def _ingest(
    messages: DataFrame, work_dir: str, failure_sink: FailureOutput | None = None
) -> None:
    failure_sink = failure_sink or f"{work_dir}/dead-letters"
    totals = ingest_messages(
        _create_job(work_dir),
        messages,
        f"{work_dir}/raw",
        failure_sink,
        run_time=RUN_TIME,
    ).wait()
    log.info("ingested: %s", {name: totals[name] for name in ingest_audits.COUNTERS})
