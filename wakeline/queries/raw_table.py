"""Raw table writes, maintenance and event audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    pmod,
    xxhash64,
)

from wakeline.functions.times import utc_date
from wakeline.operators import payloads, raw_audits
from wakeline.operators.versions import ROW_KEY, first_arrivals
from wakeline.operators.volume import daily_duplicate_check
from wakeline.plans.compaction import compact, file_statistics
from wakeline.plans.repairs import drop_redeliveries
from wakeline.schemas import RAW, RAW_EVENT
from wakeline.session import cached, new_scratch_path, get_shuffle_partitions
from wakeline.sources.datasets import Dataset
from wakeline.sources.tables import Table


def raw_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw events partitioned by UTC date and clustered by table and key, then profile the stored table."""
    raw_table = Table(spark, new_scratch_path(spark, "raw"), RAW)
    raw_table.append(Dataset(spark, data_dir).raw_events())
    return raw_audits.table_profile(raw_table.read())


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw events as simulated daily loads, compact them, and report row and file counts per partition."""
    raw_table = Table(spark, new_scratch_path(spark, "raw"), RAW)
    _append_as_daily_loads(raw_table, Dataset(spark, data_dir).raw_events())
    before_df = file_statistics(raw_table).select(
        "event_date", col("files").alias("files_before")
    )
    compact(raw_table)
    after_df = file_statistics(raw_table).select(
        "event_date", col("files").alias("files_after")
    )
    counts_df = (
        raw_table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*ROW_KEY).alias("key_count"),
            count_distinct(utc_date("ingested_at")).alias("load_days"),
        )
    )
    return counts_df.join(before_df, "event_date").join(after_df, "event_date")


def raw_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered events from a raw table copy; count each day's rows before and after, and its reused IDs."""
    raw_table = Table(spark, new_scratch_path(spark, "raw"), RAW)
    raw_table.append(Dataset(spark, data_dir).raw_events())
    before_df = (
        raw_table.read().groupBy("event_date").agg(count("*").alias("rows_before"))
    )
    drop_redeliveries(raw_table)
    return before_df.join(daily_duplicate_check(raw_table.read()), "event_date").select(
        *before_df.columns,
        col("row_count").alias("rows_after"),
        col("duplicate_count").alias("reused_ids"),
    )


def event_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event ID, returning the first ingested row unchanged along with the ID's row count."""
    return first_arrivals(Dataset(spark, data_dir).raw_events()).select(
        *RAW_EVENT, "copies"
    )


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs reused for different changes, where deduplicating by ID would lose data."""
    return raw_audits.reused_event_ids(Dataset(spark, data_dir).raw_events())


def cross_table_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that appear in more than one source table."""
    return raw_audits.shared_keys(Dataset(spark, data_dir).raw_events())


def partition_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's local date with the UTC date that partitions the table."""
    return raw_audits.partition_date_shifts(Dataset(spark, data_dir).raw_events())


def operation_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts, updates and deletes that occur in an invalid sequence."""
    return raw_audits.sequence_anomalies(Dataset(spark, data_dir).raw_events())


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find before images that differ from the previous event's after image, which suggests missing changes."""
    return raw_audits.broken_before_images(Dataset(spark, data_dir).raw_events())


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often changes arrive after a newer change for the same key, and how far behind they are."""
    return raw_audits.late_arrivals(Dataset(spark, data_dir).raw_events())


def payload_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often updates change each source column."""
    return payloads.field_changes(Dataset(spark, data_dir).raw_events(spread=True))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload fields and types per source table and schema version, and when each was observed."""
    return payloads.observed_schema(Dataset(spark, data_dir).raw_events(spread=True))


def _append_as_daily_loads(raw_table: Table, df: DataFrame) -> None:
    """Append events so that each file holds a single ingestion date, using one shuffle instead of one job per day.

    Each ingestion date gets dedicated write tasks, in proportion to its row count.
    """
    df = df.withColumn("load_day", utc_date("ingested_at"))
    load_day_window = Window.orderBy("load_day")
    row_share = col("count") / F.sum("count").over(Window.partitionBy())
    tasks_df = (
        df.groupBy("load_day")
        .count()
        .withColumn("tasks", ceil(row_share * get_shuffle_partitions(raw_table.spark)))
    )
    # There is only one row per day, so the unpartitioned window and the broadcast both stay small.
    with cached(
        tasks_df.withColumn("tasks_so_far", F.sum("tasks").over(load_day_window))
    ) as tasks_df:
        task_count = tasks_df.agg(F.max("tasks_so_far")).first()[0] or 1
        partition_id = (
            col("tasks_so_far") - 1 - pmod(xxhash64("position"), col("tasks"))
        )
        joined_df = df.withColumn("position", col("_metadata.row_index")).join(
            broadcast(tasks_df), "load_day"
        )
        raw_table.append(
            joined_df.repartitionById(task_count, partition_id.cast("int")),
            gathered=True,
        )
