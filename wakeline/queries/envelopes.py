"""Queries over the message bus and the dead-letter queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import dead_letters, ingest_audits
from wakeline.operators.envelopes import (
    decode,
    valid_envelopes,
    with_canonical_payloads,
)
from wakeline.operators.fault_clusters import fault_clusters, fault_patterns
from wakeline.plans.replay import replay_dead_letters
from wakeline.queries import RUN_TIME
from wakeline.schemas import EVENT_HEADER, RAW
from wakeline.session import materialize, new_scratch_path
from wakeline.sources.datasets import Dataset
from wakeline.sources.tables import Table


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid delivery into a typed envelope, applying defaults and ignoring unknown keys."""
    envelopes_df = with_canonical_payloads(
        valid_envelopes(decode(Dataset(spark, data_dir).bus_messages()))
    )
    envelopes_df = envelopes_df.withColumnsRenamed(
        {"payload_json": "payload", "payload_before_json": "payload_before"}
    )
    return envelopes_df.select(
        "message_id", *EVENT_HEADER, "payload", "payload_before", "schema_version"
    )


def canonical_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid delivery's payloads in the legacy format, which writes fractional numbers as doubles."""
    envelopes_df = with_canonical_payloads(
        valid_envelopes(decode(Dataset(spark, data_dir).bus_messages())), exact=False
    )
    return envelopes_df.select("message_id", "payload_json", "payload_before_json")


def envelope_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all schema violations per field, not just the first in each message, so producers know what to fix."""
    return ingest_audits.field_violations(Dataset(spark, data_dir).bus_messages())


def event_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's event time format, parsed timestamp, date as sent and UTC date."""
    return ingest_audits.event_times(Dataset(spark, data_dir).bus_messages())


def business_key_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that arrive with leading or trailing whitespace, and count their distinct variants."""
    return ingest_audits.padded_keys(Dataset(spark, data_dir).bus_messages())


def superseded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes dropped by the streaming deduplication window, and the event that supersedes each."""
    changes_df = ingest_audits.distinct_changes(Dataset(spark, data_dir).bus_messages())
    return ingest_audits.superseded(materialize(changes_df, "bus-changes"))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by day and error signature, for alerting and for choosing what to replay."""
    return dead_letters.triage(Dataset(spark, data_dir).dead_letters())


def dead_letter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dead letters by validation failure and error text similarity, returning one row per cluster."""
    patterns_df = fault_patterns(Dataset(spark, data_dir).dead_letters(spread=True))
    return fault_clusters(materialize(patterns_df, "fault-patterns"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters against a copy of the raw table, and return the outcome of each."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "replay")
    Table(spark, f"{work_dir}/raw", RAW).append(dataset.raw_events())
    return replay_dead_letters(
        dataset.dead_letters(),
        f"{work_dir}/raw",
        f"{work_dir}/dead-letters",
        run_time=RUN_TIME,
    )
