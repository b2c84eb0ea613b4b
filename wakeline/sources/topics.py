"""Sinks for dead letters and alerts: a directory of JSON records, or a topic for downstream consumers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from wakeline.schemas import to_ddl
from wakeline.sources.folders import Folder
from wakeline.sources.records import (
    JSON_OPTIONS,
    append_load,
    append_records,
    empty_dataframe,
)

DEAD_LETTER_TOPIC = "cdc-events-dlq"
ALERT_TOPIC = "cdc-validation-alerts"

RECORD = {"topic": "string", "key": "binary", "value": "binary"}


@dataclass(frozen=True)
class KafkaTopic:
    """An at-least-once Kafka sink. Requires Spark's Kafka connector.

    A retried write may produce duplicates, which consumers can identify by key.
    """

    name: str
    servers: str

    def send(self, records: DataFrame, load_id: str | None) -> None:
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()


@dataclass(frozen=True)
class StoredTopic:
    """An exactly-once sink that writes topic records to Parquet instead of a broker. Topics may share a ``path``."""

    name: str
    path: str

    def send(self, records: DataFrame, load_id: str | None) -> None:
        append_load(
            Folder(records.sparkSession, self.path), records.write.parquet, load_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not Folder(spark, self.path).exists():
            return empty_dataframe(spark, RECORD)
        return (
            spark.read.schema(to_ddl(RECORD))
            .parquet(self.path)
            .filter(col("topic") == self.name)
            .select(*RECORD)
        )


FailureOutput = str | KafkaTopic | StoredTopic


def send_letters(
    dead_letters: DataFrame, sink: FailureOutput, load_id: str | None = None
) -> None:
    """Write dead letters. On a topic, the key is ``letter_id`` and the value has ``raw``, ``error`` and ``ts``."""
    value = struct(
        col("raw_text").alias("raw"),
        col("error_text").alias("error"),
        col("failed_at").alias("ts"),
    )
    _send(dead_letters, sink, col("letter_id"), to_json(value, JSON_OPTIONS), load_id)


def send_alerts(alerts: DataFrame, sink: FailureOutput) -> None:
    """Write validation alerts. On a topic, the key is ``request_id`` and the value is the alert's ``message``."""
    _send(alerts, sink, col("request_id"), col("message"), None)


def _send(
    df: DataFrame, sink: FailureOutput, key: Column, value: Column, load_id: str | None
) -> None:
    if isinstance(sink, str):
        append_records(df, sink, load_id)
    else:
        columns = (
            lit(sink.name),
            key.cast("string").cast("binary"),
            value.cast("binary"),
        )
        sink.send(df.select(*columns).toDF(*RECORD), load_id)
