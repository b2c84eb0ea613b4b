"""Shared helpers for corpus jobs: materialized intermediate results, model broadcasts and column expressions."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wakeline.session import materialize, preferring

_STEP_SETTINGS = {
    # A step's shuffle files are never read again once its result is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split a hot join key even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep text batches small: they are held off-heap by the JVM and copied into each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its shuffle files.

    Call this on an aggregate before joining it back to its source. It is then broadcast if its files are small;
    otherwise AQE splits the join's hot keys, which it cannot do when the aggregation runs in the same stage.
    """
    with preferring(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, purpose)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class, which executors cannot import."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


@dataclass
class _Pickled:
    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def row_key() -> Column:
    """Return a non-null document key that tolerates null or reused ids. Only duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
