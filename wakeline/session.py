"""SparkSession setup and execution helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default Spark rejects the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile larger methods. Above this size Spark generates several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job has more stages than the default cache size of 100, and would recompile the decoder every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

WRITE_SETTINGS = {
    # Compresses JSON payloads to less than half their size under Snappy, at the same speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task opens its partitions' files sequentially, so parallelize even small writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}

# Target shuffle bytes per write task: large files on a cluster; locally, a large daily partition uses all cores.
CLUSTER_TASK_BYTES = "256m"
LOCAL_TASK_BYTES = "16m"

# Reference counts per (session, setting): the number of active contexts using a value set by ``preferring``.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wakeline").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values set explicitly on the session.

    Contexts may overlap across threads; a setting is unset when the last context using it exits.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def table_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the table write settings."""
    task_bytes = LOCAL_TASK_BYTES if is_local(spark) else CLUSTER_TASK_BYTES
    return preferring(
        spark,
        WRITE_SETTINGS
        | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes},
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wakeline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed from their lineage."""
    # Without this, AQE would neither coalesce nor split the partitions of a cached shuffle.
    with preferring(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All run with the table write settings, so that no query plan depends on the timing of another action's write.
    """
    with table_write_settings(spark), ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
