"""Tests for session config, the shared checkpoint directory, record appends and recovery from executor loss."""

from functools import partial

import pytest

from tests.support import make_envelope, collect_sorted_tuples
from wakeline import session
from wakeline.plans import backfill
from wakeline.schemas import REJECTED_RECORD
from wakeline.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    preferring,
    run_together,
    new_scratch_path,
)
from wakeline.sources.records import append_records, read_records

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        preferring(spark, {CONFIG_KEY: "7", "spark.sql.shuffle.partitions": "99"})
        for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert (
            spark.conf.get(CONFIG_KEY),
            spark.conf.get("spark.sql.shuffle.partitions"),
        ) == ("7", "8")
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_materialize_writes_to_configured_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_DIR_KEY: str(tmp_path)}.get)
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(spark, "anything")


def test_concurrent_jobs_can_append_records_to_same_directory(spark, tmp_path):
    run_together(
        spark,
        *(
            partial(append_records, spark.range(n, n + 1), str(tmp_path))
            for n in range(6)
        ),
    )
    assert collect_sorted_tuples(
        read_records(spark, str(tmp_path), {"id": "bigint"})
    ) == [(n,) for n in range(6)]


def test_append_records_is_idempotent_for_named_batch(
    spark, tmp_path, crash_before_publishing
):
    write_batch = partial(append_records, spark.range(2), str(tmp_path), "batch-1")
    with crash_before_publishing():
        write_batch()
    write_batch()
    write_batch()
    assert collect_sorted_tuples(
        read_records(spark, str(tmp_path), {"id": "bigint"})
    ) == [(0,), (1,)]


def test_backfill_recovers_from_lost_cache_and_shuffle_files(
    spark, monkeypatch, tmp_path, raw_table
):
    def run_with_executor_loss(spark, populate_cache, *write_jobs):
        populate_cache()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        (cached_rdd_id,) = spark.sparkContext._jsc.getPersistentRDDs()
        spark_env.blockManager().master().removeRdd(cached_rdd_id, True)
        return session.run_together(spark, populate_cache, *write_jobs)

    for i in range(3):
        (tmp_path / f"{i}.jsonl").write_text(
            f"{make_envelope(event_id=str(i))}\n\n" * 50
        )
    monkeypatch.setattr(backfill, "run_together", run_with_executor_loss)
    backfill.backfill(
        spark, f"{tmp_path}/*.jsonl", raw_table.path, f"{tmp_path}/errors"
    )
    assert collect_sorted_tuples(raw_table.read(), "event_id") == [("2",)]
    assert read_records(spark, f"{tmp_path}/errors", REJECTED_RECORD).count() == 150
