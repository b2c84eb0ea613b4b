"""Tests for partitioned tables: layout, atomic writes, concurrent writers and compaction."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import at, event, make_events_df, collect_sorted_tuples
from wakeline.plans.compaction import compact, file_statistics
from wakeline.schemas import RAW, RAW_EVENT
from wakeline.session import run_together
from wakeline.sources.folders import Folder
from wakeline.sources.tables import ConcurrentWriteError, SchemaError, Table

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def list_data_files(table):
    return [
        file
        for folder in table.folders()
        for file in sorted(Path(folder).glob("*.parquet"))
    ]


def keys(df):
    return [key for (key,) in collect_sorted_tuples(df, "business_key")]


def test_table_is_empty_before_first_write(raw_table):
    assert raw_table.read().dtypes == list(RAW.columns.items())
    assert raw_table.read().isEmpty()


def test_rows_are_partitioned_by_utc_day_and_clustered(spark, raw_table):
    rows = [
        event(key, "03-02 23:59", source_table=table, partition_date=TUESDAY)
        for key in "cab"
        for table in "ts"
    ]
    raw_table.append(make_events_df(spark, rows).coalesce(1))
    (file,) = list_data_files(raw_table)
    arrow_table = pq.ParquetFile(file).read()
    assert file.parent.name == "event_date=2026-03-02"
    assert arrow_table.column_names == list(RAW_EVENT)
    assert [
        row["source_table"] + row["business_key"] for row in arrow_table.to_pylist()
    ] == ["sa", "sb", "sc", "ta", "tb", "tc"]


def test_calendar_boundary_dates_round_trip(spark, raw_table):
    events_df = make_events_df(
        spark,
        [
            event("k", at(f"{day} 00:00"))
            for day in ("0001-01-01", "1582-10-10", "9999-12-31")
        ],
    )
    raw_table.append(events_df)
    assert collect_sorted_tuples(raw_table.read()) == collect_sorted_tuples(events_df)
    assert raw_table.read([date.min]).count() == 1


def test_single_day_read_prunes_other_partitions(spark, raw_table):
    raw_table.append(
        make_events_df(spark, [event("a", "03-02 10:00"), event("b", "03-03 10:00")])
    )
    list_data_files(raw_table)[1].write_text("damage made up for the test")
    assert keys(raw_table.read([MONDAY])) == ["a"]
    assert keys(raw_table.read().filter(col("event_date") == MONDAY)) == ["a"]


def test_replace_clears_partitions_without_new_rows_and_preserves_reader_snapshots(
    spark, raw_table
):
    raw_table.append(
        make_events_df(
            spark, [event(key, f"03-0{day} 10:00") for key, day in zip("abc", "234")]
        )
    )
    snapshot_df = raw_table.read()
    raw_table.replace(
        make_events_df(spark, [event("new", "03-02 11:00")]), [MONDAY, TUESDAY]
    )
    assert keys(raw_table.read()) == ["c", "new"]
    assert keys(snapshot_df) == ["a", "b", "c"]
    assert raw_table.unused_folders() == raw_table.folders(
        [MONDAY, TUESDAY], raw_table.manifest(1)
    )


def test_commit_moves_no_data_and_orphaned_write_is_listed_as_unused(
    spark, raw_table, crash_before_publishing
):
    with crash_before_publishing():
        raw_table.append(make_events_df(spark, [event("abandoned")]))
    (orphaned_dir,) = raw_table.unused_folders()
    raw_table.append(make_events_df(spark, [event("kept")]))
    (committed_dir,) = raw_table.folders()
    assert Path(orphaned_dir).parents[1] == Path(committed_dir).parents[1]
    assert (keys(spark.read.parquet(orphaned_dir)), raw_table.unused_folders()) == (
        ["abandoned"],
        [orphaned_dir],
    )


def test_direct_parquet_read_fails_instead_of_returning_replaced_rows(spark, raw_table):
    for key in ("old", "new"):
        raw_table.replace(make_events_df(spark, [event(key)]))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(raw_table.path)


def test_changes_distinguish_appends_from_overwrites_and_ignore_compactions(
    spark, raw_table
):
    for key in "ab":
        raw_table.append(make_events_df(spark, [event(key), event(key, "03-03 10:00")]))
    compact(raw_table)
    raw_table.replace(None, [TUESDAY])
    appended_manifest, overwritten_partitions = raw_table.changes(
        1, raw_table.manifest()
    )
    assert collect_sorted_tuples(
        raw_table.read(at=appended_manifest), "business_key", "event_date"
    ) == [("b", MONDAY)]
    assert overwritten_partitions == {"2026-03-03"}


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_rows_with_null_required_columns_are_quarantined(spark, raw_table, write):
    rows = [
        event("", event_id=""),
        event(business_key=None),
        event(event_timestamp=None, partition_date=None),
    ]
    write(raw_table, make_events_df(spark, rows))
    assert keys(raw_table.read()) == [""]
    assert collect_sorted_tuples(
        raw_table.read_refused(), "event_date", "missing_columns", "operation"
    ) == [
        (None, "event_timestamp,partition_date", "update"),
        (MONDAY, "business_key", "update"),
    ]


def test_missing_column_or_type_mismatch_fails_entire_write(spark, raw_table):
    events_df = make_events_df(spark, [event()])
    for invalid_df in (
        events_df.drop("schema_version"),
        events_df.withColumn("schema_version", lit("1")),
    ):
        with pytest.raises(SchemaError, match="schema_version bigint"):
            raw_table.append(invalid_df)
    assert raw_table.manifest().version == 0


def test_replace_raises_on_rows_outside_target_partitions(spark, raw_table):
    with pytest.raises(ValueError, match="2026-03-02"):
        raw_table.replace(make_events_df(spark, [event()]), [TUESDAY])
    assert raw_table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, raw_table):
    events_df = make_events_df(spark, [event("a"), event("b", "03-03 10:00")])
    raw_table.append(events_df)
    with pytest.raises(Exception, match="task lost"):
        raw_table.replace(
            events_df.withColumn(
                "event_id",
                when(col("business_key") == "b", raise_error("task lost")).otherwise(
                    "x"
                ),
            )
        )
    assert collect_sorted_tuples(raw_table.read()) == collect_sorted_tuples(events_df)


def test_concurrent_appends_all_commit(spark, raw_table):
    run_together(
        spark,
        *(
            partial(raw_table.append, make_events_df(spark, [event(key)]))
            for key in "abcdef"
        ),
    )
    assert keys(raw_table.read()) == list("abcdef")


def test_append_retries_with_next_version_on_commit_conflict(
    spark, raw_table, monkeypatch
):
    def rename_after_concurrent_commit(folder, name, new_name):
        monkeypatch.undo()
        Table(spark, raw_table.path, RAW).append(
            make_events_df(spark, [event("rival")])
        )
        folder.rename_unless_taken(name, new_name)

    monkeypatch.setattr(Folder, "rename_unless_taken", rename_after_concurrent_commit)
    raw_table.append(make_events_df(spark, [event("ours")]))
    assert (raw_table.manifest().version, keys(raw_table.read())) == (
        2,
        ["ours", "rival"],
    )


def test_replace_raises_instead_of_dropping_concurrently_appended_rows(
    spark, raw_table
):
    raw_table.append(make_events_df(spark, [event("a")]))
    base_manifest = raw_table.manifest()
    raw_table.append(make_events_df(spark, [event("b")]))
    with pytest.raises(ConcurrentWriteError):
        raw_table.replace(
            raw_table.read(at=base_manifest), [MONDAY], based_on=base_manifest
        )
    assert keys(raw_table.read()) == ["a", "b"]


@pytest.fixture
def fragmented(spark, raw_table):
    for batch in range(4):
        rows = [
            event(
                "busy" if n < 150 else f"k-{n}",
                event_id=f"e-{n}",
                schema_version=batch // 2,
            )
            for n in range(300)
        ]
        raw_table.append(
            make_events_df(spark, [*rows, event("other", "03-03 10:00")]).coalesce(1)
        )
    return raw_table


def test_compaction_merges_files_and_preserves_duplicates(fragmented):
    rows = collect_sorted_tuples(fragmented.read())
    compact(fragmented)
    assert collect_sorted_tuples(fragmented.read()) == rows
    assert collect_sorted_tuples(
        file_statistics(fragmented), "event_date", "files"
    ) == [(MONDAY, 1), (TUESDAY, 1)]
    compacted_manifest = fragmented.manifest()
    compact(fragmented)
    assert fragmented.manifest() == compacted_manifest


def test_compaction_splits_large_partition_into_balanced_key_ranges(fragmented):
    rows = collect_sorted_tuples(fragmented.read())
    compact(fragmented, file_bytes=1)
    assert collect_sorted_tuples(fragmented.read()) == rows
    keys_per_file = [
        pq.ParquetFile(file).read()["business_key"].to_pylist()
        for file in list_data_files(fragmented)
        if str(MONDAY) in str(file)
    ]
    keys_in_file_order = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) == 4
    assert keys_in_file_order == sorted(keys_in_file_order)
    assert max(map(len, keys_per_file)) < 400


def test_interrupted_compaction_preserves_data_and_can_be_rerun(
    fragmented, crash_before_publishing
):
    rows = collect_sorted_tuples(fragmented.read())
    with crash_before_publishing():
        compact(fragmented)
    assert collect_sorted_tuples(fragmented.read()) == rows
    compact(fragmented)
    assert (
        collect_sorted_tuples(fragmented.read()),
        len(list_data_files(fragmented)),
    ) == (rows, 2)
