"""Partitioned Parquet tables with atomic commits.

Spark's overwrite modes delete old files before the new ones are in place and cannot empty a
partition, and its append mode duplicates the rows of a retried micro-batch. Each write therefore goes
to a new, permanent directory and is committed by a small manifest that lists the active directories::

    <table>/_data/write=<id>/event_date=2026-03-02/part-....parquet
    <table>/_log/7.json

Parquet readers ignore ``_data`` and ``_log``, so reading ``<table>`` directly cannot return overwritten rows.
Files are never modified or deleted, so a DataFrame is a stable snapshot of the version it was read from.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, when

from wakeline.schemas import TableSpec, to_ddl
from wakeline.session import table_write_settings
from wakeline.sources.folders import Folder, build_rate_limited_reader
from wakeline.sources.records import empty_dataframe

log = logging.getLogger(__name__)

Partitions = Collection[str | date]

# Large enough that dates in one write rarely share a bucket. Task size is set by adaptive query execution (AQE).
WRITE_BUCKETS = 199

# Disable dictionary encoding for high-cardinality columns, where Parquet would build a dictionary and discard it.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (
        "event_id",
        "event_timestamp",
        "ingested_at",
        "payload",
        "payload_json",
        "payload_before_json",
    )
}

# The partition Spark uses for rows with a null partition value.
_NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# HDFS rejects a rename onto an existing file. On other file systems, this lock at least serializes
# commits within one application.
_commit_lock = threading.RLock()


class ConcurrentWriteError(RuntimeError):
    """Another job modified the partitions being overwritten. Retry the job."""


class SchemaError(TypeError):
    """The input is missing a table column or has a mismatched column type. Nothing was written."""


@dataclass(frozen=True)
class Manifest:
    """A table version: the write directories that make up each partition, and each writer's progress.

    The last three fields describe the commit: ``appended`` is the appended write, ``restated`` lists the
    overwritten partitions, and ``refused`` is the write that had rejected rows. A compaction sets neither
    ``appended`` nor ``restated``.
    """

    version: int = 0
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    appended: str | None = None
    restated: Sequence[str] = ()
    refused: str | None = None


class Table:
    """A versioned Parquet table at ``path``. It is created on first write and reads as empty until then."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.data_path = f"{self.path}/_data"

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, by default the latest. Version 0 is the table before any write."""
        if version is None:
            version = self._newest_version()
        return (
            Manifest(**json.loads(self._folder.read_text(f"_log/{version}.json")))
            if version
            else Manifest()
        )

    def changes(self, since: int, until: Manifest) -> tuple[Manifest, set[str]]:
        """Return the changes after version ``since``, up to and including ``until``.

        The result is a manifest of appends to pass to ``read``, and the set of restated partitions.
        Appends to restated partitions are excluded from the manifest.
        """
        if not since:
            return until, set()
        appends, restated = {}, set()
        for commit in map(self.manifest, range(since + 1, until.version + 1)):
            restated.update(commit.restated)
            for name in (
                name
                for name, write_dirs in commit.partitions.items()
                if commit.appended in write_dirs
            ):
                appends.setdefault(name, []).append(commit.appended)
        return (
            Manifest(
                until.version,
                {name: appends[name] for name in appends.keys() - restated},
            ),
            restated,
        )

    def read(
        self, partitions: Partitions | None = None, at: Manifest | None = None
    ) -> DataFrame:
        """Read the whole table or only ``partitions``. Other partitions are pruned before file listing."""
        folders = self.folders(partitions, at)
        if not folders:
            return empty_dataframe(self.spark, self.layout.columns)
        reader = self.spark.read.schema(
            to_ddl({**self.layout.columns, "write": "string"})
        )
        return (
            reader.option("basePath", self.data_path)
            .parquet(*folders)
            .select(*self.layout.columns)
        )

    def read_refused(self) -> DataFrame:
        """Read the rows rejected for a null in a required column, along with their ``missing_columns``."""
        columns = {**self.layout.columns, "missing_columns": "string"}
        commits = map(self.manifest, range(self._newest_version() + 1))
        folders = [
            f"{self.path}/_refused/{commit.refused}"
            for commit in commits
            if commit.refused
        ]
        return (
            self.spark.read.schema(to_ddl(columns)).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, columns)
        )

    def watch_versions(self, versions_per_batch: int) -> DataFrame:
        """Return a stream of committed ``version`` numbers, without listing any data files."""
        log_folder = Folder(self.spark, f"{self.path}/_log")
        log_folder.create()
        return (
            build_rate_limited_reader(self.spark, versions_per_batch)
            .schema("version bigint")
            .json(log_folder.path)
        )

    def folders(
        self, partitions: Partitions | None = None, at: Manifest | None = None
    ) -> list[str]:
        """List the active data directories. They contain plain Parquet files that any other tool can read."""
        partition_writes = (at or self.manifest()).partitions
        names = sorted(
            partition_writes if partitions is None else set(map(str, partitions))
        )
        return [
            self._data_folder(write_dir, name)
            for name in names
            for write_dir in partition_writes.get(name, [])
        ]

    def unused_folders(self) -> list[str]:
        """List overwritten or uncommitted data directories. Only delete those older than every running job."""
        write_dirs = self._folder.names("_data/write=*")
        all_folders = {
            self._data_folder(write_dir, name)
            for write_dir in write_dirs
            for name in self._partitions_of(write_dir)
        }
        return sorted(all_folders - set(self.folders()))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column. AQE splits skewed partitions."""
        return df.hint("rebalance", WRITE_BUCKETS, self.layout.partition_by)

    def append(
        self,
        df: DataFrame | None,
        *,
        progress: Mapping[str, int] | None = None,
        gathered: bool = False,
    ) -> bool:
        """Append ``df`` and return whether it had any rows. Appends never conflict with other writers.

        ``progress`` is committed atomically with the rows, so a restarted writer can tell what it has
        already written. Set ``gathered`` to skip the shuffle when the input is already rebalanced.
        """
        write_dir, written_partitions = self._write(df, gathered)
        self._publish(write_dir, written_partitions, progress)
        return bool(written_partitions)

    def replace(
        self,
        df: DataFrame | None,
        partitions: Partitions | None = None,
        *,
        based_on: Manifest | None = None,
        progress: Mapping[str, int] | None = None,
        gathered: bool = False,
        same_content: bool = False,
    ) -> None:
        """Overwrite the whole table or only ``partitions``. Target partitions that receive no rows become empty.

        Fails without committing if a target partition changed after ``based_on``, the version ``df`` was derived
        from (by default, the current version). ``same_content`` tells incremental readers to skip the commit.
        """
        based_on = based_on or self.manifest()
        write_dir, written_partitions = self._write(df, gathered, checked=same_content)
        target_partitions = (
            {*based_on.partitions, *written_partitions}
            if partitions is None
            else set(map(str, partitions))
        )
        if (
            unexpected_partitions := written_partitions
            - target_partitions
            - {_NO_PARTITION}
        ):
            raise ValueError(
                f"rows for partitions that are not being replaced: {sorted(unexpected_partitions)}"
            )
        expected_writes = {
            name: based_on.partitions.get(name)
            for name in target_partitions - {_NO_PARTITION}
        }
        self._publish(
            write_dir, written_partitions, progress, expected_writes, same_content
        )

    def _data_folder(self, write_dir: str, partition: str) -> str:
        return f"{self.data_path}/{write_dir}/{self.layout.partition_by}={partition}"

    def _partitions_of(self, write_dir: str) -> set[str]:
        return {
            name.partition("=")[2]
            for name in self._folder.names(
                f"_data/{write_dir}/{self.layout.partition_by}=*"
            )
        }

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(f"_log/{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _missing_columns(self) -> Column:
        return concat_ws(
            ",",
            *(
                expr(f"if({name} IS NULL, '{name}', NULL)")
                for name in self.layout.required
            ),
        )

    def _write(
        self, df: DataFrame | None, gathered: bool, checked: bool = False
    ) -> tuple[str, set[str]]:
        """Write ``df`` to a new directory and return the directory name and the partitions written.

        Rejected rows go to the null partition, which separates them in a single pass.
        """
        write_dir = f"write={uuid.uuid4()}"
        partition_by = self.layout.partition_by
        if df is None:
            return write_dir, set()
        if mismatched_columns := sorted(self.layout.columns.items() - set(df.dtypes)):
            raise SchemaError(
                f"{self.path} needs the columns {to_ddl(dict(mismatched_columns))}"
            )
        df = df.select(*self.layout.columns)
        if self.layout.required and not checked:
            df = df.withColumn(
                partition_by,
                when(self._missing_columns() == "", self.layout.partition_value()),
            )
        df = (df if gathered else self.gather(df)).sortWithinPartitions(
            partition_by, *self.layout.cluster_by
        )
        with table_write_settings(df.sparkSession):
            df.write.options(**PARQUET_OPTIONS).partitionBy(partition_by).parquet(
                f"{self.data_path}/{write_dir}"
            )

        written_partitions = self._partitions_of(write_dir)
        if _NO_PARTITION in written_partitions:
            rejected_df = self.read(
                at=Manifest(partitions={_NO_PARTITION: [write_dir]})
            )
            detail_columns = {
                partition_by: self.layout.partition_value(),
                "missing_columns": self._missing_columns(),
            }
            with table_write_settings(self.spark):
                rejected_df.withColumns(detail_columns).write.parquet(
                    f"{self.path}/_refused/{write_dir}"
                )
            log.error(
                "%s refused rows with a null in a required column; see _refused/%s",
                self.path,
                write_dir,
            )
        return write_dir, written_partitions

    def _publish(
        self,
        write_dir: str,
        written_partitions: set[str],
        progress: Mapping[str, int] | None,
        expected_writes: Mapping[str, list[str] | None] | None = None,
        same_content: bool = False,
    ) -> None:
        """Commit a new manifest using optimistic concurrency control.

        ``expected_writes`` maps each partition being overwritten to the write directories it must still have.
        """
        temp_path = f"_log/_{uuid.uuid4().hex}"
        manifest_path = None
        replaced = expected_writes or {}
        with _commit_lock:
            while not manifest_path or self._folder.exists(temp_path):
                current = self.manifest()
                if conflicts := sorted(
                    name
                    for name in replaced
                    if current.partitions.get(name) != replaced[name]
                ):
                    raise ConcurrentWriteError(
                        f"{self.path}: changed meanwhile: {conflicts}"
                    )
                partitions = {
                    name: write_dirs
                    for name, write_dirs in current.partitions.items()
                    if name not in replaced
                }
                manifest = Manifest(
                    version=current.version + 1,
                    partitions=partitions
                    | {
                        n: [*partitions.get(n, []), write_dir]
                        for n in written_partitions - {_NO_PARTITION}
                    },
                    progress={**current.progress, **(progress or {})},
                    appended=write_dir if expected_writes is None else None,
                    restated=[] if same_content else sorted(replaced),
                    refused=write_dir if _NO_PARTITION in written_partitions else None,
                )
                manifest_path = f"_log/{manifest.version}.json"
                self._folder.write_text(
                    temp_path, json.dumps(asdict(manifest), sort_keys=True)
                )
                self._folder.rename_unless_taken(temp_path, manifest_path)
