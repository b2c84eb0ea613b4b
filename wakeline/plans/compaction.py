"""Compaction of the small files that frequent appends and late events leave in a table's partitions."""

from __future__ import annotations

import math
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wakeline.session import preferring
from wakeline.sources.records import empty_dataframe
from wakeline.sources.tables import Manifest, Partitions, Table

MAX_FILE_BYTES = 128 << 20
MIN_FILE_BYTES = 4 << 20

# Large partitions are committed in batches of this size, so that an interrupted run keeps its progress.
LARGE_PARTITIONS_PER_WRITE = 16

# Spark's default file open cost of 4 MB causes it to pack the largest of the small files into one task.
READ_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def file_statistics(
    table: Table, partitions: Partitions | None = None, manifest: Manifest | None = None
) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` per partition, without opening them."""
    partition_column = table.layout.partition_by
    column_type = table.layout.columns[partition_column]
    if folders := table.folders(partitions, manifest):
        files = (
            table.spark.read.format("binaryFile")
            .option("basePath", table.data_path)
            .load(folders)
        )
    else:
        files = empty_dataframe(
            table.spark, {partition_column: column_type, "length": "bigint"}
        )
    return files.groupBy(
        col(partition_column).cast(column_type).alias(partition_column)
    ).agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(
    table: Table, partitions: Partitions | None = None, file_bytes: int | None = None
) -> None:
    """Rewrite each multi-file partition into clustered files, never increasing its file count.

    Files are replaced atomically, so an interruption loses no data. The target file size defaults to
    the largest that keeps every core busy, clamped between ``MIN_FILE_BYTES`` and ``MAX_FILE_BYTES``.
    """
    partition_column = table.layout.partition_by
    manifest = table.manifest()
    statistics = file_statistics(table, partitions, manifest).filter(col("files") > 1)
    fragmented = statistics.select(
        col(partition_column).cast("string").alias("name"), "files", "bytes"
    ).collect()
    if file_bytes is None:
        bytes_per_core = (
            sum(partition.bytes for partition in fragmented)
            // table.spark.sparkContext.defaultParallelism
        )
        file_bytes = min(max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES)

    def rewrite_partitions(df: DataFrame, partition_names: Partitions) -> None:
        with preferring(table.spark, READ_SETTINGS):
            table.replace(
                df, partition_names, based_on=manifest, gathered=True, same_content=True
            )

    if small_partitions := [
        partition.name for partition in fragmented if partition.bytes <= file_bytes
    ]:
        rewrite_partitions(
            table.read(small_partitions, manifest).repartition(
                len(small_partitions), partition_column
            ),
            small_partitions,
        )
    for large_partitions in batched(
        (p for p in fragmented if p.bytes > file_bytes), LARGE_PARTITIONS_PER_WRITE
    ):
        partition_dfs = (
            _repartition_by_key_range(table, partition, manifest, file_bytes)
            for partition in large_partitions
        )
        rewrite_partitions(
            reduce(DataFrame.union, partition_dfs),
            [partition.name for partition in large_partitions],
        )


def _repartition_by_key_range(
    table: Table, partition: Row, manifest: Manifest, file_bytes: int
) -> DataFrame:
    """Read one partition and repartition it so that each file covers its own range of the clustering columns."""
    num_files = min(partition.files, math.ceil(partition.bytes / file_bytes))
    # Use the row index as a tie-breaker so that a hot key can be split across several files.
    df = table.read([partition.name], manifest).withColumn(
        "position", col("_metadata.row_index")
    )
    return df.repartitionByRange(num_files, *table.layout.cluster_by, "position")
