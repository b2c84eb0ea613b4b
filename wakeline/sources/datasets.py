"""Readers for a captured dataset: a directory with one Parquet file or directory ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.functions.times import utc_date
from wakeline.sources.folders import Folder, build_rate_limited_reader

# Spark's minimum split size per scan task. A table with fewer splits than cores leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20


class Dataset:
    """Reads a dataset's tables with their declared schemas.

    Use ``spread`` for workloads that parse every row: it repartitions a table only if it is too small to
    give each core a split. It is always enabled for messages and export lines, which are always parsed.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def raw_events(self, *, spread: bool = False) -> DataFrame:
        """Read the raw table and add ``event_date``, its partition column when stored."""
        return self._read("raw_events", schemas.RAW_EVENT, spread).withColumn(
            "event_date", utc_date("event_timestamp")
        )

    def raw_stream(self) -> DataFrame:
        """Read ``raw_events`` as a stream."""
        return self._watch("raw_events", schemas.RAW_EVENT).withColumn(
            "event_date", utc_date("event_timestamp")
        )

    def bus_messages(self) -> DataFrame:
        """Read the captured message bus deliveries."""
        return self._read("bus_messages", schemas.BUS_MESSAGE, spread=True)

    def bus_stream(self, *, paced: bool = True) -> DataFrame:
        """Read ``bus_messages`` as a stream, limiting the micro-batch size if ``paced``."""
        return self._spread(
            "bus_messages", self._watch("bus_messages", schemas.BUS_MESSAGE, paced)
        )

    def export_lines(self) -> DataFrame:
        """Read the lines of the source's export files, with each line's text in ``body``."""
        return self._read(
            "backfill_lines", schemas.EXPORT_LINE, spread=True
        ).withColumnRenamed("line_text", "body")

    def dead_letters(self, *, spread: bool = False) -> DataFrame:
        """Read the messages that failed during earlier loads."""
        return self._read("dead_letters", schemas.DEAD_LETTER, spread)

    def source_orders(self) -> DataFrame:
        """Read the snapshot of the source's orders table."""
        return self._read("source_orders", schemas.SOURCE_ORDER)

    def validation_requests(self) -> DataFrame:
        """Read the post-load validation requests."""
        return self._read("validation_requests", schemas.VALIDATION_REQUEST)

    def size_of(self, table_name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return Folder(self.spark, f"{self.folder}/{table_name}.parquet").size()

    def _read(
        self, table_name: str, columns: schemas.Columns, spread: bool = False
    ) -> DataFrame:
        df = self.spark.read.schema(schemas.to_ddl(columns)).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
        return self._spread(table_name, df) if spread else df

    def _watch(
        self, table_name: str, columns: schemas.Columns, paced: bool = True
    ) -> DataFrame:
        reader = (
            build_rate_limited_reader(self.spark) if paced else self.spark.readStream
        )
        # A file stream source requires a directory or a glob; the glob also matches a single file.
        return reader.schema(schemas.to_ddl(columns)).parquet(
            f"{self.folder}/{{{table_name}.parquet}}"
        )

    def _spread(self, table_name: str, df: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores)
            if self.size_of(table_name) < num_cores * MIN_SPLIT_BYTES
            else df
        )
