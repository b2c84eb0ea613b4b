"""Helpers for any file system that Spark is configured to use. None of them deletes files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

MAX_BATCH_BYTES = 256 << 30


def build_rate_limited_reader(
    spark: SparkSession, max_files: int | None = None, max_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Build a reader that processes a file backlog in bounded micro-batches, so a failure reprocesses only one."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )
    return spark.readStream.options(**rate_limit)


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._at("")).getLength()

    def modified_at(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds, according to the file system's clock."""
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path in the directory that matches a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._at(name))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def rename_unless_taken(self, name: str, new_name: str) -> None:
        """Rename a file, leaving it in place if the destination exists or a concurrent writer creates it first."""
        try:
            if not self.exists(new_name):
                self.rename(name, new_name)
        except OSError:
            if not self.exists(new_name):
                raise
