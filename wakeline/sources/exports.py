"""Export files: one change envelope per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from wakeline.sources.folders import build_rate_limited_reader

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Split lines on LF only. The JSON parser treats a preceding CR as whitespace.
LINE_END = "\n"


def read_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each line of the matching files into ``body`` without parsing, to preserve malformed lines."""
    return spark.read.text(pattern, lineSep=LINE_END).select(col("value").alias("body"))


def read_export_stream(
    spark: SparkSession, pattern: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines of matching files as the files arrive."""
    return (
        build_rate_limited_reader(spark, max_files)
        .text(pattern, lineSep=LINE_END)
        .select(col("value").alias("body"))
    )


def write_exports(lines: DataFrame, output_dir: str) -> str:
    """Append archived lines (``body``) to ``output_dir`` as export files and return a glob that matches them."""
    # Readers strip a BOM at the start of a file, so prepend another to preserve one that belongs to the line.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    bom_prefix = when(
        is_first_line & col("body").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(concat(bom_prefix, "body")).write.option("maxRecordsPerFile", 0).mode(
        "append"
    ).text(output_dir)
    return f"{output_dir}/part-*"
