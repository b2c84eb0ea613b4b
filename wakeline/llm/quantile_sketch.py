"""Mergeable quantile sketches as DataFrames (DDSketch; Masson, Rim and Lee 2019).

A sketch counts values in buckets of equal relative width. Sketches merge by summing their counts, so
the result is independent of row order, partitioning and retries. The schema is the key columns
followed by ``bucket`` and ``count``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01
# Smaller values count as zero, which bounds a sketch to 115 buckets for each power of ten above this.
MIN_VALUE = 1e-4

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per group. Values must be non-negative; nulls are ignored."""
    bucket = ceil(log(_GAMMA, greatest(col(value_col) / MIN_VALUE, lit(1.0))))
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine several loads."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch with its ``count`` and a column per named quantile, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    midpoint = when(
        col("bucket") > 0, MIN_VALUE * (1 - RELATIVE_ERROR) * F.pow(_GAMMA, "bucket")
    ).otherwise(0.0)
    estimates = [
        F.min(when(col("reached") >= q, midpoint)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
