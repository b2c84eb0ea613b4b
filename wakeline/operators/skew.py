"""Window functions and group aggregates that stay parallel under heavy key skew."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    collect_set,
    desc,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, TimestampType

from wakeline.session import get_shuffle_partitions

SLICES_PER_TASK = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 12


class SkewAwareWindow:
    """Skew-tolerant equivalents of ``lag``, ``lead`` and a running maximum over each key's rows.

    A standard window puts all rows of a key in one task, so it is used only for non-skewed keys. Hot keys
    are range-partitioned into slices of about equal size. Each slice is scanned independently and combined
    with a one-row summary of the preceding slices. Results are exact for any slice boundaries, which are
    chosen from a sample of at most about ``MAX_SLICES * SAMPLES_PER_SLICE`` rows.

    The ``order_by`` columns must be non-null timestamps, integers or strings. If rows can tie on ``keys``
    and ``order_by``, ``deduplicate`` must group them into one; this adds no shuffle for non-skewed keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.keys, self.order = list(keys), list(order_by)
        key_hash = xxhash64(*keys)
        timestamp_columns = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, TimestampType)
        }
        sort_columns = [
            key_hash.alias("key_hash"),
            *(
                unix_micros(c).alias(c) if c in timestamp_columns else c
                for c in order_by
            ),
        ]
        sort_keys = df.select(*sort_columns)
        boundaries = _hot_key_boundaries(sort_keys)
        boundary_array = from_json(
            lit(json.dumps(boundaries)), ArrayType(sort_keys.schema)
        )
        self.slice_number = _bisect_right(
            boundary_array, len(boundaries), struct(*sort_columns)
        )

        is_hot_key = key_hash.isin(
            sorted({boundary["key_hash"] for boundary in boundaries})
        )
        self._ordinary = deduplicate(df.filter(~is_hot_key).repartition(*keys))
        self._busy = deduplicate(df.filter(is_hot_key))

    def running_max(self, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null ``value`` over the preceding rows with the same key."""
        return self._scan(name, value, backwards=False)

    def previous(self, name: str, *columns: str) -> DataFrame:
        """Add a struct of the previous row's ordering columns and ``columns``; null for a key's first row."""
        return self._scan(name, struct(*self.order, *columns), backwards=False)

    def following(self, name: str, *columns: str) -> DataFrame:
        """Add a struct of the next row's ordering columns and ``columns``; null for a key's last row."""
        return self._scan(name, struct(*self.order, *columns), backwards=True)

    def _scan(self, name: str, value: Column, backwards: bool) -> DataFrame:
        aggregate, combine, direction = (
            (F.min, least, desc) if backwards else (F.max, greatest, asc)
        )

        def aggregate_preceding(
            column: Column | str, partition_by: list[str], order_by: list[str]
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        # A struct key is never null, so the join adds no null filter and both sides reuse one shuffle.
        slice_keys = ["slice", "busy_key"]
        sliced = self._busy.withColumns(
            {"slice": self.slice_number, "busy_key": struct(*self.keys)}
        )
        summaries = sliced.groupBy(*slice_keys).agg(aggregate(value).alias("summary"))
        prefix_aggregates = summaries.select(
            *slice_keys,
            aggregate_preceding("summary", ["busy_key"], ["slice"]).alias("carried"),
        )
        hot_key_rows = (
            sliced.withColumn(name, aggregate_preceding(value, slice_keys, self.order))
            .join(prefix_aggregates, slice_keys, "left")
            .withColumn(name, combine(name, "carried"))
            .drop(*slice_keys, "carried")
        )
        return self._ordinary.withColumn(
            name, aggregate_preceding(value, self.keys, self.order)
        ).unionByName(hot_key_rows)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row, as a window would, without forcing a group into a single task.

    Rows are salted by the ``spread_by`` column, and a group's aggregates are replicated only for the salts
    present in that group. ``df`` is read twice, and its ``keys`` must never be null.
    """
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), _slice_count(df)))
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def _slice_count(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession) * SLICES_PER_TASK, MAX_SLICES)


def _hot_key_boundaries(sort_keys: DataFrame) -> list[dict]:
    """Sample evenly spaced slice boundaries, in ascending order, for keys larger than one slice."""
    fraction = min(
        1.0, _slice_count(sort_keys) * SAMPLES_PER_SLICE / max(sort_keys.count(), 1)
    )
    boundaries = sorted(sort_keys.sample(fraction, seed=0).collect())[
        SAMPLES_PER_SLICE::SAMPLES_PER_SLICE
    ]
    boundaries_per_key = Counter(boundary.key_hash for boundary in boundaries)
    return [
        boundary.asDict()
        for boundary in boundaries
        if boundaries_per_key[boundary.key_hash] > 1
    ]


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(max(size.bit_length(), 1)))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, count + step) <= value, count + step
        ).otherwise(count)

    # The result is never null; coalesce makes Spark treat it as non-nullable.
    return coalesce(F.aggregate(steps, lit(0), advance), lit(0))
