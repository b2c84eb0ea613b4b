"""Build a globally sorted index of web archive captures with an external merge sort.

Each task sorts its partition and materializes it as a sorted run. The runs are then range-partitioned
by sort key, and each range merges its run segments with a loser tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from wakeline.llm.steps import settle
from wakeline.llm.texts import make_text_udf
from wakeline.session import get_shuffle_partitions

CAPTURES_PER_RANGE = 200_000

# Archive and offset break ties for a total order, so even captures with the same URL and timestamp can span ranges.
_SORT_COLUMNS = ["url_key", "time_key", "page_key", "archive", "offset"]
_MIN_INT64 = -(1 << 63)
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"
)


def url_key(url: str | None) -> str:
    """Lowercase the URL, reverse its host labels and sort its query parameters, so that a site's pages sort together.

    The scheme, user info, ``www``, default port, trailing slash and fragment are dropped.
    """
    host, port, path, query = _URL_PATTERN.match((url or "").strip().lower()).groups("")
    site = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in (":80", ":443") else port
    )
    return f"{site}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def build_capture_index(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add ``url_key``, a 0-based index ``position`` and a 1-based ``capture_no`` per key to the captures.

    Captures are ordered by key, then ``fetched_at``, ``page_id`` and archive location, nulls first. A task
    holds at most about ``range_captures`` rows, regardless of URL skew. Existing columns with the output
    names are replaced, and empty input yields an empty result.
    """
    keyed = captures.drop("url_key", "position", "capture_no").select(
        make_text_udf(
            lambda urls: pa.array(map(url_key, urls.to_pylist()), pa.string()), "string"
        )("url").alias("url_key"),
        coalesce(unix_micros("fetched_at"), lit(_MIN_INT64)).alias("time_key"),
        coalesce(col("page_id").cast("long"), lit(_MIN_INT64)).alias("page_key"),
        "archive",
        "offset",
        struct("*").alias("capture"),
    )
    run_columns = {"run": spark_partition_id(), "in_run": monotonically_increasing_id()}
    runs = settle(
        keyed.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_columns),
        "capture-runs",
    )

    num_ranges = max(
        runs.count() // range_captures + 1,
        get_shuffle_partitions(captures.sparkSession),
    )
    schema = (
        runs.select("url_key", "capture")
        .schema.add("in_range", "long")
        .add("in_key", "long")
    )
    merged = runs.repartitionByRange(num_ranges, *_SORT_COLUMNS).mapInArrow(
        _merge_range, schema
    )
    merged = settle(merged.withColumn("range", spark_partition_id()), "capture-index")

    key_offset = when(
        col("url_key") == col("first_key"), col("first_key_before")
    ).otherwise(0)
    return merged.join(_compute_range_offsets(merged), "range").select(
        "capture.*",
        "url_key",
        (col("before") + col("in_range")).alias("position"),
        (key_offset + col("in_key") + 1).alias("capture_no"),
    )


def merge_sorted[T](runs: list[Iterable[T]]) -> Iterator[T]:
    """Perform a stable k-way merge of ascending runs with a loser tree, using one comparison per level for each item."""
    iterators = [iter(run) for run in runs]

    def next_entry(run_index: int) -> tuple:
        item = next(iterators[run_index], None)
        return item is None, item, run_index

    # Leaf nodes start at index len(runs). Each internal node stores the loser of its comparison.
    losers = [None] * len(iterators)
    winners = losers + [next_entry(run_index) for run_index in range(len(iterators))]
    for node in reversed(range(1, len(iterators))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    is_exhausted, item, run_index = winners[1] if iterators else (True, None, 0)
    while not is_exhausted:
        yield item
        candidate = next_entry(run_index)
        node = (len(iterators) + run_index) // 2
        while node:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
            node //= 2
        is_exhausted, item, run_index = candidate


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        # A shuffle does not preserve order, so first reassemble the run segments by row ID.
        rows = pa.Table.from_batches(chain([first_batch], batches)).sort_by("in_run")
        keys = list(
            zip(*(rows[name].to_pylist() for name in _SORT_COLUMNS), range(len(rows)))
        )
        bounds = [0, *(np.flatnonzero(np.diff(rows["run"].to_numpy())) + 1), len(rows)]
        merged = rows.take(
            [
                key[-1]
                for key in merge_sorted(
                    [keys[start:end] for start, end in pairwise(bounds)]
                )
            ]
        )

        key_ids = (
            merged["url_key"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        row_indices = np.arange(len(rows))
        index_columns = {
            "in_range": row_indices,
            "in_key": row_indices - np.searchsorted(key_ids, key_ids),
        }
        yield from pa.table(
            {
                "url_key": merged["url_key"],
                "capture": merged["capture"],
                **index_columns,
            }
        ).to_batches(10_000)


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """For each ``range``, count the captures ``before`` it and how many of those share its ``first_key``.

    The window functions process only one row per range.
    """
    range_stats = merged.groupBy("range").agg(
        count("*").alias("size"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        (max_by("in_key", "in_range") + 1).alias("last_key_size"),
    )
    range_window = Window.orderBy("range")
    running_key_count = F.sum("last_key_size").over(
        Window.partitionBy("last_key").orderBy("range")
    )
    continues_previous_key = lag("last_key").over(range_window) == col("first_key")
    range_offsets = range_stats.withColumn(
        "last_key_through", running_key_count
    ).select(
        "range",
        "first_key",
        (F.sum("size").over(range_window) - col("size")).alias("before"),
        when(continues_previous_key, lag("last_key_through").over(range_window))
        .otherwise(0)
        .alias("first_key_before"),
    )
    return settle(range_offsets, "range-starts")
