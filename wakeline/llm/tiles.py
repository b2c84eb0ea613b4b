"""Pairwise comparison of inverted index postings in bounded tiles, materializing only the matches as rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wakeline.llm.steps import settle
from wakeline.llm.texts import chunk_by_weight, offsets, expand_ranges

TILE_SIDE = 128
PAIRS_PER_BATCH = 1 << 15

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
Comparison = Callable[[pa.Table, Pairs], Iterator[pa.Table]]


def find_hot_keys(postings: DataFrame) -> DataFrame:
    """Return the hot keys, for which ``compare_in_shards`` skips some pairs, with their number of ``shards``."""
    return (
        postings.groupBy("key")
        .agg(ceil(count("*") / TILE_SIDE).alias("shards"))
        .filter("shards > 1")
    )


def compare_in_shards(
    postings: DataFrame,
    hot_keys: DataFrame,
    spread_by: str,
    compare: Comparison,
    schema: str,
) -> DataFrame:
    """Like ``compare_in_tiles``, but at linear cost: hot keys (see ``find_hot_keys``) are only compared per shard."""
    shard = pmod(xxhash64(spread_by, "key"), coalesce("shards", lit(1)))
    return _compare_tiles(
        postings.join(hot_keys, "key", "left").withColumn("tile", shard),
        compare,
        schema,
    )


def compare_in_tiles(
    postings: DataFrame, spread_by: str, compare: Comparison, schema: str
) -> DataFrame:
    """Compare each posting flagged ``probes`` with every other posting flagged ``indexed`` for the same ``key``.

    Hot keys are salted by the hash of ``spread_by`` into a grid of tiles with about ``TILE_SIDE`` postings
    per side, which are distributed across tasks. ``compare`` receives a table of complete tiles and the
    row indices of its pairs, in batches of a few thousand. ``postings`` is read twice.
    """
    grids = postings.groupBy("key").agg(
        ceil(count_if("probes") / TILE_SIDE).alias("height"),
        ceil(count_if("indexed") / TILE_SIDE).alias("width"),
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    row_start = pmod(xxhash64(spread_by), height) * width
    grid_col = pmod(xxhash64(spread_by), width)
    row_tiles = when(
        col("probes"), sequence(row_start, row_start + width - 1)
    ).otherwise(array())
    column_tiles = when(
        col("indexed"), sequence(grid_col, height * width - 1, width)
    ).otherwise(array())
    role_flags = {
        "probes": col("probes") & (tile - tile % width == row_start),
        "indexed": col("indexed") & (tile % width == grid_col),
    }
    tiled_postings = (
        postings.join(
            settle(grids.filter((height > 0) & (width > 0)), "tile-grids"), "key"
        )
        .withColumn("tile", explode(array_union(row_tiles, column_tiles)))
        .withColumns(role_flags)
        .drop("height", "width")
    )
    return _compare_tiles(tiled_postings, compare, schema)


def _compare_tiles(
    tiled_postings: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            for matches in compare(tiles, _generate_pairs(tiles)):
                yield from matches.to_batches()

    return (
        tiled_postings.repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
        .mapInArrow(run, schema)
    )


def _tile_numbers(postings: pa.Table) -> np.ndarray:
    return offsets(
        (np.diff(postings["key"].to_numpy()) != 0)
        | (np.diff(postings["tile"].to_numpy()) != 0)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile crosses a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        postings = pa.Table.from_batches([*pending, batch]).combine_chunks()
        tile_ids = _tile_numbers(postings)
        if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
            yield postings[:last_tile_start]
        pending = postings[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _generate_pairs(tiles: pa.Table) -> Pairs:
    tile_ids = _tile_numbers(tiles)
    probes = np.flatnonzero(tiles["probes"].to_numpy())
    indexed = np.flatnonzero(tiles["indexed"].to_numpy())
    starts = np.searchsorted(tile_ids[indexed], tile_ids[probes], "left")
    counts = np.searchsorted(tile_ids[indexed], tile_ids[probes], "right") - starts
    for chunk in chunk_by_weight(counts, PAIRS_PER_BATCH):
        left = np.repeat(probes[chunk], counts[chunk])
        right = indexed[expand_ranges(starts[chunk], counts[chunk])]
        yield left[left != right], right[left != right]
