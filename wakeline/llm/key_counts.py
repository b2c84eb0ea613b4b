"""Compute corpus-wide frequencies of each text's hashed keys without creating a Spark row per key.

A corpus has about as many n-grams as words. Rather than exploding, counting and joining them back,
texts are grouped into blocks. Each block pre-aggregates its keys and emits one packed list per hash
range. The counts are summed per range and returned to each block in the same order. A key costs at
most one entry per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from wakeline.llm.steps import text_or_empty
from wakeline.llm.texts import as_blobs, from_blobs, offsets
from wakeline.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20


class BlockPartitioner:
    """Hash-partitions the texts of ``docs``, or parts of them, into blocks of up to roughly ``BLOCK_BYTES``."""

    def __init__(self, docs: DataFrame):
        total_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
        self.count = max(
            total_bytes // BLOCK_BYTES + 1,
            2 * get_shuffle_partitions(docs.sparkSession),
        )

    def deal(self, df: DataFrame, partition_key: Column | str) -> DataFrame:
        """Repartition ``df`` by a new ``block`` column. Groupings that include ``block`` need no further shuffle."""
        return df.withColumn(
            "block", pmod(xxhash64(partition_key), lit(self.count))
        ).repartition("block")

    def with_key_counts(
        self,
        partitioned: DataFrame,
        extract_keys: Callable[[pa.Table], list[np.ndarray]],
        transform_block: Callable[
            [pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table
        ],
        schema: str,
    ) -> DataFrame:
        """Count keys across all blocks, then apply ``transform_block`` to each block.

        ``extract_keys`` returns a block's 64-bit keys, as one array per separately counted role.
        ``transform_block`` receives the block and a lookup function that takes all of those keys, in any order,
        and returns a row of per-role totals for each. A key has the same totals in every block. About one key
        in 10,000 collides with another, so totals may be overestimated but are never underestimated.
        """
        range_count = self.count

        def count_block_keys(block: pa.Table) -> pa.Table:
            keys_by_role = extract_keys(block)
            keys, total = np.unique(np.concatenate(keys_by_role), return_counts=True)
            other_counts = [
                np.bincount(
                    np.searchsorted(keys, np.sort(role_keys)), minlength=len(keys)
                )
                for role_keys in keys_by_role[1:]
            ]
            counts = np.stack(
                [total - sum(other_counts), *other_counts], axis=1
            ).astype(np.uint32)
            hash_ranges, sizes = np.unique(
                (keys >> 32) * range_count >> 32, return_counts=True
            )
            return pa.table(
                {
                    "hash_range": hash_ranges.astype(np.int64),
                    "asker": pa.repeat(block["block"][0], len(sizes)),
                    "keys": as_blobs(keys.astype(np.uint32), offsets(sizes)),
                    "counts": as_blobs(counts, offsets(sizes)),
                }
            )

        def finalize_block(block: pa.Table, range_totals: pa.Table) -> pa.Table:
            totals = from_blobs(range_totals.sort_by("hash_range")["totals"], np.uint32)

            def lookup_totals(keys: np.ndarray) -> np.ndarray:
                unique_keys, inverse = np.unique(keys, return_inverse=True)
                return (
                    totals.reshape(len(unique_keys), -1)[inverse]
                    if len(keys)
                    else totals.reshape(0, 1)
                )

            return transform_block(block, lookup_totals)

        partial_counts = partitioned.groupBy("block").applyInArrow(
            count_block_keys, "hash_range long, asker long, keys binary, counts binary"
        )
        global_counts = partial_counts.groupBy("hash_range").applyInArrow(
            _compute_key_totals, "hash_range long, asker long, totals binary"
        )
        result = (
            partitioned.groupBy("block")
            .cogroup(global_counts.groupBy("asker"))
            .applyInArrow(finalize_block, schema)
        )
        # The output per block is small, so rebalance to avoid writing a tiny file per task.
        return result.hint("rebalance")


def _compute_key_totals(asked: pa.Table) -> pa.Table:
    keys = from_blobs(asked["keys"], np.uint32)
    counts = from_blobs(asked["counts"], np.uint32).reshape(len(keys), -1)
    inverse = np.unique(keys, return_inverse=True)[1]
    totals = np.stack(
        [np.bincount(inverse, role_counts) for role_counts in counts.T], axis=1
    )
    totals = np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)[inverse]
    bounds = offsets(pc.binary_length(asked["keys"]).to_numpy() // keys.itemsize)
    return asked.select(["hash_range", "asker"]).append_column(
        "totals", as_blobs(totals, bounds)
    )
