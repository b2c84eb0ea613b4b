"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho 1999).

Pieces of equal length are interchangeable, so one packing plan for the whole corpus is built from its
length histogram, which has at most ``capacity`` entries. Spark then ranks the pieces within each length
and looks up their sequence and offset in that plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wakeline.llm.steps import settle, share, text_or_empty
from wakeline.llm.texts import as_blobs, offsets, expand_ranges, text_slices
from wakeline.llm.tokenizing import Encoder, default_tokenizer_path
from wakeline.session import get_shuffle_partitions

SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder, and all later pieces are full.
    Duplicate rows and rows with a null id are included. Other columns are ignored.
    """
    encoder = share(
        docs.sparkSession, Encoder(tokenizer_path or default_tokenizer_path())
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, token_counts = encoder.value.encode(batch["text"][row_slice])
                ids = np.insert(ids, np.cumsum(token_counts), eos_token_id)
                n_full_pieces = token_counts // capacity
                first_length = token_counts % capacity + 1
                doc_idx = np.repeat(np.arange(len(token_counts)), n_full_pieces + 1)
                piece_idx = expand_ranges(
                    np.zeros_like(token_counts), n_full_pieces + 1
                )
                length = np.where(piece_idx == 0, first_length[doc_idx], capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": first_length[doc_idx] + piece_idx * capacity - length,
                        "length": length,
                        "ids": as_blobs(ids.astype("<u4"), offsets(length)),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, keeping its other columns.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Duplicate rows are packed separately,
    and empty input yields empty output. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    shard = pmod(
        xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(pieces.sparkSession))
    )
    sharded = unassigned.select(
        col("length").cast("long"), shard.alias("shard"), struct("*").alias("row")
    )
    sharded = settle(sharded, "pieces")
    plan = PackingPlan(dict(sharded.groupBy("length").count().collect()), capacity)

    # Rank each length shard by shard to avoid skew, since most pieces may have the same length.
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("before"))
    )
    rank_in_shard = (
        row_number().over(
            Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = sharded.withColumn("in_shard", rank_in_shard).join(
        shard_offsets, ["length", "shard"]
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_position(length: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.place(length.to_numpy(), rank.to_numpy()), ["sequence_id", "offset"]
        )

    assigned = ranked.select(
        "row", assign_position("length", col("before") + col("in_shard")).alias("place")
    )
    return assigned.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids`` and the ``offsets`` where attention resets."""
    pieces = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return pieces.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


class PackingPlan:
    """Assignment of pieces to sequences and offsets, built from a histogram of piece lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if any(length is None or not 0 < length <= capacity for length in histogram):
            raise ValueError(f"every piece must be from 1 to {capacity} tokens long")
        slots, self.sequence_count = [], 0
        for lengths, repeats in pack_bins(histogram, capacity):
            slots += [
                (length, self.sequence_count, start, repeats)
                for length, start in zip(lengths, offsets(lengths))
            ]
            self.sequence_count += repeats
        self._length, self._sequence, self._offset, repeats = (
            np.array(sorted(slots), np.int64).reshape(-1, 4).T
        )
        self._filled_before = offsets(repeats)

    def place(
        self, length: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each piece's sequence id and offset by its length and zero-based rank within that length."""
        global_rank = self._filled_before[np.searchsorted(self._length, length)] + rank
        slot = np.searchsorted(self._filled_before, global_rank, "right") - 1
        return (
            self._sequence[slot] + global_rank - self._filled_before[slot],
            self._offset[slot],
        )


def pack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its piece lengths and the number of bins that use it.

    Each bin is seeded with the longest remaining piece, which must be packed anyway, then filled to minimise
    slack. The pattern stays the best choice until its pieces run out, so it is repeated.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        fill_lengths = _solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern_counts = Counter([longest, *fill_lengths])
        repeats = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield [longest, *fill_lengths], repeats


def _solve_subset_sum(histogram: Mapping[int, int], target: int) -> list[int]:
    """Solve subset sum with a bitset of reachable totals. Long pieces are tried first to save short ones for gaps."""
    reachable, steps = 1, []
    candidates = (
        length
        for length, n in histogram.items()
        if length <= target
        for _ in range(min(n, target // length))
    )
    for length in candidates:
        steps.append((length, reachable))
        reachable |= (reachable << length) & ((2 << target) - 1)
        if reachable >> target:
            break

    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]
