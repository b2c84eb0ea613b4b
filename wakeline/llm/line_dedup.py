"""Remove lines that are exact or near-duplicates of an earlier line in the corpus.

Near-duplicates are found with a segment-partition join (Pass-Join; Li, Deng, Wang and Feng 2011). Each
line is split into ``max_edits + 1`` segments, so any near-duplicate contains one of them unedited, at
nearly the same offset. Segments are indexed by length and segment number. Each line probes that index
with the few substrings that could be a segment of an equally long or slightly shorter line, and the
resulting candidate pairs are verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    isnull,
    lit,
    ltrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wakeline.llm.edit_distance import MAX_EDITS, LineBatch
from wakeline.llm.fitted_segments import fit_segment_bounds, recut
from wakeline.llm.key_counts import BlockPartitioner
from wakeline.llm.steps import row_key, settle, text_or_empty
from wakeline.llm.texts import TextBuffer, offsets, mix64, text_slices
from wakeline.llm.tiles import Pairs, compare_in_shards, compare_in_tiles, find_hot_keys

INLINE_WHITESPACE = " \t\v\f\r"

# A line's position in the corpus. Among exact or near-duplicates, the earliest is kept.
_POSITION_COLUMNS = ["doc_id", "text_hash", "line_no"]
_POSITION_SCHEMA = "doc_id long, text_hash long, line_no int"

_SPLIT_BYTES = 8 << 20
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Lines are near-duplicates if their edit distance is at most ``max_edits``.

    A few edits can change a short line entirely, so lines shorter than ``min_chars`` must match exactly.
    """

    max_edits: int = 3
    min_chars: int = 30

    def __post_init__(self):
        if not 0 <= self.max_edits <= min(MAX_EDITS, self.min_chars - 1):
            raise ValueError(
                f"max_edits must be from 0 to {MAX_EDITS}, and less than min_chars"
            )


def dedup_lines(
    docs: DataFrame, nearness: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` with duplicate lines removed, ``n_lines``, ``n_removed`` and ``n_near``.

    Lines are split on ``\\n``. A line is removed if and only if it is an exact or near-duplicate of an earlier
    line (by id, then line number), even if that line is also removed. ``n_near`` counts the removed lines
    with no earlier exact match. Blank lines are kept and not counted, so null and empty texts are returned
    unchanged. Texts and lines are never truncated. Null ids sort first, different texts with the same id
    are ordered by hash, and duplicate rows each get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    return _deduplicate_document_lines(docs.select("doc_id", "text"), nearness).select(
        "row.doc_id", "cleaned.*"
    )


def drop_repeated_lines(
    docs: DataFrame, nearness: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Return ``docs`` with texts cleaned as in ``dedup_lines``, dropping rows that had lines but retain none."""
    rows = _deduplicate_document_lines(docs, nearness).filter(
        "cleaned.n_removed = 0 OR cleaned.n_removed < cleaned.n_lines"
    )
    return rows.select(
        col("row").withField("text", col("cleaned.text")).alias("row")
    ).select("row.*")


def _deduplicate_document_lines(
    docs: DataFrame, nearness: FuzzyMatchConfig
) -> DataFrame:
    partitioner = BlockPartitioner(docs)
    lines = docs.select(row_key().alias("at"), text_or_empty().alias("text")).select(
        "at.*", "text"
    )
    lines = partitioner.deal(
        lines.mapInArrow(
            _extract_first_occurrences, f"{_POSITION_SCHEMA}, line string"
        ),
        "line",
    )
    distinct_lines = (
        lines.groupBy("block", "line")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("at"))
        .select("block", "line", "at.*")
    )
    entries = partitioner.with_key_counts(
        distinct_lines,
        lambda block: [keys for keys, _ in _segment_keys(block["line"], nearness)],
        lambda block, lookup_totals: _build_index_entries(
            block, lookup_totals, nearness
        ),
        f"{_POSITION_SCHEMA}, line string, key long, indexed boolean",
    )
    entries = settle(entries, "line-index")

    near_duplicates = _find_near_duplicate_lines(
        entries.filter(col("key").isNotNull()).withColumn("probes", lit(True)), nearness
    )
    first_occurrences = entries.filter(col("key").isNull()).select(*_POSITION_COLUMNS)
    retained_lines = (
        first_occurrences.unionByName(
            near_duplicates.withColumnRenamed("line_no", "near_no"),
            allowMissingColumns=True,
        )
        .groupBy(struct("doc_id", "text_hash").alias("row_key"))
        .agg(
            collect_list("line_no").alias("firsts"),
            collect_set("near_no").alias("near"),
        )
        .select(
            "row_key",
            array_except("firsts", "near").alias("kept"),
            size("near").alias("n_near"),
        )
    )
    rows = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    return _rebuild_texts(
        rows.join(settle(retained_lines, "kept-lines"), "row_key", "left")
    )


def _find_near_duplicate_lines(
    postings: DataFrame, nearness: FuzzyMatchConfig
) -> DataFrame:
    """Return the positions of lines that are near-duplicates of an earlier line. Positions may repeat.

    One match is enough, and when a hot key holds many near-duplicates, almost every line matches within its
    own shard. Only unmatched lines are compared with all of the key's postings. If many remain, the key is
    first split using fitted segments, each of which is shared by fewer lines.
    """
    verify = partial(_verify, nearness=nearness)
    hot_keys = settle(find_hot_keys(postings), "crowded-segments")
    duplicates = compare_in_shards(postings, hot_keys, "line", verify, _POSITION_SCHEMA)
    if hot_keys.isEmpty():
        return duplicates
    duplicates = settle(duplicates.distinct(), "near-repeats")
    position = struct(*_POSITION_COLUMNS).alias("place")
    hot_postings = postings.join(hot_keys, "key", "left_semi").select("*", position)
    hot_postings = hot_postings.join(
        duplicates.select(position, lit(True).alias("is_found")), "place", "left"
    )
    role_columns = {"probes": col("probes") & isnull("is_found"), "indexed": lit(True)}
    hot_postings = settle(
        hot_postings.withColumns(role_columns).select(postings.columns),
        "crowded-postings",
    )

    cuts = fit_segment_bounds(hot_postings, nearness.max_edits + 1)
    if not cuts.isEmpty():
        duplicates = duplicates.union(
            _find_near_duplicate_lines(recut(hot_postings, cuts), nearness)
        )
        hot_postings = hot_postings.join(cuts, "key", "left_anti")
    return duplicates.union(
        compare_in_tiles(hot_postings, "line", verify, _POSITION_SCHEMA)
    )


def _rebuild_texts(annotated_docs: DataFrame) -> DataFrame:
    """Rebuild the text of each ``row`` from its blank lines and the line numbers in ``kept``."""
    lines = col("lines")
    blanks = col("blanks")
    retained = coalesce("kept", array())
    blank_line_nos = transform(
        lines,
        lambda line, line_no: when(ltrim(line, lit(INLINE_WHITESPACE)) == "", line_no),
    )
    output_lines = transform(
        sort_array(concat(retained, blanks)), lambda line_no: get(lines, line_no)
    )
    n_lines = (size(lines) - size(blanks)).cast("long")
    cleaned = struct(
        when(col("row.text").isNotNull(), array_join(output_lines, "\n")).alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - size(retained)).alias("n_removed"),
        coalesce("n_near", lit(0)).cast("long").alias("n_near"),
    )
    # Exploding a single-element array stops the optimizer from re-splitting the text for every line.
    return (
        annotated_docs.withColumn(
            "lines", explode(array(split(text_or_empty("row.text"), "\n")))
        )
        .withColumn("blanks", explode(array(array_compact(blank_line_nos))))
        .select("row", cleaned.alias("cleaned"))
    )


def _argsort_by_position(
    rows: pa.Table | pa.RecordBatch, columns: list[str]
) -> np.ndarray:
    order = pc.sort_indices(
        rows, [(name, "ascending") for name in columns], null_placement="at_start"
    )
    return order.to_numpy()


def _extract_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each non-blank line within each chunk of about ``_SPLIT_BYTES`` of documents."""
    for batch in batches:
        for chunk in text_slices(batch["text"], _SPLIT_BYTES):
            docs = batch[chunk].take(
                _argsort_by_position(batch[chunk], _POSITION_COLUMNS[:-1])
            )
            doc_lines = pc.split_pattern(docs["text"], "\n")
            lines = doc_lines.flatten()
            first_indices = np.unique(
                lines.dictionary_encode().indices.to_numpy(), return_index=True
            )[1]
            first_indices = first_indices[
                pc.binary_length(pc.ascii_ltrim(lines, INLINE_WHITESPACE)).to_numpy()[
                    first_indices
                ]
                > 0
            ]
            doc_indices = doc_lines.value_parent_indices().to_numpy()[first_indices]
            line_nos = (
                first_indices
                - offsets(doc_lines.value_lengths().to_numpy())[doc_indices]
            ).astype(np.int32)
            positions = (
                docs.select(_POSITION_COLUMNS[:-1])
                .take(doc_indices)
                .append_column("line_no", pa.array(line_nos))
            )
            yield positions.append_column("line", lines.take(first_indices))


def _segment_keys(
    column: pa.ChunkedArray, nearness: FuzzyMatchConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (keys, row indices) for the probe-only substrings, then for the lines' own segments."""
    max_edits = nearness.max_edits
    n_segments = nearness.max_edits + 1
    probes = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    segments = []
    for chunk in text_slices(column):
        texts = TextBuffer.as_code_points(column[chunk])
        hash_substring = _substring_hasher(texts.units)
        rows = np.flatnonzero(np.diff(texts.bounds) > nearness.min_chars)
        base_size, remainder = np.divmod(np.diff(texts.bounds)[rows] - 1, n_segments)
        # Lines shorter by up to ``remainder`` have the same segment size; for even shorter lines it is one less.
        for size_delta, min_gap, max_gap in (
            (0, 0, remainder),
            (1, remainder + 1, max_edits),
        ):
            segment_size = base_size - size_delta
            for segment_idx in range(n_segments):
                # Some unedited segment has as many edits before it as its index, and the remaining edits after it.
                remaining_edits = max_edits - segment_idx
                for shift in range(-min(segment_idx, remaining_edits), segment_idx + 1):
                    is_valid = np.maximum(
                        min_gap, shift - remaining_edits
                    ) <= np.minimum(max_gap, shift + remaining_edits)
                    is_valid &= segment_size > 0
                    valid_rows = rows[is_valid]
                    length = segment_size[is_valid]
                    hashes = mix64(
                        hash_substring(
                            texts.bounds[valid_rows] + segment_idx * length + shift,
                            length,
                        )
                    )
                    keys = mix64(
                        hashes + (length * n_segments + segment_idx).astype(np.uint64)
                    )
                    (probes if size_delta or shift else segments).append(
                        (keys, valid_rows + chunk.start)
                    )
    return [
        tuple(np.concatenate(column) for column in zip(*entries))
        for entries in (probes, segments)
    ]


def _substring_hasher(
    units: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes any substring's polynomial hash in O(1). Collisions only add pairs to verify."""
    powers = np.cumprod(np.full(len(units), _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers, out=prefix_sums[1:])
    mod_inverse = np.uint64(pow(_HASH_BASE, -len(units), 1 << 64))
    return (
        lambda start, length: (
            prefix_sums.take(start + length, mode="clip") - prefix_sums[start]
        )
        * powers[-1 - start]
        * mod_inverse
    )


def _build_index_entries(
    block: pa.Table,
    lookup_totals: Callable[[np.ndarray], np.ndarray],
    nearness: FuzzyMatchConfig,
) -> pa.Table:
    """Return postings for keys that yield candidate pairs, plus a null-key row with each distinct line's position."""
    probes, segments = _segment_keys(block["line"], nearness)
    keys, rows = (np.concatenate(column) for column in zip(probes, segments))
    totals = lookup_totals(keys)
    candidate_indices = np.flatnonzero((totals[:, -1] > 0) & (totals.sum(axis=1) > 1))
    postings = block.select([*_POSITION_COLUMNS, "line"]).take(rows[candidate_indices])
    postings = postings.append_column(
        "key", pa.array(keys[candidate_indices].view(np.int64))
    )
    postings = postings.append_column(
        "indexed", pa.array(candidate_indices >= len(probes[0]))
    )
    return pa.concat_tables(
        [postings, block.select(_POSITION_COLUMNS)], promote_options="default"
    )


def _verify(
    tiles: pa.Table, pairs: Pairs, nearness: FuzzyMatchConfig
) -> Iterator[pa.Table]:
    """Yield the position of the later line in each near-duplicate pair. Lines already flagged are not rechecked."""
    lines = LineBatch(tiles["line"])
    rank = np.argsort(_argsort_by_position(tiles, _POSITION_COLUMNS))
    text_ids = pc.rank(tiles["line"], tiebreaker="dense").to_numpy()
    is_duplicate = np.zeros(len(tiles), bool)
    for a, b in pairs:
        later = np.where(rank[a] > rank[b], a, b)
        needs_check = (text_ids[a] != text_ids[b]) & ~is_duplicate[later]
        is_duplicate[
            later[needs_check][
                lines.are_within(nearness.max_edits, a[needs_check], b[needs_check])
            ]
        ] = True
    yield tiles.select(_POSITION_COLUMNS).filter(is_duplicate)
