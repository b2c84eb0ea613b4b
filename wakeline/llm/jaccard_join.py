"""Near-duplicate clustering using an exact Jaccard self-join on word n-grams, with prefix filtering.

The shingles of each distinct text are sorted by ascending corpus frequency. Two sets that meet the
similarity threshold must share one of their first few shingles, so only those prefixes are joined.
Each candidate pair must pass three filters before it is verified, once, against the actual words:

- length: the smaller set is large enough relative to the larger one;
- position: enough shingles follow the shared one in both sets;
- suffix: partitioned the same way, the two suffixes have similar bucket sizes.

A large cluster would still produce a quadratic number of pairs. To avoid this, each posting is first
compared with its shingle's representative text, which connects such a cluster with one edge per member.
A second pass checks all cross-cluster candidates, since no other edge could change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from wakeline.llm.components import connected_components, contract_edges, relabel
from wakeline.llm.key_counts import BlockPartitioner
from wakeline.llm.steps import settle, text_or_empty
from wakeline.llm.texts import (
    TextBuffer,
    as_lists,
    from_blobs,
    hash_spans,
    hash_windows,
    offsets,
    find_runs,
    text_slices,
)
from wakeline.llm.tiles import Pairs, compare_in_tiles

SUFFIX_BUCKETS = 256

_INDEX_SCHEMA = "node binary, size long, n_unique long, prefix array<long>, suffix binary, text string"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent`` percent.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 per cent"
            )

    def is_reached(self, overlap, size_a, size_b):
        """Return whether sets with these sizes and overlap meet the threshold. Accepts scalars, arrays or columns."""
        return overlap * 100 >= (size_a + size_b - overlap) * self.percent

    def prefix_length(self, size: int) -> int:
        """Return how many of a set's shingles are needed to guarantee an overlap with every matching set."""
        return size * (100 - self.percent) // 100 + 1

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have no shingles and form singleton clusters. Texts are never truncated.
    Duplicate rows each get a result. A row with a null id is matched normally but never supplies the
    component id. Other columns are ignored, and empty input produces empty output. Set sizes count
    64-bit shingle hashes; matches are verified against the actual words.
    """
    members = _assign_components(docs, similarity)
    component_ids = settle(
        members.groupBy("label").agg(F.min("doc_id").alias("component_id")),
        "component-ids",
    )
    component = when(col("size") > 0, col("component_id")).otherwise(col("doc_id"))
    return members.join(component_ids, "label").select(
        "doc_id", col("size").alias("n_shingles"), component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each cluster from ``cluster_near_duplicates``.

    Duplicate rows collapse to one. Texts with no words are not duplicates of each other, so all are kept.
    """
    members = _assign_components(docs, similarity).withColumn(
        "identity", struct("doc_id", "node")
    )
    min_identity = F.min(struct(isnull("doc_id"), "identity"))["identity"].alias(
        "identity"
    )
    canonical_ids = (
        members.filter("size > 0").groupBy("label").agg(min_identity).select("identity")
    )
    retained_ids = canonical_ids.unionByName(
        members.filter("size = 0").select("identity")
    )
    rows = docs.select(
        struct("doc_id", _node_id().alias("node")).alias("identity"),
        struct("*").alias("row"),
    )
    return (
        rows.join(retained_ids, "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def _node_id() -> Column:
    """Hash the text so that exact duplicates map to the same graph node."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, graph ``node``, shingle set ``size`` and component ``label``."""
    index = settle(_build_index(docs, similarity), "shingle-index")
    matchable = index.filter(col("suffix").isNotNull())
    postings = matchable.select(
        "node", "size", "n_unique", posexplode("prefix").alias("place", "key")
    )
    postings = postings.select(
        "key", "node", "size", (col("n_unique") + col("place")).alias("position")
    )

    checked_pairs = settle(
        _verify(
            _pair_with_representatives(postings, similarity), matchable, similarity
        ),
        "typical-links",
    )
    components = connected_components(checked_pairs.filter("linked"))

    candidates = _find_cross_group_candidates(
        components, postings, matchable, similarity
    ).join(checked_pairs, ["a", "b"], "left_anti")
    cross_edges = settle(
        _verify(candidates, matchable, similarity).filter("linked"), "bridges"
    )
    nodes = relabel(
        index.select("node", "size", col("node").alias("label")), "label", components
    )
    nodes = relabel(
        nodes,
        "label",
        connected_components(
            settle(contract_edges(cross_edges, components), "group-links")
        ),
    )
    return settle(
        docs.select("doc_id", _node_id().alias("node")).join(nodes, "node"), "members"
    )


def _build_index(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one index row per distinct text. ``suffix`` and ``text`` are null unless it shares a prefix shingle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"text": pc.unique(batch["text"])})

    partitioner = BlockPartitioner(docs)
    texts = docs.select(text_or_empty().alias("text")).mapInArrow(
        deduplicate_batches, "text string"
    )
    return partitioner.with_key_counts(
        partitioner.deal(texts.withColumn("node", _node_id()), "node").distinct(),
        lambda block: [
            np.concatenate(_hash_shingles(block["text"], similarity.shingle_words))
        ],
        lambda block, lookup_totals: _index_block(block, lookup_totals, similarity),
        _INDEX_SCHEMA,
    )


def _hash_shingles(column: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    shingle_sets = []
    for chunk in text_slices(column):
        texts = TextBuffer.as_bytes(pc.ascii_lower(column[chunk]))
        starts, ends = find_runs(
            (texts.units != 0x20) & ((texts.units < 0x09) | (texts.units > 0x0D))
        )
        word_hashes = hash_spans(texts.units, starts, ends)
        window_hashes = hash_windows(word_hashes, shingle_words)
        word_counts = texts.count(starts)
        for offset, n_words in zip(offsets(word_counts).tolist(), word_counts.tolist()):
            if n_words >= shingle_words:
                hashes = np.sort(
                    window_hashes[offset : offset + n_words - shingle_words + 1]
                )
                shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
            else:
                shingle_sets.append(
                    hash_windows(
                        word_hashes[offset : offset + n_words], max(n_words, 1)
                    )
                )
    return shingle_sets


def _index_block(
    block: pa.Table,
    lookup_totals: Callable[[np.ndarray], np.ndarray],
    similarity: SimilarityConfig,
) -> pa.Table:
    shingle_sets = _hash_shingles(block["text"], similarity.shingle_words)
    sizes = [len(hashes) for hashes in shingle_sets]
    frequencies = np.split(
        lookup_totals(np.concatenate(shingle_sets))[:, 0], offsets(sizes)[1:-1]
    )
    unique_counts, prefixes, suffixes = [], [], []
    for hashes, frequency in zip(shingle_sets, frequencies):
        # Shingles unique to this text sort first. They cannot match in the join, so only their count is stored.
        n_unique = np.count_nonzero(frequency == 1)
        prefix, suffix = hashes[:0], None
        if n_unique < min(similarity.prefix_length(len(hashes)), len(hashes)):
            sorted_hashes = hashes[np.argsort(frequency, kind="stable")]
            prefix = sorted_hashes[n_unique : similarity.prefix_length(len(hashes))]
            buckets = (sorted_hashes[n_unique:] % SUFFIX_BUCKETS).astype(np.int64)
            suffix = (
                np.bincount(buckets, minlength=SUFFIX_BUCKETS)
                .astype(np.uint8)
                .tobytes()
            )
        unique_counts.append(n_unique)
        prefixes.append(prefix)
        suffixes.append(suffix)
    suffixes = pa.array(suffixes, pa.binary())
    return pa.table(
        {
            "node": block["node"],
            "size": sizes,
            "n_unique": unique_counts,
            "prefix": as_lists(
                np.concatenate(prefixes).view(np.int64),
                [len(prefix) for prefix in prefixes],
            ),
            "suffix": suffixes,
            "text": pc.if_else(suffixes.is_valid(), block["text"], None),
        }
    )


def _suffix_bucket_sizes(suffixes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_blobs(suffixes, np.uint8).reshape(-1, SUFFIX_BUCKETS)


def _max_suffix_overlap(
    buckets_a: np.ndarray, buckets_b: np.ndarray, total_length: np.ndarray
) -> np.ndarray:
    """Return an upper bound on overlap from bucket size differences. Sizes wrap at 256, which only loosens it."""
    min_difference = np.minimum(buckets_a - buckets_b, buckets_b - buckets_a).sum(
        axis=1, dtype=np.int64
    )
    return (total_length - min_difference) // 2


def _as_distinct_pairs(df: DataFrame, column: str, other: str) -> DataFrame:
    return df.select(
        least(column, other).alias("a"), greatest(column, other).alias("b")
    ).distinct()


def _pair_with_representatives(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each text with the representative of each prefix shingle: the text with the fewest rarer shingles."""
    representatives = postings.groupBy("key").agg(
        F.min(struct("position", "node", "size")).alias("typical")
    )
    size = col("size")
    other_size = col("typical.size")
    max_overlap = least(size - col("position"), other_size - col("typical.position"))
    candidates = postings.join(settle(representatives, "typical-texts"), "key").filter(
        (col("node") != col("typical.node"))
        & similarity.is_reached(least(size, other_size), size, other_size)
        & similarity.is_reached(max_overlap, size, other_size)
    )
    return _as_distinct_pairs(candidates, "node", "typical.node")


def _find_cross_group_candidates(
    components: DataFrame,
    postings: DataFrame,
    index: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return all pairs from different ``components`` that share a prefix shingle and pass the three filters."""
    labelled = relabel(postings.withColumn("label", col("node")), "label", components)
    component_stats = labelled.groupBy("key", "label").agg(
        count("*").alias("members"), F.min("size").alias("least_size")
    )
    key_stats = component_stats.groupBy("key").agg(
        F.max(struct("members", "label"))["label"].alias("largest"),
        F.min("least_size").alias("least_size"),
        count("*").alias("n_groups"),
    )
    entries = labelled.join(
        settle(key_stats.filter("n_groups > 1"), "contested-shingles"), "key"
    )
    # A posting that fails the positional filter against its shingle's smallest set fails against all of them.
    entries = entries.filter(
        similarity.is_reached(
            entries.size - entries.position, entries.size, entries.least_size
        )
    )
    # A shingle's largest component is indexed but does not probe, so its members are never paired with each other.
    role_columns = [
        (col("label") != col("largest")).alias("probes"),
        lit(True).alias("indexed"),
    ]
    entries = entries.select(*labelled.columns, *role_columns)
    entries = settle(
        entries.join(index.select("node", "n_unique", "suffix"), "node"),
        "contested-postings",
    )

    def filter_candidates(tiles: pa.Table, pairs: Pairs) -> Iterator[pa.Table]:
        size, position, n_unique = (
            tiles[name].to_numpy() for name in ("size", "position", "n_unique")
        )
        component = pc.rank(tiles["label"], tiebreaker="dense").to_numpy()
        n_remaining = size - position
        n_shared = size - n_unique
        buckets = _suffix_bucket_sizes(tiles["suffix"])
        for a, b in pairs:
            is_candidate = (component[a] != component[b]) & similarity.is_reached(
                np.minimum(size[a], size[b]), size[a], size[b]
            )
            is_candidate &= similarity.is_reached(
                np.minimum(n_remaining[a], n_remaining[b]), size[a], size[b]
            )
            a, b = a[is_candidate], b[is_candidate]
            max_overlap = _max_suffix_overlap(
                buckets[a], buckets[b], n_shared[a] + n_shared[b]
            )
            is_candidate = similarity.is_reached(max_overlap, size[a], size[b])
            yield pa.table(
                {
                    "a": tiles["node"].take(a[is_candidate]),
                    "b": tiles["node"].take(b[is_candidate]),
                }
            )

    return _as_distinct_pairs(
        compare_in_tiles(entries, "node", filter_candidates, "a binary, b binary"),
        "a",
        "b",
    )


def _verify(
    pairs: DataFrame, index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag matching pairs as ``linked``. Exact similarity is computed only for pairs that pass the suffix filter."""

    def select_join_side(name: str) -> DataFrame:
        details = struct(
            "size", (col("size") - col("n_unique")).alias("shared"), "suffix", "text"
        )
        return index.select(col("node").alias(name), details.alias(f"of_{name}"))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field_a = batch["of_a"].field
            field_b = batch["of_b"].field
            total_length = field_a("shared").to_numpy() + field_b("shared").to_numpy()
            max_overlap = _max_suffix_overlap(
                _suffix_bucket_sizes(field_a("suffix")),
                _suffix_bucket_sizes(field_b("suffix")),
                total_length,
            )
            is_match = similarity.is_reached(
                max_overlap, field_a("size").to_numpy(), field_b("size").to_numpy()
            )
            for row in np.flatnonzero(is_match):
                set_a = similarity.shingles(field_a("text")[row].as_py())
                set_b = similarity.shingles(field_b("text")[row].as_py())
                is_match[row] = similarity.is_reached(
                    len(set_a & set_b), len(set_a), len(set_b)
                )
            yield pa.record_batch(
                {"a": batch["a"], "b": batch["b"], "linked": is_match}
            )

    return (
        pairs.join(select_join_side("a"), "a")
        .join(select_join_side("b"), "b")
        .mapInArrow(verify_batches, "a binary, b binary, linked boolean")
    )
