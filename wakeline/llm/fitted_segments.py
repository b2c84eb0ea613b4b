"""Re-segment the lines of a hot key, using boundaries fitted to where those lines differ.

Templated lines, such as a sentence ending in a tracking code, share most of their equal-length segments
without being near-duplicates, so every pair would become a candidate. However, any split into
``max_edits + 1`` segments leaves one unedited. With fitted boundaries, each segment covers part of the
variable text, so few pairs share one. The boundaries affect the number of candidates, never the matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    left,
    length,
    lit,
    pmod,
    sequence,
    size,
    substring,
    xxhash64,
)

from wakeline.llm.steps import settle
from wakeline.llm.texts import TextBuffer, offsets

# Approximate number of lines sampled per hot key to fit its segment boundaries.
SAMPLE_LINES = 128
# Shuffling a posting costs about as much as verifying this many pairs.
PAIRS_PER_POSTING = 16

_CANDIDATE_CUTS = 64
# Each mismatch within a segment scales a pair's weight by this factor, so boundaries generalize to unsampled lines.
_NEAR_MISS = 1 / 16


def fit_segment_bounds(hot_postings: DataFrame, n_segments: int) -> DataFrame:
    """Return the boundaries (``cuts``) of ``n_segments`` segments for each ``key`` that is cheaper to split than to compare.

    ``hot_postings`` has one ``line`` per posting. The boundaries lie within every line that ``probes`` the key.
    """

    def fit_group(samples: pa.Table) -> pa.Table:
        lines = TextBuffer.as_code_points(
            samples.sort_by("order")["line"]
        ).units.reshape(len(samples), -1)[:, :-1]
        cuts, collision_rate = find_best_bounds(lines, n_segments)
        return pa.table({"key": samples["key"][:1], "cuts": [cuts]}).filter(
            [collision_rate < 1]
        )

    probes = hot_postings.filter("probes").select(
        "key", "line", xxhash64("line", "key").alias("order")
    )
    key_stats = probes.groupBy("key").agg(
        count("*").alias("size"), F.min(length("line")).alias("shortest")
    )
    large_keys = settle(
        key_stats.filter(col("size") > PAIRS_PER_POSTING * n_segments**2),
        "large-crowds",
    )
    if large_keys.isEmpty():
        return large_keys.select("key", array().cast("array<long>").alias("cuts"))
    samples = probes.join(large_keys, "key").filter(
        pmod("order", "size") < SAMPLE_LINES
    )
    samples = samples.select("key", "order", left("line", "shortest").alias("line"))
    return settle(
        samples.groupBy("key").applyInArrow(fit_group, "key long, cuts array<long>"),
        "fitted-cuts",
    )


def recut(hot_postings: DataFrame, cuts: DataFrame) -> DataFrame:
    """Re-key the postings that have ``cuts`` by their new segments, keeping only keys that yield candidate pairs.

    A line with ``probes`` set probes with its own segments. Some unedited segment is preceded by no more edits
    than its index, so every line is also indexed under the substrings shifted by up to that many positions.
    """
    segment_idx = col("number")
    shift = col("shift")
    start = col("cuts")[segment_idx]
    end = col("cuts")[segment_idx + 1]
    segment_text = substring(
        "line", (start + shift + 1).cast("int"), (end - start).cast("int")
    )
    postings = (
        hot_postings.join(cuts, "key")
        .withColumn("number", explode(sequence(lit(0), size("cuts") - 2)))
        .withColumn("shift", explode(sequence(-segment_idx, segment_idx)))
        .withColumns(
            {
                "key": xxhash64("key", segment_idx, segment_text),
                "probes": col("probes") & (shift == 0),
            }
        )
        .select(hot_postings.columns)
    )
    keys = postings.groupBy("key").agg(
        (bool_or("probes") & (count("*") > 1)).alias("meets")
    )
    return settle(
        postings.join(
            settle(keys.filter("meets"), "shared-segments"), "key", "left_semi"
        ),
        "recut-postings",
    )


def find_best_bounds(lines: np.ndarray, n_segments: int) -> tuple[list[int], float]:
    """Return the boundaries of the ``n_segments`` segments that best distinguish the rows of a code point matrix.

    Also returns the estimated collisions per pair of rows, which is at least 1 if any segment is constant.
    """
    mismatches = lines != np.roll(lines, 1, axis=0)
    cum_mismatches = offsets(mismatches.sum(axis=0))
    quantile_cuts = np.searchsorted(
        cum_mismatches, np.linspace(0, cum_mismatches[-1], _CANDIDATE_CUTS)
    )
    candidate_cuts = np.union1d(
        quantile_cuts, np.arange(n_segments + 1) * lines.shape[1] // n_segments
    )
    prefix_sums = np.pad(
        np.add.reduceat(mismatches, candidate_cuts[:-1], axis=1, dtype=np.int32).cumsum(
            axis=1
        ),
        [(0, 0), (1, 0)],
    )
    match_rates = (
        _NEAR_MISS ** np.abs(prefix_sums[:, None, :] - prefix_sums[:, :, None])
    ).mean(axis=0)
    match_rates[candidate_cuts[:, None] >= candidate_cuts] = np.inf

    collision_rates, backpointers = match_rates[0], []
    for segment_idx in range(1, n_segments):
        costs = collision_rates[:, None] + (2 * segment_idx + 1) * match_rates
        backpointers.append(costs.argmin(axis=0))
        collision_rates = costs.min(axis=0)
    ends = [len(candidate_cuts) - 1]
    for best_starts in reversed(backpointers):
        ends.append(best_starts[ends[-1]])
    return [0, *candidate_cuts[ends[::-1]].tolist()], float(collision_rates[-1])
