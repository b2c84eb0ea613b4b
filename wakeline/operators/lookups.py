"""Look up an incremental batch's keys in a large table without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# As 64-bit hashes, this many keys take about 50 MB per executor, regardless of key length.
MAX_BROADCAST_KEYS = 1_000_000


class KeyPrefilter:
    """Split rows into those that may share a key with an incremental batch and those that cannot.

    The batch is counted eagerly, so it should be cached or cheap to compute. If it is small enough, its
    key hashes are broadcast and rows are filtered during the scan. Otherwise every row is a possible match,
    and the downstream exact join or aggregation does all the matching with a shuffle.
    """

    def __init__(self, batch: DataFrame, key: str):
        self.size = batch.count()
        self._is_small = self.size <= MAX_BROADCAST_KEYS
        self._hashes = batch.select(xxhash64(key).alias("wanted_hash"))
        self._matches = xxhash64(key) == col("wanted_hash")

    def possible_matches(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch, possibly with false positives."""
        return (
            df.join(broadcast(self._hashes), self._matches, "left_semi")
            if self._is_small
            else df
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``possible_matches`` excludes."""
        return (
            df.join(broadcast(self._hashes), self._matches, "left_anti")
            if self._is_small
            else df.limit(0)
        )


def find_existing_ids(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct event IDs in ``existing`` that occur in ``candidates``, possibly with false positives."""
    return (
        KeyPrefilter(candidates, "event_id")
        .possible_matches(existing.select("event_id"))
        .distinct()
    )


def filter_new_events(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the candidates whose event ID is not in ``existing``. Expects one candidate per event ID."""
    return candidates.join(
        find_existing_ids(existing, candidates), "event_id", "left_anti"
    )
