"""Incremental updates that merge changes into silver and gold instead of rebuilding them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, when

from wakeline.operators.gold import apply_total_deltas, daily_totals
from wakeline.operators.lookups import KeyPrefilter
from wakeline.operators.silver import (
    filter_source_table,
    is_not_deleted,
    live_orders,
    order_state,
    with_order_fields,
)
from wakeline.operators.versions import ROW_KEY, distinct_days, version
from wakeline.schemas import LIVE_GOLD, ORDER_REVISIONS, ORDER_STATE
from wakeline.session import cached
from wakeline.sources.tables import Manifest, Partitions, Table

_STATE_VERSION = "order-state-version"

# Order columns that feed the mart. Each revision also records their values from the state it supersedes.
_MART_INPUT_COLUMNS = ("effective_date", "region", "amount")


class OrdersMart:
    """Maintains each order's latest change, including deletes, and the daily mart derived from it.

    A merge appends one revision per changed order, and the mart is updated with the deltas that those
    revisions record, so both write only what changed. ``fold`` compacts away superseded revisions.
    Every step is safe to interrupt or retry, but only one job may run at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.revisions = Table(spark, f"{path}/silver/order_revisions", ORDER_REVISIONS)
        self.gold = Table(spark, f"{path}/gold/orders_daily_live", LIVE_GOLD)

    def state(self) -> DataFrame:
        """Return the ``order_state`` of all merged events, including the order fields."""
        return _latest_revisions(self.revisions.read()).filter(
            col("event_timestamp").isNotNull()
        )

    def current_orders(self, run_time: datetime | None = None) -> DataFrame:
        """Return the non-deleted orders as silver rows."""
        return live_orders(self.state(), run_time)

    def merge(
        self, events: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Insert, update and delete orders. A change older than the stored one has no effect."""
        manifest = self.revisions.manifest()
        if not manifest.partitions:
            self._append(
                order_state(events).withColumns(_null_ended_columns()),
                manifest,
                progress,
            )
            return
        with cached(order_state(events)) as incoming:
            stored = KeyPrefilter(incoming, "business_key").possible_matches(
                self.revisions.read(at=manifest)
            )
            rank = _version_sort_key()
            stored_rank = col("stored_rank")
            needs_tie_break = rank.eqNullSafe(stored_rank) & (
                col("payload_hash") != col("stored_hash")
            )
            joined = incoming.join(
                _summarize_revisions(stored), "business_key", "left"
            ).withColumn("is_close", needs_tie_break)
            with cached(
                joined.filter(
                    stored_rank.isNull() | (rank > stored_rank) | needs_tie_break
                )
            ) as candidates:
                newer_count, tie_count = candidates.agg(
                    count_if(~col("is_close")), count_if("is_close")
                ).first()
                if newer_count or tie_count or progress:
                    self._append(
                        (
                            self._by_payload(candidates, manifest)
                            if tie_count
                            else candidates
                        ),
                        manifest,
                        progress,
                    )

    def restate(self, days: Partitions, events: DataFrame) -> None:
        """Recompute orders after the events for ``days`` were replaced. ``events`` is the full remaining history.

        An order last changed on one of those days may revert to an older state or be removed.
        """
        manifest = self.revisions.manifest()
        partition_names = sorted(map(str, days))
        affected = self.revisions.read(days, manifest), filter_source_table(
            events
        ).filter(col("event_date").isin(partition_names))
        with cached(
            affected[0]
            .select("business_key")
            .union(affected[1].select("business_key"))
            .distinct()
        ) as keys:
            prefilter = KeyPrefilter(keys, "business_key")
            stored = _summarize_revisions(
                prefilter.possible_matches(self.revisions.read(at=manifest))
            )
            orders = keys.join(
                order_state(prefilter.possible_matches(events)), "business_key", "left"
            )
            # An order with no remaining events gets a tombstone with a null timestamp, which any real change supersedes.
            tombstone_defaults = {
                "operation": coalesce("operation", lit("delete")),
                "effective_date": coalesce(
                    "effective_date", lit(partition_names[0]).cast("date")
                ),
            }
            orders = orders.withColumns(tombstone_defaults).join(
                stored, "business_key", "left"
            )
            is_unchanged = _version_sort_key().eqNullSafe(col("stored_rank")) & col(
                "payload_hash"
            ).eqNullSafe(col("stored_hash"))
            self._append(orders.filter(~is_unchanged), manifest, None)

    def refresh_gold(self, run_time: datetime | None = None) -> set[str]:
        """Apply unprocessed revisions to gold and return the affected days."""
        revisions_manifest = self.revisions.manifest()
        gold_manifest = self.gold.manifest()
        pending_manifest, _ = self.revisions.changes(
            gold_manifest.progress.get(_STATE_VERSION, 0), revisions_manifest
        )
        new_revisions = self.revisions.read(at=pending_manifest)
        additions = new_revisions.filter(is_not_deleted()).select(*_MART_INPUT_COLUMNS)
        retractions = (
            new_revisions.filter("ended_effective_date IS NOT NULL")
            .select(*_null_ended_columns())
            .toDF(*_MART_INPUT_COLUMNS)
        )
        if days := distinct_days(additions.union(retractions), "effective_date"):
            totals = apply_total_deltas(
                self.gold.read(days, gold_manifest),
                daily_totals(additions),
                daily_totals(retractions),
                run_time,
            )
            self.gold.replace(
                totals,
                days,
                based_on=gold_manifest,
                progress={_STATE_VERSION: revisions_manifest.version},
            )
        return set(days)

    def fold(self) -> None:
        """Compact to each order's latest revision. Gold is refreshed first, while older revisions are still available."""
        manifest = self.revisions.manifest()
        self.refresh_gold()
        if (
            len({write for writes in manifest.partitions.values() for write in writes})
            > 1
        ):
            latest = _latest_revisions(self.revisions.read(at=manifest)).withColumns(
                _null_ended_columns()
            )
            self.revisions.replace(latest, based_on=manifest, same_content=True)

    def _by_payload(self, candidates: DataFrame, manifest: Manifest) -> DataFrame:
        """Return the candidates that supersede the stored state, breaking version ties by payload."""
        ties = candidates.filter("is_close")
        stored = self.revisions.read(at=manifest).select(
            "business_key", "revision", col("payload_json").alias("rival")
        )
        stored_payloads = _latest_revisions(
            KeyPrefilter(ties, "business_key").possible_matches(stored)
        )
        accepted_ties = ties.join(stored_payloads, "business_key").filter(
            "payload_json > rival"
        )
        return candidates.filter("NOT is_close").union(
            accepted_ties.select(*candidates.columns)
        )

    def _append(
        self, orders: DataFrame, manifest: Manifest, progress: Mapping[str, int] | None
    ) -> None:
        new_revisions = orders.select(
            *ORDER_STATE,
            *_null_ended_columns(),
            lit(manifest.version + 1).cast("bigint").alias("revision"),
        )
        self.revisions.append(
            with_order_fields(self.revisions.gather(new_revisions)),
            progress=progress,
            gathered=True,
        )


def _version_sort_key() -> Column:
    return version(through="operation", without=ROW_KEY)


def _null_ended_columns() -> dict[str, Column]:
    return {
        f"ended_{name}": lit(None).cast(ORDER_REVISIONS.columns[name])
        for name in _MART_INPUT_COLUMNS
    }


def _latest_revisions(revisions: DataFrame) -> DataFrame:
    value_columns = [name for name in revisions.columns if name != "business_key"]
    latest = revisions.groupBy("business_key").agg(
        max_by(struct(*value_columns), "revision").alias("newest")
    )
    return latest.select("business_key", "newest.*")


def _summarize_revisions(revisions: DataFrame) -> DataFrame:
    """Return each order's stored sort key, payload hash and mart values to retract, without reading payloads."""
    ended_columns = (
        when(is_not_deleted(), col(name)).alias(f"ended_{name}")
        for name in _MART_INPUT_COLUMNS
    )
    comparison_columns = _version_sort_key().alias("stored_rank"), col(
        "payload_hash"
    ).alias("stored_hash")
    return _latest_revisions(
        revisions.select(
            "business_key", "revision", *comparison_columns, *ended_columns
        )
    ).drop("revision")
