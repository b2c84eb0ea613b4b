"""Build the bronze, silver and gold layers in dependency order and run their data quality assertions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, unix_micros

from wakeline import schemas
from wakeline.functions.times import MICROSECOND, instant, utc_date
from wakeline.operators.assertions import CHECKS, violations
from wakeline.operators.bronze import daily_drift, newer_than, to_bronze
from wakeline.operators.gold import amount_rejects, orders_daily
from wakeline.operators.lookups import find_existing_ids
from wakeline.operators.order_history import validity_intervals
from wakeline.operators.order_lines import current_stock, order_lines, product_demand
from wakeline.operators.silver import current_orders, current_rows, order_state
from wakeline.operators.versions import distinct_days, first_arrivals, with_event_date
from wakeline.plans.replicas import Replicas
from wakeline.session import cached, materialize
from wakeline.sources.records import append_records, read_records
from wakeline.sources.tables import Table

log = logging.getLogger(__name__)

AMOUNT_REJECT = {
    "business_key": "string",
    "effective_at": "timestamp",
    "event_id": "string",
    "amount_text": "string",
    "checked_at": "timestamp",
}


class BadAmountError(ValueError):
    """Raised when a strict gold build finds current orders with non-numeric amounts."""


@dataclass(frozen=True)
class AssertionResult:
    """The outcome of one assertion on one table."""

    layer: str
    assertion: str
    violations: int

    @property
    def passed(self) -> bool:
        return self.violations == 0


class Warehouse:
    """The warehouse tables under one root path. ``run_time`` sets the audit timestamps and defaults to now."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.bronze = Table(spark, f"{path}/bronze/events", schemas.BRONZE)
        self.silver = Table(spark, f"{path}/silver/orders_current", schemas.SILVER)
        self.order_history = Table(
            spark, f"{path}/silver/orders_history", schemas.ORDER_HISTORY
        )
        self.all_tables = Table(
            spark, f"{path}/silver/all_tables_current", schemas.ALL_TABLES_SILVER
        )
        self.gold = Table(spark, f"{path}/gold/orders_daily", schemas.GOLD)
        self.order_lines = Table(
            spark, f"{path}/silver/order_lines", schemas.ORDER_LINES
        )
        self.product_demand = Table(
            spark, f"{path}/gold/product_demand", schemas.PRODUCT_DEMAND
        )
        self.tables = tuple(
            table for table in vars(self).values() if isinstance(table, Table)
        )
        self.replicas = Replicas(spark, f"{path}/replicas")
        self._violations_path = f"{path}/quality/violations"
        self._amount_rejects_path = f"{path}/quality/amount_rejects"

    def run(
        self,
        raw_df: DataFrame,
        *,
        full_refresh: bool = False,
        lookback: timedelta | None = None,
        strict_amounts: bool = False,
        run_time: datetime | None = None,
    ) -> list[AssertionResult]:
        """Load bronze, rebuild silver from it and gold from silver, and run every assertion.

        Assertion failures are stored and logged, but do not drop rows or fail the run.
        """
        self.load_bronze(
            raw_df, full_refresh=full_refresh, lookback=lookback, run_time=run_time
        )
        bronze_df = self.bronze.read()
        self.build_silver(bronze_df, run_time)
        silver_df = self.silver.read()
        self.build_gold(silver_df, strict=strict_amounts, run_time=run_time)
        return self.check(
            {"bronze": bronze_df, "silver": silver_df, "gold": self.gold.read()},
            run_time=run_time,
        )

    def load_bronze(
        self,
        raw_df: DataFrame,
        *,
        full_refresh: bool = False,
        lookback: timedelta | None = None,
        run_time: datetime | None = None,
    ) -> None:
        """Load all raw rows on the first run or a full refresh; otherwise append rows past the high-water mark.

        Incremental loads permanently skip late-arriving events. ``lookback`` moves the cutoff back to include
        them and also deduplicates by event ID, loading only the first arrival of each ID not yet in bronze.
        """
        is_full_load = full_refresh or self.bronze.manifest().version == 0
        if not is_full_load:
            high_water_mark = self._high_water_mark()
            if lookback is None:
                raw_df = newer_than(raw_df, high_water_mark or 0)
            elif high_water_mark is not None:
                raw_df = newer_than(raw_df, high_water_mark - lookback // MICROSECOND)
        if lookback is not None:
            deduped_df = with_event_date(first_arrivals(raw_df))
            raw_df = (
                deduped_df
                if is_full_load
                else deduped_df.join(
                    find_existing_ids(self.bronze.read(), raw_df),
                    "event_id",
                    "left_anti",
                )
            )
        write = self.bronze.replace if is_full_load else self.bronze.append
        write(self._bronze_rows(raw_df, run_time), gathered=True)

    def catch_up_bronze(
        self,
        raw_df: DataFrame,
        since: date = date.min,
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Reload the bronze date partitions that differ from raw, and return the ``daily_drift`` report.

        This picks up the late-arriving events and reloaded raw partitions that incremental loads miss, without
        a full refresh. It is not suitable for a bronze table that is deduplicated by ``lookback``.
        """
        snapshot = self.bronze.manifest()
        is_recent = col("event_date") >= since.isoformat()
        drift_df = materialize(
            daily_drift(
                raw_df.filter(is_recent),
                self.bronze.read(at=snapshot).filter(is_recent),
            ),
            "drift",
        )
        if drifted_dates := distinct_days(drift_df.filter("drifted"), "event_date"):
            bronze_df = self._bronze_rows(
                raw_df.filter(col("event_date").isin(drifted_dates)), run_time
            )
            self.bronze.replace(
                bronze_df, drifted_dates, based_on=snapshot, gathered=True
            )
        return drift_df

    def build_silver(
        self, events_df: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Rebuild the current orders table from the given bronze or raw events."""
        self.silver.replace(current_orders(events_df, run_time))

    def build_order_history(self, events_df: DataFrame) -> None:
        """Rebuild the table of order versions and their validity intervals."""
        self.order_history.replace(validity_intervals(events_df))

    def build_all_tables(self, events_df: DataFrame) -> None:
        """Rebuild the current state of all source tables."""
        self.all_tables.replace(current_rows(events_df))

    def build_product_demand(
        self, events_df: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Rebuild the current orders' line items, then use them to rebuild the product demand and stock mart."""
        self.order_lines.replace(order_lines(order_state(events_df)))
        demand_df = product_demand(self.order_lines.read(), current_stock(events_df))
        self.product_demand.replace(
            demand_df.withColumn("loaded_date", utc_date(instant(run_time)))
        )

    def current_rows_of(self, source_table: str) -> DataFrame:
        """Return one source table's rows from ``all_tables``, scanning only its partition."""
        return (
            self.all_tables.read()
            .filter(col("table_digest") == md5(lit(source_table)))
            .drop("table_digest")
        )

    def build_gold(
        self,
        silver_df: DataFrame,
        *,
        strict: bool = False,
        run_time: datetime | None = None,
    ) -> None:
        """Rebuild the daily mart and record orders with non-numeric amounts.

        With ``strict``, any such order raises ``BadAmountError`` and leaves the existing mart unchanged.
        """
        with cached(silver_df.drop("payload", "status")) as orders_df:
            rejects_df = amount_rejects(orders_df).withColumn(
                "checked_at", instant(run_time)
            )
            append_records(rejects_df, self._amount_rejects_path)
            if strict and not rejects_df.isEmpty():
                raise BadAmountError(
                    f"some amounts are not numbers; see {self._amount_rejects_path}"
                )
            self.gold.replace(orders_daily(orders_df, run_time))

    def check(
        self,
        tables: Mapping[str, DataFrame],
        assertions: tuple[str, ...] = tuple(CHECKS),
        run_time: datetime | None = None,
    ) -> list[AssertionResult]:
        """Run assertions on the given layers, store all violations, and log the result of each assertion."""
        with cached(violations(tables, assertions)) as violations_df:
            append_records(
                violations_df.withColumn("checked_at", instant(run_time)),
                self._violations_path,
            )
            counts = {
                (layer, name): n
                for layer, name, n in violations_df.groupBy("layer", "assertion")
                .count()
                .collect()
            }
        results = [
            AssertionResult(layer, name, counts.get((layer, name), 0))
            for layer in tables
            for name in assertions
        ]
        for result in results:
            level, status = (
                (logging.INFO, "passed") if result.passed else (logging.ERROR, "failed")
            )
            log.log(level, "assertion %s: %s", status, result)
        return results

    def stored_violations(self) -> DataFrame:
        """Read the assertion violations recorded across all runs."""
        return read_records(self.spark, self._violations_path, schemas.VIOLATION)

    def stored_amount_rejects(self) -> DataFrame:
        """Read the rejected amounts recorded across all runs."""
        return read_records(self.spark, self._amount_rejects_path, AMOUNT_REJECT)

    def _bronze_rows(self, raw_df: DataFrame, run_time: datetime | None) -> DataFrame:
        # Shuffle first so that the parsing is also distributed evenly across tasks.
        return to_bronze(self.bronze.gather(raw_df), run_time)

    def _high_water_mark(self) -> int | None:
        """Return bronze's maximum event time in epoch microseconds, scanning only the latest date partition."""
        latest_partition = sorted(self.bronze.manifest().partitions)[-1:]
        return (
            self.bronze.read(latest_partition)
            .agg(F.max(unix_micros("event_timestamp")))
            .first()[0]
        )
