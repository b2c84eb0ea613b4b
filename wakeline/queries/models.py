"""Bronze, silver and gold: full builds, incremental runs, order history and assertions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    inline,
    lit,
    struct,
    try_sum,
    when,
)

from wakeline.functions.times import DAY, instant
from wakeline.operators import assertions, bronze, gold, order_history, silver
from wakeline.plans.incremental import OrdersMart
from wakeline.plans.warehouse import Warehouse
from wakeline.queries import RUN_TIME
from wakeline.schemas import AMOUNT_TYPE, EVENT_HEADER, ORDER_FIELDS
from wakeline.session import materialize, new_scratch_path
from wakeline.sources.datasets import Dataset
from wakeline.sources.records import empty_dataframe

# Default timestamps for the runs that precede the final run.
EARLIER_RUN = datetime(2026, 3, 21, tzinfo=UTC)
EARLIER_GOLD_RUN = datetime(2026, 3, 28, tzinfo=UTC)
WEEKLY_RUNS = tuple(datetime(2026, 3, day, tzinfo=UTC) for day in (9, 16, 23))

LOOKBACK = timedelta(hours=72)


def arrived_before(moment: datetime) -> Column:
    """Return a predicate matching raw rows ingested before ``moment``."""
    return col("ingested_at") < instant(moment)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all three layers; return daily row counts per layer and gold's total amount."""
    warehouse = _new_warehouse(spark)
    warehouse.run(Dataset(spark, data_dir).raw_events(), run_time=RUN_TIME)

    def read_layer(layer: str, *amount_cols: str) -> DataFrame:
        table = getattr(warehouse, layer)
        partition_col = col(table.layout.partition_by)
        return table.read().select(
            lit(layer).alias("layer"), partition_col.alias("table_day"), *amount_cols
        )

    return (
        read_layer("gold", "total_amount")
        .unionByName(
            read_layer("bronze").union(read_layer("silver")), allowMissingColumns=True
        )
        .groupBy("layer", "table_day")
        .agg(count("*").alias("row_count"), F.sum("total_amount").alias("total_amount"))
    )


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, first_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return gold after two scheduled runs. The second appends only newer events, so it skips late arrivals."""
    raw_df = Dataset(spark, data_dir).raw_events()
    warehouse = _new_warehouse(spark)
    warehouse.run(raw_df.filter(arrived_before(first_run)), run_time=first_run)
    warehouse.run(raw_df, run_time=RUN_TIME)
    return warehouse.gold.read().drop("gold_loaded_at")


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze and return it, with null for payloads that are not valid JSON."""
    warehouse = _new_warehouse(spark)
    warehouse.load_bronze(Dataset(spark, data_dir).raw_events(), run_time=RUN_TIME)
    return warehouse.bronze.read().select(
        *EVENT_HEADER,
        when(col("payload_parsed"), col("payload_json")).alias("payload"),
        when(col("before_parsed"), col("payload_before_json")).alias("payload_before"),
        "schema_version",
        "partition_date",
        "bronze_loaded_at",
        "payload_parsed",
        "before_parsed",
    )


def bronze_incremental(
    spark: SparkSession, data_dir: str, first_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return bronze after an initial load and two high-water mark loads, tagging each row with its load run."""
    return _bronze_after_runs(
        Dataset(spark, data_dir), [first_run], [RUN_TIME, RUN_TIME + DAY], lookback=None
    )


def bronze_lookback_merge(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = WEEKLY_RUNS,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return bronze after lookback loads that deduplicate by event ID, tagging each row with its load run."""
    return _bronze_after_runs(
        Dataset(spark, data_dir), earlier_runs, [RUN_TIME], lookback
    )


def bronze_skipped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that each daily incremental load would skip without a lookback."""
    return bronze.daily_run_losses(Dataset(spark, data_dir).raw_events())


def bronze_lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events daily loads would miss with lookbacks of up to two weeks, to help size the window."""
    return bronze.lookback_coverage(Dataset(spark, data_dir).raw_events())


def bronze_catch_up(
    spark: SparkSession, data_dir: str, first_run: datetime = EARLIER_RUN
) -> DataFrame:
    """After two loads by high-water mark, reload the days that lack late events; count each day before and after."""
    raw_df = Dataset(spark, data_dir).raw_events()
    warehouse = _new_warehouse(spark)
    warehouse.load_bronze(raw_df.filter(arrived_before(first_run)), run_time=first_run)
    warehouse.load_bronze(raw_df, run_time=RUN_TIME)
    drift_df = warehouse.catch_up_bronze(raw_df, run_time=RUN_TIME)
    after_df = (
        warehouse.bronze.read()
        .groupBy("event_date")
        .agg(count("*").alias("rows_after"))
    )
    return drift_df.join(after_df, "event_date").select(
        "event_date",
        col("bronze_rows").alias("rows_before"),
        "rows_after",
        col("drifted").alias("reloaded"),
    )


def silver_orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current state of every non-deleted order."""
    warehouse = _new_warehouse(spark)
    warehouse.build_silver(Dataset(spark, data_dir).raw_events(), RUN_TIME)
    return warehouse.silver.read().drop("effective_date", *ORDER_FIELDS)


def silver_all_tables_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current state of all source tables, with one partition per table."""
    warehouse = _new_warehouse(spark)
    warehouse.build_all_tables(Dataset(spark, data_dir).raw_events())
    return warehouse.all_tables.read().drop("table_digest")


def silver_merge_upsert(
    spark: SparkSession, data_dir: str, first_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Write silver as of ``first_run``, upsert later arrivals, and return the merge action for each order."""
    raw_df = Dataset(spark, data_dir).raw_events()
    mart = OrdersMart(spark, new_scratch_path(spark, "mart"))
    mart.merge(raw_df.filter(arrived_before(first_run)))
    before_df = mart.state()
    mart.merge(raw_df.filter(~arrived_before(first_run)))
    return silver.merge_actions(before_df, mart.state())


def typed_replica_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every source table with a typed column per payload field, and profile the stored columns."""
    replicas = _new_warehouse(spark).replicas
    replicas.build(silver.current_rows(Dataset(spark, data_dir).raw_events()))

    def profile_field(field_info: Row) -> Column:
        value_col = col(field_info.column_name)
        total = (
            lit(None)
            if field_info.column_type == "string"
            else try_sum(value_col.cast(AMOUNT_TYPE))
        )
        metadata_cols = map(
            lit, (field_info.source_table, field_info.field, field_info.column_type)
        )
        return struct(
            *metadata_cols, count("*"), count(value_col), total.cast(AMOUNT_TYPE)
        )

    columns = dict.fromkeys(("source_table", "field", "column_type"), "string")
    stats_df = empty_dataframe(
        spark,
        columns
        | {"row_count": "bigint", "filled_count": "bigint", "total": AMOUNT_TYPE},
    )
    for df, fields in replicas.tables().values():
        if fields:
            stats_df = stats_df.union(
                df.agg(array(*map(profile_field, fields)).alias("all")).select(
                    inline("all")
                )
            )
    return stats_df


def order_lines_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current orders' line items, and return the product demand and inventory mart."""
    warehouse = _new_warehouse(spark)
    warehouse.build_product_demand(Dataset(spark, data_dir).raw_events(), RUN_TIME)
    return warehouse.product_demand.read().drop("loaded_date")


def order_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed region and amount of every order change, and classify the amount as ok, missing or bad."""
    df = silver.with_order_fields(
        silver.filter_source_table(Dataset(spark, data_dir).raw_events(spread=True))
    )
    state = (
        when(col("amount").isNotNull(), "ok")
        .when(col("amount_text").isNull(), "missing")
        .otherwise("bad")
    )
    return df.select(
        "event_id",
        "event_timestamp",
        "business_key",
        "region",
        "amount",
        state.alias("amount_state"),
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = EARLIER_RUN
) -> DataFrame:
    """Return a point-in-time snapshot of orders, flagging whether each version had been ingested by ``moment``."""
    return order_history.state_as_of(Dataset(spark, data_dir).raw_events(), moment)


def orders_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every order version with its validity interval (SCD Type 2)."""
    warehouse = _new_warehouse(spark)
    warehouse.build_order_history(Dataset(spark, data_dir).raw_events())
    return warehouse.order_history.read().drop("valid_from_date")


def orders_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count and total amount of non-deleted orders per region."""
    return order_history.daily_balance(Dataset(spark, data_dir).raw_events())


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order change with the customer's tier as of the event time."""
    return order_history.with_customer_state(Dataset(spark, data_dir).raw_events())


def gold_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily orders mart and its report of invalid amounts, and return the mart."""
    warehouse = _new_warehouse(spark)
    warehouse.build_gold(
        silver.current_orders(Dataset(spark, data_dir).raw_events(), RUN_TIME),
        run_time=RUN_TIME,
    )
    return warehouse.gold.read()


def gold_amount_rejects(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return current orders with non-numeric amounts. With ``strict``, also build gold, which fails if any exist."""
    orders_df = silver.current_orders(Dataset(spark, data_dir).raw_events(), RUN_TIME)
    if strict:
        _new_warehouse(spark).build_gold(orders_df, strict=True, run_time=RUN_TIME)
    return gold.amount_rejects(orders_df)


def gold_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of daily orders and its trailing seven-day totals, for dashboards."""
    return gold.region_trend(
        gold.orders_daily(silver.current_orders(Dataset(spark, data_dir).raw_events()))
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, first_run: datetime = EARLIER_GOLD_RUN
) -> DataFrame:
    """Write gold as of ``first_run``, refresh it with later arrivals, and return the restated groups."""
    raw_df = Dataset(spark, data_dir).raw_events()
    mart = OrdersMart(spark, new_scratch_path(spark, "mart"))
    mart.merge(raw_df.filter(arrived_before(first_run)))
    mart.refresh_gold(first_run)
    before_df = mart.gold.read()
    mart.merge(raw_df.filter(~arrived_before(first_run)))
    mart.refresh_gold(RUN_TIME)
    return gold.restated_groups(before_df, mart.gold.read())


def assert_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three layers' unique-key assertions, and return the stored violations."""
    warehouse = _new_warehouse(spark)
    warehouse.check(
        _build_layers(Dataset(spark, data_dir)), (assertions.UNIQUE_KEY,), RUN_TIME
    )
    return warehouse.stored_violations().select(
        "layer", col("evidence").alias("key_value"), "row_count"
    )


def assert_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three layers' non-null assertions, store the violating rows, and count the nulls per column."""
    tables = _build_layers(Dataset(spark, data_dir))
    _new_warehouse(spark).check(tables, (assertions.NOT_NULL,), RUN_TIME)
    return assertions.null_counts(tables)


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _build_layers(dataset: Dataset) -> dict[str, DataFrame]:
    """Build all three layers in full. Only silver is materialized, as it is costly to build and read repeatedly."""
    df = dataset.raw_events()
    orders = materialize(silver.current_orders(df, RUN_TIME), "silver")
    return {
        "bronze": bronze.to_bronze(df, RUN_TIME),
        "silver": orders,
        "gold": gold.orders_daily(orders, RUN_TIME),
    }


def _bronze_after_runs(
    dataset: Dataset,
    earlier_runs: Sequence[datetime],
    final_runs: Sequence[datetime],
    lookback: timedelta | None,
) -> DataFrame:
    """Load bronze once per run and tag each row with its run number, derived from the load timestamp.

    Earlier runs read only rows ingested before their run time; final runs read all rows.
    """
    raw_df = dataset.raw_events()
    warehouse = _new_warehouse(dataset.spark)
    for run_time in earlier_runs:
        warehouse.load_bronze(
            raw_df.filter(arrived_before(run_time)),
            lookback=lookback,
            run_time=run_time,
        )
    for run_time in final_runs:
        warehouse.load_bronze(raw_df, lookback=lookback, run_time=run_time)
    run_number = array_position(
        array(*map(instant, [*earlier_runs, *final_runs])), col("bronze_loaded_at")
    )
    return warehouse.bronze.read().select(
        *EVENT_HEADER, run_number.cast("int").alias("load_run")
    )
