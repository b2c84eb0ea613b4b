"""Order history: point-in-time state, validity intervals, daily balances and an as-of join to customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from wakeline.functions.amounts import subtract_amounts
from wakeline.functions.times import instant, utc_date
from wakeline.operators.parsing import with_fields
from wakeline.operators.silver import (
    ORDERS,
    filter_source_table,
    is_not_deleted,
    with_order_fields,
)
from wakeline.operators.skew import SkewAwareWindow
from wakeline.operators.versions import ROW_KEY, latest, version
from wakeline.session import materialize

CUSTOMERS = "customers"


def state_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's source state at ``as_of``, flagging whether it had been ingested by then."""
    cutoff = instant(as_of)
    prior_events = filter_source_table(raw).filter(
        (col("event_date") <= utc_date(cutoff)) & (col("event_timestamp") <= cutoff)
    )
    delivery = struct(
        "event_timestamp", "event_id", (col("ingested_at") <= cutoff).alias("in_time")
    )
    latest_versions = prior_events.groupBy("business_key").agg(
        F.max(version(through="payload_json", without=ROW_KEY)).alias("winner"),
        F.max(delivery)["in_time"].alias("known_then"),
    )
    return with_order_fields(
        latest_versions.select("*", "winner.*").filter(is_not_deleted())
    ).select(
        "business_key",
        col("event_timestamp").alias("effective_at"),
        "event_id",
        "region",
        "amount",
        "known_then",
    )


def validity_intervals(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per order version, valid until the next change, if any."""

    def deduplicate_versions(changes: DataFrame) -> DataFrame:
        versions = with_order_fields(
            latest(changes, ["event_timestamp", "business_key"], through="payload_json")
        )
        return versions.select(
            "business_key",
            "event_timestamp",
            "operation",
            "event_id",
            "region",
            "amount",
        )

    return (
        SkewAwareWindow(
            filter_source_table(raw),
            ["business_key"],
            ["event_timestamp"],
            deduplicate_versions,
        )
        .following("next", "operation")
        .filter(is_not_deleted())
        .select(
            "business_key",
            col("event_timestamp").alias("valid_from"),
            col("next.event_timestamp").alias("valid_to"),
            col("next").isNull().alias("is_current"),
            col("next.operation").eqNullSafe("delete").alias("ended_by_delete"),
            "event_id",
            "region",
            "amount",
            utc_date("event_timestamp").alias("valid_from_date"),
        )
    )


def daily_balance(raw: DataFrame) -> DataFrame:
    """Return the count and total amount of live orders at the end of each day, per region.

    Each order state is added to its region's balance on its event date and subtracted on the date of its
    next change. Running sums of these deltas give the balance without generating a row per order and day.
    """
    orders = filter_source_table(raw)
    # Deduplicating to at most one row per order and day bounds the size of each window partition.
    end_of_day_states = with_order_fields(
        latest(orders, ["business_key", "event_date"], through="payload_json")
    )
    next_change = lead("event_date").over(
        Window.partitionBy("business_key").orderBy("event_date")
    )
    states = end_of_day_states.withColumn("next_change", next_change).filter(
        is_not_deleted()
    )
    interval_bounds = posexplode(array("event_date", "next_change")).alias("leg", "day")
    deltas = states.select("region", "amount", interval_bounds)
    is_start = col("leg") == 0
    sign = when(is_start, 1).otherwise(-1)

    def sum_amount_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("amount"))), lit(0))

    daily_deltas = (
        deltas.filter(col("day").isNotNull())
        .groupBy("region", "day")
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(when(col("amount").isNotNull(), sign)).alias("priced"),
            subtract_amounts(sum_amount_if(is_start), sum_amount_if(~is_start)).alias(
                "amount"
            ),
        )
    )
    region_window = Window.partitionBy("region").orderBy("day")
    balances = daily_deltas.select(
        "region",
        "day",
        date_sub(lead("day").over(region_window), 1).alias("unchanged_until"),
        F.sum("orders").over(region_window).alias("live_orders"),
        when(
            F.sum("priced").over(region_window) > 0, F.sum("amount").over(region_window)
        ).alias("total_amount"),
    )
    last_day = orders.agg(F.max("event_date")).scalar()
    return (
        balances.filter(col("live_orders") > 0)
        .withColumn("unchanged_until", coalesce("unchanged_until", last_day))
        .withColumn("balance_date", explode(sequence("day", "unchanged_until")))
        .select("balance_date", "region", "live_orders", "total_amount")
    )


def with_customer_state(raw: DataFrame) -> DataFrame:
    """As-of join each order version to the customer version in effect at its event time.

    Versions from both tables form one timeline per customer, and the latest customer version is
    forward-filled onto each order. No order is ever paired with more than one candidate.
    """
    is_order = col("source_table") == ORDERS
    events = raw.filter(col("source_table").isin(ORDERS, CUSTOMERS))
    versions = latest(
        events, ["event_timestamp", *ROW_KEY], through="payload_json"
    ).filter(is_not_deleted() | ~is_order)
    customer = struct(
        col("event_timestamp").alias("since"), is_not_deleted().alias("exists"), "tier"
    )
    timeline = with_fields(
        versions, "payload_json", tier="tier", buyer="customer"
    ).select(
        when(is_order, col("buyer"))
        .otherwise(col("business_key"))
        .alias("customer_key"),
        "event_timestamp",
        is_order.cast("int").alias("is_order"),
        "business_key",
        "event_id",
        when(~is_order, customer).alias("customer"),
    )
    timeline = materialize(timeline, "customer-timeline")
    return (
        SkewAwareWindow(
            timeline, ["customer_key"], ["event_timestamp", "is_order", "business_key"]
        )
        .running_max("match", col("customer"))
        .filter(col("is_order") == 1)
        .select(
            "business_key",
            "event_timestamp",
            "event_id",
            "customer_key",
            when(col("match.exists"), col("match.since")).alias(
                "customer_effective_at"
            ),
            when(col("match.exists"), col("match.tier")).alias("tier"),
        )
    )
