"""Gold layer: the daily orders mart and its reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, unix_date, when

from wakeline.functions.amounts import subtract_amounts, mean
from wakeline.functions.times import instant
from wakeline.operators.parsing import with_pushdown_barrier
from wakeline.operators.silver import with_order_fields

GROUP = ("order_date", "region")

_MEASURES = ("order_count", "total_amount", "priced_count")


def orders_daily(silver: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Compute the count, total and mean amount of current orders by last change date and region.

    Orders without a numeric amount are counted but excluded from the total and the mean.
    """
    return _finalize_totals(daily_totals(silver), run_time).drop("priced_count")


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate the additive measures ``order_count``, ``total_amount`` and ``priced_count`` by day and region."""
    grouped = with_order_fields(orders).groupBy(
        col("effective_date").alias("order_date"), "region"
    )
    return grouped.agg(count("*"), F.sum("amount"), count("amount")).toDF(
        *GROUP, *_MEASURES
    )


def apply_total_deltas(
    mart: DataFrame,
    additions: DataFrame,
    retractions: DataFrame,
    run_time: datetime | None,
) -> DataFrame:
    """Apply additions and retractions (both ``daily_totals``) to the mart, dropping groups with no orders left."""

    def with_sign(totals: DataFrame, sign: int) -> DataFrame:
        return totals.select(*GROUP, *_MEASURES, lit(sign).alias("sign"))

    def sum_amounts(sign: int) -> Column:
        return coalesce(F.sum(when(col("sign") == sign, col("total_amount"))), lit(0))

    order_count, priced_count = (
        F.sum(col("sign") * col(name)) for name in ("order_count", "priced_count")
    )
    grouped = (
        with_sign(mart, 1)
        .union(with_sign(additions, 1))
        .union(with_sign(retractions, -1))
        .groupBy(*GROUP)
    )
    totals = grouped.agg(
        order_count,
        when(priced_count > 0, subtract_amounts(sum_amounts(1), sum_amounts(-1))),
        priced_count,
    )
    return _finalize_totals(
        totals.toDF(*GROUP, *_MEASURES).filter("order_count > 0"), run_time
    )


def _finalize_totals(totals: DataFrame, run_time: datetime | None) -> DataFrame:
    avg_amount = mean(col("total_amount"), col("priced_count"))
    return totals.withColumns(
        {"avg_amount": avg_amount, "gold_loaded_at": instant(run_time)}
    )


def amount_rejects(silver: DataFrame) -> DataFrame:
    """Return current orders whose amount is present but not numeric."""
    is_invalid_amount = col("amount_text").isNotNull() & col("amount").isNull()
    orders = with_pushdown_barrier(
        with_order_fields(silver), "is_bad", is_invalid_amount
    )
    return orders.filter("is_bad").select(
        "business_key", "effective_at", "event_id", "amount_text"
    )


def region_trend(gold: DataFrame) -> DataFrame:
    """Compute each region's share of daily orders and its rolling 7-day totals."""
    rolling_window = (
        Window.partitionBy("region")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    # One row per calendar day. A broadcast join avoids sending a day with many regions to a single task.
    day_totals = gold.groupBy("order_date").agg(F.sum("order_count").alias("day_count"))
    return gold.join(broadcast(day_totals), "order_date").select(
        *GROUP,
        "order_count",
        (col("order_count") / col("day_count")).alias("day_share"),
        F.sum("order_count").over(rolling_window).alias("orders_7d"),
        F.sum("total_amount").over(rolling_window).alias("amount_7d"),
    )


def restated_groups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the groups whose count or total differs between two versions of the mart."""

    def prefix_measures(gold: DataFrame, prefix: str) -> DataFrame:
        return gold.withColumnsRenamed(
            {"order_count": f"{prefix}_count", "total_amount": f"{prefix}_total"}
        )

    return (
        prefix_measures(old, "old")
        .unionByName(prefix_measures(new, "new"), allowMissingColumns=True)
        .groupBy(*GROUP)
        .agg(
            *(
                coalesce(F.max(name), lit(0)).alias(name)
                for name in ("old_count", "new_count")
            ),
            *(F.max(name).alias(name) for name in ("old_total", "new_total")),
        )
        .filter(
            (col("old_count") != col("new_count"))
            | ~col("old_total").eqNullSafe(col("new_total"))
        )
    )
