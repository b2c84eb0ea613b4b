"""Line items of current orders, and product demand compared with stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, posexplode

from wakeline.functions.amounts import parse_amount
from wakeline.functions.json_texts import extract_element_fields
from wakeline.operators.parsing import with_fields
from wakeline.operators.silver import filter_source_table, is_not_deleted
from wakeline.operators.versions import latest

INVENTORY = "inventory"


def order_lines(state: DataFrame) -> DataFrame:
    """Explode the ``lines`` of each live order in an ``order_state``, including elements that are not JSON objects."""
    elements = posexplode(
        extract_element_fields("payload_json", "lines", ["sku", "qty"])
    ).alias("place", "line")
    lines = state.filter(is_not_deleted()).select(
        "business_key", "effective_date", elements
    )
    return lines.select(
        "business_key",
        (col("place") + 1).alias("line_no"),
        "line.sku",
        parse_amount(col("line.qty")).alias("quantity"),
        "effective_date",
    )


def current_stock(events: DataFrame) -> DataFrame:
    """Return each non-deleted inventory ``sku`` with its ``on_hand`` quantity (null if not numeric)."""
    items = latest(
        filter_source_table(events, INVENTORY), ["business_key"], through="payload_json"
    ).filter(is_not_deleted())
    return with_fields(items, "payload_json", on_hand="on_hand").select(
        col("business_key").alias("sku"), parse_amount(col("on_hand")).alias("on_hand")
    )


def product_demand(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Total the lines, orders and quantity per ordered SKU, including null, and left join ``current_stock``."""
    demand = lines.groupBy("sku").agg(
        count("*").alias("line_count"),
        count_distinct("business_key").alias("order_count"),
        F.sum("quantity").alias("total_qty"),
    )
    inventory = stock.select("sku", lit(True).alias("in_inventory"), "on_hand")
    return demand.join(inventory, "sku", "left").fillna({"in_inventory": False})
