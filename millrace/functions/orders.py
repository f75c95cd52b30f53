"""Column expressions for orders and their line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.records import fill_nulls_with_zero_values
from millrace.schemas import ORDER

# Totals within half a cent of each other are considered equal.
TOTAL_TOLERANCE = 0.005


def build_order_record() -> Column:
    """Build an Order record from a ``web_orders`` row, replacing nulls with "", 0 or an empty array."""
    order = F.struct(
        "order_id", "user_id", F.col("order_items").alias("items"), "total_price"
    )
    return fill_nulls_with_zero_values(order, ORDER)


def items_total(items: Column) -> Column:
    """Sum price times quantity over the items, in array order."""
    return F.aggregate(
        items, F.lit(0.0), lambda total, item: total + item["price"] * item["quantity"]
    )


def items_units(items: Column) -> Column:
    """Sum the item quantities. Return null on 64-bit overflow so that one bad order cannot crash a consumer."""
    return F.aggregate(
        items,
        F.lit(0).cast("long"),
        lambda units, item: F.try_add(units, item["quantity"]),
    )


def totals_differ(declared: Column, computed: Column) -> Column:
    return F.abs(declared - computed) > TOTAL_TOLERANCE


def filter_valid_items(items: Column | str) -> Column:
    """Keep the items with a non-empty product ID and a positive quantity."""
    return F.filter(
        items, lambda item: is_non_empty(item["product_id"]) & (item["quantity"] > 0)
    )


def order_summary(order: Column) -> list[Column]:
    """Return the ``order_id``, ``user_id``, ``total_price``, ``item_count`` and ``units`` columns for an Order."""
    return [
        order["order_id"].alias("order_id"),
        order["user_id"].alias("user_id"),
        order["total_price"].alias("total_price"),
        F.array_size(order["items"]).alias("item_count"),
        items_units(order["items"]).alias("units"),
    ]
