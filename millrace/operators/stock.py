"""Compute stock levels and allocate stock to orders.

A *stock* table has ``product_id`` and ``stock_units``. A *claims* table has one row per order and product,
with ``order_id``, ``order_seq``, ``product_id`` and the requested ``units``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from millrace.functions.orders import filter_valid_items
from millrace.operators.ordered import first_per_key, with_running_aggregates, total
from millrace.operators.orders import ORDERED
from millrace.schemas import TOPIC_SORT_COLUMNS

CONFIRMED = "confirmed"
BACKORDERED = "backordered"

# Quantities are unvalidated customer input. A single huge order could overflow a 64-bit sum and fail the job.
CLAIM_UNITS_TYPE = DecimalType(38, 0)


def opening_stock(stock_lots: DataFrame) -> DataFrame:
    """Sum each product's units across all of its lots, including write-offs."""
    units = F.coalesce(F.sum("units"), F.lit(0))
    return (
        stock_lots.where(F.col("product_id") != "")
        .groupBy("product_id")
        .agg(units.alias("stock_units"))
    )


def order_claims(orders: DataFrame, items_column: str = "order_items") -> DataFrame:
    """Sum item quantities per order and product, preserving the order's other columns.

    An order with no valid items gets one claim of 0 units on a null product, so it is not dropped.
    """
    order_columns = [name for name in orders.columns if name != items_column]
    line_items = orders.select(
        *order_columns, F.inline_outer(filter_valid_items(items_column))
    )
    units = F.sum(F.coalesce("quantity", F.lit(0)).cast(CLAIM_UNITS_TYPE))
    return line_items.groupBy(*order_columns, "product_id").agg(units.alias("units"))


def with_stock_position(claims: DataFrame, stock: DataFrame) -> DataFrame:
    """Add the product's ``stock_units`` and ``claimed_units``, its running total including the current claim.

    ``stock`` may also contain the ``units`` claimed before any of ``claims``. It is unioned in as each product's
    first row, which avoids a skewed join on hot products.
    """
    entries = claims.unionByName(stock, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        entries,
        ["product_id"],
        ["order_seq"],
        stocked=total("stock_units"),
        claimed=total("units"),
    )
    return running_totals.where(F.col("order_seq").isNotNull()).select(
        *claims.columns,
        F.coalesce("stocked", F.lit(0)).alias("stock_units"),
        (F.coalesce("claimed", F.lit(0)) + F.col("units")).alias("claimed_units"),
    )


def check_orders(claims: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute ``short_products`` and ``status`` per order. Backorders keep their priority over later orders."""
    order_columns = claims.drop("product_id", "units").columns
    shortage_count = F.count_if(F.col("claimed_units") > F.col("stock_units"))
    return (
        with_stock_position(claims, stock)
        .groupBy(*order_columns)
        .agg(shortage_count.cast("int").alias("short_products"))
        .withColumn(
            "status",
            F.when(F.col("short_products") == 0, CONFIRMED).otherwise(BACKORDERED),
        )
    )


def find_stockouts(claims: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the first claim that exhausts each product's stock. ``claimed_units`` is null on 64-bit overflow."""
    claimed_before = F.col("claimed_units") - F.col("units")
    no_prior_stockout = (claimed_before == 0) | (claimed_before < F.col("stock_units"))
    stock_positions = with_stock_position(claims.where(F.col("units") > 0), stock)
    stockouts = stock_positions.where(
        no_prior_stockout & (F.col("claimed_units") >= F.col("stock_units"))
    )
    return stockouts.withColumn(
        "claimed_units", F.col("claimed_units").try_cast("long")
    )


def remaining_stock(events: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute the stock left after "ordered" events, deduplicating resends by keeping each order's first one."""
    ordered_events = events.where(F.col("status") == ORDERED).select(
        "order_id", *TOPIC_SORT_COLUMNS, filter_valid_items("items").alias("items")
    )
    items = first_per_key(ordered_events, ["order_id"], TOPIC_SORT_COLUMNS).select(
        F.inline("items")
    )
    return (
        items.unionByName(stock, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.sum("stock_units").alias("opening_units"),
            F.sum("quantity").alias("ordered_units"),
        )
        .fillna(0)
        .withColumn("remaining_units", F.col("opening_units") - F.col("ordered_units"))
    )
