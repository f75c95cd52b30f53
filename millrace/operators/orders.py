"""DataFrame transformations for orders: flattening, totals, sales and outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.orders import (
    items_total,
    build_order_record,
    totals_differ,
    filter_valid_items,
)
from millrace.functions.times import micros_between, utc_date
from millrace.operators.decoding import decode_json_values, flatten_valid_orders
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import first_per_key, last_per_key, with_row_number
from millrace.schemas import ITEM, ORDER, ORDER_EVENT, TOPIC_SORT_COLUMNS
from millrace.sources.storage import materialize

ORDERED = "ordered"
REJECTED = "rejected"
COMPLETED = "completed"

# Order lifecycle stages, from least advanced (no events yet) to most advanced.
STAGES = ("new", ORDERED, REJECTED, COMPLETED)

# The event fields that most jobs need.
STATUS_FIELDS = ("order_id", "user_id", "status")


def valid_orders(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Decode and flatten messages that are valid Order JSON with an order id, selecting ``fields`` (default: all)."""
    return flatten_valid_orders(decode_json_values(messages, ORDER, keep=fields))


def valid_events(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Like :func:`valid_orders`, but for order events, which also have a ``status``."""
    return flatten_valid_orders(decode_json_values(messages, ORDER_EVENT, keep=fields))


def stage_index(status: Column) -> Column:
    """Map an event status to its index in :data:`STAGES`. Unknown statuses map to 0."""
    return F.greatest(
        F.array_position(F.lit(list(STAGES)), status).cast("int") - 1, F.lit(0)
    )


def deduplicate_submissions(web_orders: DataFrame) -> DataFrame:
    """Keep the first submission per non-empty order id, so a resubmitted form does not create a new order."""
    return first_per_key(
        web_orders.where(F.col("order_id") != ""), ["order_id"], ["order_seq"]
    )


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into rows with a 1-based ``item_no``. An order with no items keeps one row, numbered 0."""
    order_cols = [name for name in orders.columns if name != "items"]
    return orders.select(
        *order_cols, F.posexplode_outer("items").alias("place", "item")
    ).select(
        *order_cols,
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("item_no"),
        *[f"item.{n}" for n in ITEM.names],
    )


def check_totals(web_orders: DataFrame) -> DataFrame:
    """Recompute each order's total from its items and compare it with the declared total."""
    order = build_order_record()
    totals = web_orders.select(
        "order_seq",
        "order_id",
        order["total_price"].alias("declared_total"),
        items_total(order["items"]).alias("computed_total"),
    )
    return totals.withColumn(
        "mismatch", totals_differ(F.col("declared_total"), F.col("computed_total"))
    )


def sales_by_product(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue per product, using the latest version of each of the :func:`valid_orders`."""
    versions = orders.select(
        "order_id", *TOPIC_SORT_COLUMNS, filter_valid_items("items").alias("items")
    )
    items = last_per_key(versions, ["order_id"], TOPIC_SORT_COLUMNS).select(
        "order_id", F.inline("items")
    )
    # The rows are still partitioned by order, so this step replaces a distinct count without a shuffle.
    per_order = items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
    )
    return per_order.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def daily_outcomes(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Report order counts by stage, and the exact median and maximum completion time, per order start date."""
    starts = orders.select(
        "order_id", F.col("created_at").alias("started_at"), F.lit(0).alias("stage")
    )
    event_stages = events.select(
        "order_id",
        stage_index(F.col("status")).alias("stage"),
        F.when(F.col("status") == COMPLETED, F.col("created_at")).alias("completed_at"),
    )
    lifecycles = materialize(
        starts.unionByName(event_stages, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            utc_date(F.min("started_at")).alias("order_date"),
            F.max("stage").alias("stage"),
            (micros_between(F.min("started_at"), F.min("completed_at")) / 1e6).alias(
                "seconds"
            ),
        )
        .where(F.col("order_date").isNotNull())
    )
    outcomes = {
        "completed": COMPLETED,
        "rejected": REJECTED,
        "in_progress": ORDERED,
        "untouched": STAGES[0],
    }
    counts = lifecycles.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        *[
            F.count_if(F.col("stage") == STAGES.index(stage)).alias(name)
            for name, stage in outcomes.items()
        ],
        F.max("seconds").alias("max_seconds"),
    )
    report = counts.join(
        _daily_median(lifecycles.where(F.col("seconds").isNotNull())),
        "order_date",
        "left",
    )
    return report.select(
        "order_date", "orders", *outcomes, "median_seconds", "max_seconds"
    )


def _daily_median(durations: DataFrame) -> DataFrame:
    """Compute the median by rank, because the built-in ``median`` holds a whole day's values in one task's memory."""
    ranked = with_row_number(durations, ["order_date"], ["seconds", "order_id"], "rank")
    with_counts = lookup_join(
        ranked, durations.groupBy("order_date").count(), ["order_date"]
    )
    median_rows = with_counts.where(
        F.abs(2 * F.col("rank") - (F.col("count") - 1)) <= 1
    )
    return median_rows.groupBy("order_date").agg(
        F.avg("seconds").alias("median_seconds")
    )
