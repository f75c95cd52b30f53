"""Order construction, lifecycle tracking and sales analytics."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.orders import items_total, totals_differ
from millrace.functions.times import HOUR
from millrace.models import rejection
from millrace.operators import orders
from millrace.operators.baskets import frequent_pairs
from millrace.operators.consumer_groups import positions
from millrace.operators.conversions import repair_legacy_orders
from millrace.operators.order_building import nest_orders, generate_random_orders
from millrace.operators.order_chains import audit_chains
from millrace.operators.sketches import frequent_products
from millrace.plans.moments import TRAINING_END
from millrace.schemas import ITEM, POSITION
from millrace.sources.batch_table import write_next_batch
from millrace.sources.quarantine import write_with_quarantine
from millrace.sources.storage import materialize, create_work_folder
from millrace.sources.tables import Tables, filter_by_topics
from millrace.streaming.job import SnapshotJob
from millrace.streaming.order_views import (
    DailyEventCounts,
    OrderNotifications,
    OrderStore,
    OrderTimeouts,
)
from millrace.streaming.replay import Replay
from millrace.streaming.sales import RevenueWindows


def orders_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalizes the order, line item and product tables into nested orders, writes them, and lists their items."""
    tables = Tables(spark, data_dir)
    nested = nest_orders(
        tables.read("orders"), tables.read("lineitem"), tables.read("part")
    )
    items = orders.explode_items(
        write_next_batch(nested, create_work_folder(spark, "nested-orders"))
    )
    return items.select("order_id", "item_no", "user_id", "total_price", *ITEM.names)


def orders_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generates one synthetic order per web order from a fixed seed, to load a log with comparable volume."""
    generated = generate_random_orders(
        spark.range(Tables(spark, data_dir).read("web_orders").count()), seed=0
    )
    return generated.select(
        "order_id",
        "user_id",
        F.array_size("items").alias("item_count"),
        "total_price",
        F.to_json(F.struct("*")).alias("order_json"),
    )


def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputes each web order's total from its items and flags mismatches with the declared total."""
    return orders.check_totals(Tables(spark, data_dir).read("web_orders"))


def legacy_order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrates legacy orders with camelCase field names to a new topic and returns the decoded results."""
    repair_results = repair_legacy_orders(
        Tables(spark, data_dir).log("orders"), "orders_repaired"
    )
    repaired = write_with_quarantine(
        repair_results, create_work_folder(spark, "repaired-orders")
    ).passed
    return orders.valid_orders(repaired).select(
        "partition_no",
        "msg_offset",
        "order_id",
        "user_id",
        "total_price",
        F.array_join("items.product_id", ",").alias("product_ids"),
        totals_differ(F.col("total_price"), items_total(F.col("items"))).alias(
            "total_differs"
        ),
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates units ordered and revenue per product from the orders topic."""
    return orders.sales_by_product(
        orders.valid_orders(Tables(spark, data_dir).log("orders"))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds product pairs that co-occur in at least three orders, so they can be stocked together."""
    submissions = (
        Tables(spark, data_dir)
        .read("web_orders")
        .select("order_id", "order_seq", "order_items")
    )
    return frequent_pairs(orders.deduplicate_submissions(submissions), min_baskets=3)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks products that account for at least 1% of streamed order items, using a single fixed-size sketch."""
    top_products = frequent_products(
        Tables(spark, data_dir).stream("web_orders"), share=0.01
    )
    job = SnapshotJob(top_products, create_work_folder(spark, "top-products"))
    job.catch_up()
    return job.read()


def stream_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates count and revenue of deduplicated orders over one-hour windows that slide every 15 minutes."""
    replay = Replay.in_order_of(
        Tables(spark, data_dir).read("web_orders").drop("order_items"), "order_seq"
    )
    work_folder = create_work_folder(spark, "revenue")
    return replay.feed(
        RevenueWindows(
            replay.stream(), work_folder, length=HOUR, step=timedelta(minutes=15)
        )
    )


def order_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports daily counts of completed, rejected and open orders, along with time to completion."""
    return orders.daily_outcomes(*_read_orders_and_events(Tables(spark, data_dir)))


def order_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds orders whose event sequence (placed, items ordered, completed) is incomplete or inconsistent."""
    tables = Tables(spark, data_dir)
    placed_orders = orders.valid_orders(tables.log("orders"), ["order_id", "items"])
    return audit_chains(
        placed_orders,
        orders.valid_events(
            tables.log("order_events"), ["order_id", "items", "status"]
        ),
    )


def order_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves a rejection classifier on orders before ``TRAINING_END``, then scores the remaining orders."""
    labelled = materialize(
        rejection.labelled_orders(*_read_orders_and_events(Tables(spark, data_dir)))
    )
    model_path = create_work_folder(spark, "rejection-model").path
    rejection.train(labelled, until=TRAINING_END).save(model_path)
    holdout_orders = labelled.where(F.col("created_at") >= TRAINING_END)
    scored = rejection.score(holdout_orders, LogisticRegressionModel.load(model_path))
    return scored.select(
        "order_id",
        "total_price",
        F.col("rejected_at").isNotNull().alias("rejected"),
        "risk",
    )


def order_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the order and event streams into an order status table, resuming after a restart."""
    replay = _replay_values(spark, data_dir, "orders", "order_events")
    return replay.feed(
        OrderStore(
            *_order_and_event_streams(replay), create_work_folder(spark, "order-store")
        )
    )


def order_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one email or SMS notification per completed order in the event stream, resuming after a restart."""
    replay = _replay_values(spark, data_dir, "order_events")
    contacts = Tables(spark, data_dir).read("user_contacts")
    return replay.feed(
        OrderNotifications(
            replay.stream(), contacts, create_work_folder(spark, "notices")
        )
    )


def stream_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches the order and event streams and flags orders with no terminal event within one hour."""
    replay = _replay_values(spark, data_dir, "orders", "order_events")
    return replay.feed(
        OrderTimeouts(
            *_order_and_event_streams(replay),
            create_work_folder(spark, "timeouts"),
            patience=HOUR
        )
    )


def stream_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills daily event counts up to the warehouse group's committed offsets, then cuts over to the stream."""
    tables = Tables(spark, data_dir)
    cutover_offsets = positions(
        tables.read("offset_commits").where(F.col("group_id") == "warehouse")
    )
    replay = _replay_values(spark, data_dir, "order_events")
    view = DailyEventCounts(
        replay.stream(), cutover_offsets, create_work_folder(spark, "event-counts")
    )
    view.backfill(tables.log("order_events"))
    return replay.feed(view)


def _read_orders_and_events(tables: Tables) -> tuple[DataFrame, DataFrame]:
    events = orders.valid_events(tables.log("order_events"), orders.STATUS_FIELDS)
    return orders.valid_orders(tables.log("orders")), events


def _replay_values(spark: SparkSession, data_dir: str, *topics: str) -> Replay:
    messages = (
        Tables(spark, data_dir)
        .log(*topics)
        .select(*POSITION, "msg_value", "created_at")
    )
    return Replay.in_order_of(messages, "created_at")


def _order_and_event_streams(replay: Replay) -> tuple[DataFrame, DataFrame]:
    return filter_by_topics(replay.stream(), "orders"), filter_by_topics(
        replay.stream(), "order_events"
    )
