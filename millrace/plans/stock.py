"""Inventory tracking and stock allocation for orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.allocation import allocate
from millrace.operators.decoding import decode_json_values, flatten_valid_orders
from millrace.operators.orders import ORDERED, deduplicate_submissions
from millrace.operators.stock import (
    check_orders,
    opening_stock,
    order_claims,
    remaining_stock,
)
from millrace.schemas import ORDER_EVENT, POSITION
from millrace.sources.batch_table import write_next_batch
from millrace.sources.quarantine import write_with_quarantine
from millrace.sources.storage import materialize, create_work_folder
from millrace.sources.tables import Tables
from millrace.streaming.replay import Replay
from millrace.streaming.sales import SoldOutAlerts
from millrace.streaming.shop import Shop


def order_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks orders against opening stock in arrival order and marks each as confirmed or backordered."""
    tables = Tables(spark, data_dir)
    return check_orders(materialize(_get_order_claims(tables)), _stock(tables))


def order_stock_allocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocates stock first come, first served, with no partial fills, and writes the remaining stock."""
    tables = Tables(spark, data_dir)
    allocation = allocate(_get_order_claims(tables), _stock(tables))
    write_next_batch(allocation.stock_left, create_work_folder(spark, "stock-left"))
    return allocation.orders


def inventory_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each product's stock after applying "ordered" events. Quarantines invalid events with their offsets."""
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "inventory")
    decoded = decode_json_values(tables.log("order_events"), ORDER_EVENT)
    ordered_or_invalid = decoded.where(
        F.col("fault").isNotNull() | (F.col("record.status") == ORDERED)
    )
    events = write_with_quarantine(
        ordered_or_invalid.select(*POSITION, "created_at", "record", "fault"),
        work_folder / "events",
    )
    return write_next_batch(
        remaining_stock(flatten_valid_orders(events.passed), _stock(tables)),
        work_folder / "stock",
    )


def stream_sold_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emits one alert per product when a streamed order exhausts its stock, resuming after a restart."""
    tables = Tables(spark, data_dir)
    replay = Replay.in_order_of(tables.read("web_orders"), "order_seq")
    return replay.feed(
        SoldOutAlerts(
            replay.stream(), _stock(tables), create_work_folder(spark, "alerts")
        )
    )


def shop_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the shop's order, inventory and notification services, connected by topics, resuming after a restart."""
    tables = Tables(spark, data_dir)
    replay = Replay.in_order_of(tables.read("web_orders"), "order_seq")
    return replay.feed(
        Shop(
            replay.stream(),
            materialize(_stock(tables)),
            create_work_folder(spark, "shop"),
        )
    )


def _get_order_claims(tables: Tables) -> DataFrame:
    return order_claims(
        deduplicate_submissions(
            tables.read("web_orders").select("order_id", "order_seq", "order_items")
        )
    )


def _stock(tables: Tables) -> DataFrame:
    return opening_stock(tables.read("stock_lots"))
