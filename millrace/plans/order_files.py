"""Reading, writing and backfilling orders stored as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.orders import order_summary
from millrace.operators.order_lines import LINE_KEY, read_until_fatal
from millrace.operators.orders import explode_items
from millrace.plans.moments import SECOND_WEEK
from millrace.producers import backfill_orders
from millrace.schemas import ORDER
from millrace.sources.order_files import OrderFileLog
from millrace.sources.storage import create_work_folder
from millrace.sources.tables import Tables
from millrace.sources.topic_log import TopicLog
from millrace.streaming.job import AppendJob


def order_file_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends web orders to a new file log in weekly batches and reads them back as one row per item."""
    log = OrderFileLog(create_work_folder(spark, "order-files"))
    for weekly_orders in _split_orders_by_week(Tables(spark, data_dir)):
        log.append(weekly_orders)
    return explode_items(log.read())


def order_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses order files into typed orders. A malformed line is reported and stops the read of that file only."""
    return read_until_fatal(Tables(spark, data_dir).read_or_empty("order_file_lines"))


def order_file_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams a growing file log in three runs that share a checkpoint, and reports which run read each order."""
    work_folder = create_work_folder(spark, "order-file-reader")
    log = OrderFileLog(work_folder / "log")

    def run_reader(run_no: int) -> AppendJob:
        orders = log.stream().select(
            F.lit(run_no).alias("run_no"), *order_summary(F.struct(*ORDER.names))
        )
        reader = AppendJob(orders, work_folder / "reader")
        reader.catch_up()
        return reader

    for run_no, weekly_orders in enumerate(
        _split_orders_by_week(Tables(spark, data_dir)), start=1
    ):
        log.append(weekly_orders)
        run_reader(run_no)
    return run_reader(3).read()


def order_file_backfill(
    spark: SparkSession, data_dir: str, partitions: int = 6
) -> DataFrame:
    """Reconciles the order files with the orders topic and publishes the orders missing from the topic.

    ``partitions`` is the topic's partition count. It cannot be inferred from the messages because the last
    partition may be empty.
    """
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "backfill")
    history = tables.log("orders")
    log = TopicLog.create(work_folder / "log", {"orders": partitions}, after=history)
    backfill = backfill_orders(
        tables.read("order_file_lines"), history, log, "orders", work_folder / "lines"
    )
    return backfill.reconciled.select(
        "order_id", *LINE_KEY, "lines", "record.total_price", "outcome"
    )


def _split_orders_by_week(tables: Tables) -> list[DataFrame]:
    orders = tables.read("web_orders").withColumnRenamed("order_items", "items")
    return [
        orders.where(F.col("placed_at") < SECOND_WEEK),
        orders.where(F.col("placed_at") >= SECOND_WEEK),
    ]
