"""Strictly parse the lines of JSON order files and reconcile them with the orders topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_decode import is_blank
from millrace.functions.orders import order_summary
from millrace.operators.decoding import decode_json_values
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import last_per_key
from millrace.schemas import ORDER
from millrace.sources.storage import materialize

LINE_KEY = ("file_name", "line_no")
BACKFILLED = "backfilled"
FATAL = "fatal"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and decode the rest, adding ``record`` and ``fault`` columns."""
    return decode_json_values(
        lines.where(~is_blank(F.col("line_text"))), ORDER, "line_text"
    )


def read_until_fatal(lines: DataFrame) -> DataFrame:
    """Return each file's orders up to its first invalid line, which is reported with the status "fatal"."""
    summaries = decode_lines(lines).select(
        *LINE_KEY, "fault", *order_summary(F.col("record"))
    )
    return truncate_after_fatal(summaries, "line_no")


def truncate_after_fatal(decoded_lines: DataFrame, position_col: str) -> DataFrame:
    """Convert ``fault`` to ``status`` and truncate each file after its first invalid line by ``position_col``."""
    status = F.when(F.col("fault").isNull(), "read").otherwise(FATAL)
    lines = materialize(
        decoded_lines.withColumn("fault", status).withColumnRenamed("fault", "status")
    )
    first_errors = (
        lines.where(F.col("status") == FATAL)
        .groupBy("file_name")
        .agg(F.min(position_col).alias("stop"))
    )
    is_within_cutoff = F.col("stop").isNull() | (F.col(position_col) <= F.col("stop"))
    return (
        lookup_join(lines, first_errors, ["file_name"], "left")
        .where(is_within_cutoff)
        .drop("stop")
    )


def reconcile_with_topic(
    decoded_lines: DataFrame, topic_orders: DataFrame
) -> DataFrame:
    """Return the last line for each order id, with its number of ``lines`` and a reconciliation ``outcome``.

    The outcome is "backfilled" if the id is missing from the topic, "same" if the topic has an identical order,
    and "conflict" otherwise. Each order is looked up twice, by id alone and by id and content, to avoid skew
    when an id has many versions in the topic.
    """
    orders = decoded_lines.where(F.col("record.order_id") != "").select(
        *LINE_KEY, "record.order_id", "record"
    )
    latest_orders = last_per_key(
        orders, ["order_id"], LINE_KEY, F.count("*").alias("lines")
    )
    content_key = F.explode(F.array(F.array("record"), F.array())).alias("content")
    topic_keys = (
        topic_orders.withColumn("record", F.struct(*ORDER.names))
        .select("order_id", content_key)
        .distinct()
    )
    matches = F.count("found")
    return (
        latest_orders.select("*", content_key)
        .join(
            topic_keys.withColumn("found", F.lit(True)), ["order_id", "content"], "left"
        )
        .groupBy(*latest_orders.columns)
        .agg(
            F.when(matches == 0, BACKFILLED)
            .when(matches == 1, "conflict")
            .otherwise("same")
            .alias("outcome")
        )
    )
