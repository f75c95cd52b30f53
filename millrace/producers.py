"""Batch jobs that publish to a :class:`~millrace.sources.topic_log.TopicLog`.

Each job returns the persisted messages, so a delivery is reported only after it has been written.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import avro
from millrace.functions.json_encode import encode_json
from millrace.functions.orders import build_order_record
from millrace.functions.partitioners import scattered_partition
from millrace.operators.conversions import tagged_avro
from millrace.operators.delivery import build_envelopes, find_undelivered
from millrace.operators.joins import lookup_join
from millrace.operators.order_lines import (
    BACKFILLED,
    LINE_KEY,
    decode_lines,
    reconcile_with_topic,
)
from millrace.operators.orders import valid_orders
from millrace.operators.users import ACCEPTED, validate_inputs
from millrace.schemas import MESSAGE
from millrace.sources.batch_table import write_next_batch
from millrace.sources.quarantine import write_with_quarantine
from millrace.sources.registry import SchemaRegistry
from millrace.sources.storage import Folder, materialize
from millrace.sources.tables import filter_by_topics
from millrace.sources.topic_log import TopicLog

# Default message headers and key for the shop's producers.
ORDER_HEADERS = {"myTestHeader": "header values are binary"}
USER_HEADERS = {"Course": "messaging"}
USER_KEY = "53"

SCHEMA_MISMATCH = "does not fit the schema"


class PublishResult(NamedTuple):
    deliveries: DataFrame
    refused: DataFrame


class BackfillResult(NamedTuple):
    reconciled: DataFrame
    deliveries: DataFrame
    bad_lines: DataFrame


def produce_orders(
    web_orders: DataFrame,
    log: TopicLog,
    topic: str,
    key: Column | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Publishes every row as Order JSON. Without a ``key``, orders are distributed evenly across partitions."""
    log.require(topic)
    messages = build_envelopes(
        web_orders,
        topic,
        key=key,
        value=encode_json(build_order_record()),
        headers=ORDER_HEADERS,
        seq="order_seq",
        created_at="placed_at",
    )
    return log.publish(messages, batch_id, keyless=scattered_partition)


def ingest_users(user_inputs: DataFrame, output_folder: Folder) -> DataFrame:
    """Validates user inputs and writes accepted and rejected rows to separate partitions."""
    return _write_validation_results(validate_inputs(user_inputs), output_folder)


def produce_users(
    user_inputs: DataFrame,
    log: TopicLog,
    topic: str,
    registry: SchemaRegistry,
    report_folder: Folder,
    key: Column | str = USER_KEY,
    schema_version: int | None = None,
) -> PublishResult:
    """Publishes valid user inputs as Avro. ``key`` may reference the ``record`` column.

    Rows are serialized with ``schema_version`` of the topic's schema, which defaults to the current version.
    Missing fields use their schema defaults, and rows that do not conform to the schema are rejected.
    """
    log.require(topic)
    avro_value = tagged_avro(registry.for_topic(topic, schema_version), avro.USER)
    is_schema_mismatch = (F.col("outcome") == ACCEPTED) & F.col("encoded").isNull()
    encoded = validate_inputs(user_inputs).withColumn("encoded", avro_value)
    validation_results = _write_validation_results(
        encoded.withColumn(
            "outcome",
            F.when(is_schema_mismatch, SCHEMA_MISMATCH).otherwise(F.col("outcome")),
        ),
        report_folder,
    )
    messages = build_envelopes(
        validation_results.where("accepted"),
        topic,
        key=F.lit(key),
        value=F.col("encoded"),
        headers=USER_HEADERS,
        seq="input_seq",
        created_at="entered_at",
    )
    return PublishResult(
        log.publish(messages), validation_results.where("NOT accepted").drop("encoded")
    )


def split_by_known_topic(
    messages: DataFrame, log: TopicLog, report_folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Writes messages partitioned by whether their topic exists and returns ``(accepted, rejected)``."""
    with_topic_config = lookup_join(messages, log.topics(), ["topic"], "left")
    flagged = with_topic_config.select(
        *messages.columns, F.col("partition_count").isNull().alias("refused")
    )
    stored = write_next_batch(flagged, report_folder, ["refused"])
    return stored.where("NOT refused").drop("refused"), stored.where("refused").drop(
        "refused"
    )


def republish_outbox(
    outbox: DataFrame, history: DataFrame, log: TopicLog, report_folder: Folder
) -> PublishResult:
    """Publishes outbox messages missing from both ``log`` and its predecessor, ``history``."""
    undelivered, rejected = split_by_known_topic(
        find_undelivered(outbox, _union_with_history(history, log)), log, report_folder
    )
    return PublishResult(log.publish(undelivered), rejected)


def backfill_orders(
    lines: DataFrame,
    history: DataFrame,
    log: TopicLog,
    topic: str,
    report_folder: Folder,
) -> BackfillResult:
    """Publishes orders found in the files but missing from the topic, in file order and keyed by order ID."""
    log.require(topic)
    invalid_line_text = F.when(F.col("fault").isNotNull(), F.col("line_text"))
    valid_lines, invalid_lines = write_with_quarantine(
        decode_lines(lines).withColumn("line_text", invalid_line_text), report_folder
    )

    published_orders = valid_orders(
        filter_by_topics(_union_with_history(history, log), topic)
    )
    reconciled = materialize(reconcile_with_topic(valid_lines, published_orders))
    missing = reconciled.where(F.col("outcome") == BACKFILLED).withColumn(
        "sent_at", F.current_timestamp()
    )
    messages = build_envelopes(
        missing,
        topic,
        key=F.col("order_id"),
        value=encode_json(F.col("record")),
        seq="line_no",
        created_at="sent_at",
    )
    return BackfillResult(
        reconciled, log.publish(messages, order=LINE_KEY), invalid_lines
    )


def _write_validation_results(results: DataFrame, output_folder: Folder) -> DataFrame:
    return write_next_batch(
        results.withColumn("accepted", F.col("outcome") == ACCEPTED),
        output_folder,
        ["accepted"],
    )


def _union_with_history(history: DataFrame, log: TopicLog) -> DataFrame:
    return history.select(*MESSAGE.names).unionByName(log.read().select(*MESSAGE.names))
