"""Plans for reading topics: subscriptions, consumer groups and queue routing."""

import json
import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import avro
from millrace.functions.envelope import header_count, header_map, position_label
from millrace.functions.json_encode import to_canonical_json
from millrace.functions.orders import order_summary
from millrace.operators import routing
from millrace.operators.consumer_groups import positions, subscriptions
from millrace.operators.decoding import decode_framed_avro, decode_json_values
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import with_row_number
from millrace.plans.moments import SECOND_WEEK
from millrace.schemas import ORDER, PARTITION, POSITION, USER
from millrace.sources.batch_table import write_next_batch
from millrace.sources.log_table import LogTable
from millrace.sources.registry import get_value_subject
from millrace.sources.settings_tables import load_settings_rows
from millrace.sources.storage import create_work_folder
from millrace.sources.tables import Tables
from millrace.sources.topic_log import TopicLog
from millrace.streaming.backlog import BacklogConsumer
from millrace.streaming.consumers import (
    FATAL,
    OrderConsumer,
    ParkingUserConsumer,
    UserConsumer,
)
from millrace.streaming.job import AppendJob
from millrace.streaming.replay import Replay
from millrace.user_app import run_user_app


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream several topics in order from their earliest offsets and list each message without decoding it."""
    work_dir = create_work_folder(spark, "subscriber")
    topics = ["orders", "order_events", "tasks", "refunds"]
    messages = LogTable(
        Tables(spark, data_dir).folder("topic_log"), work_dir / "indexes", topics
    ).subscribe()
    message_metadata = messages.select(
        *POSITION,
        "created_at",
        position_label().alias("label"),
        F.hex("msg_key").alias("key_hex"),
        F.octet_length("msg_value").alias("value_bytes"),
        header_count().alias("header_count"),
    )
    subscriber = AppendJob(message_metadata, work_dir)
    subscriber.catch_up()
    return subscriber.read()


def order_topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume JSON orders in a new consumer group across a restart, skipping messages that fail to decode."""
    replay = Replay.in_offset_order(Tables(spark, data_dir).log("orders"))
    orders = replay.feed(
        OrderConsumer(
            replay.stream(),
            create_work_folder(spark, "groups"),
            "order-reader",
            ["orders"],
        )
    )
    return orders.select(
        "partition_no",
        "msg_offset",
        position_label().alias("label"),
        *order_summary(F.col("record")),
        header_count().alias("header_count"),
    )


def user_avro_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume Avro users in a consumer group across a restart. An invalid value halts its partition."""
    tables = Tables(spark, data_dir)
    replay = Replay.in_offset_order(tables.log("users"))
    consumer = UserConsumer(
        replay.stream(), create_work_folder(spark, "groups"), "1", tables.registry()
    )
    return consumer.with_committed(replay.feed(consumer)).select(
        "partition_no",
        "msg_offset",
        "status",
        position_label().alias("label"),
        "record.*",
        F.col("headers")["origin"].alias("origin"),
        "committed",
    )


def halted_partition_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a consumer group three times: with a missing schema, with the full registry, then skipping invalid values.

    Report which run consumed or skipped each message, and how many runs had halted at its offset.
    """
    tables = Tables(spark, data_dir)
    groups_dir = create_work_folder(spark, "groups")
    full_registry = tables.registry()
    incomplete_registry = full_registry.only(
        lambda entry: (entry.subject, entry.schema_version)
        != (get_value_subject("users"), 3)
    )
    replay = Replay.in_offset_order(
        tables.log("users").select(*POSITION, "msg_value", "headers")
    )
    replay.feed(UserConsumer(replay.stream(), groups_dir, "1", incomplete_registry))
    UserConsumer(replay.stream(), groups_dir, "1", full_registry).catch_up()
    skipping_consumer = UserConsumer(
        replay.stream(), groups_dir, "1", full_registry, skip_bad=True
    )
    skipping_consumer.catch_up()

    attempts = skipping_consumer.read()
    is_fatal = F.col("status") == FATAL
    halt_counts = (
        attempts.where(is_fatal)
        .groupBy(*POSITION)
        .agg(F.count("*").cast("int").alias("halts"))
    )
    processed = lookup_join(attempts.where(~is_fatal), halt_counts, POSITION, "left")
    run_keys = ["partition_no", "run_no"]
    committed_offsets = (
        attempts.where(~is_fatal)
        .groupBy(*run_keys)
        .agg((F.max("msg_offset") + 1).alias("committed"))
    )
    columns = [
        "partition_no",
        "msg_offset",
        "run_no",
        "halts",
        "status",
        "fault",
        "record.*",
        "committed",
    ]
    return (
        lookup_join(processed, committed_offsets, run_keys)
        .fillna(0, "halts")
        .select(*columns)
    )


def backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole log in batches of up to a tenth of its messages, restart halfway, and list each delivery."""
    tables = Tables(spark, data_dir)
    groups_dir = create_work_folder(spark, "groups")
    log_dir = tables.folder("topic_log")
    batch_size = max(1, math.ceil(tables.log().count() / 10))
    BacklogConsumer(
        log_dir, groups_dir, "catching-up", max_messages=batch_size
    ).catch_up(max_steps=5)
    restarted_consumer = BacklogConsumer(
        log_dir, groups_dir, "catching-up", max_messages=batch_size
    )
    restarted_consumer.catch_up()
    return restarted_consumer.read().select(
        *POSITION,
        F.octet_length("msg_value").alias("value_bytes"),
        "step_no",
        "committed",
    )


def group_rewind_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit group from its committed offsets, then reset them to the second week and consume again.

    The second run is stopped after one batch and restarted. Deliveries are numbered within each partition.
    """
    tables = Tables(spark, data_dir)
    groups_dir = create_work_folder(spark, "groups")
    commits = tables.read("offset_commits").where(F.col("group_id") == "audit")
    topics = [row.topic for row in load_settings_rows(subscriptions(commits), "topics")]
    create_consumer = partial(
        BacklogConsumer, tables.folder("topic_log"), groups_dir, "audit", topics
    )
    create_consumer().start_at(positions(commits))
    create_consumer().catch_up()
    batch_size = 1 + create_consumer().log.read().count() // 4
    create_consumer(max_messages=batch_size).catch_up(reset_to=SECOND_WEEK, max_steps=1)
    create_consumer(max_messages=batch_size).catch_up(reset_to=SECOND_WEEK)

    deliveries = (
        create_consumer()
        .read()
        .select(
            "run_no",
            "step_no",
            *POSITION,
            F.octet_length("msg_value").alias("value_bytes"),
        )
    )
    numbered = with_row_number(
        deliveries, PARTITION, ["step_no", "msg_offset"], "delivery_no", start=1
    )
    return numbered.select("run_no", *POSITION, "delivery_no", "value_bytes")


def user_app_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two produce-consume round trips of the user application through a new topic."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "user-app")
    log = TopicLog.create(work_dir / "log", {"users": 3})
    settings = {
        "log": log.folder.path,
        "registry": tables.path("schema_versions"),
        "topic": "users",
    }
    settings["schema_version"] = 1
    work_dir.write_text(
        "app.toml",
        "".join(f"{key} = {json.dumps(value)}\n" for key, value in settings.items()),
    )
    settings_path = (work_dir / "app.toml").path

    def run_round_trip(run_no: int, input_filter: Column) -> DataFrame:
        run_user_app(
            spark, settings_path, inputs=tables.read("user_inputs").where(input_filter)
        )
        consumed = run_user_app(spark, settings_path, mode="consumer")
        return consumed.select(
            F.lit(run_no).alias("run_no"),
            "partition_no",
            "msg_offset",
            "record.*",
            "committed",
        )

    in_first_week = F.col("entered_at") < SECOND_WEEK
    return run_round_trip(1, in_first_week).unionByName(
        run_round_trip(2, ~in_first_week)
    )


def stream_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume users with only the first two schema versions, then retry parked messages with the full registry."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "parking-consumer")
    current_registry = tables.registry()
    stale_registry = current_registry.only(lambda entry: entry.schema_version <= 2)
    ParkingUserConsumer(
        tables.subscribe("users"), work_dir, stale_registry, run_no=1
    ).catch_up()
    refreshed_consumer = ParkingUserConsumer(
        tables.subscribe("users"), work_dir, current_registry, run_no=2
    )
    refreshed_consumer.catch_up()
    return refreshed_consumer.read().select(
        "partition_no", "msg_offset", "run_no", "record.*", "fault"
    )


def headers_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each message's headers as text, keeping the last value for duplicate keys."""
    entries = (
        Tables(spark, data_dir)
        .log()
        .select("*", F.explode(header_map()).alias("header_key", "header_text"))
    )
    header_keys = F.col("headers.header_key")
    occurrences = F.array_size(header_keys) - F.array_size(
        F.array_remove(header_keys, F.col("header_key"))
    )
    return entries.select(
        *POSITION, "header_key", "header_text", occurrences.alias("occurrences")
    )


def message_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order and user message for console output: its position, then its record or decode error."""
    tables = Tables(spark, data_dir)

    def format_messages(decoded: DataFrame, json_expr: Column) -> DataFrame:
        record_json = F.when(F.col("record").isNotNull(), json_expr).alias(
            "record_json"
        )
        return decoded.select(
            *POSITION, position_label().alias("label"), record_json, "fault"
        )

    orders = decode_json_values(tables.log("orders"), ORDER)
    users = decode_framed_avro(tables.log("users"), tables.registry(), avro.USER)
    return format_messages(orders, F.to_json("record")).unionByName(
        format_messages(users, to_canonical_json(F.col("record"), USER))
    )


def route_by_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each message to the directory of every queue bound to its exact key or its whole topic."""
    tables = Tables(spark, data_dir)
    replay = Replay.in_order_of(tables.log(), "created_at")
    routed = _with_queue_directory(
        routing.route_by_key(
            replay.stream(), tables.read("queue_bindings"), tables.log()
        )
    )
    delivered = replay.feed(
        AppendJob(routed, create_work_folder(spark, "queues"), partition_by=["queue"])
    )
    return delivered.select("queue_name", *POSITION, "bindings")


def route_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message to the directory of every queue with a wildcard binding that matches its key."""
    tables = Tables(spark, data_dir)
    routed = _with_queue_directory(
        routing.route_by_pattern(tables.log(), tables.read("queue_bindings"))
    )
    return write_next_batch(
        routed, create_work_folder(spark, "queues"), ["queue"]
    ).select("queue_name", *POSITION, "bindings")


def _with_queue_directory(routed: DataFrame) -> DataFrame:
    return routed.withColumn("queue", F.url_encode("queue_name"))
