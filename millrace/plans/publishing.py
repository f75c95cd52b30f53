"""Message publishing and exactly-once delivery checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import avro
from millrace.functions.common import is_non_empty, midpoint
from millrace.functions.envelope import header_map, header_text, message_id
from millrace.functions.json_encode import encode_json
from millrace.functions.orders import order_summary, build_order_record
from millrace.functions.partitioners import (
    choose_partition,
    cyclic_partition,
    scattered_partition,
)
from millrace.operators import delivery
from millrace.operators.decoding import decode_framed_avro, decode_json_values
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import assign_offsets, end_offsets
from millrace.plans.moments import SECOND_WEEK
from millrace.producers import (
    ingest_users,
    produce_orders,
    produce_users,
    republish_outbox,
    split_by_known_topic,
)
from millrace.schemas import ORDER, POSITION
from millrace.sources.storage import materialize, create_work_folder
from millrace.sources.tables import Tables
from millrace.sources.topic_log import TopicLog, get_partition_counts
from millrace.streaming.dedup import MessageDeduplicator, dedup_id
from millrace.streaming.replay import Replay


def order_topic_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes web orders as keyless JSON after the existing messages and returns their partitions and offsets."""
    tables = Tables(spark, data_dir)
    partition_counts = get_partition_counts(tables.read("topic_configs"))
    log = TopicLog.create(
        create_work_folder(spark, "log"), partition_counts, after=tables.log("orders")
    )
    deliveries = produce_orders(tables.read("web_orders"), log, "orders")
    return (
        decode_json_values(deliveries, ORDER)
        .select(
            F.col("send_seq").alias("order_seq"),
            "partition_no",
            "msg_offset",
            *order_summary(F.col("record")),
            header_text("myTestHeader").alias("header_text"),
        )
        .drop("units")
    )


def user_avro_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes valid user inputs as keyed Avro with a schema ID, after the existing messages."""
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "user-producer")
    log = TopicLog.create(work_folder / "log", {"users": 3}, after=tables.log("users"))
    inputs = tables.read("user_inputs")
    published = produce_users(
        inputs,
        log,
        "users",
        tables.registry(),
        work_folder / "inputs",
        schema_version=1,
    )
    return published.deliveries.select(
        F.col("send_seq").alias("input_seq"),
        "partition_no",
        "msg_offset",
        F.col("msg_key").cast("string").alias("key_text"),
        F.col("headers")[0]["header_key"].alias("header_key"),
        F.hex("msg_value").alias("value_hex"),
    )


def user_schema_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes users before and after a schema rollout, then decodes all versions with the User reader schema."""
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "rollout")
    log = TopicLog.create(work_folder / "log", {"users": 3})
    registry = tables.registry()
    v1_registry = registry.only(lambda entry: entry.schema_version == 1)
    in_first_week = F.col("entered_at") < SECOND_WEEK
    for period_filter, active_registry in (
        (in_first_week, v1_registry),
        (~in_first_week, registry),
    ):
        produce_users(
            tables.read("user_inputs").where(period_filter),
            log,
            "users",
            active_registry,
            work_folder / "inputs",
        )
    value_hex = F.hex("msg_value").alias("value_hex")
    decoded = decode_framed_avro(log.read("users"), registry, avro.USER)
    return decoded.select(
        F.col("send_seq").alias("input_seq"),
        "msg_offset",
        "schema_id",
        value_hex,
        "record.*",
    )


def users_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates user inputs in bulk, writing valid rows to a typed table and quarantining the rest with a reason."""
    validation_results = ingest_users(
        Tables(spark, data_dir).read("user_inputs"),
        create_work_folder(spark, "user-inputs"),
    )
    return validation_results.select("input_seq", "outcome", "record.*")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the outbox to a new log in two batches, rejecting messages for unknown topics."""
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "publisher")
    log = TopicLog.create(
        work_folder / "log", get_partition_counts(tables.read("topic_configs"))
    )
    outbox = (
        tables.read("producer_outbox")
        .distinct()
        .withColumnRenamed("outbox_seq", "send_seq")
    )
    accepted, rejected = split_by_known_topic(outbox, log, work_folder / "outbox")
    midpoint_seq = accepted.agg(midpoint(F.min("send_seq"), F.max("send_seq"))).first()[
        0
    ]
    log.publish(accepted.where(F.col("send_seq") <= midpoint_seq), batch_id=0)
    log.publish(accepted.where(F.col("send_seq") > midpoint_seq), batch_id=1)

    common_cols = [F.col("send_seq").alias("outbox_seq"), "topic"]
    value_bytes = F.octet_length("msg_value").alias("value_bytes")
    delivered = log.read().select(
        *common_cols,
        F.lit("delivered").alias("status"),
        "partition_no",
        "msg_offset",
        value_bytes,
    )
    return delivered.unionByName(
        rejected.select(*common_cols, F.lit("refused").alias("status")),
        allowMissingColumns=True,
    )


def outbox_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republishes each undelivered outbox message once."""
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "republisher")
    log = TopicLog.create(
        work_folder / "log",
        get_partition_counts(tables.read("topic_configs")),
        after=tables.log(),
    )
    deliveries = republish_outbox(
        tables.read("producer_outbox"), tables.log(), log, work_folder / "missing"
    ).deliveries
    return deliveries.select(
        F.col("send_seq").alias("outbox_seq"),
        message_id().alias("message_id"),
        *POSITION,
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciles the outbox with the log, reporting where each entry was delivered or that it is missing."""
    tables = Tables(spark, data_dir)
    return delivery.reconcile(tables.read("producer_outbox"), tables.log())


def duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds duplicate message IDs within each topic and reports whether their contents match."""
    return delivery.find_duplicates(Tables(spark, data_dir).log())


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicates producer retries in the message stream, resuming after a restart."""
    replay = Replay.in_order_of(Tables(spark, data_dir).log(), "created_at")
    deduplicated = replay.feed(
        MessageDeduplicator(replay.stream(), create_work_folder(spark, "dedup"))
    )
    return deduplicated.select(
        "topic", dedup_id().alias("dedup_id"), "partition_no", "msg_offset"
    )


def envelope_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wraps each web order in a keyed envelope with a message ID header, for inspection before publishing."""
    messages = delivery.build_envelopes(
        Tables(spark, data_dir).read("web_orders"),
        "orders",
        key=F.col("order_id"),
        value=encode_json(build_order_record()),
        headers={"message-id": F.format_string("web-%d", "order_seq"), "origin": "web"},
        seq="order_seq",
        created_at="placed_at",
    )
    return messages.select(
        "send_seq",
        "topic",
        F.hex("msg_key").alias("key_hex"),
        F.col("msg_value").cast("string").alias("value_text"),
        F.to_json(header_map()).alias("headers_json"),
        "created_at",
    )


def partition_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the distribution of keyless outbox messages under round-robin and pseudo-random partitioning."""
    seq = F.col("outbox_seq")
    partition_count = F.col("partition_count")
    keyless = _get_routable_outbox_entries(Tables(spark, data_dir)).where(
        ~is_non_empty("msg_key")
    )
    assignments = F.array(
        cyclic_partition(seq, partition_count),
        scattered_partition(seq, partition_count),
    )
    return (
        keyless.select(
            "topic", F.posexplode(assignments).alias("method", "partition_no")
        )
        .groupBy("topic", "partition_no")
        .agg(
            F.count_if(F.col("method") == 0).alias("in_turn"),
            F.count_if(F.col("method") == 1).alias("scattered"),
        )
    )


def offsets_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the partition and offset each outbox message would get if appended to the log (dry run)."""
    tables = Tables(spark, data_dir)
    partition = choose_partition(
        F.col("msg_key"), F.col("outbox_seq"), F.col("partition_count")
    )
    routed = materialize(
        _get_routable_outbox_entries(tables).select(
            "outbox_seq", "topic", partition.alias("partition_no")
        )
    )
    return assign_offsets(routed, ["outbox_seq"], end_offsets(tables.log())).select(
        "outbox_seq", *POSITION
    )


def _get_routable_outbox_entries(tables: Tables) -> DataFrame:
    entries = (
        tables.read("producer_outbox")
        .select("outbox_seq", "topic", "msg_key")
        .distinct()
    )
    return lookup_join(
        entries,
        tables.read("topic_configs").select("topic", "partition_count"),
        ["topic"],
    )
