"""Plans for converting between typed rows, JSON and Avro."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import avro
from millrace.functions.avro_encode import encode_avro
from millrace.functions.json_encode import to_canonical_json
from millrace.functions.orders import build_order_record
from millrace.operators import conversions, schema_reports
from millrace.operators.copies import renumber
from millrace.operators.decoding import (
    FRAMED_READERS,
    PASSED,
    apply_error_policy,
    check_formats,
    decode_bare_avro,
    decode_framed_avro,
    decode_json_users,
    decode_json_values,
    decode_status,
)
from millrace.operators.json_fields import JSON_FORMATS, profile_json_fields
from millrace.operators.orders import explode_items
from millrace.operators.registration import register_candidates
from millrace.schemas import ITEM, MESSAGE, ORDER, POSITION, USER
from millrace.sources.batch_table import write_next_batch
from millrace.sources.quarantine import write_with_quarantine
from millrace.sources.settings_tables import TopicFormats, is_configured_topic
from millrace.sources.storage import create_work_folder
from millrace.sources.tables import Tables
from millrace.streaming.avro_tables import AvroTopicTables
from millrace.streaming.job import AppendJob
from millrace.streaming.replay import Replay

_TOPIC_POSITION_COLUMNS = ("partition_no", "msg_offset")
_ITEM_ROW_COLUMNS = ("order_id", "user_id", "total_price", *ITEM.names)


def orders_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each web order as Order JSON, with all fields in schema order."""
    return _order_records(Tables(spark, data_dir)).select(
        "order_seq", F.to_json("record").alias("order_json")
    )


def orders_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the orders topic into one row per item, flagging invalid values and tombstones."""
    decoded = decode_json_values(Tables(spark, data_dir).log("orders"), ORDER)
    items = explode_items(
        decoded.select(
            *_TOPIC_POSITION_COLUMNS, decode_status().alias("status"), "record.*"
        )
    )
    return items.select(
        *_TOPIC_POSITION_COLUMNS, "item_no", "status", *_ITEM_ROW_COLUMNS
    )


def users_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid Avro users as compact JSON with sorted keys."""
    tables = Tables(spark, data_dir)
    users = decode_framed_avro(tables.log("users"), tables.registry(), avro.USER).where(
        F.col("record").isNotNull()
    )
    return users.select(
        *_TOPIC_POSITION_COLUMNS,
        to_canonical_json(F.col("record"), USER).alias("user_json"),
    )


def users_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON users strictly, reporting the first field that is missing or has the wrong type."""
    decoded = decode_json_users(Tables(spark, data_dir).log("users_json"))
    return decoded.select(
        *_TOPIC_POSITION_COLUMNS, "record.*", F.col("fault").alias("error")
    )


def avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each web order as an Avro payload."""
    encoded = _order_records(Tables(spark, data_dir)).withColumn(
        "body", encode_avro(F.col("record"), avro.ORDER)
    )
    return encoded.select(
        "order_seq",
        F.hex("body").alias("body_hex"),
        F.octet_length("body").alias("body_bytes"),
    )


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a topic of unframed Avro user payloads, flagging corrupt values and tombstones."""
    decoded = decode_bare_avro(Tables(spark, data_dir).log("users_bare"), avro.USER)
    return decoded.select(
        *_TOPIC_POSITION_COLUMNS, decode_status().alias("status"), "record.*"
    )


def avro_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users of any schema version with the wider profile schema, using its defaults for missing fields."""
    tables = Tables(spark, data_dir)
    messages = tables.log("users").where(F.col("msg_value").isNotNull())
    return decode_framed_avro(messages, tables.registry(), avro.USER_PROFILE).select(
        *_TOPIC_POSITION_COLUMNS,
        *[f"record.{name}" for name in (*USER.names, "email")],
        F.array_size("record.tags").alias("tag_count"),
        F.array_join("record.tags", ",").alias("tag_list"),
        "record.subscribed",
        "fault",
    )


def registry_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each web order as a value for the Avro orders topic, framed with that topic's schema ID."""
    tables = Tables(spark, data_dir)
    framed_value = conversions.tagged_avro(
        tables.registry().for_topic("orders_avro", version=1)
    )
    return _order_records(tables).select(
        "order_seq", F.hex(framed_value).alias("value_hex")
    )


def registry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode users with the writer schema referenced by each message, reporting the reason for every failure."""
    tables = Tables(spark, data_dir)
    decoded = decode_framed_avro(tables.log("users"), tables.registry(), avro.USER)
    return decoded.select(*_TOPIC_POSITION_COLUMNS, "schema_id", "record.*", "fault")


def registry_decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode framed Avro orders with mixed schema versions into one row per item."""
    tables = Tables(spark, data_dir)
    messages = tables.log("orders_avro").where(F.col("msg_value").isNotNull())
    decoded = decode_framed_avro(messages, tables.registry(), avro.ORDER)
    return explode_items(
        decoded.select(*_TOPIC_POSITION_COLUMNS, "fault", "record.*")
    ).select(*_TOPIC_POSITION_COLUMNS, "item_no", *_ITEM_ROW_COLUMNS, "fault")


def avro_topic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the framed Avro topics into typed tables across a restart, and list every stored value."""
    tables = Tables(spark, data_dir)
    framed_messages = tables.log().where(
        TopicFormats(tables.read("topic_configs")).among(*FRAMED_READERS)
    )
    replay = Replay.in_order_of(framed_messages, "created_at")
    return replay.feed(
        AvroTopicTables(
            replay.stream(), create_work_folder(spark, "avro-tables"), tables.registry()
        )
    )


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schemas used by each topic's messages, with their names and fingerprints."""
    tables = Tables(spark, data_dir)
    return schema_reports.usage_report(
        tables.log(), tables.read("topic_configs"), tables.registry()
    )


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored messages would be unreadable if readers switched to each schema version."""
    tables = Tables(spark, data_dir)
    return schema_reports.change_impact_report(tables.log(), tables.registry())


def schema_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to register each candidate schema in order, write the updated registry, and return the outcomes."""
    tables = Tables(spark, data_dir)
    registration = register_candidates(
        tables.read("schema_candidates"), tables.read("schema_versions")
    )
    write_next_batch(registration.registry, create_work_folder(spark, "registry"))
    return registration.outcomes


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed on the JSON topics, with their counts and first-seen times."""
    tables = Tables(spark, data_dir)
    json_topics = tables.read("topic_configs").where(
        F.col("value_format").isin(*JSON_FORMATS)
    )
    return profile_json_fields(tables.log().where(is_configured_topic(json_topics)))


def decode_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages against their topic's format, store the valid ones and return the quarantined ones."""
    tables = Tables(spark, data_dir)
    validated = check_formats(
        tables.log(), tables.read("topic_configs"), tables.registry()
    )
    quarantined = write_with_quarantine(
        validated, create_work_folder(spark, "checked-log")
    ).quarantined
    return quarantined.select(
        *POSITION,
        "fault",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def users_json_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate JSON users to a new Avro topic, preserving keys, ordering and tombstones."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "user-migration")
    version = tables.registry().for_topic("users", version=1)
    converted = conversions.json_users_to_avro(
        tables.log("users_json"), version, "users_migrated"
    )
    valid_messages = write_with_quarantine(converted, work_dir / "converted").passed
    return write_next_batch(
        renumber(valid_messages.select(*MESSAGE.names)), work_dir / "log"
    ).select(
        "partition_no",
        F.col("source_offset").alias("msg_offset"),
        F.col("msg_offset").alias("new_offset"),
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def orders_json_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON order stream to a new Avro topic across a restart, quarantining invalid values."""
    tables = Tables(spark, data_dir)
    replay = Replay.in_offset_order(tables.log("orders"))
    version = tables.registry().for_topic("orders_avro", version=1)
    converted = conversions.json_orders_to_avro(
        replay.stream(), version, "orders_converted"
    )
    converter = AppendJob(
        apply_error_policy(converted, "quarantine"),
        create_work_folder(spark, "converter"),
        ["outcome"],
    )
    return (
        replay.feed(converter)
        .where(F.col("outcome") == PASSED)
        .select(
            *_TOPIC_POSITION_COLUMNS,
            F.hex("msg_value").alias("value_hex"),
            F.col("source_bytes").alias("json_bytes"),
            F.octet_length("msg_value").alias("avro_bytes"),
        )
    )


def _order_records(tables: Tables) -> DataFrame:
    return tables.read("web_orders").select(
        "order_seq", build_order_record().alias("record")
    )
