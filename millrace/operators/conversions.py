"""Convert a topic's values to another format, preserving keys, headers, timestamps, partitions and offsets.

Each converter adds a ``fault`` column. Failed messages keep their original topic and value so they can be quarantined.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.avro_encode import encode_avro
from millrace.functions.avro_schema import AvroType
from millrace.functions.framing import framed
from millrace.functions.json_encode import encode_json
from millrace.operators.decoding import decode_json_users, decode_json_values
from millrace.schemas import DOUBLE, LONG, ORDER, STRING, struct_of
from millrace.sources.registry import SchemaVersion

NO_ORDER_ID = "no_order_id"

# The camelCase Order schema used by the first version of the shop.
_LEGACY_ITEM_SCHEMA = struct_of(productId=STRING, quantity=LONG, price=DOUBLE)
_LEGACY_ORDER_SCHEMA = struct_of(
    orderId=STRING,
    userId=STRING,
    items=ArrayType(_LEGACY_ITEM_SCHEMA),
    totalPrice=DOUBLE,
)


@cache
def tagged_avro(version: SchemaVersion, given: AvroType | None = None) -> Column:
    """Encode ``record`` as framed Avro with a registered schema. ``given`` is the column's own schema, if different."""
    return framed(
        encode_avro(F.col("record"), version.schema, given), version.schema_id
    )


def json_users_to_avro(
    messages: DataFrame, version: SchemaVersion, topic: str
) -> DataFrame:
    """Convert JSON users to framed Avro, preserving tombstones."""
    return _rewrite_messages(decode_json_users(messages), tagged_avro(version), topic)


def json_orders_to_avro(
    messages: DataFrame, version: SchemaVersion, topic: str
) -> DataFrame:
    """Convert JSON orders to framed Avro, dropping tombstones and adding the original size as ``source_bytes``."""
    non_tombstones = messages.where(F.col("msg_value").isNotNull()).withColumn(
        "source_bytes", F.octet_length("msg_value")
    )
    return _rewrite_messages(
        decode_json_values(non_tombstones, ORDER), tagged_avro(version), topic
    )


def repair_legacy_orders(messages: DataFrame, topic: str) -> DataFrame:
    """Migrate legacy orders whose camelCase field names make them decode to an empty order ID."""
    candidates = (
        decode_json_values(messages, ORDER)
        .where(F.col("record.order_id") == "")
        .select(*messages.columns)
    )
    legacy_orders = decode_json_values(candidates, _LEGACY_ORDER_SCHEMA).withColumn(
        "fault",
        F.when(F.col("record.orderId") == "", NO_ORDER_ID).otherwise(F.col("fault")),
    )
    return _rewrite_messages(
        legacy_orders, encode_json(F.col("record").cast(ORDER)), topic
    )


def _rewrite_messages(decoded: DataFrame, value: Column, topic: str) -> DataFrame:
    def replace_if_valid(new_value: Column, column_name: str) -> Column:
        return F.when(F.col("fault").isNull(), new_value).otherwise(F.col(column_name))

    updates = {
        "topic": replace_if_valid(F.lit(topic), "topic"),
        "msg_value": replace_if_valid(value, "msg_value"),
    }
    return decoded.withColumns(updates).drop("record")
