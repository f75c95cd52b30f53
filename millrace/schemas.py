"""Explicit schemas for the payloads, the message envelope and the input tables.

Nothing in this library infers a schema from data.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by the keyword ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


ITEM = struct_of(product_id=STRING, quantity=LONG, price=DOUBLE)
ORDER = struct_of(
    order_id=STRING, user_id=STRING, items=ArrayType(ITEM), total_price=DOUBLE
)
ORDER_EVENT = struct_of(ORDER, status=STRING)
USER = struct_of(name=STRING, favorite_number=LONG, favorite_color=STRING)

# Key columns that identify a topic partition, a message, and a topic partition per consumer group.
PARTITION = ("topic", "partition_no")
POSITION = (*PARTITION, "msg_offset")
GROUP_PARTITION = ("group_id", *PARTITION)

# Offsets only order messages within a partition; these columns define a total order across a topic.
TOPIC_SORT_COLUMNS = ("created_at", "partition_no", "msg_offset")

HEADERS = ArrayType(struct_of(header_key=STRING, header_value=BINARY))
CONTENT = struct_of(
    msg_key=BINARY, msg_value=BINARY, headers=HEADERS, created_at=TIMESTAMP
)
MESSAGE = struct_of(struct_of(topic=STRING, partition_no=INT, msg_offset=LONG), CONTENT)
QUARANTINED_MESSAGE = struct_of(MESSAGE, fault=STRING)

# Stored messages keep the producer's sequence number so that a delivery can be correlated with its send.
STORED_MESSAGE = struct_of(MESSAGE, send_seq=LONG)

# Micro-batch column holding the lowest sequence number that has not arrived yet.
LOW_WATERMARK = "low_watermark"

TABLES = {
    "topic_log": MESSAGE,
    "topic_configs": struct_of(
        topic=STRING,
        partition_count=INT,
        replication_factor=INT,
        cleanup_policy=STRING,
        retention_ms=LONG,
        retention_bytes=LONG,
        value_format=STRING,
    ),
    "schema_versions": struct_of(
        schema_id=LONG, subject=STRING, schema_version=INT, schema_json=STRING
    ),
    "schema_candidates": struct_of(
        candidate_seq=LONG, subject=STRING, schema_json=STRING, submitted_at=TIMESTAMP
    ),
    "queue_bindings": struct_of(
        binding_id=LONG,
        topic=STRING,
        binding_key=STRING,
        is_pattern=BOOLEAN,
        queue_name=STRING,
    ),
    "web_orders": struct_of(
        order_seq=LONG,
        order_id=STRING,
        user_id=STRING,
        order_items=ArrayType(ITEM),
        total_price=DOUBLE,
        placed_at=TIMESTAMP,
    ),
    "order_file_lines": struct_of(file_name=STRING, line_no=LONG, line_text=STRING),
    "user_inputs": struct_of(
        input_seq=LONG,
        command_text=STRING,
        name_text=STRING,
        number_text=STRING,
        color_text=STRING,
        entered_at=TIMESTAMP,
    ),
    "producer_outbox": struct_of(
        struct_of(outbox_seq=LONG, message_id=STRING, topic=STRING), CONTENT
    ),
    "group_reads": struct_of(
        group_id=STRING,
        member_id=STRING,
        topic=STRING,
        partition_no=INT,
        msg_offset=LONG,
        read_at=TIMESTAMP,
    ),
    "offset_commits": struct_of(
        commit_seq=LONG,
        group_id=STRING,
        topic=STRING,
        partition_no=INT,
        next_offset=LONG,
        committed_at=TIMESTAMP,
    ),
    "stock_lots": struct_of(
        lot_id=LONG, product_id=STRING, warehouse=STRING, units=LONG
    ),
    "user_contacts": struct_of(
        user_id=STRING, email=STRING, phone=STRING, updated_at=TIMESTAMP
    ),
    "orders": struct_of(o_orderkey=LONG, o_custkey=LONG),
    "lineitem": struct_of(
        l_orderkey=LONG, l_partkey=LONG, l_linenumber=INT, l_quantity=DOUBLE
    ),
    "part": struct_of(p_partkey=LONG, p_retailprice=DOUBLE),
}
