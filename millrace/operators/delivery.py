"""Producer-side operators: build message envelopes and reconcile the outbox with the log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.envelope import (
    build_headers,
    message_size_bytes,
    message_id,
    with_message_id,
)
from millrace.operators.joins import salted_join
from millrace.operators.ordered import first_per_key
from millrace.schemas import HEADERS

_MESSAGE_ID_COLUMNS = ("topic", "message_id")


def build_envelopes(
    df: DataFrame,
    topic: Column | str,
    *,
    value: Column,
    seq: str,
    created_at: str,
    key: Column | None = None,
    headers: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add the envelope columns needed to publish each row. ``seq`` and ``created_at`` are column names."""
    return df.withColumns(
        {
            "send_seq": F.col(seq),
            "topic": F.lit(topic),
            "msg_key": F.lit(key).cast("binary"),
            "msg_value": value.cast("binary"),
            "headers": build_headers(headers) if headers else F.lit(None).cast(HEADERS),
            "created_at": F.col(created_at),
        }
    )


def reconcile(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each outbox entry as missing, delivered or duplicated, with the position of its first copy."""
    deliveries = log.groupBy("topic", message_id().alias("message_id")).agg(
        F.count("*").alias("copies"),
        F.min(F.struct("partition_no", "msg_offset")).alias("first_copy"),
    )
    joined = salted_join(
        outbox.select("outbox_seq", *_MESSAGE_ID_COLUMNS).distinct(),
        deliveries,
        _MESSAGE_ID_COLUMNS,
        "left",
    ).fillna(0, "copies")
    status = (
        F.when(F.col("copies") == 0, "missing")
        .when(F.col("copies") == 1, "delivered")
        .otherwise("duplicated")
    )
    return joined.select(
        "outbox_seq",
        "message_id",
        "topic",
        status.alias("status"),
        "copies",
        "first_copy.*",
    )


def find_undelivered(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first outbox entry for each message ID missing from the log, ready to publish with that ID."""
    deduplicated = first_per_key(
        outbox.where(is_non_empty("message_id")), _MESSAGE_ID_COLUMNS, ["outbox_seq"]
    )
    missing = deduplicated.join(
        log.select("topic", message_id().alias("message_id")).distinct(),
        list(_MESSAGE_ID_COLUMNS),
        "anti",
    )
    with_id_header = missing.withColumn("headers", with_message_id(F.col("message_id")))
    return with_id_header.withColumnRenamed("outbox_seq", "send_seq")


def find_duplicates(log: DataFrame) -> DataFrame:
    """Find duplicate message IDs per topic. Content is compared by 120 bits of SHA-256 to avoid shuffling it."""
    content_columns = ("msg_key", "msg_value")
    # The length prefix marks the key/value boundary and distinguishes null from empty.
    lengths = (
        F.array(*map(F.octet_length, content_columns)).cast("string").cast("binary")
    )
    digest = F.sha2(
        F.concat(lengths, *[F.coalesce(name, F.lit(b"")) for name in content_columns]),
        256,
    )
    digest_parts = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("long")
        for start in (1, 16)
    ]
    parts_match = [F.min(part) == F.max(part) for part in digest_parts]
    return (
        log.withColumn("digest", digest)
        .groupBy("topic", message_id().alias("message_id"))
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("partition_no").cast("int").alias("partitions_used"),
            (parts_match[0] & parts_match[1]).alias("same_content"),
            (F.sum(message_size_bytes()) - F.max(message_size_bytes())).alias(
                "extra_bytes"
            ),
        )
        .where(is_non_empty("message_id") & (F.col("copies") > 1))
    )
