"""Adapter between this library's message schema and Spark's Kafka connector.

With the ``spark-sql-kafka-0-10`` package on the classpath, every operator and streaming job can consume
messages from a live Kafka cluster and publish its results to one.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import HEADERS

_EARLIEST = -2
_CONNECTOR_HEADERS = "array<struct<key: string, value: binary>>"


def from_connector(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("headers").cast(HEADERS),
        F.col("timestamp").alias("created_at"),
    )


def to_connector(messages_df: DataFrame) -> DataFrame:
    """Convert messages to connector records. Without ``partition_no``, Kafka partitions by the key's murmur2 hash."""
    partition_cols = (
        [F.col("partition_no").alias("partition")]
        if "partition_no" in messages_df.columns
        else []
    )
    return messages_df.select(
        "topic",
        *partition_cols,
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.col("headers").cast(_CONNECTOR_HEADERS),
    )


def subscription_options(
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: Mapping[tuple[str, int], int | None] | None = None,
) -> dict[str, str]:
    """Build Kafka reader options. ``starting_offsets`` must cover every partition; None means the earliest offset."""
    offsets_by_topic: dict[str, dict[int, int]] = {}
    for (topic, partition), offset in (starting_offsets or {}).items():
        offsets_by_topic.setdefault(topic, {})[partition] = (
            _EARLIEST if offset is None else offset
        )
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": (
            json.dumps(offsets_by_topic) if offsets_by_topic else "earliest"
        ),
        "includeHeaders": "true",
    }


def subscribe(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream messages from a Kafka cluster, using options from :func:`subscription_options`."""
    return from_connector(spark.readStream.format("kafka").options(**options).load())


def send(messages_df: DataFrame, bootstrap_servers: str) -> None:
    """Write messages to Kafka with at-least-once delivery, failing if any message is not acknowledged."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}
    to_connector(messages_df).write.format("kafka").options(**options).save()
