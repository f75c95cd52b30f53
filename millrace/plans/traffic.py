"""Log traffic analysis: partition distribution, throughput and message lineage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.envelope import message_size_bytes
from millrace.models.traffic import detect_anomalies, forecast_last_day
from millrace.operators import partitions
from millrace.operators.decoding import check_formats
from millrace.operators.lineage import trace_roots
from millrace.operators.sketches import distinct_keys_by_day, quantile_report
from millrace.schemas import POSITION
from millrace.sources.storage import create_work_folder
from millrace.sources.tables import Tables
from millrace.streaming.monitoring import (
    HourlyThroughput,
    LateMessageDetector,
    select_message_sizes,
)
from millrace.streaming.replay import Replay


def partition_crc32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each key's expected CRC-32 partition and counts messages stored in other partitions."""
    tables = Tables(spark, data_dir)
    return partitions.crc32_placement(tables.log(), tables.read("topic_configs"))


def partition_murmur2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports which keys the murmur2 and CRC-32 partitioners assign to different partitions."""
    tables = Tables(spark, data_dir)
    return partitions.compare_partitioners(tables.log(), tables.read("topic_configs"))


def partition_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarizes each partition's offset range, gaps, size and share of its topic's load."""
    tables = Tables(spark, data_dir)
    return partitions.summarize_partitions(tables.log(), tables.read("topic_configs"))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the top 10 hot keys per topic."""
    return partitions.top_keys(Tables(spark, data_dir).log(), top=10)


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traces each message's causal lineage back to its root message."""
    return trace_roots(Tables(spark, data_dir).log())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates each topic's key cardinality per day and trailing week, for sizing compaction and state."""
    return distinct_keys_by_day(Tables(spark, data_dir).log())


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates p50, p90 and p99 message sizes per topic, for setting byte limits."""
    messages_with_size = (
        Tables(spark, data_dir).log().withColumn("size", message_size_bytes())
    )
    return quantile_report(
        messages_with_size, ["topic"], "size", unit="bytes", percents=[50, 90, 99]
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates hourly message and byte counts per topic from the log stream, resuming after a restart."""
    replay = Replay.in_order_of(
        select_message_sizes(Tables(spark, data_dir).log()), "created_at"
    )
    return replay.feed(
        HourlyThroughput(replay.stream(), create_work_folder(spark, "throughput"))
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags messages more than 10 minutes behind the maximum event time seen so far in their partition."""
    replay = Replay.in_offset_order(
        Tables(spark, data_dir).log().select(*POSITION, "created_at")
    )
    return replay.feed(
        LateMessageDetector(
            replay.stream(),
            create_work_folder(spark, "late"),
            tolerance=timedelta(minutes=10),
        )
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts each topic's hourly message counts for the log's last day from the preceding days."""
    return forecast_last_day(Tables(spark, data_dir).log())


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags hours in which a topic's message rate, message size or invalid value ratio deviates from its baseline."""
    tables = Tables(spark, data_dir)
    return detect_anomalies(
        check_formats(tables.log(), tables.read("topic_configs"), tables.registry())
    )
