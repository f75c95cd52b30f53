"""Consumer group offsets, lag and consumption reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import consumer_groups
from millrace.operators.offsets import offsets_for_days
from millrace.operators.sketches import quantile_report
from millrace.plans.moments import INCIDENT_END, INCIDENT_START
from millrace.schemas import GROUP_PARTITION
from millrace.sources.batch_table import write_next_batch
from millrace.sources.storage import create_work_folder
from millrace.sources.tables import Tables
from millrace.streaming.job import UpsertJob
from millrace.streaming.monitoring import ConsumerSessions
from millrace.streaming.replay import Replay


def offsets_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts each group's offset per partition from its read stream. Unread partitions have a null offset."""
    tables = Tables(spark, data_dir)
    replay = Replay.in_order_of(tables.read("group_reads"), "read_at")
    offsets = consumer_groups.positions_from_reads(replay.stream())
    committed_offsets = replay.feed(
        UpsertJob(offsets, create_work_folder(spark, "positions"), GROUP_PARTITION)
    )
    return consumer_groups.fill_missing_partitions(
        committed_offsets, tables.read("topic_configs")
    )


def group_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists each group's unread messages from its committed offset, or from the earliest offset if it has none."""
    return consumer_groups.unread_messages(
        *_read_log_and_commits(spark, data_dir)
    ).select(
        *GROUP_PARTITION,
        "msg_offset",
        F.col("committed").isNull().alias("from_earliest"),
        F.octet_length("msg_value").alias("value_bytes"),
    )


def offsets_for_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds, per partition and day, the offset to seek to in order to read all messages since midnight."""
    return offsets_for_days(Tables(spark, data_dir).log())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports consumer lag per group and partition, in messages, bytes and age."""
    return consumer_groups.compute_lag(*_read_log_and_commits(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstructs each group's lag at every offset commit."""
    return consumer_groups.compute_lag_history(*_read_log_and_commits(spark, data_dir))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds commits that rewound a group's offset, with the number of messages to reprocess for each."""
    return consumer_groups.find_rewinds(*_read_log_and_commits(spark, data_dir))


def unread_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports which groups would lose unread messages to time-based retention if cleanup ran."""
    tables = Tables(spark, data_dir)
    return consumer_groups.unread_at_risk(
        tables.log(), tables.read("offset_commits"), tables.read("topic_configs")
    )


def consumption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits each group's reads for duplicate, out-of-order and skipped messages."""
    tables = Tables(spark, data_dir)
    return consumer_groups.audit_reads(tables.log(), tables.read("group_reads"))


def group_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists partition reassignments between group members, with the pause and reprocessing each one caused."""
    return consumer_groups.find_handovers(Tables(spark, data_dir).read("group_reads"))


def approx_read_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates latency percentiles from message creation to first read, per group and topic."""
    tables = Tables(spark, data_dir)
    delays = consumer_groups.read_delays(tables.log(), tables.read("group_reads"))
    return quantile_report(
        delays, ["group_id", "topic"], "delay_ms", unit="ms", percents=[50, 95, 99]
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the offset ranges each group committed during the incident to a new table, in offset order."""
    log, commits = _read_log_and_commits(spark, data_dir)
    offset_ranges = consumer_groups.committed_ranges(
        commits, INCIDENT_START, INCIDENT_END
    )
    return write_next_batch(
        consumer_groups.replay(log, offset_ranges),
        create_work_folder(spark, "replayed"),
    ).select(
        *GROUP_PARTITION,
        "msg_offset",
        "replay_no",
        "created_at",
        F.octet_length("msg_value").alias("value_bytes"),
    )


def stream_consumer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionizes reads per group and partition with a 30-minute inactivity gap to reveal consumer outages."""
    replay = Replay.in_order_of(Tables(spark, data_dir).read("group_reads"), "read_at")
    return replay.feed(
        ConsumerSessions(
            replay.stream(),
            create_work_folder(spark, "sessions"),
            gap=timedelta(minutes=30),
        )
    )


def _read_log_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.log(), tables.read("offset_commits")
