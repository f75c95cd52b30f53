"""Log maintenance: compaction, retention, erasure, archiving and replication."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.erasure import erase_users
from millrace.functions.envelope import header_count, message_size_bytes
from millrace.operators import copies, retention
from millrace.operators.consumer_groups import positions
from millrace.operators.offsets import mark_older_half
from millrace.plans.moments import CLEANUP_TIME
from millrace.schemas import PARTITION, POSITION
from millrace.sources.archive import Archive
from millrace.sources.batch_table import write_next_batch
from millrace.sources.settings_tables import is_configured_topic
from millrace.sources.storage import create_work_folder
from millrace.sources.tables import Tables
from millrace.sources.topic_log import TopicLog, get_partition_counts
from millrace.streaming.job import AppendJob, UpsertJob
from millrace.streaming.replay import Replay


def compact_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts every topic to the latest message per key, dropping tombstoned keys."""
    # Only the value's length is reported, so shuffle the length instead of the full payload.
    value_lengths = (
        Tables(spark, data_dir)
        .log()
        .drop("headers")
        .withColumn("msg_value", F.octet_length("msg_value"))
    )
    return retention.compact(value_lengths).select(
        *POSITION,
        "created_at",
        F.hex("msg_key").alias("key_hex"),
        F.col("msg_value").alias("value_bytes"),
        (F.col("updates") - 1).alias("replaced"),
    )


def stream_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the latest message per key from a stream of the compacted topics, including tombstones."""
    tables = Tables(spark, data_dir)
    log = tables.log().where(
        retention.has_compacted_topic(tables.read("topic_configs"))
    )
    replay = Replay.in_order_of(log.drop("headers"), "created_at")
    latest = retention.latest_per_key(replay.stream().drop("created_at"))
    return replay.feed(
        UpsertJob(
            latest, create_work_folder(spark, "compactor"), [*PARTITION, "msg_key"]
        )
    ).select(
        *PARTITION,
        F.hex("msg_key").alias("key_hex"),
        "msg_offset",
        F.col("msg_value").isNull().alias("deleted"),
        F.hex("msg_value").alias("value_hex"),
        "updates",
    )


def retain_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retains messages created within one day of the latest message."""
    retained = retention.retain_by_time(
        Tables(spark, data_dir).log(), retention_ms=86_400_000
    )
    return retained.select(
        *POSITION, "created_at", message_size_bytes().alias("message_bytes")
    )


def retain_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retains the latest messages that fit within each partition's retention size limit."""
    tables = Tables(spark, data_dir)
    retained = retention.retain_by_size(tables.log(), tables.read("topic_configs"))
    return retained.select(*POSITION, "message_bytes", "tail_bytes")


def topic_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the log with each topic's cleanup policy applied and reports the space reclaimed.

    The source is not modified and the cleaned log is committed atomically, so readers never see a partial log.
    """
    tables = Tables(spark, data_dir)
    cleaned = write_next_batch(
        retention.clean_up(tables.log(), tables.read("topic_configs")),
        create_work_folder(spark, "cleaned-log"),
    )
    return retention.cleanup_report(tables.log(), cleaned)


def log_space_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans up a working copy of the log in place, appends the outbox, and reads it as a new consumer group.

    The log's storage size before and after cleanup is written to ``cleanup.json`` next to the log.
    """
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "working-log")
    configs = tables.read("topic_configs")
    log = TopicLog.create(work_folder / "log", get_partition_counts(configs))
    log.load(tables.log())
    work_folder.write_text(
        "cleanup.json", json.dumps(log.clean_up(configs, CLEANUP_TIME)._asdict())
    )

    outbox = (
        tables.read("producer_outbox")
        .where(is_configured_topic(configs))
        .dropDuplicates(["outbox_seq"])
    )
    TopicLog(log.folder).publish(outbox.withColumnRenamed("outbox_seq", "send_seq"))
    message_stream = log.subscribe(
        columns=[*POSITION, "msg_key", "msg_value", "send_seq"]
    ).select(
        *POSITION,
        F.col("send_seq").alias("outbox_seq"),
        message_size_bytes().alias("message_bytes"),
    )
    consumer = AppendJob(message_stream, log.groups.named("newcomer"))
    consumer.catch_up()
    return consumer.read()


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the log without deleted users' profiles, orders and order events, and lists the removed messages."""
    tables = Tables(spark, data_dir)
    output_folder = create_work_folder(spark, "erased")
    return erase_users(
        tables.log(), tables.read("topic_configs"), tables.registry(), output_folder
    ).removed


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally archives the log's older half, then the full log, and summarizes the archive by topic and day."""
    log = Tables(spark, data_dir).log()
    archive = Archive(create_work_folder(spark, "archive"))
    archive.load(mark_older_half(log).where("in_older_half"))
    archive.load(log)
    return (
        archive.read()
        .groupBy("topic", "log_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("load_no") == 2).alias("added_by_second"),
            F.sum(message_size_bytes()).alias("total_bytes"),
            F.sum(header_count()).alias("header_count"),
        )
    )


def topic_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies every topic into a new one with 12 partitions and maps each message to its new partition and offset."""
    repartitioned = write_next_batch(
        copies.repartition_topics(Tables(spark, data_dir).log(), 12),
        create_work_folder(spark, "repartitioned"),
    )
    return repartitioned.select(
        "topic", "source_partition", "source_offset", "partition_no", "msg_offset"
    ).toDF(*POSITION, "new_partition", "new_offset")


def topic_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirrors the log with new offsets and translates each group's committed offsets so consumers can cut over."""
    tables = Tables(spark, data_dir)
    work_folder = create_work_folder(spark, "mirror")
    mirror = write_next_batch(copies.renumber(tables.log()), work_folder / "log")
    return write_next_batch(
        copies.translate_positions(positions(tables.read("offset_commits")), mirror),
        work_folder / "positions",
    )


def topic_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a deterministic 10% sample of the log for a test environment, keeping each sampled key's full history."""
    sample = write_next_batch(
        copies.sample_by_key(Tables(spark, data_dir).log(), rate=0.1),
        create_work_folder(spark, "sample"),
    )
    return sample.select(*POSITION, F.hex("msg_key").alias("key_hex"))
