"""Tests for offset-based log reads: subscriptions, consumer groups on stored tables, and cleanup with active readers."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.errors import CommitError
from millrace.functions import offsets
from millrace.limits import TRIGGER_BYTES
from millrace.schemas import CONTENT
from millrace.sources import log_table, storage
from millrace.sources.batch_table import Journal
from millrace.sources.log_table import LogTable
from millrace.sources.storage import Folder
from millrace.sources.topic_log import TopicLog
from millrace.streaming.backlog import BacklogConsumer
from tests.support.builders import NOON, BatchRecorder, make_df, messages
from tests.support.compare import assert_same_rows, collect_rows


def make_hourly_messages(count: int, start: int = 0, topic: str = "t"):
    """Build messages whose ``created_at`` is ``msg_offset`` hours after noon."""
    created_at = F.timestamp_seconds(int(NOON.timestamp()) + 3600 * F.col("msg_offset"))
    return messages([b"v"] * count, topic, b"k", start).withColumn(
        "created_at", created_at
    )


def make_producer_records(count: int, start: int = 0, topic: str = "t"):
    return make_hourly_messages(count, start, topic).select(
        F.col("msg_offset").alias("send_seq"), "topic", *CONTENT.names
    )


def make_retention_config(hours: int):
    return make_df(
        "topic_configs", [("t", 1, 1, "delete", hours * 3_600_000, None, "opaque")]
    )


def hour(hours_after_noon: int):
    return NOON + timedelta(hours=hours_after_noon)


def list_parquet_files(folder: Folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def write_shuffled_table(folder: Folder, df) -> Folder:
    df.repartition(3, F.hash("msg_offset")).sortWithinPartitions(
        F.hash("msg_offset")
    ).write.parquet(folder.path)
    return folder


class TestSubscriptions:
    def test_preserves_offset_order_with_equal_mtimes_and_restarts(
        self, folder, tiny_limits, session_settings
    ):
        session_settings({TRIGGER_BYTES.setting: 1})
        log = TopicLog.create(folder / "a log ä", {"t": 1, "other": 1})
        reader = BatchRecorder(
            log.subscribe("t", columns=["msg_offset"]), folder / "reader"
        )
        for topics in (["t", "other", "t"], ["t"]):
            for topic in topics:
                log.publish(make_producer_records(40, topic=topic))
            for file in list_parquet_files(log.folder):
                os.utime(file, (0, 0))
            reader.catch_up()
        assert len(reader.batches) >= 10 and reader.in_batch_order() == [
            (offset,) for offset in range(120)
        ]

    def test_reader_skips_files_before_start_offset(self, folder):
        log = TopicLog.create(folder / "log", {"t": 1})
        log.publish(make_producer_records(5))
        # Deliberately corrupt these files so the reader fails if it opens them.
        for file in list_parquet_files(log.folder):
            file.write_bytes(b"")
        log.publish(make_producer_records(5))
        reader = BatchRecorder(
            log.subscribe("t", positions={"t:0": 7}, columns=["msg_offset"]),
            folder / "reader",
        )
        reader.catch_up()
        assert reader.batches == [[(7,), (8,), (9,)]]

    def test_reader_skips_row_groups_before_start_offset(self, folder):
        file = Path((folder / "table").create().path, "messages.parquet")
        pq.write_table(
            make_hourly_messages(30).toArrow(),
            file,
            row_group_size=10,
            use_dictionary=False,
        )
        stream_df = LogTable(folder / "table", folder / "index").subscribe(
            {"t:0": 20}, ["msg_offset"]
        )
        # Deliberately corrupt the first two row groups so the reader fails if it reads them.
        last_row_group_start = (
            pq.read_metadata(file).row_group(2).column(0).data_page_offset
        )
        file.write_bytes(
            bytes(last_row_group_start) + file.read_bytes()[last_row_group_start:]
        )
        reader = BatchRecorder(stream_df, folder / "reader")
        reader.catch_up()
        assert reader.in_batch_order() == [(offset,) for offset in range(20, 30)]

    @pytest.mark.parametrize(
        "folders", [("topic", "day"), ("day", "partition_no", "topic")]
    )
    def test_subscribes_to_hive_partitioned_table(self, folder, folders):
        df = make_hourly_messages(30, topic="a:b c").union(
            make_hourly_messages(3, topic="007")
        )
        df = df.withColumn("partition_no", (F.col("msg_offset") % 2).cast("int"))
        df.withColumn("day", F.to_date("created_at")).write.partitionBy(
            *folders
        ).parquet((folder / "table").path)
        stream_df = LogTable(folder / "table", folder / "index").subscribe(
            {"a:b c:1": 9}
        )
        reader = BatchRecorder(stream_df, folder / "reader")
        reader.catch_up()
        expected_df = df.where("topic = '007' OR partition_no = 0 OR msg_offset >= 9")
        assert_same_rows(expected_df, reader.in_batch_order())

    def test_unsorted_table_streams_in_offset_order(self, folder, session_settings):
        df = (
            make_hourly_messages(50)
            .withColumn("msg_offset", F.col("msg_offset") ** 9)
            .to(make_hourly_messages(0).schema)
        )
        table = write_shuffled_table(
            folder / "a table", df.union(make_hourly_messages(5, topic="other"))
        )
        session_settings({TRIGGER_BYTES.setting: table.size() // 4})
        reader = BatchRecorder(
            LogTable(table, folder / "indexes", ["t"]).subscribe(), folder / "reader"
        )
        reader.catch_up()
        assert 4 <= len(
            reader.batches
        ) <= 6 and reader.in_batch_order() == collect_rows(df)

    @pytest.mark.parametrize("most_terms", [256, 2, 1])
    def test_coarse_offset_filter_has_no_false_negatives(
        self, spark, monkeypatch, most_terms
    ):
        monkeypatch.setattr(offsets, "_MOST_TERMS", most_terms)
        rows = [
            (topic, partition_no, offset)
            for topic in ("a:b", "c")
            for partition_no in (0, 1)
            for offset in range(9)
        ]
        log_df = make_df("topic string, partition_no int, msg_offset long", rows)
        offset_ranges = {"a:b:0": (2, 4), "a:b:1": (3, 7), "c:1": (5, 6)}
        start_offsets = {
            partition: start for partition, (start, _) in offset_ranges.items()
        }
        in_range_rows = {
            row
            for row in rows
            if row[2] in range(*offset_ranges.get("{}:{}".format(*row), [0]))
        }
        unread_rows = {
            row for row in rows if row[2] >= start_offsets.get("{}:{}".format(*row), 0)
        }
        for expected, condition in [
            (in_range_rows, offsets.offset_range_filter(offset_ranges)),
            (unread_rows, offsets.unread_offsets_filter(start_offsets)),
        ]:
            actual = set(collect_rows(log_df.where(condition)))
            assert (
                actual == expected
                if most_terms == 256
                else expected < actual < set(rows)
            )


class TestGroupsOnATable:
    def test_group_resumes_after_crash_between_output_and_commit(
        self, folder, monkeypatch
    ):
        table = write_shuffled_table(folder / "table", make_hourly_messages(9, start=5))
        original_write = Journal.write

        def fail_on_second_step(journal, entry):
            if entry["step_no"] == 2:
                raise OSError("lost the connection")
            original_write(journal, entry)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the connection"
        ):
            patch.setattr(Journal, "write", fail_on_second_step)
            BacklogConsumer(table, folder, "group", max_messages=2).catch_up()
        restarted_consumer = BacklogConsumer(table, folder, "group", max_messages=5)
        restarted_consumer.catch_up()
        restarted_consumer.catch_up()
        make_hourly_messages(1, start=14).write.mode("append").parquet(table.path)
        restarted_consumer.catch_up()
        steps_df = (
            restarted_consumer.read()
            .groupBy("step_no", "committed")
            .agg(F.min("msg_offset"), F.count("*"))
        )
        assert_same_rows(
            steps_df, [(1, 7, 5, 2), (2, 9, 7, 2), (3, 14, 9, 5), (4, 15, 14, 1)]
        )

    def test_restart_reuses_saved_index_and_writes_only_deliveries(self, folder):
        table = write_shuffled_table(folder / "table", make_hourly_messages(100))
        BacklogConsumer(table, folder, "group", max_messages=40).catch_up(max_steps=1)
        restarted_consumer = BacklogConsumer(table, folder, "group", max_messages=40)
        assert collect_rows(restarted_consumer.positions()) == [("t", 0, 40)]
        restarted_consumer.catch_up()
        assert_same_rows(
            restarted_consumer.read().select(*make_hourly_messages(0).columns),
            collect_rows(make_hourly_messages(100)),
        )
        assert restarted_consumer.log.indexes.batch_ids() == [0]
        assert list_parquet_files(folder / "group") == list_parquet_files(
            folder / "group" / "messages"
        )

    def test_creates_new_index_when_steps_exceed_split_point_limit(
        self, folder, monkeypatch
    ):
        monkeypatch.setattr(log_table, "_MOST_CUTS", 1)
        consumer = BacklogConsumer(
            write_shuffled_table(folder / "table", make_hourly_messages(7)),
            folder,
            "group",
            max_messages=2,
        )
        consumer.catch_up()
        assert_same_rows(
            consumer.read().select("msg_offset"), [(offset,) for offset in range(7)]
        )
        assert len(consumer.log.indexes.batch_ids()) > 1

    def test_offset_reset_applies_once_and_only_to_its_group(self, folder):
        table = write_shuffled_table(
            folder / "table",
            make_hourly_messages(6).union(make_hourly_messages(2, topic="early")),
        )
        group, other_group = (
            BacklogConsumer(table, folder, name, max_messages=2)
            for name in ("group", "other")
        )
        end_offsets_df = make_df(
            "topic string, partition_no int, committed long",
            [("t", 0, 6), ("early", 0, 2)],
        )
        for consumer in (group, other_group):
            consumer.start_at(end_offsets_df)
        for max_steps in (1, None, None):
            group.catch_up(reset_to=hour(3), max_steps=max_steps)
            group.start_at(end_offsets_df)
        group.catch_up(reset_to={"early:0": 1})
        expected = [(2, "t", 3), (2, "t", 4), (2, "t", 5), (3, "early", 1)]
        assert_same_rows(group.read().select("run_no", "topic", "msg_offset"), expected)
        assert_same_rows(other_group.positions(), collect_rows(end_offsets_df))


class TestCleanup:
    @pytest.fixture
    def log(self, folder) -> TopicLog:
        log = TopicLog.create(folder / "log", {"t": 1})
        for batch_id in range(3):
            log.publish(make_producer_records(4, start=4 * batch_id), batch_id)
        return log

    def test_rewrites_only_partially_expired_files(self, log):
        files_before = list_parquet_files(log.folder)
        result = log.clean_up(make_retention_config(5), now=hour(11))
        assert_same_rows(
            log.read().drop("send_seq"), collect_rows(make_hourly_messages(6, start=6))
        )
        assert {
            file.parent.name for file in list_parquet_files(log.folder) & files_before
        } == {"batch=2"}
        assert (
            log.folder.spark.read.parquet(
                *map(str, list_parquet_files(log.folder))
            ).count()
            == 6
        )
        assert result.bytes_after < result.bytes_before and result.leftovers == []
        assert log.clean_up(make_retention_config(5), now=hour(11)) == (
            result.bytes_after,
            result.bytes_after,
            [],
        )

    def test_offsets_and_batch_ids_are_not_reused_after_partition_is_emptied(self, log):
        log.clean_up(make_retention_config(1), now=hour(99))
        reopened_log = TopicLog(log.folder)
        assert (
            reopened_log.read().count()
            == reopened_log.publish(make_producer_records(4), batch_id=2).count()
            == 0
        )
        reopened_log.publish(make_producer_records(1), batch_id=3)
        assert collect_rows(reopened_log.read().select("msg_offset")) == [(12,)]
        with pytest.raises(CommitError, match="before the partition's end"):
            reopened_log.load(make_hourly_messages(1, start=12))

    def test_stopped_and_running_groups_resume_at_next_retained_message(self, log):
        stopped_reader, running_reader = (
            BatchRecorder(log.subscribe("t", columns=["msg_offset"]), log.groups / name)
            for name in "ab"
        )
        stopped_reader.catch_up()
        query = running_reader.start()
        try:
            log.publish(make_producer_records(4, start=12))
            query.processAllAvailable()
            log.clean_up(make_retention_config(1), now=hour(15))
            log.publish(make_producer_records(1, start=16))
            query.processAllAvailable()
        finally:
            query.stop()
        stopped_reader.catch_up()
        assert running_reader.in_batch_order() == [(offset,) for offset in range(17)]
        assert stopped_reader.in_batch_order() == [
            (offset,) for offset in [*range(12), 14, 15, 16]
        ]

    @pytest.mark.parametrize(
        ("failing_step", "messages_left"), [("publish_as", 12), ("remove_if_own", 6)]
    )
    def test_interrupted_cleanup_leaves_log_consistent_and_can_be_retried(
        self, log, monkeypatch, failing_step, messages_left
    ):
        def fail(*_):
            raise OSError("lost the connection")

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(Folder, failing_step, fail)
            log.clean_up(make_retention_config(5), now=hour(11))
        assert log.read().count() == messages_left
        assert log.clean_up(make_retention_config(5), now=hour(11)).leftovers == []
        assert (
            log.folder.spark.read.parquet(
                *map(str, list_parquet_files(log.folder))
            ).count()
            == log.read().count()
            == 6
        )

    def test_files_from_previous_run_are_reported_but_not_deleted(
        self, log, monkeypatch
    ):
        monkeypatch.setattr(storage, "_own_paths", set())
        files_before = list_parquet_files(log.folder)
        leftovers = log.clean_up(make_retention_config(5), now=hour(11)).leftovers
        assert [Path(path).name for path in leftovers] == ["batch=0", "batch=1"]
        assert files_before < list_parquet_files(log.folder) and log.read().count() == 6

    def test_reader_advances_to_end_offsets_when_all_messages_are_deleted(self, log):
        end_offsets = {
            f"{row.topic}:{row.partition_no}": row.end_offset
            for row in log.end_offsets().collect()
        }
        log.keep_only(lambda df: df.where("msg_offset < 0"))
        reader = BatchRecorder(
            log.subscribe("t", columns=["msg_offset"]), log.groups / "late"
        )
        reader.catch_up()
        checkpoint_json = (
            Path(reader.home.path, "checkpoint", "offsets", "0")
            .read_text()
            .splitlines()[-1]
        )
        assert reader.batches == [] and json.loads(checkpoint_json) == end_offsets


def test_merging_small_files_preserves_messages_and_reader_offsets(
    folder, session_settings
):
    log = TopicLog.create(folder / "log", {"t": 1})
    session_settings({TRIGGER_BYTES.setting: 1})
    reader = BatchRecorder(
        log.subscribe("t", columns=["msg_offset"]), folder / "reader"
    )
    log.publish(make_producer_records(2))
    reader.catch_up()
    for count in (2, 3000, 2):
        log.publish(make_producer_records(count))
    rows_before = collect_rows(log.read())
    largest_file = max(
        list_parquet_files(log.folder), key=lambda file: file.stat().st_size
    )

    assert log.merge_small_files(below_bytes=10_000).leftovers == []
    files = list_parquet_files(log.folder)
    assert len(files) == 2 and largest_file in files
    assert_same_rows(log.read(), rows_before)
    log.merge_small_files(below_bytes=10_000)
    assert list_parquet_files(log.folder) == files

    log.publish(make_producer_records(1))
    reader.catch_up()
    assert reader.in_batch_order() == [(offset,) for offset in range(3007)]
