import re
from collections import Counter
from pathlib import Path
from threading import Timer

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from millrace.errors import CommitError
from millrace.limits import BUCKET_BYTES, TRIGGER_BYTES
from millrace.operators.order_lines import read_until_fatal
from millrace.schemas import LONG, MESSAGE, STRING, struct_of
from millrace.sources.archive import Archive
from millrace.sources.batch_table import BatchTable
from millrace.sources.growing_files import stream_lines
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.order_files import OrderFileLog, read_lines
from millrace.sources.python_sources import list_entries
from millrace.sources.storage import (
    Folder,
    frees_its_scratch,
    materialize,
    scratch_scope,
    create_work_folder,
)
from millrace.sources.topic_log import TopicLog
from millrace.streaming.job import SnapshotJob
from millrace.streaming.order_files import LinePublisher, OrderFileTailer
from tests.support.builders import BatchRecorder, make_df, messages, web_orders
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import EdgeCaseShop

COUNTS_SCHEMA = struct_of(key=STRING, n=LONG)


def append_to_files(folder: Folder, data_by_file: dict[str, bytes]) -> None:
    for name, data in data_by_file.items():
        Path(folder.path, name).parent.mkdir(parents=True, exist_ok=True)
        with Path(folder.path, name).open("ab") as file:
            file.write(data)


def test_work_folders_are_created_under_checkpoint_dir(spark):
    folder = create_work_folder(spark, "test")
    assert folder.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.path != create_work_folder(spark, "test").path


def test_untrusted_names_map_to_unique_paths_inside_folder(folder):
    paths = [
        Path(folder.named(name).path)
        for name in ["a", "A", "../a", "_a", "a*", "", "+"]
    ]
    assert len(set(paths)) == len(paths)
    assert {path.resolve().parent for path in paths} == {Path(folder.path).resolve()}


def test_list_entries_tolerates_concurrent_folder_creation(tmp_path):
    for log_dir in (tmp_path / str(n) for n in range(300)):
        Timer(0.001, (log_dir / "first").mkdir, kwargs={"parents": True}).start()
        while not (entries := list_entries(LocalFileSystem(), str(log_dir))):
            pass
        assert [entry.base_name for entry in entries] == ["first"]


def test_batch_append_is_idempotent(folder):
    table = BatchTable(folder, COUNTS_SCHEMA)
    assert table.read().count() == 0
    table.append(make_df(COUNTS_SCHEMA, [("a", 1)]), batch_id=0)
    assert collect_rows(
        table.append(make_df(COUNTS_SCHEMA, [("b", 2)]), batch_id=0)
    ) == [("a", 1)]
    assert collect_rows(table.read()) == [("a", 1)]


def test_out_of_order_batch_is_rejected(folder):
    table = BatchTable(folder, COUNTS_SCHEMA)
    table.append(make_df(COUNTS_SCHEMA, []), batch_id=5)
    with pytest.raises(CommitError, match="cannot follow batch 5"):
        table.append(make_df(COUNTS_SCHEMA, []), batch_id=4)


def test_failed_write_is_not_visible_and_can_be_retried(spark, folder):
    table = BatchTable(folder, COUNTS_SCHEMA)

    def write_then_fail(staging_dir):
        make_df(COUNTS_SCHEMA, [("half", 0)]).write.parquet(staging_dir.path)
        raise OSError("lost the connection")

    with pytest.raises(OSError):
        table.commit(write_then_fail, 0)
    table.append(make_df(COUNTS_SCHEMA, [("a", 1)]), 0)
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(folder.path).drop("batch"))
        == [("a", 1)]
    )


def test_second_concurrent_commit_fails(folder):
    table = BatchTable(folder, COUNTS_SCHEMA)

    def write_with_conflicting_commit(staging_dir):
        staging_dir.create()
        table.append(make_df(COUNTS_SCHEMA, [("winner", 1)]), 0)

    with pytest.raises(CommitError):
        table.commit(write_with_conflicting_commit, 0)
    assert collect_rows(table.read()) == [("winner", 1)]


@pytest.mark.parametrize(
    ("combine", "now", "earlier"), [(None, 4, 2), ({"n": F.sum}, 10, 3)]
)
def test_keyed_table_reads_are_consistent_across_snapshots(
    folder, combine, now, earlier
):
    table = KeyedTable(folder, COUNTS_SCHEMA, ["key"], combine, snapshot_every=2)
    for batch_id in [0, 1, 1, 2, 3, 3, 4]:
        table.merge(
            make_df(COUNTS_SCHEMA, [("every", batch_id), (f"only{batch_id}", 1)]),
            batch_id,
        )
    assert_same_rows(
        table.read(), [("every", now), *((f"only{n}", 1) for n in range(5))]
    )
    assert_same_rows(
        table.read(before=3), [("every", earlier), *((f"only{n}", 1) for n in range(3))]
    )
    assert {re.search(r"batch=\d+", path)[0] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_small_merges_avoid_full_rewrite_and_are_found_in_coarser_buckets(
    folder, session_settings
):
    session_settings({BUCKET_BYTES.setting: 4000})
    table = KeyedTable(
        folder, COUNTS_SCHEMA, ["key"], {"n": F.sum}, snapshot_every=2, looked_up=True
    )
    table.merge(make_df(COUNTS_SCHEMA, [(f"k{n}", n) for n in range(5000)]), 0)
    updates_df = make_df(COUNTS_SCHEMA, [("k7", 1), ("new", 1)])
    for batch_id in [1, 2, 3, 4, 5, 0]:
        table.merge(updates_df, batch_id)
        table.forget_history(before=batch_id)
    retained_dirs = {
        path.relative_to(folder.path).as_posix()
        for path in Path(folder.path).glob("*/batch=*")
    }
    assert retained_dirs == {
        "snapshots/batch=0",
        "snapshots/batch=4",
        "changes/batch=5",
    }
    assert_same_rows(
        table.read_for(updates_df).join(updates_df, "key", "semi"),
        [("k7", 12), ("new", 5)],
    )
    assert (
        sum("batch=0" in path for path in table.read_for(updates_df).inputFiles()) <= 2
    )


def test_keyed_table_prunes_history_without_breaking_readers_or_retries(folder):
    table = KeyedTable(folder, COUNTS_SCHEMA, ["key"], {"n": F.sum}, snapshot_every=2)
    for batch_id in range(6):
        pre_merge_df = table.read()
        table.merge(make_df(COUNTS_SCHEMA, [("key", 1)]), batch_id)
    table.merge(make_df(COUNTS_SCHEMA, [("key", 1)]), 5)
    retained_dirs = {
        path.relative_to(folder.path).as_posix()
        for path in Path(folder.path).glob("*/batch=*")
    }
    assert retained_dirs == {
        "snapshots/batch=3",
        "snapshots/batch=5",
        "changes/batch=4",
        "changes/batch=5",
    }
    assert collect_rows(pre_merge_df) == collect_rows(table.read(before=5)) == [
        ("key", 5)
    ] and collect_rows(table.read()) == [("key", 6)]


def test_snapshot_job_retains_only_latest_snapshots(folder):
    job = SnapshotJob(make_df(COUNTS_SCHEMA, []), folder)
    job.snapshots_kept = 2
    for batch_id in [0, 1, 2, 3, 3]:
        job.process(make_df(COUNTS_SCHEMA, [("key", batch_id)]), batch_id)
    assert (
        collect_rows(job.read()) == [("key", 3)]
        and len(list(Path(folder.path).glob("*/batch=*"))) == 2
    )


def test_cleanup_removes_only_folders_owned_by_current_run(spark, folder):
    assert (
        not (folder / "given").create().remove_if_own() and (folder / "given").exists()
    )

    @frees_its_scratch
    def materialize_and_filter():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    intermediate_dfs = []
    with scratch_scope():
        result_df = materialize_and_filter()
        intermediate_file, result_file = (
            Folder(spark, df.inputFiles()[0]) for df in (*intermediate_dfs, result_df)
        )
        assert result_df.count() == 2 and not intermediate_file.exists()
    assert not result_file.exists()


def test_overlapping_loads_archive_each_message_once(folder):
    log_df = make_df(MESSAGE, EdgeCaseShop(seed=2).topic_log()).where(
        ~F.col("topic").startswith("order")
    )
    archive = Archive(folder)
    for batch_df in (
        log_df.where("msg_offset % 3 = 0"),
        log_df.where("msg_offset % 2 = 0"),
        log_df,
    ):
        archive.load(batch_df)
    stored_df = archive.read().select(*MESSAGE.names)
    assert (
        stored_df.exceptAll(log_df).isEmpty() and log_df.exceptAll(stored_df).isEmpty()
    )


def test_archive_load_is_idempotent(folder):
    archive = Archive(folder)
    for _ in range(2):
        archive.load(messages([b"v"] * 130))
    assert collect_rows(archive.read().groupBy("load_no").count()) == [(1, 130)]


class TestOrderFiles:
    def test_missing_log_reads_as_empty(self, folder):
        assert OrderFileLog(folder / "absent").read().count() == 0
        assert read_lines(folder / "absent").count() == 0

    def test_lines_contain_all_fields_in_schema_order(self, folder):
        orders_df = web_orders({"035": 7}).withColumnRenamed("order_items", "items")
        OrderFileLog(folder).append(
            orders_df.withColumn("user_id", F.lit(None).cast("string"))
        )
        assert [row.line_text for row in read_lines(folder).collect()] == [
            '{"order_id":"o0","user_id":"","items":[{"product_id":"035","quantity":7,"price":1.0}],"total_price":7.0}'
        ]

    def test_lines_are_numbered_across_splits(
        self, folder, tiny_limits, session_settings
    ):
        lines = [f"line {n}\r" if n % 9 else "" for n in range(1, 400)]
        Path(folder.path, "long.jsonl").write_bytes("\n".join(lines).encode())
        session_settings({"spark.sql.files.maxPartitionBytes": 500})
        assert_same_rows(
            read_lines(folder).select("line_no", "line_text"), enumerate(lines, 1)
        )

    def test_malformed_line_halts_only_its_own_file(self, folder):
        for day, text in {"monday": "{}\n\n{bad\n{}\n", "tuesday": "{}\n{}\n"}.items():
            Path(folder.path, day).mkdir()
            Path(folder.path, day, "orders.jsonl").write_text(text)
        result_df = read_until_fatal(read_lines(folder))
        day = F.regexp_extract("file_name", r"(\w+)/orders", 1)
        expected = [
            ("monday", 1, "read"),
            ("monday", 3, "fatal"),
            ("tuesday", 1, "read"),
            ("tuesday", 2, "read"),
        ]
        assert_same_rows(result_df.select(day, "line_no", "status"), expected)

    def test_externally_written_lines_use_topic_json_parsing_rules(self, folder):
        Path(folder.path, "a.jsonl").write_text('{"ORDER_ID":"7"}\r\n\n')
        assert collect_rows(OrderFileLog(folder).read()) == [("7", "", [], 0.0)]
        Path(folder.path, "b.jsonl").write_text('{"order_id":7}\n')
        with pytest.raises(SparkRuntimeException, match="b.jsonl"):
            OrderFileLog(folder).read().count()

    @pytest.mark.parametrize("piece_bytes", [3, 1000])
    def test_tailer_reads_growing_files_incrementally(self, folder, piece_bytes):
        input_dir = (folder / "their files").create()
        tailer = OrderFileTailer(input_dir, folder / "reader", piece_bytes)
        # The invalid UTF-8 byte is synthetic test data.
        initial_data = {"ä": b'{}\n \n{"order_id"', "b": b'{}\n{"a":"\xff"}\n{}\n'}
        for data_by_file in (initial_data, {"ä": b':"2"}\r\n{}\n', "b": b"{}\n"}, {}):
            append_to_files(input_dir, data_by_file)
            tailer.catch_up()
        file_name = F.url_decode(F.substring_index("file_name", "/", -1))
        valid_rows = [
            ("ä", 0, 1, "read"),
            ("ä", 5, 2, "read"),
            ("ä", 23, 2, "read"),
            ("b", 0, 1, "read"),
        ]
        assert_same_rows(
            tailer.read().select(file_name, "byte_offset", "run_no", "status"),
            [*valid_rows, ("b", 3, 1, "fatal")],
        )
        assert_same_rows(
            tailer.positions.read().select(file_name, "position"), [("ä", 26), ("b", 3)]
        )

    @pytest.mark.parametrize(
        ("piece_bytes", "trigger_bytes"), [(40_000, 50_000), (1 << 20, 1 << 20)]
    )
    def test_running_query_picks_up_appended_lines(
        self, folder, session_settings, piece_bytes, trigger_bytes
    ):
        session_settings({TRIGGER_BYTES.setting: trigger_bytes})
        input_dir = folder / "their files"
        long_line = b"x" * 150_000
        lines_df = stream_lines(input_dir, piece_bytes).withColumn(
            "line_text", F.col("line_text").cast("binary")
        )
        recorder = BatchRecorder(lines_df, folder / "reader")
        query = recorder.start()
        try:
            # The invalid UTF-8 byte is synthetic test data.
            for data_by_file in (
                {"ä": b"one\ntw", "_hidden": b"no\n"},
                {"ä": b"o\r\n\n" + long_line, "day/b": b"\xff\n"},
            ):
                append_to_files(input_dir, data_by_file)
                query.processAllAvailable()
        finally:
            query.stop()
        complete_lines = [
            ("day/b", 0, b"\xff"),
            ("ä", 0, b"one"),
            ("ä", 4, b"two\r"),
            ("ä", 9, b""),
        ]
        assert sorted(recorder.in_batch_order()) == complete_lines

        append_to_files(input_dir, {"ä": b"\nunfinished"})
        recorder.catch_up()
        assert sorted(recorder.in_batch_order()) == [
            *complete_lines,
            ("ä", 10, long_line),
        ]
        Path(input_dir.path, "ä").write_bytes(b"rewritten\n")
        with pytest.raises(StreamingQueryException, match="has shrunk"):
            recorder.catch_up()

    @pytest.mark.parametrize(
        ("line_counts", "piece_bytes", "lines_per_task"),
        [
            ([2] * 12, 100, [10, 10, 4]),
            ([25, 0, 2, 2], 100, [10, 10, 9]),
            ([1] * 260, 1 << 20, [256, 4]),
        ],
    )
    def test_small_files_are_packed_into_tasks_of_bounded_size(
        self, folder, line_counts, piece_bytes, lines_per_task
    ):
        input_dir, collected_rows = folder / "files", []
        lines = [
            (f"{k:03}", 10 * n, f"{k:03}-{n:05}")
            for k, count in enumerate(line_counts)
            for n in range(count)
        ]
        append_to_files(input_dir, {f"{k:03}": b"" for k in range(len(line_counts))})
        for name, _, text in lines:
            append_to_files(input_dir, {name: f"{text}\n".encode()})
        lines_df = stream_lines(input_dir, piece_bytes).withColumn(
            "task", F.spark_partition_id()
        )
        writer = lines_df.writeStream.foreachBatch(
            lambda batch_df, _: collected_rows.extend(batch_df.collect())
        )
        query = writer.option(
            "checkpointLocation", (folder / "checkpoint").path
        ).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        assert sorted(row[:3] for row in collected_rows) == lines
        assert Counter(row.task for row in collected_rows) == dict(
            enumerate(lines_per_task)
        )

    def test_publisher_writes_each_line_exactly_once(self, folder, crashes):
        input_dir = folder / "files"
        log = TopicLog.create(folder / "log", {"lines": 1})
        publisher = LinePublisher(
            stream_lines(input_dir), log, "lines", folder / "relay"
        )
        for chunk in (b"{}\n \t\n{b", b"ad\n{}\n", b""):
            append_to_files(input_dir, {"a": chunk})
            publisher.catch_up()
        stored_df = publisher.read().select(
            "msg_offset", "msg_key", "msg_value", F.col("headers.header_value")[0]
        )
        assert_same_rows(
            stored_df,
            [(0, b"a", b"{}", b"0"), (1, b"a", b"{bad", b"6"), (2, b"a", b"{}", b"11")],
        )
