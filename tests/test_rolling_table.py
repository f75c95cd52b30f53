"""Tests for append-only tables that compact small batches, in isolation and through the jobs that write them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.limits import ROLL_BATCHES, ROLL_BYTES
from millrace.schemas import LONG, STRING, struct_of
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder
from millrace.streaming.replay import Replay
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import EdgeCaseShop, write_tables
from tests.support.shop_data import ShopData
from tests.support.verify import verify_plan

ROW_SCHEMA = struct_of(n=LONG, day=LONG, note=STRING)


def make_single_row_df(n: int):
    return make_df(ROW_SCHEMA, [(n, n % 2, None)])


def collect_sorted_numbers(df) -> list[int]:
    return sorted(row.n for row in df.collect())


def test_compaction_limits_directory_count(folder, session_settings):
    session_settings({ROLL_BATCHES.setting: 3})
    table = RollingTable(folder, ROW_SCHEMA)
    dir_counts = []
    for n in range(19):
        table.write(make_single_row_df(n), n)
        dir_counts.append(len(list(Path(folder.path).glob("*/batch=*"))))
    assert collect_sorted_numbers(table.read()) == list(range(19))
    assert (
        max(dir_counts) <= 7
        and len({Path(file).parent for file in table.read().inputFiles()}) == 2
    )


def test_compaction_does_not_affect_existing_reader_or_retried_batch(
    folder, session_settings
):
    session_settings({ROLL_BATCHES.setting: 1})
    table = RollingTable(folder, ROW_SCHEMA)
    assert not table.has_batches() and collect_sorted_numbers(table.read()) == []
    for n in range(3):
        snapshot_df = table.read()
        table.write(make_single_row_df(n), n)
    assert collect_sorted_numbers(table.append(make_single_row_df(99), 2)) == [2]
    assert (
        collect_sorted_numbers(snapshot_df)
        == collect_sorted_numbers(table.read(before=2))
        == [0, 1]
    )
    assert table.has_batches(before=2) and collect_sorted_numbers(table.read()) == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("full_size", "lies_in"), [(50_000, "batches/batch=0"), (10**9, "rolls/batch=1")]
)
def test_compacting_small_batches_does_not_rewrite_large_files(
    spark, folder, session_settings, full_size, lies_in
):
    session_settings({ROLL_BATCHES.setting: 2, ROLL_BYTES.setting: full_size})
    table = RollingTable(folder, ROW_SCHEMA)
    table.write(
        spark.range(-5000, 0).selectExpr(
            "id AS n", "0 AS day", "md5(string(id)) AS note"
        ),
        0,
    )
    for n in range(1, 6):
        table.write(make_single_row_df(n), n)
    assert collect_sorted_numbers(table.read()) == [*range(-5000, 0), *range(1, 6)]
    assert {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    } == {lies_in, "rolls/batch=5"}


def test_no_rows_are_rewritten_when_all_batches_are_large(folder, session_settings):
    session_settings({ROLL_BATCHES.setting: 1, ROLL_BYTES.setting: 1})
    table = RollingTable(folder, ROW_SCHEMA)
    for n in range(3):
        table.write(make_single_row_df(n), n)
    assert collect_sorted_numbers(table.read()) == [0, 1, 2] and not list(
        Path(folder.path, "rolls").rglob("*.parquet")
    )


def test_compaction_writes_one_sorted_file_per_partition_and_handles_empty_batches(
    folder, session_settings
):
    session_settings({ROLL_BATCHES.setting: 2})
    table = RollingTable(folder, ROW_SCHEMA, ["day"], sort_by=["n"])
    for batch_id, values in enumerate([[], [], [7, 2], [5], [], [4, 1]]):
        table.write(make_df(ROW_SCHEMA, [(n, n % 2, None) for n in values]), batch_id)
    odd_days_df = table.read_parts([1, 9])
    assert (
        collect_rows(odd_days_df.select("n")) == [(1,), (5,), (7,)]
        and len(odd_days_df.inputFiles()) == 1
    )
    assert_same_rows(table.read_parts([0], before=5), [(2, 0, None)])


def test_interrupted_compaction_is_invisible_to_readers_and_retried(
    folder, session_settings, monkeypatch
):
    def fail(*_):
        raise OSError("lost")

    session_settings({ROLL_BATCHES.setting: 2})
    table = RollingTable(folder, ROW_SCHEMA)
    table.write(make_single_row_df(0), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "write_text", fail)
        table.write(make_single_row_df(1), 1)
    assert collect_sorted_numbers(table.read()) == [0, 1]
    table.write(make_single_row_df(1), 1)
    assert collect_sorted_numbers(table.read()) == [0, 1] and all(
        "rolls" in Path(file).parts for file in table.read().inputFiles()
    )


@pytest.mark.parametrize(
    "name", ["avro_topic_tables", "halted_partition_resume", "stream_order_timeouts"]
)
def test_job_output_is_unchanged_by_crash_after_every_compaction(
    spark, tmp_path, monkeypatch, session_settings, crashes, name
):
    def make_hash_batched_replay(df, _):
        return Replay(
            df.withColumn("installment", F.pmod(F.hash(*df.columns), F.lit(3)))
        )

    session_settings({ROLL_BATCHES.setting: 1})
    monkeypatch.setattr(Replay, "in_order_of", make_hash_batched_replay)
    verify_plan(
        spark, name, ShopData(write_tables(tmp_path, EdgeCaseShop(seed=4).tables()))
    )
