"""Tests for streaming jobs, including crash recovery and out-of-order input."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.functions.envelope import build_headers
from millrace.functions.times import HOUR
from millrace.limits import BUCKET_BYTES, TRIGGER_BYTES
from millrace.operators.consumer_groups import group_view
from millrace.operators.order_building import generate_random_orders
from millrace.operators.retention import retain_by_time
from millrace.plans.orders import approx_top_products
from millrace.sources.order_files import OrderFileLog
from millrace.sources.registry import SchemaRegistry, SchemaVersion
from millrace.sources.tables import Tables
from millrace.streaming.consumers import (
    OrderConsumer,
    ParkingUserConsumer,
    UserConsumer,
)
from millrace.streaming.dedup import MessageDeduplicator
from millrace.streaming.job import AppendJob
from millrace.streaming.monitoring import ConsumerSessions
from millrace.streaming.order_files import OrderFileWriter
from millrace.streaming.order_views import OrderNotifications, OrderStore, OrderTimeouts
from millrace.streaming.replay import Replay
from millrace.streaming.users import UserTable
from tests.support.builders import NOON, make_df, messages, physical_plan
from tests.support.codecs import USER_AVRO, frame
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import EdgeCaseShop, write_tables
from tests.support.shop_data import ShopData
from tests.support.verify import verify_plan, verify_result

ORDER_INDEPENDENT_PIPELINES = [
    "avro_topic_tables",
    "offsets_committed",
    "order_notifications",
    "order_store_upsert",
    "route_by_binding",
    "stream_backfill_handover",
    "stream_compact",
    "stream_consumer_sessions",
    "stream_message_dedup",
    "stream_order_timeouts",
    "stream_topic_throughput",
    "user_table_merge",
]
ORDER_DEPENDENT_PIPELINES = [
    "halted_partition_resume",
    "order_file_resume",
    "order_topic_consume",
    "shop_order_flow",
    "stream_late_messages",
    "stream_revenue_windows",
    "stream_schema_refresh",
    "stream_sold_out_alerts",
    "user_avro_consume",
]
OFFSET_BASED_PIPELINES = [
    "group_rewind_consume",
    "log_space_reclaim",
    "topic_subscribe",
    "user_app_round_trip",
]
BATCH_BOUNDARY_SENSITIVE_PIPELINES = [
    "stream_late_messages",
    "stream_order_timeouts",
    "stream_revenue_windows",
]
INPUT_OVERRIDES = {
    **dict.fromkeys(
        ["shop_order_flow", "stream_revenue_windows", "stream_sold_out_alerts"],
        "web_orders",
    ),
    **dict.fromkeys(["offsets_committed", "stream_consumer_sessions"], "group_reads"),
    "user_app_round_trip": "user_inputs",
}


def make_registry(*schema_ids: int) -> SchemaRegistry:
    return SchemaRegistry(
        SchemaVersion(i, "users-value", i, json.dumps(USER_AVRO)) for i in schema_ids
    )


def make_user_messages(*schema_ids: int):
    return messages([frame(schema_id, bytes(3)) for schema_id in schema_ids], key=b"k")


def make_batched_replay(log_df, batch_size: int) -> Replay:
    return Replay(
        log_df.withColumn("installment", F.floor(F.col("msg_offset") / batch_size))
    )


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in BATCH_BOUNDARY_SENSITIVE_PIPELINES
            else pytest.param(name, marks=pytest.mark.slow)
        )
        for name in [
            *ORDER_INDEPENDENT_PIPELINES,
            *ORDER_DEPENDENT_PIPELINES,
            *OFFSET_BASED_PIPELINES,
        ]
    ],
)
def test_small_trigger_limit_does_not_change_results(
    spark, tmp_path, session_settings, name
):
    data = ShopData(write_tables(tmp_path, EdgeCaseShop(seed=6).tables()))
    input_path = tmp_path / f"{INPUT_OVERRIDES.get(name, 'topic_log')}.parquet"
    session_settings({TRIGGER_BYTES.setting: input_path.stat().st_size // 4})
    verify_plan(spark, name, data)


def test_replay_releases_one_batch_at_a_time(folder):
    replay = make_batched_replay(messages([b"v"] * 5), 2)
    job = AppendJob(replay.stream(), folder)
    counts = []
    while replay.release():
        job.catch_up()
        counts.append(job.read().count())
    assert counts == [2, 4, 5]


def test_multi_file_table_can_be_streamed(spark, folder):
    tables = Tables(spark, folder.path)
    messages([b"v"] * 4).union(messages([b"v"], topic="other")).write.parquet(
        tables.path("topic_log")
    )
    job = AppendJob(tables.subscribe("t"), folder / "job")
    job.catch_up()
    assert job.read().count() == 4


def test_job_runs_with_processing_time_trigger_and_preserves_session_config(
    spark, folder
):
    replay = make_batched_replay(messages([b"v"] * 4), 2)
    job = AppendJob(replay.stream(), folder)
    original_conf = spark.conf.getAll
    query = job.start(processingTime="100 milliseconds")
    try:
        while replay.release():
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 4
    assert spark.conf.getAll == original_conf


def test_operators_return_same_rows_in_batch_and_streaming(folder):
    log_df = messages([b"v"] * 6).withColumn(
        "created_at", F.timestamp_seconds("msg_offset")
    )
    commits_df = make_df(
        "offset_commits",
        [(1, "ahead", "t", 0, 5, NOON), (2, "unset", "t", 0, None, NOON)],
    )

    def get_unread_retained_offsets(df):
        retained_df = retain_by_time(
            df, retention_ms=2000, now=F.timestamp_seconds(F.lit(6))
        )
        return (
            group_view(retained_df, commits_df)
            .where("unread")
            .select("group_id", "msg_offset")
        )

    replay = make_batched_replay(log_df, 5)
    for result_df in (
        get_unread_retained_offsets(log_df),
        replay.feed(AppendJob(get_unread_retained_offsets(replay.stream()), folder)),
    ):
        assert_same_rows(result_df, [("ahead", 5), ("unset", 4), ("unset", 5)])


def test_random_order_stream_is_appended_to_file_log_exactly_once(
    spark, folder, crashes
):
    replay = Replay(spark.range(6).withColumn("installment", F.col("id") % 2))
    writer = OrderFileWriter(
        generate_random_orders(replay.stream(), seed=0),
        OrderFileLog(folder / "log"),
        folder / "writer",
    )
    assert (
        sorted(replay.feed(writer).collect())
        == generate_random_orders(spark.range(6), seed=0).collect()
    )


def test_consumer_groups_read_independently_and_report_skipped_messages(folder):
    replay = make_batched_replay(messages([b"{}", b"{bad", None, b"{}"]), 2)
    consumer_a, consumer_b = (
        OrderConsumer(replay.stream(), folder, group, ["t"]) for group in ("a", "b")
    )
    assert replay.feed(consumer_a).count() == 2
    assert consumer_b.read().count() == 0
    consumer_b.catch_up()
    assert_same_rows(consumer_b.skipped(), [("t", 0, 1, "bad_json"), ("t", 0, 2, None)])


def test_halted_partition_resumes_at_failed_offset(folder, crashes):
    replay = make_batched_replay(make_user_messages(1, 2, 1, 1, 1), 3)
    halted_consumer = UserConsumer(replay.stream(), folder, "first", make_registry(1))
    assert_same_rows(
        replay.feed(halted_consumer).select("msg_offset", "fault"),
        [(0, None), (1, "unknown_schema")],
    )
    assert collect_rows(halted_consumer.positions()) == [("t", 0, 1, 1)]

    new_consumer = UserConsumer(
        replay.stream(),
        folder,
        "second",
        make_registry(1, 2),
        start_at=halted_consumer.positions(),
    )
    for consumer in (
        new_consumer,
        UserConsumer(replay.stream(), folder, "first", make_registry(1, 2)),
    ):
        consumer.catch_up()
        current_run_df = consumer.read().where(F.col("run_no") == consumer.run_no)
        assert_same_rows(
            current_run_df.select("msg_offset", "status"),
            [(offset, "read") for offset in range(1, 5)],
        )
        assert collect_rows(consumer.positions()) == [("t", 0, 5, None)]


def test_out_of_order_offset_fails_job(folder):
    replay = Replay(
        make_user_messages(1, 1, 1, 1).withColumn(
            "installment", (F.col("msg_offset") < 2).cast("int")
        )
    )
    with pytest.raises(
        StreamingQueryException, match=r"t\[0\]@[01] arrived after later offsets"
    ):
        replay.feed(UserConsumer(replay.stream(), folder, "group", make_registry(1)))


def test_late_row_lookup_scans_only_nearby_day_partitions(folder, session_settings):
    orders_df = messages([b'{"order_id":"1"}'] * 11, "orders")
    day = F.when(F.col("msg_offset") == 10, 3).otherwise(F.col("msg_offset"))
    replay = make_batched_replay(
        orders_df.withColumn("created_at", F.timestamp_seconds(86_400 * day)), 9
    )
    job = OrderTimeouts(
        replay.stream(),
        replay.stream().where("topic = 'events'"),
        folder,
        patience=HOUR,
    )
    assert replay.feed(job).count() == 11
    session_settings({"spark.sql.maxMetadataStringLength": 1000})
    related_df = job.related(
        make_df("order_id string, hour long", [("1", 24 * 9), ("1", 24 * 3)]),
        batch_id=1,
    )
    assert {Path(path).parent.name for path in related_df.inputFiles()} == {
        "day=2",
        "day=3",
        "day=8",
    }
    assert "In(hour" in physical_plan(related_df) and collect_rows(
        related_df.select("hour")
    ) == [(24 * 3,)]


def test_only_changed_sessions_are_written(folder):
    read_times = [("other", 0), ("g", 0), ("g", 50), ("g", 500), ("g", 25)]
    reads = [
        (group, None, "t", 0, n, NOON + timedelta(minutes=minute))
        for n, (group, minute) in enumerate(read_times)
    ]
    replay = make_batched_replay(make_df("group_reads", reads), 4)
    job = ConsumerSessions(replay.stream(), folder, gap=timedelta(minutes=30))
    assert_same_rows(
        replay.feed(job).select("group_id", "trace_rows"),
        [("other", 1), ("g", 3), ("g", 1)],
    )
    changes_df = job.sessions.changes.read([1]).select("session_start", "trace_rows")
    assert_same_rows(changes_df, [(NOON, 3), (NOON + timedelta(minutes=50), None)])


@pytest.mark.parametrize(
    ("remember", "passed"),
    [(None, [0]), (timedelta(days=1), [0]), (timedelta(0), [0, 2])],
)
def test_duplicates_are_dropped_until_message_id_expires(
    folder, session_settings, remember, passed
):
    session_settings({BUCKET_BYTES.setting: 500})
    sent_df = messages([b"payload"] * 4).withColumn(
        "headers", build_headers({"message-id": "same"})
    )
    replay = make_batched_replay(sent_df, 2)
    stored_df = replay.feed(
        MessageDeduplicator(replay.stream(), folder, remember)
    ).orderBy("msg_offset")
    assert (
        stored_df.collect() == sent_df.where(F.col("msg_offset").isin(passed)).collect()
    )


def test_notifications_keep_bounded_state_and_ignore_late_duplicates(
    spark, folder, session_settings
):
    session_settings({BUCKET_BYTES.setting: 6000})
    events_df = messages(
        [b'{"order_id":"%d","status":"completed"}' % (n % 13) for n in range(14)]
    )
    replay = make_batched_replay(
        events_df.withColumn(
            "created_at", F.timestamp_seconds(86_400 * F.col("msg_offset"))
        ),
        1,
    )
    job = OrderNotifications(replay.stream(), make_df("user_contacts", []), folder)
    batch_dir_counts = []
    query = job.start()
    try:
        while replay.release():
            query.processAllAvailable()
            batch_dir_counts.append(
                len(list(Path(folder.path, "notices").glob("*/batch=*")))
            )
    finally:
        query.stop()
    assert max(batch_dir_counts) <= 8 and not (folder / "checkpoint" / "state").exists()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 14
    assert_same_rows(
        job.outbox.read().select("order_id"), [(str(n),) for n in range(13)]
    )


def test_top_products_are_tracked_across_batches(
    spark, sample_data, tmp_path, session_settings
):
    data = ShopData(str(sample_data / "sf0.01"))
    Tables(spark, data.folder).read("web_orders").repartition(3).write.parquet(
        f"{tmp_path}/web_orders.parquet"
    )
    session_settings({TRIGGER_BYTES.setting: 1})
    top_products_df = approx_top_products(spark, str(tmp_path))
    assert "batch=2" in top_products_df.inputFiles()[0]
    verify_result("approx_top_products", top_products_df, data)


def test_parked_messages_are_retried_until_schema_is_registered(folder):
    replay = make_batched_replay(make_user_messages(1, 2, 3, 4), 10)
    replay.release()
    for run_no, schema_ids in [(1, [1]), (2, [1, 2]), (2, [1, 2]), (3, [1, 2, 3])]:
        consumer = ParkingUserConsumer(
            replay.stream(), folder, make_registry(*schema_ids), run_no
        )
        consumer.catch_up()
    expected = [(0, 1, "passed"), (1, 2, "passed"), (2, 3, "passed"), (3, 3, "parked")]
    assert_same_rows(
        consumer.read().select("msg_offset", "run_no", "outcome"), expected
    )


def test_duplicate_completion_events_write_one_notification(folder):
    replay = make_batched_replay(
        messages([b'{"order_id":"1","status":"completed"}'] * 3), 2
    )
    job = OrderNotifications(replay.stream(), make_df("user_contacts", []), folder)
    replay.feed(job)
    assert job.notices.changes.read().count() == 1


def test_earlier_event_after_restart_updates_notification_without_resending(folder):
    events_df = messages([b'{"order_id":"1","status":"completed"}'] * 2)
    replay = make_batched_replay(
        events_df.withColumn("created_at", F.timestamp_seconds(-F.col("msg_offset"))), 1
    )
    job = OrderNotifications(replay.stream(), make_df("user_contacts", []), folder)
    assert collect_rows(replay.feed(job).select(F.unix_seconds("completed_at"))) == [
        (-1,)
    ]
    assert collect_rows(job.outbox.read().select(F.unix_seconds("completed_at"))) == [
        (0,)
    ]


def test_upsert_jobs_quarantine_malformed_messages(folder):
    replay = make_batched_replay(messages([b"{bad"], key=b"k"), 1)
    replay.release()
    user_table = UserTable(replay.stream(), folder / "users", make_registry(1))
    order_store = OrderStore(
        replay.stream(), replay.stream().where("topic = 'events'"), folder / "orders"
    )
    for job in (user_table, order_store):
        job.catch_up()
        assert job.read().count() == 0
    assert collect_rows(user_table.quarantine.read().select("msg_value", "fault")) == [
        (b"{bad", "short_frame")
    ]
    assert collect_rows(order_store.skipped.read()) == [("t", 0, 0, "bad_json")]
