import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.errors import SchemaError, TopicError
from millrace.functions.partitioners import murmur2_partition
from millrace.operators import consumer_groups, copies, retention
from millrace.operators.conversions import repair_legacy_orders
from millrace.producers import (
    backfill_orders,
    produce_orders,
    produce_users,
    republish_outbox,
)
from millrace.schemas import CONTENT, GROUP_PARTITION, MESSAGE
from millrace.sources.registry import SchemaRegistry
from millrace.sources.topic_log import TopicLog
from tests.support.builders import NOON, make_df, messages, web_orders
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import TOPIC_CONFIGS, EdgeCaseShop


def make_producer_records(count: int, topic: str = "t", start: int = 0):
    messages_df = messages([b"v"] * count, topic, key=b"53", start=start)
    return messages_df.select(
        F.col("msg_offset").alias("send_seq"), "topic", *CONTENT.names
    )


def test_appends_continue_from_stored_end_offsets(folder):
    TopicLog.create(
        folder, {"t": 3, "other": 1}, after=messages([b"old"], start=31)
    ).publish(make_producer_records(2))
    TopicLog(folder).publish(make_producer_records(1, "other"))
    deliveries_df = TopicLog(folder).publish(make_producer_records(1, start=2))
    assert collect_rows(deliveries_df.select("partition_no", "msg_offset")) == [(0, 34)]
    assert_same_rows(
        TopicLog(folder).read("t").select("send_seq", "msg_offset"),
        [(0, 32), (1, 33), (2, 34)],
    )


def test_retried_append_is_idempotent(folder):
    log = TopicLog.create(folder, {"t": 3})
    first_df, retry_df = (
        log.publish(make_producer_records(3), batch_id=7, keyed=murmur2_partition)
        for _ in range(2)
    )
    assert collect_rows(first_df) == collect_rows(retry_df) == collect_rows(log.read())
    assert_same_rows(
        retry_df.select("partition_no", "msg_offset"), [(1, 0), (1, 1), (1, 2)]
    )


def test_topics_are_not_auto_created(folder):
    log = TopicLog.create(folder, {"t": 3})
    with pytest.raises(TopicError, match="orders"):
        produce_orders(web_orders({}), log, "orders")
    with pytest.raises(SparkRuntimeException, match="no such topic: T"):
        log.publish(
            make_producer_records(1).union(make_producer_records(1, "T", start=1))
        )
    assert log.read().count() == 0


@pytest.mark.parametrize("topics", [{"t": 4}, {"new": 0}])
def test_rejects_invalid_partition_counts(folder, topics):
    TopicLog.create(folder, {"t": 3})
    with pytest.raises(TopicError):
        TopicLog.create(folder, topics)


def test_publishing_users_requires_registered_schema(folder):
    log = TopicLog.create(folder / "log", {"users": 3})
    with pytest.raises(SchemaError, match="users-value"):
        produce_users(
            make_df("user_inputs", []),
            log,
            "users",
            SchemaRegistry([]),
            folder / "reports",
        )


def test_outbox_republish_is_idempotent(folder):
    entries = [
        (*fields, None, b"v", None, NOON)
        for fields in [(1, "a", "t"), (2, "a", "t"), (3, "b", "gone")]
    ]
    outbox_df = make_df("producer_outbox", entries)
    history_df = messages([b"old"])
    log = TopicLog.create(folder / "log", {"t": 1}, after=history_df)
    first_run, second_run = (
        republish_outbox(outbox_df, history_df, log, folder / "reports")
        for _ in range(2)
    )
    assert collect_rows(first_run.deliveries.select("send_seq", "msg_offset")) == [
        (1, 1)
    ]
    assert collect_rows(first_run.refused.select("message_id", "topic")) == [
        ("b", "gone")
    ]
    assert second_run.deliveries.count() == 0


def test_order_backfill_is_idempotent(folder):
    lines = [
        '{"order_id":"new","total_price":1}',
        "{bad",
        '{"order_id":"old"}',
        '{"order_id":"new","total_price":2}',
    ]
    lines_df = make_df(
        "order_file_lines",
        [("a.jsonl", line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    history_df = messages([b'{"order_id":"old"}'])
    log = TopicLog.create(folder / "log", {"t": 1}, after=history_df)
    first_run, second_run = (
        backfill_orders(lines_df, history_df, log, "t", folder / "reports")
        for _ in range(2)
    )
    (delivery,) = first_run.deliveries.collect()
    assert (
        delivery.msg_key,
        delivery.msg_offset,
        json.loads(delivery.msg_value)["total_price"],
    ) == (b"new", 1, 2)
    assert collect_rows(
        first_run.bad_lines.select("file_name", "line_no", "line_text")
    ) == [("a.jsonl", 2, "{bad")]
    assert second_run.deliveries.count() == 0
    assert_same_rows(
        second_run.reconciled.select("order_id", "outcome"),
        [("new", "same"), ("old", "same")],
    )


def test_unrepairable_orders_keep_raw_payload_and_failure_reason(spark):
    payloads = [b'{"order_id":"fine"}', b'{"orderId":"7"}', b'{"orderId":7}', b"{}"]
    repaired_payload = b'{"order_id":"7","user_id":"","items":[],"total_price":0.0}'
    assert collect_rows(
        repair_legacy_orders(messages(payloads), "new").select(
            "topic", "msg_value", "fault"
        )
    ) == [
        ("new", repaired_payload, None),
        ("t", payloads[2], "bad_json"),
        ("t", payloads[3], "no_order_id"),
    ]


class TestCopies:
    @pytest.fixture
    def log(self, spark):
        return make_df(MESSAGE, EdgeCaseShop(seed=3).topic_log())

    @pytest.mark.parametrize(
        "copy", [copies.renumber, lambda log: copies.repartition_topics(log, 12)]
    )
    def test_content_is_unchanged(self, log, tiny_limits, copy):
        assert (
            copy(log)
            .select(*CONTENT.names)
            .exceptAll(log.select(*CONTENT.names))
            .isEmpty()
        )

    def test_cleanup_leaves_retained_messages_unchanged(self, log):
        assert (
            retention.clean_up(log, make_df("topic_configs", TOPIC_CONFIGS))
            .exceptAll(log)
            .isEmpty()
        )

    def test_compaction_is_idempotent(self, log):
        compacted_df = retention.compact(log).drop("updates")
        assert retention.compact(compacted_df).count() == compacted_df.count()

    def test_replay_returns_messages_in_offset_order(self, log, tiny_limits):
        schema = "group_id string, topic string, partition_no int, from_offset long, until_offset long"
        ranges_df = make_df(
            schema, [("g", "users", partition, 0, 2**63 - 1) for partition in range(3)]
        )
        replayed = [
            row[: len(GROUP_PARTITION) + 1]
            for row in collect_rows(consumer_groups.replay(log, ranges_df))
        ]
        assert len(replayed) == 150 and replayed == sorted(replayed)
