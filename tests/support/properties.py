"""Property checks for plans without one exact result: approximations, models and implementation-defined output.

Each check is named after its plan and takes that plan's output rows and the input tables.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import fmean

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tests.support import codecs
from tests.support.brute_force import outbox_entries, summarize_order
from tests.support.shop_data import (
    as_order,
    group_by,
    get_header,
    format_position,
    position,
    size,
    wanted,
)

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def index_by_key(rows: list[tuple], key_width: int = 1) -> dict:
    """Index rows by their first `key_width` columns, asserting that the keys are unique."""
    by_key = {
        row[:key_width] if key_width > 1 else row[0]: row[key_width:] for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def assert_quantiles(
    actual: tuple, values: list[int], quantiles: tuple[float, ...]
) -> None:
    sorted_values, count = sorted(values), len(values)
    assert actual[:2] == (count, sorted_values[-1])
    for estimate, q in zip(actual[2:], quantiles, strict=True):
        assert (
            estimate
            in sorted_values[
                max(math.floor((q - 0.005) * count) - 1, 0) : math.ceil(
                    (q + 0.005) * count
                )
            ]
        )


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    negatives = sorted(
        score for score, positive in zip(scores, labels, strict=True) if not positive
    )
    positives = [
        score for score, positive in zip(scores, labels, strict=True) if positive
    ]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def parse_java_schema(schema_json: str):
    """Parse a schema with the Apache Avro library bundled with Spark."""
    return SparkSession.active()._jvm.org.apache.avro.Schema.Parser().parse(schema_json)


def java_fingerprint(schema_json: str) -> str:
    normalization = SparkSession.active()._jvm.org.apache.avro.SchemaNormalization
    fingerprint = normalization.parsingFingerprint64(parse_java_schema(schema_json))
    return fingerprint.to_bytes(8, "little", signed=True).hex().upper()


@check
def approx_distinct_keys(rows, data):
    by_day = dict(
        group_by(
            (m for m in data.log() if m.msg_key),
            lambda m: (m.topic, m.created_at.date()),
        )
    )
    assert index_by_key(rows, 2).keys() == by_day.keys()
    for topic, day, message_count, *estimates in rows:
        assert message_count == len(by_day[topic, day])
        for estimate, window_days in zip(estimates, (1, 7), strict=True):
            keys = {
                m.msg_key
                for lag in range(window_days)
                for m in by_day.get((topic, day - timedelta(lag)), [])
            }
            assert abs(estimate - len(keys)) <= max(2, 0.05 * len(keys))


@check
def approx_read_delay(rows, data):
    created = {position(m): m.created_at for m in data.log()}
    reads = sorted(
        data.table("group_reads"), key=lambda read: read.read_at, reverse=True
    )
    first_reads = {
        (read.group_id, *position(read)): read
        for read in reads
        if position(read) in created
    }
    groups = group_by(first_reads.values(), lambda read: (read.group_id, read.topic))
    assert index_by_key(rows, 2).keys() == groups.keys()
    for key, actual in index_by_key(rows, 2).items():
        delays = [
            (read.read_at - created[position(read)]) // timedelta(milliseconds=1)
            for read in groups[key]
        ]
        assert_quantiles(actual, delays, (0.5, 0.95, 0.99))


@check
def approx_size_quantiles(rows, data):
    by_topic = group_by(data.log(), lambda m: m.topic)
    assert index_by_key(rows).keys() == by_topic.keys()
    for topic, actual in index_by_key(rows).items():
        assert_quantiles(actual, [size(m) for m in by_topic[topic]], (0.5, 0.9, 0.99))


@check
def approx_top_products(rows, data):
    counts = Counter(
        item["product_id"]
        for row in data.table("web_orders")
        for item in wanted(as_order(row))
    )
    expected_total = counts.total()
    assert index_by_key(rows).keys() >= {
        product for product, count in counts.items() if count >= 0.01 * expected_total
    }
    for product, estimate, total in rows:
        assert total == expected_total
        assert counts[product] >= 0.005 * total
        assert abs(estimate - counts[product]) <= 0.0025 * total


@check
def envelope_build(rows, data):
    messages = index_by_key(rows)
    assert len(messages) == len(data.table("web_orders"))
    for row in data.table("web_orders"):
        topic, key_hex, value, headers, created_at = messages[row.order_seq]
        assert (topic, created_at, json.loads(value)) == (
            "orders",
            row.placed_at,
            as_order(row),
        )
        assert row.order_id == (key_hex and bytes.fromhex(key_hex).decode())
        assert json.loads(headers) == {
            "message-id": f"web-{row.order_seq}",
            "origin": "web",
        }


@check
def message_display(rows, data):
    orders = [
        (m, codecs.read_json(m.msg_value, codecs.ORDER_SHAPE))
        for m in data.log("orders")
    ]
    decoded = [
        (m, order, None if order or m.msg_value is None else "bad_json")
        for m, order in orders
    ]
    expected = {
        position(m): (format_position(m), *result)
        for m, *result in decoded + data.framed("users", codecs.USER_AVRO)
    }
    actual = {
        key: (label, text and json.loads(text), error)
        for key, (label, text, error) in index_by_key(rows, 3).items()
    }
    assert actual == expected


@check
def order_rejection_model(rows, data):
    events = data.identified("order_events")
    expected = {
        order_id: (
            versions[0][1]["total_price"],
            any(event["status"] == "rejected" for _, event in events[order_id]),
        )
        for order_id, versions in data.identified("orders").items()
        if versions[0][0].created_at >= datetime(2025, 3, 13, tzinfo=UTC)
    }
    assert {
        order_id: row[:2] for order_id, row in index_by_key(rows).items()
    } == expected
    totals, labels, probabilities = (
        [row[column] for row in rows] for column in (1, 2, 3)
    )
    assert all(0 <= probability <= 1 for probability in probabilities)
    if min(labels.count(True), labels.count(False)) >= 50:
        assert (
            area_under_curve(probabilities, labels)
            >= area_under_curve(totals, labels) - 0.02
        )
        assert abs(sum(probabilities) - sum(labels)) <= 0.05 * len(rows)


@check
def order_topic_produce(rows, data):
    expected = {
        row.order_seq: summarize_order(as_order(row))[:4]
        for row in data.table("web_orders")
    }
    assert {seq: row[2:-1] for seq, row in index_by_key(rows).items()} == expected
    assert all(row[-1] == "header values are binary" for row in rows)
    partition_count = data.configs["orders"].partition_count
    partitions = group_by(sorted(rows), lambda row: row[1])
    assert partitions.keys() <= set(range(partition_count))
    for partition in range(partition_count):
        start_offset, partition_rows = (
            data.end_offsets.get(("orders", partition), 0),
            partitions[partition],
        )
        assert [row[2] for row in partition_rows] == list(
            range(start_offset, start_offset + len(partition_rows))
        )
        assert abs(len(partition_rows) - len(rows) / partition_count) <= 5 * math.sqrt(
            len(rows) / partition_count
        )


@check
def orders_generate(rows, data):
    assert index_by_key(rows).keys() == {
        f"{number:04d}" for number in range(len(data.table("web_orders")))
    }
    for order_id, user_id, item_count, total, order_json in rows:
        order = codecs.read_json(order_json.encode(), codecs.ORDER_SHAPE)
        assert summarize_order(order)[:4] == (order_id, user_id, total, item_count)
        assert len(user_id) == 5 and 1 <= item_count <= 5
        for item in order["items"]:
            assert (
                len(item["product_id"]) == 3
                and 1 <= item["quantity"] <= 10
                and 0 <= item["price"] < 1000
            )
        assert math.isclose(
            total, sum(item["price"] * item["quantity"] for item in order["items"])
        )


@check
def orders_to_json(rows, data):
    expected = {
        row.order_seq: list(as_order(row).items()) for row in data.table("web_orders")
    }
    assert {
        seq: list(json.loads(order_json).items())
        for seq, (order_json,) in index_by_key(rows).items()
    } == expected


@check
def partition_keyless(rows, data):
    keyless = [
        m for m in outbox_entries(data) if m.topic in data.configs and not m.msg_key
    ]
    round_robin_counts = Counter(
        (m.topic, m.outbox_seq % data.configs[m.topic].partition_count) for m in keyless
    )
    assert (
        Counter({key: row[0] for key, row in index_by_key(rows, 2).items()})
        == round_robin_counts
    )
    assert sum((Counter({row[0]: row[3]}) for row in rows), Counter()) == Counter(
        m.topic for m in keyless
    )
    assert all(
        0 <= partition < data.configs[topic].partition_count
        for topic, partition, _, _ in rows
    )
    for topic, _, _, random_count in rows:
        expected_count = (
            sum(m.topic == topic for m in keyless) / data.configs[topic].partition_count
        )
        assert abs(random_count - expected_count) <= 4 * math.sqrt(expected_count)


@check
def backlog_catch_up(rows, data):
    sizes = [
        (*position(m), None if m.msg_value is None else len(m.msg_value))
        for m in data.log()
    ]
    assert sorted(row[:4] for row in rows) == sizes
    batch_sizes = Counter(row[4] for row in rows)
    assert sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
    assert max(batch_sizes.values(), default=0) <= math.ceil(len(rows) / 10)
    for partition_rows in group_by(sorted(rows), lambda row: row[:2]).values():
        assert [row[4] for row in partition_rows] == sorted(
            row[4] for row in partition_rows
        )
        for batch in group_by(partition_rows, lambda row: row[4]).values():
            assert {row[5] for row in batch} == {batch[-1][2] + 1}


@check
def schema_register(rows, data):
    """Check each candidate in order, using Apache Avro as the reference for validity and compatibility."""
    check_compat = (
        SparkSession.active()._jvm.org.apache.avro.SchemaCompatibility.checkReaderWriterCompatibility
    )
    versions = defaultdict(list)
    for row in sorted(
        data.table("schema_versions"), key=lambda row: row.schema_version
    ):
        versions[row.subject].append(
            (row.schema_version, row.schema_id, row.schema_json)
        )
    actual = index_by_key(rows)
    schema_ids = set(data.schemas)
    assert len(actual) == len(data.table("schema_candidates"))
    for candidate in sorted(
        data.table("schema_candidates"), key=lambda row: row.candidate_seq
    ):
        history, result = versions[candidate.subject], actual[candidate.candidate_seq]
        try:
            document, schema = codecs.parse_json(
                (candidate.schema_json or "").encode()
            ), parse_java_schema(candidate.schema_json)
        except (ValueError, Py4JJavaError, PySparkException):
            assert result == (candidate.subject, "invalid", None, None)
            continue
        if matches := [
            version[:2] for version in history if json.loads(version[2]) == document
        ]:
            assert result == (candidate.subject, "known", *matches[0])
        elif (
            history
            and check_compat(schema, parse_java_schema(history[-1][2])).getType().name()
            != "COMPATIBLE"
        ):
            assert result == (candidate.subject, "incompatible", None, None)
        else:
            assert result[:3] == (
                candidate.subject,
                "registered",
                history[-1][0] + 1 if history else 1,
            )
            assert 0 < result[3] < 2**31 and result[3] not in schema_ids
            schema_ids.add(result[3])
            history.append((*result[2:], candidate.schema_json))


@check
def schema_usage(rows, data):
    framed_topics = {
        config.topic
        for config in data.configs.values()
        if config.value_format.endswith("_framed")
    }
    framed_log = (
        m
        for m in data.log()
        if m.topic in framed_topics and codecs.read_schema_id(m.msg_value) is not None
    )
    schema_metadata, expected = {}, {}
    for row in data.table("schema_versions"):
        name = parse_java_schema(row.schema_json).getFullName()
        schema_metadata[row.schema_id] = (
            row.subject,
            row.schema_version,
            name,
            java_fingerprint(row.schema_json),
        )
    for key, messages in group_by(
        framed_log, lambda m: (m.topic, codecs.read_schema_id(m.msg_value))
    ).items():
        timestamps = [m.created_at for m in messages]
        expected[key] = (
            len(timestamps),
            min(timestamps),
            max(timestamps),
            *schema_metadata.get(key[1], [None] * 4),
        )
    assert index_by_key(rows, 2) == expected


@check
def stream_message_dedup(rows, data):
    def get_dedup_id(m):
        return (
            f"id:{msg_id}"
            if (msg_id := get_header(m, "message-id"))
            else f"at:{m.partition_no}@{m.msg_offset}"
        )

    candidates = {
        (m.topic, get_dedup_id(m), m.partition_no, m.msg_offset) for m in data.log()
    }
    assert index_by_key(rows, 2).keys() == {candidate[:2] for candidate in candidates}
    assert set(rows) <= candidates


@check
def traffic_anomalies(rows, data):
    counts = Counter(
        (m.topic, m.created_at.replace(minute=0, second=0, microsecond=0))
        for m in data.log()
    )
    for topic, hour_start, message_count, _, observed, expected, score in rows:
        assert message_count == counts[topic, hour_start]
        assert abs(score) >= 4
        assert (score > 0) == (observed > expected)


@check
def traffic_forecast(rows, data):
    counts = Counter(
        (m.topic, m.created_at.date(), m.created_at.hour) for m in data.log()
    )
    *training_days, test_day = sorted({day for _, day, _ in counts}) or [None]
    topics = {topic for topic, day, _ in counts if day != test_day}
    assert len(index_by_key(rows, 2)) == 24 * len(topics)
    for topic, hour_start, actual, baseline, predicted in rows:
        assert topic in topics and hour_start.date() == test_day
        assert actual == counts[topic, test_day, hour_start.hour]
        assert math.isclose(
            baseline,
            fmean(counts[topic, day, hour_start.hour] for day in training_days),
        )
        assert 0 <= predicted < math.inf
    if sum(row[2] for row in rows) >= 500:
        assert sum(abs(row[4] - row[2]) for row in rows) <= 1.15 * sum(
            abs(row[3] - row[2]) for row in rows
        )
