import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.functions.envelope import header_map, message_id, with_message_id
from millrace.functions.partitioners import crc32_partition, murmur2, murmur2_partition
from millrace.functions.text import zero_pad
from millrace.operators.decoding import apply_error_policy, decode_json_values
from millrace.schemas import BINARY, HEADERS, LONG, MESSAGE, ORDER, struct_of
from millrace.sources import broker
from millrace.sources.quarantine import write_with_quarantine
from tests.support import codecs
from tests.support.builders import NOON, evaluate, make_df, messages
from tests.support.compare import assert_same_rows, collect_rows

# Message key -> (CRC-32 partition, murmur2 hash, murmur2 partition), for a topic with three partitions.
KNOWN_KEYS = {
    b"53": (0, 219477811, 1),
    b"0001": (1, 1762585929, 0),
    b"0002": (1, -1023779847, 2),
    b"abc": (0, 479470107, 0),
    b"foobar": (2, -790332482, 0),
}


def test_partitioners_match_known_keys(spark):
    def hash_and_partition(key):
        return F.array(
            crc32_partition(key, F.lit(3)),
            murmur2(key),
            murmur2_partition(key, F.lit(3)),
        )

    assert evaluate(hash_and_partition, BINARY, KNOWN_KEYS) == [
        list(expected) for expected in KNOWN_KEYS.values()
    ]


def test_murmur2_matches_reference_across_key_lengths_and_byte_values(spark):
    keys = [
        random.Random(length).randbytes(length) for length in [*range(40), 5000]
    ] + [b"\xff" * 7]
    assert evaluate(murmur2, BINARY, keys) == [codecs.murmur2(key) for key in keys]


def test_zero_pads_ids_without_truncating(spark):
    assert evaluate(lambda n: zero_pad(n, 4), LONG, [7, 10000, -7, None]) == [
        "0007",
        "10000",
        "-007",
        "",
    ]


def test_header_map_keeps_last_value_for_duplicate_keys(spark):
    header_lists = [
        [("a", b"1"), ("b", b"3"), ("a", b"2")],
        [("a", b"1"), ("a", b"\xff"), (None, b"x"), ("", None)],
        None,
    ]
    rows = (
        make_df(struct_of(headers=HEADERS), [(headers,) for headers in header_lists])
        .select(header_map())
        .collect()
    )
    assert [row[0] for row in rows] == [{"a": "2", "b": "3"}, {"a": None, "": ""}, None]


def test_appends_message_id_header_only_when_missing_or_different(spark):
    header_lists = [
        None,
        [("message-id", b"m")],
        [("message-id", b"m"), ("message-id", b"other")],
    ]
    headers_df = make_df(
        struct_of(headers=HEADERS), [(headers,) for headers in header_lists]
    )
    tagged_df = headers_df.withColumn("headers", with_message_id(F.lit("m")))
    assert collect_rows(tagged_df.select(message_id(), F.size("headers"))) == [
        ("m", 1),
        ("m", 1),
        ("m", 3),
    ]


class TestErrorPolicies:
    @pytest.fixture
    def decoded(self, spark):
        return decode_json_values(
            messages([b"{}", b"{bad", None], topic="orders"), ORDER
        )

    def test_fail_reports_topic_partition_and_offset(self, decoded):
        with pytest.raises(SparkRuntimeException, match=r"bad_json at orders\[0\]@1"):
            apply_error_policy(decoded, "fail").count()

    def test_skip_keeps_tombstones(self, decoded):
        assert_same_rows(
            apply_error_policy(decoded, "skip").select("msg_offset"), [(0,), (2,)]
        )

    def test_quarantine_routes_each_message_to_exactly_one_table(self, decoded, folder):
        valid_df, quarantined_df = write_with_quarantine(decoded, folder)
        assert_same_rows(valid_df.select("msg_offset"), [(0,), (2,)])
        assert collect_rows(quarantined_df.select("msg_value", "fault")) == [
            (b"{bad", "bad_json")
        ]

    def test_rejects_unknown_policy(self, decoded):
        with pytest.raises(SettingsError):
            apply_error_policy(decoded, "ignore")


def test_messages_round_trip_through_connector_schema(spark):
    original_df = make_df(MESSAGE, [("t", 2, 7, b"k", b"v", [("h", b"x")], NOON)])
    sent_df = broker.to_connector(original_df)
    assert sent_df.first().headers[0].asDict() == {"key": "h", "value": b"x"}
    received_df = sent_df.withColumns({"offset": F.lit(7), "timestamp": F.lit(NOON)})
    assert collect_rows(broker.from_connector(received_df)) == collect_rows(original_df)


def test_unset_starting_offset_defaults_to_earliest():
    options = broker.subscription_options(
        "host:9092", ["a", "b"], {("a", 0): 35, ("b", 0): None}
    )
    assert (options["subscribe"], options["startingOffsets"]) == (
        "a,b",
        '{"a": {"0": 35}, "b": {"0": -2}}',
    )
    assert (
        broker.subscription_options("host:9092", ["a"])["startingOffsets"] == "earliest"
    )
