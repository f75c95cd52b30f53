"""Tests for user data erasure and order event chain audits. All users and orders are synthetic."""

import json

from millrace.erasure import erase_users
from millrace.operators.order_chains import audit_chains
from millrace.operators.orders import valid_events, valid_orders
from millrace.schemas import MESSAGE
from millrace.sources.registry import SchemaRegistry, SchemaVersion
from tests.support.builders import NOON, make_df, messages
from tests.support.codecs import ORDER_AVRO, frame, write_avro
from tests.support.compare import assert_same_rows, collect_rows

TOPIC_FORMATS = {
    "users": "user_framed",
    "copy": "user_json",
    "json": "order_json",
    "avro": "order_framed",
    "x": "opaque",
}


def to_json_bytes(**fields) -> bytes:
    return json.dumps(fields).encode()


def test_erasure_reports_each_removal_reason_and_is_idempotent(folder, tiny_limits):
    avro_order = frame(
        1,
        write_avro(
            {"order_id": "2", "user_id": "gone", "items": [], "total_price": 0.0},
            ORDER_AVRO,
        ),
    )
    cases = [
        ("users", 0, b"gone", b"old", "profile"),
        ("users", 0, b"gone", None, None),
        ("users", 0, b"back", None, None),
        ("users", 0, b"back", b"new", None),
        ("users", 1, b"half", b"old", None),
        ("users", 0, b"half", None, None),
        ("users", 0, b"", None, None),
        ("copy", 0, b"gone", b"{bad", "profile"),
        ("copy", 0, b"", b"{}", None),
        ("json", 0, b"1", to_json_bytes(order_id="1", user_id="gone"), "order"),
        ("json", 0, None, to_json_bytes(user_id="gone"), "order"),
        ("json", 0, b"", to_json_bytes(user_id="half"), None),
        ("avro", 0, b"other", avro_order, "order"),
        ("avro", 0, b"1", b"bad", "linked"),
        ("json", 0, b"2", to_json_bytes(order_id="3", user_id="back"), "linked"),
        ("json", 0, b"2", None, None),
        ("x", 0, b"gone", b"task", None),
        ("json", 0, b"3", b"{bad", None),
    ]
    rows = [
        (topic, partition, offset, key, value, None, NOON)
        for offset, (topic, partition, key, value, _) in enumerate(cases)
    ]
    configs_df = make_df(
        "topic_configs",
        [
            (topic, 2, 1, "delete", None, None, fmt)
            for topic, fmt in TOPIC_FORMATS.items()
        ],
    )
    registry = SchemaRegistry(
        [SchemaVersion(1, "avro-value", 1, json.dumps(ORDER_AVRO))]
    )
    erasure = erase_users(make_df(MESSAGE, rows), configs_df, registry, folder / "once")

    reasons = [reason for *_, reason in cases]
    assert_same_rows(
        erasure.removed,
        [(*row[:3], reasons[row[2]]) for row in rows if reasons[row[2]]],
    )
    assert_same_rows(erasure.log, [row for row in rows if not reasons[row[2]]])
    assert collect_rows(erasure.unattributed) == [
        ("json", 0, len(rows) - 1, "bad_json")
    ]
    assert erase_users(
        erasure.log, configs_df, registry, folder / "twice"
    ).removed.isEmpty()


def test_order_chain_audit_reports_each_finding_type(spark):
    def make_event(order_id: str, status: str, *prices: float) -> bytes:
        return to_json_bytes(
            order_id=order_id,
            status=status,
            items=[{"price": price} for price in prices],
        )

    order_ids = ["fine", "open", "changed", "unannounced", "early", "elsewhere", "both"]
    orders_df = messages(
        [
            to_json_bytes(ORDER_ID=order_id, items=[{"price": 0, "x": 1}, {"price": 2}])
            for order_id in order_ids
        ]
    )
    events = [
        *[
            make_event("early", "completed"),
            make_event("elsewhere", "completed"),
            make_event("unannounced", "completed"),
        ]
        * 2,
        *[
            make_event(order_id, "ordered", -0.0, 2e0)
            for order_id in ("fine", "open", "early", "both")
        ],
        *[make_event(order_id, "completed") for order_id in ("fine", "early", "both")],
        *[
            make_event("changed", "ordered", 2, 0),
            make_event("both", "rejected"),
            make_event("stray", "odd"),
            make_event("", "completed"),
        ],
    ]
    other_partition_df = make_df(
        MESSAGE,
        [("t", 1, 99, None, make_event("elsewhere", "ordered", 0, 2), None, NOON)],
    )
    findings_df = audit_chains(
        valid_orders(orders_df),
        valid_events(messages(events).union(other_partition_df)),
    )
    expected = [
        ("both", "both_ends", 1),
        ("changed", "items_differ", 1),
        ("early", "out_of_order", 2),
        ("stray", "no_order", 1),
        ("unannounced", "not_ordered", 2),
    ]
    assert_same_rows(findings_df, expected)
