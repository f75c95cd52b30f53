"""Expose the input tables as Python objects and DuckDB views."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from millrace.schemas import TABLES
from tests.support import codecs


class ShopData:
    def __init__(self, folder: str):
        self.folder = folder
        self._tables = {}

    def table(self, name: str) -> list[SimpleNamespace]:
        if name not in self._tables:
            rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            self._tables[name] = [SimpleNamespace(**row) for row in rows]
        return self._tables[name]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.register(
                    name, pq.read_table(f"{self.folder}/{name}.parquet")
                )
            return connection.sql(query).to_arrow_table()

    def log(self, topic: str | None = None) -> list[SimpleNamespace]:
        """Return messages sorted by topic, partition and offset, optionally filtered to one topic."""
        return sorted(
            (m for m in self.table("topic_log") if topic in (None, m.topic)),
            key=position,
        )

    @cached_property
    def schemas(self) -> dict[int, dict]:
        return {
            row.schema_id: json.loads(row.schema_json)
            for row in self.table("schema_versions")
        }

    @cached_property
    def configs(self) -> dict[str, SimpleNamespace]:
        return {row.topic: row for row in self.table("topic_configs")}

    @cached_property
    def end_offsets(self) -> dict[tuple[str, int], int]:
        return {(m.topic, m.partition_no): m.msg_offset + 1 for m in self.log()}

    def first_schema_id(self, subject: str) -> int:
        return next(
            r.schema_id
            for r in self.table("schema_versions")
            if (r.subject, r.schema_version) == (subject, 1)
        )

    def framed(self, topic: str, reader_schema: dict) -> list[tuple]:
        """Decode a framed Avro topic into (message, record, error) tuples sorted by partition and offset."""
        return [
            (m, *codecs.read_framed(m.msg_value, self.schemas, reader_schema))
            for m in self.log(topic)
        ]

    def identified(self, topic: str) -> dict[str, list[tuple]]:
        """Group a JSON topic's valid (message, record) pairs by non-empty order ID, sorted by timestamp."""
        shape = codecs.EVENT_SHAPE if topic == "order_events" else codecs.ORDER_SHAPE
        decoded = (
            (m, codecs.read_json(m.msg_value, shape))
            for m in sorted(self.log(topic), key=time_order)
        )
        return group_by(
            (pair for pair in decoded if pair[1] and pair[1]["order_id"]),
            lambda pair: pair[1]["order_id"],
        )


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def position(message) -> tuple:
    return message.topic, message.partition_no, message.msg_offset


def time_order(message) -> tuple:
    return message.created_at, *position(message)


def format_position(message) -> str:
    return "{}[{}]@{}".format(*position(message))


def size(message) -> int:
    return len(message.msg_key or b"") + len(message.msg_value or b"")


def get_header(message, name: str) -> str | None:
    values = [
        entry["header_value"]
        for entry in message.headers or []
        if entry and entry["header_key"] == name
    ]
    try:
        return (values[-1] or b"").decode() if values else None
    except UnicodeDecodeError:
        return None


def as_order(web_order) -> dict:
    return codecs.coerce_to_shape(
        vars(web_order) | {"items": web_order.order_items}, codecs.ORDER_SHAPE
    )


def wanted(order: dict) -> list[dict]:
    return [
        item for item in order["items"] if item["product_id"] and item["quantity"] > 0
    ]
