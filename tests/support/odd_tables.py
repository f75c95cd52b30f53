"""Generate a small shop dataset that covers edge cases.

All names, addresses and corrupt payloads are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.schemas import TABLES
from tests.support.codecs import (
    ORDER_AVRO,
    PROFILE_AVRO,
    USER_AVRO,
    WIDE_USER_AVRO,
    array_schema,
    frame,
    record_schema,
    varint,
    write_avro,
)

START = datetime(2025, 3, 8, tzinfo=UTC)

EDGE_CASE_ORDER_JSON = [
    b"",
    b" ",
    b"null",
    b" null\n",
    b"{}",
    b"[]",
    b"7",
    b'"text"',
    b'""',
    b"{bad",
    b"{} {}",
    b"{},{}",
    b'{},{"end":0}]',
    b"{}]",
    b'{"order_id":"7",}',
    b"{'order_id':'7'}",
    b'\xef\xbb\xbf{"order_id":"7"}',
    b'{"order_id":"7"} ok',
    b'{"order_id":"7"}\x0c',
    b'{"order_id":"\xff"}',
    b'{"order_id":"a\nb"}',
    b'{"order_id":"a\\x"}',
    b'{"order_id":7}',
    b'{"order_id":true}',
    b'{"order_id":["7"]}',
    b'{"order_id":{"a":"7"}}',
    b'{"order_id":7,"order_id":"0007"}',
    b'{"order_id":"0007","ORDER_ID":"0008"}',
    b'{"order_id":"1","ORDER_ID":"2","order_id":"0003"}',
    b'{"order_id":"0007","order_id":null}',
    b'{"order_id":"0007","order_id":"0009"}',
    b'{"\\u006frder_id":"0004","user_id":"~\\"\\\\\\u00e9\\ud83d\\ude00"}',
    b'{"order_id":"\\ud800x\\\\ud800\\udc00"}',
    '{"uſer_id":"1","order_İd":"2"}'.encode(),
    b'{"order_id":"0005","gift":{"a":1,"a":[2,{"order_id":3}],"b":1e999}}',
    b'{"total_price":"18.0"}',
    b'{"total_price":"NaN"}',
    b'{"total_price":NaN}',
    b'{"total_price":1e999}',
    b'{"total_price":01}',
    b'{"total_price":1.}',
    b'{"total_price":false}',
    b'{"order_id":"0006","total_price":123456789012345678901234567890}',
    b'{"order_id":"0006","total_price":9007199254740993}',
    b'{"order_id":"0006","total_price":4.9e-324}',
    b'{"order_id":"0006","total_price":-0.0}',
    b'{"items":{}}',
    b'{"items":"[]"}',
    b'{"items":""}',
    b'{"items":[1]}',
    b'{"items":[""]}',
    b'{"items":[[]]}',
    b'{"items":[{},]}',
    b'{"order_id":"0001","items":[null,{}]}',
    b'{"items":[{"quantity":1.0}]}',
    b'{"items":[{"quantity":1e2}]}',
    b'{"items":[{"quantity":"1"}]}',
    b'{"items":[{"quantity":9223372036854775808}]}',
    b'{"items":[{"quantity":-9223372036854775808,"Price":0.1e-2}]}',
    b'{"items":[{"price":-1e400}]}',
    b'{"items":[{"quantity":2,"price":3}],"items":[{"product_id":"x"}]}',
    b'{"orderId":"9001","userId":"1","items":[{"productId":"5","quantity":2,"price":2}],"totalPrice":4}',
    b'{"ORDERID":"9002","items":[{"product_id":"5"},null],"totalPrice":0.1}',
    b'{"orderId":9003}',
]

EDGE_CASE_USER_JSON = [
    b"",
    b"null",
    b"{}",
    b"[]",
    b'{"name":"a"}',
    b'{"name":"a","favorite_number":1}',
    b'{"name":1,"favorite_color":"c"}',
    b'{"Name":"a","favorite_number":1,"favorite_color":"c"}',
    b'{"name":null,"favorite_number":null,"favorite_color":null}',
    b'{"name":"a","favorite_number":1.0,"favorite_color":"c"}',
    b'{"name":"a","favorite_number":"1","favorite_color":"c"}',
    b'{"name":"a","favorite_number":9223372036854775808,"favorite_color":"c"}',
    b'{"name":"a","favorite_number":-9223372036854775808,"favorite_color":"\\u043b"}',
    b'{"favorite_color":[],"favorite_number":1,"name":"a"}',
    b'{"favorite_color":"c","name":3,"favorite_number":1,"name":" b ","age":4}',
    b'{"name":"a","favorite_number":1,"favorite_color":"c"}}',
    b'{"name":"\xc3","favorite_number":1,"favorite_color":"c"}',
]

SCHEMAS = {
    11: ("users-value", 1, USER_AVRO),
    -2: (
        "users-value",
        2,
        record_schema(
            "User", favorite_color="string", favorite_number="int", name="string"
        ),
    ),
    70001: ("users-value", 3, PROFILE_AVRO),
    14: (
        "users-value",
        4,
        record_schema("other.User", name="string", favorite_number="long"),
    ),
    15: (
        "users-value",
        5,
        record_schema(
            "User", name="string", favorite_number="string", favorite_color="string"
        ),
    ),
    16: ("users-value", 6, WIDE_USER_AVRO),
    21: ("orders_avro-value", 1, ORDER_AVRO),
    22: (
        "orders_avro-value",
        2,
        record_schema(
            "Order",
            items=array_schema(
                record_schema(
                    "Item", price="double", quantity="int", product_id="string"
                )
            ),
            coupon=(["null", "string"], None),
            user_id="string",
            order_id="string",
            total_price="double",
        ),
    ),
}

TOPIC_CONFIGS = [
    ("orders", 3, 2, "delete", 3 * 86_400_000, 2000, "order_json"),
    ("order_events", 2, 2, "delete", 2**62, None, "event_json"),
    ("orders_avro", 2, 1, "delete", None, None, "order_framed"),
    ("users", 3, 2, "compact", 1000, 500, "user_framed"),
    ("users_json", 2, 1, "delete", None, 0, "user_json"),
    ("users_bare", 1, 1, "compact", None, None, "user_bare"),
    ("tasks", 4, 1, "delete", 86_400_000, 100, "opaque"),
    ("refunds", 2, 1, "keep", 1, 1, "xml"),
]

_USERS = ["00077"] * 4 + ["00001", "00002", "00003", "ü", "", None]
_PRODUCTS = ["001"] * 6 + [
    "002",
    "002",
    "003",
    "004",
    "005",
    "07",
    "007",
    "ß",
    "",
    None,
]
_ROUTING_KEYS = [
    "mail",
    "mail.north.high",
    "sms..high",
    "a.b.a.b.c",
    "mail.*.low",
    "x.süd.y",
    ".",
    "a\n.high",
    "a+b",
]
_PATTERNS = [
    "#",
    "*",
    "mail.#",
    "*.*.high",
    "#.high",
    "#.a.b.#.c",
    "#.#",
    "#.b.*",
    "*.süd.*",
    "a+b",
    "*.*",
    "",
    None,
]
_UNKNOWN_TOPICS = ["Orders", "", "süd/ost=1", "007"]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class EdgeCaseShop:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        log = self.topic_log()
        tables = {
            "topic_log": log,
            "topic_configs": list(TOPIC_CONFIGS),
            "schema_versions": [
                (i, subject, n, json.dumps(schema))
                for i, (subject, n, schema) in SCHEMAS.items()
            ],
            "queue_bindings": self.queue_bindings(),
            "web_orders": self.web_orders(),
            "order_file_lines": self.order_file_lines(log),
            "user_inputs": self.user_inputs(),
            "producer_outbox": self.producer_outbox(),
            "group_reads": self.group_reads(log),
            "offset_commits": self.offset_commits(log),
            "stock_lots": [
                (n, self.pick(_PRODUCTS), None, self.pick([None, -3, 0, 8, 15, 25]))
                for n in range(40)
            ],
            "user_contacts": self.user_contacts(),
            **self.flat_orders(),
            "schema_candidates": self.schema_candidates(),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def moment(self) -> datetime:
        """Return a timestamp from a coarse grid to produce ties and values on or adjacent to window boundaries."""
        minutes = self.pick([0, 0, 10, 15, 30, 60, 70, 1439])
        days = self.pick([0, 1, 1, 2, 5, 8])
        return START + timedelta(
            days, minutes=minutes, microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def sequence(self, count: int) -> list[int]:
        """Sample unique sequence numbers covering a dense range, large gaps and negative values."""
        return self.random.sample(
            [*range(-20, count), *(2**40 * n for n in range(1, 30))], count
        )

    def order(self) -> dict:
        items = [
            {
                "product_id": self.pick(_PRODUCTS) or "",
                "quantity": self.pick([-1, 0, 1, 2, 3, 7]),
                "price": self.pick([0, 0.1, 2.5, 1e7]),
            }
            for _ in range(self.random.randrange(5))
        ]
        total = sum(item["price"] * item["quantity"] for item in items) + self.pick(
            [0, 0, 0.004, 0.006]
        )
        order_id = f"{self.pick([1] * 15 + list(range(40))):04d}"
        return {
            "order_id": order_id,
            "user_id": self.pick(_USERS) or "",
            "items": items,
            "total_price": total,
        }

    def user(self) -> dict:
        if self.random.random() < 0.5:
            return {"name": "same", "favorite_number": 1, "favorite_color": "red"}
        name = self.pick(["", "Я", 'a"\\/<b>&\u2028\x1f\x7f\t', "x" * 200, "😀"])
        return {
            "name": name,
            "favorite_number": self.pick([0, -65, 64, 2**63 - 1, -(2**63)]),
            "favorite_color": "red",
        }

    def damaged(self, value: bytes) -> bytes | None:
        index = self.random.randrange(len(value))
        corrupted = (
            value[:index] + bytes([self.pick([1, 0x7F, 0xFF])]) + value[index + 1 :]
        )
        return self.pick(
            [value] * 12 + [value + b"more", value[:index], corrupted, None]
        )

    def framed(self, record: dict, schema_ids: list[int]) -> bytes | None:
        schema_id = self.pick(schema_ids)
        email = self.pick([None, "e"])
        tags = self.pick([[], ["a", "", "b"]])
        extras = {"email": email, "tags": tags, "subscribed": True, "coupon": "c"}
        extras |= {
            "tier": "FREE",
            "scores": dict.fromkeys(tags, [5]),
            "token": b"abc",
            "note": email or len(tags),
        }
        overrides = {"favorite_number": "1"} if schema_id == 15 else {}
        body = (
            write_avro(record | extras | overrides, SCHEMAS[schema_id][2])
            if schema_id in SCHEMAS
            else b""
        )
        return self.damaged(frame(schema_id, body))

    def values(self) -> dict[str, list]:
        def to_json(record: dict) -> bytes:
            return json.dumps(
                record, separators=(",", ":"), ensure_ascii=self.pick([True, False])
            ).encode()

        statuses = [
            "ordered",
            "ordered",
            "completed",
            "rejected",
            "Completed",
            "on_hold",
            None,
        ]
        item = write_avro(
            {"product_id": "9", "quantity": 1, "price": 2.0},
            ORDER_AVRO["fields"][2]["type"]["items"],
        )
        multi_block = (
            b"\x021\x00"
            + varint(-2)
            + varint(2 * len(item))
            + 2 * item
            + varint(1)
            + item
            + bytes(9)
        )
        return {
            "orders": [to_json(self.order()) for _ in range(60)]
            + EDGE_CASE_ORDER_JSON
            + [None],
            "order_events": [
                self.damaged(to_json(self.order() | {"status": self.pick(statuses)}))
                for _ in range(140)
            ],
            "orders_avro": [self.framed(self.order(), [21, 22]) for _ in range(40)]
            + [frame(21, multi_block)],
            "users": [
                self.framed(
                    self.user(), [11, 11, 11, 16, 70001] * 5 + [-2, -2, 14, 15, 99]
                )
                for _ in range(150)
            ],
            "users_json": [to_json(self.user()) for _ in range(10)]
            + EDGE_CASE_USER_JSON
            + [None],
            "users_bare": [
                self.damaged(write_avro(self.user(), USER_AVRO)) for _ in range(30)
            ]
            + [b"", b"\xff" * 12],
            "tasks": [self.pick([None, b"", b"job", b"j" * 90]) for _ in range(60)],
            **{topic: [b"stray", None] for topic in _UNKNOWN_TOPICS},
        }

    def key(self, topic: str) -> bytes | None:
        text = self.pick(
            _ROUTING_KEYS if topic == "tasks" else _USERS + [str(n) for n in range(8)]
        )
        return self.pick(
            [None if text is None else text.encode()] * 8 + [b"", b"\xff\xfe", None]
        )

    def headers(self) -> list | None:
        def generate_id() -> bytes:
            return b"m%d" % self.pick([0] * 40 + list(range(300)))

        extras = [
            None,
            (None, b"x"),
            ("", b""),
            ("origin", b"\xff"),
            ("origin", None),
            ("Origin", b"web"),
        ]
        extras += [("message-id", value) for value in (None, b"\xff", generate_id())]
        base_headers = [
            ("message-id", generate_id()),
            ("origin", b"web"),
            ("cause-id", generate_id()),
        ]
        return self.pick(
            [
                None,
                [],
                base_headers[:2],
                base_headers + self.random.sample(extras, 2),
                *[base_headers] * 8,
            ]
        )

    def topic_log(self) -> list[tuple]:
        end_offsets, rows = {}, []
        for topic, values in self.values().items():
            for value in values:
                partition = self.pick([0, 0, 0, 1, 2])
                start = end_offsets.get(
                    (topic, partition), self.pick([0, 60, 2**32 - 5, 2**62])
                )
                offset = start + self.pick([0] * 12 + [1, 3, 64, 5000, 2**33])
                end_offsets[topic, partition] = offset + 1
                rows.append(
                    (
                        topic,
                        partition,
                        offset,
                        self.key(topic),
                        value,
                        self.headers(),
                        self.moment(),
                    )
                )
        before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
        for offset, (msg_id, cause_id) in enumerate(
            [(b"a", b"b"), (b"b", b"a"), (b"c", b"a"), (b"d", b"d")]
        ):
            rows.append(
                (
                    "tasks",
                    9,
                    offset,
                    None,
                    b"",
                    [("message-id", msg_id), ("cause-id", cause_id)],
                    before_epoch,
                )
            )
        return rows

    def schema_candidates(self) -> list[tuple]:
        """Generate candidate schemas, including some that become compatible only after another is registered."""
        specs = [
            "int",
            "long",
            "string",
            ("double", 1),
            ("double", 1.0),
            (["null", "long"], None),
        ]
        valid = [record_schema("User", x=spec) for spec in specs] + [
            record_schema("User"),
            WIDE_USER_AVRO,
            USER_AVRO,
        ]
        bad_specs = [
            "Nothing",
            ["int", "int"],
            ("int", 2**31),
            ("int", True),
            ("string", None),
            {"type": "record"},
        ]
        invalid = [record_schema("User", x=spec) for spec in bad_specs] + [
            record_schema("User", **{"no good": "int"})
        ]
        invalid.append(USER_AVRO | {"fields": USER_AVRO["fields"] * 2})
        texts = [
            json.dumps(schema, indent=n, sort_keys=bool(n))
            for schema in 3 * valid + invalid
            for n in (None, 1)
        ]
        texts += [None, "", texts[0] + "{}"]
        subjects = ["users-value"] * 4 + ["Users-value", "", "a", "b", "c"]
        return [
            (seq, self.pick(subjects), self.pick(texts), self.moment())
            for seq in self.sequence(130)
        ]

    def queue_bindings(self) -> list[tuple]:
        queues = ["pager", "letters", "süd desk", "", "007", "a/b*"]
        exact = [("tasks", key) for key in [*_ROUTING_KEYS, "mail", "", None]] + [
            ("users", "00077"),
            ("gone", None),
        ]
        rules = [(*rule, False) for rule in exact] + [
            ("tasks", pattern, True) for pattern in _PATTERNS
        ]
        return [
            (n, *rule, self.pick(queues))
            for n, rule in enumerate(2 * rules + [("users_bare", "*", True)])
        ]

    def web_orders(self) -> list[tuple]:
        rows = []
        for seq in self.sequence(160):
            order = self.order()
            bulk_items = [
                (f"{n:03d}", 1, 1.0)
                for n in self.random.sample(range(70), self.pick([40, 66]))
            ]
            base_items = [tuple(item.values()) for item in order["items"]]
            items = self.pick(
                [base_items] * 16
                + [None, [None, (None, 1, None), ("001", None, 2.0)], bulk_items]
            )
            order_id = self.pick([None, "", order["order_id"], *[f"w{seq}"] * 7])
            total = self.pick([None, -4.5, *[order["total_price"]] * 5])
            rows.append((seq, order_id, self.pick(_USERS), items, total, self.moment()))
        return rows

    def order_file_lines(self, log: list[tuple]) -> list[tuple]:
        log_lines = [
            row[4].decode(errors="replace").replace("\n", " ")
            for row in log
            if row[0] == "orders" and row[4]
        ]
        new_lines = [
            json.dumps(self.order() | {"order_id": f"f{n % 15}"})
            + self.pick(["", "\r"])
            for n in range(30)
        ]
        files = {
            "a.jsonl": [*new_lines, "", " \t\r", *log_lines[:40]],
            "B.jsonl": log_lines[20:],
            "ä.jsonl": ["\x0c", new_lines[0]],
            "c.jsonl": [json.dumps(self.order()) for _ in range(10)],
        }
        return [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, start=1)
        ]

    def user_inputs(self) -> list[tuple]:
        commands = ["send"] * 20 + [
            " send\u00a0",
            "send\n",
            "Send",
            "exit",
            "se nd",
            "",
            None,
        ]
        words = ["alex"] * 12 + [
            "\u3000Я\u0085",
            "a\u200bb",
            "\x1fa",
            "two words",
            "a\u2003b",
            " ",
            None,
        ]
        numbers = ["55"] * 5 + [
            "+007",
            "-0",
            " -9223372036854775808\t",
            "0" * 30 + "1",
            "9223372036854775808",
        ]
        numbers += ["5.5", "5.", "1e3", "٣", "0x1F", "1_000", "-", "\x001", None]
        return [
            (
                seq,
                self.pick(commands),
                self.pick(words),
                self.pick(numbers),
                self.pick(words),
                self.moment(),
            )
            for seq in self.sequence(150)
        ]

    def producer_outbox(self) -> list[tuple]:
        rows = []
        for seq in self.sequence(120):
            topic = self.pick(
                ["orders", "users", "users", "tasks", "refunds", "Orders", ""]
            )
            message_id = self.pick(
                ["", "m0", "m0", *[f"m{self.random.randrange(300)}"] * 6]
            )
            content = (
                self.key(topic),
                self.pick([None, b"", b"v"]),
                self.headers(),
                self.moment(),
            )
            rows.append((seq, message_id, topic, *content))
        return rows + rows[:15]

    def group_reads(self, log: list[tuple]) -> list[tuple]:
        positions = [row[:3] for row in log if row[0] in ("users", "tasks", "")] + [
            ("gone", 0, 5),
            ("users", 0, 7),
        ]
        groups = ["a", "a", "A", ""]
        members = [None, "m", "m", "M", ""]
        rows = [
            (
                self.pick(groups),
                self.pick(members),
                *self.pick(positions),
                self.moment(),
            )
            for _ in range(300)
        ]
        return rows + rows[:20]

    def offset_commits(self, log: list[tuple]) -> list[tuple]:
        positions = [row[:3] for row in log if row[1] != 2] + [
            ("gone", 0, 5),
            ("refunds", 1, 0),
        ] * 10
        rows = []
        for seq in self.sequence(150):
            topic, partition, offset = self.pick(positions)
            committed_offset = self.pick(
                [None, 0, -1, offset + 2, *[offset, offset + 1] * 4]
            )
            group = self.pick(["warehouse", "warehouse", "b", ""])
            rows.append((seq, group, topic, partition, committed_offset, self.moment()))
        return rows

    def user_contacts(self) -> list[tuple]:
        emails = [None, "", "a@example.com", "B@EXAMPLE.COM"]
        phones = [None, "", "+1-555-0100"]
        users = ["00077", "00001", "00002", "ü", ""]
        return [
            (
                self.pick(users),
                self.pick(emails),
                self.pick(phones),
                self.pick([None, START, self.moment()]),
            )
            for _ in range(14)
        ]

    def flat_orders(self) -> dict[str, list[tuple]]:
        quantities = [None, float("nan"), float("-inf"), 2.0**63, -2.9, 1.0, 2.5, 7.0]
        choices = (
            [1] * 6 + [-3, 5, 123456, 404],
            [None, -7, 1, 2, 3, 4, 1234],
            [None, 1, 2],
            quantities,
        )
        line_items = [tuple(map(self.pick, choices)) for _ in range(90)]
        return {
            "orders": [(1, 7), (-3, -12), (5, None), (123456, 1234567), (9, 0)],
            "lineitem": line_items,
            "part": [
                (-7, 1.5),
                (1, None),
                (2, float("nan")),
                (3, float("inf")),
                (1234, 0.25),
            ],
        }
