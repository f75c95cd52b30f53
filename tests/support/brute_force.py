"""Row-by-row reference implementations for plans whose exact results cannot be expressed in SQL.

Each ``@model`` function is named after its plan and yields that plan's expected rows.
"""

import json
import re
import statistics
import zlib
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from itertools import dropwhile, groupby, pairwise

from tests.support import codecs
from tests.support.codecs import (
    EVENT_SHAPE,
    ORDER_AVRO,
    ORDER_SHAPE,
    USER_AVRO,
    frame,
    read_json,
    write_avro,
)
from tests.support.shop_data import (
    as_order,
    group_by,
    get_header,
    format_position,
    position,
    size,
    time_order,
    wanted,
)

MODELS = {}

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def model(function):
    MODELS[function.__name__] = function
    return function


def to_hex(data: bytes | None) -> str | None:
    return None if data is None else data.hex().upper()


def place(message) -> tuple:
    return message.partition_no, message.msg_offset


def user_columns(user: dict | None) -> tuple:
    return tuple(user[name] if user else None for name in codecs.USER_SHAPE)


def summarize_order(order: dict) -> tuple:
    items = order["items"]
    return (
        order["order_id"],
        order["user_id"],
        order["total_price"],
        len(items),
        sum(i["quantity"] for i in items),
    )


def item_rows(order: dict | None) -> list[tuple]:
    order_fields = summarize_order(order)[:3] if order else (None,) * 3
    items = order["items"] if order else []
    rows = [
        (n, *order_fields, item["product_id"], item["quantity"], item["price"])
        for n, item in enumerate(items, 1)
    ]
    return rows or [(0, *order_fields, None, None, None)]


def status(message, record) -> str:
    return "deleted" if message.msg_value is None else "valid" if record else "bad"


def ingest(row) -> tuple[str, dict | None]:
    def parse_token(text):
        trimmed = (text or "").strip(WHITE_SPACE)
        return "" if set(trimmed) & set(WHITE_SPACE) else trimmed

    command, name, number, color = map(
        parse_token, (row.command_text, row.name_text, row.number_text, row.color_text)
    )
    checks = {
        "reading command failed": command,
        "ignored": command == "send",
        "reading name failed": name,
        "reading favorite number failed": re.fullmatch("[+-]?[0-9]+", number)
        and -(2**63) <= int(number) < 2**63,
        "reading favorite color failed": color,
    }
    for rejection_reason, passed in checks.items():
        if not passed:
            return rejection_reason, None
    return "accepted", {
        "name": name,
        "favorite_number": int(number),
        "favorite_color": color,
    }


def accepted_inputs(data) -> list[tuple]:
    rows = sorted(data.table("user_inputs"), key=lambda row: row.input_seq)
    return [(row, user) for row in rows if (user := ingest(row)[1])]


def outbox_entries(data) -> list:
    return [
        entry
        for _, entry in sorted(
            {row.outbox_seq: row for row in data.table("producer_outbox")}.items()
        )
    ]


def assign_append_offsets(data, entries, end_offsets: dict):
    """Yield (entry, partition, offset) for each entry whose topic exists."""
    next_offset = Counter(end_offsets)
    for entry in entries:
        if entry.topic in data.configs:
            routing_value = (
                zlib.crc32(entry.msg_key) if entry.msg_key else entry.outbox_seq
            )
            partition = routing_value % data.configs[entry.topic].partition_count
            yield entry, partition, next_offset[entry.topic, partition]
            next_offset[entry.topic, partition] += 1


def opening_stock(data) -> Counter:
    stock = Counter()
    for lot in data.table("stock_lots"):
        if lot.product_id:
            stock[lot.product_id] += lot.units or 0
    return stock


def units_by_product(order: dict) -> Counter:
    return sum(
        (Counter({item["product_id"]: item["quantity"]}) for item in wanted(order)),
        Counter(),
    )


def profile_changes(data) -> dict[bytes, list[tuple]]:
    changes = [
        (m, user)
        for m, user, error in data.framed("users", USER_AVRO)
        if m.msg_key and not error
    ]
    return group_by(
        sorted(changes, key=lambda change: time_order(change[0])),
        lambda change: change[0].msg_key,
    )


def file_lines(data) -> list[tuple]:
    lines = sorted(
        data.table("order_file_lines"), key=lambda line: (line.file_name, line.line_no)
    )
    non_blank_lines = [line for line in lines if line.line_text.strip(" \t\r\n")]
    return [
        (line, read_json(line.line_text.encode(), ORDER_SHAPE))
        for line in non_blank_lines
    ]


def value_format(data, message) -> str | None:
    return (
        data.configs[message.topic].value_format
        if message.topic in data.configs
        else None
    )


def group_by_topic_and_key(data) -> dict:
    return group_by(
        (m for m in data.log() if m.msg_key and m.topic in data.configs),
        lambda m: (m.topic, m.msg_key),
    )


@model
def avro_decode(data):
    for m in data.log("users_bare"):
        user, _ = codecs.read_avro(m.msg_value, USER_AVRO, USER_AVRO)
        yield *place(m), status(m, user), *user_columns(user)


@model
def avro_encode(data):
    for row in data.table("web_orders"):
        payload = write_avro(as_order(row), ORDER_AVRO)
        yield row.order_seq, to_hex(payload), len(payload)


@model
def avro_evolve(data):
    for m, user, error in data.framed("users", codecs.PROFILE_AVRO):
        if user:
            added_fields = (
                user["email"],
                len(user["tags"]),
                ",".join(user["tags"]),
                user["subscribed"],
            )
            yield *place(m), *user_columns(user), *added_fields, None
        elif error:
            yield *place(m), *[None] * 7, error


@model
def avro_topic_tables(data):
    def flatten(value, path):
        if isinstance(value, dict):
            for name, member in value.items():
                yield from flatten(member, f"{path}.{name}".lstrip("."))
        elif isinstance(value, list):
            for index, item in enumerate(value, 1):
                yield from flatten(item, f"{path}[{index}]")
        elif value is not None:
            yield path, to_hex(value) if isinstance(value, bytes) else value

    for m in data.log():
        if value_format(data, m) in ("user_framed", "order_framed"):
            for path, value in flatten(
                codecs.read_with_writer_schema(m.msg_value, data.schemas), ""
            ):
                columns = [
                    value if type(value) is value_type else None
                    for value_type in (int, float, bool, str)
                ]
                yield *position(m), path, codecs.read_schema_id(m.msg_value), *columns


@model
def decode_errors(data):
    error_checks = {
        "order_json": lambda value: read_json(value, ORDER_SHAPE) is None
        and "bad_json",
        "event_json": lambda value: read_json(value, EVENT_SHAPE) is None
        and "bad_json",
        "user_json": lambda value: codecs.read_json_user(value)[1] and "bad_json",
        "user_bare": lambda value: codecs.read_avro(value, USER_AVRO, USER_AVRO)[1],
        "user_framed": lambda value: codecs.read_framed(value, data.schemas, USER_AVRO)[
            1
        ],
        "order_framed": lambda value: codecs.read_framed(
            value, data.schemas, ORDER_AVRO
        )[1],
    }
    for config in data.configs.values():
        for m in data.log(config.topic) if config.value_format in error_checks else []:
            if m.msg_value is not None and (
                error := error_checks[config.value_format](m.msg_value)
            ):
                yield *position(m), error, to_hex(m.msg_key), to_hex(m.msg_value)


@model
def group_handovers(data):
    reads = [read for read in data.table("group_reads") if read.member_id is not None]
    for key, partition_reads in group_by(
        reads, lambda read: (read.group_id, read.topic, read.partition_no)
    ).items():
        sorted_reads = sorted(
            {
                (read.read_at, read.msg_offset, read.member_id)
                for read in partition_reads
            }
        )
        assignments = [
            list(member_reads)
            for _, member_reads in groupby(sorted_reads, key=lambda read: read[2])
        ]
        seen = set()
        for handover_no, (previous, current) in enumerate(
            pairwise(assignments), start=1
        ):
            seen |= {offset for _, offset, _ in previous}
            (ended_at, _, old_member), (started_at, first_offset, new_member) = (
                previous[-1],
                current[0],
            )
            gap_ms = (started_at - ended_at) // timedelta(milliseconds=1)
            reread = seen & {read[1] for read in current}
            yield *key, handover_no, old_member, new_member, started_at, first_offset, gap_ms, len(
                current
            ), len(
                reread
            )


@model
def group_rewind_consume(data):
    commits = sorted(
        (c for c in data.table("offset_commits") if c.group_id == "audit"),
        key=lambda c: c.commit_seq,
    )
    start_offsets = {(c.topic, c.partition_no): c.next_offset for c in commits}
    subscribed = (m for topic in {c.topic for c in commits} for m in data.log(topic))
    for partition, messages in group_by(
        subscribed, lambda m: (m.topic, m.partition_no)
    ).items():
        first_run = [
            (1, m)
            for m in messages
            if m.msg_offset >= (start_offsets.get(partition) or 0)
        ]
        second_run = [
            (2, m)
            for m in dropwhile(
                lambda m: m.created_at < datetime(2025, 3, 10, tzinfo=UTC), messages
            )
        ]
        for delivery_no, (run_no, m) in enumerate(first_run + second_run, 1):
            yield run_no, *position(m), delivery_no, (
                None if m.msg_value is None else len(m.msg_value)
            )


@model
def halted_partition_resume(data):
    late_ids = [
        r.schema_id
        for r in data.table("schema_versions")
        if (r.subject, r.schema_version) == ("users-value", 3)
    ]
    initial_schemas = {
        schema_id: schema
        for schema_id, schema in data.schemas.items()
        if schema_id not in late_ids
    }
    for pending in group_by(data.log("users"), lambda m: m.partition_no).values():
        halt_counts = Counter()
        for run_no, schemas in enumerate(
            [initial_schemas, data.schemas, data.schemas], start=1
        ):
            processed = []
            for m in pending:
                user, error = codecs.read_framed(m.msg_value, schemas, USER_AVRO)
                if error and run_no < 3:
                    halt_counts[m.msg_offset] += 1
                    break
                outcome = "skipped" if error else "read" if user else "deleted"
                processed.append(
                    (
                        *place(m),
                        run_no,
                        halt_counts[m.msg_offset],
                        outcome,
                        error,
                        *user_columns(user),
                    )
                )
            pending = pending[len(processed) :]
            yield from ((*row, processed[-1][1] + 1) for row in processed)


def json_fields(node, path: str = "$") -> set[tuple[str, str]]:
    if isinstance(node, dict):
        return {(path, "object")}.union(
            *(json_fields(member, f"{path}.{name}") for name, member in node.items())
        )
    if isinstance(node, list):
        return {(path, "array")}.union(
            *(json_fields(element, f"{path}[]") for element in node)
        )
    return {
        (
            path,
            {type(None): "null", bool: "boolean", str: "string"}.get(
                type(node), "number"
            ),
        )
    }


@model
def json_field_drift(data):
    for topic in (
        config.topic
        for config in data.configs.values()
        if config.value_format.endswith("_json")
    ):
        documents = []
        for m in data.log(topic):
            with suppress(ValueError):
                documents.append(
                    (m.created_at, json_fields(codecs.parse_json(m.msg_value or b"")))
                )
        for field in set().union(*(fields for _, fields in documents)):
            times = [created_at for created_at, fields in documents if field in fields]
            yield topic, *field, len(times), min(times), max(times), len(times) / len(
                documents
            )


@model
def inventory_update(data):
    stock, ordered = opening_stock(data), Counter()
    for events in data.identified("order_events").values():
        for event in [event for _, event in events if event["status"] == "ordered"][:1]:
            ordered.update(units_by_product(event))
    for product in stock.keys() | ordered.keys():
        yield product, stock[product], ordered[product], stock[product] - ordered[
            product
        ]


@model
def legacy_order_repair(data):
    for m in data.log("orders"):
        order, legacy = read_json(m.msg_value, ORDER_SHAPE), read_json(
            m.msg_value, codecs.LEGACY_SHAPE
        )
        if order and not order["order_id"] and legacy and legacy["orderId"]:
            total_differs = (
                abs(
                    legacy["totalPrice"]
                    - sum(i["price"] * i["quantity"] for i in legacy["items"])
                )
                > 0.005
            )
            products = ",".join(item["productId"] for item in legacy["items"])
            yield *place(m), legacy["orderId"], legacy["userId"], legacy[
                "totalPrice"
            ], products, total_differs


@model
def log_space_reclaim(data):
    for (topic, _), messages in group_by(
        data.log(), lambda m: (m.topic, m.partition_no)
    ).items():
        config = data.configs.get(topic)
        newer_keys = {None}
        tail_bytes = 0
        for m in reversed(messages):
            age_ms = (datetime(2025, 3, 18, tzinfo=UTC) - m.created_at) / timedelta(
                milliseconds=1
            )
            tail_bytes += size(m)
            match config and config.cleanup_policy:
                case "compact":
                    is_retained = (
                        m.msg_key not in newer_keys and m.msg_value is not None
                    )
                case "delete":
                    limits = [
                        (age_ms, config.retention_ms),
                        (tail_bytes, config.retention_bytes),
                    ]
                    is_retained = all(
                        limit is None or amount <= limit for amount, limit in limits
                    )
                case _:
                    is_retained = True
            newer_keys.add(m.msg_key)
            if is_retained:
                yield *position(m), None, size(m)
    for entry, partition, offset in assign_append_offsets(
        data, outbox_entries(data), data.end_offsets
    ):
        yield entry.topic, partition, offset, entry.outbox_seq, size(entry)


@model
def message_lineage(data):
    nodes = {}
    for m in sorted(data.log(), key=time_order):
        if message_id := get_header(m, "message-id"):
            nodes.setdefault(message_id, (get_header(m, "cause-id"), m.topic))
    for start_id in nodes:
        current_id, visited = start_id, set()
        while nodes[current_id][0] in nodes and current_id not in visited:
            visited.add(current_id)
            current_id = nodes[current_id][0]
        if current_id in visited:
            yield start_id, None, None, None, "circular"
        else:
            yield start_id, current_id, nodes[current_id][1], len(visited), (
                "broken" if nodes[current_id][0] else "whole"
            )


@model
def offsets_assign(data):
    for entry, *partition_and_offset in assign_append_offsets(
        data, outbox_entries(data), data.end_offsets
    ):
        yield entry.outbox_seq, entry.topic, *partition_and_offset


@model
def order_chain_audit(data):
    orders = data.identified("orders")
    for order_id, events in data.identified("order_events").items():
        item_lists = [order["items"] for _, order in orders.get(order_id, [])]
        statuses, violations = {event["status"] for _, event in events}, Counter()
        ordered_messages = group_by(
            (m for m, event in events if event["status"] == "ordered"),
            lambda m: m.partition_no,
        )
        for m, event in events:
            violations["no_order"] += not item_lists
            violations["items_differ"] += (
                event["status"] == "ordered"
                and bool(item_lists)
                and event["items"] not in item_lists
            )
            if event["status"] == "completed":
                violations["not_ordered"] += "ordered" not in statuses
                violations["out_of_order"] += place(m) < min(
                    map(place, ordered_messages[m.partition_no]), default=place(m)
                )
                violations["both_ends"] += "rejected" in statuses
        yield from ((order_id, *violation) for violation in (+violations).items())


@model
def order_file_backfill(data):
    topic_orders = data.identified("orders")
    valid_lines = (pair for pair in file_lines(data) if pair[1] and pair[1]["order_id"])
    for order_id, lines in group_by(
        valid_lines, lambda pair: pair[1]["order_id"]
    ).items():
        line, order = lines[-1]
        versions = [record for _, record in topic_orders[order_id]]
        outcome = (
            "backfilled"
            if not versions
            else "same" if order in versions else "conflict"
        )
        yield order_id, line.file_name, line.line_no, len(lines), order[
            "total_price"
        ], outcome


@model
def order_file_read(data):
    failed_files = set()
    for line, order in file_lines(data):
        if line.file_name not in failed_files:
            yield line.file_name, line.line_no, *(
                ("read", *summarize_order(order)) if order else ("fatal", *[None] * 5)
            )
            if not order:
                failed_files.add(line.file_name)


@model
def order_notifications(data):
    def sort_key(contact):
        return [
            (value is not None, value)
            for value in (contact.updated_at, contact.email, contact.phone)
        ]

    latest_contacts = {
        c.user_id: c
        for c in sorted(data.table("user_contacts"), key=sort_key)
        if c.user_id
    }
    for order_id, events in data.identified("order_events").items():
        for m, event in [pair for pair in events if pair[1]["status"] == "completed"][
            :1
        ]:
            contact = latest_contacts.get(event["user_id"])
            channels = (
                [("email", contact.email), ("sms", contact.phone)] if contact else []
            )
            yield order_id, event["user_id"], m.created_at, *next(
                (c for c in channels if c[1]), ("none", None)
            )


@model
def order_outcomes_daily(data):
    events = data.identified("order_events")
    lifecycles = []
    for order_id, versions in data.identified("orders").items():
        start = versions[0][0].created_at
        first_seen_at = {
            event["status"]: m.created_at for m, event in reversed(events[order_id])
        }
        outcome = next(
            (
                name
                for name in ("completed", "rejected", "ordered")
                if name in first_seen_at
            ),
            None,
        )
        lifecycles.append(
            (
                start.date(),
                outcome,
                (first_seen_at.get("completed", start) - start).total_seconds(),
            )
        )
    for day, orders in group_by(lifecycles, lambda lifecycle: lifecycle[0]).items():
        counts = Counter(outcome for _, outcome, _ in orders)
        durations = [
            duration for _, outcome, duration in orders if outcome == "completed"
        ]
        duration_stats = (
            (statistics.median(durations), max(durations))
            if durations
            else (None, None)
        )
        yield day, len(orders), *(
            counts[name] for name in ("completed", "rejected", "ordered", None)
        ), *duration_stats


@model
def order_stock_allocate(data):
    stock, seen = opening_stock(data), set()
    for row in sorted(data.table("web_orders"), key=lambda row: row.order_seq):
        if row.order_id and row.order_id not in seen:
            seen.add(row.order_id)
            required_units = units_by_product(as_order(row))
            if all(
                units <= stock[product] for product, units in required_units.items()
            ):
                stock.subtract(required_units)
                yield row.order_id, row.order_seq, "confirmed", required_units.total()
            else:
                yield row.order_id, row.order_seq, "rejected", 0


@model
def order_store_upsert(data):
    events = data.identified("order_events")
    for order_id, versions in data.identified("orders").items():
        statuses = {event["status"] for _, event in events[order_id]}
        order_status = next(
            (name for name in ("completed", "rejected", "ordered") if name in statuses),
            "new",
        )
        yield *summarize_order(versions[-1][1])[:4], len(versions), order_status


@model
def order_topic_consume(data):
    for m in data.log("orders"):
        if order := read_json(m.msg_value, ORDER_SHAPE):
            yield *place(m), format_position(m), *summarize_order(order), len(
                m.headers or []
            )


@model
def orders_from_json(data):
    for m in data.log("orders"):
        order = read_json(m.msg_value, ORDER_SHAPE)
        for item_no, *columns in item_rows(order):
            yield *place(m), item_no, status(m, order), *columns


@model
def orders_json_to_avro(data):
    for m in data.log("orders"):
        if order := read_json(m.msg_value, ORDER_SHAPE):
            value = frame(
                data.first_schema_id("orders_avro-value"), write_avro(order, ORDER_AVRO)
            )
            yield *place(m), to_hex(value), len(m.msg_value), len(value)


@model
def orders_with_user_asof(data):
    changes = profile_changes(data)
    for row in data.table("web_orders"):
        newest_first = reversed(changes[(row.user_id or "").encode()])
        m, user = next(
            (
                change
                for change in newest_first
                if change[0].created_at <= row.placed_at
            ),
            (None, None),
        )
        state = "found" if user else "deleted" if m else "none"
        yield row.order_seq, row.user_id, state, m and m.created_at, *user_columns(user)


@model
def outbox_republish(data):
    delivered = {(m.topic, get_header(m, "message-id")) for m in data.log()}
    entries_by_message = group_by(
        outbox_entries(data), lambda entry: (entry.topic, entry.message_id)
    )
    undelivered = [
        entries[0]
        for key, entries in entries_by_message.items()
        if key[1] and key not in delivered
    ]
    for entry, *partition_and_offset in assign_append_offsets(
        data, undelivered, data.end_offsets
    ):
        yield entry.outbox_seq, entry.message_id, entry.topic, *partition_and_offset


@model
def partition_crc32(data):
    for (topic, key), messages in group_by_topic_and_key(data).items():
        partition = zlib.crc32(key) % data.configs[topic].partition_count
        counts = Counter(m.partition_no for m in messages)
        yield topic, to_hex(key), zlib.crc32(key), partition, len(messages), len(
            messages
        ) - counts[partition], len(counts)


@model
def partition_murmur2(data):
    for topic, key in group_by_topic_and_key(data):
        partition_count = data.configs[topic].partition_count
        partitions = (codecs.murmur2(key) & 0x7FFFFFFF) % partition_count, zlib.crc32(
            key
        ) % partition_count
        yield topic, to_hex(key), codecs.murmur2(key), *partitions, partitions[
            0
        ] != partitions[1]


@model
def product_sales(data):
    latest_orders = [versions[-1][1] for versions in data.identified("orders").values()]
    items = [
        (order["order_id"], item) for order in latest_orders for item in wanted(order)
    ]
    for product, sales in group_by(items, lambda sale: sale[1]["product_id"]).items():
        revenue = sum(item["price"] * item["quantity"] for _, item in sales)
        yield product, len(dict(sales)), sum(
            item["quantity"] for _, item in sales
        ), revenue


@model
def registry_decode(data):
    for m, user, error in data.framed("users", USER_AVRO):
        yield *place(m), codecs.read_schema_id(m.msg_value), *user_columns(user), error


@model
def registry_decode_orders(data):
    for m, order, error in data.framed("orders_avro", ORDER_AVRO):
        for row in item_rows(order) if m.msg_value is not None else []:
            yield *place(m), *row, error


@model
def registry_encode(data):
    schema_id = data.first_schema_id("orders_avro-value")
    for row in data.table("web_orders"):
        yield row.order_seq, to_hex(
            frame(schema_id, write_avro(as_order(row), ORDER_AVRO))
        )


def words_match(pattern: list[str], words: list[str]) -> bool:
    if not pattern:
        return not words
    if pattern[0] == "#":
        return any(
            words_match(pattern[1:], words[skipped:])
            for skipped in range(len(words) + 1)
        )
    return (
        bool(words)
        and pattern[0] in ("*", words[0])
        and words_match(pattern[1:], words[1:])
    )


@model
def route_by_pattern(data):
    def matches(pattern, key):
        try:
            return (
                pattern is None
                or bool(key)
                and words_match(pattern.split("."), key.decode().split("."))
            )
        except UnicodeDecodeError:
            return False

    rules = [rule for rule in data.table("queue_bindings") if rule.is_pattern]
    candidates = [(rule, m) for rule in rules for m in data.log(rule.topic)]
    match_counts = Counter(
        (rule.queue_name, *position(m))
        for rule, m in candidates
        if matches(rule.binding_key, m.msg_key)
    )
    for delivery, binding_count in match_counts.items():
        yield *delivery, binding_count


@model
def schema_change_impact(data):
    counts = Counter(
        (f"{m.topic}-value", codecs.read_schema_id(m.msg_value)) for m in data.log()
    )
    for subject, versions in group_by(
        data.table("schema_versions"), lambda row: row.subject
    ).items():
        for reader in versions:
            for writer in versions:
                compatible = codecs.resolves(
                    data.schemas[reader.schema_id], data.schemas[writer.schema_id]
                )
                count = counts[subject, writer.schema_id]
                yield subject, reader.schema_version, writer.schema_version, compatible, count, (
                    0 if compatible else count
                )


@model
def stream_backfill_handover(data):
    commits = sorted(data.table("offset_commits"), key=lambda commit: commit.commit_seq)
    cutover_offsets = {
        c.partition_no: c.next_offset
        for c in commits
        if (c.group_id, c.topic) == ("warehouse", "order_events")
    }
    events = [
        (m, event)
        for m in data.log("order_events")
        if (event := read_json(m.msg_value, EVENT_SHAPE))
    ]
    for group_key, group in group_by(
        events, lambda pair: (pair[0].created_at.date(), pair[1]["status"])
    ).items():
        backfilled = sum(
            m.msg_offset < (cutover_offsets.get(m.partition_no) or 0) for m, _ in group
        )
        yield *group_key, backfilled, len(group) - backfilled, len(group)


@model
def stream_schema_refresh(data):
    initial_ids = {
        row.schema_id
        for row in data.table("schema_versions")
        if row.schema_version <= 2
    }
    for m, user, error in data.framed("users", USER_AVRO):
        if m.msg_value is not None:
            yield *place(m), (
                1 if codecs.read_schema_id(m.msg_value) in {None, *initial_ids} else 2
            ), *user_columns(user), error


@model
def stream_order_timeouts(data):
    events = data.identified("order_events")
    for order_id, versions in data.identified("orders").items():
        statuses = sorted(
            (m.created_at, event["status"]) for m, event in events[order_id]
        )
        terminal_events = [e for e in statuses if e[1] in ("completed", "rejected")]
        for m, _ in versions:
            within_timeout = (
                e
                for e in terminal_events
                if m.created_at <= e[0] <= m.created_at + timedelta(hours=1)
            )
            resolved_at, outcome = next(within_timeout, (None, "timed_out"))
            yield *place(m), order_id, m.created_at, outcome, resolved_at


@model
def topic_key_sample(data):
    for m in data.log():
        if zlib.crc32(m.msg_key or format_position(m).encode()) < 429496730:
            yield *position(m), to_hex(m.msg_key)


@model
def topic_publish(data):
    for entry in outbox_entries(data):
        if entry.topic not in data.configs:
            yield entry.outbox_seq, entry.topic, "refused", None, None, None
    for entry, *partition_and_offset in assign_append_offsets(
        data, outbox_entries(data), {}
    ):
        value_bytes = None if entry.msg_value is None else len(entry.msg_value)
        yield entry.outbox_seq, entry.topic, "delivered", *partition_and_offset, value_bytes


@model
def topic_repartition(data):
    next_offset = Counter()
    for m in sorted(data.log(), key=lambda m: (m.msg_offset, m.partition_no)):
        partition = (zlib.crc32(m.msg_key) if m.msg_key else m.partition_no) % 12
        yield *position(m), partition, next_offset[m.topic, partition]
        next_offset[m.topic, partition] += 1


@model
def user_app_round_trip(data):
    second_week = datetime(2025, 3, 10, tzinfo=UTC)
    offset = 0
    for run_no in (1, 2):
        users = [
            user
            for row, user in accepted_inputs(data)
            if (row.entered_at < second_week) == (run_no == 1)
        ]
        committed = offset + len(users) or None
        for user in users:
            yield run_no, 0, offset, *user_columns(user), committed
            offset += 1
        for idle_partition in (1, 2) if users else (0, 1, 2):
            yield run_no, idle_partition, *[None] * 4, (
                committed if idle_partition == 0 else None
            )


@model
def user_avro_consume(data):
    for decoded in group_by(
        data.framed("users", USER_AVRO), lambda row: row[0].partition_no
    ).values():
        consumed_count = next(
            (n for n, (_, _, error) in enumerate(decoded) if error), len(decoded)
        )
        committed = (
            decoded[consumed_count - 1][0].msg_offset + 1 if consumed_count else None
        )
        for m, user, error in decoded[: consumed_count + 1]:
            outcome = "fatal" if error else "read" if user else "deleted"
            yield *place(m), outcome, format_position(m), *user_columns(
                user
            ), get_header(m, "origin"), committed


@model
def user_avro_produce(data):
    for offset, (row, user) in enumerate(
        accepted_inputs(data), data.end_offsets.get(("users", 0), 0)
    ):
        value = frame(data.first_schema_id("users-value"), write_avro(user, USER_AVRO))
        yield row.input_seq, 0, offset, "53", "Course", to_hex(value)


@model
def user_erasure(data):
    latest_by_key = group_by(
        {(m.msg_key, m.partition_no): m for m in data.log("users")}.values(),
        lambda m: m.msg_key,
    )
    deleted_keys = {
        key
        for key, latest in latest_by_key.items()
        if key and all(m.msg_value is None for m in latest)
    }
    decoders = {
        "order_json": lambda value: read_json(value, ORDER_SHAPE),
        "event_json": lambda value: read_json(value, EVENT_SHAPE),
        "order_framed": lambda value: codecs.read_framed(
            value, data.schemas, ORDER_AVRO
        )[0],
    }
    non_tombstones = [
        (m, value_format(data, m)) for m in data.log() if m.msg_value is not None
    ]
    orders = {
        position(m): decoders[fmt](m.msg_value)
        for m, fmt in non_tombstones
        if fmt in decoders
    }
    orders_to_erase = {
        pos: order
        for pos, order in orders.items()
        if order and order["user_id"].encode() in deleted_keys
    }
    order_ids = {order["order_id"].encode() for order in orders_to_erase.values()} - {
        b""
    }
    for m, fmt in non_tombstones:
        if (
            fmt in ("user_framed", "user_json", "user_bare")
            and m.msg_key in deleted_keys
        ):
            yield *position(m), "profile"
        elif position(m) in orders_to_erase:
            yield *position(m), "order"
        elif fmt in decoders and m.msg_key in order_ids:
            yield *position(m), "linked"


@model
def user_history(data):
    for key, changes in profile_changes(data).items():
        runs = [
            (user, [m.created_at for m, _ in run])
            for user, run in groupby(changes, lambda change: change[1])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        versions = [
            (user, times, valid_to)
            for (user, times), valid_to in zip(runs, end_times, strict=True)
            if user
        ]
        for version_no, (user, times, valid_to) in enumerate(versions, 1):
            yield to_hex(key), version_no, *user_columns(user), len(times), times[
                0
            ], valid_to


@model
def user_schema_rollout(data):
    versions = {
        r.schema_version: r.schema_id
        for r in data.table("schema_versions")
        if r.subject == "users-value"
    }
    offset = 0
    for after_rollout, schema_id in enumerate([versions[1], versions[max(versions)]]):
        schema = data.schemas[schema_id]
        defaults = {field["name"]: field.get("default") for field in schema["fields"]}
        fixed_fields = [
            field["name"]
            for field in schema["fields"]
            if codecs.get_avro_type(field["type"]) == "fixed"
        ]
        defaults |= {name: defaults[name].encode("latin-1") for name in fixed_fields}
        for row, user in accepted_inputs(data):
            value = frame(schema_id, write_avro(defaults | user, schema))
            round_trips = codecs.read_framed(value, data.schemas, USER_AVRO) == (
                user,
                None,
            )
            if (
                round_trips
                and (row.entered_at >= datetime(2025, 3, 10, tzinfo=UTC))
                == after_rollout
            ):
                yield row.input_seq, offset, schema_id, to_hex(value), *user_columns(
                    user
                )
                offset += 1


@model
def user_table_merge(data):
    for key, changes in profile_changes(data).items():
        latest = {
            m.partition_no: (m, user)
            for m, user in sorted(changes, key=lambda change: change[0].msg_offset)
        }
        m, user = max(latest.values(), key=lambda change: time_order(change[0]))
        if user:
            yield to_hex(key), *user_columns(user), *place(m)


@model
def users_from_json(data):
    for m in data.log("users_json"):
        user, error = codecs.read_json_user(m.msg_value)
        yield *place(m), *user_columns(user), error


@model
def users_ingest(data):
    for row in data.table("user_inputs"):
        outcome, user = ingest(row)
        yield row.input_seq, outcome, *user_columns(user)


@model
def users_json_to_avro(data):
    next_offset = Counter()
    for m in data.log("users_json"):
        user, error = codecs.read_json_user(m.msg_value)
        if not error:
            value = user and frame(
                data.first_schema_id("users-value"), write_avro(user, USER_AVRO)
            )
            yield *place(m), next_offset[m.partition_no], to_hex(m.msg_key), to_hex(
                value
            )
            next_offset[m.partition_no] += 1


@model
def users_to_json(data):
    for m, user, _ in data.framed("users", USER_AVRO):
        if user:
            text = json.dumps(
                user, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )
            yield *place(m), re.sub(
                "[<>&\u2028\u2029]", lambda match: f"\\u{ord(match[0]):04x}", text
            )
