import json
import math
import random
import struct
import timeit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millrace import avro
from millrace.errors import SchemaError
from millrace.functions.avro_decode import decode_avro, is_decodable_avro
from millrace.functions.avro_encode import encode_avro
from millrace.functions.avro_schema import fingerprint, full_name, parse_schema
from millrace.operators.decoding import decode_bare_avro, decode_framed_avro
from millrace.schemas import BINARY, DOUBLE, LONG, USER
from millrace.sources.registry import SchemaRegistry, SchemaVersion, register_schema
from tests.support import codecs
from tests.support.builders import evaluate, messages
from tests.support.codecs import array_schema, frame, record_schema, write_avro
from tests.support.compare import collect_rows
from tests.support.odd_tables import SCHEMAS
from tests.support.properties import java_fingerprint, parse_java_schema

USER_BODIES = {
    "08416C65786E0A626C61636B": ("Alex", 55, "black"),
    "08616C65781808626C7565": ("alex", 12, "blue"),
    "000000": ("", 0, ""),
    "04D0AF810106726564": ("Я", -65, "red"),
}

EVERY_TYPE = record_schema(
    "All",
    flag="boolean",
    small="int",
    ratio="float",
    blob="bytes",
    grid=array_schema(array_schema("long")),
    maybe=[record_schema("Inner", texts=array_schema(["null", "string"])), "null"],
)
EVERY_TYPE_DDL = """
    flag boolean, small int, ratio float, blob binary, grid array<array<long>>, maybe struct<texts: array<string>>
"""
EVERY_TYPE_ROWS = [
    {
        "flag": True,
        "small": -(2**31),
        "ratio": 0.5,
        "blob": b"\xff\0",
        "grid": [[], [1, -(2**63)]],
        "maybe": None,
    },
    {
        "flag": False,
        "small": 64,
        "ratio": -3.0,
        "blob": b"",
        "grid": [],
        "maybe": {"texts": [None, "é"] * 40},
    },
]


def parse_schema_dict(schema):
    return parse_schema(json.dumps(schema))


def make_enum_schema(*symbols: str, **attributes) -> dict:
    return {"type": "enum", "name": "E", "symbols": list(symbols), **attributes}


def decode(bodies, writer, reader=None):
    """Return the decoded records, asserting that validation accepts exactly the bodies that decode."""

    def decode_and_validate(body):
        record = decode_avro(body, F.lit(0), {0: writer}, reader or writer).alias(
            "record"
        )
        return F.struct(
            record,
            is_decodable_avro(body, F.lit(0), {0: (writer, reader or writer)}).alias(
                "is_valid"
            ),
        )

    results = evaluate(decode_and_validate, BINARY, bodies)
    assert [result["is_valid"] for result in results] == [
        result["record"] is not None for result in results
    ]
    return [result["record"] for result in results]


def test_users_match_known_bytes(spark):
    bodies = [bytes.fromhex(hex_body) for hex_body in USER_BODIES]
    assert (
        evaluate(lambda user: encode_avro(user, avro.USER), USER, USER_BODIES.values())
        == bodies
    )
    assert [tuple(user.values()) for user in decode(bodies, avro.USER)] == list(
        USER_BODIES.values()
    )


def test_varint_encoding_is_minimal_across_64_bit_range(spark):
    numbers = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    numbers += [2**63 - 1, -(2**63)]
    assert evaluate(
        lambda n: encode_avro(n, parse_schema_dict("long")), LONG, numbers
    ) == list(map(codecs.varint, numbers))


def test_double_encoding_is_bit_exact(spark):
    rng = random.Random(0)
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    numbers = [
        math.nextafter(power, towards)
        for power in powers
        for towards in (0, power, math.inf)
    ]
    numbers += [
        n
        for _ in range(2000)
        if not math.isnan(n := struct.unpack("d", rng.randbytes(8))[0])
    ]
    numbers += [-0.0, math.inf, -math.inf, math.nan, math.nextafter(math.inf, 0)]
    encoded = evaluate(
        lambda number: encode_avro(number, parse_schema_dict("double")), DOUBLE, numbers
    )
    assert encoded == [struct.pack("<d", number) for number in numbers]


def test_all_supported_types_round_trip(spark):
    bodies = [write_avro(row, EVERY_TYPE) for row in EVERY_TYPE_ROWS]
    data_type = DataType.fromDDL(EVERY_TYPE_DDL)
    assert (
        evaluate(
            lambda row: encode_avro(row, parse_schema_dict(EVERY_TYPE)),
            data_type,
            EVERY_TYPE_ROWS,
        )
        == bodies
    )
    assert decode(bodies, parse_schema_dict(EVERY_TYPE)) == EVERY_TYPE_ROWS


def test_corrupt_body_does_not_affect_other_rows(spark):
    # Synthetic corruption: truncate at every position, and overwrite each byte in turn.
    bodies = [None]
    for body in (write_avro(row, EVERY_TYPE) for row in EVERY_TYPE_ROWS):
        bodies += [body[:length] for length in range(len(body) + 1)]
        bodies += [
            body[:pos] + bytes([byte]) + body[pos + 1 :]
            for pos in range(len(body))
            for byte in (1, 3, 0x7E, 0xFE)
        ]
    assert decode(bodies, parse_schema_dict(EVERY_TYPE)) == [
        codecs.read_avro(body, EVERY_TYPE, EVERY_TYPE)[0] for body in bodies
    ]


@pytest.mark.parametrize("copies", [1, 400])
@pytest.mark.parametrize(
    "item", ["null", record_schema("Empty", a="null"), "int", "double"]
)
def test_oversized_block_count_is_valid_only_for_zero_byte_items_and_does_not_hang(
    spark, item, copies
):
    counts = [
        codecs.varint(9),
        codecs.varint(2**62) * 2,
        codecs.varint(-(2**62)) + b"\0",
        codecs.varint(-(2**63)),
    ]
    writer = record_schema("R", extra=array_schema(item), x="int")
    reader = record_schema("R", x="int")
    expected = [None if item in ("int", "double") else {"x": 3}] * 3 + [None]
    assert (
        decode(
            [count + b"\0\6" for count in counts] * copies,
            parse_schema_dict(writer),
            parse_schema_dict(reader),
        )
        == expected * copies
    )


def test_zero_byte_items_decode_with_reader_defaults(spark):
    writer, reader = (
        record_schema("R", items=array_schema(record_schema("I", **fields)))
        for fields in ({}, {"q": ("int", 1)})
    )
    assert decode(
        [b"\4\2\0"], parse_schema_dict(writer), parse_schema_dict(reader)
    ) == [{"items": [{"q": 1}] * 3}]
    oversized_array_df = messages([codecs.varint(2**40) + b"\0"])
    assert (
        decode_bare_avro(
            oversized_array_df, parse_schema_dict(writer), parse_schema_dict(reader)
        )
        .first()
        .fault
        == "bad_body"
    )


def test_schema_resolution_promotes_types_skips_fields_and_applies_defaults(spark):
    writer = record_schema("R", extra=array_schema("string"), n="int", text="bytes")
    reader = record_schema(
        "R", text=["null", "string"], n="double", tags=(array_schema("long"), [7])
    )
    body = write_avro({"extra": ["x"], "n": 3, "text": b"hi"}, writer)
    bodies = [body, body.replace(b"hi", b"h\xff")]
    assert decode(bodies, parse_schema_dict(writer), parse_schema_dict(reader)) == [
        {"text": "hi", "n": 3.0, "tags": [7]},
        None,
    ]


def test_framed_decoding_classifies_each_fault(spark):
    incompatible_schema = record_schema("User", name={"type": "map", "values": "int"})
    versions = [
        SchemaVersion(i, subject, n, json.dumps(schema))
        for i, (subject, n, schema) in SCHEMAS.items()
    ]
    registry = SchemaRegistry(
        [
            *versions,
            SchemaVersion(50, "users-value", 9, json.dumps(incompatible_schema)),
        ]
    )
    expected_faults = {
        None: None,
        frame(11, bytes(3)): None,
        b"": "short_frame",
        b"\1\0\0\0": "short_frame",
        b"\1\0\0\0\x0b": "bad_magic",
        frame(-1, bytes(3)): "unknown_schema",
        frame(14, bytes(3)): "incompatible",
        frame(21, bytes(11)): "incompatible",
        frame(50, bytes(3)): "incompatible",
        frame(11, bytes(2)): "bad_body",
    }
    decoded_df = decode_framed_avro(messages(expected_faults), registry, avro.USER)
    assert (
        dict(collect_rows(decoded_df.select("msg_value", "fault"))) == expected_faults
    )


def test_rejects_incompatible_reader_schema(spark):
    with pytest.raises(SchemaError, match="cannot read"):
        decode_bare_avro(messages([]), avro.ORDER, avro.USER)


def test_registers_only_new_backward_compatible_schemas(folder):
    table = folder / "registry"
    schema_jsons = [
        avro.read_schema_json("user"),
        json.dumps(codecs.USER_AVRO),
        avro.read_schema_json("user_profile"),
    ]
    assert [
        register_schema(table, "users-value", text).schema_version
        for text in schema_jsons
    ] == [1, 1, 2]
    with pytest.raises(SchemaError, match="cannot read version 2"):
        register_schema(table, "users-value", avro.read_schema_json("order"))
    register_schema(table, "orders-value", avro.read_schema_json("order"))
    assert SchemaRegistry.from_path(table).for_topic("orders").schema_id == 3


def test_compatibility_matches_apache_avro(spark):
    field_types = [
        "int",
        "long",
        "float",
        "string",
        "bytes",
        ["null", "int"],
        ["long", "null"],
        array_schema("int"),
    ]
    field_types += [
        make_enum_schema("A"),
        make_enum_schema("A", "B"),
        make_enum_schema("B", default="B"),
        ["null", "string", "long"],
        ["null", "R"],
    ]
    field_types += [
        {"type": "map", "values": value_type} for value_type in ("int", "long")
    ]
    field_types += [
        {"type": "fixed", "name": name, "size": size}
        for name, size in (("F", 1), ("F", 2), ("G", 2))
    ]
    schemas = [schema for _, _, schema in SCHEMAS.values()] + [
        record_schema("R", x=field_type) for field_type in field_types
    ]
    check_compatibility = (
        spark._jvm.org.apache.avro.SchemaCompatibility.checkReaderWriterCompatibility
    )
    schema_pairs = [
        (parse_schema_dict(schema), parse_java_schema(json.dumps(schema)))
        for schema in schemas
    ]
    for reader, java_reader in schema_pairs:
        for writer, java_writer in schema_pairs:
            assert reader.reads(writer) == (
                check_compatibility(java_reader, java_writer).getType().name()
                == "COMPATIBLE"
            )


def test_fingerprints_and_full_names_match_apache_avro(spark):
    named_types = record_schema(
        "a.Outer",
        color={"symbols": ["RED"], "name": "Color", "type": "enum", "doc": "Ignored."},
        again="Color",
        digest={"type": "fixed", "size": 4, "name": "Digest", "namespace": "b"},
        counts={
            "type": "map",
            "values": {"type": "long", "logicalType": "timestamp-millis"},
        },
        link=["null", "Outer"],
    )
    for text in [
        avro.read_schema_json("order"),
        avro.read_schema_json("user_profile"),
        json.dumps(named_types),
    ]:
        assert (fingerprint(text), full_name(text)) == (
            java_fingerprint(text),
            parse_java_schema(text).getFullName(),
        )


@pytest.mark.parametrize("kind", [["int", "string"], {"type": "map", "values": "int"}])
def test_rejects_unsupported_reader_types_before_decoding(spark, kind):
    with pytest.raises(SchemaError, match="cannot return"):
        decode([], parse_schema_dict(record_schema("R", x=kind)))


@pytest.mark.parametrize(
    "kind",
    [
        "Other",
        ["int", "int"],
        [["int"]],
        ("int", 2**31),
        ("long", 1.5),
        (make_enum_schema("A"), "B"),
    ],
)
def test_rejects_invalid_schemas(kind):
    with pytest.raises(SchemaError, match="not a valid"):
        parse_schema_dict(record_schema("R", x=kind))


@pytest.mark.parametrize("copies", [1, 100])
def test_skips_enums_maps_fixed_types_and_multi_type_unions(
    spark, session_settings, copies
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 10 * copies})
    extra_fields = {"tier": "GOLD", "scores": {"a": [1, 2], "": []}, "token": b"abc"}
    user = {"name": "n", "favorite_number": 7, "favorite_color": "c"}
    bodies = [
        write_avro(user | extra_fields | {"note": note}, codecs.WIDE_USER_AVRO)
        for note in (None, "text", 5)
    ]
    # Synthetic corruption: overwrite each byte in turn.
    bodies += [
        bodies[1][:pos] + bytes([byte]) + bodies[1][pos + 1 :]
        for pos in range(24)
        for byte in (1, 6, 0xFE)
    ]
    expected = [
        codecs.read_avro(body, codecs.WIDE_USER_AVRO, codecs.USER_AVRO)[0]
        for body in bodies
    ]
    assert expected[:3] == [user] * 3
    assert (
        decode(bodies * copies, parse_schema_dict(codecs.WIDE_USER_AVRO), avro.USER)
        == expected * copies
    )


def test_skips_recursive_field_and_resolves_field_alias(spark):
    writer = parse_schema_dict(
        record_schema(
            "R", chain=["null", record_schema("Link", next=["null", "Link"])], old="int"
        )
    )
    reader = parse_schema_dict(
        {
            "type": "record",
            "name": "R",
            "fields": [{"name": "new", "type": "int", "aliases": ["old"]}],
        }
    )
    bodies = [b"\2" * depth + b"\0\6" for depth in (0, 50, 100_000)]
    assert reader.reads(writer) and writer.reads(writer)
    assert decode([*bodies, bodies[-1][:-2]], writer, reader) == [{"new": 3}] * 3 + [
        None
    ]


def test_validates_leaves_in_batch_of_deeply_nested_trees(spark):
    tree = record_schema(
        "Tree", children={"type": "map", "values": "Tree"}, flag="boolean"
    )
    writer = parse_schema_dict(record_schema("R", tree=tree, x="int"))
    reader = parse_schema_dict(record_schema("R", x="int"))

    def make_body(depth: int, leaf_flag: int) -> bytes:
        return b"\2\2k" * depth + bytes([0, leaf_flag]) + b"\0\1" * depth + b"\6"

    bodies = [make_body(100, 1), make_body(100, 2)] * 200 + [
        make_body(10_000, 1),
        make_body(10_000, 2),
    ]
    assert decode(bodies, writer, reader) == [{"x": 3}, None] * 201


def test_infinitely_recursive_record_is_not_decodable(spark):
    writer = parse_schema_dict(
        record_schema(
            "R", loop=record_schema("Loop", again="Loop", text="string"), x="int"
        )
    )
    assert decode(
        [bytes(9)], writer, parse_schema_dict(record_schema("R", x="int"))
    ) == [None]


def test_one_large_array_decodes_no_slower_than_many_small_arrays(spark):
    def time_decode(num_orders: int, num_items: int) -> float:
        items = [
            {"product_id": str(n), "quantity": n, "price": n / 2}
            for n in range(num_items)
        ]
        order = {"order_id": "1", "user_id": "u", "items": items, "total_price": 1.0}
        decoded_df = decode_bare_avro(
            messages([write_avro(order, codecs.ORDER_AVRO)] * num_orders), avro.ORDER
        )
        assert collect_rows(decoded_df.select("record")) == [(order,)] * num_orders
        return min(
            timeit.repeat(decoded_df.select("record").toArrow, number=1, repeat=2)
        )

    assert (
        time_decode(num_orders=1, num_items=20_000)
        < time_decode(num_orders=5000, num_items=4) + 1
    )


def test_encoding_maps_fields_to_target_schema_by_name(spark):
    def encode_users(**fields):
        schema = parse_schema_dict(record_schema("User", **fields))
        return evaluate(
            lambda user: encode_avro(user, schema, avro.USER),
            USER,
            [("A", 1, "c"), ("Z", 2**31, "c")],
        )

    assert encode_users(favorite_number=["null", "int", "long"]) == [
        b"\2\2",
        b"\4" + codecs.varint(2**31),
    ]
    assert encode_users(name=make_enum_schema("B", "A"), ratio=("float", 2)) == [
        b"\2" + struct.pack("<f", 2),
        None,
    ]
    assert (
        encode_users(name="string", age="int")
        == encode_users(favorite_number="string")
        == [None, None]
    )
