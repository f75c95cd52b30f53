import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions.json_decode import (
    decode_json,
    decode_required_json,
    is_decodable_json,
)
from millrace.functions.json_encode import encode_json, json_string, to_canonical_json
from millrace.operators.json_fields import profile_json_fields
from millrace.schemas import BINARY, ORDER, STRING, USER
from tests.support import codecs
from tests.support.builders import evaluate, messages
from tests.support.odd_tables import EDGE_CASE_ORDER_JSON, EDGE_CASE_USER_JSON

FIRST_ORDER = {
    "order_id": "0001",
    "user_id": "00001",
    "items": [
        {"product_id": "535", "quantity": 1, "price": 300},
        {"product_id": "125", "quantity": 2, "price": 100},
    ],
    "total_price": 500,
}


def decode_orders(values):
    return evaluate(lambda value: decode_json(value, ORDER), BINARY, values)


def generate_corrupted_documents(seeds: list[bytes], count: int) -> list[bytes]:
    """Generate `count` synthetic documents, each a random mutation of a seed document."""
    rng = random.Random(0)
    fragments = [
        b"",
        b"null",
        b"1e400",
        b"\\u00",
        b"\\ud83d",
        *(bytes([byte]) for byte in b'"\\{}[],:.-+0eE ~\n\0\xff'),
    ]
    mutated = []
    for _ in range(count):
        document = rng.choice(seeds)
        pos = rng.randrange(len(document) + 1)
        mutated.append(
            document[:pos] + rng.choice(fragments) + document[pos + rng.randrange(3) :]
        )
    return mutated


def test_decoding_ignores_whitespace_and_field_order(spark):
    dump_options = [
        {"separators": (",", ":")},
        {"indent": "\t"},
        {"sort_keys": True, "separators": (",", ":")},
    ]
    assert (
        decode_orders(
            json.dumps(FIRST_ORDER, **options).encode() for options in dump_options
        )
        == [FIRST_ORDER] * 3
    )


def test_ignores_camel_case_fields_and_defaults_to_zero_values(spark):
    document = b'{"orderId":"1","items":[{"productId":"5","quantity":2,"price":3}],"totalPrice":400}'
    item = {"product_id": "", "quantity": 2, "price": 3}
    assert decode_orders([document]) == [
        {"order_id": "", "user_id": "", "items": [item], "total_price": 0}
    ]


def test_corrupt_order_decoding_matches_python_reference(spark):
    values = generate_corrupted_documents(
        [json.dumps(FIRST_ORDER, separators=(",", ":")).encode()] * 60
        + EDGE_CASE_ORDER_JSON,
        6000,
    )
    expected = [codecs.read_json(value, codecs.ORDER_SHAPE) for value in values]
    assert decode_orders(values) == expected
    decodable_flags = evaluate(
        lambda value: is_decodable_json(value, ORDER), BINARY, values
    )
    assert decodable_flags == [order is not None for order in expected]
    projected = evaluate(
        lambda value: decode_json(value, ORDER, keep=["user_id"]), BINARY, values
    )
    assert projected == [order and {"user_id": order["user_id"]} for order in expected]


def test_corrupt_user_decoding_matches_python_reference(spark):
    values = generate_corrupted_documents(
        [b'{"name":"alex","favorite_number":55,"favorite_color":"black"}'] * 15
        + EDGE_CASE_USER_JSON,
        3000,
    )
    decoded = evaluate(lambda value: decode_required_json(value, USER), BINARY, values)
    assert [(row["record"], row["fault"]) for row in decoded] == [
        codecs.read_json_user(value) for value in values
    ]


def test_large_documents_do_not_overflow_stack(spark):
    long_array_order = FIRST_ORDER | {"items": FIRST_ORDER["items"] * 10_000}
    long_string_order = FIRST_ORDER | {"user_id": '\\"é' * 100_000}
    documents = [
        json.dumps(long_array_order, separators=(",", ":")),
        json.dumps(long_array_order),
        json.dumps(long_string_order),
    ]
    truncated = documents[-1][:300_000]
    assert decode_orders(document.encode() for document in [*documents, truncated]) == [
        long_array_order,
        long_array_order,
        long_string_order,
        None,
    ]


_DOUBLES = st.floats(allow_nan=False, allow_infinity=False)
_LONGS = st.integers(-(2**63), 2**63 - 1)
_ITEMS = st.fixed_dictionaries(
    {"product_id": st.text(), "quantity": _LONGS, "price": _DOUBLES}
)
_ORDERS = st.fixed_dictionaries(
    {
        "order_id": st.text(),
        "user_id": st.text(),
        "items": st.lists(_ITEMS, max_size=3),
        "total_price": _DOUBLES,
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_ORDERS, min_size=10, max_size=20))
def test_orders_round_trip(spark, orders):
    assert (
        evaluate(lambda order: decode_json(encode_json(order), ORDER), ORDER, orders)
        == orders
    )


def test_canonical_json_sorts_keys(spark):
    user = {"name": "alex", "favorite_number": -(2**63), "favorite_color": "black"}
    expected = '{"favorite_color":"black","favorite_number":-9223372036854775808,"name":"alex"}'
    assert evaluate(lambda record: to_canonical_json(record, USER), USER, [user]) == [
        expected
    ]


def test_string_escaping_is_html_safe(spark):
    escaped = evaluate(json_string, STRING, ['<a>&"\\/\n\x1fя'])
    assert escaped == [r'"\u003ca\u003e\u0026\"\\/\n\u001fя"']


def test_field_profiling_includes_all_and_only_valid_json(spark):
    # Synthetic malformed JSON values.
    malformed = [
        b"1.5.5",
        b"1e5e5",
        b"01",
        b"-",
        b"1-2",
        b"[1 2]",
        b"NaN",
        b"-Infinity",
        b'"\\x"',
        b'{"a" :"\t"}',
    ]
    valid = [
        b"-0.5E+999",
        b"9" * 5000,
        b'{"1:\\"" : "x:", "a.b": [[true]], "a": {"b": 1, "b": [null]}}',
    ]
    profile_df = profile_json_fields(messages([*malformed, *valid, None])).select(
        "field_path", "json_type", "topic_share"
    )
    object_fields = [
        ("$", "object"),
        ('$.1:"', "string"),
        ("$.a", "object"),
        ("$.a.b", "array"),
        ("$.a.b[]", "array"),
    ]
    object_fields += [("$.a.b[]", "null"), ("$.a.b[][]", "boolean")]
    assert sorted(map(tuple, profile_df.collect())) == sorted(
        [("$", "number", 2 / 3), *[(*field, 1 / 3) for field in object_fields]]
    )
