import json

from pyspark.sql import functions as F

from millrace.sources.registry import SchemaRegistry, SchemaVersion
from millrace.streaming.avro_tables import AvroTopicTables
from millrace.streaming.replay import Replay
from tests.support.builders import messages
from tests.support.codecs import (
    WIDE_USER_AVRO,
    array_schema,
    frame,
    record_schema,
    write_avro,
)
from tests.support.compare import assert_same_rows, collect_rows


def make_registry(*schemas) -> SchemaRegistry:
    return SchemaRegistry(
        SchemaVersion(n, "any", n, json.dumps(schema))
        for n, schema in enumerate(schemas)
    )


def collect_fields(df) -> list[dict]:
    fields = df.columns[df.columns.index("schema_id") + 1 :]
    return df.orderBy("msg_offset").select(*fields).toArrow().to_pylist()


def test_schema_evolution_after_restart_adds_columns_and_preserves_existing_rows(
    folder,
):
    old_schema = record_schema(
        "R", n="long", items=array_schema(record_schema("I", q="long"))
    )
    new_schema = record_schema(
        "R",
        N="long",
        n="string",
        topic="int",
        items=array_schema(record_schema("I", q="int")),
    )
    old_body = write_avro({"n": 1, "items": [{"q": 2}]}, old_schema)
    new_body = write_avro(
        {"N": 3, "n": "x", "topic": 4, "items": [{"q": 5}]}, new_schema
    )
    log_df = messages(
        [
            frame(0, old_body),
            frame(1, new_body),
            None,
            frame(1, new_body),
            frame(1, new_body[:-1]),
        ]
    )
    replay = Replay(log_df.withColumn("installment", F.floor(F.col("msg_offset") / 3)))
    for registry in (make_registry(old_schema), make_registry(old_schema, new_schema)):
        replay.release()
        job = AvroTopicTables(replay.stream(), folder, registry)
        job.catch_up()

    assert collect_fields(job.table("t")) == [
        {
            "n": 1,
            "items": [{"q": 2, "q_int": None}],
            "N_long": None,
            "n_string": None,
            "topic_int": None,
        },
        {
            "n": None,
            "items": [{"q": None, "q_int": 5}],
            "N_long": 3,
            "n_string": "x",
            "topic_int": 4,
        },
    ]
    expected_quarantined = [
        (1, frame(1, new_body), "unknown_schema"),
        (4, frame(1, new_body[:-1]), "bad_body"),
    ]
    assert_same_rows(
        job.quarantine("t").select("msg_offset", "msg_value", "fault"),
        expected_quarantined,
    )
    expected_fields = [
        (0, "n", 1),
        (0, "items[1].q", 2),
        (3, "N", 3),
        (3, "n", None),
        (3, "topic", 4),
        (3, "items[1].q", 5),
    ]
    assert_same_rows(
        job.read().select("msg_offset", "field_path", "long_value"), expected_fields
    )


def test_stores_all_avro_types(folder):
    extra_fields = {"tier": "GOLD", "scores": {"a": [1]}, "token": b"\xffbc", "note": 5}
    user_body = write_avro(
        extra_fields | {"name": "n", "favorite_number": 7, "favorite_color": "c"},
        WIDE_USER_AVRO,
    )
    recursive_schema = record_schema(
        "Link",
        ratio="float",
        nothing="null",
        blanks=array_schema("null"),
        next=["null", "Link"],
    )
    tail_body = bytes(4) + b"\0\0"
    values_by_topic = {
        "wide": frame(0, user_body),
        "chain": frame(1, b"\0\0\0\x3f\4\0\2" + tail_body),
        "bare": frame(2, b"\2x"),
    }
    log_df = messages([b""], "bad")
    for topic, value in values_by_topic.items():
        log_df = log_df.union(messages([value], topic))
    replay = Replay(log_df.withColumn("installment", F.lit(0)))
    job = AvroTopicTables(
        replay.stream(),
        folder,
        make_registry(WIDE_USER_AVRO, recursive_schema, "string"),
    )
    values_by_path = dict(
        collect_rows(
            replay.feed(job).select(
                "field_path", F.concat_ws("", "long_value", "text_value")
            )
        )
    )

    (stored,) = collect_fields(job.table("wide"))
    assert stored == stored | extra_fields | {
        "scores": [{"key": "a", "value": [1]}],
        "note": {"string": None, "long": 5},
    }
    assert collect_fields(job.table("chain")) == [
        {"ratio": 0.5, "nothing": None, "blanks": b"\4\0", "next": tail_body}
    ]
    assert collect_fields(job.table("bare")) == [{"value": "x"}]
    assert job.table("bad").count() == 0 and collect_rows(
        job.quarantine("bad").select("fault")
    ) == [("short_frame",)]
    assert (
        values_by_path["scores.a[1]"],
        values_by_path["token"],
        values_by_path["note"],
    ) == ("1", "FF6263", "5")
