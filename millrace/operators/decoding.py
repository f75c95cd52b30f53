"""Decoding message values into typed records, and what to do with those that do not decode.

Every decoder keeps its input's columns and adds two: ``record``, and ``fault`` with the reason why there
is no record. A null value is a delete marker and has neither. All decoders work on streams.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import avro, schemas
from millrace.errors import SchemaError, SettingsError
from millrace.functions.avro_columns import ColumnLayout
from millrace.functions.avro_decode import column_type, decode_avro, is_decodable_avro
from millrace.functions.avro_schema import AvroType
from millrace.functions.common import among, computed_once
from millrace.functions.envelope import position_label
from millrace.functions.framing import FRAME_BYTES, frame_body, frame_schema_id
from millrace.functions.json_decode import (
    decode_json,
    decode_required_json,
    is_decodable_json,
)
from millrace.operators.sizing import spread
from millrace.sources.registry import SchemaRegistry
from millrace.sources.settings_tables import TopicFormats

BAD_JSON = "bad_json"
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
INCOMPATIBLE = "incompatible"
BAD_BODY = "bad_body"

PASSED = "passed"
QUARANTINED = "quarantined"

ErrorPolicy = Literal["fail", "skip", "quarantine"]

# The schema by which the values of each framed Avro format are read.
FRAMED_READERS = {"user_framed": avro.USER, "order_framed": avro.ORDER}


def decode_json_values(
    messages: DataFrame,
    schema: StructType,
    value: str = "msg_value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decodes JSON records whose fields are all optional, such as orders, or only the fields to ``keep``."""
    decoded = spread(messages).withColumn(
        "record", computed_once(_json_record(schema, value, tuple(keep)))
    )
    return decoded.withColumn(
        "fault", F.when(F.col(value).isNotNull() & F.col("record").isNull(), BAD_JSON)
    )


def decode_json_users(messages: DataFrame) -> DataFrame:
    """Decodes JSON users. The fault names the first field that is missing or mistyped."""
    decoded = F.when(F.col("msg_value").isNotNull(), _json_user())
    return messages.select("*", F.inline(F.array(decoded)))


def decode_bare_avro(
    messages: DataFrame, writer: AvroType, reader: AvroType | None = None
) -> DataFrame:
    """Decodes Avro bodies that were all written under one schema, optionally into another's shape."""
    reader = reader or writer
    if not reader.reads(writer):
        raise SchemaError(
            f"{reader.full_name} cannot read what {writer.full_name} writes"
        )
    record = decode_avro(F.col("msg_value"), F.lit(0), {0: writer}, reader)
    decoded = messages.withColumn("record", computed_once(record))
    return decoded.withColumn(
        "fault",
        F.when(F.col("msg_value").isNotNull() & F.col("record").isNull(), BAD_BODY),
    )


def decode_framed_avro(
    messages: DataFrame, registry: SchemaRegistry, reader: AvroType
) -> DataFrame:
    """Decodes values that each name their writer's schema, in one scan. Also adds ``schema_id``."""
    return _decode_frames(
        messages, registry.ids(), registry.readable_by(reader), reader
    )


def decode_as_written(messages: DataFrame, layout: ColumnLayout) -> DataFrame:
    """Like :func:`decode_framed_avro`, with every field of each writer. Only the schemas of ``layout`` are known."""
    return _decode_frames(messages, layout.writers, layout.writers, layout.record)


def check_formats(
    log: DataFrame, topic_configs: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Adds each message's ``fault`` under its topic's value format. Other formats and topics pass.

    The Avro topics are scanned apart from all others, so that only their messages go through Python, where one pass
    validates all their formats without building a record.
    """
    formats = TopicFormats(topic_configs)

    def checked(messages: DataFrame, faults: dict[str, Column]) -> DataFrame:
        fault = F.when(F.col("msg_value").isNull(), F.lit(None))
        for name, found in faults.items():
            fault = fault.when(formats.among(name), found)
        return messages.withColumn("fault", computed_once(fault)).select(
            *log.columns, "fault"
        )

    avro_faults = {"user_bare": F.when(~F.col("is_whole"), BAD_BODY)} | {
        name: _frame_fault(
            F.col("is_whole"), registry.ids(), registry.readable_by(reader)
        )
        for name, reader in FRAMED_READERS.items()
    }
    json_faults = {
        "order_json": _json_fault(schemas.ORDER),
        "event_json": _json_fault(schemas.ORDER_EVENT),
        "user_json": F.when(_json_user()["fault"].isNotNull(), BAD_JSON),
    }
    is_avro = formats.among(*avro_faults)
    tagged = log.where(is_avro).withColumn(
        "schema_id", frame_schema_id(F.col("msg_value"))
    )
    validated = tagged.withColumn("is_whole", _has_whole_body(formats, registry))
    return checked(validated, avro_faults).unionByName(
        checked(spread(log.where(~is_avro)), json_faults)
    )


def apply_error_policy(decoded: DataFrame, policy: ErrorPolicy) -> DataFrame:
    """Deals with the rows that have a ``fault``.

    ``fail`` stops the job and names the position, ``skip`` drops them, and ``quarantine`` keeps all rows
    and adds an ``outcome`` column, so that one write can put the two kinds into separate folders.
    """
    is_good = F.col("fault").isNull()
    match policy:
        case "fail":
            stop = F.raise_error(F.concat("fault", F.lit(" at "), position_label()))
            return decoded.where(F.when(is_good, True).otherwise(stop))
        case "skip":
            return decoded.where(is_good)
        case "quarantine":
            return decoded.withColumn(
                "outcome", F.when(is_good, PASSED).otherwise(QUARANTINED)
            )
    raise SettingsError(
        f"unknown error policy {policy!r}; use fail, skip or quarantine"
    )


def decode_status(valid: str = "valid", bad: str = "bad") -> Column:
    """A decoded row as one word: ``valid``, ``bad``, or "deleted" for a delete marker."""
    return (
        F.when(F.col("fault").isNotNull(), bad)
        .when(F.col("record").isNull(), "deleted")
        .otherwise(valid)
    )


def identified_orders(decoded: DataFrame) -> DataFrame:
    """The valid orders or events that have an order id, as flat rows beside their position and time."""
    return decoded.where(F.col("record.order_id") != "").select(
        *schemas.POSITION, "created_at", "record.*"
    )


@cache
def _json_record(schema: StructType, value: str, keep: tuple[str, ...]) -> Column:
    return decode_json(F.col(value), schema, keep)


@cache
def _json_fault(schema: StructType) -> Column:
    return F.when(~is_decodable_json(F.col("msg_value"), schema), BAD_JSON)


@cache
def _json_user() -> Column:
    return decode_required_json(F.col("msg_value"), schemas.USER)


def _decode_frames(
    messages: DataFrame,
    known_ids: Iterable[int],
    writers: dict[int, AvroType],
    reader: AvroType,
) -> DataFrame:
    value = F.col("msg_value")
    no_record = F.lit(None).cast(column_type(reader))
    record = (
        decode_avro(frame_body(value), F.col("schema_id"), writers, reader)
        if writers
        else no_record
    )
    decoded = messages.withColumn("schema_id", frame_schema_id(value)).withColumn(
        "record", computed_once(record)
    )
    return decoded.withColumn(
        "fault", _frame_fault(F.col("record").isNotNull(), known_ids, writers)
    )


def _has_whole_body(formats: TopicFormats, registry: SchemaRegistry) -> Column:
    """Each pair of writer and reader is numbered by its format, above the 32 bits of a schema id, and by that id."""
    value = F.col("msg_value")
    is_bare = formats.among("user_bare")
    pairs = {0: (avro.USER, avro.USER)}
    pair_id = F.when(is_bare, 0)
    for number, (name, reader) in enumerate(FRAMED_READERS.items(), 1):
        pairs |= {
            (number << 32) + known: (writer, reader)
            for known, writer in registry.readable_by(reader).items()
        }
        pair_id = pair_id.when(formats.among(name), (number << 32) + F.col("schema_id"))
    return is_decodable_avro(
        F.when(is_bare, value).otherwise(frame_body(value)), pair_id, pairs
    )


def _frame_fault(
    is_whole: Column, known_ids: Iterable[int], readable_ids: Iterable[int]
) -> Column:
    return (
        F.when(F.col("msg_value").isNull(), F.lit(None))
        .when(F.octet_length("msg_value") < FRAME_BYTES, SHORT_FRAME)
        .when(F.col("schema_id").isNull(), BAD_MAGIC)
        .when(~among("schema_id", known_ids), UNKNOWN_SCHEMA)
        .when(~among("schema_id", readable_ids), INCOMPATIBLE)
        .when(~is_whole, BAD_BODY)
    )
