"""Reports on schema usage in stored messages and the impact of changing the reader schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.avro_schema import fingerprint, full_name
from millrace.functions.framing import frame_schema_id
from millrace.schemas import BOOLEAN, INT, LONG, STRING, struct_of
from millrace.sources.registry import VALUE_SUFFIX, SchemaRegistry, SchemaVersion
from millrace.sources.settings_tables import is_configured_topic, create_literal_table

FRAMED_FORMATS = ("user_framed", "order_framed")

_SCHEMA_INFO_SCHEMA = struct_of(
    schema_id=LONG,
    subject=STRING,
    schema_version=INT,
    full_name=STRING,
    fingerprint=STRING,
)
_COMPATIBILITY_SCHEMA = struct_of(
    subject=STRING,
    schema_id=LONG,
    reader_version=INT,
    writer_version=INT,
    compatible=BOOLEAN,
)


def usage_report(
    log: DataFrame, topic_configs: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Count messages per framed topic and schema ID, adding the name and fingerprint of registered schemas."""
    schema_info_rows = [
        (schema_id, subject, version, full_name(schema_json), fingerprint(schema_json))
        for schema_id, subject, version, schema_json in registry.versions
    ]
    framed_topics = topic_configs.where(F.col("value_format").isin(*FRAMED_FORMATS))
    counts = _frame_counts(log.where(is_configured_topic(framed_topics)))
    enriched = counts.join(
        create_literal_table(log.sparkSession, schema_info_rows, _SCHEMA_INFO_SCHEMA),
        "schema_id",
        "left",
    )
    return enriched.select(*counts.columns, *_SCHEMA_INFO_SCHEMA.names[1:])


def change_impact_report(log: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Count the unreadable stored messages for each pair of reader and writer versions of a subject."""
    schemas = registry.schemas

    def is_compatible(reader: SchemaVersion, writer: SchemaVersion) -> bool:
        are_valid = reader.schema_id in schemas and writer.schema_id in schemas
        return are_valid and schemas[reader.schema_id].reads(schemas[writer.schema_id])

    compatibility_rows = [
        (
            subject,
            writer.schema_id,
            reader.schema_version,
            writer.schema_version,
            is_compatible(reader, writer),
        )
        for subject, versions in registry.by_subject().items()
        for reader in versions
        for writer in versions
    ]
    registered = log.where(
        F.col("topic").isin(
            [name.removesuffix(VALUE_SUFFIX) for name in registry.by_subject()]
        )
    )
    counts = _frame_counts(registered).withColumn(
        "subject", F.concat("topic", F.lit(VALUE_SUFFIX))
    )
    return (
        create_literal_table(
            log.sparkSession, compatibility_rows, _COMPATIBILITY_SCHEMA
        )
        .join(counts, ["subject", "schema_id"], "left")
        .select("subject", "reader_version", "writer_version", "compatible", "messages")
        .fillna(0, "messages")
        .withColumn(
            "unreadable", F.when(F.col("compatible"), 0).otherwise(F.col("messages"))
        )
    )


def _frame_counts(log: DataFrame) -> DataFrame:
    return (
        log.select(
            "topic",
            "created_at",
            frame_schema_id(F.col("msg_value")).alias("schema_id"),
        )
        .where(F.col("schema_id").isNotNull())
        .groupBy("topic", "schema_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
