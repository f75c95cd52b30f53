"""Decode schema-tagged Avro topics into typed tables without a predefined reader schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import SchemaError
from millrace.functions.avro_columns import FIELD_VALUE_SCHEMA, ColumnLayout
from millrace.functions.avro_decode import to_spark_type
from millrace.functions.common import among
from millrace.functions.framing import frame_schema_id
from millrace.operators.decoding import (
    PASSED,
    QUARANTINED,
    apply_error_policy,
    decode_with_writer_schema,
)
from millrace.schemas import (
    LONG,
    MESSAGE,
    POSITION,
    QUARANTINED_MESSAGE,
    STRING,
    struct_of,
)
from millrace.sources.batch_table import BATCH, Journal
from millrace.sources.registry import SchemaRegistry
from millrace.sources.rolling_table import RollingTable
from millrace.sources.settings_tables import create_literal_table
from millrace.sources.storage import Folder
from millrace.sources.tables import filter_by_topics
from millrace.streaming.job import ForeachBatchJob

_ENVELOPE_SCHEMA = struct_of(QUARANTINED_MESSAGE, schema_id=LONG, outcome=STRING)
_LISTED_VALUES_SCHEMA = struct_of(
    MESSAGE[: len(POSITION)],
    FIELD_VALUE_SCHEMA[:1],
    struct_of(schema_id=LONG),
    FIELD_VALUE_SCHEMA[1:],
)


class AvroTopicTables(ForeachBatchJob):
    """Maintains one table per topic with one row per message, decoded using only its writer schema.

    A table gains columns the first time a message references a schema, following :class:`ColumnLayout`. Existing files
    are not rewritten and return null for new columns. Invalid values are quarantined and tombstones are dropped.
    Each run uses the schemas in the ``registry`` it was created with.
    """

    def __init__(
        self, messages: DataFrame, job_folder: Folder, registry: SchemaRegistry
    ):
        super().__init__(
            messages.select(*MESSAGE.names).dropna(subset="msg_value"), job_folder
        )
        self._registry = registry
        # Schema IDs per topic, in the order their columns were added.
        self._schema_ids = Journal(job_folder / "schemas")

    def topics(self) -> list[str]:
        return sorted(self._schema_ids.latest() or {})

    def table(self, topic: str) -> DataFrame:
        """Return each valid message's position, key, headers, timestamp and ``schema_id``, then its decoded fields."""
        return self._stored(topic, PASSED).drop("msg_value", "fault")

    def quarantine(self, topic: str) -> DataFrame:
        """Return each invalid message unchanged, along with its ``fault``."""
        return self._stored(topic, QUARANTINED).select(*QUARANTINED_MESSAGE.names)

    def read(self) -> DataFrame:
        """Union all tables in long format: one row per non-null primitive, with a path like ``items[2].price``."""
        flattened = create_literal_table(self.home.spark, [], _LISTED_VALUES_SCHEMA)
        for topic in self.topics():
            field_values = F.inline(self._layout(topic).values())
            flattened = flattened.unionByName(
                self.table(topic).select(*POSITION, "schema_id", field_values)
            )
        return flattened

    def process(self, batch: DataFrame, batch_id: int) -> None:
        schema_refs = batch.select(
            "topic", frame_schema_id(F.col("msg_value")).alias("schema_id")
        )
        registered_id = F.when(
            among("schema_id", self._registry.schemas), F.col("schema_id")
        )
        ids_by_topic = dict(
            schema_refs.groupBy("topic").agg(F.collect_set(registered_id)).collect()
        )
        previous_ids = self._schema_ids.latest(before=batch_id) or {}
        merged_ids = {
            topic: list(dict.fromkeys(previous_ids.get(topic, []) + sorted(ids)))
            for topic, ids in ids_by_topic.items()
        }
        # A replayed batch reuses the schemas from its first attempt, even if more have been registered since.
        self._schema_ids.write(previous_ids | merged_ids, batch_id)
        self._schema_ids.keep_newest(2)

        for topic in ids_by_topic:
            layout = self._layout(topic)
            decoded = decode_with_writer_schema(filter_by_topics(batch, topic), layout)
            invalid_value = F.when(F.col("fault").isNotNull(), F.col("msg_value"))
            rows = apply_error_policy(
                decoded.withColumn("msg_value", invalid_value), "quarantine"
            )
            fields = [
                F.col("record")[name].alias(name)
                for name in layout.record.fields_by_name
            ]
            self._table(topic, layout).write(
                rows.select(*_ENVELOPE_SCHEMA.names, *fields), batch_id
            )

    def _layout(self, topic: str) -> ColumnLayout:
        layout = ColumnLayout(reserved=[*_ENVELOPE_SCHEMA.names, BATCH])
        for schema_id in (self._schema_ids.latest() or {}).get(topic, []):
            if schema_id not in self._registry.schemas:
                raise SchemaError(
                    f"the table of topic {topic!r} uses schema {schema_id}, which the registry lacks"
                )
            layout.add(schema_id, self._registry.schemas[schema_id])
        return layout

    def _table(self, topic: str, layout: ColumnLayout) -> RollingTable:
        folder = (self.home / "tables").named(topic)
        return RollingTable(
            folder,
            struct_of(_ENVELOPE_SCHEMA, to_spark_type(layout.record)),
            ["outcome"],
            sort_by=POSITION,
        )

    def _stored(self, topic: str, outcome: str) -> DataFrame:
        return (
            self._table(topic, self._layout(topic))
            .read()
            .where(F.col("outcome") == outcome)
            .drop("outcome")
        )
