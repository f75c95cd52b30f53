"""Helpers for small settings tables, such as topic configs and schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.errors import SettingsError

MAX_SETTINGS_ROWS = 100_000


def load_settings_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a settings table to the driver. Raise rather than truncate if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise SettingsError(
            f"more than {MAX_SETTINGS_ROWS} {description}; pass only those that the job needs"
        )
    return rows


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a settings DataFrame. Arrow embeds the rows in the plan; a list would go through Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_configured_topic(topic_configs: DataFrame) -> Column:
    """Return a predicate matching configured topics. Unlike a join, it is pushed down to the scan."""
    return F.col("topic").isin(
        [
            row.topic
            for row in load_settings_rows(topic_configs.select("topic"), "topics")
        ]
    )


class TopicFormats:
    """The value format of each configured topic."""

    def __init__(self, topic_configs: DataFrame):
        self._formats = dict(
            load_settings_rows(topic_configs.select("topic", "value_format"), "topics")
        )

    def among(self, *formats: str) -> Column:
        """Return a predicate matching topics that use one of ``formats``. It is pushed down to the scan."""
        return F.col("topic").isin(
            [
                topic
                for topic, value_format in self._formats.items()
                if value_format in formats
            ]
        )
