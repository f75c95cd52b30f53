"""Helpers for building small input DataFrames in unit tests."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from millrace.schemas import MESSAGE, TABLES, struct_of
from millrace.sources.settings_tables import create_literal_table
from millrace.sources.storage import Folder
from millrace.streaming.job import ForeachBatchJob
from tests.support.compare import collect_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def make_df(schema: StructType | str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a StructType, an input table name or a DDL string."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or DataType.fromDDL(schema)
    return create_literal_table(SparkSession.active(), rows, schema)


def evaluate(
    expression: Callable[[Column], Column], data_type: DataType, values: Iterable
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    input_df = make_df(struct_of(value=data_type), [(value,) for value in values])
    return [
        result
        for (result,) in collect_rows(input_df.select(expression(F.col("value"))))
    ]


def messages(
    values: Iterable[bytes | None],
    topic: str = "t",
    key: bytes | None = None,
    start: int = 0,
) -> DataFrame:
    """Build a DataFrame of messages at consecutive offsets in a single topic partition."""
    return make_df(
        MESSAGE,
        [
            (topic, 0, offset, key, value, None, NOON)
            for offset, value in enumerate(values, start)
        ],
    )


def web_orders(*baskets: dict[str, int], start: int = 0) -> DataFrame:
    """Build a DataFrame with one order per product-to-quantity mapping, using a unit price of 1."""
    rows = [
        (
            seq,
            f"o{seq}",
            "u",
            [(*item, 1.0) for item in basket.items()],
            float(sum(basket.values())),
            NOON,
        )
        for seq, basket in enumerate(baskets, start)
    ]
    return make_df("web_orders", rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


class BatchRecorder(ForeachBatchJob):
    """A streaming job that records the sorted rows of each non-empty micro-batch."""

    caches_batches = False

    def __init__(self, stream: DataFrame, job_dir: Folder):
        super().__init__(stream, job_dir)
        self.batches: list[list[tuple]] = []

    def read(self) -> DataFrame:
        return make_df(self.stream.schema, self.in_batch_order())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if rows := sorted(collect_rows(batch_df)):
            self.batches.append(rows)

    def in_batch_order(self) -> list[tuple]:
        return [row for batch in self.batches for row in batch]
