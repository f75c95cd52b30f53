"""Replay historical data through streaming jobs in chunks, restarting the job between chunks."""

import math
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from millrace.limits import TRIGGER_BYTES
from millrace.operators.joins import lookup_join
from millrace.operators.sizing import estimated_bytes, ensure_parallelism
from millrace.schemas import PARTITION
from millrace.sources.batch_table import BatchTable
from millrace.sources.storage import create_scratch_folder

_CHUNK_COLUMN = "installment"
_UNLIMITED_FILES = 2**31 - 1


class Resumable(Protocol):
    def catch_up(self) -> None: ...

    def read(self) -> DataFrame: ...


class Replay:
    """Stages rows in chunks by their integer ``installment`` column and publishes one chunk at a time."""

    def __init__(self, df: DataFrame):
        self._inbox = BatchTable(
            create_scratch_folder(df.sparkSession, "replay"),
            df.drop(_CHUNK_COLUMN).schema,
        )
        self._staged = self._inbox.folder.staging()
        ensure_parallelism(df).write.partitionBy(_CHUNK_COLUMN).parquet(
            self._staged.path
        )

    @classmethod
    def in_order_of(cls, df: DataFrame, column: str) -> "Replay":
        """Create a replay chunked into equal-width ranges of a non-null numeric or timestamp column."""
        is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
        value = F.unix_micros(column) if is_timestamp else F.col(column)
        return cls(
            df.withColumn(
                _CHUNK_COLUMN,
                _assign_range_bucket(
                    value, df.agg(_compute_bounds(value)).scalar(), df
                ),
            )
        )

    @classmethod
    def in_offset_order(cls, messages: DataFrame) -> "Replay":
        """Create a replay chunked into equal-width offset ranges within each partition."""
        offset = F.col("msg_offset")
        with_bounds = lookup_join(
            messages,
            messages.groupBy(*PARTITION).agg(_compute_bounds(offset).alias("range")),
            PARTITION,
        )
        return cls(
            with_bounds.select(
                *messages.columns,
                _assign_range_bucket(offset, F.col("range"), messages).alias(
                    _CHUNK_COLUMN
                ),
            )
        )

    def stream(self) -> DataFrame:
        """Return a stream of published and future chunks. A chunk is never split across micro-batches."""
        return self._inbox.stream(_UNLIMITED_FILES)

    def release(self) -> bool:
        """Publish the next chunk. Return False if none remain."""
        prefix = f"{_CHUNK_COLUMN}="
        pending_ids = [
            int(name.removeprefix(prefix))
            for name in self._staged.names()
            if name.startswith(prefix)
        ]
        if pending_ids:
            (self._staged / f"{prefix}{min(pending_ids)}").publish_as(
                self._inbox.batch_folder(min(pending_ids))
            )
        return bool(pending_ids)

    def feed(self, job: Resumable) -> DataFrame:
        """Run ``job`` once per chunk, resuming from its checkpoint each time, and return its output."""
        while self.release():
            job.catch_up()
        return job.read()


def _compute_bounds(value: Column) -> Column:
    lower_bound = F.min(value).cast("decimal(20, 0)")
    return F.struct(
        lower_bound.alias("low"), (F.max(value) - lower_bound + 1).alias("width")
    )


def _assign_range_bucket(value: Column, bounds: Column, df: DataFrame) -> Column:
    """Return the bucket index of ``value``, using enough buckets (at least two) to average ``TRIGGER_BYTES`` each."""
    num_buckets = max(
        2, math.ceil(estimated_bytes(df) / TRIGGER_BYTES.of(df.sparkSession))
    )
    return F.call_function(
        "div", (value - bounds["low"]) * num_buckets, bounds["width"]
    )
