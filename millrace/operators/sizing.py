"""Estimate input sizes to decide when to broadcast or repartition."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from millrace.functions.common import byte_count
from millrace.limits import BROADCAST_BYTES, BROADCAST_ROWS

# The optimizer's estimate is based on compressed file sizes, so apply this safety factor before relying on it.
_ESTIMATE_MARGIN = 100

# Maximum number of rows to inline in a plan, since inlined rows slow down every planning phase.
_PLACEHOLDER_ROWS = 2000

_REPARTITION_MIN_BYTES = 1 << 18
_REPARTITION_MAX_BYTES_PER_CORE = 32 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from file sizes without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return ``df`` ready to broadcast, or None if it exceeds the broadcast limits.

    Unless its files are tiny, this runs a job in which each task returns only its row count and size. The first
    task also collects its leading rows. If those cover all of ``df``, they are returned as a local DataFrame to
    avoid recomputing an expensive aggregation.
    """
    spark = df.sparkSession
    max_rows = BROADCAST_ROWS.of(spark)
    max_bytes = BROADCAST_BYTES.of(spark)
    if estimated_bytes(df) * _ESTIMATE_MARGIN <= max_bytes:
        return df
    head_row = F.when(
        F.monotonically_increasing_id() < _PLACEHOLDER_ROWS, F.struct("*")
    )
    row_sizes = df.select(
        sum(map(_estimate_field_bytes, df.schema)).alias("width"), head_row.alias("row")
    )
    stats = row_sizes.agg(
        F.count("*"), F.coalesce(F.sum("width"), F.lit(0)), F.collect_list("row")
    ).toArrow()
    row_count, total_bytes, head_rows = (column[0] for column in stats.columns)
    if row_count.as_py() > max_rows or total_bytes.as_py() > max_bytes:
        return None
    if row_count.as_py() > len(head_rows):
        return df
    return spark.createDataFrame(
        pa.Table.from_struct_array(head_rows.values), df.schema
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use every core, ahead of expensive per-row work.

    Streams and large inputs are returned unchanged; the latter already have enough splits.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _REPARTITION_MIN_BYTES
        <= estimated_bytes(df)
        <= cores * _REPARTITION_MAX_BYTES_PER_CORE
    )
    return df.repartition(cores) if should_repartition else df


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of a field's value in bytes."""
    if isinstance(field.dataType, StringType | BinaryType):
        return byte_count(field.name) + 8
    return (
        F.lit(8)
        if isinstance(field.dataType, AtomicType)
        else byte_count(F.to_json(field.name)) + 8
    )
