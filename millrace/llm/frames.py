"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.llm.ragged import Ragged

# Vectorized code uses dozens of bytes of memory per byte of text, so Arrow batches are processed in smaller chunks.
CHUNK_BYTES = 1 << 20

_INPUT_STRUCT_COLUMN = "_input"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already configured. Spark's 64 MB default exhausts task memory."""
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, 4_000_000)
    return df


def to_utf8_bytes(text_col: str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(
        F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    ).cast("binary")


def iter_chunks(column: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[Ragged]:
    """Yield the rows in order, in chunks of at most ``chunk_size`` values. An oversized row gets its own chunk."""
    rows, start = Ragged.from_arrow(column), 0
    while start < len(rows):
        stop = max(
            start + 1,
            np.searchsorted(rows.offsets, rows.offsets[start] + chunk_size, "right")
            - 1,
        )
        yield rows.slice(start, stop)
        start = stop


def pack_input_columns(
    df: DataFrame, keep: Sequence[Column | str] = ("*",), /, **columns: Column
) -> DataFrame:
    """Pack the ``keep`` columns into one struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(
        F.struct(*keep).alias(_INPUT_STRUCT_COLUMN),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_input_columns(
    df: DataFrame, /, *result_cols: str, **overrides: Column
) -> DataFrame:
    """Restore the columns packed by :func:`pack_input_columns`, apply ``overrides`` and append ``result_cols``.

    Result columns replace input columns of the same name.
    """
    replaced_names = {name.lower() for name in result_cols}
    input_cols = [
        name
        for name in df.schema[_INPUT_STRUCT_COLUMN].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[
            overrides.get(name, F.col(_INPUT_STRUCT_COLUMN)[name]).alias(name)
            for name in input_cols
        ],
        *result_cols,
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[Ragged], Sequence],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to chunks of the binary or array column ``source``.

    ``compute`` must return one array per output column. There is no shuffle, and only ``source`` leaves the JVM.
    """
    schema = DataType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                results = zip(compute(chunk), arrow_fields, strict=True)
                arrays = [
                    pa.array(values).cast(field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from re-evaluating it in a later filter.
    result_struct = F.arrow_udf(process_batches, schema).asNondeterministic()(source)
    temp_col = f"computed_{uuid.uuid4().hex}"
    result_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        limit_arrow_batch_size(df)
        .withColumn(temp_col, result_struct)
        .drop(*result_cols)
        .withColumns(result_cols)
        .drop(temp_col)
    )


def count_words(
    docs: DataFrame, text_col: str, tokenize: Callable[[Ragged], Ragged]
) -> DataFrame:
    """Return each ``word`` (binary) and its total ``count``, pre-aggregated per chunk and task before the shuffle."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch[0]):
                yield pa.record_batch(
                    tokenize(texts).to_bytes().value_counts().flatten(),
                    ["word", "count"],
                )

    partial_counts = (
        limit_arrow_batch_size(docs)
        .select(to_utf8_bytes(text_col).alias("text"))
        .mapInArrow(count_per_chunk, "word binary, count long")
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def collect_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows of ``word_counts``, ordered by ``count`` descending and then by ``word``.

    A histogram gives the cutoff count, so only the words tied at the cutoff need to be ranked.
    """
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .take(limit + 1)
    )
    cumulative = zip(histogram, accumulate(row.words for row in histogram), strict=True)
    cutoff = next(
        (row["count"] for row, running_total in cumulative if running_total > limit), 0
    )
    top_words = word_counts.where(F.col("count") > cutoff).toArrow()
    if cutoff and len(top_words) < limit:
        tied_words = (
            word_counts.where(F.col("count") == cutoff)
            .orderBy("word")
            .limit(limit - len(top_words))
        )
        top_words = pa.concat_tables([top_words, tied_words.toArrow()])
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def bounded_sample(df: DataFrame, key: str, limit: int, row_count: int) -> DataFrame:
    """Sample the ``limit`` rows with the smallest ``key`` hashes, pre-filtering hashes far above the expected cutoff."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    return (
        df.where(hash_fraction * row_count < 2 * limit + 100)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )
