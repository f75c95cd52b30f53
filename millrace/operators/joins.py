"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from millrace.functions.common import among
from millrace.limits import BROADCAST_BYTES, SPLIT_ROWS, get_shuffle_partitions
from millrace.operators.sizing import estimated_bytes, broadcast_if_small

# Any key outside the top 1000 has under 0.1% of the rows, which a regular shuffle can handle.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_BYTES_PER_SMALL_ROW = 16

_KEY_HASH = "_key_hash"
_SALT = "_salt"


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key. ``how`` is inner, left, semi or anti.

    Uses a broadcast join if the lookup table's measured size is small enough, and :func:`salted_join` otherwise.
    """
    small_lookup = broadcast_if_small(lookup)
    return (
        salted_join(df, lookup, on, how)
        if small_lookup is None
        else df.join(F.broadcast(small_lookup), list(on), how)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size, salting hot keys to spread their rows across tasks.

    Hot keys are those detected by sampling ``df``, plus those matching ``hot_condition``, a predicate on the join keys.
    Streams cannot be sampled, so only the predicate applies; run :func:`hot_key_hashes` on historical data to build it.

    The salt is a row hash rather than a random number, so task retries route each row to the same partition.
    """
    hot_keys = hot_key_hashes(df, on)
    if not hot_keys and hot_condition is None:
        return df.join(lookup, list(on), how)
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    is_hot = among(_KEY_HASH, hot_keys) | F.lit(
        False if hot_condition is None else hot_condition
    )
    row_hash = F.xxhash64(
        *[field.name for field in df.schema if isinstance(field.dataType, AtomicType)]
    )
    salted = df.withColumn(_KEY_HASH, F.xxhash64(*on)).withColumn(
        _SALT,
        F.when(is_hot, F.pmod(row_hash, F.lit(num_salts)).cast("int")).otherwise(0),
    )
    # Hashes are type-dependent, so cast the lookup keys to the types in df before hashing.
    lookup_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    replicated = lookup.withColumn(_KEY_HASH, lookup_hash).withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return (
        salted.drop(_KEY_HASH)
        .join(replicated.drop(_KEY_HASH), [*on, _SALT], how)
        .drop(_SALT)
    )


def prefilter_by_keys(lookup: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``lookup`` to the join keys in ``df`` if that justifies an extra job; otherwise return it unchanged.

    This lets a small batch join to a large table by scanning that table instead of shuffling it.
    """
    if estimated_bytes(lookup) <= max(
        estimated_bytes(df), BROADCAST_BYTES.of(df.sparkSession)
    ):
        return lookup
    keys = broadcast_if_small(df.select(*on).distinct())
    return lookup if keys is None else lookup.join(F.broadcast(keys), list(on), "semi")


def hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key detected by sampling. Misclassification affects only performance."""
    row_threshold = SPLIT_ROWS.of(df.sparkSession)
    if df.isStreaming or estimated_bytes(df) <= row_threshold * _BYTES_PER_SMALL_ROW:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    counts = (
        df.select(F.xxhash64(*on).alias(_KEY_HASH))
        .sample(fraction, seed=0)
        .groupBy(_KEY_HASH)
        .count()
    )
    top_keys = (
        counts.where(F.col("count") > row_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return [row[_KEY_HASH] for row in top_keys]
