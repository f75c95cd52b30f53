"""Kafka client partitioners as column expressions.

Clients built on librdkafka hash keys with CRC-32, and the Java client uses MurmurHash2. Neither matches
Spark's own hash, so a log partition is always a computed column and never a Spark partition.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty, let, from_little_endian

Partitioner = Callable[[Column, Column], Column]

# MurmurHash2's multiplier, and the seed that the Java client uses.
_MURMUR_MULTIPLIER = 0x5BD1E995
_MURMUR_SEED = 0x9747B28C


def crc32_partition(key: Column, partitions: Column) -> Column:
    return F.pmod(F.crc32(key), partitions).cast("int")


def murmur2_partition(key: Column, partitions: Column) -> Column:
    return murmur2_hash_partition(murmur2(key), partitions)


def murmur2_hash_partition(key_hash: Column, partitions: Column) -> Column:
    """Map a hash to a partition. Like the Java client, clear the sign bit rather than take the absolute value."""
    return F.pmod(key_hash.bitwiseAND(0x7FFFFFFF), partitions).cast("int")


def cyclic_partition(seq: Column, partitions: Column) -> Column:
    """Assign partitions round-robin. Regular gaps in the sequence numbers can cause skew."""
    return F.pmod(seq, partitions).cast("int")


def scattered_partition(seq: Column, partitions: Column) -> Column:
    """Assign partitions by hashing ``seq``. Uniform regardless of gaps, and deterministic across task retries."""
    return F.pmod(F.xxhash64(seq), partitions).cast("int")


def choose_partition(
    key: Column,
    seq: Column,
    partitions: Column,
    key_partitioner: Partitioner = crc32_partition,
    keyless_partitioner: Partitioner = cyclic_partition,
) -> Column:
    """Partition by ``key`` so that equal keys share a partition, or by ``seq`` if the key is null or empty."""
    return F.when(is_non_empty(key), key_partitioner(key, partitions)).otherwise(
        keyless_partitioner(seq, partitions)
    )


def murmur2(key: Column) -> Column:
    """Compute the signed 32-bit MurmurHash2 of the key's bytes.

    The state is an unsigned 32-bit integer stored in a long, so multiplication cannot overflow under ANSI mode.
    """
    key_length = F.octet_length(key)

    def mix_block(state: Column, offset: Column) -> Column:
        word = from_little_endian(F.substring(key, offset + 1, 4))
        mixed = let(
            _murmur_multiply(word), lambda k: _murmur_multiply(_xor_shift(k, 24))
        )
        return (
            F.when(offset + 4 <= key_length, _murmur_multiply(state).bitwiseXOR(mixed))
            .when(offset < key_length, _murmur_multiply(state.bitwiseXOR(word)))
            .otherwise(state)
        )

    def finalize(state: Column) -> Column:
        unsigned_hash = _xor_shift(_murmur_multiply(_xor_shift(state, 13)), 15)
        return F.shiftright(F.shiftleft(unsigned_hash, 32), 32).cast("int")

    block_offsets = F.sequence(F.lit(0), key_length, F.lit(4))
    return F.aggregate(
        block_offsets,
        key_length.cast("long").bitwiseXOR(_MURMUR_SEED),
        mix_block,
        finalize,
    )


def _murmur_multiply(value: Column) -> Column:
    return (value * _MURMUR_MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))
