"""Shared column expression helpers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that Catalyst cannot inline it into downstream filters and joins.

    The result is a generator expression, so it must be a top-level column in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def is_non_empty(value: Column | str) -> Column:
    """Return whether a string or binary value is neither null nor empty. The result is never null."""
    return byte_count(value) > 0


def byte_count(value: Column | str) -> Column:
    """Return the byte length of a string or binary value, or 0 for null."""
    return F.coalesce(F.octet_length(value), F.lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def midpoint(low: Column, high: Column) -> Column:
    """Return the floor of the mean of two integers, without overflow."""
    return low.bitwiseAND(high) + F.shiftright(low.bitwiseXOR(high), 1)


def among(column_name: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` filter for thousands of integers with one JVM call instead of one per value."""
    in_list = ",".join(str(int(number)) for number in values)
    return F.expr(f"`{column_name}` IN ({in_list})") if in_list else F.lit(False)


def to_little_endian(number: Column, width: int) -> Column:
    """Encode a long as ``width`` little-endian bytes. All higher bits must be zero."""
    return F.unhex(F.rpad(F.reverse(F.hex(let(number, _swap_nibbles))), 2 * width, "0"))


def from_little_endian(data: Column) -> Column:
    """Decode up to seven little-endian bytes as an unsigned long."""
    return let(F.conv(F.reverse(F.hex(data)), 16, 10).cast("long"), _swap_nibbles)


def _swap_nibbles(number: Column) -> Column:
    """Swap the nibbles of each byte, to cancel the swap caused by reversing a hex string."""
    mask = 0x0F0F0F0F0F0F0F0F
    return F.shiftleft(number.bitwiseAND(mask), 4).bitwiseOR(
        F.shiftright(number, 4).bitwiseAND(mask)
    )
