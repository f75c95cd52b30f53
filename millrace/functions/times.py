"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import floor_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark time windows."""
    return f"{to_micros(duration)} microseconds"


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of length ``duration`` between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of period ``index``, as numbered by :func:`period_index`."""
    return F.timestamp_micros(index.cast("long") * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def is_older(timestamp: str, max_age: timedelta | None) -> Column:
    """Return whether ``timestamp`` is older than ``max_age``. Always false if ``max_age`` is None."""
    return (
        F.lit(False)
        if max_age is None
        else micros_between(timestamp, F.current_timestamp()) > to_micros(max_age)
    )
