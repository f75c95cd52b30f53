"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for differences in summation order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected_rows), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
