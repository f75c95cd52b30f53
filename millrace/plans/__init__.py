"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A plan only selects inputs, parameters and output columns; it delegates processing to operators, producers
and streaming jobs. Any files a plan writes go to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (
    consuming,
    formats,
    groups,
    maintenance,
    order_files,
    orders,
    publishing,
    stock,
    traffic,
    users,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    consuming,
    formats,
    groups,
    maintenance,
    order_files,
    orders,
    publishing,
    stock,
    traffic,
    users,
)


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query over the input tables for each plan that can be expressed in SQL."""
    sql_files = [
        path
        for path in files(__name__).joinpath("sql").iterdir()
        if path.name.endswith(".sql")
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }
