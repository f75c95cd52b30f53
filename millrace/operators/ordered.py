"""Running aggregates, row numbers and as-of joins for groups too large for one task.

A log has only a few partitions regardless of its size, so a window per partition would use only a few
tasks. :func:`with_running_aggregates` computes the same result as that window in parallel:

1. Sample the sort keys to find bounds that range-partition the rows into *slices* of similar size.
2. Aggregate the groups that fall on a boundary, per slice. This yields at most two rows per slice, so it is
   safe to accumulate them and broadcast each slice's *carry*: the aggregate of the preceding slices.
3. Shuffle once by slice, evaluate the window within each slice, and combine the result with the carry.

The bounds are constants in the plan, so slice assignment is deterministic across task retries. The input
is scanned up to four times, three of them for only a few columns; materialize it if it is expensive to compute.
An input with a small row count is treated as a single slice and uses a plain window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.common import among, evaluate_once
from millrace.limits import SPLIT_ROWS, get_shuffle_partitions
from millrace.schemas import STRING, struct_of
from millrace.sources.settings_tables import create_literal_table

# These cap the sample (about a million keys) and the broadcast carries. Beyond MAX_SLICES, slices get larger.
MAX_SLICES = 1 << 15
_SAMPLE_KEYS = 1 << 20
_SAMPLE_KEYS_PER_SLICE = 200
_ROWS_PER_LARGE_SLICE = 4_000_000
_SMALL_SLICES_PER_SPLIT = 8

_KEY = "_sort_key"
_GROUP = "_group"
_SLICE = "_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a group. Ignores nulls, and is null if there are no non-null values."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    takes_last: bool = False


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        _to_column(value),
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(_to_column(value), F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(_to_column(value), F.min, F.least)


def last_non_null(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value among the preceding rows."""
    return RunningAggregate(
        _to_column(value),
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        takes_last=True,
    )


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in the group, excluding the current row."""
    row_count = df.count()
    num_slices = _slice_count(df, row_count)
    if num_slices == 1:
        window = _preceding_rows_window(group_by, order, descending)
        return df.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )

    keyed = df.withColumns(
        {_KEY: F.struct(*group_by, *order), _GROUP: F.struct(*group_by)}
    )
    bounds, boundary_hashes = _sample_bounds(keyed, row_count, num_slices, descending)
    boundary_rows = keyed.withColumn("_group_hash", F.xxhash64(_GROUP)).where(
        among("_group_hash", boundary_hashes)
    )
    carries = _compute_slice_carries(
        _with_slice(boundary_rows, bounds, num_slices, descending), aggs, descending
    )

    window = _preceding_rows_window([_SLICE, *group_by], order, descending)
    within_slices = (
        _with_slice(keyed, bounds, num_slices, descending)
        .drop(_KEY, _GROUP)
        .repartitionById(num_slices, _SLICE)
        .withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )
    )
    return (
        within_slices.withColumn(_GROUP, F.struct(*group_by))
        .join(F.broadcast(carries), [_SLICE, _GROUP], "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(_CARRY)[name])
                for name, agg in aggs.items()
            }
        )
        .drop(_SLICE, _GROUP, _CARRY)
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``. Unlike ``row_number``, the result is a 64-bit integer."""
    counted = with_running_aggregates(df, group_by, order, _earlier=total(F.lit(1)))
    return counted.withColumn(name, F.coalesce("_earlier", F.lit(0)) + start).drop(
        "_earlier"
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    join_keys: Sequence[str],
    as_of_col: str,
    *,
    inclusive: bool = True,
    descending: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """For each row of ``df``, aggregate the ``history`` rows with the same join keys up to its ``as_of_col`` value.

    The aggregates read columns that exist only in ``history``. Both sides are unioned and sorted together, so the
    cost scales with the sum of their sizes rather than the product, even if all rows share a single key.
    """

    def tag_side(side_df: DataFrame, is_left: bool) -> DataFrame:
        # The hash is a tiebreaker, so a group whose sort keys are all equal can still be split across slices.
        rank = int(is_left == (inclusive != descending))
        return side_df.withColumns(
            {
                "_is_row": F.lit(is_left),
                "_side": F.lit(rank),
                "_tie": F.hash(*side_df.columns),
            }
        )

    combined = tag_side(df, True).unionByName(
        tag_side(history, False), allowMissingColumns=True
    )
    aggregated = with_running_aggregates(
        combined, join_keys, [as_of_col, "_side", "_tie"], descending=descending, **aggs
    )
    return aggregated.where("_is_row").select(*df.columns, *aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, plus any extra aggregates. Hot keys are pre-aggregated before the shuffle."""
    return _one_per_key(F.min_by, df, keys, order, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, plus any extra aggregates."""
    return _one_per_key(F.max_by, df, keys, order, extra_aggs)


def _one_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row"), *extra_aggs
    )
    return deduplicated.select("*", "_row.*").drop("_row")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _preceding_rows_window(
    group_by: Sequence[str], order: Sequence[str], descending: bool = False
) -> WindowSpec:
    direction = F.desc if descending else F.asc
    return (
        Window.partitionBy(*group_by)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_count(df: DataFrame, row_count: int) -> int:
    """Return 1 if the input fits in a single task; otherwise enough slices to use the shuffle parallelism."""
    split_rows = SPLIT_ROWS.of(df.sparkSession)
    if row_count <= split_rows:
        return 1
    target_slices = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(row_count / _ROWS_PER_LARGE_SLICE),
    )
    return min(
        target_slices, _SMALL_SLICES_PER_SPLIT * row_count // split_rows, MAX_SLICES
    )


def _sample_bounds(
    keyed: DataFrame, row_count: int, num_slices: int, descending: bool
) -> tuple[Column, list[int]]:
    """Return a constant sorted array of ``num_slices - 1`` boundary keys, and the hashes of their groups."""
    fraction = min(
        1.0, min(_SAMPLE_KEYS, num_slices * _SAMPLE_KEYS_PER_SLICE) / row_count
    )
    sample = (
        keyed.select(_KEY)
        .sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list(_KEY)).alias("keys"))
    )
    step = F.array_size("keys") / num_slices
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(num_slices - 1)),
        lambda i: F.get("keys", (i * step).cast("int")),
    )

    def parse_bounds(json_col: Column) -> Column:
        return F.sort_array(
            F.from_json(json_col, ArrayType(keyed.schema[_KEY].dataType)),
            asc=not descending,
        )

    def hash_group(bound: Column) -> Column:
        return F.xxhash64(
            F.struct(*[bound[name] for name in keyed.schema[_GROUP].dataType.names])
        )

    # The JSON round trip may alter a key slightly. Any sorted bounds are valid if the groups are derived from them.
    bounds_json, group_hashes = (
        sample.select(F.to_json(F.array_compact(bounds)).alias("text"))
        .select(
            "text",
            F.array_distinct(F.transform(parse_bounds(F.col("text")), hash_group)),
        )
        .first()
    )
    # Use a scalar subquery: a literal would be inlined in every plan description, hundreds of megabytes at MAX_SLICES.
    bounds_df = create_literal_table(
        keyed.sparkSession, [(bounds_json,)], struct_of(text=STRING)
    )
    return bounds_df.select(parse_bounds(F.col("text"))).scalar(), group_hashes


def _with_slice(
    keyed: DataFrame, bounds: Column, num_slices: int, descending: bool
) -> DataFrame:
    """Assign each row a slice by binary search over the bounds. One projection per step keeps it within codegen."""
    sliced = keyed.withColumn(_SLICE, F.lit(0))
    for bit in reversed(range((num_slices - 1).bit_length())):
        bound = F.get(bounds, F.col(_SLICE) + ((1 << bit) - 1))
        at_or_past_bound = bound >= F.col(_KEY) if descending else bound <= F.col(_KEY)
        sliced = sliced.withColumn(
            _SLICE, F.col(_SLICE) + F.when(at_or_past_bound, 1 << bit).otherwise(0)
        )
    return sliced.withColumn(_SLICE, evaluate_once(F.col(_SLICE)))


def _compute_slice_carries(
    sliced: DataFrame, aggs: dict[str, RunningAggregate], descending: bool
) -> DataFrame:
    def aggregate_slice(agg: RunningAggregate) -> Column:
        if not agg.takes_last:
            return agg.aggregate(agg.value)
        return (F.min_by if descending else F.max_by)(
            agg.value, F.when(agg.value.isNotNull(), F.col(_KEY))
        )

    per_slice = sliced.groupBy(_SLICE, _GROUP).agg(
        *[aggregate_slice(agg).alias(name) for name, agg in aggs.items()]
    )
    window = _preceding_rows_window([_GROUP], [_SLICE])
    carry_cols = [
        agg.aggregate(F.col(name)).over(window).alias(name)
        for name, agg in aggs.items()
    ]
    return per_slice.select(_SLICE, _GROUP, F.struct(*carry_cols).alias(_CARRY))
