"""First come, first served stock allocation with no partial fills.

Each decision can depend on all earlier ones, but most orders can be decided in parallel by two rules:

* An order is guaranteed to be filled if enough stock remains even after filling every earlier pending order.
* An order is guaranteed to be rejected if it needs more stock than remains after the filled orders.

An order that meets the first rule leaves enough stock for all earlier orders, so its units can be deducted out of
sequence. The remaining orders are close to the point where one of their products runs out. They interact only
through *scarce* products, whose demand exceeds the stock, so they can be partitioned into independent queues, one
per connected component of scarce products. The queues are processed in parallel, each up to a bounded number of
claims, and the rules are reapplied until every order is decided.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.limits import SERIAL_CLAIMS, get_shuffle_partitions
from millrace.operators.components import connected_components
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import with_row_number
from millrace.operators.orders import REJECTED
from millrace.operators.stock import CONFIRMED, with_stock_position
from millrace.sources.storage import materialize

_CLAIM_COLUMNS = ("order_seq", "product_id", "units")
_PASS_SHRINK_THRESHOLD = 0.8


class AllocationResult(NamedTuple):
    orders: DataFrame
    stock_left: DataFrame


def allocate(claims: DataFrame, stock: DataFrame) -> AllocationResult:
    """Allocate stock by ``order_seq``, returning each order's ``status`` and ``units_taken`` and the stock left."""
    claims = materialize(claims)
    pending: DataFrame | None = claims.select(*_CLAIM_COLUMNS)
    filled = []
    limit = SERIAL_CLAIMS.of(claims.sparkSession)
    previous_count = math.inf
    while pending is not None:
        guaranteed, uncertain = _split_guaranteed_claims(pending, stock)
        filled.append(guaranteed)
        stock = materialize(_deduct_claims(stock, guaranteed))
        feasible = materialize(_filter_feasible_claims(uncertain, stock))
        remaining_count = feasible.count()
        if limit < remaining_count <= _PASS_SHRINK_THRESHOLD * previous_count:
            pending = feasible.select(*_CLAIM_COLUMNS)
        else:
            queues = assign_queues(feasible)
            earliest, pending = (
                _split_earliest_claims(queues, limit)
                if remaining_count > limit
                else (queues, None)
            )
            filled.append(materialize(allocate_per_queue(earliest)))
            stock = _deduct_claims(stock, filled[-1])
        previous_count = remaining_count

    allocated = reduce(DataFrame.unionByName, filled).withColumnRenamed(
        "units", "taken"
    )
    orders = (
        claims.unionByName(allocated, allowMissingColumns=True)
        .groupBy("order_seq")
        .agg(F.max("order_id").alias("order_id"), F.sum("taken").alias("taken"))
        .select(
            "order_id",
            "order_seq",
            F.when(F.col("taken").isNull(), REJECTED)
            .otherwise(CONFIRMED)
            .alias("status"),
            F.coalesce("taken", F.lit(0)).cast("long").alias("units_taken"),
        )
    )
    return AllocationResult(orders, stock)


def assign_queues(claims: DataFrame) -> DataFrame:
    """Add ``queue`` to claims, which must have ``stock_units``. An order with no scarce products gets its own queue."""
    demand = claims.groupBy("product_id").agg(
        (F.sum("units") > F.max("stock_units")).alias("is_scarce")
    )
    scarce = demand.where("is_scarce").select(
        "product_id", F.xxhash64("product_id").alias("scarce")
    )
    min_scarce_id = F.min("scarce").over(Window.partitionBy("order_seq"))
    tagged = materialize(
        lookup_join(claims, scarce, ["product_id"], "left").withColumn(
            "id", min_scarce_id
        )
    )
    components = connected_components(
        tagged.where("scarce != id").select("id", F.col("scarce").alias("root"))
    )
    queue = F.coalesce("root", "id", F.xxhash64("order_seq"))
    return lookup_join(tagged, components, ["id"], "left").select(
        *claims.columns, queue.alias("queue")
    )


def allocate_per_queue(claims: DataFrame) -> DataFrame:
    """Process each queue's orders sequentially and return the claims of the filled orders."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_queue, stock_left = None, {}
        for batch in batches:
            is_filled = []
            for queue, order_claims in zip(
                batch["queue"].to_pylist(), batch["needs"].to_pylist(), strict=True
            ):
                if queue != current_queue:
                    current_queue, stock_left = queue, {}
                stock_after = {
                    c["product_id"]: stock_left.get(c["product_id"], c["stock_units"])
                    - c["units"]
                    for c in order_claims
                }
                is_filled.append(min(stock_after.values()) >= 0)
                if is_filled[-1]:
                    stock_left.update(stock_after)
            yield batch.filter(pa.array(is_filled, pa.bool_()))

    order_claims = F.collect_list(F.struct("product_id", "units", "stock_units")).alias(
        "needs"
    )
    orders = (
        claims.repartition(get_shuffle_partitions(claims.sparkSession), "queue")
        .groupBy("queue", "order_seq")
        .agg(order_claims)
    )
    sorted_orders = orders.sortWithinPartitions("queue", "order_seq")
    return (
        sorted_orders.mapInArrow(allocate_partition, orders.schema)
        .select("order_seq", F.inline("needs"))
        .select(*_CLAIM_COLUMNS)
    )


def _split_guaranteed_claims(
    claims: DataFrame, stock: DataFrame
) -> tuple[DataFrame, DataFrame]:
    is_guaranteed = F.bool_and(F.col("claimed_units") <= F.col("stock_units")).over(
        Window.partitionBy("order_seq")
    )
    flagged = materialize(
        with_stock_position(claims, stock).select(
            *_CLAIM_COLUMNS, is_guaranteed.alias("fits")
        )
    )
    return flagged.where("fits").drop("fits"), flagged.where("NOT fits").drop("fits")


def _filter_feasible_claims(claims: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the claims of orders that could be filled if processed first, with ``stock_units`` added."""
    with_stock = lookup_join(claims, stock, ["product_id"], "left").fillna(
        0, "stock_units"
    )
    is_feasible = F.bool_and(F.col("units") <= F.col("stock_units")).over(
        Window.partitionBy("order_seq")
    )
    return (
        with_stock.withColumn("possible", is_feasible)
        .where("possible")
        .drop("possible")
    )


def _split_earliest_claims(
    claims: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into whole orders starting within their queue's first ``limit`` claims, and the rest (None if empty)."""
    numbered = materialize(
        with_row_number(materialize(claims), ["queue"], ["order_seq"], "place")
    )
    is_early = F.min("place").over(Window.partitionBy("order_seq")) < limit
    flagged = materialize(numbered.withColumn("is_early", is_early))
    deferred = flagged.where("NOT is_early").select(*_CLAIM_COLUMNS)
    return flagged.where("is_early"), None if deferred.isEmpty() else deferred


def _deduct_claims(stock: DataFrame, claims: DataFrame) -> DataFrame:
    deltas = claims.where(F.col("units") > 0).select(
        "product_id", (-F.col("units")).cast("long").alias("stock_units")
    )
    return (
        stock.unionByName(deltas)
        .groupBy("product_id")
        .agg(F.sum("stock_units").alias("stock_units"))
    )
