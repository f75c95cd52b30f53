"""Reconcile order events with the orders they refer to.

An order's *chain* is its lifecycle: the order message, an "ordered" event with the same items, and one terminal event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import salted_join
from millrace.operators.orders import COMPLETED, ORDERED, REJECTED
from millrace.sources.storage import materialize


def audit_chains(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Audit ``valid_events`` against ``valid_orders``, counting the affected ``events`` per order and finding.

    * ``no_order``: any event for an id that has no order message.
    * ``items_differ``: an "ordered" event whose items match none of the id's order messages.
    * ``not_ordered``: a "completed" event for an id that has no "ordered" event.
    * ``out_of_order``: a "completed" event whose partition has "ordered" events for the id, all at higher offsets.
    * ``both_ends``: a "completed" event for an id that also has a "rejected" event.

    An order is not flagged for being unfinished. Messages are pre-aggregated by id and item digest before the
    shuffle, so no single task receives all the messages of a hot key.
    """
    status = F.col("status")
    order_digests = orders.select("order_id", _items_digest().alias("items"))
    event_digests = events.withColumn(
        "items", F.when(status == ORDERED, _items_digest())
    )
    messages = event_digests.select(
        "order_id", "items", "status", "partition_no", "msg_offset"
    )
    messages = materialize(
        messages.unionByName(order_digests, allowMissingColumns=True)
    )

    counts = {
        "orders": F.count_if(status.isNull()),
        "events": F.count(status),
        **{name: F.count_if(status == name) for name in (ORDERED, COMPLETED, REJECTED)},
    }
    per_digest = messages.groupBy("order_id", "items").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    unmatched = F.sum(F.when(F.col("orders") == 0, F.col(ORDERED))).alias("unmatched")
    per_order = per_digest.groupBy("order_id").agg(
        unmatched, *[F.sum(name).alias(name) for name in counts]
    )
    findings = {
        "no_order": F.when(F.col("orders") == 0, F.col("events")),
        "items_differ": F.when(F.col("orders") > 0, F.col("unmatched")),
        "not_ordered": F.when(F.col(ORDERED) == 0, F.col(COMPLETED)),
        "both_ends": F.when(F.col(REJECTED) > 0, F.col(COMPLETED)),
    }
    unpivoted = per_order.withColumns(findings).unpivot(
        "order_id", list(findings), "finding", "events"
    )
    return unpivoted.where(F.col("events") > 0).union(_premature_completions(messages))


def _premature_completions(messages: DataFrame) -> DataFrame:
    status = F.col("status")
    join_keys = ["order_id", "partition_no"]
    first_ordered = (
        messages.where(status == ORDERED)
        .groupBy(*join_keys)
        .agg(F.min("msg_offset").alias("first"))
    )
    premature = salted_join(
        messages.where(status == COMPLETED), first_ordered, join_keys
    ).where("msg_offset < first")
    return premature.groupBy("order_id", F.lit("out_of_order").alias("finding")).count()


def _items_digest() -> Column:
    """Return the SHA-256 of the decoded items in array order. Adding 0.0 normalizes a price of -0.0 to 0.0."""
    items = F.transform(
        "items", lambda item: item.withField("price", item["price"] + 0.0)
    )
    return F.unhex(F.sha2(F.to_json(items), 256))
