import pytest
from pyspark.sql import functions as F

from millrace.operators.allocation import allocate, assign_queues, allocate_per_queue
from millrace.operators.orders import valid_events
from millrace.operators.stock import (
    check_orders,
    order_claims,
    remaining_stock,
    find_stockouts,
)
from millrace.plans.stock import shop_order_flow, stream_sold_out_alerts
from tests.support.builders import (
    NOON,
    make_df,
    largest_task_share,
    messages,
    web_orders,
)
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import write_tables


def make_claims_df(*baskets: dict[str, int]):
    return order_claims(
        web_orders(*baskets).select("order_id", "order_seq", "order_items")
    )


def make_stock_df(**units: int):
    return make_df("product_id string, stock_units long", units.items())


def collect_statuses(orders_df) -> list[str]:
    return [row.status for row in orders_df.orderBy("order_seq").collect()]


def test_backorders_reserve_stock_but_rejected_orders_do_not(spark):
    claims_df = make_claims_df({"a": 3}, {"a": 3}, {"a": 2}, {})
    stock_df = make_stock_df(a=5)
    assert collect_statuses(check_orders(claims_df, stock_df)) == [
        "confirmed",
        "backordered",
        "backordered",
        "confirmed",
    ]
    assert collect_statuses(allocate(claims_df, stock_df).orders) == [
        "confirmed",
        "rejected",
        "confirmed",
        "confirmed",
    ]


def test_quantity_overflow_does_not_fail_stock_operators(spark):
    max_long = 2**63 - 1
    claims_df = make_claims_df(
        {"a": 1}, {"a": max_long, "b": max_long}, {"a": max_long}, {"a": 1}
    )
    stock_df = make_stock_df(a=5)
    assert collect_statuses(check_orders(claims_df, stock_df)) == [
        "confirmed",
        "backordered",
        "backordered",
        "backordered",
    ]
    assert collect_statuses(allocate(claims_df, stock_df).orders) == [
        "confirmed",
        "rejected",
        "rejected",
        "confirmed",
    ]
    alerts_df = find_stockouts(claims_df, stock_df).select(
        "product_id", "order_seq", "claimed_units"
    )
    assert_same_rows(alerts_df, [("a", 1, None), ("b", 1, max_long)])


@pytest.mark.parametrize(
    "sequence", [(1, 2, 9), (1, 8, 9)], ids=["within a batch", "across the restart"]
)
def test_quantity_overflow_does_not_fail_streams(spark, tmp_path, sequence):
    quantities = zip(sequence, (1, 2**63 - 1, 1), strict=True)
    orders = [
        (seq, f"o{n}", "u", [("a", units, 1.0)], 1.0, NOON)
        for n, (seq, units) in enumerate(quantities)
    ]
    folder = write_tables(
        tmp_path, {"web_orders": orders, "stock_lots": [(1, "a", None, 1)]}
    )
    assert_same_rows(
        stream_sold_out_alerts(spark, folder), [("a", 1, 1, 1, "o0", NOON)]
    )
    backordered = [("order", order_id, "backordered", 0) for order_id in ("o1", "o2")]
    expected = [
        ("order", "o0", "confirmed", 1),
        *backordered,
        ("product", "a", None, 0),
    ]
    assert_same_rows(shop_order_flow(spark, folder), expected)


def test_independent_allocation_queues_are_distributed_across_tasks(spark):
    baskets = [
        {f"left{n}": 2, f"right{n}": 1, "plentiful": 1}
        for n in range(40)
        for _ in range(2)
    ]
    baskets += [{f"right{n}": 2} for n in range(40)]
    claims_df = make_claims_df(*baskets).withColumn(
        "stock_units", F.when(F.col("product_id") == "plentiful", 99).otherwise(3)
    )
    queues_df = assign_queues(claims_df)
    assert queues_df.select("queue").distinct().count() == 40
    assert {row.order_seq for row in allocate_per_queue(queues_df).collect()} == {
        *range(0, 80, 2),
        *range(80, 120),
    }
    assert largest_task_share(allocate_per_queue(queues_df)) < 0.5


def test_allocation_resolves_chain_of_dependent_orders(spark, tiny_limits):
    claims_df = make_claims_df(*({f"p{n}": 1, f"p{n + 1}": 1} for n in range(12)))
    allocation = allocate(claims_df, make_stock_df(**{f"p{n}": 1 for n in range(13)}))
    assert_same_rows(
        allocation.orders.select("order_seq", "units_taken"),
        [(n, 2 * (1 - n % 2)) for n in range(12)],
    )
    assert_same_rows(
        allocation.stock_left, [(f"p{n}", int(n == 12)) for n in range(13)]
    )


def test_remaining_stock_ignores_duplicate_events(spark):
    events_df = messages(
        [
            b'{"order_id":"1","status":"ordered","items":[{"product_id":"a","quantity":7}]}'
        ]
    )
    duplicated_df = events_df.union(events_df.withColumn("msg_offset", F.lit(9)))
    for log_df in (events_df, duplicated_df):
        assert_same_rows(
            remaining_stock(valid_events(log_df), make_stock_df(a=5, b=1)),
            [("a", 5, 7, -2), ("b", 1, 0, 1)],
        )
