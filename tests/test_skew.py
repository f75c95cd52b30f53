"""Tests that plans for large inputs match the naive implementations and split hot keys across tasks."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.limits import BROADCAST_BYTES, BROADCAST_ROWS
from millrace.operators import baskets
from millrace.operators.components import connected_components
from millrace.operators.joins import lookup_join, prefilter_by_keys
from millrace.operators.lineage import trace_roots
from millrace.operators.ordered import (
    MAX_SLICES,
    as_of_join,
    running_max,
    running_min,
    with_row_number,
    last_non_null,
    with_running_aggregates,
    total,
)
from millrace.operators.sizing import broadcast_if_small
from millrace.schemas import MESSAGE
from tests.support.builders import (
    NOON,
    make_df,
    largest_task_share,
    physical_plan,
    web_orders,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 80% of rows share one key and the ordering values are very unevenly spaced."""
    row_id = F.col("id")
    return spark.range(4000).select(
        F.when(row_id % 5 > 0, 0).when(row_id % 3 > 0, row_id % 70).alias("key"),
        (row_id * row_id * row_id - 10**6).alias("at"),
        F.when(row_id % 7 < 2, F.xxhash64(row_id) % 100).alias("value"),
    )


@pytest.fixture
def unaided_shuffles(session_settings):
    """Disable AQE and automatic broadcast joins to preserve the operator's partitioning."""
    session_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_running_aggregates_match_window_functions(
    skewed, tiny_limits, descending
):
    window = Window.partitionBy("key").orderBy(F.desc("at") if descending else "at")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_aggs = [
        F.sum("value"),
        F.max("value"),
        F.min("value"),
        F.last("value", ignorenulls=True),
    ]
    running_aggs = {
        "a": total("value"),
        "b": running_max("value"),
        "c": running_min("value"),
        "d": last_non_null("value"),
    }
    expected_df = skewed.select(
        "*", *[aggregate.over(window) for aggregate in window_aggs]
    )
    assert_same_rows(
        with_running_aggregates(
            skewed, ["key"], ["at"], descending=descending, **running_aggs
        ),
        collect_rows(expected_df),
    )


def test_row_numbering_distributes_hot_key_across_tasks(skewed, tiny_limits):
    assert (
        largest_task_share(
            with_row_number(skewed, ["key"], ["at"], "n").where("n >= 0")
        )
        < 0.35
    )


def test_physical_plan_stays_small_at_max_slices(spark, tiny_limits, session_settings):
    session_settings({"spark.sql.shuffle.partitions": MAX_SLICES})
    plan = physical_plan(
        with_row_number(
            spark.range(200_000).withColumn("key", F.col("id") % 3),
            ["key"],
            ["id"],
            "n",
        )
    )
    assert f", {MAX_SLICES})" in plan and len(plan) < 100_000


@pytest.mark.parametrize(
    ("inclusive", "descending", "expected"),
    [(True, False, 11), (False, False, 1), (True, True, 110), (False, True, 100)],
)
def test_as_of_join_matches_ties_only_when_inclusive(
    spark, tiny_limits, inclusive, descending, expected
):
    df = spark.range(100).select("id", F.lit("k").alias("key"), F.lit(5).alias("at"))
    history_df = make_df(
        "key string, at int, value int",
        [("k", 4, 1), ("k", 5, 10), ("k", 6, 100), ("other", 5, 7)],
    )
    joined_df = as_of_join(
        df,
        history_df,
        ["key"],
        "at",
        inclusive=inclusive,
        descending=descending,
        seen=total("value"),
    )
    assert collect_rows(joined_df.select("seen")) == [(expected,)] * 100


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(
    spark, skewed, tiny_limits, unaided_shuffles, how
):
    lookup_df = spark.range(80).select((F.col("id") / 2).cast("int").alias("key"), "id")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_lookup_join_distributes_hot_key_across_tasks(
    spark, skewed, tiny_limits, unaided_shuffles
):
    lookup_df = spark.range(80).select(F.col("id").alias("key"), "id")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.8
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"])) < 0.5


def test_large_table_is_prefiltered_by_keys_of_small_batch(spark):
    batch_df = spark.range(3)
    assert_same_rows(
        prefilter_by_keys(spark.range(10**7), batch_df, ["id"]), [(0,), (1,), (2,)]
    )
    assert prefilter_by_keys(spark.range(100), batch_df, ["id"]).count() == 100


def test_broadcasts_only_tables_within_row_and_byte_limits(spark):
    assert (
        broadcast_if_small(spark.range(10**6).groupBy(F.col("id") % 10).count()).count()
        == 10
    )
    assert broadcast_if_small(spark.range(BROADCAST_ROWS.default)) is not None
    assert broadcast_if_small(spark.range(BROADCAST_ROWS.default + 1)) is None
    wide_value = F.lpad(
        F.col("id").cast("string"), BROADCAST_BYTES.default // 100_000 + 1, "0"
    )
    assert (
        broadcast_if_small(spark.range(100_000).select(wide_value.alias("value")))
        is None
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    large_basket = {f"p{n:05d}": 1 for n in range(40_000)}
    orders_df = web_orders(
        large_basket,
        large_basket,
        *({product_id: 1} for product_id in large_basket),
        {"p00001": 1, "p39999": 1},
    )
    pairs_df = baskets.frequent_pairs(orders_df, min_baskets=3)
    assert collect_rows(pairs_df.drop("lift")) == [("p00001", "p39999", 3, 4, 4)]


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_pair_counts_are_exact_for_overlapping_large_baskets(spark, min_baskets):
    rng = random.Random(min_baskets)
    basket_contents = [
        sorted(rng.sample([f"p{n}" for n in range(120)], size))
        for size in [2, 9, 32, 33, 33, 70, 100] * 2
    ]
    pair_counts = Counter(
        pair for products in basket_contents for pair in combinations(products, 2)
    )
    pairs_df = baskets.frequent_pairs(
        web_orders(*(dict.fromkeys(products, 1) for products in basket_contents)),
        min_baskets,
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(pairs_df.select("product_a", "product_b", "baskets"), expected)


def test_trace_roots_handles_long_chains_and_large_cycles(spark):
    cause_ids = {f"chain{n}": f"chain{n - 1}" for n in range(700)} | {
        f"ring{n}": f"ring{(n + 1) % 90}" for n in range(95)
    }
    headers = [
        [("message-id", message_id.encode()), ("cause-id", cause_id.encode())]
        for message_id, cause_id in cause_ids.items()
    ]
    log_df = make_df(
        MESSAGE,
        [
            ("t", 0, offset, None, None, msg_headers, NOON)
            for offset, msg_headers in enumerate(headers)
        ],
    )
    expected_chain = [(f"chain{n}", "chain0", "t", n, "broken") for n in range(700)]
    assert_same_rows(
        trace_roots(log_df),
        expected_chain
        + [(f"ring{n}", None, None, None, "circular") for n in range(95)],
    )


def test_connected_components_handles_chains_and_star_across_partitions(
    spark, tiny_limits, unaided_shuffles
):
    nodes = random.Random(0).sample(range(-200, 200), 300)
    chains = [nodes[:100], nodes[100:130], nodes[130:132]]
    star_nodes = nodes[132:]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (node, star_nodes[0]) for node in star_nodes
    ]
    expected = [
        (node, min(component))
        for component in [*chains, star_nodes]
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df("id long, root long", edges + edges[:5])), expected
    )
