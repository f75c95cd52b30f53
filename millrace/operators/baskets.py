"""Exact co-occurrence counts for product pairs, without generating every pair in very large baskets.

Each product *defers* up to ``min_baskets - 1`` of its large baskets, largest first (the ``set_aside`` column).
Two products that share ``min_baskets`` baskets must share one that neither has deferred, so only the remaining
basket items need to be self-joined. The few deferred baskets are then looked up for each candidate pair. A basket
with a million products thus costs a million rows, unless most of its products are also in even larger baskets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import floor_div
from millrace.functions.orders import filter_valid_items
from millrace.operators.joins import lookup_join
from millrace.sources.storage import materialize

# Baskets are self-joined in blocks of this many products. A basket that spans multiple blocks counts as large.
PRODUCTS_PER_BLOCK = 32

_PAIR_COLUMNS = ("product_a", "product_b")


def frequent_pairs(orders: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their basket counts and lift."""
    basket_items = materialize(_explode_baskets(orders))
    products = materialize(_frequent_products(basket_items, min_baskets))

    active_items = lookup_join(basket_items, products, ["product"]).where(
        ~F.array_contains("set_aside", F.col("basket"))
    )
    pairs = materialize(
        _count_pairs(active_items)
        .where(F.col("at_most") >= min_baskets)
        .drop("at_most")
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            products.toDF(*[f"{name}_{side}" for name in products.columns]),
            [f"product_{side}"],
        )

    deferred_baskets = F.array_union("set_aside_a", "set_aside_b")
    other_product = F.when(
        F.array_contains("set_aside_a", F.col("basket")), F.col("product_b")
    ).otherwise(F.col("product_a"))
    probes = (
        pairs.where(F.col("paired") + F.array_size(deferred_baskets) >= min_baskets)
        .withColumn("basket", F.explode_outer(deferred_baskets))
        .withColumn("product", other_product)
    )
    large_basket_items = basket_items.where(F.col("size") > PRODUCTS_PER_BLOCK).select(
        "basket", "product", "size"
    )
    total_baskets = basket_items.agg(F.count_if(F.col("place") == 0)).scalar()
    lift = (
        F.col("baskets").cast("double")
        * total_baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        lookup_join(probes, large_basket_items, ["basket", "product"], "left")
        .groupBy(*_PAIR_COLUMNS, "baskets_a", "baskets_b")
        .agg((F.max("paired") + F.count("size")).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
        .select(*_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
    )


def _explode_baskets(orders: DataFrame) -> DataFrame:
    """Return one row per basket and distinct product, with basket ``size`` and sorted product position ``place``."""
    products = F.sort_array(
        F.array_distinct(filter_valid_items("order_items")["product_id"])
    )
    baskets = orders.select(
        F.col("order_seq").alias("basket"), products.alias("products")
    )
    with_size = baskets.withColumn("size", F.array_size("products"))
    return with_size.select(
        "basket", "size", F.posexplode("products").alias("place", "product")
    )


def _frequent_products(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    rank_window = Window.partitionBy("product").orderBy(F.desc("size"), "basket")
    deferred = (
        basket_items.where(F.col("size") > PRODUCTS_PER_BLOCK)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") < min_baskets)
        .groupBy("product")
        .agg(F.collect_list("basket").alias("set_aside"))
    )
    aggregates = F.count("*").alias("baskets"), F.count_if(
        F.col("size") > PRODUCTS_PER_BLOCK
    ).alias("big_baskets")
    counts = (
        basket_items.groupBy("product")
        .agg(*aggregates)
        .where(F.col("baskets") >= min_baskets)
    )
    return counts.join(deferred, "product", "left").withColumn(
        "set_aside", F.coalesce("set_aside", F.array())
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Return each pair's observed count as ``paired`` and an upper bound on its shared baskets as ``at_most``.

    Each product is joined to the later products in its basket one block at a time, so no task gets a whole basket.
    Any uncounted shared basket must be a large one that at least one of the two products has deferred.
    """

    def join_side(suffix: str, block: Column) -> DataFrame:
        columns = {
            "product": F.col("product"),
            "big": F.col("big_baskets"),
            "aside": F.array_size("set_aside"),
        }
        aliased = [column.alias(f"{name}_{suffix}") for name, column in columns.items()]
        return basket_items.select("basket", "size", block.alias("block"), *aliased)

    own_block = floor_div(F.col("place"), PRODUCTS_PER_BLOCK)
    later_blocks = F.explode(
        F.sequence(own_block, floor_div(F.col("size") - 1, PRODUCTS_PER_BLOCK))
    )
    pairs = (
        join_side("a", later_blocks)
        .join(join_side("b", own_block), ["basket", "size", "block"])
        .where("product_a < product_b")
    )
    remaining_large = F.max(F.least("big_a", "big_b")) - F.count_if(
        F.col("size") > PRODUCTS_PER_BLOCK
    )
    max_uncounted = F.least(remaining_large, F.max(F.col("aside_a") + F.col("aside_b")))
    return pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.count("*").alias("paired"), (F.count("*") + max_uncounted).alias("at_most")
    )
