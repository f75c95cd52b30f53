"""Build nested orders from flat relational tables, or generate random ones for load tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.orders import items_total
from millrace.functions.text import zero_pad
from millrace.operators.joins import lookup_join

# Minimum number of digits in each type of id.
ORDER_ID_WIDTH = 4
USER_ID_WIDTH = 5
PRODUCT_ID_WIDTH = 3

# Upper bounds for randomly generated order values.
_USERS = 100_000
_PRODUCTS = 1000
_MAX_ITEMS = 5
_MAX_QUANTITY = 10
_PRICE_LIMIT = 1000.0

_LINE_SORT_COLUMNS = ("l_linenumber", "l_partkey", "quantity")


def nest_orders(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Return one Order row per row of ``orders``, with its line items nested in a sorted array."""
    headers = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    # Joining first leaves the rows partitioned by order, so the arrays are built once and never shuffled.
    lines = headers.join(
        _priced_lines(lineitem, part), "l_orderkey", "left"
    ).repartition("l_orderkey")
    nested = lines.groupBy(*headers.columns).agg(_item_list().alias("items"))
    return nested.select(
        zero_pad(F.col("l_orderkey"), ORDER_ID_WIDTH).alias("order_id"),
        zero_pad(F.col("o_custkey"), USER_ID_WIDTH).alias("user_id"),
        "items",
        items_total(F.col("items")).alias("total_price"),
    )


def generate_random_orders(ids: DataFrame, seed: int) -> DataFrame:
    """Generate one random Order for each ``id`` in ``ids``, which may be a range or a stream.

    Random values are derived by hashing the seed and the id, so they do not depend on partitioning.
    """

    def random_int(upper_bound: int, *salts: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), "id", *map(F.lit, salts)),
            F.lit(upper_bound),
        )

    def random_item(index: Column) -> Column:
        return F.struct(
            zero_pad(random_int(_PRODUCTS, "product", index), PRODUCT_ID_WIDTH).alias(
                "product_id"
            ),
            (random_int(_MAX_QUANTITY, "quantity", index) + 1).alias("quantity"),
            (random_int(1 << 52, "price", index) * (_PRICE_LIMIT / (1 << 52))).alias(
                "price"
            ),
        )

    orders = ids.select(
        zero_pad(F.col("id"), ORDER_ID_WIDTH).alias("order_id"),
        zero_pad(random_int(_USERS, "user"), USER_ID_WIDTH).alias("user_id"),
        F.transform(
            F.sequence(F.lit(0), random_int(_MAX_ITEMS, "items")), random_item
        ).alias("items"),
    )
    return orders.withColumn("total_price", items_total(F.col("items")))


def _priced_lines(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    prices = part.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice")
    quantity = F.col("l_quantity")
    price = F.col("p_retailprice")
    return lookup_join(lineitem, prices, ["l_partkey"], "left").select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        F.when((quantity >= -(2.0**63)) & (quantity < 2.0**63), quantity.cast("long"))
        .otherwise(0)
        .alias("quantity"),
        F.when(F.abs(price) < float("inf"), price).otherwise(0.0).alias("price"),
    )


def _item_list() -> Column:
    def to_item(line: Column) -> Column:
        product_id = zero_pad(line["l_partkey"], PRODUCT_ID_WIDTH).alias("product_id")
        return F.struct(
            product_id, line["quantity"].alias("quantity"), line["price"].alias("price")
        )

    lines = F.collect_list(
        F.when(F.col("quantity").isNotNull(), F.struct(*_LINE_SORT_COLUMNS, "price"))
    )
    return F.transform(F.sort_array(lines), to_item)
