"""Approximate aggregations using fixed-size mergeable sketches, where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.orders import filter_valid_items
from millrace.functions.times import utc_date

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000

# The frequent-items sketch has a maximum error of 3.5 times the total count divided by the number of counters.
_COUNTERS_PER_SHARE = 30


def distinct_keys_by_day(log: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct keys per topic for each day and for the trailing window ending on that day."""
    daily_sketches = (
        log.where(is_non_empty("msg_key"))
        .groupBy("topic", utc_date("created_at").alias("log_date"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("msg_key", _HLL_LOG_REGISTERS).alias("keys"),
        )
    )
    trailing_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "topic",
        "log_date",
        "messages",
        F.hll_sketch_estimate("keys").alias("day_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(trailing_window)).alias(
            "week_keys"
        ),
    )


def quantile_report(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    unit: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute exact ``messages`` and ``max_<unit>``, and approximate ``p<percent>_<unit>`` percentiles, per group."""
    quantiles = F.approx_percentile(
        value_column, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return df.groupBy(*group_columns).agg(
        F.count("*").alias("messages"),
        F.max(value_column).alias(f"max_{unit}"),
        *[
            quantiles[i].alias(f"p{percent}_{unit}")
            for i, percent in enumerate(percents)
        ],
    )


def frequent_products(web_orders: DataFrame, share: float) -> DataFrame:
    """Return products that make up at least ``share`` of all order items, with their estimated ``mentions``.

    The estimation error is below ``share / 8`` and the reporting threshold is ``0.75 * share``, so no product
    that reaches ``share`` is missed and none below ``share / 2`` is reported. When streaming, the only state
    is a single sketch.
    """
    num_counters = int(_COUNTERS_PER_SHARE / share)
    product_ids = web_orders.select(
        F.explode(filter_valid_items("order_items")["product_id"]).alias("product_id")
    )
    sketch = product_ids.agg(
        F.call_function(
            "approx_top_k",
            F.col("product_id"),
            F.lit(num_counters),
            F.lit(num_counters),
        ).alias("leaders"),
        F.count("*").alias("total_mentions"),
    )
    estimates = sketch.select(
        F.inline("leaders").alias("product_id", "mentions"), "total_mentions"
    )
    return estimates.where(F.col("mentions") >= 0.75 * share * F.col("total_mentions"))
