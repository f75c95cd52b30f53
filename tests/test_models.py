import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.models import rejection
from millrace.models.traffic import detect_anomalies, forecast_last_day
from millrace.operators.order_building import generate_random_orders
from millrace.operators.sketches import frequent_products
from tests.support.builders import make_df, web_orders
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.properties import area_under_curve

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


def make_hourly_traffic(overrides: dict[int, dict] | None = None):
    """Build two weeks of traffic that doubles after noon and on weekends, with optional per-hour ``overrides``."""
    hourly_rows = []
    for hour in range(14 * 24):
        baseline = {
            "count": (40 if hour % 24 >= 12 else 20)
            * (2 if hour // 24 % 7 >= 5 else 1),
            "size": 100,
            "faults": 1,
        }
        hourly_rows.append(
            (
                MONDAY + timedelta(hours=hour),
                *(baseline | (overrides or {}).get(hour, {})).values(),
            )
        )
    hourly_df = make_df(
        "created_at timestamp, count int, size int, faults int", hourly_rows
    )
    return hourly_df.select(
        "*", F.posexplode(F.array_repeat(F.lit("t"), "count")).alias("n", "topic")
    ).select(
        "topic",
        "created_at",
        F.lit(b"").alias("msg_key"),
        F.repeat(F.lit("x"), F.col("size") + F.col("n") % 20)
        .cast("binary")
        .alias("msg_value"),
        F.when(F.col("n") < F.col("faults"), "bad_json").alias("fault"),
    )


def test_forecast_learns_weekly_seasonality_despite_spike(spark):
    forecast = forecast_last_day(make_hourly_traffic({60: {"count": 3000}})).collect()
    assert len(forecast) == 24
    assert all(row.predicted == pytest.approx(row.actual, rel=0.1) for row in forecast)


def test_forecast_excludes_target_day_from_training(spark):
    log_dfs = make_hourly_traffic(), make_hourly_traffic({330: {"count": 900}})
    baseline_df, spike_df = (
        forecast_last_day(log_df).select("hour_start", "predicted")
        for log_df in log_dfs
    )
    assert_same_rows(spike_df, collect_rows(baseline_df))


def test_flags_exactly_the_injected_anomalies(spark):
    injected_anomalies = {
        30: {"count": 400, "faults": 11},
        90: {"count": 0},
        150: {"size": 900},
        210: {"faults": 25},
    }
    flagged_df = detect_anomalies(make_hourly_traffic(injected_anomalies)).select(
        "hour_start", "metric", F.signum("score")
    )
    expected = [
        (30, "messages", 1),
        (90, "messages", -1),
        (150, "typical_bytes", 1),
        (210, "fault_share", 1),
    ]
    assert_same_rows(
        flagged_df,
        [(MONDAY + timedelta(hours=hour), *rest) for hour, *rest in expected],
    )


def test_rejection_model_trains_only_on_labels_known_before_cutoff(spark):
    rng = random.Random(0)
    cutoff = MONDAY + timedelta(days=10)
    rows = []
    for _ in range(2000):
        created_at = MONDAY + timedelta(days=14 * rng.random())
        features = [rng.gauss(0, 1) for _ in rejection.FEATURES]
        rows.append(
            (
                created_at,
                created_at if features[3] + rng.gauss(0, 0.5) > 1 else None,
                *features,
            )
        )
    feature_ddl = ", ".join(f"{name} double" for name in rejection.FEATURES)
    labelled_df = make_df(
        f"created_at timestamp, rejected_at timestamp, {feature_ddl}", rows
    )
    model = rejection.train(labelled_df, cutoff)

    holdout_rows = rejection.score(
        labelled_df.where(F.col("created_at") >= cutoff), model
    ).collect()
    assert (
        area_under_curve(
            [row.risk for row in holdout_rows],
            [bool(row.rejected_at) for row in holdout_rows],
        )
        > 0.9
    )
    late_rejections_df = labelled_df.withColumn(
        "rejected_at", F.coalesce("rejected_at", F.lit(cutoff))
    )
    assert list(
        rejection.train(late_rejections_df, cutoff).coefficients
    ) == pytest.approx(list(model.coefficients))


def test_sketch_finds_heavy_hitters_with_more_products_than_counters(spark):
    product_ids = (
        [f"rare{n}" for n in range(49_260)] + ["leader"] * 500 + ["runner-up"] * 240
    )
    random.Random(0).shuffle(product_ids)
    ((product, mentions, total),) = collect_rows(
        frequent_products(
            web_orders(*({product_id: 1} for product_id in product_ids)), 0.01
        )
    )
    assert (product, total) == ("leader", 50_000)
    assert abs(mentions - 500) <= 0.00125 * total


def test_random_orders_depend_only_on_seed_and_id(spark):
    baseline_orders = generate_random_orders(
        spark.range(0, 50, numPartitions=1), seed=0
    ).collect()
    assert (
        generate_random_orders(spark.range(0, 500, numPartitions=7), seed=0).take(50)
        == baseline_orders
    )
    assert generate_random_orders(spark.range(50), seed=1).collect() != baseline_orders


def test_random_draws_are_uniform_and_independent(spark):
    orders_df = generate_random_orders(spark.range(20_000), seed=0)
    first_item = F.col("items")[0]
    cell_counts = Counter(
        collect_rows(
            orders_df.select(
                F.size("items"),
                first_item["quantity"],
                F.floor(first_item["price"] / 500),
            )
        )
    )
    assert len(cell_counts) == 100
    assert sum((count - 200) ** 2 / 200 for count in cell_counts.values()) < 160
