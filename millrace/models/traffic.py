"""A per-topic traffic model for hourly forecasting and anomaly detection.

The log is first aggregated to one row per topic and hour. All window functions run over those rows, so
partition size depends on the time range rather than the number of messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import floor_div
from millrace.functions.envelope import message_size_bytes
from millrace.functions.times import HOUR, period_index, period_start
from millrace.sources.storage import materialize

# Half-life of a day's weight in the estimate of the current traffic level.
_LEVEL_HALF_LIFE_DAYS = 3.0

# Pseudocount of messages that shrinks the weekend factor of a low-volume topic towards 1.
_WEEKEND_PRIOR = 20.0

_MIN_MESSAGES_FOR_SIZE_SCORE = 20

# The median absolute deviation of the standard normal distribution.
_NORMAL_MAD = 0.6745


def forecast_last_day(log: DataFrame) -> DataFrame:
    """Forecast hourly message counts for the log's last day from the preceding days.

    Returns the ``predicted`` and ``actual`` counts and a ``baseline``, the unweighted mean for that hour of day.
    """
    hourly = _build_hourly_grid(log)
    is_training = F.col("day") < F.max("day").over(Window.partitionBy("topic"))
    history = hourly.withColumn("known", F.when(is_training, F.col("messages")))
    return (
        _with_expected_rate(history, _LEVEL_HALF_LIFE_DAYS)
        .withColumn(
            "baseline", F.avg("known").over(Window.partitionBy("topic", "hour_of_day"))
        )
        .withColumn("trained_on", F.sum("known").over(Window.partitionBy("topic")))
        .where(F.col("known").isNull() & (F.col("trained_on") > 0))
        .select(
            "topic",
            "hour_start",
            F.col("messages").alias("actual"),
            "baseline",
            F.col("rate").alias("predicted"),
        )
    )


def detect_anomalies(validated_log: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return the hours in which a topic's message count, typical message size or fault rate is anomalous.

    ``validated_log`` must have a ``fault`` column. The result has one row per topic, hour and anomalous ``metric``.
    ``score`` is a signed z-score, scaled down for overdispersed topics.
    """
    log_size = F.log1p(message_size_bytes())
    hourly = _build_hourly_grid(
        validated_log,
        F.count("fault").alias("faults"),
        F.sum(log_size).alias("size_sum"),
        F.sum(log_size * log_size).alias("size_squares"),
    )
    with_rate = _with_expected_rate(
        hourly.withColumn("known", F.col("messages")), half_life_days=float("inf")
    )
    with_metrics = with_rate.withColumn(
        "metrics", F.array(_rate_metric(), _size_metric(), _fault_metric())
    )
    robust_stddev = (
        F.median(F.abs("score")).over(Window.partitionBy("topic", "metric"))
        / _NORMAL_MAD
    )
    return (
        with_metrics.select("topic", "hour_start", "messages", F.inline("metrics"))
        .withColumn("score", F.col("score") / F.greatest(robust_stddev, F.lit(1.0)))
        .where(F.abs("score") >= threshold)
    )


def _build_hourly_grid(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``messages`` and ``aggregates`` per topic and hour, zero-filled for days when any topic had traffic."""
    hourly = materialize(
        log.groupBy("topic", period_index("created_at", HOUR).alias("hour")).agg(
            F.count("*").alias("messages"), *aggregates
        )
    )
    active_days = hourly.agg(F.collect_set(floor_div(F.col("hour"), 24))).scalar()
    return (
        hourly.select("topic")
        .distinct()
        .withColumn("days", active_days)
        .select("topic", F.explode("days").alias("day"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour", F.col("day") * 24 + F.col("hour_of_day"))
        .join(hourly, ["topic", "hour"], "left")
        .fillna(0)
        .withColumn("hour_start", period_start(F.col("hour"), HOUR))
        .repartition("topic")
    )


def _with_expected_rate(hourly: DataFrame, half_life_days: float) -> DataFrame:
    """Add ``rate`` = level x weekend factor x hour-of-day factor, estimated from the non-null ``known`` counts.

    Spikes are clipped first so that a single incident does not distort the estimate.
    """
    topic_window = Window.partitionBy("topic")
    hour_window = Window.partitionBy("topic", "hour_of_day")
    day_type_window = Window.partitionBy("topic", "weekend")
    count = F.col("clipped")

    median = F.median("known").over(hour_window)
    clipped = hourly.withColumns(
        {
            "clipped": F.when(
                F.col("known").isNotNull(),
                F.least("known", 1.5 * median + 3 * F.sqrt(median) + 3),
            ),
            "weekend": F.weekday(F.date_from_unix_date(F.col("day").cast("int"))) >= 5,
        }
    )
    mean = F.avg(count).over(topic_window)
    expected_day_type_total = F.count(count).over(day_type_window) * mean
    latest_known_day = F.max(F.when(count.isNotNull(), F.col("day"))).over(topic_window)
    with_factors = clipped.withColumns(
        {
            "day_factor": (
                F.coalesce(F.sum(count).over(day_type_window), F.lit(0))
                + _WEEKEND_PRIOR
            )
            / (expected_day_type_total + _WEEKEND_PRIOR),
            "hour_factor": F.coalesce(
                F.try_divide(F.avg(count).over(hour_window), mean), F.lit(0.0)
            ),
            "weight": F.when(
                count.isNotNull(),
                F.pow(0.5, (latest_known_day - F.col("day")) / half_life_days),
            ),
        }
    )
    level = F.try_divide(
        F.sum(F.col("weight") * count).over(topic_window),
        F.sum(F.col("weight") * F.col("day_factor")).over(topic_window),
    )
    return with_factors.withColumn(
        "rate", level * F.col("day_factor") * F.col("hour_factor")
    )


def _metric(name: str, observed: Column, expected: Column, score: Column) -> Column:
    fields = {"observed": observed, "expected": expected, "score": score}
    return F.struct(
        F.lit(name).alias("metric"),
        *[value.cast("double").alias(key) for key, value in fields.items()]
    )


def _anscombe_score(count: Column, expected: Column) -> Column:
    """Return a z-score via the Anscombe transform, which makes a Poisson count roughly normal with unit variance."""
    return 2 * (F.sqrt(count + 0.375) - F.sqrt(expected + 0.375))


def _mean_per_message(total_column: str) -> Column:
    topic_window = Window.partitionBy("topic")
    return F.sum(total_column).over(topic_window) / F.sum("messages").over(topic_window)


def _rate_metric() -> Column:
    return _metric(
        "messages",
        F.col("messages"),
        F.col("rate"),
        _anscombe_score(F.col("messages"), F.col("rate")),
    )


def _size_metric() -> Column:
    """Score message size on a log scale and only in busy hours, to limit the effect of rare huge or empty messages."""
    observed = F.try_divide("size_sum", "messages")
    expected = _mean_per_message("size_sum")
    variance = F.greatest(
        _mean_per_message("size_squares") - expected * expected, F.lit(1e-6)
    )
    has_enough_messages = F.col("messages") >= _MIN_MESSAGES_FOR_SIZE_SCORE
    score = (observed - expected) * F.sqrt(F.col("messages") / variance)
    return _metric(
        "typical_bytes",
        F.expm1(observed),
        F.expm1(expected),
        F.when(has_enough_messages, score),
    )


def _fault_metric() -> Column:
    observed = F.try_divide("faults", "messages")
    expected = _mean_per_message("faults")
    return _metric(
        "fault_share",
        observed,
        expected,
        _anscombe_score(F.col("faults"), expected * F.col("messages")),
    )
