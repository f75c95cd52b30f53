"""A logistic regression model that predicts order rejection using only the order's own message."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import DAY, to_micros
from millrace.operators.ordered import first_per_key
from millrace.operators.orders import REJECTED
from millrace.schemas import TOPIC_SORT_COLUMNS
from millrace.sources.settings_tables import create_literal_table

FEATURES = (
    "log_total",
    "log_items",
    "log_largest_quantity",
    "is_guest",
    "daily_sine",
    "daily_cosine",
    "half_daily_sine",
    "half_daily_cosine",
)

# The L2 penalty has the weight of this many orders, so it stabilizes small samples and barely affects large ones.
_REGULARIZATION_ORDERS = 10.0


def labelled_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return the :data:`FEATURES` of each order's first message, with its first rejection time as ``rejected_at``."""
    features = [
        value.alias(name)
        for name, value in zip(FEATURES, _feature_values(), strict=True)
    ]
    order_features = orders.select(
        "order_id", "total_price", *TOPIC_SORT_COLUMNS, *features
    )
    rejections = events.where(F.col("status") == REJECTED)
    first_rejections = rejections.groupBy("order_id").agg(
        F.min("created_at").alias("rejected_at")
    )
    return first_per_key(order_features, ["order_id"], TOPIC_SORT_COLUMNS).join(
        first_rejections, "order_id", "left"
    )


def train(labelled: DataFrame, until: datetime) -> LogisticRegressionModel:
    """Fit the model on orders created before ``until``, ignoring later rejections to avoid label leakage."""
    is_rejected = F.coalesce(F.col("rejected_at") < until, F.lit(False))
    examples = labelled.where(F.col("created_at") < until).select(
        is_rejected.cast("double").alias("label"), *FEATURES
    )
    count, *means = examples.agg(F.count("*"), *map(F.avg, FEATURES)).fillna(0).first()
    # Laplace smoothing: adding one average order per label keeps the fit finite when a label never occurs.
    prior = create_literal_table(
        labelled.sparkSession,
        [(label, *means) for label in (0.0, 1.0)],
        examples.schema,
    )
    regression = LogisticRegression(
        regParam=_REGULARIZATION_ORDERS / max(count, 1), tol=1e-4
    )
    return regression.fit(_with_feature_vector(examples.unionByName(prior)))


def score(orders: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``risk``, the probability of rejection, to the output of :func:`labelled_orders`."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_feature_vector(orders)).select(
        *orders.columns, risk.alias("risk")
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))


def _feature_values() -> list[Column]:
    amounts = [
        F.col("total_price"),
        F.array_size("items"),
        F.array_max("items.quantity"),
    ]
    daily_phase = F.pmod(F.unix_micros("created_at"), F.lit(to_micros(DAY))) * (
        2 * math.pi / to_micros(DAY)
    )
    return [
        *[F.log1p(F.greatest(amount.cast("double"), F.lit(0.0))) for amount in amounts],
        (F.col("user_id") == "").cast("double"),
        *[
            trig_func(harmonic * daily_phase)
            for harmonic in (1, 2)
            for trig_func in (F.sin, F.cos)
        ],
    ]
