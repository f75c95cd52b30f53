from itertools import product

import pytest
from pyspark.sql import functions as F

from millrace.llm.beta import with_beta_quantile
from tests.support.builders import make_df

PARAMETERS_SCHEMA = "a double, b double"


@pytest.mark.parametrize("level", [0.01, 0.05, 0.5, 0.95])
def test_quantiles_match_apache_commons_math(spark, level):
    pairs = list(product([0.001, 0.05, 0.5, 1.0, 2.5, 30.0, 1e3, 1e6], repeat=2))
    actual = with_beta_quantile(
        make_df(PARAMETERS_SCHEMA, pairs), "quantile", F.col("a"), F.col("b"), level
    ).collect()
    distribution = spark._jvm.org.apache.commons.math3.distribution.BetaDistribution
    reference = {
        (a, b): distribution(a, b).inverseCumulativeProbability(level) for a, b in pairs
    }
    # Skip ill-conditioned medians: with nearly all mass split evenly between 0 and 1, rounding error dominates.
    expected = {
        pair: value
        for pair, value in reference.items()
        if level != 0.5 or max(pair) >= 0.5
    }
    assert {
        (a, b): value for a, b, value in actual if (a, b) in expected
    } == pytest.approx(expected, abs=1e-3)


def test_null_or_non_positive_parameters_return_null(spark):
    df = make_df(PARAMETERS_SCHEMA, [(None, 1.0), (1.0, None), (0.0, 1.0), (2.0, -1.0)])
    result = with_beta_quantile(df, "quantile", F.col("a"), F.col("b"), 0.05)
    assert (
        result.columns == ["a", "b", "quantile"]
        and [row.quantile for row in result.collect()] == [None] * 4
    )
