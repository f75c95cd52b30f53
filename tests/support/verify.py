"""Run a plan and verify its result against an independent property check, reference model or equivalent SQL query."""

from pyspark.sql import DataFrame, SparkSession

from millrace import plans
from tests.support.brute_force import MODELS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.properties import CHECKS
from tests.support.shop_data import ShopData


def verify_plan(spark: SparkSession, plan_name: str, data: ShopData) -> None:
    verify_result(plan_name, plans.catalog()[plan_name](spark, data.folder), data)


def verify_result(plan_name: str, result_df: DataFrame, data: ShopData) -> None:
    if plan_name in CHECKS:
        CHECKS[plan_name](collect_rows(result_df), data)
    elif plan_name in MODELS:
        assert_same_rows(result_df, MODELS[plan_name](data))
    else:
        expected = data.sql(plans.equivalent_sql()[plan_name])
        assert result_df.columns == expected.column_names
        assert_same_rows(result_df, collect_rows(expected))
