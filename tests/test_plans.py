"""Verify every plan against an independent specification of its expected result."""

import pytest

from millrace import plans
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import EdgeCaseShop, write_tables
from tests.support.shop_data import ShopData
from tests.support.verify import verify_plan

PLAN_NAMES = sorted(plans.catalog())


@pytest.fixture(scope="module")
def sample(sample_data) -> ShopData:
    return ShopData(str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> ShopData:
    return ShopData(
        write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseShop(seed=1).tables())
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> ShopData:
    tables = EdgeCaseShop(seed=1).tables()
    config_tables = {
        name: tables[name] for name in ("topic_configs", "schema_versions")
    }
    return ShopData(write_tables(tmp_path_factory.mktemp("empty"), config_tables))


@pytest.mark.parametrize("is_tiny", [False, True])
def test_order_is_stored_as_one_row_regardless_of_item_count(
    spark, request, tmp_path, is_tiny
):
    if is_tiny:
        request.getfixturevalue("tiny_limits")
    line_items = [(1, 7, line_number, 2.0) for line_number in range(50_001)] + [
        (2, 7, 1, 1.0)
    ]
    data_dir = write_tables(
        tmp_path,
        {"orders": [(1, 5), (2, 5)], "lineitem": line_items, "part": [(7, 0.5)]},
    )
    stored_df = spark.read.parquet(
        *plans.orders.orders_nest(spark, data_dir).inputFiles()
    )
    expected = [("0001", 50_001, 50_001.0), ("0002", 1, 0.5)]
    assert_same_rows(
        stored_df.selectExpr("order_id", "size(items)", "total_price"), expected
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", PLAN_NAMES)
def test_plan_handles_empty_input(spark, empty, name):
    verify_plan(spark, name, empty)
