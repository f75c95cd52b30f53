"""Tests that stock is allocated to orders in send order, regardless of micro-batch boundaries."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.errors import OutOfOrderError
from millrace.limits import BUCKET_BYTES, SPLIT_ROWS, TRIGGER_BYTES
from millrace.streaming.replay import Replay
from millrace.streaming.sales import ClaimLedger, SoldOutAlerts
from millrace.streaming.sequence import SequenceMerge
from millrace.streaming.shop import Shop
from tests.support.builders import make_df, web_orders
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shop_data import ShopData
from tests.support.verify import verify_plan

STOCK_SCHEMA = "product_id string, stock_units long"
WATERMARK_SCHEMA = "seq long, low_watermark long"


def test_shop_output_is_unchanged_when_publish_spans_many_batches(
    spark, sample_data, session_settings
):
    session_settings({TRIGGER_BYTES.setting: 50_000, SPLIT_ROWS.setting: 200})
    verify_plan(spark, "shop_order_flow", ShopData(str(sample_data / "sf0.01")))


def test_allocates_stock_to_earliest_orders_when_partitions_arrive_separately(
    folder, session_settings
):
    replay = Replay(web_orders(*[{"p": 1}] * 12).withColumn("installment", F.lit(0)))
    session_settings({TRIGGER_BYTES.setting: 1})
    shop = Shop(
        replay.stream(),
        make_df(STOCK_SCHEMA, [("p", 5), ("q", 1)]),
        folder,
        partitions=3,
    )
    confirmed_df = replay.feed(shop).where("status = 'confirmed'")
    assert_same_rows(
        confirmed_df.select("entity_id", "amount"), [(f"o{n}", 1) for n in range(5)]
    )
    assert collect_rows(
        shop.inventory.units_of(make_df("product_id string", [("p",)]))
    ) == [("p", 0)]


def test_rows_are_buffered_until_watermark_passes_them(folder):
    merge = SequenceMerge(folder, make_df(WATERMARK_SCHEMA, []).schema, "seq")

    def process_batch(
        batch_id: int, sequence_numbers: list[int], watermark: int | None
    ) -> list[int]:
        released_df = merge.release(
            make_df(WATERMARK_SCHEMA, [(seq, watermark) for seq in sequence_numbers]),
            batch_id,
        )
        return sorted(row.seq for row in released_df.collect())

    assert process_batch(0, [1, 4, 9], watermark=2) == [1]
    assert process_batch(1, [3, 5], watermark=2) == []
    assert (
        process_batch(2, [2, 8], watermark=6)
        == process_batch(2, [2, 8], watermark=6)
        == [2, 3, 4, 5]
    )
    assert merge.release(make_df(WATERMARK_SCHEMA, []), 3) is None
    with pytest.raises(OutOfOrderError, match="seq 5 arrived after all up to 5"):
        process_batch(4, [5, 6], watermark=None)
    assert process_batch(4, [6], watermark=None) == [6, 8, 9]
    assert process_batch(5, [10], watermark=None) == [10] and not list(
        Path(folder.path).rglob("*.parquet")
    )
    assert len(list(Path(folder.path).glob("*/batch=*"))) == 2


def test_out_of_sequence_order_fails_job(folder):
    replay = Replay(
        web_orders(*[{"p": 1}] * 4).withColumn("installment", F.col("order_seq") % 2)
    )
    with pytest.raises(
        StreamingQueryException, match="order_seq 1 arrived after all up to 2"
    ):
        replay.feed(SoldOutAlerts(replay.stream(), make_df(STOCK_SCHEMA, []), folder))


def test_small_batch_reads_only_buckets_for_its_products(folder, session_settings):
    session_settings({BUCKET_BYTES.setting: 2000})
    ledger = ClaimLedger(
        folder, make_df(STOCK_SCHEMA, [(f"p{n}", n) for n in range(3000)])
    )
    with ledger.entering(web_orders({"p7": 2}), 0, "order_items") as (
        claims_df,
        balances_df,
    ):
        assert collect_rows(balances_df.where("product_id = 'p7'")) == [("p7", 7, 0)]
    scanned_files = ledger.balances.read_for(claims_df, before=0).inputFiles()
    assert len(scanned_files) == 1 and len(ledger.balances.read().inputFiles()) >= 16
    assert collect_rows(
        ledger.balances.read_for(claims_df).where("product_id = 'p7'")
    ) == [("p7", 7, 2)]
