"""Streaming sales metrics over the web server's orders, which must arrive in ``order_seq`` order."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.times import to_interval_string
from millrace.operators.stock import CLAIM_UNITS_TYPE, order_claims, find_stockouts
from millrace.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder
from millrace.streaming.dedup import NewOrderJob
from millrace.streaming.job import cached

_BALANCES_SCHEMA = struct_of(
    product_id=STRING, stock_units=LONG, units=CLAIM_UNITS_TYPE
)
_WINDOWS_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    orders=LONG,
    revenue=DOUBLE,
    largest_total=DOUBLE,
    guest_orders=LONG,
)
_ALERTS_SCHEMA = struct_of(
    product_id=STRING,
    stock_units=LONG,
    claimed_units=LONG,
    order_seq=LONG,
    order_id=STRING,
    placed_at=TIMESTAMP,
)


class ClaimLedger:
    """Tracks each product's initial ``stock`` and the cumulative ``units`` claimed by orders.

    Both are stored in one table, hash-bucketed by product, so a batch reads only the buckets for its products.
    The stock is loaded once, when the ledger is first created.
    """

    def __init__(self, table_dir: Folder, stock: DataFrame):
        agg_funcs = {"stock_units": F.sum, "units": F.sum}
        self.balances = KeyedTable(
            table_dir, _BALANCES_SCHEMA, ["product_id"], agg_funcs, looked_up=True
        )
        self.balances.merge(stock.withColumn("units", F.lit(0)), -1)

    @contextmanager
    def entering(
        self, orders: DataFrame, batch_id: int, items_col: str
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield a batch's claims and their products' prior balances, both cached, then merge the claims on exit."""
        with cached(order_claims(orders, items_col)) as claims:
            with cached(self.balances.read_for(claims, before=batch_id)) as balances:
                yield claims, balances
            self.balances.merge(claims.withColumn("stock_units", F.lit(0)), batch_id)
        self.balances.forget_history(before=batch_id)


class RevenueWindows(NewOrderJob):
    """Aggregates deduplicated orders and revenue in sliding windows over ``placed_at``. Late data is never dropped."""

    def __init__(
        self,
        web_orders: DataFrame,
        base_dir: Folder,
        length: timedelta,
        step: timedelta,
    ):
        super().__init__(web_orders.drop("order_items"), base_dir)
        self._window = F.window(
            "placed_at", to_interval_string(length), to_interval_string(step)
        )
        agg_funcs = {
            "orders": F.sum,
            "revenue": F.sum,
            "largest_total": F.max,
            "guest_orders": F.sum,
        }
        self._windows = KeyedTable(
            base_dir / "windows", _WINDOWS_SCHEMA, ["window_start"], agg_funcs
        )

    def read(self) -> DataFrame:
        return self._windows.read()

    def process_new(self, orders: DataFrame, batch_id: int) -> None:
        order_total = F.coalesce("total_price", F.lit(0.0))
        updates = orders.select(
            self._window["start"].alias("window_start"),
            F.lit(1).alias("orders"),
            order_total.alias("revenue"),
            order_total.alias("largest_total"),
            (~is_non_empty("user_id")).cast("int").alias("guest_orders"),
        )
        self._windows.merge(updates, batch_id)


class SoldOutAlerts(NewOrderJob):
    """Emits one alert per product, for the order that exhausts its ``stock``."""

    def __init__(self, web_orders: DataFrame, stock: DataFrame, base_dir: Folder):
        super().__init__(
            web_orders.select("order_id", "order_seq", "placed_at", "order_items"),
            base_dir,
        )
        self._ledger = ClaimLedger(base_dir / "claimed", stock)
        self._alerts = RollingTable(base_dir / "alerts", _ALERTS_SCHEMA)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def process_new(self, orders: DataFrame, batch_id: int) -> None:
        with self._ledger.entering(orders, batch_id, "order_items") as (
            claims,
            balances,
        ):
            self._alerts.write(find_stockouts(claims, balances), batch_id)
