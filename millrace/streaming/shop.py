"""Shop services connected by topics. Each has its own checkpoint and can be stopped independently.

web orders -> OrderIntake -> [orders] -> OrderProcessor -> [items_ordered]    -> Inventory
                                                        -> [orders_completed] -> Notifier
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_encode import encode_json
from millrace.functions.orders import filter_valid_items
from millrace.operators.decoding import apply_error_policy, decode_json_values
from millrace.operators.delivery import build_envelopes
from millrace.operators.orders import COMPLETED, ORDERED, STATUS_FIELDS, valid_events
from millrace.operators.stock import CONFIRMED, check_orders
from millrace.producers import produce_orders
from millrace.schemas import (
    LONG,
    LOW_WATERMARK,
    ORDER,
    POSITION,
    STRING,
    TIMESTAMP,
    struct_of,
)
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder
from millrace.sources.topic_log import TopicLog
from millrace.streaming.dedup import NewOrderJob
from millrace.streaming.job import AppendJob, ForeachBatchJob, catch_up_concurrently
from millrace.streaming.sales import ClaimLedger

ORDERS_TOPIC = "orders"
ITEMS_ORDERED_TOPIC = "items_ordered"
COMPLETED_TOPIC = "orders_completed"

_STORED_ORDERS_SCHEMA = struct_of(
    ORDER, order_seq=LONG, placed_at=TIMESTAMP, status=STRING
)
_STOCK_SCHEMA = struct_of(product_id=STRING, stock_units=LONG)
_EVENT_COLUMNS = (*POSITION, "msg_value", "created_at")


class OrderIntake(ForeachBatchJob):
    """Publishes the web server's orders, which must arrive in ``order_seq`` order."""

    def __init__(self, web_orders: DataFrame, log: TopicLog, base_dir: Folder):
        super().__init__(web_orders, base_dir)
        self._log = log

    def read(self) -> DataFrame:
        return self._log.read(ORDERS_TOPIC)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        produce_orders(
            batch, self._log, ORDERS_TOPIC, key=F.col("order_id"), batch_id=batch_id
        )


class OrderProcessor(NewOrderJob):
    """Checks new orders against stock, stores them with their status, and publishes events for confirmed orders.

    Stock is allocated in send order, regardless of how the topic's partitions are split into micro-batches.
    """

    def __init__(
        self,
        input_log: TopicLog,
        output_log: TopicLog,
        stock: DataFrame,
        base_dir: Folder,
    ):
        messages = input_log.subscribe(
            ORDERS_TOPIC,
            columns=[*_EVENT_COLUMNS, "msg_key", "send_seq", LOW_WATERMARK],
        )
        raw_orders = messages.select(
            *POSITION,
            "msg_value",
            LOW_WATERMARK,
            F.col("msg_key").cast("string").alias("order_id"),
            F.col("send_seq").alias("order_seq"),
            F.col("created_at").alias("placed_at"),
        )
        super().__init__(raw_orders, base_dir)
        self._outgoing = output_log
        self._ledger = ClaimLedger(base_dir / "claimed", stock)
        self._orders = RollingTable(base_dir / "orders", _STORED_ORDERS_SCHEMA)

    def read(self) -> DataFrame:
        return self._orders.read()

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Decode order payloads. Deduplication uses the message key, so only new orders are decoded."""
        decoded = apply_error_policy(decode_json_values(orders, ORDER), "fail")
        return decoded.select("record.*", "order_seq", "placed_at")

    def process_new(self, orders: DataFrame, batch_id: int) -> None:
        with self._ledger.entering(
            orders.select("order_seq", "items"), batch_id, "items"
        ) as (claims, balances):
            stored = self._orders.append(
                orders.join(check_orders(claims, balances), "order_seq"), batch_id
            )
        confirmed = stored.where(F.col("status") == CONFIRMED)
        items_ordered = _build_order_events(
            confirmed, ITEMS_ORDERED_TOPIC, ORDERED, "items"
        )
        self._outgoing.publish(
            items_ordered.unionByName(
                _build_order_events(confirmed, COMPLETED_TOPIC, COMPLETED)
            ),
            batch_id,
        )


class Inventory(ForeachBatchJob):
    """Subtracts ordered quantities from the initial ``stock``."""

    caches_batches = False

    def __init__(self, log: TopicLog, stock: DataFrame, base_dir: Folder):
        events = valid_events(
            log.subscribe(ITEMS_ORDERED_TOPIC, columns=_EVENT_COLUMNS)
        )
        items = events.select(F.inline(filter_valid_items("items")))
        super().__init__(
            items.select("product_id", (-F.col("quantity")).alias("stock_units")),
            base_dir,
        )
        self._stock = KeyedTable(
            base_dir / "stock",
            _STOCK_SCHEMA,
            ["product_id"],
            {"stock_units": F.sum},
            looked_up=True,
        )
        self._stock.merge(stock, -1)

    def read(self) -> DataFrame:
        return self._stock.read()

    def units_of(self, products: DataFrame) -> DataFrame:
        """Return the stock for each ``product_id`` in ``products``, reading only the matching buckets."""
        return self._stock.read_for(products).join(
            products.select("product_id").distinct(), "product_id", "semi"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._stock.merge(batch, batch_id)


class Notifier(AppendJob):
    """Writes a notification for each completed order with a non-empty ``user_id``."""

    def __init__(self, log: TopicLog, base_dir: Folder):
        completed = valid_events(
            log.subscribe(COMPLETED_TOPIC, columns=_EVENT_COLUMNS), STATUS_FIELDS
        )
        super().__init__(
            completed.where(F.col("user_id") != "").select(
                "order_id", "user_id", "created_at"
            ),
            base_dir,
        )


class Shop:
    """Sets up all four services and their topics under one base directory."""

    def __init__(
        self,
        web_orders: DataFrame,
        stock: DataFrame,
        base_dir: Folder,
        partitions: int = 6,
    ):
        input_log = TopicLog.create(
            base_dir / "incoming-log", {ORDERS_TOPIC: partitions}
        )
        output_topics = dict.fromkeys(
            [ITEMS_ORDERED_TOPIC, COMPLETED_TOPIC], partitions
        )
        output_log = TopicLog.create(base_dir / "outgoing-log", output_topics)
        self.intake = OrderIntake(web_orders, input_log, base_dir / "intake")
        self.desk = OrderProcessor(input_log, output_log, stock, base_dir / "desk")
        self.inventory = Inventory(output_log, stock, base_dir / "inventory")
        self.notifier = Notifier(output_log, base_dir / "notifier")

    def catch_up(self) -> None:
        catch_up_concurrently(self.intake, self.desk, self.inventory, self.notifier)

    def read(self) -> DataFrame:
        """Return one row per order (status and notification count) and one per product (remaining stock)."""
        notification_counts = (
            self.notifier.read().groupBy("order_id").agg(F.count("*").alias("amount"))
        )
        orders = (
            self.desk.read()
            .join(notification_counts, "order_id", "left")
            .fillna(0, "amount")
        )
        order_rows = orders.select(F.lit("order"), "order_id", "status", "amount")
        product_rows = self.inventory.read().select(
            F.lit("product"), "product_id", F.lit(None), "stock_units"
        )
        return order_rows.union(product_rows).toDF(
            "kind", "entity_id", "status", "amount"
        )


def _build_order_events(
    orders: DataFrame, topic: str, status: str, *extra_cols: str
) -> DataFrame:
    payload = encode_json(
        F.struct("order_id", "user_id", F.lit(status).alias("status"), *extra_cols)
    )
    return build_envelopes(
        orders,
        topic,
        key=F.col("order_id"),
        value=payload,
        seq="order_seq",
        created_at="placed_at",
    )
