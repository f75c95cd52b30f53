"""User profile tables derived from the users topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import avro
from millrace.operators.decoding import decode_framed_avro
from millrace.operators.users import (
    profile_changes,
    profile_history,
    with_profile_as_of,
)
from millrace.sources.storage import create_work_folder
from millrace.sources.tables import Tables
from millrace.streaming.replay import Replay
from millrace.streaming.users import UserTable


def user_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains a table of current profiles by merging streamed upserts and deletes from the users topic."""
    tables = Tables(spark, data_dir)
    replay = Replay.in_order_of(tables.log("users"), "created_at")
    profiles = replay.feed(
        UserTable(
            replay.stream(), create_work_folder(spark, "user-table"), tables.registry()
        )
    )
    return profiles.select(
        F.hex("msg_key").alias("key_hex"), "record.*", "partition_no", "msg_offset"
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds each user's profile history with a validity interval per version (SCD Type 2)."""
    return profile_history(_read_profile_changes(Tables(spark, data_dir)))


def orders_with_user_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins each web order to the buyer's profile as of the time the order was placed."""
    tables = Tables(spark, data_dir)
    return with_profile_as_of(tables.read("web_orders"), _read_profile_changes(tables))


def _read_profile_changes(tables: Tables) -> DataFrame:
    return profile_changes(
        decode_framed_avro(tables.log("users"), tables.registry(), avro.USER)
    )
