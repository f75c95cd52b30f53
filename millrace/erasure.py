"""Propagate user deletions across the whole log.

A tombstone in the users topic hides a profile from consumers, but the log still holds that profile's history and the
user's orders. This job writes a new log without them. Tombstones are retained so consumers still see the deletes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import avro
from millrace.functions.common import is_non_empty
from millrace.operators.decoding import decode_framed_avro, decode_json_values
from millrace.operators.joins import lookup_join
from millrace.schemas import ORDER, ORDER_EVENT, POSITION
from millrace.sources.batch_table import write_next_batch
from millrace.sources.registry import SchemaRegistry
from millrace.sources.settings_tables import TopicFormats
from millrace.sources.storage import Folder, materialize, scratch_scope
from millrace.sources.tables import filter_by_topics

PROFILE = "profile"
OWN_ORDER = "order"
LINKED = "linked"

_USER_FORMATS = ("user_framed", "user_json", "user_bare")
_ORDER_FORMATS = ("order_json", "event_json", "order_framed")
_ID_FIELDS = ("order_id", "user_id")


class ErasureResult(NamedTuple):
    """The rewritten ``log`` and two audit reports that identify messages by position only.

    ``removed`` gives the ``reason`` each message was erased. ``unattributed`` gives the ``fault`` of each invalid order
    value that was retained because it could not be attributed to a user.
    """

    log: DataFrame
    removed: DataFrame
    unattributed: DataFrame


def erase_users(
    log_df: DataFrame,
    configs_df: DataFrame,
    registry: SchemaRegistry,
    output_dir: Folder,
    users_topic: str = "users",
) -> ErasureResult:
    """Write ``log_df`` to ``output_dir`` without the messages of the users returned by :func:`get_erased_users`.

    A message is removed for the first matching reason: ``profile`` (it has an erased key in any user topic), ``order``
    (it is a valid order or event of an erased user), or ``linked`` (its key is the ID of such an order). All other
    messages are unchanged.
    """
    formats = TopicFormats(configs_df)
    non_null_df = log_df.dropna(subset="msg_value")
    # The intermediate tables identify erased users, so they must not outlive the job.
    with scratch_scope():
        erased_users_df = materialize(
            get_erased_users(filter_by_topics(log_df, users_topic))
        )
        user_keys_df = non_null_df.where(formats.among(*_USER_FORMATS)).select(
            *POSITION, "msg_key"
        )
        profiles_df = lookup_join(
            user_keys_df, erased_users_df, ["msg_key"], "semi"
        ).select(*POSITION, F.lit(PROFILE).alias("reason"))
        orders_df = _flag_orders_for_erasure(
            materialize(_extract_order_ids(non_null_df, formats, registry)),
            erased_users_df,
        )
        audit_df = write_next_batch(
            orders_df.unionByName(profiles_df, allowMissingColumns=True),
            output_dir / "findings",
        )

    removed_df = audit_df.dropna(subset="reason")
    has_personal_data = formats.among(*_USER_FORMATS, *_ORDER_FORMATS)
    retained_df = lookup_join(
        log_df.where(has_personal_data), removed_df.select(*POSITION), POSITION, "anti"
    )
    new_log_df = write_next_batch(
        log_df.where(~has_personal_data).unionByName(retained_df), output_dir / "log"
    )
    return ErasureResult(
        new_log_df,
        removed_df.drop("fault"),
        audit_df.where(F.col("reason").isNull()).drop("reason"),
    )


def get_erased_users(messages_df: DataFrame) -> DataFrame:
    """Return each non-empty ``msg_key`` whose latest message is a tombstone in every partition containing the key."""
    is_deleted = F.max_by(F.col("msg_value").isNull(), "msg_offset").alias("is_deleted")
    per_partition_df = (
        messages_df.where(is_non_empty("msg_key"))
        .groupBy("msg_key", "partition_no")
        .agg(is_deleted)
    )
    per_key_df = per_partition_df.groupBy("msg_key").agg(
        F.bool_and("is_deleted").alias("is_deleted")
    )
    return per_key_df.where("is_deleted").select("msg_key")


def _extract_order_ids(
    messages_df: DataFrame, formats: TopicFormats, registry: SchemaRegistry
) -> DataFrame:
    """Return the position, key, ``fault``, and binary order and user IDs of each message in an order topic."""

    def select_ids(decoded_df: DataFrame) -> DataFrame:
        id_cols = [
            F.col("record")[name].cast("binary").alias(name) for name in _ID_FIELDS
        ]
        return decoded_df.select(*POSITION, "msg_key", "fault", *id_cols)

    orders_df = decode_json_values(
        messages_df.where(formats.among("order_json")), ORDER, keep=_ID_FIELDS
    )
    events_df = decode_json_values(
        messages_df.where(formats.among("event_json")), ORDER_EVENT, keep=_ID_FIELDS
    )
    avro_orders_df = decode_framed_avro(
        messages_df.where(formats.among("order_framed")), registry, avro.ORDER
    )
    return (
        select_ids(orders_df)
        .union(select_ids(events_df))
        .union(select_ids(avro_orders_df))
    )


def _flag_orders_for_erasure(
    orders_df: DataFrame, erased_users_df: DataFrame
) -> DataFrame:
    """Return the positions of messages that have an erasure ``reason`` or a decoding ``fault``."""
    users_df = erased_users_df.select(
        F.col("msg_key").alias("user_id"), F.lit(OWN_ORDER).alias("by_user")
    )
    joined_df = lookup_join(orders_df, users_df, ["user_id"], "left")
    order_ids_df = (
        joined_df.where(F.col("by_user").isNotNull() & is_non_empty("order_id"))
        .select("order_id")
        .distinct()
    )
    linked_keys_df = order_ids_df.select(
        F.col("order_id").alias("msg_key"), F.lit(LINKED).alias("by_key")
    )
    flagged_df = lookup_join(joined_df, linked_keys_df, ["msg_key"], "left").withColumn(
        "reason", F.coalesce("by_user", "by_key")
    )
    return flagged_df.select(*POSITION, "reason", "fault").dropna(
        "all", subset=["reason", "fault"]
    )
