"""Validate user input and track profile changes over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.text import parse_long, extract_single_word
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import (
    as_of_join,
    running_max,
    last_non_null,
    with_running_aggregates,
    total,
)
from millrace.schemas import TOPIC_SORT_COLUMNS, USER
from millrace.sources.storage import materialize

ACCEPTED = "accepted"


def validate_inputs(user_inputs: DataFrame) -> DataFrame:
    """Add each row's validation ``outcome`` and, for "accepted" rows, the typed User ``record``."""
    parsed_columns = {
        "command": extract_single_word("command_text"),
        "name": extract_single_word("name_text"),
        "favorite_number": parse_long(extract_single_word("number_text")),
        "favorite_color": extract_single_word("color_text"),
    }
    # Validate in prompt order and report the first failure.
    outcome = (
        F.when(F.col("command").isNull(), "reading command failed")
        .when(F.col("command") != "send", "ignored")
        .when(F.col("name").isNull(), "reading name failed")
        .when(F.col("favorite_number").isNull(), "reading favorite number failed")
        .when(F.col("favorite_color").isNull(), "reading favorite color failed")
        .otherwise(ACCEPTED)
    )
    validated = user_inputs.withColumns(parsed_columns).withColumn("outcome", outcome)
    record = F.when(F.col("outcome") == ACCEPTED, F.struct(*USER.names))
    return validated.select(*user_inputs.columns, "outcome", record.alias("record"))


def profile_changes(decoded: DataFrame) -> DataFrame:
    """Return the decoded user messages that change a profile. A null ``record`` is a tombstone."""
    return decoded.where(is_non_empty("msg_key") & F.col("fault").isNull()).select(
        "msg_key", *TOPIC_SORT_COLUMNS, "record"
    )


def profile_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging a key's consecutive identical profiles into one validity period."""
    next_change = last_non_null(F.struct("created_at", "record"))
    changes_with_next = with_running_aggregates(
        materialize(changes),
        ["msg_key"],
        TOPIC_SORT_COLUMNS,
        descending=True,
        following=next_change,
    )
    is_version_end = ~F.col("record").eqNullSafe(F.col("following.record"))
    profiles = changes_with_next.where(F.col("record").isNotNull()).select(
        *changes.columns,
        is_version_end.cast("int").alias("ends_run"),
        F.when(is_version_end, F.col("following.created_at")).alias("valid_to"),
    )
    versioned = with_running_aggregates(
        materialize(profiles),
        ["msg_key"],
        TOPIC_SORT_COLUMNS,
        runs_ended=total("ends_run"),
    )
    version_no = F.coalesce("runs_ended", F.lit(0)) + 1
    return versioned.groupBy(
        F.hex("msg_key").alias("key_hex"),
        version_no.alias("version_no"),
        *[f"record.{n}" for n in USER.names],
    ).agg(
        F.count("*").alias("messages"),
        F.min("created_at").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
    )


def with_profile_as_of(web_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each order to its user's profile as of ``placed_at``, with a state of "found", "deleted" or "none"."""
    orders = web_orders.select(
        "order_seq",
        "user_id",
        "placed_at",
        F.col("user_id").cast("binary").alias("msg_key"),
    )
    history = materialize(changes).select(
        "msg_key",
        F.col("created_at").alias("placed_at"),
        F.struct(*TOPIC_SORT_COLUMNS, "record").alias("change"),
    )
    state = (
        F.when(F.col("latest").isNull(), "none")
        .when(F.col("latest.record").isNull(), "deleted")
        .otherwise("found")
    )
    return as_of_join(
        orders, history, ["msg_key"], "placed_at", latest=running_max("change")
    ).select(
        "order_seq",
        "user_id",
        state.alias("profile_state"),
        F.col("latest.created_at").alias("profile_at"),
        "latest.record.*",
    )


def preferred_contacts(user_contacts: DataFrame) -> DataFrame:
    """Return each contactable user's ``channel`` and ``address`` from their latest row, preferring email to SMS."""
    latest_contacts = (
        user_contacts.where(F.col("user_id") != "")
        .groupBy("user_id")
        .agg(F.max(F.struct("updated_at", "email", "phone")).alias("contact"))
    )
    email = F.col("contact.email")
    phone = F.col("contact.phone")
    return latest_contacts.where(is_non_empty(email) | is_non_empty(phone)).select(
        "user_id",
        F.when(is_non_empty(email), "email").otherwise("sms").alias("channel"),
        F.when(is_non_empty(email), email).otherwise(phone).alias("address"),
    )


def with_contact(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``channel`` and ``address`` from :func:`preferred_contacts`. Unmatched users get the channel "none"."""
    enriched = lookup_join(df, contacts, ["user_id"], "left").fillna("none", "channel")
    return enriched.select(*df.columns, "channel", "address")
