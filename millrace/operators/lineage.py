"""Trace message lineage through ``cause-id`` headers using pointer jumping.

Each message has a *path*: the furthest ancestor reached so far, the distance to it, and that ancestor's cause
as ``next_id``. Each iteration appends the path of ``next_id`` to every unresolved path, so distances at least double
and a chain of length n takes log n iterations. If any path can still be resolved, the shortest such path resolves in
the next iteration. When none does, the remaining paths are part of a cycle or lead into one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.envelope import header_text, message_id
from millrace.operators.joins import salted_join
from millrace.operators.ordered import first_per_key
from millrace.operators.sizing import broadcast_if_small
from millrace.schemas import POSITION
from millrace.sources.storage import materialize

# Broadcast joins need no shuffle, so several hops per iteration are cheap.
_MAX_BROADCAST_HOPS = 5


def trace_roots(log: DataFrame) -> DataFrame:
    """Return the root message and chain depth for every message ID.

    ``chain_state`` is ``whole``, ``broken`` (the root references a missing cause) or ``circular``.
    """
    paths, _, unresolved_count = _materialize_and_count(_init_walks(log))
    resolved_dfs = [paths.where(~_is_unresolved())]
    candidates = paths
    while unresolved_count:
        unresolved = paths.where(_is_unresolved())
        # Prune paths that no unresolved path references; they will never be referenced again.
        next_ids = unresolved.select(F.col("next_id").alias("message_id")).distinct()
        ancestor_paths = materialize(candidates.join(next_ids, "message_id"))
        paths, resolved_count, unresolved_count = _materialize_and_count(
            _extend_walks(unresolved, ancestor_paths)
        )
        if not resolved_count:
            break
        resolved_dfs.append(paths.where(~_is_unresolved()))
        candidates = paths.unionByName(ancestor_paths.where(~_is_unresolved()))

    circular = paths.where(_is_unresolved()).select(
        "message_id", F.lit("circular").alias("chain_state")
    )
    return (
        reduce(DataFrame.unionByName, resolved_dfs)
        .drop("next_id")
        .unionByName(circular, allowMissingColumns=True)
    )


def _is_unresolved() -> Column:
    return F.col("chain_state").isNull()


def _init_walks(log: DataFrame) -> DataFrame:
    id_columns = [
        message_id().alias("message_id"),
        header_text("cause-id").alias("cause"),
    ]
    messages_with_id = log.select(*id_columns, "created_at", *POSITION).where(
        is_non_empty("message_id")
    )
    return first_per_key(
        messages_with_id, ["message_id"], ["created_at", *POSITION]
    ).select(
        "message_id",
        F.col("message_id").alias("root_id"),
        F.col("topic").alias("root_topic"),
        F.lit(0).cast("long").alias("depth"),
        F.when(~is_non_empty("cause"), "whole").alias("chain_state"),
        F.nullif("cause", F.lit("")).alias("next_id"),
    )


def _extend_walks(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    lookup = ancestor_paths.select(
        F.col("message_id").alias("next_id"), F.struct("*").alias("rest")
    )
    broken_state = F.when(F.col("rest").isNull(), "broken")
    extended_columns = [
        "message_id",
        F.coalesce("rest.root_id", "root_id").alias("root_id"),
        F.coalesce("rest.root_topic", "root_topic").alias("root_topic"),
        (F.col("depth") + F.coalesce(F.col("rest.depth") + 1, F.lit(0))).alias("depth"),
        F.coalesce("chain_state", "rest.chain_state", broken_state).alias(
            "chain_state"
        ),
        F.col("rest.next_id").alias("next_id"),
    ]
    small_lookup = broadcast_if_small(lookup)
    if small_lookup is None:
        return salted_join(paths, lookup, ["next_id"], "left").select(*extended_columns)
    for _ in range(_MAX_BROADCAST_HOPS):
        paths = paths.join(F.broadcast(small_lookup), "next_id", "left").select(
            *extended_columns
        )
    return paths


def _materialize_and_count(paths: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the paths and count the resolved and unresolved ones in the same pass."""
    counts = Observation()
    observed = paths.observe(
        counts,
        F.count("chain_state").alias("ended"),
        F.count_if(_is_unresolved()).alias("open"),
    )
    return materialize(observed), counts.get["ended"], counts.get["open"]
