from itertools import product

import pytest
from pyspark.sql import functions as F

from millrace.operators.routing import route_by_key, route_by_pattern
from millrace.schemas import MESSAGE
from millrace.streaming.job import AppendJob
from millrace.streaming.replay import Replay
from tests.support.brute_force import words_match
from tests.support.builders import NOON, make_df, messages
from tests.support.compare import assert_same_rows


def get_routing_matches(patterns: list[str], keys: list[str]):
    """Bind each pattern to its own queue and return a (pattern, key index) row for every match."""
    bindings_df = make_df(
        "queue_bindings",
        [(n, "t", pattern, True, pattern) for n, pattern in enumerate(patterns)],
    )
    log_df = make_df(
        MESSAGE,
        [("t", 0, n, key.encode(), b"", None, NOON) for n, key in enumerate(keys)],
    )
    return route_by_pattern(log_df, bindings_df).select("queue_name", "msg_offset")


def generate_dotted_names(words: list[str], max_words: int) -> list[str]:
    return [
        ".".join(segments)
        for length in range(1, max_words + 1)
        for segments in product(words, repeat=length)
    ]


def test_routing_matches_brute_force_for_all_short_patterns_and_keys(spark):
    patterns, keys = generate_dotted_names(["a", "", "*", "#"], 4), [
        key for key in generate_dotted_names(["a", "aa", ""], 4) if key
    ]
    expected = [
        (pattern, n)
        for pattern in patterns
        for n, key in enumerate(keys)
        if words_match(pattern.split("."), key.split("."))
    ]
    assert_same_rows(get_routing_matches(patterns, keys), expected)


def test_many_wildcards_do_not_backtrack_on_long_key(spark):
    pattern, key = "#.a." * 12 + "b", "a." * 5000
    assert_same_rows(
        get_routing_matches([pattern], [key + "b", key + "c"]), [(pattern, 0)]
    )


def test_regex_metacharacters_in_pattern_match_literally(spark):
    keys = ["(a|b)+", "\\E$", "a*", "[", "a"]
    assert_same_rows(
        get_routing_matches(keys, keys), [(key, n) for n, key in enumerate(keys)]
    )


def test_deduplicates_deliveries_across_key_and_catch_all_bindings(spark):
    rules = [("both", None), ("both", "a"), ("both", "a"), ("star", "*"), ("empty", "")]
    bindings_df = make_df(
        "queue_bindings",
        [(n, "t", key, False, queue) for n, (queue, key) in enumerate(rules)],
    )
    log_df = make_df(
        MESSAGE,
        [
            ("t", 0, n, key, b"", None, NOON)
            for n, key in enumerate([b"a", b"*", b"", None])
        ],
    )
    expected = [
        ("both", 0, 3),
        ("both", 1, 1),
        ("both", 2, 1),
        ("both", 3, 1),
        ("star", 1, 1),
        ("empty", 2, 1),
    ]
    assert_same_rows(
        route_by_key(log_df, bindings_df).select(
            "queue_name", "msg_offset", "bindings"
        ),
        expected,
    )


def test_routing_with_one_queue_per_key_avoids_cross_join(spark):
    keys_df = spark.range(150_000).select(
        F.lit("t").alias("topic"), F.col("id").cast("string").alias("binding_key")
    )
    bindings_df = keys_df.withColumns(
        {"queue_name": F.col("binding_key"), "is_pattern": F.lit(False)}
    )
    log_df = keys_df.select(
        "topic", F.col("binding_key").cast("binary").alias("msg_key")
    )
    grouped = route_by_key(log_df, bindings_df).groupBy(
        F.col("queue_name") == F.col("msg_key").cast("string"), "bindings"
    )
    assert_same_rows(grouped.count(), [(True, 1, 150_000)])


@pytest.mark.parametrize("binding_key", [None, "hot"])
def test_streaming_shuffle_join_distributes_hot_key_across_tasks(
    folder, tiny_limits, session_settings, binding_key
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    history_df = messages([b"v"] * 400, key=b"hot")
    rules = [
        (0, "t", binding_key, False, "q"),
        *[(n, "t", f"key{n}", False, "other") for n in range(1, 50)],
    ]
    replay = Replay(history_df.withColumn("installment", F.lit(0)))
    routed_df = route_by_key(
        replay.stream(), make_df("queue_bindings", rules), history_df
    )
    task_counts_df = (
        replay.feed(
            AppendJob(routed_df.select(F.spark_partition_id().alias("task")), folder)
        )
        .groupBy("task")
        .count()
    )
    row_counts = [count for _, count in task_counts_df.collect()]
    assert sum(row_counts) == 400 and max(row_counts) < 250
