"""Route messages to queues according to binding rules.

Bindings are pre-aggregated per queue, so routing is a join that never aggregates the messages and supports streaming.
Messages are shuffled only if the rules are too large to broadcast. Both operators add ``queue_name`` and the number of
matching ``bindings``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.text import decode_utf8
from millrace.operators.joins import hot_key_hashes, lookup_join, salted_join
from millrace.operators.sizing import broadcast_if_small

# Maximum number of regexes precompiled as literals in the plan. The rest are compiled during row evaluation.
_COMPILED_PATTERNS = 64
_CATCH_ALL = b"*"


def route_by_key(
    messages: DataFrame, bindings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Route messages using non-pattern bindings: an exact key, or a null key that matches the whole topic.

    Each message is joined on both its own key and the catch-all, so the join produces only matching queues,
    regardless of how many queues the topic has. If a queue matches both, only the exact-key copy is kept.

    In a shuffle join, the catch-all and the null key are always salted, since a whole topic may share them.
    Hot keys sampled from a batch of ``messages``, or from a stream's stored ``history``, are salted too.
    """
    rules = (
        bindings.where(~F.col("is_pattern"))
        .groupBy(
            "topic",
            "queue_name",
            F.coalesce(_exact_match_key("binding_key"), F.lit(_CATCH_ALL)).alias(
                "selector"
            ),
        )
        .count()
    )
    exact_key = _exact_match_key("msg_key")
    is_catch_all = F.col("selector") == F.lit(_CATCH_ALL)
    broadcast_rules = broadcast_if_small(rules)
    should_sample = broadcast_rules is None and history is not None
    hot_hashes = (
        hot_key_hashes(history.withColumn("selector", exact_key), ["topic", "selector"])
        if should_sample
        else []
    )

    def join_rules(
        df: DataFrame, renames: dict[str, str], on: list[str], how: str
    ) -> DataFrame:
        if broadcast_rules is not None:
            return df.join(
                F.broadcast(broadcast_rules.withColumnsRenamed(renames)), on, how
            )
        selector = F.coalesce(on[-1], F.lit(_CATCH_ALL))
        is_hot = (selector == F.lit(_CATCH_ALL)) | F.xxhash64("topic", selector).isin(
            hot_hashes
        )
        return salted_join(df, rules.withColumnsRenamed(renames), on, how, is_hot)

    exploded = messages.withColumn(
        "selector", F.explode(F.array(exact_key, F.lit(_CATCH_ALL)))
    )
    alternate_selector = F.when(is_catch_all, exact_key).otherwise(F.lit(_CATCH_ALL))
    candidates = join_rules(exploded, {}, ["topic", "selector"], "inner").withColumn(
        "other_way", alternate_selector
    )
    alternate_renames = {"selector": "other_way", "count": "other_count"}
    matched = join_rules(
        candidates, alternate_renames, ["topic", "queue_name", "other_way"], "left"
    )
    binding_count = (
        (F.col("count") + F.zeroifnull("other_count")).cast("int").alias("bindings")
    )
    return matched.where(~is_catch_all | F.col("other_count").isNull()).select(
        "queue_name", *messages.columns, binding_count
    )


def route_by_pattern(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Route messages by matching dot-separated keys to patterns: ``*`` matches one word, ``#`` zero or more."""
    rules = bindings.where("is_pattern").withColumn(
        "regex", pattern_to_regex(F.col("binding_key"))
    )
    queues = rules.groupBy("topic", "queue_name").agg(
        F.count_if(F.col("binding_key").isNull()).alias("catch_all"),
        F.collect_list("regex").alias("regexes"),
    )
    literal_regexes = [
        row.regex
        for row in rules.select("regex").dropna().distinct().take(_COMPILED_PATTERNS)
    ]
    dotted_key = F.col("dotted_words")

    def matches_key(regex: Column) -> Column:
        is_match = F.when(dotted_key.isNull(), False)
        for literal_regex in literal_regexes:
            is_match = is_match.when(
                regex == literal_regex, dotted_key.rlike(literal_regex)
            )
        return is_match.otherwise(F.rlike(dotted_key, regex))

    dotted_key_expr = F.when(
        is_non_empty("msg_key"), F.concat(F.lit("."), decode_utf8(F.col("msg_key")))
    )
    candidates = lookup_join(
        messages.withColumn("dotted_words", dotted_key_expr), queues, ["topic"]
    )
    return _fan_out_messages(
        candidates,
        messages,
        F.col("catch_all") + F.array_size(F.filter("regexes", matches_key)),
    )


def pattern_to_regex(pattern: Column) -> Column:
    """Convert a binding pattern to a regex for keys in which every word is prefixed with a dot.

    Each sequence of words after a ``#`` is an atomic group that commits to its first match. This loses no matches
    and prevents backtracking in patterns with several ``#`` wildcards.
    """

    def word_to_regex(word: Column) -> Column:
        escaped = F.regexp_replace(word, r"\p{Punct}", r"\\$0")
        return (
            F.when(word == "#", r")(?>.*?(?![^.])")
            .when(word == "*", r"\.[^.]*+")
            .otherwise(F.concat(F.lit(r"\."), escaped, F.lit(r"(?![^.])")))
        )

    regex_body = F.array_join(F.transform(F.split(pattern, r"\."), word_to_regex), "")
    return F.concat(F.lit(r"(?s)\A(?>"), regex_body, F.lit(r"\z)"))


def _exact_match_key(key_column: str) -> Column:
    """Prefix an exact-match key so it cannot collide with ``_CATCH_ALL``. Nulls are preserved."""
    return F.concat(F.lit(b"="), F.col(key_column).cast("binary"))


def _fan_out_messages(
    candidates: DataFrame, messages: DataFrame, binding_count: Column
) -> DataFrame:
    # Use a generator rather than filtering on a derived column, so the rules are evaluated only once per row.
    nonzero_counts = F.array_remove(F.array(binding_count.cast("int")), 0)
    return candidates.select(
        "queue_name", *messages.columns, F.explode(nonzero_counts).alias("bindings")
    )
