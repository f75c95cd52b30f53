import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.frames import (
    bounded_sample,
    collect_top_words,
    to_utf8_bytes,
    with_computed_columns,
)
from millrace.llm.ragged import Ragged, intersection_sizes
from millrace.llm.texts import lower_ascii, split_words, word_hashes
from tests.llm.corpus import (
    make_docs_df,
    collect_sorted_by_id,
    make_ragged_texts,
    words_of,
)
from tests.support.builders import make_df, physical_plan

SETS = st.lists(st.sets(st.integers(0, 12)), max_size=6)


@settings(deadline=None)
@given(st.lists(st.text("aAZ[@é\0\x08\x0e \t\r\n\xa0", max_size=30), max_size=6))
def test_words_match_reference_and_hash_without_collisions(texts):
    words, offsets = split_words(lower_ascii(make_ragged_texts(texts)))
    decoded_words = [word.decode() for word in words.to_bytes().to_pylist()]
    assert [
        decoded_words[start:stop]
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ] == [*map(words_of, texts)]
    hashes = word_hashes(words).tolist()
    assert (
        len(set(decoded_words))
        == len(set(hashes))
        == len(set(zip(decoded_words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(SETS, SETS)
def test_intersection_sizes_match_python_sets(left, right):
    left_ragged = Ragged.of(left, np.int64)
    right_ragged = Ragged.of(right, np.int64)
    assert intersection_sizes(left_ragged, right_ragged).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
    assert intersection_sizes(left_ragged, left_ragged).tolist() == [
        [len(a & b) for b in left] for a in left
    ]


def test_chunks_cover_all_rows_and_invalid_utf8_is_replaced(spark):
    # The last value is intentionally invalid UTF-8.
    raw_df = make_df(
        "doc_id long, text binary",
        enumerate([b"", b"abc", b"long" * 9, None, b"de", b"\xff"]),
    )
    docs = raw_df.withColumn("text", F.col("text").cast("string")).coalesce(1)
    result = with_computed_columns(
        docs,
        to_utf8_bytes("text"),
        "n long",
        lambda texts: [texts.lengths],
        chunk_size=4,
    )
    assert collect_sorted_by_id(result, "n") == [0, 3, 36, 0, 2, 3]


def test_computed_column_is_evaluated_once_with_column_pruning(spark, tmp_path):
    make_docs_df(["a"]).withColumn("unused", F.lit(1)).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result = with_computed_columns(
        docs, to_utf8_bytes("text"), "n long", lambda texts: [texts.lengths]
    )
    plan = physical_plan(result.where("n > 0").select("doc_id", "n"))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "unused" not in plan
        and "Exchange" not in plan
    )


def test_top_words_breaks_ties_by_byte_order(spark):
    counts = make_df(
        "word binary, count long",
        [(b"z", 9), (b"\xff", 5), (b"c", 5), (b"b", 5), (b"a", 1)],
    )
    top_words = [
        b"".join(collect_top_words(counts, limit)["word"].to_pylist())
        for limit in (1, 2, 3, 4, 9)
    ]
    assert top_words == [b"z", b"zb", b"zbc", b"zbc\xff", b"zbc\xffa"]


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(0, 5000, 1, num_partitions), "id", 20, 5000
        ).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 20
