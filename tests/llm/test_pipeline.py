from collections import Counter

import pytest

import corpus_pipeline
from millrace.sources.storage import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_quality import LABELS_SCHEMA, generate_junk_text
from tests.support.builders import make_df

CLEAN = {
    n: (generate_prose(n, 40 + n, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 20)
}
CLEAN |= {60: (generate_prose(60, 50_000), "aa"), 61: (generate_prose(61), None)}
JUNK = {n: (generate_junk_text(n), "aa") for n in range(100, 130)}
NO_MAIN_LANGUAGE = {
    200: (
        f"{generate_prose(200, 70)} {generate_prose(200, 60, 'bb')} {generate_prose(200, 60, 'cc')}",
        None,
    )
}
NO_LETTERS = {201: (None, None), 202: ("", "aa")}
DUPLICATES = {300: CLEAN[7], 301: (CLEAN[8][0] + " ado", "cc")}
ALL_DOCS = CLEAN | JUNK | NO_MAIN_LANGUAGE | NO_LETTERS | DUPLICATES
SOURCES = ["web", "books", "news", None]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id not in JUNK)) for doc_id in ALL_DOCS if doc_id % 5
    ] + [(0, None)]
    make_df(LABELS_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, tables, tokenizer
):
    rows = [
        (doc_id, text, lang, SOURCES[doc_id % 4], len(text) if text else None)
        for doc_id, (text, lang) in ALL_DOCS.items()
    ]
    docs_df = make_df(DOCUMENTS_SCHEMA, rows + rows[:2])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == make_df(DOCUMENTS_SCHEMA, []).schema
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), tables))
        results[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["quality"] == Counter([*(ALL_DOCS.keys() - JUNK.keys()), 0, 1])
    assert id_counts["language"] == Counter([*CLEAN, *DUPLICATES, 0, 1])
    assert id_counts["near_duplicates"] == Counter(list(CLEAN))

    mixed_word_count = sum(len(words_of(row.text)) for row in results["mix"])
    assert mixed_word_count == pytest.approx(
        1.5 * sum(len(words_of(text)) for text, _ in CLEAN.values()), abs=2
    )
    assert max(id_counts["mix"].values()) == 2 and all(
        row.n_chars == len(row.text) for row in results["mix"]
    )

    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids, True)
        for row in results["mix"]
    ]
    assert sorted(
        (row.doc_id, row.token_ids, row.round_trips) for row in results["tokenize"]
    ) == sorted(expected)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 200_000)]
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, "no id", None, None, None)]
    make_df(LABELS_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = with_conflicting_columns(make_df(DOCUMENTS_SCHEMA, rows))
    results = {
        name: stage(spark, docs_df, str(tmp_path)).collect()
        for name, stage in corpus_pipeline.STAGES
    }

    assert Counter(map(tuple, results["quality"])) == Counter(rows)
    assert Counter(row.doc_id for row in results["language"]) == Counter(
        [3, 3, 4, 5, 7, 8, 9, None]
    )
    assert Counter(row.doc_id for row in results["near_duplicates"]) == Counter(
        [0, 1, 2, 3, 4, 6, 7, 9]
    )
    input_word_count = sum(len(words_of(text)) for _, text, *_ in rows)
    assert sum(len(words_of(row.text)) for row in results["mix"]) == pytest.approx(
        1.5 * input_word_count, abs=1
    )
    expected = Counter(
        tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for _, text, *_ in rows
    )
    assert (
        Counter(tuple(row.token_ids) for row in results["tokenize"] if row.round_trips)
        == expected
    )


def test_pipeline_handles_empty_corpus(spark, tables):
    make_df(DOCUMENTS_SCHEMA, []).write.parquet(f"{tables}/documents.parquet")
    result_df = corpus_pipeline.run(spark, tables)
    assert result_df.collect() == [] and "token_ids" in result_df.columns
