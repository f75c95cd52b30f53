"""Tests for the built-in corpus jobs, run against the sample tables."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.llm import plans
from millrace.llm.sql import (
    ADD_ONE_SCORES,
    BASE_STATISTICS,
    HARD_NEGATIVES,
    SOURCE_DIVERGENCE,
    SOURCE_TARGETS,
)
from tests.llm import test_embedding_duplicates, test_near_duplicates
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(
        sorted(
            zip(
                arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True
            )
        )
    )


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return collect_rows(connection.sql(query).to_arrow_table())


def test_token_counts_and_round_trip(spark, folder, tokenizer):
    expected_counts, expected_digests = [], []
    for doc_id, text in read_column_by_id(folder, "documents", "text").items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected_counts.append(
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
        )
        expected_digests.append(
            (
                doc_id,
                len(token_ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_same_rows(plans.token_counts(spark, folder), expected_counts)
    assert_same_rows(plans.bpe_round_trip(spark, folder), expected_digests)


@pytest.mark.parametrize(
    ("plan", "fold", "folds", "table", "truth", "prediction"),
    [
        (plans.quality_scores, 0, 5, "labels", "quality", "predicted"),
        (plans.languages, 2, 4, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_accuracy(spark, folder, plan, fold, folds, table, truth, prediction):
    rows = plan(spark, folder).collect()
    labels_by_id = read_column_by_id(folder, table, truth)
    assert sorted(row.doc_id for row in rows) == list(
        read_column_by_id(folder, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    is_correct = [
        row[prediction] == labels_by_id[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert np.mean(is_correct) > 0.97


def test_source_mix(spark, folder):
    sources_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source"
    )
    allocations_df = plans.source_mix(spark, folder).join(sources_df, "doc_id")
    source_totals_df = allocations_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    assert_same_rows(source_totals_df, run_duckdb_query(folder, SOURCE_TARGETS))
    assert allocations_df.where("taken > 2 * size").isEmpty()


def test_language_model_scores(spark, folder):
    scores_df = plans.language_model_scores(spark, folder)
    actual = sorted(collect_rows(scores_df.drop("score")))
    expected = sorted(run_duckdb_query(folder, ADD_ONE_SCORES))
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)
    assert (
        scores_df.where("held_out")
        .agg(F.avg(F.expr("int(score > base_score)")))
        .first()[0]
        > 0.95
    )


def test_url_verdicts(spark, folder):
    rules = {
        "example.com/de/": "block",
        "example.net/en/": "allow",
        "org/fr/": "allow",
        "net/": "block",
    }
    expected = []
    for page_id, url in read_column_by_id(folder, "pages", "url").items():
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        normalized_url = f".{host.encode().lower().decode()}{slash}{path}"
        rule = next(
            (
                rule
                for rule in rules
                if re.match(rf"[^/]*\.{re.escape(rule)}", normalized_url)
            ),
            None,
        )
        expected.append(
            (page_id, normalized_url[1 : len(host) + 1], slash + path, rule)
        )
    verdicts_df = plans.url_verdicts(spark, folder)
    assert_same_rows(verdicts_df.select("page_id", "host", "path", "rule"), expected)
    for row in verdicts_df.collect():
        assert row.verdict == rules.get(
            row.rule, "block" if (row.bad_rate_bound or 0) > 0.5 else "allow"
        )


def test_near_duplicates_match_brute_force(spark, sample_data):
    small_data_dir = str(sample_data / "sf0.001")
    expected = test_near_duplicates.plain_groups(
        read_column_by_id(small_data_dir, "documents", "text"), percent=85
    )
    assert_same_rows(plans.near_duplicates(spark, small_data_dir), expected)


def test_embedding_duplicates_match_brute_force(spark, folder, tmp_path):
    samples = test_embedding_duplicates.units(
        np.array(list(read_column_by_id(folder, "embeddings", "embedding").values()))
    )
    near_duplicates = test_embedding_duplicates.rotate_randomly(
        samples[:60], 0.95, np.random.default_rng(0)
    )
    vectors = np.vstack([samples, near_duplicates, samples[50:70]])
    embeddings_df = make_df(
        test_embedding_duplicates.VECTORS_SCHEMA, enumerate(vectors.tolist())
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = test_embedding_duplicates.reference_duplicate_groups(vectors)
    assert_same_rows(plans.embedding_duplicates(spark, str(tmp_path)), expected)
    assert sum(not is_kept for *_, is_kept in expected) == 80


def test_hard_negatives(spark, folder):
    assert_same_rows(
        plans.hard_negatives(spark, folder), run_duckdb_query(folder, HARD_NEGATIVES)
    )


def test_quality_rule_verdicts(spark, folder):
    verdicts_df = plans.quality_rule_verdicts(spark, folder)
    labels_by_id = read_column_by_id(folder, "labels", "quality")
    assert_same_rows(
        verdicts_df.drop("kept", "score", "reason", "held_out"),
        run_duckdb_query(folder, BASE_STATISTICS),
    )
    held_out_rows = [
        row
        for row in verdicts_df.collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert (
        np.mean(
            [
                row.kept == (labels_by_id[row.doc_id] and not row.base_failed)
                for row in held_out_rows
            ]
        )
        > 0.97
    )


def test_source_divergences(spark, folder):
    assert_same_rows(
        plans.source_divergences(spark, folder),
        run_duckdb_query(folder, SOURCE_DIVERGENCE),
    )
