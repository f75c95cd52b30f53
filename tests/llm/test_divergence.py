import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.llm import divergence
from millrace.llm.divergence import source_divergence
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

DOCS_SCHEMA = "text string, lang string, source string"


def reference_divergence(rows: list[tuple], min_documents: int):
    """Build a dense, smoothed term distribution per source and compare all source pairs within each language."""

    def smoothed_distribution(
        documents: list[list[str]], vocabulary: list[str]
    ) -> dict[str, int]:
        counts = Counter(term for terms in documents for term in terms)
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def rank_by_score(scores: dict[str, int]) -> list[tuple]:
        sorted_entries = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(sorted_entries, 1)]

    def triangular_discrimination(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    corpus = defaultdict(lambda: defaultdict(list))
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        corpus[lang or ""][source or ""].append(terms)
    for lang, sources in corpus.items():
        documents = [terms for source_docs in sources.values() for terms in source_docs]
        doc_frequencies = Counter(term for terms in documents for term in set(terms))
        vocabulary = [
            term for term, count in doc_frequencies.items() if count >= min_documents
        ]
        lang_dist, source_dists = smoothed_distribution(documents, vocabulary), {
            source: smoothed_distribution(source_docs, vocabulary)
            for source, source_docs in sources.items()
        }
        for source, dist in source_dists.items():
            pairs = {
                peer: sum(triangular_discrimination(dist[t], q[t]) for t in vocabulary)
                for peer, q in source_dists.items()
                if peer != source
            }
            source_terms = {term for terms in sources[source] for term in terms}
            terms = {
                t: triangular_discrimination(dist[t], lang_dist[t])
                for t in vocabulary
                if t in source_terms and dist[t] > lang_dist[t]
            }
            yield from (
                (lang, source, "pair", *entry) for entry in rank_by_score(pairs)
            )
            yield from (
                (lang, source, "term", *entry) for entry in rank_by_score(terms)[:10]
            )


def test_many_skewed_sources_match_reference(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_CELLS_PER_SCATTER", 50)
    monkeypatch.setattr(divergence, "_CELLS_PER_BATCH", 30)
    monkeypatch.setattr(divergence, "_HELD_BYTES", 1)
    rng = random.Random(0)
    sources = [rng.choice(["hot", f"s{n % 40}", f"s{n % 3}"]) for n in range(500)]
    rows = [
        (generate_prose(n, n % 60, lang), lang, sources[n])
        for n, lang in enumerate(["aa", "aa", "bb", "dd"] * 125)
    ]
    rows.append((generate_prose(0, 400_000), "aa", "long"))
    result = source_divergence(
        make_df(DOCS_SCHEMA, rows).repartition(5), shard_postings=300
    )
    assert_same_rows(result, reference_divergence(rows, min_documents=10))


def test_handles_edge_case_rows_ties_and_sources_without_terms(spark, tiny_limits):
    rows = [
        (text, None, source)
        for text in EDGE_CASE_TEXTS
        for source in (None, "", "é", "😀", "￿")
    ]
    rows += [
        ("Zz_zz[ZZ`É{é@a1a\x7fa", "x", "twin"),
        ("zz zz zz É é a a a", "x", "other twin"),
        ("a a", "x", "a"),
    ] * 2
    rows += [
        (None, "x", "silent"),
        ("once", "rare", "a"),
        ("123", "rare", "b"),
        *[("alone", "single", "s")] * 2,
    ]
    rows += [
        (" ".join("abcdefghijkl😀￿"), "ties", "many"),
        ("z z z z z", "ties", "one"),
    ] * 2
    result = source_divergence(
        with_conflicting_columns(make_df(DOCS_SCHEMA, rows)), min_documents=2
    )
    assert_same_rows(result, reference_divergence(rows, min_documents=2))


def test_batch_size_is_bounded_for_term_shared_by_many_sources():
    postings = [
        {"lang": "x", "source": f"s{n}", "term": "t", "share": 1000, "baseline": 1}
        for n in range(1500)
    ]
    batch_sizes = [
        len(batch)
        for batch in divergence._accumulate_shard_contributions(
            iter([pa.RecordBatch.from_pylist(postings)])
        )
    ]
    assert (
        sum(batch_sizes) == 1500 * 1499 // 2
        and max(batch_sizes) < divergence._CELLS_PER_BATCH + 1500
    )


def test_smoothed_probability_is_exact_for_large_counts(spark):
    count, total = 10**13 + 1, 3 * 10**13 + 7
    result = make_df("count long, mass long", [(count, total)]).select(
        divergence._smoothed_probability(F.col("count"), "mass", 2)
    )
    assert result.first()[0] == 1 + 10**9 * (count + 2) // total


def test_handles_empty_input_and_rejects_invalid_smoothing(spark):
    assert source_divergence(make_df(DOCS_SCHEMA, [])).collect() == []
    with pytest.raises(SettingsError, match="at least 1"):
        source_divergence(make_df(DOCS_SCHEMA, []), smoothing=0)
