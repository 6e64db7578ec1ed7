"""Check every corpus query against a brute-force reference on realistic, edge-case and empty tables."""

import math
import re
from collections import Counter

import duckdb
import pytest

from ratewake.llm import policy, queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import SCHEMAS, collect_multiset, read


@pytest.fixture
def docs(corpus_dir):
    return read(corpus_dir, "documents")


@pytest.mark.parametrize(
    "name", ["url_filter", "benchmark_contamination", "substring_dedup"]
)
def test_query_matches_sql_reference(result_of, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).fetchall()
    assert collect_multiset(result_of(getattr(queries, name), corpus_dir)) == Counter(
        expected
    )


def test_url_filter(result_of, corpus_dir):
    assert collect_multiset(result_of(queries.url_filter, corpus_dir)) == Counter(
        (page["page_id"], *brute_force.classify_url(page["url"], policy.URL_RULES))
        for page in read(corpus_dir, "pages")
    )


def test_secret_scan(spark, corpus_dir, docs):
    def build_expected_row(doc):
        spans = brute_force.find_base_secrets(doc["text"])
        counts = Counter(kind for kind, _, _ in spans)
        digest = brute_force.sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        return doc["doc_id"], counts["assign"], counts["access"], counts["hex"], digest

    rows = queries.secret_scan(spark, corpus_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(map(build_expected_row, docs))
    for row in rows:
        base_spans = re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans)
        assert brute_force.sha256(",".join(base_spans)) == row.base_sha256


def test_language_model_scores(spark, corpus_dir, docs):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[:5]), row[5]))

    rows = sort_rows(queries.language_model_scores(spark, corpus_dir).collect())
    expected = sort_rows(brute_force.compute_unigram_scores(docs))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    base_scores = [row[5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(base_scores, rel=1e-11)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_simhash_near_duplicates(spark, corpus_dir, docs):
    result = queries.simhash_near_duplicates(spark, corpus_dir)
    assert collect_multiset(result) == Counter(brute_force.find_near_duplicates(docs))


def test_benchmark_contamination(result_of, corpus_dir, docs):
    expected = brute_force.measure_contamination(docs, read(corpus_dir, "benchmark"))
    assert collect_multiset(
        result_of(queries.benchmark_contamination, corpus_dir)
    ) == Counter(expected)


def test_source_mixture(spark, corpus_dir, docs):
    rows = queries.source_mixture(spark, corpus_dir).collect()
    sizes = Counter(
        (doc["doc_id"], len(brute_force.words(doc["text"]))) for doc in docs
    )
    assert Counter((row.doc_id, row.size) for row in rows) == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, (size, target) in brute_force.compute_mixture_targets(docs).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        max_size = max(row.size * sizes[row.doc_id, row.size] for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max_size / 2


def test_quality_classifier(spark, corpus_dir, docs):
    rows = queries.quality_classifier(spark, corpus_dir).collect()
    folds = Counter(
        (doc["doc_id"], brute_force.in_fold(doc["doc_id"], 2, 4)) for doc in docs
    )
    assert Counter(row[:2] for row in rows) == folds
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_quality_rules(spark, corpus_dir, docs):
    rows = queries.quality_rules(spark, corpus_dir).collect()
    expected = Counter(
        (doc["doc_id"], *brute_force.compute_quality_metrics(doc["text"]))
        for doc in docs
    )
    assert Counter(row[:7] for row in rows) == expected
    assert all(row.kept is False for row in rows if row.base_failed)


def test_pii_pseudonyms(spark, corpus_dir, docs):
    rows = queries.pii_pseudonyms(spark, corpus_dir).collect()
    lengths = Counter((doc["doc_id"], doc["text"] and len(doc["text"])) for doc in docs)
    assert Counter((row.doc_id, row.text and len(row.text)) for row in rows) == lengths
    originals = {(doc["doc_id"], doc["text"]) for doc in docs}
    assert all(
        ((row.doc_id, row.text) in originals) == (row.n_pii == 0) for row in rows
    )


def test_substring_dedup(result_of, corpus_dir, docs):
    assert collect_multiset(result_of(queries.substring_dedup, corpus_dir)) == Counter(
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for doc_id, words, retained_words in brute_force.remove_duplicate_spans(
            docs, 50
        )
    )
