"""All credentials in these tests are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewake.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from ratewake.llm.trigrams import build_trigram_index, build_trigram_query
from tests.llm.corpora import collect_multiset, create_documents_df

ACCESS_KEY, DIGEST = "AKIA" + "Q7" * 8, "ab12" * 8
PATTERNS = [rule.pattern for rule in DEFAULT_RULES] + [
    "ab(cd|ef)+g?hij",
    "(abc)*de[^f]ghi|xyz{2,3}",
    r"^é[ab][cd][ef][gh][ij]k(?:lmn){0,20}",
]


def matches_trigram_query(query, text):
    return all(trigram in text.lower() for trigram in query.trigrams) and all(
        any(matches_trigram_query(option, text) for option in choice)
        for choice in query.choices
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    matches = st.from_regex(
        re.compile(pattern, re.ASCII), alphabet=st.characters(codec="latin-1")
    )
    assert matches_trigram_query(build_trigram_query(pattern), data.draw(matches))


def test_trigram_queries_filter_non_matching_text_when_possible():
    assert build_trigram_query("AKIA[A-Z]+").trigrams == {"aki", "kia"}
    assert not matches_trigram_query(
        build_trigram_query("(?i)token|api_?key"), "tok api key"
    )
    assert [
        rule.kind for rule in DEFAULT_RULES if not build_trigram_query(rule.pattern)
    ] == ["hex"]


def test_index_deduplicates_trigrams_per_document(spark):
    postings = build_trigram_index(create_documents_df(spark, ["AbAba", "ab", None]))
    assert collect_multiset(postings, "trigram", "doc_key.id") == {
        ("aba", 0): 1,
        ("bab", 0): 1,
    }


def test_indexed_rules_scan_only_candidates_and_unindexed_rules_scan_all_documents(
    spark,
):
    docs = create_documents_df(spark, [f"{ACCESS_KEY} {DIGEST}"] * 2)
    rows = scan_secrets(
        docs, postings=build_trigram_index(docs.where("doc_id = 0"))
    ).collect()
    kinds = {row.doc_id: [span.kind for span in row.spans] for row in rows}
    assert kinds == {0: ["access", "hex"], 1: ["hex"]}


def test_rules_without_trigrams_do_not_require_an_index(spark):
    rules = [SecretRule("pin", r"\d+", min_length=3)]
    assert scan_secrets(
        create_documents_df(spark, ["😀 12 345"]), rules
    ).first().spans == [("pin", 5, 8)]


def test_detects_additional_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
        "github_token": "ghp_" + "x1" * 18,
        "slack_token": "xoxb-" + "1" * 12,
        "stripe_key": "sk_live_" + "x1" * 12,
        "google_key": "AIza" + "x" * 35,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
        "url_login": "://name:madeup@",
    }
    rows = scan_secrets(
        create_documents_df(spark, [f"é {text} é" for text in samples.values()])
    ).sort("doc_id")
    expected = [[(kind, 2, 2 + len(text))] for kind, text in samples.items()]
    assert [row.spans for row in rows.collect()] == expected


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    expected_by_input = {
        f"é😀 token={DIGEST} und {ACCESS_KEY}{DIGEST} ü": "é😀 # und # ü",
        f"{ACCESS_KEY}\n{DIGEST}": "#\n#",
        f"{DIGEST} é " * 5000: "# é " * 5000,
        "token=short": "token=short",
        "": "",
        None: None,
    }
    rows = (
        redact_secrets(create_documents_df(spark, expected_by_input), mask="#")
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(expected_by_input.values())


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    scan_secrets(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
