import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewake.llm.host_rules import apply_quality_rules, fit_beta_prior
from tests.llm.corpora import collect_multiset, generate_text


def test_blocks_host_only_with_sufficient_failure_evidence(spark):
    host_counts = {f"usual{i}": (36 + i % 3, 4) for i in range(40)}
    host_counts |= {"spam": (10, 90), "unlucky": (1, 2), None: (1, 30)}
    rows = [
        (0, text, host)
        for host, (n_passing, n_failing) in host_counts.items()
        for text in [generate_text(1, 80)] * n_passing + ["too short"] * n_failing
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    retained_counts = collect_multiset(
        apply_quality_rules(docs, F.col("site")).filter("kept"), "host"
    )
    assert retained_counts == {
        (host,): n_passing
        for host, (n_passing, _) in host_counts.items()
        if host != "spam"
    }


def test_quality_thresholds_are_inclusive(spark):
    def make_unique_words(count, start=0):
        return " ".join(f"w{i}" for i in range(start, start + count))

    expected_failed = {
        make_unique_words(50): False,
        make_unique_words(49): True,
        f"{make_unique_words(15)} {make_unique_words(30, 100)} {make_unique_words(15)}": False,
        f"{make_unique_words(15)} {make_unique_words(29, 100)} {make_unique_words(15)}": True,
        make_unique_words(60) + "#" * 15: False,
        make_unique_words(60) + "#" * 16: True,
        make_unique_words(60) + "\nx" * 3: False,
        make_unique_words(60) + "\nx" * 4: True,
    }
    docs = spark.createDataFrame(
        list(enumerate(expected_failed)), "doc_id long, text string"
    )
    rows = apply_quality_rules(docs, F.lit("one")).sort("doc_id").collect()
    assert [row.failed for row in rows] == list(expected_failed.values())


def test_fit_beta_prior_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = spark.createDataFrame(
        np.c_[sizes, failures].tolist(), "n long, failures long"
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.15)
