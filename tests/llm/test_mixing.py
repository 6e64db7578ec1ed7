import pytest
from pyspark.sql import functions as F

from ratewake.llm.mixing import assign_cyclic_weights, plan_mixture, sample_mixture
from tests.llm.corpora import collect_multiset


def corpus(spark, **counts):
    """Create ten-word documents with quality 9 for even IDs and 1 for odd IDs."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * 10, source, 1.0 if doc_id % 2 else 9.0)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, quality double"
    )


def weights(spark, **values):
    return spark.createDataFrame(list(values.items()), "source string, weight int")


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = corpus(spark, a=10, b=20, c=70, unweighted=20)
    weights_df = weights(spark, a=5, b=2, c=1, absent=3)
    plan = plan_mixture(docs, weights_df, share=1.25)
    totals = plan.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert set(collect_multiset(totals)) == {
        ("a", 200, 200, 2, 2),
        ("b", 400, 400, 2, 2),
        ("c", 900, 900, 1, 2),
        ("unweighted", 0, 0, 0, 0),
    }
    expected = {
        (row.doc_id, copy_index + 1): 1
        for row in plan.collect()
        for copy_index in range(row.copies)
    }
    assert (
        collect_multiset(
            sample_mixture(docs, weights_df, share=1.25), "doc_id", "epoch"
        )
        == expected
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = corpus(spark, a=20_000)
    plan = plan_mixture(docs, weights(spark, a=1), 0.05, quality=F.col("quality"))
    parity_counts = collect_multiset(plan.filter("copies = 1"), F.col("doc_id") % 2)
    assert parity_counts.total() == 1000
    assert parity_counts[0,] == pytest.approx(900, abs=35)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(docs, seed):
        return collect_multiset(
            plan_mixture(docs, weights(spark, a=1), 0.5, seed=seed), "doc_id", "copies"
        )

    docs = corpus(spark, a=200)
    assert (
        collect_sample(docs.repartition(7), 1)
        == collect_sample(docs, 1)
        != collect_sample(docs, 2)
    )


def test_samples_documents_with_invalid_quality_last(spark):
    quality = F.lit([None, float("nan"), -1.0, 1.0])[F.col("doc_id") % 4]
    plan = plan_mixture(corpus(spark, a=40), weights(spark, a=1), 0.25, quality=quality)
    assert {row.doc_id for row in plan.filter("copies = 1").collect()} == set(
        range(3, 40, 4)
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "Z", "a", "é", "￿", "😀", None]
    docs = spark.createDataFrame(
        [(source,) for source in sorted_sources * 2], "source string"
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sorted_sources, (5, 2, 1) * 3)
    )
