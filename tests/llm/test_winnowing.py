import random

import pytest

from ratewake.llm.winnowing import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df


def items(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(("window", "shortest"), [(13, 13), (13, 6), (5, 3), (1, 1)])
def test_detects_all_dense_overlaps_with_small_vocabulary(spark, window, shortest):
    rng = random.Random(window + shortest)

    def generate_texts(count, min_words, max_words):
        return [
            " ".join(rng.choices("aab", k=rng.randint(min_words, max_words)))
            for _ in range(count)
        ]

    docs = create_documents_df(spark, generate_texts(200, 0, 90))
    benchmark = items(spark, generate_texts(12, shortest, 30))
    rows = find_contamination(docs, benchmark, window).sort("doc_id").collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, len(row["items"])) for row in rows]
    expected = brute_force.measure_contamination(
        docs.collect(), benchmark.collect(), window
    )
    assert actual == [row[:4] for row in expected]


def test_drops_only_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"w{n}" for n in range(13))
    docs = create_documents_df(
        spark, [item + " x" * 247, item + " x" * 248, item.removesuffix(" w12"), None]
    )
    clean_docs = drop_contaminated(docs, items(spark, [item]))
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 3]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, ["some words"]), items(spark, [])
        ).count()
        == 1
    )
