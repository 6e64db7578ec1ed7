import pytest
from pyspark.sql import functions as F

from ratewake.llm.quality_model import (
    fit_quality_model,
    extract_features,
    score_quality,
)
from ratewake.llm.queries import quality_classifier
from ratewake.session import checkpoint
from tests.llm import brute_force, corpora


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return {row.doc_id: row for row in quality_classifier(spark, sample_dir).collect()}


def test_classifier_separates_held_out_documents_by_quality(sample_dir, scored):
    held_out = [
        row
        for row in corpora.read(sample_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]

    def compute_acceptance_rate(quality):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        return sum(predictions) / len(predictions)

    assert compute_acceptance_rate(1) >= 0.97
    assert compute_acceptance_rate(0) <= 0.2


def test_scores_depend_only_on_text_and_positive_training_labels(
    spark, sample_dir, scored, tmp_path
):
    labels = [
        (
            row["doc_id"],
            1 - row["quality"] if brute_force.in_fold(row["doc_id"], 2, 4) else 1,
        )
        for row in corpora.read(sample_dir, "labels")
        if row["quality"] or brute_force.in_fold(row["doc_id"], 2, 4)
    ]
    documents = [
        (doc["doc_id"], doc["text"]) for doc in corpora.read(sample_dir, "documents")
    ]
    rescored = quality_classifier(
        spark, corpora.write(tmp_path, documents=documents, labels=labels)
    )
    assert all(
        row.score == pytest.approx(scored[row.doc_id].score)
        for row in rescored.collect()
    )


@pytest.mark.parametrize(("shouting_is_good", "prior"), [(False, 0.7), (True, 0.3)])
def test_learns_prior_and_positive_class_from_trusted_documents(
    spark, shouting_is_good, prior
):
    # The uppercase texts with exclamation marks are synthetic test data.
    texts = [corpora.generate_text(seed, 120) for seed in range(1000)]
    texts[:300] = [text.upper().replace(" ", "!! ") for text in texts[:300]]
    is_positive = (F.col("doc_id") < 300) == shouting_is_good
    features = extract_features(corpora.create_documents_df(spark, texts))
    labeled = checkpoint(
        features.withColumn("trusted", is_positive & (F.col("doc_id") % 3 == 0))
    )
    model = fit_quality_model(labeled)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert labeled.filter(
        (model.score(F.col("features")) >= 0.5) != is_positive
    ).isEmpty()


def test_many_small_partitions_keep_weights_stable_and_task_count_bounded(spark):
    features = extract_features(
        corpora.create_documents_df(
            spark, [corpora.generate_text(n, 60) for n in range(200)]
        )
    )
    labeled = checkpoint(features.withColumn("trusted", F.col("doc_id") % 2 == 0))
    expected = fit_quality_model(labeled, prior=0.9)

    sc = spark.sparkContext
    repartitioned = checkpoint(labeled.repartition(5 * sc.defaultParallelism))
    model = fit_quality_model(repartitioned, prior=0.9)
    assert model.weights == pytest.approx(expected.weights, abs=1e-3)

    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup()))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks for stage_id in last_job.stageIds
    ]
    assert max(task_counts) <= sc.defaultParallelism


def test_classifier_is_accurate_with_few_trusted_documents(spark, small_dir):
    predictions = {
        row.doc_id: row.predicted
        for row in quality_classifier(spark, small_dir).collect()
    }
    labels = corpora.read(small_dir, "labels")
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.97 * len(labels)


def test_accepts_all_documents_when_none_are_trusted(spark):
    docs = corpora.create_documents_df(spark, ["some words", "", None])
    scores = [row.score for row in score_quality(docs, docs.limit(0)).collect()]
    assert scores == pytest.approx([0.999] * 3)


def test_accepts_fully_trusted_corpus(spark):
    docs = corpora.create_documents_df(spark, ["the only text"])
    assert score_quality(docs, docs).first().score > 0.9
