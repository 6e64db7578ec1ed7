"""Test each pipeline stage on the output of the previous stage."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES
from ratewake.llm.stages import run_stages
from tests.llm import brute_force
from tests.llm.corpora import read


@pytest.fixture(scope="module")
def flow(spark, corpus_dir):
    """Run the pipeline and map each stage name to its input and output rows."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    final_df = run_stages(
        spark, [(name, capture_input(stage)) for name, stage in STAGES], corpus_dir
    )
    stage_results = zip(
        STAGES, stage_inputs, [*stage_inputs[1:], final_df.collect()], strict=True
    )
    return {name: (before, after) for (name, _), before, after in stage_results}


def test_all_stages_except_last_preserve_columns(flow):
    rows = [row for before, _ in flow.values() for row in before]
    assert len({tuple(row.asDict()) for row in rows}) <= 1


def test_classifier_keeps_high_quality_and_drops_low_quality_documents(
    flow, corpus_dir
):
    before, after = flow["quality_classifier"]
    assert Counter(after) <= Counter(before)
    labels = {
        row["doc_id"]: row["quality"]
        for row in read(corpus_dir, "labels")
        if row["doc_id"]
    }
    input_counts, output_counts = (
        Counter(labels.get(row.doc_id) for row in rows) for rows in (before, after)
    )
    assert (
        output_counts[1] >= 0.97 * input_counts[1]
        and output_counts[0] <= 0.2 * input_counts[0]
    )


def test_near_dedup_keeps_lowest_id_per_cluster(flow):
    before, after = flow["simhash_near_dedup"]
    assert Counter(after) <= Counter(before)
    expected_ids = {
        min_doc_id for _, _, min_doc_id in brute_force.find_near_duplicates(before)
    }
    assert {row.doc_id for row in after} == expected_ids
    assert len({brute_force.fingerprint(row.text) for row in after}) == len(after)


def test_decontamination_removes_exactly_the_contaminated_documents(flow, corpus_dir):
    before, after = flow["benchmark_decontamination"]
    report = brute_force.measure_contamination(before, read(corpus_dir, "benchmark"))
    assert Counter(after) == Counter(
        row for row, metrics in zip(before, report) if not metrics[-1]
    )


def test_secret_scan_masks_secrets_and_preserves_clean_documents(flow):
    before, after = flow["secret_scan"]
    clean_rows = Counter(
        row for row in before if not brute_force.find_base_secrets(row.text)
    )
    assert len(after) == len(before) and clean_rows <= Counter(after)
    assert not any(brute_force.find_base_secrets(row.text) for row in after)
    assert all(row.n_chars == len(row.text) for row in Counter(after) - clean_rows)


def test_mixing_meets_per_source_targets(flow):
    before, after = flow["source_mixing"]

    def get_word_counts(rows, source):
        return [
            len(brute_force.words(row.text)) for row in rows if row.source == source
        ]

    assert {row.epoch for row in after} <= {1, 2}
    for source, (_, target) in brute_force.compute_mixture_targets(before).items():
        assert (
            abs(sum(get_word_counts(after, source)) - target)
            <= max(get_word_counts(before, source)) / 2
        )
