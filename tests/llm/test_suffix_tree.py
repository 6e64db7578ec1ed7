import math
import random
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from ratewake.llm import run_counts, suffix_tree
from ratewake.llm.queries import language_model_scores
from ratewake.llm.suffix_tree import fit_suffix_tree, tokenize
from tests.llm.corpora import create_documents_df


def collect_scores(spark, model, texts):
    return [
        row.score
        for row in model.score(create_documents_df(spark, texts))
        .sort("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on independently sampled phrases where the word before "of" determines the word after it."""
    rng = random.Random(3)
    phrases = ["cup of tea", "lot of fun", "a", "b", "c"]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 30))) for _ in range(300)]
    return fit_suffix_tree(create_documents_df(spark, [*texts, "rare"]))


def test_retains_longer_contexts_only_when_informative(model):
    assert [level.retained.sum() for level in model.tree.levels[1:]] == [2, 0]


def test_prediction_uses_longest_matching_context(spark, model):
    correct_score, swapped_score = collect_scores(
        spark, model, ["cup of tea lot of fun", "cup of fun lot of tea"]
    )
    assert correct_score > swapped_score + 3


@pytest.mark.parametrize(
    "context", ["", "a", "cup of", "tea lot of", "unseen of", "rare"]
)
def test_next_word_probabilities_sum_to_one(spark, model, context):
    words = "cup of tea lot fun a b c rare unseen".split()
    counts = {row.word: row.n for row in model.vocabulary.collect()}
    tokens = tokenize(pa.array([context, *(f"{context} {word}" for word in words)]))
    rare_indices, _, probabilities = model.tree.predict(tokens)
    for index in rare_indices:
        probabilities[index] *= (
            counts.get(tokens.values[index].as_py(), 0) + 0.5
        ) / model.root_total
    assert probabilities[
        tokens.bounds[:-1] + len(context.split())
    ].sum() == pytest.approx(1)
    expected_score = sum(map(math.log10, probabilities[: tokens.counts[0]]))
    assert collect_scores(spark, model, [context]) == [pytest.approx(expected_score)]


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    assert collect_scores(
        spark, fit_suffix_tree(create_documents_df(spark, [])), ["any words", None]
    ) == [0, 0]


def test_learns_context_seen_five_times_in_millions_of_tokens(spark):
    filler = spark.range(600).selectExpr("repeat('a ', 10000) AS text")
    phrases = create_documents_df(spark, ["cup of tea", "lot of fun"] * 5).select(
        "text"
    )
    model = fit_suffix_tree(filler.union(phrases))
    ordered_score, reordered_score = collect_scores(
        spark, model, ["cup of tea", "tea of cup"]
    )
    assert model.train_tokens > 6_000_000
    assert ordered_score > reordered_score + 3


def compute_reference_scores(training_texts, texts):
    """Compute the default model's expected scores one token at a time."""
    counts = Counter()
    next_word_counts = defaultdict(dict)
    for tokens in ((*text.split(), "END") for text in training_texts):
        counts.update(
            tokens[i : i + k] for k in range(1, 5) for i in range(len(tokens) - k + 1)
        )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]
    candidate_counts = Counter(len(ngram) for ngram, n in counts.items() if n >= 5)
    for ngram, n in counts.items():
        if n >= 5:
            next_word_counts[ngram[:-1]][ngram[-1]] = n

    @cache
    def estimate(context, word):
        if not context:
            n, total = counts[(word,)], sum(unigram_counts)
            return n / total, (n + 0.5) / (total + 0.5 * (len(unigram_counts) + 1))
        total, observed = counts[context], next_word_counts[context]
        frequency, probability = estimate(context[1:], word)
        if not observed:
            return frequency, probability
        backoff_freqs, backoff_probs = zip(
            *(estimate(context[1:], next_word) for next_word in observed)
        )
        remaining_count = total - sum(observed.values())
        cells = [
            *zip(observed.values(), backoff_freqs),
            (remaining_count, 1 - sum(backoff_freqs)),
        ]
        log_likelihood_ratio = sum(
            n * math.log(n / total / expected_freq) for n, expected_freq in cells if n
        )
        if log_likelihood_ratio <= 2 * len(observed) + math.log(
            candidate_counts[len(context)]
        ):
            return frequency, probability
        if word in observed:
            return observed[word] / total, (observed[word] + 20 * probability) / (
                total + 20
            )
        return None, probability * (remaining_count / (1 - sum(backoff_probs)) + 20) / (
            total + 20
        )

    return [
        sum(
            math.log10(estimate(tokens[max(i - 3, 0) : i], word)[1])
            for i, word in enumerate(tokens)
        )
        for tokens in ((*text.split(), "END") for text in texts)
    ]


@pytest.mark.parametrize(("shipped", "slots"), [(0, 1), (12, 1024), (1_000_000, 1024)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, monkeypatch, shipped, slots
):
    monkeypatch.setattr(suffix_tree, "MAX_SHIPPED_RUNS", shipped)
    monkeypatch.setattr(run_counts, "FILTER_SLOTS", slots)
    monkeypatch.setattr(run_counts, "BUCKET_TOKENS", 1000)
    rng = random.Random(5)
    phrases = ["cup of tea", "lot of fun", "x in the y", "z in the w"] * 5 + [
        *"abcdefghijklmnop"
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 20))) for _ in range(300)]
    training_texts = [*texts[:240], "rare"]
    texts = [*texts, "rare of tea", "cup of unseen"]
    model = fit_suffix_tree(create_documents_df(spark, training_texts))
    assert all(len(level.keys) <= shipped for level in model.tree.levels)
    assert collect_scores(spark, model, texts) == pytest.approx(
        compute_reference_scores(training_texts, texts), abs=1e-9
    )


def test_supports_long_tokens_as_contexts_and_next_words(spark):
    # Synthetic URLs that differ only in their last byte.
    first_url, second_url = (f"https://example.test/{'x' * 1000}{n}" for n in (1, 2))
    training_texts = [f"see {first_url} tea", f"open {second_url} fun"] * 20
    texts = [f"see {first_url} tea", f"see {first_url} fun", f"see {second_url} fun"]
    scores = collect_scores(
        spark, fit_suffix_tree(create_documents_df(spark, training_texts)), texts
    )
    assert scores[0] > max(scores[1:]) + 0.5
    assert scores == pytest.approx(
        compute_reference_scores(training_texts, texts), abs=1e-9
    )
