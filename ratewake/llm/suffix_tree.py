"""A variable-order, word-level language model based on a probabilistic suffix tree.

Following Ron, Singer and Tishby (1996), a context is a candidate if it reaches a fixed minimum
count, and becomes a state if its next-word distribution diverges from that of its longest proper
suffix. Each word is predicted from the longest state that ends immediately before it.

The vocabulary and states grow with the corpus, so they are stored as DataFrames. A text's log
probability is a sum with one term per word and per n-gram. The most frequent entries are broadcast
and the rest are joined, which keeps hot keys out of the joins. Words and n-grams are keyed by
64-bit hashes, so their size in the tree does not depend on word length.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.llm.batches import TokenBatch, map_arrow_chunks
from ratewake.llm.documents import text_or_empty
from ratewake.llm.run_counts import (
    KeyFilter,
    count_next_order_ngrams,
    hash_vocabulary,
    iter_ngram_keys,
    tokenize,
)
from ratewake.session import cached, checkpoint

PSEUDO_COUNT = 0.5
# Broadcast limit per n-gram order. Controls broadcast versus join lookup; scores are unaffected.
MAX_SHIPPED_RUNS = 1_000_000

_SCORED = (
    "doc_id long, n_tokens long, root_score double, context_gain double, "
    "rare_words array<string>, rare_runs array<long>"
)


@dataclass(frozen=True)
class TreeLevel:
    """Broadcast contexts of length n, with the sorted ``keys`` of the broadcast (n+1)-grams.

    A word's probability given a context is its probability given the context's suffix, multiplied
    by the context's ``backoffs`` entry and, if the resulting n-gram is frequent, by that n-gram's
    ``lifts`` entry. Both factors are 1 for a context that is not ``retained``, so it falls back to
    its suffix.
    """

    keys: np.ndarray
    lifts: np.ndarray
    backoffs: np.ndarray
    retained: np.ndarray


@dataclass(frozen=True)
class BroadcastTree:
    """The broadcast part of the model: word keys, their root probabilities and the tree levels."""

    words: pd.Index
    probabilities: np.ndarray
    levels: tuple[TreeLevel, ...] = ()

    def runs(self, tokens: TokenBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the key and index (-1 if absent) of the n-gram ending at each token, per order."""
        keys = list(islice(iter_ngram_keys(tokens), len(self.levels) + 1))
        higher_order_indices = map(
            _find_key_indices, keys[1:], (level.keys for level in self.levels)
        )
        return keys, [self.words.get_indexer(keys[0]), *higher_order_indices]

    def predict(
        self, tokens: TokenBatch, precomputed_indices: list[np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return rare token positions and each token's root and longest-state probabilities.

        Factors for words and n-grams that are not broadcast are omitted. Pass the indices from
        ``runs`` as ``precomputed_indices`` to avoid repeating the lookups.
        """
        indices = precomputed_indices or self.runs(tokens)[1]
        root_probs = state_probs = _lookup_factors(self.probabilities, indices[0])
        for level, context_indices, ngram_indices in zip(
            self.levels, indices, indices[1:], strict=False
        ):
            backoff_probs = state_probs * _lookup_factors(
                level.backoffs, np.roll(context_indices, 1)
            )
            state_probs = backoff_probs * _lookup_factors(level.lifts, ngram_indices)
        return np.flatnonzero(indices[0] < 0), root_probs, state_probs


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree. ``vocabulary`` holds every training ``word`` and its count ``n``.

    ``root_total`` is the sum of the smoothed counts, including a single unknown-word entry.
    ``rare_runs`` holds the ``key`` of every n-gram that affects scores but is not broadcast in
    ``tree``, with its log10 probability ``gain`` per occurrence: one row for its lift, and one for
    its backoff if it is a state. ``rare_filter`` is a membership filter over those keys.
    """

    tree: BroadcastTree
    vocabulary: DataFrame
    train_tokens: int
    root_total: float
    rare_runs: DataFrame
    rare_filter: KeyFilter

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each text's log10 probability (``score``) and unigram baseline (``base_score``).

        Also returns ``doc_id``, ``n_tokens`` and ``n_known``, the number of in-vocabulary tokens.
        Null or empty texts consist of only the end token. Each row is scored independently, even
        if its id is null or duplicated. Empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.tree, self.rare_filter)
        )
        # Checkpoint the generated row ids before joining on them so task retries cannot change them.
        scored = checkpoint(
            _score_with_broadcast(docs, broadcast_model).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        broadcast_model.destroy()
        rare_word_gains = (
            scored.select("row", F.explode("rare_words").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("n") / PSEUDO_COUNT + 1)).alias("above_unknown"),
            )
        )
        rare_ngram_gains = (
            scored.select("row", F.explode("rare_runs").alias("key"))
            .join(self.rare_runs, "key")
            .groupBy("row")
            .agg(F.sum("gain").alias("rare_gain"))
        )
        n_rare = F.col("n_rare")
        unknown_score = n_rare * math.log10(PSEUDO_COUNT / self.root_total)
        base_score = F.col("root_score") + unknown_score + F.zeroifnull("above_unknown")
        return (
            scored.withColumn("n_rare", F.size("rare_words"))
            .join(rare_word_gains, "row", "left")
            .join(rare_ngram_gains, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - n_rare + F.zeroifnull("found")).alias("n_known"),
                base_score.alias("base_score"),
                (base_score + F.col("context_gain") + F.zeroifnull("rare_gain")).alias(
                    "score"
                ),
            )
        )


def fit_suffix_tree(
    docs: DataFrame,
    max_context: int = 3,
    min_count: int = 5,
    min_divergence: float = 2.0,
    smoothing: float = 20.0,
) -> SuffixTreeModel:
    """Fit a probabilistic suffix tree on all tokens in ``docs``.

    N-grams are counted in full, one order per pass. An n-gram is frequent if it occurs at least
    ``min_count`` times, regardless of corpus size. A frequent context of up to ``max_context``
    words is retained if its count times the Kullback-Leibler divergence from its suffix exceeds
    ``min_divergence`` nats per probability added to the model, plus the log of the number of
    contexts tested (a multiple-testing correction). ``smoothing`` is the weight, in tokens, given
    to the suffix's distribution when estimating a state's distribution.

    Null texts are treated as empty, and every duplicate row is counted. With empty input, all
    tokens map to the unknown word, which then has probability 1.
    """
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = checkpoint(
        _sum_counts(
            map_arrow_chunks(texts, _count_words, "word string, n long"), "word"
        )
    )
    n_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("n")), F.count("*")
    ).first()
    root_total = n_tokens + PSEUDO_COUNT * (vocab_size + 1)

    root_columns = {
        "frequency": F.col("n") / max(n_tokens, 1),
        "probability": (F.col("n") + PSEUDO_COUNT) / root_total,
    }
    frequent_words = vocabulary.where(F.col("n") >= min_count)
    ngrams = checkpoint(hash_vocabulary(frequent_words).withColumns(root_columns))
    n_ngrams, is_broadcast = _plan_broadcast(ngrams)
    keys, probabilities = _collect_sorted(ngrams.where(is_broadcast), "probability")
    # Assign the smallest indices to the most frequent words to reduce shuffle size.
    order = np.argsort(-probabilities)
    keys = keys[order]
    probabilities = probabilities[order]

    words, levels = pd.Index(keys), []
    factors = [ngrams.select("key", F.lit(1.0).alias("factor")).limit(0)]
    while n_ngrams and len(levels) < max_context:
        context_length = len(levels) + 1
        frequent_filter = KeyFilter.of(ngrams)
        ngram_counts = count_next_order_ngrams(
            texts, n_tokens, context_length, frequent_filter, words, min_count
        )
        states, ngrams = _fit_level(
            ngram_counts, ngrams, n_ngrams, min_divergence, smoothing
        )

        state_keys, backoffs = _collect_sorted(states.where(is_broadcast), "backoff")
        factors.append(states.where(~is_broadcast).select("key", "backoff"))
        state_indices = _find_key_indices(keys, state_keys)

        n_ngrams, is_broadcast = _plan_broadcast(ngrams)
        keys, lifts = _collect_sorted(ngrams.where(is_broadcast), "lift")
        factors.append(
            ngrams.where(~is_broadcast & (F.col("lift") != 1)).select("key", "lift")
        )
        levels.append(
            TreeLevel(
                keys,
                lifts,
                _lookup_factors(backoffs, state_indices),
                state_indices >= 0,
            )
        )

    # A state is always followed by a token, so its backoff applies to every occurrence.
    rare_ngrams = reduce(lambda a, b: a.union(b), factors).select(
        "key", F.log10("factor").alias("gain")
    )
    rare_ngrams = checkpoint(rare_ngrams)
    tree = BroadcastTree(words, probabilities, tuple(levels))
    return SuffixTreeModel(
        tree, vocabulary, n_tokens, root_total, rare_ngrams, KeyFilter.of(rare_ngrams)
    )


def _fit_level(
    ngram_counts: DataFrame,
    lower_order: DataFrame,
    n_tested: int,
    min_divergence: float,
    smoothing: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the states selected from ``lower_order`` and the estimates for ``ngram_counts``.

    The estimates are the ``frequency``, smoothed ``probability`` and ``lift`` of each n-gram's
    last word.
    """
    n = F.col("n")
    context_n = F.col("context_n")
    suffix_prob = F.col("inherited")
    smoothed = (n + smoothing * suffix_prob) / (context_n + smoothing)
    suffixes = lower_order.select("key", "frequency", "probability")
    with cached(
        ngram_counts.join(suffixes.toDF("suffix", "expected", "inherited"), "suffix")
    ) as ngrams:
        states = checkpoint(
            _select_states(ngrams, lower_order, n_tested, min_divergence, smoothing)
        )
        contexts = states.toDF("context", "context_n", "backoff")
        fitted = ngrams.join(contexts, "context", "left").select(
            "key",
            "n",
            F.coalesce(n / context_n, "expected").alias("frequency"),
            F.coalesce(smoothed, suffix_prob).alias("probability"),
            F.coalesce(smoothed / suffix_prob / F.col("backoff"), F.lit(1.0)).alias(
                "lift"
            ),
        )
        return states, checkpoint(fitted)


def _select_states(
    ngrams: DataFrame,
    contexts: DataFrame,
    n_tested: int,
    min_divergence: float,
    smoothing: float,
) -> DataFrame:
    """Return ``key``, count ``n`` and ``backoff`` for each context that diverges from its suffix.

    Divergence is computed over the context's frequent next words, with all other words pooled
    into a single outcome.
    """
    n = F.col("n")
    n_frequent = F.col("seen")
    suffix_prob = F.col("inherited")
    context_stats = ngrams.groupBy(F.col("context").alias("key")).agg(
        F.count("*").alias("n_next"),
        F.sum(n).alias("seen"),
        F.sum(n * F.log(n / F.col("expected"))).alias("log_ratios"),
        F.sum("expected").alias("expected"),
        F.sum(suffix_prob).alias("inherited"),
    )
    frequent_term = F.col("log_ratios") - n_frequent * F.log(n)
    pooled_term = (n - n_frequent) * F.log(
        _remaining_mass(n_frequent / n) / _remaining_mass(F.col("expected"))
    )
    backoff = _remaining_mass(
        (n_frequent + smoothing * suffix_prob) / (n + smoothing)
    ) / _remaining_mass(suffix_prob)
    return (
        context_stats.join(contexts.select("key", "n"), "key")
        .where(
            frequent_term + pooled_term
            > min_divergence * F.col("n_next") + math.log(n_tested)
        )
        .select("key", "n", backoff.alias("backoff"))
    )


def _remaining_mass(mass: Column) -> Column:
    """Return ``1 - mass``, clamped so that floating-point error cannot make it zero."""
    return F.greatest(1 - mass, F.lit(math.ulp(1.0)))


def _plan_broadcast(ngrams: DataFrame) -> tuple[int, Column]:
    """Return the n-gram count and a filter on ``n`` matching at most ``MAX_SHIPPED_RUNS`` rows."""
    histogram = ngrams.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    counts = histogram["count"].to_numpy()
    excluded_frequencies = histogram["n"].to_numpy()[
        np.cumsum(counts) > MAX_SHIPPED_RUNS
    ]
    return int(counts.sum()), F.col("n") > int(excluded_frequencies.max(initial=0))


def _collect_sorted(ngrams: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Collect the keys and their ``column`` values to the driver, sorted by key."""
    table = ngrams.select("key", column).toArrow()
    keys = table["key"].to_numpy()
    values = table[column].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _count_words(piece: pa.RecordBatch) -> dict:
    word_counts = tokenize(piece["text"]).values.value_counts()
    return {"word": word_counts.field("values"), "n": word_counts.field("counts")}


def _score_with_broadcast(
    docs: DataFrame, broadcast_model: Broadcast[tuple[BroadcastTree, KeyFilter]]
) -> DataFrame:
    def score_batch(piece: pa.RecordBatch) -> dict:
        tree, rare_filter = broadcast_model.value
        tokens = tokenize(piece["text"])
        keys, indices = tree.runs(tokens)
        rare_positions, root_probs, state_probs = tree.predict(tokens, indices)
        join_positions = [
            np.flatnonzero((level_indices < 0) & rare_filter.may_hold(level_keys))
            for level_keys, level_indices in zip(keys, indices, strict=True)
        ]
        rare_keys = np.concatenate(
            [
                level_keys[positions]
                for level_keys, positions in zip(keys, join_positions, strict=True)
            ]
        )
        ends = np.concatenate(join_positions)
        return {
            "doc_id": piece["doc_id"],
            "n_tokens": tokens.counts,
            "root_score": tokens.sums(np.log10(root_probs)),
            "context_gain": tokens.sums(np.log10(state_probs / root_probs)),
            "rare_words": tokens.per_text(
                tokens.values.take(rare_positions), rare_positions
            ),
            "rare_runs": tokens.per_text(
                pa.array(rare_keys[np.argsort(ends)]), np.sort(ends)
            ),
        }

    return map_arrow_chunks(
        docs.select("doc_id", text_or_empty().alias("text")), score_batch, _SCORED
    )


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("n").alias("n"))


def _find_key_indices(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Return each key's index in the sorted ``known`` array, or -1 if it is absent.

    The keys are sorted first to speed up the binary search.
    """
    indices = np.full(len(keys), -1, np.int32)
    if len(known):
        order = np.argsort(keys)
        sorted_keys = keys[order]
        positions = np.searchsorted(known[:-1], sorted_keys)
        found = known[positions] == sorted_keys
        indices[order[found]] = positions[found]
    return indices


def _lookup_factors(factors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``factors[indices]``, defaulting to 1 where the index is -1."""
    return np.append(factors, 1.0)[indices]
