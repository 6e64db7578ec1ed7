"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the corpus is an unlabelled mix of positives and negatives.
Given the class prior, the loss on negatives is estimated as the corpus loss minus the contribution
of the positives. Training clamps that estimate at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Features are extracted once. Each Newton step then runs one Spark job over all checkpointed
features, without sampling, and returns fixed-size aggregates.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.llm.batches import map_arrow_chunks, encode_utf8
from ratewake.llm.documents import doc_id_from_key, select_keyed_texts, without
from ratewake.llm.text_features import FEATURE_COUNT, text_features
from ratewake.session import broadcast_if_small, checkpoint

_log = logging.getLogger(__name__)

MAX_NEWTON_STEPS = 30
TOLERANCE = 1e-4
# About 60 MB of features, corresponding to a few gigabytes of text.
ROWS_PER_TASK = 500_000

_RANKER_PENALTY = 0.003
_PENALTY_PER_TRUSTED = 0.1
_SCORE_BINS = 1000
_MAX_PRIOR = 0.999
# Added to every standard deviation, since some features have zero variance in the trusted set.
_MIN_SPREAD = 0.01
_INPUT_COUNT = FEATURE_COUNT + 1
# The intercept is only lightly regularized.
_RIDGE = np.diag([1e-3] + [1.0] * (_INPUT_COUNT - 1))


@dataclass(frozen=True)
class FeatureProfile:
    """Mean and standard deviation of each text feature over the trusted documents."""

    means: tuple[float, ...] = (0.0,) * FEATURE_COUNT
    spreads: tuple[float, ...] = (1.0,) * FEATURE_COUNT

    def inputs(self, features: Column) -> Column:
        """Return ``features`` with the log1p of their mean squared z-score appended.

        Low-quality texts are outliers in many directions. This distance lets a linear model reject
        outlier types that are too rare in the corpus to learn dedicated weights for.
        """
        centered = F.zip_with(
            features, F.lit(list(self.means)), lambda x, mean: x - mean
        )
        squares = F.zip_with(
            centered, F.lit(list(self.spreads)), lambda x, std: (x / std) ** 2
        )
        return F.array_append(
            features, F.log1p(_array_sum(squares) / FEATURE_COUNT).cast("float")
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression ``weights`` for the profile's inputs, with the positive class prior."""

    profile: FeatureProfile
    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality."""
        return _logistic(self.weights, self.profile.inputs(features))


class _LossStats(NamedTuple):
    """Mean loss against the negative label, its gradient and Hessian, and the feature means."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    mean: np.ndarray


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Fit a model and return each row's ``doc_id``, ``doc_key`` and positive-class ``score``.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. Scores use text features only.

    Null text is scored as an empty string. Null, duplicate and unknown ids in ``trusted`` are
    ignored. If no document is trusted, every score defaults to 0.999. Identical texts get the same
    score regardless of id, and empty input produces empty output.
    """
    positives = broadcast_if_small(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    features_df = checkpoint(
        extract_features(docs)
        .join(positives, "doc_id", "left")
        .fillna(False, "trusted")
    )
    model = fit_quality_model(features_df)
    return features_df.select(
        "doc_id", "doc_key", model.score(F.col("features")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, min_score: float
) -> DataFrame:
    """Filter ``docs`` to rows whose ``score_quality`` score is at least ``min_score``."""
    return without(
        docs, score_quality(docs, trusted).filter(F.col("score") < min_score)
    )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key`` and text ``features``."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = [text_features(text) for text in encode_utf8(batch["text"])]
        return {"doc_key": batch["doc_key"], "features": features}

    schema = "doc_key struct<id: long, digest: long>, features array<float>"
    return map_arrow_chunks(select_keyed_texts(docs), featurize_batch, schema).select(
        doc_id_from_key(), "*"
    )


def fit_quality_model(
    features_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit on materialized ``features``, with ``trusted`` rows as positives and all as unlabelled.

    ``prior`` is the fraction of high-quality documents. It is estimated if not provided.

    Features are much smaller than the source text, so partitions are coalesced first, without a
    shuffle. Each step then launches fewer tasks and has fewer partial sums to merge.
    """
    n_rows, n_trusted = features_df.agg(F.count("*"), F.count_if("trusted")).first()
    if not n_trusted:
        _log.warning("no document is trusted, so all of them are taken to be good")
        logit = math.log(_MAX_PRIOR / (1 - _MAX_PRIOR))
        return QualityModel(
            FeatureProfile(), (logit, *[0.0] * (_INPUT_COUNT - 1)), _MAX_PRIOR
        )
    profile = _fit_feature_profile(features_df.filter("trusted"))
    parallelism = features_df.sparkSession.sparkContext.defaultParallelism
    coalesced = features_df.coalesce(
        max(math.ceil(n_rows / ROWS_PER_TASK), parallelism)
    )
    inputs = checkpoint(
        coalesced.select("trusted", profile.inputs(F.col("features")).alias("features"))
    )
    prior = estimate_prior(inputs) if prior is None else prior
    risk_fn = partial(
        _non_negative_risk, prior, _RIDGE * _PENALTY_PER_TRUSTED / n_trusted
    )
    return QualityModel(profile, _minimize(inputs, risk_fn), prior)


def estimate_prior(features_df: DataFrame) -> float:
    """Estimate the positive class prior using best-bin estimation (Garg et al., 2021).

    An initial model ranks documents by similarity to the trusted set. Above a threshold that
    excludes all negatives, the corpus fraction divided by the trusted fraction equals the prior;
    lower thresholds overestimate it. The threshold with the lowest upper confidence bound is used.
    """
    score = _logistic(_minimize(features_df, _ranking_risk), F.col("features"))
    bins = (
        features_df.groupBy(F.floor(score * _SCORE_BINS).alias("bin"))
        .agg(F.count_if("trusted").alias("trusted"), F.count("*").alias("all"))
        .toArrow()
        .sort_by([("bin", "descending")])
    )
    cum_trusted, cum_total = (
        bins[name].to_numpy().cumsum() for name in ("trusted", "all")
    )
    eligible = 2 * cum_trusted >= cum_trusted[-1]
    recall = cum_trusted[eligible] / cum_trusted[-1]
    corpus_fraction = cum_total[eligible] / cum_total[-1]
    margin = 3 * np.sqrt(recall * (1 - recall) / cum_trusted[-1])
    best_bin = np.argmin((corpus_fraction + margin) / recall)
    return min(float(corpus_fraction[best_bin] / recall[best_bin]), _MAX_PRIOR)


def _fit_feature_profile(trusted: DataFrame) -> FeatureProfile:
    summary = Summarizer.metrics("mean", "std").summary(array_to_vector("features"))
    means, stds = (vector.toArray() for vector in trusted.agg(summary).first()[0])
    return FeatureProfile(tuple(means.tolist()), tuple((stds + _MIN_SPREAD).tolist()))


def _logistic(weights: tuple[float, ...], inputs: Column) -> Column:
    terms = F.zip_with(
        inputs, F.lit(list(weights)), lambda value, weight: value * weight
    )
    return 1 / (1 + F.exp(-_array_sum(terms)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _ranking_risk(
    weights: np.ndarray, good: _LossStats, mixed: _LossStats
) -> tuple[float, np.ndarray]:
    """Return the balanced logistic loss of trusted vs. all documents, and its Newton step."""
    ridge = _RIDGE * _RANKER_PENALTY
    risk = good.loss - good.mean @ weights + mixed.loss + weights @ ridge @ weights / 2
    gradient = good.gradient - good.mean + mixed.gradient + ridge @ weights
    return risk, -np.linalg.solve(good.hessian + mixed.hessian + ridge, gradient)


def _non_negative_risk(
    prior: float,
    ridge: np.ndarray,
    weights: np.ndarray,
    good: _LossStats,
    mixed: _LossStats,
) -> tuple[float, np.ndarray]:
    """Return the PU risk ``positive_risk + max(0, negative_risk)`` and its Newton step.

    This equals the maximum of the convex functions ``positive_risk + alpha * negative_risk`` over
    alpha in [0, 1]. The step uses the alpha whose quadratic approximation has the highest minimum,
    so it reaches the kink at ``negative_risk = 0`` instead of oscillating around it.
    """
    positive_risk = (
        prior * (good.loss - good.mean @ weights) + weights @ ridge @ weights / 2
    )
    negative_risk = mixed.loss - prior * good.loss

    def minimize_quadratic(alpha: float) -> tuple[float, np.ndarray]:
        gradient = prior * (good.gradient - good.mean) + ridge @ weights
        gradient += alpha * (mixed.gradient - prior * good.gradient)
        hessian = (1 - alpha) * prior * good.hessian + alpha * mixed.hessian + ridge
        step = -np.linalg.solve(hessian, gradient)
        return alpha * negative_risk + gradient @ step / 2, step

    _, step = max(
        map(minimize_quadratic, np.linspace(0, 1, 101)), key=lambda result: result[0]
    )
    return positive_risk + max(negative_risk, 0), step


def _minimize(features_df: DataFrame, risk_fn: Callable) -> tuple[float, ...]:
    """Run Newton's method from zero weights, halving any step that does not reduce the risk."""
    weights = np.zeros(_INPUT_COUNT)
    step = np.zeros(_INPUT_COUNT)
    best_risk = np.inf
    for _ in range(MAX_NEWTON_STEPS):
        trial_weights = weights + step
        risk, next_step = risk_fn(
            trial_weights, *_compute_loss_stats(features_df, trial_weights)
        )
        converged = abs(best_risk - risk) < TOLERANCE
        if risk < best_risk:
            weights = trial_weights
            step = next_step
            best_risk = risk
        else:
            step = step / 2
        if converged:
            break
    return tuple(weights.tolist())


def _compute_loss_stats(
    features_df: DataFrame, weights: np.ndarray
) -> tuple[_LossStats, _LossStats]:
    """Compute loss statistics for the trusted documents and for all documents in a single pass."""

    def compute_sums(x: np.ndarray) -> np.ndarray:
        losses = np.logaddexp(0, x @ weights)
        scores = -np.expm1(-losses)
        hessian = (x.T * (scores * (1 - scores))) @ x
        return np.r_[len(x), losses.sum(), scores @ x, x.sum(axis=0), hessian.ravel()]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.tile(compute_sums(np.empty((0, _INPUT_COUNT))), 2)
        for batch in batches:
            x = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, _INPUT_COUNT)
                .astype(float)
            )
            totals += np.r_[
                compute_sums(x[batch["trusted"].to_numpy(zero_copy_only=False)]),
                compute_sums(x),
            ]
        yield pa.record_batch({"totals": [totals]})

    def to_loss_stats(totals: np.ndarray) -> _LossStats:
        gradient, mean, *hessian = totals[2:].reshape(-1, _INPUT_COUNT) / totals[0]
        return _LossStats(totals[1] / totals[0], gradient, np.array(hessian), mean)

    partial_sums = features_df.select("trusted", "features").mapInArrow(
        sum_partition, "totals array<double>"
    )
    global_sums = partial_sums.agg(Summarizer.sum(array_to_vector("totals"))).first()[0]
    trusted_sums, corpus_sums = np.split(global_sums.toArray(), 2)
    return to_loss_stats(trusted_sums), to_loss_stats(corpus_sums)
