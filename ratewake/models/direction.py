"""Probability that a pair rises in the hour of a release, given the direction of the surprise."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.figures import surprise_sign
from ratewake.functions.lookups import impact_level
from ratewake.functions.prices import currency_side, price_change
from ratewake.operators.alignment import (
    JOIN_KEY,
    prepare_candles_for_join,
    prepare_events_for_join,
)
from ratewake.session import checkpoint

SIGNALS = ["signal", "high_signal", "momentum"]


def count_by_signal(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Count gold rows and upward moves per combination of signals, each of which is -1, 0 or 1.

    ``signal`` is the surprise sign adjusted for base or quote side, ``high_signal`` is the same for
    high-impact events only, and ``momentum`` is the sign of the change from the previous value.
    """
    event_counts = (
        prepare_events_for_join(events)
        .dropna(subset="forecast")
        .groupBy(
            *JOIN_KEY,
            surprise_sign().alias("sign"),
            (impact_level(F.col("impact")) == "high").alias("is_high"),
            F.signum(F.col("actual") - F.col("previous")).cast("int").alias("drift"),
        )
        .agg(F.count("*").alias("n_events"))
    )
    candle_counts = (
        prepare_candles_for_join(candles)
        .dropna(subset=["open", "close"])
        .groupBy(*JOIN_KEY, currency_side().alias("side"))
        .agg(
            F.count("*").alias("n_candles"),
            F.count_if(price_change() > 0).alias("n_rising"),
        )
    )
    signal = F.col("side") * F.col("sign")
    return (
        event_counts.join(candle_counts, JOIN_KEY)
        .groupBy(
            signal.alias("signal"),
            F.when(F.col("is_high"), signal).otherwise(0).alias("high_signal"),
            (F.col("side") * F.zeroifnull("drift")).alias("momentum"),
        )
        .agg(
            F.sum(F.col("n_events") * F.col("n_candles")).alias("n_rows"),
            F.sum(F.col("n_events") * F.col("n_rising")).alias("n_up"),
        )
    )


def with_up_probability(counts: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Add ``up_probability`` from an L2-regularized logistic regression.

    The counts (at most 15 rows) act as sample weights, which matches a fit on the gold rows but
    needs only one pass over the data. The result is empty unless both classes are present.
    """
    counts = checkpoint(counts)
    rows = counts.select(*SIGNALS, F.lit(1), "n_rows", "n_up").collect()
    if not 0 < sum(row["n_up"] for row in rows) < sum(row["n_rows"] for row in rows):
        return counts.limit(0).withColumn("up_probability", F.lit(None).cast("double"))
    matrix = np.array(sorted(rows), dtype=float)
    *slopes, intercept = _fit_logistic(
        matrix[:, :-2], matrix[:, -2], matrix[:, -1], l2_penalty
    )
    odds = F.exp(
        sum(slope * F.col(name) for slope, name in zip(slopes, SIGNALS)) + intercept
    )
    return counts.withColumn("up_probability", odds / (1 + odds))


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, l2_penalty: float
) -> list[float]:
    """Fit coefficients with Newton's method; the last column is the unpenalized intercept."""
    ridge = (
        2 * l2_penalty * trials.sum() * np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    )
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (trials * probabilities - successes) + ridge @ coefficients
        )
        hessian = (
            design.T * trials * probabilities * (1 - probabilities)
        ) @ design + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients.tolist()
