"""Hourly price range models: next-hour range prediction and daily volatility regimes."""

import math
from datetime import UTC, datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.prices import to_basis_points, price_range
from ratewake.models.evaluation import TEST, TRAIN
from ratewake.operators.bars import BAR_KEY, hourly_bars
from ratewake.operators.reactions import with_scheduled_news
from ratewake.session import checkpoint

TEST_START = datetime(2025, 7, 1, tzinfo=UTC)


def build_range_features(
    events: DataFrame, candles: DataFrame, test_start: datetime = TEST_START
) -> DataFrame:
    """Build features known before the open for each hourly bar that directly follows another."""
    pair_window = Window.partitionBy("pair").orderBy("hour")
    is_consecutive = F.lag("hour").over(pair_window) == F.col("hour") - 1
    bars = (
        hourly_bars(candles)
        .withColumn("range_bp", to_basis_points(F.abs(price_range())))
        .withColumn(
            "previous_range_bp",
            F.when(is_consecutive, F.lag("range_bp").over(pair_window)),
        )
        .dropna(subset="previous_range_bp")
    )
    return with_scheduled_news(bars, events).select(
        *BAR_KEY,
        "range_bp",
        F.when(F.col("timestamp") < test_start, TRAIN).otherwise(TEST).alias("side"),
        "previous_range_bp",
        F.hour("timestamp").alias("utc_hour"),
        "n_high",
        "n_medium",
    )


def with_range_prediction(features: DataFrame) -> DataFrame:
    """Add ``prediction`` from a linear regression fitted on the training split.

    Lagged ranges and release counts are log-transformed to dampen outliers, and the hour of day
    is encoded as two harmonics. The normal equation solver needs only one pass over the data.
    Falls back to the previous hour's range if there are no training rows.
    """
    df = checkpoint(features)
    train_df = df.filter(F.col("side") == TRAIN)
    if train_df.isEmpty():
        return df.withColumn("prediction", F.col("previous_range_bp"))
    terms = _range_terms()
    # Light regularization keeps the normal equations solvable when terms are collinear.
    model = LinearRegression(labelCol="range_bp", solver="normal", regParam=1e-6).fit(
        train_df.select("range_bp", array_to_vector(F.array(*terms)).alias("features"))
    )
    weighted_terms = [
        term * float(weight) for term, weight in zip(terms, model.coefficients)
    ]
    return df.withColumn(
        "prediction", F.greatest(sum(weighted_terms) + model.intercept, F.lit(0.0))
    )


def compute_daily_volatility(candles: DataFrame) -> DataFrame:
    """Compute the log ratio of each pair's daily mean hourly range to its overall mean."""
    daily_totals = (
        hourly_bars(candles)
        .filter(price_range() > 0)
        .groupBy("pair", F.to_date("timestamp").alias("day"))
        .agg(
            F.sum(price_range() / F.col("open")).alias("total"), F.count("*").alias("n")
        )
    )
    pair_window = Window.partitionBy("pair")
    pair_mean = F.sum("total").over(pair_window) / F.sum("n").over(pair_window)
    return daily_totals.select(
        "pair", "day", F.log(F.col("total") / F.col("n") / pair_mean).alias("level")
    )


def with_regime(levels: DataFrame, n_regimes: int = 3, seed: int = 42) -> DataFrame:
    """Cluster ``level`` with k-means and add ``regime`` (0 is least volatile) and its ``centre``."""
    df = checkpoint(levels)
    centroids: list[float] = []
    if not df.isEmpty():
        features = df.select(array_to_vector(F.array("level")).alias("features"))
        model = KMeans(k=n_regimes, seed=seed, initSteps=5, tol=1e-3, maxIter=500).fit(
            features
        )
        centroids = sorted(float(centroid[0]) for centroid in model.clusterCenters())
    thresholds = [(lower + upper) / 2 for lower, upper in zip(centroids, centroids[1:])]
    regime = sum(
        [(F.col("level") > threshold).cast("int") for threshold in thresholds], F.lit(0)
    )
    centroid = F.get(F.lit(centroids).cast("array<double>"), regime)
    return df.withColumns({"regime": regime, "centre": centroid})


def _range_terms() -> list[Column]:
    angle = F.col("utc_hour") * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (F.sin, F.cos)
    ]
    return [*map(F.log1p, ("previous_range_bp", "n_high", "n_medium")), *fourier_terms]
