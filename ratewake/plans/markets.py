"""Price-only analyses: candle resampling, volatility and cross-currency relationships."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators import bars, currency_graph, related_pairs, volatility
from ratewake.sources.inputs import Inputs


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample candles to daily, weekly and monthly timeframes."""
    return bars.resample(Inputs(spark, data_dir).candles)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and price range over each bar's trailing 24-hour window."""
    volatility_df = volatility.trailing_volatility(Inputs(spark, data_dir).candles)
    return volatility_df.withColumnRenamed("range", "range_24h")


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bar's volatility by exponentially smoothing its pair's squared returns."""
    return volatility.smooth_volatility(Inputs(spark, data_dir).candles)


def volatility_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pair's range by weekday and hour in the calendar's US Eastern time zone."""
    return volatility.compute_weekly_profile(Inputs(spark, data_dir).candles)


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of bar ranges and price moves for each pair."""
    return volatility.compute_move_quantiles(Inputs(spark, data_dir).candles)


def pair_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns between pairs that share a currency."""
    return related_pairs.compute_return_correlations(Inputs(spark, data_dir).candles)


def usd_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USD rate via the shortest path in the currency graph."""
    rates = currency_graph.compute_conversion_rates(
        Inputs(spark, data_dir).candles, "USD"
    )
    return rates.withColumnRenamed("value", "usd_value")


def currency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly moves of all pairs into a strength score per currency."""
    return currency_graph.compute_currency_strengths(Inputs(spark, data_dir).candles)
