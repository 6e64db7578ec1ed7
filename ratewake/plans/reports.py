"""Dashboard reports: recent price reactions, forecasts and forecast performance."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators import backtest, serving
from ratewake.plans.features import monthly_macro_features
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake


def latest_gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 most recent gold rows for the history table."""
    inputs = Inputs(spark, data_dir)
    return serving.latest_events(inputs.events, inputs.candles)


def surprise_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surprise and hourly price move for the latest gold rows where both are non-null."""
    return serving.select_scatter_points(latest_gold_events(spark, data_dir))


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 gold rows per pair from all history to plot surprise against hourly price move."""
    inputs = Inputs(spark, data_dir)
    return serving.sample_points(inputs.events, inputs.candles)


def latest_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored forecasts, labelled bullish or bearish."""
    return serving.outlook(_store_and_read_predictions(spark, data_dir))


def prediction_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored forecasts across run years, newest first."""
    return serving.registry(_store_and_read_predictions(spark, data_dir))


def forecast_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and directional accuracy of the stored forecasts per pair and run year."""
    features_df = monthly_macro_features(spark, data_dir)
    return backtest.evaluate_forecasts(Inputs(spark, data_dir).predictions, features_df)


def forecast_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each pair's forecast signals and return the gains and drawdowns."""
    features_df = monthly_macro_features(spark, data_dir)
    return backtest.compute_signal_returns(
        Inputs(spark, data_dir).predictions, features_df
    )


def _store_and_read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input forecasts to a scratch lake, partitioned by run year, and read them back."""
    lake = Lake.scratch(spark)
    lake.predictions.replace(Inputs(spark, data_dir).predictions)
    return lake.predictions.read()
