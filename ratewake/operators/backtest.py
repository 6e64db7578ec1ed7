"""Backtest stored forecasts against realized trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.prices import same_direction
from ratewake.operators.monthly import TARGET
from ratewake.operators.rows import first_per_key

FORECAST_KEY = ["pair", "current_month"]
FORECAST_COLUMN = "predicted_next_month_trend"


def mean_absolute_error(outcome: Column, prediction: Column) -> Column:
    """Return an aggregate expression for the mean absolute error of the predictions."""
    return F.avg(F.abs(outcome - prediction))


def directional_accuracy(outcome: Column, prediction: Column) -> Column:
    """Return an aggregate expression for the fraction of predictions with the correct direction."""
    return F.avg(same_direction(outcome, prediction).cast("double"))


def evaluate_forecasts(predictions: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute error metrics per pair and run year over distinct forecasts with a known outcome."""
    outcome = F.col("outcome")
    forecast = F.col(FORECAST_COLUMN)
    return (
        predictions.distinct()
        .join(_select_outcomes(monthly), FORECAST_KEY, "left")
        .groupBy("pair", "year")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.count(outcome).alias("n_scored"),
            mean_absolute_error(outcome, forecast).alias("mae"),
            mean_absolute_error(outcome, F.lit(0.0)).alias("zero_mae"),
            directional_accuracy(outcome, forecast).alias("directional_accuracy"),
        )
    )


def compute_signal_returns(predictions: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute the monthly P&L of going long on bullish forecasts and short on bearish ones.

    Each month uses its latest forecast. Gains are in price units and exclude trading costs.
    """
    cumulative_window = Window.partitionBy("pair").orderBy("current_month")
    peak = F.greatest(F.max("cumulative_gain").over(cumulative_window), F.lit(0.0))
    return (
        first_per_key(predictions, FORECAST_KEY, [F.desc("forecast_generated_at")])
        .join(_select_outcomes(monthly), FORECAST_KEY)
        .withColumn("position", F.when(F.col(FORECAST_COLUMN) > 0, 1).otherwise(-1))
        .select(
            *FORECAST_KEY,
            "position",
            (F.col("position") * F.col("outcome")).alias("gain")
        )
        .withColumn("cumulative_gain", F.sum("gain").over(cumulative_window))
        .withColumn("drawdown", peak - F.col("cumulative_gain"))
    )


def _select_outcomes(monthly: DataFrame) -> DataFrame:
    return monthly.dropna(subset=TARGET).select(
        "pair",
        F.col("year_month").alias("current_month"),
        F.col(TARGET).alias("outcome"),
    )
