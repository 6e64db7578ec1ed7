"""Model training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.jobs.forecasting import forecast_year
from ratewake.models import attribution, direction, evaluation, per_pair, ranges, trend
from ratewake.operators.backtest import FORECAST_COLUMN, FORECAST_KEY
from ratewake.operators.monthly import MONTH_KEY, TARGET
from ratewake.plans.features import holdout_split, monthly_macro_features
from ratewake.session import checkpoint
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake


def train_and_forecast(
    spark: SparkSession, data_dir: str, year: str = "2026"
) -> DataFrame:
    """Train and save a run year's model; return fitted values and the stored live forecasts."""
    lake = Lake.scratch(spark)
    features_df = checkpoint(monthly_macro_features(spark, data_dir))
    model = forecast_year(lake, features_df, year)
    is_live = F.col(TARGET).isNull()
    return (
        trend.score(model, features_df, "fitted")
        .withColumnRenamed("year_month", "current_month")
        .join(lake.predictions.read(), FORECAST_KEY, "left")
        .select(
            *FORECAST_KEY,
            is_live.alias("is_live"),
            TARGET,
            F.when(is_live, F.col(FORECAST_COLUMN))
            .otherwise(F.col("fitted"))
            .alias(FORECAST_COLUMN),
        )
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled months; report error and accuracy for both splits."""
    split_df = checkpoint(holdout_split(spark, data_dir))
    model = evaluation.fit_on_train_split(split_df, "side", evaluation.HOLDOUT_BOOSTING)
    if model is not None:
        trend.save_model(spark, model, Lake.scratch(spark).model_path("holdout"))
    return evaluation.build_holdout_report(model, split_df)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, year: str = "2024"
) -> DataFrame:
    """Save and reload a model trained through ``year``, then score all months with both copies."""
    model_path = Lake.scratch(spark).model_path(year)
    is_training_row = F.col(TARGET).isNotNull() & (F.col("year_month") <= f"{year}-12")
    features_df = checkpoint(monthly_macro_features(spark, data_dir)).withColumn(
        "trained_on", is_training_row
    )
    original_model = trend.fit_trend_model(features_df.filter("trained_on"))
    if original_model is not None:
        trend.save_model(spark, original_model, model_path)
    scored_df = trend.score(original_model, features_df, "original_prediction")
    return trend.score(trend.load_model(spark, model_path), scored_df).select(
        *MONTH_KEY,
        "trained_on",
        F.col(TARGET).alias("target"),
        "prediction",
        "original_prediction",
    )


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 2024, 2025 and 2026, each with a model trained on outcomes known before that year."""
    features_df = checkpoint(monthly_macro_features(spark, data_dir))
    return evaluation.walk_forward(features_df, (2024, 2025, 2026))


def tune_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune learning rate and depth, validating on the latest 20% of months; save the best model."""
    report, best_model = evaluation.tune_hyperparameters(
        checkpoint(holdout_split(spark, data_dir))
    )
    if best_model is not None:
        trend.save_model(spark, best_model, Lake.scratch(spark).model_path("tuned"))
    return report


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each live forecast into the Shapley contributions of its four features."""
    train_df, live_df = trend.split_train_live(
        checkpoint(monthly_macro_features(spark, data_dir))
    )
    return attribution.explain(trend.fit_trend_model(train_df), live_df)


def per_pair_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of the trend per pair so that high-priced pairs do not dominate."""
    return per_pair.fit_per_pair(monthly_macro_features(spark, data_dir))


def event_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a pair rises in the release hour, per signal combination."""
    inputs = Inputs(spark, data_dir)
    return direction.with_up_probability(
        direction.count_by_signal(inputs.events, inputs.candles)
    )


def hourly_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each hour's price range from the previous hour, time of day and scheduled news."""
    inputs = Inputs(spark, data_dir)
    return ranges.with_range_prediction(
        ranges.build_range_features(inputs.events, inputs.candles)
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trading days of all pairs into calm, normal and stressed volatility regimes."""
    return ranges.with_regime(
        ranges.compute_daily_volatility(Inputs(spark, data_dir).candles)
    )
