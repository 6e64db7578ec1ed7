"""Train and evaluate the trend model, and write its forecasts to the lake."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.lookups import encode_impact_title
from ratewake.models import evaluation
from ratewake.models.trend import (
    BoostingParams,
    fit_trend_model,
    forecast_next_month,
    save_model,
    score,
    split_train_live,
)
from ratewake.operators.monthly import monthly_features
from ratewake.session import checkpoint
from ratewake.sources.lake import Lake


def has_forecasts(lake: Lake, year: str) -> bool:
    """Check whether forecasts exist for the given run year."""
    return not lake.predictions.read().filter(F.col("year") == year).isEmpty()


def forecast_year(
    lake: Lake,
    monthly: DataFrame,
    year: str,
    boosting: BoostingParams = BoostingParams(),
) -> PipelineModel | None:
    """Train on all labelled months, save the model and forecast the unlabelled months.

    ``year`` only tags the outputs. Returns None without writing if that year already has
    forecasts or there is no training data. ``monthly`` is evaluated more than once, so pass a
    stored table or a checkpointed DataFrame.
    """
    if has_forecasts(lake, year):
        return None
    train_df, inference_df = split_train_live(monthly)
    model = fit_trend_model(train_df, boosting)
    if model is not None:
        save_model(lake.spark, model, lake.model_path(year))
        forecasts = forecast_next_month(model, inference_df, datetime.now(UTC))
        lake.predictions.replace(forecasts.withColumn("year", F.lit(year)))
    return model


def train_and_evaluate(
    lake: Lake,
    *,
    by_time: bool = False,
    boosting: BoostingParams = evaluation.HOLDOUT_BOOSTING
) -> DataFrame:
    """Fit and save a holdout model, and return error metrics for the train and test splits."""
    split_col = "time_side" if by_time else "side"
    features_df = monthly_features(
        lake.calendar.read(), lake.prices.read(), encode_impact_title
    )
    split_df = checkpoint(evaluation.split_holdout(checkpoint(features_df)))
    model = evaluation.fit_on_train_split(split_df, split_col, boosting)
    if model is not None:
        save_model(lake.spark, model, lake.model_path("holdout"))
    return evaluation.compute_error_metrics(score(model, split_df), split_col)
