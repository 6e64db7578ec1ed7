"""Gradient-boosted tree model of next month's trend, trained across all pairs."""

import math
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.operators.monthly import MONTH_KEY, TARGET
from ratewake.session import checkpoint
from ratewake.sources import storage

FEATURES = ("total_surprise", "avg_surprise", "high_impact_count", "this_month_trend")

# MLlib trees reject nulls, so each feature becomes an imputed value and a missing indicator.
# Rounding removes floating-point noise in sums, which depends on row order and must not affect splits.
_INPUTS = {
    f"{feature}_{kind}": (feature, template.format(feature))
    for feature in FEATURES
    for kind, template in {
        "value": "round(coalesce({}, 0), 12)",
        "missing": "{} IS NULL",
    }.items()
}
SOURCE_FEATURE_BY_INPUT = tuple(feature for feature, _ in _INPUTS.values())

# Boosting runs hundreds of small jobs, so keep partitions large enough to amortize task overhead.
_ROWS_PER_TASK = 200_000

_SAVED = "_SAVED"


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with squared error loss."""

    trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.05
    seed: int = 42


def split_train_live(monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into labelled months for training and unlabelled months for forecasting."""
    is_labelled = F.col(TARGET).isNotNull()
    return monthly.filter(is_labelled), monthly.filter(~is_labelled)


def build_input_transformer() -> SQLTransformer:
    """Build the pipeline stage that adds each feature's imputed value and missing indicator."""
    columns = [f"CAST({sql} AS DOUBLE) AS {name}" for name, (_, sql) in _INPUTS.items()]
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def fit_trend_model(
    train_df: DataFrame,
    params: BoostingParams = BoostingParams(),
    label_col: str = TARGET,
) -> PipelineModel | None:
    """Fit the preprocessing and GBT pipeline, or return None if ``train_df`` is empty.

    Rows are partitioned and sorted by key so that training is deterministic.
    """
    n_rows = train_df.count()
    if n_rows == 0:
        return None
    partitioned_df = (
        train_df.repartition(math.ceil(n_rows / _ROWS_PER_TASK), *MONTH_KEY)
        .sortWithinPartitions(*MONTH_KEY)
        .select(*FEATURES, F.col(label_col).alias("label"))
    )
    regressor = GBTRegressor(
        lossType="squared",
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        seed=params.seed,
    )
    assembler = VectorAssembler(inputCols=list(_INPUTS), outputCol="features")
    return Pipeline(stages=[build_input_transformer(), assembler, regressor]).fit(
        checkpoint(partitioned_df)
    )


def score(
    model: PipelineModel | None, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction as ``output_col``. The result is empty if ``model`` is None."""
    if model is None:
        return df.limit(0).withColumn(output_col, F.lit(None).cast("double"))
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def forecast_next_month(
    model: PipelineModel, live_df: DataFrame, generated_at: datetime
) -> DataFrame:
    """Generate one run's forecasts in the output table's schema."""
    return score(model, live_df).select(
        "pair",
        F.lit(generated_at).alias("forecast_generated_at"),
        F.col("year_month").alias("current_month"),
        F.col("prediction").alias("predicted_next_month_trend"),
    )


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a new version under ``model_dir``, keeping older ones. Partial saves are never loaded."""
    version_path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(version_path)
    storage.touch(spark, f"{version_path}/{_SAVED}")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel | None:
    """Load the latest model saved under ``model_dir``, or return None if there is none."""
    latest_marker = max(
        storage.glob_paths(spark, f"{model_dir}/*/{_SAVED}"), default=None
    )
    return (
        PipelineModel.load(latest_marker.removesuffix(f"/{_SAVED}"))
        if latest_marker
        else None
    )
