"""Holdout evaluation, walk-forward validation and grid search for the trend model.

Independent fits run concurrently: boosting is a long sequence of small jobs, so a single fit
underutilizes the cluster.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.models.trend import FEATURES, BoostingParams, fit_trend_model, score
from ratewake.operators.backtest import directional_accuracy, mean_absolute_error
from ratewake.operators.monthly import MONTH_KEY, TARGET, next_month_value
from ratewake.operators.series import with_global_rank
from ratewake.session import background

TRAIN, TEST = "train", "test"

HOLDOUT_BOOSTING = BoostingParams(learning_rate=0.1)
TUNING_GRID = tuple(
    BoostingParams(max_depth=depth, learning_rate=rate)
    for depth in (2, 4)
    for rate in (0.05, 0.1)
)


def split_holdout(monthly: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Split the labelled months into train and test sets by position, without randomization.

    ``side`` splits in pair and then month order, so the last pairs form the test set.
    ``time_side`` orders by month first, so no test month precedes a training month.
    ``monthly`` is read more than once, so pass a stored table or a checkpointed DataFrame.
    """
    labelled = monthly.select(
        *MONTH_KEY, *FEATURES, F.col(TARGET).alias("target")
    ).dropna(subset="target")
    with_partition_keys = labelled.withColumns(
        {"base": F.substring("pair", 1, 3), "initial": F.substring("pair", 1, 1)}
    )
    ranked_by_pair = with_global_rank(with_partition_keys, ["base"], MONTH_KEY)
    ranked_by_time = with_global_rank(
        with_partition_keys, ["year_month", "initial"], ["pair"]
    ).select(*MONTH_KEY, F.col("position").alias("time_position"))

    fraction = Fraction(str(train_fraction))
    cutoff = labelled.select(F.count("*") * fraction.numerator).scalar()
    split_columns = [
        F.when(F.col(rank_col) * fraction.denominator <= cutoff, TRAIN)
        .otherwise(TEST)
        .alias(split_col)
        for split_col, rank_col in {
            "side": "position",
            "time_side": "time_position",
        }.items()
    ]
    return ranked_by_pair.join(ranked_by_time, MONTH_KEY).select(
        *labelled.columns, "position", *split_columns
    )


def fit_on_train_split(
    split_df: DataFrame, split_col: str, params: BoostingParams
) -> PipelineModel | None:
    """Fit the trend model on the rows where ``split_col`` is ``train``."""
    return fit_trend_model(split_df.filter(F.col(split_col) == TRAIN), params, "target")


def compute_error_metrics(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``mae`` and ``directional_accuracy`` of ``prediction`` against ``target``."""
    target = F.col("target")
    prediction = F.col("prediction")
    return scored.groupBy(*group_cols).agg(
        mean_absolute_error(target, prediction).alias("mae"),
        directional_accuracy(target, prediction).alias("directional_accuracy"),
    )


def build_holdout_report(model: PipelineModel | None, split_df: DataFrame) -> DataFrame:
    """Return each row's prediction with the error metrics of its train or test split."""
    scored = score(model, split_df)
    split_metrics = F.broadcast(compute_error_metrics(scored, "side"))
    return scored.join(split_metrics, "side").select(
        *MONTH_KEY, "side", "target", "prediction", "mae", "directional_accuracy"
    )


def walk_forward(
    monthly: DataFrame,
    test_years: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score each test year with a model trained only on outcomes from before that year.

    ``baseline`` is the mean training target. Years without training rows are omitted.
    """
    labelled = monthly.select(
        *MONTH_KEY,
        *FEATURES,
        F.col(TARGET).alias("target"),
        next_month_value("year_month").alias("outcome_month"),
    ).dropna(subset="target")

    def evaluate_year(year: int) -> DataFrame:
        split_label = F.when(F.col("outcome_month") < f"{year}-01", TRAIN).when(
            F.col("year_month").startswith(f"{year}-"), TEST
        )
        split_df = labelled.withColumn("side", split_label).dropna(subset="side")
        baseline = (
            split_df.filter(F.col("side") == TRAIN).select(F.avg("target")).scalar()
        )
        return score(fit_on_train_split(split_df, "side", params), split_df).select(
            F.lit(year).alias("test_year"),
            *MONTH_KEY,
            "side",
            "target",
            baseline.alias("baseline"),
            "prediction",
        )

    with background(monthly.sparkSession) as submit:
        futures = [submit(evaluate_year, year) for year in test_years]
    return reduce(DataFrame.unionByName, [future.result() for future in futures])


def tune_hyperparameters(
    split_df: DataFrame, grid: Sequence[BoostingParams] = TUNING_GRID
) -> tuple[DataFrame, PipelineModel | None]:
    """Run a grid search on the time-ordered split and return all predictions and the best model.

    Selects the lowest test MAE, breaking ties by smaller depth and then smaller learning rate.
    """

    def fit_and_evaluate(
        params: BoostingParams,
    ) -> tuple[PipelineModel | None, float | None]:
        model = fit_on_train_split(split_df, "time_side", params)
        test_predictions = score(model, split_df.filter(F.col("time_side") == TEST))
        return model, compute_error_metrics(test_predictions).first()["mae"]

    with background(split_df.sparkSession) as submit:
        futures = {params: submit(fit_and_evaluate, params) for params in grid}
    results = {params: future.result() for params, future in futures.items()}
    best_params = min(
        grid, key=lambda p: (results[p][1] or 0.0, p.max_depth, p.learning_rate)
    )
    reports = [
        score(model, split_df).select(
            F.lit(params.learning_rate).alias("learning_rate"),
            F.lit(params.max_depth).alias("max_depth"),
            *MONTH_KEY,
            "time_side",
            "target",
            "prediction",
            F.lit(mae).cast("double").alias("test_mae"),
            F.lit(params == best_params).alias("chosen"),
        )
        for params, (model, mae) in results.items()
    ]
    return reduce(DataFrame.unionByName, reports), results[best_params][0]
