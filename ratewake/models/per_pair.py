"""Per-pair ridge regression of next month's trend."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.figures import EPSILON
from ratewake.models.trend import FEATURES
from ratewake.operators.monthly import MONTH_KEY, TARGET


def fit_per_pair(
    monthly: DataFrame, min_train_rows: int = 12, l2_penalty: float = 1.0
) -> DataFrame:
    """Predict all months of each pair that has at least ``min_train_rows`` labelled months.

    Features are standardized per pair, with nulls filled as 0. Each group holds one pair's months.
    """

    def fit_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        prediction = _fit_predict_ridge(
            pdf[list(FEATURES)].to_numpy(float), pdf["target"], l2_penalty
        )
        return pdf.drop(columns=list(FEATURES)).assign(prediction=prediction)

    return (
        monthly.withColumn("n_train", F.count(TARGET).over(Window.partitionBy("pair")))
        .where(F.col("n_train") >= min_train_rows)
        .select(*MONTH_KEY, "n_train", F.col(TARGET).alias("target"), *FEATURES)
        .fillna(0, list(FEATURES))
        .groupBy("pair")
        .applyInPandas(
            fit_pair,
            "pair STRING, year_month STRING, n_train LONG, target DOUBLE, prediction DOUBLE",
        )
    )


def _fit_predict_ridge(
    features: np.ndarray, targets: pd.Series, l2_penalty: float
) -> np.ndarray:
    is_labelled = targets.notna().to_numpy()
    std = features[is_labelled].std(axis=0)
    centred = features - features[is_labelled].mean(axis=0)
    scaled = centred / np.where(std < EPSILON, np.inf, std)
    x_train = scaled[is_labelled]
    intercept = targets.mean()
    coefficients = np.linalg.solve(
        x_train.T @ x_train + l2_penalty * np.eye(x_train.shape[1]),
        x_train.T @ (targets.to_numpy()[is_labelled] - intercept),
    )
    return intercept + scaled @ coefficients
