"""Exact SHAP values for the trend model's four features.

The value of a feature coalition is the expected prediction when the trees follow its features and
weight all other splits by their training proportions (Lundberg, Erion and Lee, 2018). With four
features, each leaf has only 16 possible off-path masks, so its contributions are precomputed and
tasks only look them up. Table size depends on the model's hyperparameters, not on data volume.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.models.trend import SOURCE_FEATURE_BY_INPUT, FEATURES
from ratewake.schemas import DOUBLE, INTEGER, STRING, build_schema
from ratewake.session import make_scratch_path
from ratewake.sources.folders import empty_dataframe

EXPLANATION_SCHEMA = build_schema(
    pair=STRING,
    current_month=STRING,
    prediction=DOUBLE,
    base_value=DOUBLE,
    rank=INTEGER,
    feature=STRING,
    feature_value=DOUBLE,
    contribution=DOUBLE,
)

_FEATURE_INDICES = [FEATURES.index(feature) for feature in SOURCE_FEATURE_BY_INPUT]


@dataclass(frozen=True)
class _PathSplit:
    """A split on a root-to-leaf path, with the fraction of training rows that took this branch."""

    input: int
    threshold: float
    goes_left: bool
    share: float


@dataclass(frozen=True)
class _Leaf:
    value: float
    path: tuple[_PathSplit, ...]


def explain(model: PipelineModel | None, monthly: DataFrame) -> DataFrame:
    """Return each feature's ``contribution`` to the forecast, one row per pair, month and feature.

    A month's contributions sum to ``prediction - base_value``, where ``base_value`` is the mean
    prediction on the training set. ``rank`` 1 marks the largest absolute contribution.
    """
    if model is None:
        return empty_dataframe(monthly.sparkSession, EXPLANATION_SCHEMA)
    leaves = list(_extract_leaves(monthly.sparkSession, model))
    lookup_tables = [_shapley_table(leaf) for leaf in leaves]
    base_value = sum(
        leaf.value * math.prod(split.share for split in leaf.path) for leaf in leaves
    )

    @F.pandas_udf("array<double>")
    def compute_shap_values(inputs: pd.Series) -> pd.Series:
        matrix = np.stack(inputs.to_numpy())
        shap_values = sum(
            table[_off_path_feature_mask(leaf, matrix)]
            for leaf, table in zip(leaves, lookup_tables)
        )
        return pd.Series(list(shap_values))

    contribution_structs = [
        F.struct(
            (-F.abs(F.col("shares")[index])).alias("order"),
            F.lit(feature).alias("feature"),
            F.col(feature).cast("double").alias("feature_value"),
            F.col("shares")[index].alias("contribution"),
        )
        for index, feature in enumerate(FEATURES)
    ]
    return (
        model.transform(monthly)
        .withColumn("shares", compute_shap_values(vector_to_array(F.col("features"))))
        .select(
            "*",
            F.posexplode(F.sort_array(F.array(*contribution_structs))).alias(
                "place", "part"
            ),
        )
        .select(
            "pair",
            F.col("year_month").alias("current_month"),
            "prediction",
            F.lit(base_value).alias("base_value"),
            (F.col("place") + 1).alias("rank"),
            "part.feature",
            "part.feature_value",
            "part.contribution",
        )
    )


def _extract_leaves(spark: SparkSession, model: PipelineModel) -> Iterator[_Leaf]:
    """Yield the leaves of all trees. Python can only access tree nodes through the saved model."""
    gbt_model = model.stages[-1]
    model_path = make_scratch_path(spark, "trees")
    gbt_model.save(model_path)
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"]
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }
    for tree_id, weight in enumerate(gbt_model.treeWeights):
        stack = [(nodes[tree_id, 0], ())]
        while stack:
            node, path = stack.pop()
            if node["leftChild"] < 0:
                yield _Leaf(weight * node["prediction"], path)
                continue
            input_index = node["split"]["featureIndex"]
            (threshold,) = node["split"]["leftCategoriesOrThreshold"]
            for branch in ("leftChild", "rightChild"):
                child = nodes[tree_id, node[branch]]
                fraction = child["rawCount"] / node["rawCount"]
                split = _PathSplit(
                    input_index, threshold, branch == "leftChild", fraction
                )
                stack.append((child, (*path, split)))


def _off_path_feature_mask(leaf: _Leaf, inputs: np.ndarray) -> np.ndarray:
    """Return a bitmask per row of the features that fail a split condition on the leaf's path."""
    mask = np.zeros(len(inputs), dtype=np.intp)
    for split in leaf.path:
        is_off_path = (inputs[:, split.input] <= split.threshold) != split.goes_left
        mask |= is_off_path << _FEATURE_INDICES[split.input]
    return mask


def _shapley_table(leaf: _Leaf) -> np.ndarray:
    """Compute the leaf's SHAP values, indexed by off-path mask (rows) and feature (columns)."""
    n_features = len(FEATURES)
    path_fractions = np.ones(n_features)
    for split in leaf.path:
        path_fractions[_FEATURE_INDICES[split.input]] *= split.share
    masks = np.arange(2**n_features)
    in_coalition = (masks[:, None] >> np.arange(n_features) & 1).astype(bool)
    # coalition_values[off_path, coalition]: members must be on the path; others are marginalized.
    is_reachable = (masks[:, None] & masks) == 0
    coalition_values = (
        leaf.value
        * is_reachable
        * np.where(in_coalition, 1.0, path_fractions).prod(axis=1)
    )
    shapley_weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    n_other_members = in_coalition.sum(axis=1, keepdims=True) - in_coalition
    return coalition_values @ (
        shapley_weights[n_other_members] * np.where(in_coalition, 1, -1)
    )
