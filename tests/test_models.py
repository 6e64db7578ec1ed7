"""Tests that check model inputs against exact values and fitted models against invariants."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewake.models import attribution, direction, evaluation, ranges, trend
from ratewake.models.trend import FEATURES, BoostingParams
from ratewake.operators.backtest import FORECAST_COLUMN
from ratewake.operators.monthly import MONTH_KEY, TARGET
from ratewake.plans import features_sql, modelling
from ratewake.plans.shared_sql import WITH_BARS, WITH_GOLD, WITH_RELEASES_AND_BARS
from ratewake.sources.inputs import Inputs
from tests.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    run_sql,
)

FAST_BOOSTING = BoostingParams(trees=5, max_depth=3, learning_rate=0.2)
BOOSTED_QUERIES = (
    modelling.train_and_forecast,
    modelling.evaluate_holdout,
    modelling.score_with_saved_model,
    modelling.walk_forward_evaluation,
    modelling.tune_trend_model,
    modelling.explain_forecasts,
)


@pytest.fixture(scope="module")
def boosted(run_ahead, result_of, small_dir):
    """Return a result lookup for queries that train full-size models on the small dataset."""
    run_ahead(BOOSTED_QUERIES, small_dir)
    return lambda query: result_of(query, small_dir)


@pytest.fixture(scope="module")
def months(small_dir):
    return run_sql(
        small_dir, f"{features_sql.MONTHLY_MACRO_FEATURES} ORDER BY pair, year_month"
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic monthly rows whose target depends on the trend and a null mean surprise."""
    rows = [
        (
            f"P{pair_id:03d}",
            f"2024-{month:02d}",
            total,
            mean,
            count,
            move,
            3 * move + (mean is None),
        )
        for pair_id, (total, mean, count, move) in enumerate(
            itertools.product((0.0, 1.0), (None, 0.0), (0, 1), (-1.0, 0.0, 1.0))
        )
        for month in range(1, 11)
    ]
    data_types = ("STRING", "STRING", "DOUBLE", "DOUBLE", "LONG", "DOUBLE", "DOUBLE")
    columns = zip((*MONTH_KEY, *FEATURES, TARGET), data_types)
    return spark.createDataFrame(rows, ", ".join(map(" ".join, columns))).cache()


def column(rows, name):
    return np.array([row[name] for row in rows], dtype=float)


def assert_beats_mean_baseline(rows, target_col="target", prediction_col="prediction"):
    targets = column(rows, target_col)
    assert np.mean((targets - column(rows, prediction_col)) ** 2) < targets.var()


def test_model_recovers_synthetic_signal_on_holdout(planted):
    split_df = evaluation.split_holdout(planted)
    model = evaluation.fit_on_train_split(split_df, "time_side", FAST_BOOSTING)
    scored_df = trend.score(model, split_df.filter("time_side = 'test'"))
    assert evaluation.compute_error_metrics(scored_df).first()["mae"] < 0.01


def test_fit_is_independent_of_test_targets_and_row_order(planted):
    split_df = evaluation.split_holdout(
        planted.withColumn(TARGET, F.hash(*MONTH_KEY) / 1e9)
    )
    perturbed_df = split_df.withColumn(
        "target", F.expr("if(side = 'test', 99, target)")
    ).repartition(5)
    model, perturbed_model = (
        evaluation.fit_on_train_split(df, "side", FAST_BOOSTING)
        for df in (split_df, perturbed_df)
    )
    assert_same_rows(
        trend.score(model, split_df), trend.score(perturbed_model, split_df)
    )


@pytest.mark.parametrize(
    "kept", ["pair = 'P000'", "pair = 'P000' AND year_month = '2024-01'"]
)
def test_fit_handles_constant_or_single_row_input(planted, kept):
    scored_df = trend.score(
        trend.fit_trend_model(planted.filter(kept), FAST_BOOSTING), planted
    )
    assert {row["prediction"] for row in collect_rows(scored_df)} == {-2.0}


def test_load_model_returns_latest_complete_version(spark, planted, tmp_path):
    assert trend.load_model(spark, str(tmp_path)) is None
    trend.save_model(
        spark, trend.fit_trend_model(planted, BoostingParams(1, 1)), str(tmp_path)
    )
    latest_model = trend.fit_trend_model(planted, FAST_BOOSTING)
    trend.save_model(spark, latest_model, str(tmp_path))
    (tmp_path / "99990101T000000" / "metadata").mkdir(parents=True)
    loaded_model = trend.load_model(spark, str(tmp_path))
    assert_same_rows(
        trend.score(loaded_model, planted), trend.score(latest_model, planted)
    )


def test_contributions_match_shapley_values(planted):
    """The synthetic features are independent, so marginalizing over unknown features is exact."""
    interaction_target = F.col(TARGET) * (1 + F.col("total_surprise")) + F.col(
        "high_impact_count"
    )
    model = trend.fit_trend_model(
        planted.withColumn(TARGET, interaction_target), FAST_BOOSTING
    )
    january_df = planted.filter("year_month = '2024-01'")
    scored_rows = collect_rows(trend.score(model, january_df))
    explanations = group_rows(
        collect_rows(attribution.explain(model, january_df)), "pair", "feature"
    )

    def compute_coalition_value(row, coalition):
        matches = [
            other
            for other in scored_rows
            if select_columns(other, *coalition) == select_columns(row, *coalition)
        ]
        return column(matches, "prediction").mean()

    for row, feature in itertools.product(scored_rows, FEATURES):
        marginal_contributions = [
            compute_coalition_value(row, order[: index + 1])
            - compute_coalition_value(row, order[:index])
            for order in itertools.permutations(FEATURES)
            for index in [order.index(feature)]
        ]
        (actual,) = explanations[row["pair"], feature]
        assert actual["contribution"] == pytest.approx(
            np.mean(marginal_contributions), abs=1e-9
        )
        assert actual["base_value"] == pytest.approx(compute_coalition_value(row, ()))


@pytest.mark.parametrize("query", BOOSTED_QUERIES)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


@pytest.mark.slow
def test_train_and_forecast(boosted, months):
    result_df = boosted(modelling.train_and_forecast)
    expected = [
        {"pair": row["pair"], "current_month": row["year_month"]}
        | {"is_live": row[TARGET] is None, TARGET: row[TARGET]}
        for row in months
    ]
    assert_same_rows(result_df.drop(FORECAST_COLUMN), expected)
    assert np.isfinite(column(collect_rows(result_df), FORECAST_COLUMN)).all()
    assert_beats_mean_baseline(
        collect_rows(result_df.filter("NOT is_live")), TARGET, FORECAST_COLUMN
    )


@pytest.mark.slow
def test_evaluate_holdout(boosted, small_dir):
    result_df = boosted(modelling.evaluate_holdout)
    input_columns = (*MONTH_KEY, "side", "target")
    expected_split = run_sql(small_dir, features_sql.HOLDOUT_SPLIT)
    assert_same_rows(
        result_df.select(*input_columns),
        [select_columns(row, *input_columns) for row in expected_split],
    )
    rows_by_split = group_rows(collect_rows(result_df), "side")
    assert_beats_mean_baseline(rows_by_split["train",])
    for rows in rows_by_split.values():
        targets = column(rows, "target")
        predictions = column(rows, "prediction")
        assert column(rows, "mae") == pytest.approx(
            np.abs(targets - predictions).mean()
        )
        direction_matches = (targets > 0) == (predictions > 0)
        assert column(rows, "directional_accuracy") == pytest.approx(
            direction_matches.mean()
        )


@pytest.mark.slow
def test_score_with_saved_model(boosted, months):
    result_df = boosted(modelling.score_with_saved_model)
    expected = [
        select_columns(row, *MONTH_KEY)
        | {"trained_on": row[TARGET] is not None and row["year_month"] < "2025-01"}
        | {"target": row[TARGET]}
        for row in months
    ]
    assert_same_rows(result_df.drop("prediction", "original_prediction"), expected)
    assert all(
        row["prediction"] == row["original_prediction"]
        for row in collect_rows(result_df)
    )
    assert_beats_mean_baseline(collect_rows(result_df.filter("trained_on")))


@pytest.mark.slow
def test_walk_forward_evaluation(boosted, months):
    result_df = boosted(modelling.walk_forward_evaluation)
    labelled = [
        (row, next_row)
        for row, next_row in zip(months, months[1:])
        if row[TARGET] is not None
    ]
    expected = []
    for year in (2024, 2025, 2026):
        train = [
            row for row, next_row in labelled if next_row["year_month"] < str(year)
        ]
        test = [row for row, _ in labelled if row["year_month"].startswith(str(year))]
        expected += [
            {
                "test_year": year,
                **select_columns(row, *MONTH_KEY),
                "side": split,
                "target": row[TARGET],
            }
            | {"baseline": float(column(train, TARGET).mean())}
            for split, rows in {"train": train, "test": test}.items()
            for row in rows
        ]
    assert_same_rows(result_df.drop("prediction"), expected)
    for rows in group_rows(
        collect_rows(result_df.filter("side = 'train'")), "test_year"
    ).values():
        assert_beats_mean_baseline(rows)


@pytest.mark.slow
def test_tune_trend_model(boosted, small_dir):
    result_rows = collect_rows(boosted(modelling.tune_trend_model))
    input_columns = (*MONTH_KEY, "time_side", "target")
    expected_split = [
        select_columns(row, *input_columns)
        for row in run_sql(small_dir, features_sql.HOLDOUT_SPLIT)
    ]
    trials = group_rows(result_rows, "test_mae", "max_depth", "learning_rate")
    assert sorted(key[1:] for key in trials) == [
        (2, 0.05),
        (2, 0.1),
        (4, 0.05),
        (4, 0.1),
    ]
    for key, rows in trials.items():
        assert_same_rows(
            [select_columns(row, *input_columns) for row in rows], expected_split
        )
        assert {row["chosen"] for row in rows} == {key == min(trials)}
        rows_by_split = group_rows(rows, "time_side")
        assert_beats_mean_baseline(rows_by_split["train",])
        errors = column(rows_by_split["test",], "target") - column(
            rows_by_split["test",], "prediction"
        )
        assert key[0] == pytest.approx(np.abs(errors).mean())


@pytest.mark.slow
def test_explain_forecasts(boosted, months):
    result_rows = collect_rows(boosted(modelling.explain_forecasts))
    forecasts = group_rows(result_rows, "pair", "current_month")
    unlabelled_months = group_rows(
        [row for row in months if row[TARGET] is None], *MONTH_KEY
    )
    assert forecasts.keys() == unlabelled_months.keys()
    for rows in forecasts.values():
        assert sorted(row["feature"] for row in rows) == sorted(FEATURES)
        assert [row["rank"] for row in rows] == [1, 2, 3, 4]
        assert (np.diff(np.abs(column(rows, "contribution"))) <= 0).all()
        total = rows[0]["base_value"] + column(rows, "contribution").sum()
        assert total == pytest.approx(rows[0]["prediction"], abs=1e-9)


def test_per_pair_trend_models_match_ridge_solution(spark, data_dir):
    expected = []
    for rows in group_rows(
        run_sql(data_dir, features_sql.MONTHLY_MACRO_FEATURES), "pair"
    ).values():
        targets = column(rows, TARGET)
        is_labelled = ~np.isnan(targets)
        if is_labelled.sum() < 12:
            continue
        design_matrix = np.ones((len(rows), 5))
        for index, feature in enumerate(FEATURES):
            values = np.nan_to_num(column(rows, feature))
            mean = values[is_labelled].mean()
            std = values[is_labelled].std()
            design_matrix[:, index] = (values - mean) / std if std >= 1e-9 else 0
        weights = np.linalg.lstsq(
            np.vstack([design_matrix[is_labelled], np.eye(4, 5)]),
            [*targets[is_labelled], 0, 0, 0, 0],
        )[0]
        expected += [
            select_columns(row, *MONTH_KEY)
            | {
                "n_train": int(is_labelled.sum()),
                "target": row[TARGET],
                "prediction": float(prediction),
            }
            for row, prediction in zip(rows, design_matrix @ weights)
        ]
    assert_same_rows(modelling.per_pair_trend_models(spark, data_dir), expected)


def test_event_direction_model_minimizes_regularized_loss(spark, data_dir):
    expected_counts = run_sql(
        data_dir,
        f"""{WITH_GOLD}, signed AS (
            SELECT *, if(currency = base, 1, -1) AS side FROM gold
            WHERE surprise IS NOT NULL AND move IS NOT NULL
        )
        SELECT side * sign(surprise) AS signal,
               if(impact_level = 'high', side * sign(surprise), 0) AS high_signal,
               side * coalesce(sign(actual - previous), 0) AS momentum,
               count(*) AS n_rows, count(*) FILTER (move > 0) AS n_up
        FROM signed GROUP BY ALL""",
    )
    result_df = modelling.event_direction_model(spark, data_dir)
    assert_same_rows(result_df.drop("up_probability"), expected_counts)
    if rows := collect_rows(result_df):
        design_matrix = np.array(
            [[*select_columns(row, *direction.SIGNALS).values(), 1] for row in rows]
        )
        sample_weights = column(rows, "n_rows") / column(rows, "n_rows").sum()
        up_rates = column(rows, "n_up") / column(rows, "n_rows")
        weights = np.zeros(4)
        for _ in range(20_000):
            probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
            weights -= design_matrix.T @ (
                sample_weights * (probabilities - up_rates)
            ) + weights * [0.01, 0.01, 0.01, 0]
        assert column(rows, "up_probability") == pytest.approx(probabilities, abs=1e-12)


def test_direction_model_returns_no_rows_for_single_class(spark):
    counts_df = spark.createDataFrame(
        [(1, 1, 0, 5, 5)], [*direction.SIGNALS, "n_rows", "n_up"]
    )
    assert direction.with_up_probability(counts_df).isEmpty()


def test_hourly_range_features(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""{WITH_RELEASES_AND_BARS}
        SELECT b.pair, b.timestamp, 10000 * abs(b.high - b.low) / b.open AS range_bp,
               if(b.timestamp < TIMESTAMP '2025-07-01', 'train', 'test') AS side,
               10000 * abs(p.high - p.low) / p.open AS previous_range_bp,
               hour(b.timestamp) AS utc_hour, count(*) FILTER (impact_level = 'high') AS n_high,
               count(*) FILTER (impact_level = 'medium') AS n_medium
        FROM hourly b
        JOIN hourly p ON p.pair = b.pair AND p.timestamp = b.timestamp - INTERVAL 1 HOUR
        LEFT JOIN releases ON event_hour = b.timestamp AND currency IN (b.base, b.quote)
        GROUP BY ALL""",
    )
    result_df = modelling.hourly_volatility_model(spark, data_dir)
    assert_same_rows(result_df.drop("prediction"), expected)
    assert np.isfinite(column(collect_rows(result_df), "prediction")).all()


def test_hourly_range_model_beats_training_mean_on_train_and_test(spark, sample_dir):
    rows_by_split = group_rows(
        collect_rows(modelling.hourly_volatility_model(spark, sample_dir)), "side"
    )
    train_mean = column(rows_by_split["train",], "range_bp").mean()
    for rows in (rows_by_split["train",], rows_by_split["test",]):
        actual = column(rows, "range_bp")
        assert np.mean((actual - column(rows, "prediction")) ** 2) < np.mean(
            (actual - train_mean) ** 2
        )


def test_range_prediction_falls_back_to_previous_range_without_training_data(
    spark, sample_dir
):
    inputs = Inputs(spark, sample_dir)
    test_df = ranges.build_range_features(inputs.events, inputs.candles).filter(
        "side = 'test'"
    )
    expected_df = test_df.withColumn("prediction", F.col("previous_range_bp"))
    assert_same_rows(ranges.with_range_prediction(test_df), expected_df)


def test_volatility_regime_clustering_converges(spark, data_dir):
    expected_levels = run_sql(
        data_dir,
        f"""{WITH_BARS}
        SELECT pair, timestamp::DATE AS day, ln(avg((high - low) / open) / min(usual)) AS level
        FROM (
            SELECT *, avg((high - low) / open) OVER (PARTITION BY pair) AS usual
            FROM hourly WHERE high > low
        ) GROUP BY ALL""",
    )
    result_df = modelling.volatility_regimes(spark, data_dir)
    assert_same_rows(result_df.drop("regime", "centre"), expected_levels)
    regimes = dict(
        sorted(group_rows(collect_rows(result_df), "centre", "regime").items())
    )
    assert [regime for _, regime in regimes] == ([0, 1, 2] if expected_levels else [])
    for (centroid, _), rows in regimes.items():
        members = column(rows, "level")
        assert math.isclose(members.mean(), centroid, abs_tol=0.01)
        assert all(
            (abs(members - centroid) <= abs(members - other)).all()
            for other, _ in regimes
        )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_low_cardinality_input_gets_one_regime_per_level(spark, distinct):
    levels_df = spark.range(500).select(
        F.least("id", F.lit(distinct - 1.0)).alias("level")
    )
    assert all(
        row["regime"] == row["level"]
        for row in collect_rows(ranges.with_regime(levels_df))
    )
