"""Check queries that have no SQL equivalent against brute-force results or error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from ratewake.operators import coverage, currency_graph, related_pairs, serving
from ratewake.plans import health, health_sql, markets, markets_sql, reports
from ratewake.plans.shared_sql import WITH_BARS, WITH_GOLD
from ratewake.sources.inputs import Inputs
from tests.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    run_sql,
)
from tests.tables import candle, event, create_df

TRADABLE_BARS = f"""{WITH_BARS}
SELECT *, timestamp::DATE AS day, strftime(timestamp, '%Y-%m') AS year_month FROM bars
WHERE regexp_full_match(pair, '[A-Z]{{6}}') AND base <> quote ORDER BY timestamp
"""


@pytest.fixture(params=["in_tasks", "by_joins"])
def either_solver(request, monkeypatch):
    if request.param == "by_joins":
        monkeypatch.setattr(currency_graph, "MAX_EDGES_PER_TASK", 0)


def code(number):
    return "".join(
        chr(ord("A") + number // 26**exponent % 26) for exponent in (2, 1, 0)
    )


def test_smoothed_volatility_matches_ewma_recurrence(spark, data_dir):
    expected = []
    bars = run_sql(data_dir, f"{WITH_BARS} FROM bars ORDER BY timestamp")
    for series in group_rows(bars, "pair").values():
        prev_vol = None
        for bar in series:
            log_return = math.log(bar["close"] / bar["open"])
            variance = (
                log_return**2
                if prev_vol is None
                else 0.94 * prev_vol**2 + 0.06 * log_return**2
            )
            expected.append(
                select_columns(bar, "pair", "timestamp")
                | {"log_return": log_return, "volatility": variance**0.5}
                | {"forecast_volatility": prev_vol}
            )
            prev_vol = variance**0.5
    assert_same_rows(markets.smoothed_volatility(spark, data_dir), expected)


@pytest.mark.usefixtures("either_solver")
def test_usd_conversion_rates_use_shortest_paths(spark, data_dir):
    expected = []
    for (day,), bars in group_rows(run_sql(data_dir, TRADABLE_BARS), "day").items():
        rates = {}
        for pair, close in sorted({bar["pair"]: bar["close"] for bar in bars}.items())[
            ::-1
        ]:
            rates[pair[:3], pair[3:]], rates[pair[3:], pair[:3]] = close, 1 / close
        currencies = {src for src, _ in rates}
        visited = {"USD": (0, None, 1.0)}
        for hops in range(len(currencies)):
            for (src, dst), rate in sorted(rates.items()):
                if src not in visited and dst in visited and visited[dst][0] == hops:
                    visited[src] = (hops + 1, dst, rate * visited[dst][2])
        expected += [
            {"day": day, "currency": currency}
            | dict(zip(("hops", "via", "usd_value"), visited.get(currency, [None] * 3)))
            for currency in currencies
        ]
    assert_same_rows(markets.usd_conversion_rates(spark, data_dir), expected)


@pytest.mark.usefixtures("either_solver")
def test_currency_strength_matches_least_squares_solution(spark, data_dir):
    expected = []
    for (month,), bars in group_rows(
        run_sql(data_dir, TRADABLE_BARS), "year_month"
    ).items():
        pairs = group_rows(bars, "base", "quote")
        codes = sorted({currency for legs in pairs for currency in legs})
        design = np.array(
            [[(c == base) - (c == quote) for c in codes] for base, quote in pairs]
        )
        returns = [
            math.log(rows[-1]["close"] / rows[0]["open"]) for rows in pairs.values()
        ]
        reachable = np.linalg.matrix_power(design.T @ design != 0, len(codes))
        expected += [
            {
                "year_month": month,
                "currency": codes[i],
                "group_code": codes[reachable[i].argmax()],
                "n_pairs": int(np.count_nonzero(design[:, i])),
                "strength": math.exp(score),
            }
            for i, score in enumerate(np.linalg.lstsq(design, returns, rcond=1e-9)[0])
        ]
    assert_same_rows(markets.currency_strength(spark, data_dir), expected)


def test_graph_solvers_handle_long_paths(spark):
    path = ["USD", *map(code, np.random.default_rng(1).permutation(400))]
    rows = [
        candle(base + quote, "2024-01-05 13:00", 1.0, 1.01, 1.0, 1.01)
        for quote, base in zip(path, path[1:])
    ]
    candles = create_df(spark, "candles", rows)
    (last_node,) = collect_rows(
        currency_graph.compute_conversion_rates(candles).filter("hops = 400")
    )
    assert (last_node["currency"], last_node["value"]) == (
        path[-1],
        pytest.approx(1.01**400),
    )
    strengths = {
        row["currency"]: row["strength"]
        for row in collect_rows(currency_graph.compute_currency_strengths(candles))
    }
    assert strengths == pytest.approx(
        {c: 1.01 ** (i - 200) for i, c in enumerate(path)}
    )


def test_finds_triangles_in_every_orientation(spark):
    rng = np.random.default_rng(2)
    codes = [code(number) for number in range(12)]
    pairs = {a + b for a in codes for b in codes if a != b and rng.random() < 0.4}
    expected = [
        {"currency_a": a, "currency_b": b, "currency_c": c}
        for a in codes
        for b in codes
        for c in codes
        if {a + b, b + c, a + c} <= pairs
    ]
    pairs_df = create_df(spark, "candles", [{"pair": pair} for pair in pairs]).select(
        "pair"
    )
    assert_same_rows(related_pairs.find_triangles(pairs_df), expected)


@pytest.mark.parametrize("block_size", [1, 2])
def test_correlations_do_not_depend_on_block_size(spark, awkward_dir, block_size):
    result_df = related_pairs.compute_return_correlations(
        Inputs(spark, awkward_dir).candles, 10, block_size
    )
    assert_same_rows(
        result_df, run_sql(awkward_dir, markets_sql.PAIR_RETURN_CORRELATION)
    )


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    measurements = run_sql(
        data_dir,
        """UNPIVOT (SELECT pair, high - low AS range, close - open AS move FROM candles)
           ON range, move INTO NAME measure VALUE size""",
    )
    groups = group_rows(measurements, "pair", "measure")
    estimates = group_rows(
        collect_rows(markets.approx_move_quantiles(spark, data_dir)), "pair", "measure"
    )
    assert estimates.keys() == groups.keys()
    for key, rows in estimates.items():
        values = np.array([row["size"] for row in groups[key]])
        assert [row["percent"] for row in rows] == [1, 5, 50, 95, 99]
        assert [row["estimate"] for row in rows] == sorted(
            row["estimate"] for row in rows
        )
        for row in rows:
            quantile = row["percent"] / 100
            assert row["n_values"] == len(values) and row["estimate"] in values
            assert (values < row["estimate"]).sum() <= (quantile + 0.001) * len(
                values
            ) + 1
            assert (values <= row["estimate"]).sum() >= (quantile - 0.001) * len(
                values
            ) - 1


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact = group_rows(
        run_sql(data_dir, health_sql.EXACT_LAKE_PROFILE), "measure", "year", "n_rows"
    )
    estimates = collect_rows(health.approx_lake_profile(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        (expected,) = exact[row["measure"], row["year"], row["n_rows"]]
        assert row["n_distinct"] == pytest.approx(
            expected["n_distinct"], rel=0.05, abs=2
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    duplicated_dfs = [
        df.union(df).repartition(5) for df in (inputs.events, inputs.candles)
    ]
    assert_same_rows(
        coverage.profile_distinct_counts(*duplicated_dfs).drop("n_rows"),
        coverage.profile_distinct_counts(inputs.events, inputs.candles).drop("n_rows"),
    )


def test_sample_is_representative_for_each_pair(spark, data_dir):
    population = run_sql(
        data_dir,
        f"""{WITH_GOLD}
        SELECT pair, event_id, datetime_utc AS event_time, surprise AS surprise_factor,
               move AS price_change_label, count(*) OVER (PARTITION BY pair) AS n_population
        FROM gold WHERE surprise IS NOT NULL AND move IS NOT NULL""",
    )
    sample = collect_rows(reports.sample_scatter_points(spark, data_dir))
    assert Counter(map(str, sample)) <= Counter(map(str, population))
    for key, rows in group_rows(population, "pair").items():
        sampled_rows = group_rows(sample, "pair")[key]
        assert len(sampled_rows) == min(200, len(rows))
        for column in ("event_time", "surprise_factor", "price_change_label"):
            all_values, sampled_values = (
                np.sort([row[column] for row in group])
                for group in (rows, sampled_rows)
            )
            ecdfs = [
                np.searchsorted(values, all_values) / len(values)
                for values in (all_values, sampled_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.25


def test_sampling_is_uniform_and_deterministic_with_duplicates(spark):
    rows = [event(0, "2024-01-05 13:00")] * 1000
    rows += [event(event_id, "2024-01-05 13:30") for event_id in range(1, 2001)]
    events = create_df(spark, "calendar_events", rows)
    candles = create_df(spark, "candles", [candle("EURUSD", "2024-01-05 13:00")] * 2)
    sample = collect_rows(serving.sample_points(events, candles))
    assert sum(row["event_id"] == 0 for row in sample) == pytest.approx(200 / 3, abs=25)
    assert_same_rows(serving.sample_points(events.repartition(7), candles), sample)
