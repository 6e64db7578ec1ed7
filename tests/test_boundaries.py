"""Boundary tests for each query, using synthetic rows and hand-computed expected results."""

import math

import pytest

from ratewake.plans import features, health, markets, releases, reports, upkeep
from tests import tables
from tests.compare import collect_rows
from tests.tables import at, candle, event


@pytest.fixture
def run(spark, tmp_path):
    """``run(query, *columns, **tables)`` returns the selected result columns as sorted tuples."""

    def run_query(query, *columns, **rows):
        result_df = query(spark, tables.write(tmp_path, **rows)).selectExpr(*columns)
        return sorted(tuple(row.values()) for row in collect_rows(result_df))

    return run_query


def closing(pair, time, close):
    return candle(pair, time, 1.0, max(close, 1.0), min(close, 1.0), close)


def build_monthly_trend_tables(**trends):
    """Build input tables with the given trends per pair, in consecutive months from January."""
    times = [f"2024-{month:02d}-05 13:00" for month in range(1, 13)]
    bars = [
        closing(p, time, 1.0 + t)
        for p, series in trends.items()
        for time, t in zip(times, series)
    ]
    return {
        "calendar_events": [event(n, time) for n, time in enumerate(times)],
        "candles": bars,
    }


def test_next_candle_join_is_forward_only_with_72_hour_tolerance(run):
    bars = {"EURUSD": "08 13:00", "GBPUSD": "08 14:00", "USDJPY": "05 12:00"}
    assert run(
        features.align_events_to_next_candle,
        "pair",
        "wait_hours",
        calendar_events=[event(1, "2024-01-05 13:59")],
        candles=[candle(pair, f"2024-01-{time}") for pair, time in bars.items()],
    ) == [("EURUSD", 72)]


def test_rolling_window_excludes_bar_exactly_24_hours_old(run):
    closes = {"04 13:00:00": 4.0, "05 12:59:59": 2.0, "05 13:00:00": 1.0}
    bars = [
        closing("EURUSD", f"2024-01-{time}", close) for time, close in closes.items()
    ]
    columns = "n_bars", "range_24h", "realized_volatility"
    assert run(markets.rolling_volatility, *columns, candles=bars) == [
        (1, 3.0, None),
        (2, 1.0, pytest.approx(math.sqrt(2) * math.log(2))),
        (2, 3.0, pytest.approx(math.log(2))),
    ]


def test_gap_of_exactly_60_minutes_does_not_split_cluster(run):
    times = ["12:00", "13:00", "14:00", "15:00:00.000001"]
    events = [event(n, f"2024-01-05 {time}") for n, time in enumerate(times)]
    result = run(
        releases.news_clusters, "hour(start_time)", "n_releases", calendar_events=events
    )
    assert result == [(12, 3), (15, 1)]


def test_surprise_index_includes_release_on_day_89_but_not_day_90(run):
    events = [event(1, "2024-01-01 23:59"), event(2, "2024-04-01 00:00", actual=0.0)]
    columns = "datediff(day, '2024-01-01')", "n_releases", "surprise_index"
    result = run(releases.currency_surprise_index, *columns, calendar_events=events)
    assert result[89:] == [(89, 1, 1.0), (90, 0, None), (91, 1, -1.0)]


def test_candle_gaps_exclude_weekend_hours(run):
    hours = {"EURUSD": (21, 22), "GBPUSD": (20, 22), "USDJPY": (20, 23)}
    bars = [
        candle(pair, f"2024-01-0{day} {hour}:00")
        for pair, friday_sunday_hours in hours.items()
        for day, hour in zip((5, 7), friday_sunday_hours)
    ]
    result = run(health.candle_gaps, "pair", "missing_hours", candles=bars)
    assert result == [("GBPUSD", 1), ("USDJPY", 2)]


@pytest.mark.parametrize(("labelled", "training"), [(4, 3), (5, 4), (10, 8)])
def test_train_split_is_80_percent_rounded_down(run, labelled, training):
    inputs = build_monthly_trend_tables(EURUSD=[1] * (labelled + 1))
    splits = [
        split for _, split in run(features.holdout_split, "position", "side", **inputs)
    ]
    assert splits == ["train"] * training + ["test"] * (labelled - training)


def test_reverted_figure_creates_version_but_title_change_does_not(run):
    changes = [
        {"actual": None},
        {"actual": None, "title": "Renamed"},
        {},
        {"actual": None},
    ]
    loads = [
        event(1, "2024-01-01", loaded_at=at(f"2024-01-0{day}"), **change)
        for day, change in enumerate(changes, start=1)
    ]
    columns = "version", "actual", "day(valid_from)", "day(valid_to)"
    result = run(upkeep.event_version_history, *columns, calendar_events=loads * 2)
    assert result == [(1, None, 1, 3), (2, 2.0, 3, 4), (3, None, 4, None)]


def test_event_returns_span_3_hours_before_to_6_after_signed_by_currency(run):
    bars = [
        closing("EURUSD", f"2024-01-05 {hour:02d}:00", 2.0)
        for hour in (6, 7, 10, 16, 17)
    ]
    inputs = {"calendar_events": [event(1, "2024-01-05 10:30")], "candles": bars}
    result = run(
        releases.event_window_returns, "offset_hours", "mean_return_bp", **inputs
    )
    assert result == [
        (offset, pytest.approx(-10_000 * math.log(2))) for offset in (-3, 0, 6)
    ]


def test_zero_forecast_goes_short_and_initial_loss_counts_as_drawdown(run):
    forecasts = [
        {
            "pair": "EURUSD",
            "forecast_generated_at": at("2024-06-01"),
            "current_month": f"2024-0{month}",
            "predicted_next_month_trend": predicted,
            "year": "2024",
        }
        for month, predicted in enumerate([0.0, 0.1, -0.1, 0.1], start=1)
    ]
    inputs = build_monthly_trend_tables(EURUSD=[9, 1, 4, 2]) | {
        "predictions": forecasts
    }
    columns = "current_month", "position", "cumulative_gain", "drawdown"
    assert run(reports.forecast_signal_returns, *columns, **inputs) == [
        ("2024-01", -1, -1.0, 1.0),
        ("2024-02", 1, 3.0, 0.0),
        ("2024-03", -1, 1.0, 2.0),
    ]


def test_point_in_time_features_use_latest_version_before_month_end_without_fallback(
    run,
):
    january = "2024-01-05 13:00"
    february = "2024-02-05 13:00"
    loads = [
        event(1, january),
        event(1, january, actual=11.0, loaded_at=at("2024-01-31 23:59:59.999999")),
        event(1, february, actual=101.0, loaded_at=at("2024-02-01")),
        event(2, january),
        event(2, january, actual=None, loaded_at=at("2024-01-20")),
    ]
    inputs = build_monthly_trend_tables(EURUSD=[1, 1]) | {"calendar_events": loads * 2}
    result = run(
        features.point_in_time_monthly_features,
        "year_month",
        "total_surprise",
        **inputs,
    )
    assert result == [("2024-01", 10.0), ("2024-02", 100.0)]
