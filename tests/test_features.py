"""Test the pipeline from releases and candles to monthly features on a hand-computed example."""

import pytest

from ratewake.functions.lookups import encode_impact_title
from ratewake.models.trend import split_train_live
from ratewake.operators import alignment, coverage, monthly, serving
from ratewake.plans import features, reports
from tests.compare import collect_rows
from tests.tables import candle, event, create_df


@pytest.fixture(scope="module")
def events(spark):
    euro = {"currency": "EUR"}
    rows = [
        event(1, "2024-01-05 13:30", actual=3.0, forecast=2.0),
        event(2, "2024-01-05 13:59", **euro, impact="medium", actual=1.0, forecast=1.5),
        event(
            3, "2024-01-20 09:00", **euro, impact="High Impact Expected", forecast=None
        ),
        event(4, "2024-03-01 10:15", **euro, forecast=None),
        event(5, "2024-01-05 13:30", impact="low"),
        event(6, "2024-01-05 13:30", actual=None),
        event(7, "2024-01-05 13:30", currency="Unknown"),
        event(8, "2024-01-06 13:30"),
    ]
    return create_df(spark, "calendar_events", rows)


@pytest.fixture(scope="module")
def candles(spark):
    rows = [
        candle("EURUSD", "2024-01-05 13:00", 1.0, 1.5, 0.75, 1.25),
        candle("EURUSD", "2024-01-05 13:30", 7.0, 7.0, 7.0, 7.0),
        candle("EURUSD", "2024-01-20 09:00", 1.25, 2.0, 1.0, 1.75),
        candle("EURUSD", "2024-01-31 21:00", 9.0, 9.0, 9.0, 9.0),
        candle("EURUSD", "2024-03-01 10:00", 1.5, 1.5, 1.0, 1.0),
        candle("GBPUSD", "2024-01-05 13:00", 2.0, 2.0, 1.5, 1.75),
        candle("USDJPY", "2024-01-05 13:00", 140.0, 142.0, 139.0, 141.0),
    ]
    return create_df(spark, "candles", rows)


def test_releases_join_to_candles_in_same_hour(events, candles):
    matches = {
        (row["event_id"], row["pair"])
        for row in collect_rows(alignment.join_events_to_candles(events, candles))
    }
    assert matches == {
        (1, "GBPUSD"),
        (1, "USDJPY"),
        *[(n, "EURUSD") for n in (1, 2, 3, 4)],
    }


def test_monthly_features_and_labels(events, candles):
    monthly_df = monthly.monthly_features(events, candles).orderBy(*monthly.MONTH_KEY)
    assert [tuple(row.values()) for row in collect_rows(monthly_df)] == [
        ("EURUSD", "2024-01", 0.5, 0.25, 1, 1.0, 1.75, 1.0, 0.75, -0.5),
        ("EURUSD", "2024-03", 0.0, None, 1, 1.5, 1.0, -0.5, -0.5, None),
        ("GBPUSD", "2024-01", 1.0, 1.0, 1, 2.0, 1.75, -0.25, -0.25, None),
        ("USDJPY", "2024-01", 1.0, 1.0, 1, 140.0, 141.0, 1.0, 1.0, None),
    ]
    assert [split_df.count() for split_df in split_train_live(monthly_df)] == [1, 3]


def test_high_impact_count_depends_on_impact_encoding(events, candles):
    monthly_df = monthly.monthly_features(events, candles, encode_impact_title)
    counts = [
        row["high_impact_count"]
        for row in collect_rows(monthly_df.orderBy(*monthly.MONTH_KEY))
    ]
    assert counts == [1, 0, 0, 0]


def test_latest_events_breaks_ties_at_limit(events, candles):
    latest = collect_rows(serving.latest_events(events, candles, n=5))
    assert [row["position"] for row in latest] == [1, 2, 3, 4, 5]
    assert (latest[-1]["pair"], latest[-1]["event_time_text"]) == (
        "GBPUSD",
        "2024-01-05 13:30",
    )


def test_flags_empty_view_over_non_empty_tables(events, candles):
    (counts,) = collect_rows(
        coverage.count_layers(events.filter("currency = 'Unknown'"), candles)
    )
    assert tuple(counts.values()) == (7, 1, 0, True)


@pytest.mark.parametrize(
    "query",
    [features.training_feed, reports.latest_gold_events, reports.prediction_registry],
)
def test_results_are_sorted_by_position(spark, sample_dir, query):
    positions = [row["position"] for row in collect_rows(query(spark, sample_dir))]
    assert positions[0] == 1 and positions == sorted(positions)
