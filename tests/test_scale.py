"""Tests for the physical plan properties required to run at scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from ratewake import session
from ratewake.operators import (
    alignment,
    bars,
    crowds,
    monthly,
    releases,
    serving,
    volatility,
)
from ratewake.operators.price_quality import find_spikes
from ratewake.operators.reactions import compute_event_window_returns
from ratewake.plans import features, features_sql, health, ingestion, markets, reports
from ratewake.plans.releases_sql import EVENT_WINDOW_RETURNS
from ratewake.sources.folders import filter_to_partitions
from ratewake.sources.inputs import Inputs
from tests import tables
from tests.compare import assert_same_rows, collect_rows, run_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        ingestion.calendar_load_report,
        ingestion.price_load_report,
        features.gold_event_features,
        features.align_events_to_next_candle,
        features.holdout_split,
        reports.latest_outlook,
        health.diagnose_layers,
        health.cross_rate_check,
        markets.smoothed_volatility,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(
    spark, small_dir, final_plan, query
):
    plan = final_plan(query(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize(
    "query",
    [health.price_spikes, markets.rolling_volatility, markets.smoothed_volatility],
)
def test_series_operators_scan_candles_once(spark, small_dir, final_plan, query):
    assert final_plan(query(spark, small_dir)).count("FileScan") == 1


def test_duplicates_are_dropped_before_shuffle(spark, small_dir, final_plan):
    inputs = Inputs(spark, small_dir)
    for df in (
        bars.clean_bars(inputs.candles),
        releases.get_latest_releases(inputs.events),
    ):
        assert re.search("WindowGroupLimit.*Partial", final_plan(df))


def test_each_document_is_repaired_once(spark, small_dir, final_plan):
    assert (
        final_plan(ingestion.resolve_event_times(spark, small_dir)).count("undefined")
        == 1
    )


@pytest.mark.parametrize("operator", [alignment.gold_features, monthly.monthly_totals])
def test_hot_candle_key_triggers_skew_join(
    spark, small_dir, final_plan, monkeypatch, operator
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    inputs = Inputs(spark, small_dir)
    hot_key_df = spark.range(0, 100_000, 1, 8).select(
        F.lit("EURUSD").alias("pair"),
        F.timestamp_seconds(F.lit(0)).alias("timestamp"),
        F.rand(1).alias("close"),
    )
    candles = inputs.candles.unionByName(hot_key_df, allowMissingColumns=True)
    with settings(spark, NO_BROADCASTS | SMALL_PARTITIONS):
        assert "skew=true" in final_plan(operator(inputs.events, candles))


def test_large_aggregate_falls_back_to_shuffle_join(
    spark, small_dir, final_plan, monkeypatch
):
    with settings(spark, NO_BROADCASTS):
        assert "Broadcast" in final_plan(
            features.monthly_macro_features(spark, small_dir)
        )
        monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
        shuffled_df = features.monthly_macro_features(spark, small_dir)
        assert "Broadcast" not in final_plan(shuffled_df)
        assert_same_rows(
            shuffled_df, run_sql(small_dir, features_sql.MONTHLY_MACRO_FEATURES)
        )


def test_filter_to_partitions_prunes_at_scan(spark, lake, small_dir, final_plan):
    lake.predictions.replace(Inputs(spark, small_dir).predictions)
    partitions_df = spark.range(1).select(F.lit("2024").alias("year"))
    plan = final_plan(filter_to_partitions(lake.predictions.read(), partitions_df))
    assert re.search(r"PartitionFilters: \[.*year=2024", plan)


def test_outlook_reads_one_year_partition(spark, lake, small_dir, final_plan):
    lake.predictions.replace(Inputs(spark, small_dir).predictions)
    plan = final_plan(serving.outlook(lake.predictions.read()))
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert filters and all(
        re.search(r"year.* = \d{4}", condition) for condition in filters
    )


@pytest.fixture(scope="module")
def crowded_day(spark):
    """Synthetic skewed bars: 3000 in about a day for one pair, one every ten hours for another."""
    is_hot_key = F.col("id") < 3000
    seconds = F.when(is_hot_key, F.col("id") * 40).otherwise(F.col("id") * 36_000)
    close = 1 + F.hash("id") / 2**36
    return spark.range(3020).select(
        F.when(is_hot_key, "EURUSD").otherwise("GBPUSD").alias("pair"),
        F.timestamp_seconds(seconds).alias("timestamp"),
        F.lit(1.0).alias("open"),
        (close + 0.1).alias("high"),
        (close - 0.1).alias("low"),
        close.alias("close"),
    )


def test_skewed_group_is_split_into_ordered_ranges(crowded_day, monkeypatch):
    assert crowds.find_skew_boundaries(crowded_day, ["pair"], "timestamp") is None
    monkeypatch.setattr(crowds, "PART_ROWS", 100)
    boundaries = crowds.find_skew_boundaries(crowded_day, ["pair"], "timestamp")
    split_df = crowds.with_split_index(
        crowded_day, boundaries, "timestamp", "part"
    ).where("pair = 'EURUSD'")
    indices = [row["part"] for row in collect_rows(split_df.orderBy("timestamp"))]
    assert indices == sorted(indices) and max(map(indices.count, set(indices))) < 600


@pytest.mark.parametrize(
    "operator",
    [volatility.trailing_volatility, volatility.smooth_volatility, find_spikes],
)
def test_splitting_skewed_day_preserves_results(
    crowded_day, final_plan, monkeypatch, operator
):
    expected = collect_rows(operator(crowded_day))
    monkeypatch.setattr(crowds, "PART_ROWS", 100)
    split_df = operator(crowded_day)
    assert expected and "cuts" in final_plan(split_df)
    assert_same_rows(split_df, expected)


@pytest.fixture(scope="module")
def crowded_release(spark):
    """Synthetic skewed loads: 3000 hourly loads of release 1, plus ten other releases.

    The actual value of release 1 changes less often over time.
    """
    return spark.range(3020).select(
        F.when(F.col("id") < 3000, 1)
        .otherwise(F.floor(F.col("id") / 2))
        .alias("event_id"),
        F.timestamp_seconds(F.col("id") * 3600).alias("loaded_at"),
        F.timestamp_seconds(F.floor(F.col("id") / 1000) * 3_600_000).alias(
            "datetime_utc"
        ),
        F.nullif(F.floor(F.log2(F.col("id") + 1) * 3) % 3, F.lit(0))
        .cast("double")
        .alias("actual"),
        F.lit(None).cast("double").alias("forecast"),
        F.lit(1.0).alias("previous"),
    )


@pytest.mark.parametrize("part_rows", [2, 100])
def test_splitting_skewed_release_preserves_version_history(
    crowded_release, final_plan, monkeypatch, part_rows
):
    expected = collect_rows(releases.build_version_history(crowded_release))
    monkeypatch.setattr(crowds, "PART_ROWS", part_rows)
    split_df = releases.build_version_history(crowded_release)
    assert len(expected) > 30 and "cuts" in final_plan(split_df)
    assert_same_rows(split_df, expected)


def test_skewed_release_is_reduced_to_month_end_snapshots(crowded_release, final_plan):
    snapshots_df = releases.get_releases_as_of_month_end(crowded_release).where(
        "event_id = 1"
    )
    hours = snapshots_df.select((F.unix_seconds("loaded_at") / 3600).alias("hour"))
    assert sorted(row.hour for row in hours.collect()) == [
        24 * days - 1 for days in (31, 59, 90)
    ]
    assert re.search("WindowGroupLimit.*Partial", final_plan(snapshots_df))


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, final_plan, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 1000)
    wide_df = spark.range(3).withColumn("values", F.sequence(F.lit(1), F.lit(500)))
    with settings(spark, NO_BROADCASTS):
        joined_df = spark.range(10).join(session.broadcast_if_small(wide_df), "id")
        assert "Broadcast" not in final_plan(joined_df)


def test_returns_are_aggregated_across_pairs_before_event_join(
    spark, tmp_path, final_plan, monkeypatch
):
    # Ten days of synthetic releases and bars, with gaps in the bars.
    times = [
        f"2024-01-{day:02d} {hour:02d}:00" for day in range(1, 11) for hour in range(24)
    ]
    candles = [
        tables.candle(pair, time, 1 + n / 900, 3.0, 0.5, 1 + n * gap % 17 / 50)
        for pair, gap in {"EURUSD": 5, "GBPUSD": 7, "USDJPY": 11, "USDUSD": 2}.items()
        for n, time in enumerate(times)
        if n % gap
    ]
    events = [
        tables.event(n, times[n % len(times)], actual=n % 7 / 2) for n in range(500)
    ]
    data_dir = tables.write(tmp_path, candles=candles, calendar_events=events)
    inputs = Inputs(spark, data_dir)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCASTS):
        returns = compute_event_window_returns(inputs.events, inputs.candles)
        plan = final_plan(returns)
        assert_same_rows(returns, run_sql(data_dir, EVENT_WINDOW_RETURNS))
    plan_above_window = plan[: re.search(r"Window \[.*pair#", plan).start()]
    assert "Aggregate" in plan_above_window.rpartition("Exchange")[2]
