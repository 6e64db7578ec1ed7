"""Tests that time-sliced series operators match a window partitioned by key alone."""

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratewake.operators import crowds, series
from tests.compare import assert_same_rows, collect_rows

SLICE_DURATIONS = [timedelta(seconds=40), timedelta(hours=1), timedelta(days=9000)]


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing, which would merge the small range partitions into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def points(spark):
    """Synthetic time series with growing intervals, covering dense, sparse and empty slices."""
    key = (
        F.when(F.col("id") == 7, "lone")
        .when(F.hash("id") > 1e9, "thin")
        .otherwise("thick")
    )
    return spark.range(1500).select(
        F.col("id"),
        key.alias("key"),
        F.timestamp_seconds(F.col("id") ** 2 / 10 - 500).alias("time"),
        (F.hash("id", F.lit(1)) / 2**31).alias("value"),
    )


@pytest.mark.parametrize("slice_length", [*SLICE_DURATIONS, None], ids=str)
@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (5, 5)])
@pytest.mark.usefixtures("uncoalesced")
def test_bounded_window_spans_slice_boundaries(points, slice_length, before, after):
    def rolling_sum(window):
        return {"total": F.sum("value").over(window.rowsBetween(-before, after))}

    actual = series.with_bounded_window_columns(
        points,
        ["key"],
        ["time"],
        rolling_sum,
        before=before,
        after=after,
        slice_length=slice_length,
    )
    assert_same_rows(
        actual,
        points.withColumns(rolling_sum(Window.partitionBy("key").orderBy("time"))),
    )


@pytest.mark.parametrize("slice_length", SLICE_DURATIONS, ids=str)
def test_expanding_stddev_excludes_rows_with_same_timestamp(points, slice_length):
    tied_df = points.withColumn("time", F.date_trunc("minute", "time"))
    window = (
        Window.partitionBy("key")
        .orderBy(F.unix_micros("time"))
        .rangeBetween(-(10**15), -1)
    )
    expected = tied_df.withColumns(
        {
            "n_earlier": F.count("*").over(window),
            "earlier_stddev": F.stddev("value").over(window),
        }
    )
    actual = series.with_expanding_stddev(
        tied_df, ["key"], "time", "value", slice_length
    )
    assert_same_rows(actual, expected)


def test_large_constant_values_have_zero_stddev(points):
    constant_df = points.withColumn("value", F.lit(2410.1))
    actual = series.with_expanding_stddev(
        constant_df, ["key"], "time", "value", SLICE_DURATIONS[1]
    )
    assert actual.agg(F.max("earlier_stddev")).first()[0] < 1e-10


@pytest.mark.parametrize("slice_length", SLICE_DURATIONS, ids=str)
@pytest.mark.parametrize("decay", [0.01, 0.94, 0.9999])
def test_ewma_matches_pandas_across_slices(points, slice_length, decay):
    ewma_df = series.with_ewma(
        points, ["key"], "time", F.col("value"), decay, slice_length
    )
    for _, group in (
        pd.DataFrame(collect_rows(ewma_df)).sort_values("time").groupby("key")
    ):
        expected = group["value"].ewm(alpha=1 - decay, adjust=False).mean()
        assert list(group["smoothed"]) == pytest.approx(list(expected), abs=1e-12)
        expected_previous = pytest.approx(
            list(expected.shift()), abs=1e-12, nan_ok=True
        )
        assert list(group["previous_smoothed"]) == expected_previous


@pytest.mark.parametrize("n_rows", [12_000, 24_000])
def test_ewma_rows_per_task_stay_bounded_as_key_count_grows(spark, monkeypatch, n_rows):
    monkeypatch.setattr(crowds, "PART_ROWS", 400)
    df = spark.range(n_rows).select(
        F.floor(F.col("id") / 20).alias("key"),
        F.timestamp_seconds("id").alias("time"),
        "id",
    )
    ewma_df = series.with_ewma(df, ["key"], "time", F.col("id"), 0.94)
    tasks = pd.DataFrame(
        collect_rows(ewma_df.withColumn("task", F.spark_partition_id()))
    )["task"]
    assert len(tasks) == n_rows and tasks.value_counts().max() <= 3 * crowds.PART_ROWS


def test_global_rank_matches_unpartitioned_window_rank(points):
    df = points.select("key", F.round("value", 1).alias("value"))
    actual = series.with_global_rank(
        df.groupBy("key", "value").count(),
        ["key"],
        ["value"],
        descending=["key"],
        weight="count",
    )
    rank = F.rank().over(Window.orderBy(F.desc("key"), "value"))
    assert_same_rows(actual.drop("count"), df.withColumn("position", rank).distinct())
