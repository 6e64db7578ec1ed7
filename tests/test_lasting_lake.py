"""Tests for failure recovery, reruns, external files and incremental updates in an existing lake.

All inputs are synthetic.
"""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratewake.functions.times import format_year
from ratewake.jobs import candles, loading, monthly, releases, runs
from ratewake.operators.monthly import build_labelled_features
from ratewake.settings import Bounds, Coverage
from ratewake.sources import catalog
from ratewake.sources.folders import FolderTable
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake
from tests.compare import assert_same_rows, list_data_files, collect_rows
from tests.tables import (
    at,
    candle,
    make_calendar_payload,
    event,
    fetch,
    create_df,
    make_price_file,
    pull,
)

CSV = "timestamp,open,high,low,close\n2024-01-05 13:00:00,1,2,0.5,1.5\n"


def local(table):
    return Path(table.path.removeprefix("file:"))


def corrupt_partition(table, folder):
    """Overwrite a partition's Parquet files with invalid data so that any read of them fails."""
    write_counts = [
        file.write_text("junk") for file in (local(table) / folder).rglob("*.parquet")
    ]
    assert write_counts


def write_with_pandas(table, folder, rows, unit="ns", **options):
    timestamp_col = table.order[0]
    pandas_df = pd.DataFrame(rows).astype({timestamp_col: f"datetime64[{unit}, UTC]"})
    path = local(table) / folder / "data.parquet"
    path.parent.mkdir(parents=True)
    pandas_df.drop(columns=list(table.keys)).to_parquet(path, **options)


@pytest.mark.parametrize("rows_per_file", [10, 1000])
def test_backfill_loads_all_bars_regardless_of_file_boundaries(
    spark, lake, rows_per_file
):
    options = {**lake.raw_prices.options, "maxRecordsPerFile": str(rows_per_file)}
    lake.raw_prices = replace(lake.raw_prices, options=options)
    times = [
        *(f"2024-01-05 {hour:02d}:00" for hour in range(20)),
        "2024-01-05 21:00:00.5",
    ]
    vendor_bars = [
        pull(n, time, "2024-01-06", low=1e-9, high=1e12) for n, time in enumerate(times)
    ]
    input_dfs = create_df(spark, "calendar_payloads", []), create_df(
        spark, "vendor_bars", vendor_bars
    )
    runs.backfill(lake, Coverage(date(2024, 1, 1), date(2024, 1, 31)), *input_dfs)
    loaded_timestamps = sorted(
        row["timestamp"] for row in collect_rows(lake.prices.read())
    )
    assert loaded_timestamps == list(map(datetime.fromisoformat, times))


def test_incremental_totals_match_full_recompute(spark, lake, small_dir):
    inputs, totals_df = Inputs(spark, small_dir), None
    events_df = inputs.events.selectExpr("*", "actual - forecast AS surprise_factor")
    bars_df = inputs.candles.selectExpr("*", "high - low AS candle_volatility")
    mispartitioned_df = bars_df.withColumn(
        "year", format_year(F.col("timestamp") + timedelta(days=45))
    )
    for year in ("2023", "2024", "2030"):
        lake.calendar.append(events_df.where(F.col("year") == year))
        lake.prices.append(mispartitioned_df.where(F.col("year") == year))
        totals_df = runs.refresh_monthly_totals(lake, year, totals_df)
    assert_same_rows(build_labelled_features(totals_df), runs.build_lake_features(lake))


def test_cleared_partition_is_reloaded_after_partial_write(spark, lake, monkeypatch):
    def fail_after_partial_write(table, rows, partitions):
        table.append(rows.limit(1))
        raise InterruptedError

    rows = [
        *(make_price_file(n, CSV) for n in range(3)),
        make_price_file(9, CSV, year="2023"),
    ]
    files_df = create_df(spark, "price_files", rows)
    loading.load_prices(lake, files_df)
    loading.reload_prices(lake, files_df.limit(0), files_df.where("year = '2024'"))
    completed_files = list_data_files(lake.prices.path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "replace", fail_after_partial_write)
        loading.load_prices(lake, files_df)
    loading.load_prices(lake, files_df)
    assert lake.prices.read().where("year = '2024'").count() == 3
    assert (
        len(completed_files) == 1
        and completed_files.items() < list_data_files(lake.prices.path).items()
    )


def test_load_preserves_files_in_lake_copied_without_logs(spark, lake, tmp_path):
    files_df = create_df(
        spark, "price_files", [make_price_file(n, CSV) for n in range(5)]
    )
    loading.load_prices(lake, files_df)
    lake_copy = Lake(spark, str(tmp_path / "copy"))
    shutil.copytree(local(lake.prices), local(lake_copy.prices))
    files_before = list_data_files(lake_copy.prices.path)
    loading.load_prices(lake_copy, files_df.limit(1))
    assert list_data_files(lake_copy.prices.path) == files_before


def test_document_failure_is_logged_once_and_cleared_after_fix(spark, lake):
    snapshots = []
    for _ in range(3):
        loading.load_calendar(
            lake, create_df(spark, "calendar_payloads", [fetch(1, "{cut")])
        )
        snapshots.append(list_data_files(lake.root))
    assert lake.calendar_log.failures().count() == 1 and snapshots[0] == snapshots[2]
    loading.load_calendar(
        lake,
        create_df(spark, "calendar_payloads", [fetch(1, make_calendar_payload({}))]),
    )
    assert lake.calendar_log.failures().isEmpty()


def test_daily_run_writes_only_selected_pairs(spark, lake):
    files_df = create_df(
        spark,
        "price_files",
        [make_price_file(1, CSV), make_price_file(2, CSV, pair="USDJPY")],
    )
    runs.run_year(
        lake,
        "2024",
        create_df(spark, "calendar_payloads", []),
        files_df,
        pairs=["USDJPY"],
    )
    assert [folder.name for folder in local(lake.prices).glob("pair=*")] == [
        "pair=USDJPY"
    ]


def test_spark_job_count_does_not_grow_with_cleared_partitions(spark, lake):
    def count_jobs_to_clear(num_partitions):
        df = create_df(
            spark,
            "candles",
            [candle(f"P{n}", "2024-01-05") for n in range(num_partitions)],
        )
        table.replace(df)
        sc.setJobGroup(job_group := f"{lake.namespace}_{num_partitions}", "emptying")
        table.replace(df.limit(0), table.folders_of(df))
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert (
            table.read().isEmpty()
            and table.sizes().isEmpty()
            and not list_data_files(table.path)
        )
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    table = candles.accepted_candles(lake)
    sc = spark.sparkContext
    assert 0 < count_jobs_to_clear(40) <= count_jobs_to_clear(2)


def test_upsert_reads_only_affected_pairs(spark, lake):
    seed_rows = [candle(pair, "2024-01-05 13:00") for pair in ("EURUSD", "GBPUSD")]
    candles.seed_candles(lake, create_df(spark, "candles", seed_rows))
    table = candles.corrected_candles(lake)
    corrupt_partition(table, "pair=GBPUSD")
    vendor_bars_df = create_df(
        spark, "vendor_bars", [pull(1, "2024-01-05 13:00", "2024-01-06")]
    )
    candles.upsert_vendor_bars(lake, vendor_bars_df)
    assert table.read().where("pair = 'EURUSD'").first().action == "replaced"


def test_rescheduled_release_upsert_skips_unrelated_partitions(spark, lake):
    initial_events = [event(1, "2024-01-05 13:30"), event(2, "2023-06-05 13:30")]
    releases.upsert_releases(lake, create_df(spark, "calendar_events", initial_events))
    table = releases.release_table(lake)
    corrupt_partition(table, "year=2023")
    releases.upsert_releases(
        lake, create_df(spark, "calendar_events", [event(1, "2024-03-05 13:30")])
    )
    assert [
        row["month"] for row in collect_rows(table.read().where("year = '2024'"))
    ] == ["03"]


def test_late_release_prunes_candles_by_currency_and_time(spark, lake):
    times = ["2023-02-06 13:00", "2023-09-05 13:00", "2024-01-05 13:00"]
    table = candles.accepted_candles(lake)
    bars = [candle(pair, time) for pair in ("EURUSD", "EURGBP") for time in times]
    table.replace(create_df(spark, "candles", bars))
    corrupt_partition(table, "pair=EURGBP")
    events_df = create_df(
        spark, "calendar_events", [event(1, times[0]), event(2, times[2])]
    )
    assert monthly.prune_candles_for_events(events_df, table.read()).count() == 2
    monthly.update_monthly_features(lake, events_df, table.read(), update=0)
    assert monthly.monthly_table(lake).read().count() == 2


def test_gold_view_reads_mixed_timestamp_units_without_rewriting_files(spark, lake):
    release = event(1, "2024-01-05 13:30:00.000001")
    write_with_pandas(lake.calendar, "year=2024/month=01", [release])
    for pair, unit in {"USDJPY": "ns", "USDCHF": "us", "USDCAD": "ms"}.items():
        bars = [
            candle(pair, time)
            for time in ("2024-01-05 13:00", "1969-12-31 23:59:59.999")
        ]
        write_with_pandas(lake.prices, f"pair={pair}/year=2024", bars, unit)
    external_files = list_data_files(lake.path("silver"))
    file_rows = [make_price_file(1, CSV), make_price_file(2, CSV, pair="USDJPY")]
    payloads_df = create_df(
        spark, "calendar_payloads", [fetch(1, make_calendar_payload({}))]
    )
    runs.load_typed_layer(lake, payloads_df, create_df(spark, "price_files", file_rows))

    assert external_files.items() < list_data_files(lake.path("silver")).items()
    gold_rows = collect_rows(catalog.create_session_view(lake, name=lake.namespace))
    assert sorted(row["pair"] for row in gold_rows) == [
        "EURUSD",
        "USDCAD",
        "USDCHF",
        "USDJPY",
    ]
    assert {row["event_time"].microsecond for row in gold_rows} == {1}
    pre_epoch_rows = collect_rows(lake.prices.read(Bounds(end=date(1970, 1, 1))))
    assert [row["timestamp"] for row in pre_epoch_rows] == [
        datetime(1969, 12, 31, 23, 59, 59, 999000)
    ] * 3


def test_int96_timestamps_are_not_misread_as_nanoseconds(lake):
    bars = [candle("EURUSD", "2024-01-05")]
    int96_options = {"use_deprecated_int96_timestamps": True}
    write_with_pandas(lake.prices, "pair=EURUSD/year=2024", bars, **int96_options)
    assert lake.prices.read().toArrow()["timestamp"].to_pylist() == [at("2024-01-05")]


@pytest.mark.parametrize("foreign", [True, False])
def test_bounded_read_finds_mispartitioned_rows_and_prunes_other_partitions(
    spark, lake, foreign
):
    row_by_partition = {
        "pair=EURUSD/year=2023": candle("EURUSD", "2023-06-05"),
        "pair=EURUSD/year=2024": candle("EURUSD", "2025-01-01", year="2024"),
        "pair=EURUSD/year=2025": candle("EURUSD", "2025-07-01"),
        "pair=GBPUSD/year=2025": candle("GBPUSD", "2025-02-03"),
    }
    for partition, row in row_by_partition.items():
        if foreign:
            write_with_pandas(lake.prices, partition, [row])
        else:
            bars_df = create_df(spark, "candles", [row])
            lake.prices.append(
                bars_df.selectExpr("*", "high - low AS candle_volatility")
            )
    corrupt_partition(lake.prices, "pair=GBPUSD")
    bounded_df = lake.prices.read(
        Bounds(("EURUSD",), date(2025, 1, 1), date(2025, 7, 1))
    )
    for year in ("2023", "2025"):
        corrupt_partition(lake.prices, f"pair=EURUSD/year={year}")
    assert bounded_df.toArrow()["timestamp"].to_pylist() == [at("2025-01-01")]
