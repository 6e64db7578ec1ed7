"""Tests that streaming output is independent of arrival order, batching, failures and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratewake.jobs.monthly import update_monthly_features, monthly_table
from ratewake.operators.monthly import MONTHLY_COLUMNS, monthly_features
from ratewake.plans import streams
from ratewake.session import checkpoint
from ratewake.settings import LiveLayout
from ratewake.sources.folders import FolderTable
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake
from ratewake.streaming import features, loads, monitors
from ratewake.streaming.runner import replay
from tests.compare import assert_same_rows, list_data_files, collect_rows
from tests.tables import (
    candle,
    make_calendar_payload,
    event,
    fetch,
    create_df,
    make_price_file,
    pull,
)

# Query name -> (streaming job, output table, streaming arguments, static arguments).
JOBS = {
    "calendar_load": (
        loads.follow_documents,
        loads.live_calendar,
        ["payloads"],
        ["currencies"],
    ),
    "price_load": (loads.follow_price_files, loads.live_prices, ["files"], []),
    "daily_bars": (loads.follow_vendor_bars, loads.live_days, ["pulls"], []),
    "gold_features": (
        features.follow_gold_rows,
        features.live_gold,
        ["events", "candles"],
        [],
    ),
    "monthly_features": (
        features.follow_monthly_features,
        monthly_table,
        ["events"],
        ["candles"],
    ),
    "release_alerts": (monitors.follow_alerts, monitors.alerts, ["events"], []),
    "feed_health": (monitors.follow_feed_health, monitors.feed_health, ["pulls"], []),
}
TABLES = {"files": "price_files", "pulls": "vendor_bars"}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_data_and_batch_retry_preserve_results(
    spark, lake, result_of, awkward_dir, monkeypatch, name
):
    job_fn, get_table, stream_args, static_args = JOBS[name]
    inputs = Inputs(spark, awkward_dir)
    job = partial(job_fn, **{arg: getattr(inputs, arg) for arg in static_args})
    batch_index = F.floor(F.rand(seed=3) * 3)
    source_dfs = {arg: getattr(inputs, TABLES.get(arg, arg)) for arg in stream_args}
    batched_dfs = {
        arg: checkpoint(df.withColumn("turn", batch_index))
        for arg, df in source_dfs.items()
    }
    first_batch, second_batch, third_batch = (
        {
            arg: df.filter(F.col("turn") == n).drop("turn")
            for arg, df in batched_dfs.items()
        }
        for n in range(3)
    )
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def write_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped before the progress was saved")

        return original_foreach_batch(writer, write_then_fail)

    replay(lake, job, [first_batch])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        replay(lake, job, [second_batch])
    replay(lake, job, [third_batch])

    expected = result_of(getattr(streams, f"stream_{name}"), awkward_dir)
    assert not expected.isEmpty()
    assert_same_rows(get_table(lake).read().select(*expected.columns), expected)


@pytest.mark.parametrize("name", ["daily_bars", "gold_features"])
def test_daily_partitioning_preserves_results(
    spark, tmp_path, result_of, awkward_dir, name
):
    job_fn, get_table, stream_args, _ = JOBS[name]
    inputs = Inputs(spark, awkward_dir)
    lake = Lake(spark, str(tmp_path), live=LiveLayout("day", 2))
    source_dfs = {arg: getattr(inputs, TABLES.get(arg, arg)) for arg in stream_args}
    replay(lake, job_fn, [source_dfs])
    expected = result_of(getattr(streams, f"stream_{name}"), awkward_dir)
    assert any(tmp_path.glob("live/*/period=2024-03-08"))
    assert_same_rows(get_table(lake).read().select(*expected.columns), expected)


def test_malformed_inputs_are_quarantined(spark, lake):
    # Both malformed inputs are synthetic.
    payloads = create_df(
        spark,
        "calendar_payloads",
        [fetch(1, make_calendar_payload({})), fetch(2, "{cut")],
    )
    files = create_df(
        spark,
        "price_files",
        [make_price_file(1, "when,open\n1,2"), make_price_file(2, "")],
    )
    replay(lake, loads.follow_documents, [{"payloads": payloads}])
    replay(lake, loads.follow_price_files, [{"files": files}])
    assert [
        row["payload_id"] for row in collect_rows(loads.live_calendar(lake).read())
    ] == [1]
    assert [
        row["payload"] for row in collect_rows(loads.failed_documents(lake).read())
    ] == ["{cut"]
    assert [
        row["status"] for row in collect_rows(loads.rejected_files(lake).read())
    ] == ["bad_header"]


def test_invalid_correction_deletes_only_daily_bar_in_month(spark, lake):
    pulls = [
        pull(1, "2024-01-05 13:00", "2024-01-06"),
        pull(2, "2024-01-05 13:00", "2024-01-07", low=0.0),
    ]
    for row, expected_count in zip(pulls, (1, 0)):
        replay(
            lake,
            loads.follow_vendor_bars,
            [{"pulls": create_df(spark, "vendor_bars", [row])}],
        )
        assert loads.live_days(lake).read().count() == expected_count


def test_stream_updates_monthly_features_seeded_by_batch_job(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    is_seed_event = F.col("event_id") % 2 == 0
    update_monthly_features(
        lake, inputs.events.filter(is_seed_event), inputs.candles, update=0
    )
    job = partial(features.follow_monthly_features, candles=inputs.candles)
    replay(lake, job, [{"events": inputs.events.filter(~is_seed_event)}])
    update_monthly_features(
        lake, inputs.events.filter(is_seed_event), inputs.candles, update=0
    )
    actual = monthly_table(lake).read().select(*MONTHLY_COLUMNS)
    assert_same_rows(actual, monthly_features(inputs.events, inputs.candles))


def test_corrected_bar_rewrites_one_bucket_of_one_daily_partition(spark, lake):
    pairs = ("EURUSD", "GBPUSD", "USDJPY", "USDCHF", "AUDUSD", "USDCAD")
    bars = [(f"2024-01-0{day} 13:00", f"{pair}=X") for day in (4, 5) for pair in pairs]
    pulls = [
        pull(n, time, "2024-01-06", symbol=symbol)
        for n, (time, symbol) in enumerate(bars)
    ]
    file_snapshots = []
    for rows in (pulls, [pull(99, "2024-01-05 13:00", "2024-01-07", high=3.0)]):
        replay(
            lake,
            loads.follow_vendor_bars,
            [{"pulls": create_df(spark, "vendor_bars", rows)}],
        )
        file_snapshots.append(list_data_files(lake.path("live")).items())
    before, after = file_snapshots
    rewritten_partitions = {tuple(path.split("/")[1:3]) for path, _ in before ^ after}
    assert [period for period, _ in rewritten_partitions] == ["period=2024-01-05"]
    assert any("period=2024-01-05" in path for path, _ in before & after)


def test_gold_stream_avoids_full_scans_and_reuses_arrival_slots(
    spark, lake, monkeypatch
):
    def run_batch(event_id):
        events = create_df(
            spark, "calendar_events", [event(event_id, "2024-01-05 13:30")]
        )
        candles = create_df(spark, "candles", [candle("EURUSD", "2024-01-05 13:00")])
        replay(
            lake, features.follow_gold_rows, [{"events": events, "candles": candles}]
        )

    monkeypatch.setattr(features, "ARRIVAL_SLOTS", 2)
    run_batch(0)
    with monkeypatch.context() as patch:
        patch.setattr(
            FolderTable, "read", lambda _: pytest.fail("a whole table was listed")
        )
        for event_id in (1, 2, 3):
            run_batch(event_id)
    assert len(list_data_files(lake.path("live/gold_arrivals"))) == 2
    assert features.live_gold(lake).read().count() == 16


def test_partition_layout_scales_with_row_count():
    layouts = [
        LiveLayout.for_volume(n_rows) for n_rows in (0, 5_000_000, 3_000_000_000)
    ]
    assert layouts == [
        LiveLayout("month", 1),
        LiveLayout("month", 5),
        LiveLayout("day", 100),
    ]
