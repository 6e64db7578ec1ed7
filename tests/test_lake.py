"""Tests for lake tables under reruns, reloads and interrupted writes, using synthetic inputs."""

from datetime import date
from pathlib import Path

import pytest

from ratewake.jobs import (
    candles,
    forecasting,
    landing,
    loading,
    monthly,
    releases,
    runs,
)
from ratewake.models.trend import BoostingParams, load_model
from ratewake.operators.alignment import gold_features
from ratewake.operators.monthly import MONTHLY_COLUMNS, TARGET, monthly_features
from ratewake.plans import ingestion, ingestion_sql
from ratewake.schemas import PRICE_PARTITION_KEYS, PRICES
from ratewake.settings import Coverage
from ratewake.sources import catalog, files, folders
from ratewake.sources.folders import FolderTable
from ratewake.sources.inputs import Inputs
from tests.compare import (
    assert_same_rows,
    list_data_files,
    group_rows,
    select_columns,
    collect_rows,
    run_sql,
)
from tests.tables import (
    candle,
    make_calendar_payload,
    event,
    fetch,
    create_df,
    make_price_file,
    pull,
)

CSV = "timestamp,open,high,low,close\n2024-01-05 13:00:00,1,2,0.5,1.5\n"
FAST_BOOSTING = BoostingParams(trees=2)


def values(df, column_name):
    return sorted(row[column_name] for row in collect_rows(df.select(column_name)))


def get_partition_files(table, partition):
    return {
        name: mtime
        for name, mtime in list_data_files(table.path).items()
        if name.startswith(partition)
    }


def test_coverage_spans_january_to_end_date():
    coverage = Coverage(date(2023, 6, 1), date(2026, 2, 1))
    assert (len(coverage.months), coverage.months[-1], len(coverage.years)) == (
        38,
        "2026-02",
        4,
    )
    assert coverage.of_year("2026").months == ["2026-01", "2026-02"]
    with pytest.raises(ValueError, match="before its start"):
        Coverage(date(2024, 1, 2), date(2024, 1, 1))


def test_ingested_documents_are_stored_verbatim_and_never_overwritten(spark, lake):
    original_payload = "\ufeff{broken\r\n会議\n"
    landing.ingest_documents(
        lake,
        create_df(spark, "calendar_payloads", [fetch(5, original_payload)]),
        Coverage(),
    )
    files_before = list_data_files(lake.raw_calendar.path)
    second_batch = [
        fetch(1, "earlier"),
        fetch(2, "{}", "2024-02"),
        fetch(3, "outside", "2026-03"),
    ]
    landing.ingest_documents(
        lake, create_df(spark, "calendar_payloads", second_batch), Coverage()
    )
    assert values(lake.raw_calendar.read(), "payload") == [original_payload]
    assert list_data_files(lake.raw_calendar.path) == files_before


def test_reingestion_overwrites_only_undersized_price_partitions(spark, lake):
    hours = [
        f"2024-01-{day:02d} {hour:02d}:00" for day in range(1, 9) for hour in range(24)
    ]
    rows = [
        pull(n, time, "2026-01-01")
        for n, time in enumerate([*hours, "2025-01-06 10:00"])
    ]
    landing.ingest_bars(lake, create_df(spark, "vendor_bars", rows), Coverage())
    completed_files = get_partition_files(lake.raw_prices, "pair=EURUSD/year=2024")
    corrected_rows = [row | {"close": 9.0} for row in rows]
    landing.ingest_bars(
        lake, create_df(spark, "vendor_bars", corrected_rows), Coverage()
    )
    assert (
        completed_files
        and get_partition_files(lake.raw_prices, "pair=EURUSD/year=2024")
        == completed_files
    )
    ingested_df = files.read_price_files(spark, lake.raw_prices.path).filter(
        "year = '2025'"
    )
    assert values(ingested_df, "content") == [
        "timestamp,open,high,low,close,volume\n2025-01-06 10:00:00,1.0,2.0,0.5,9.0,1\n"
    ]


def test_landed_price_folders_reports_stored_partition_sizes(spark, sample_dir):
    ingested_rows = run_sql(sample_dir, ingestion_sql.LAND_VENDOR_BARS)
    columns = ("timestamp", *PRICES, "volume")
    expected = []
    for (pair, year), bars in group_rows(ingested_rows, *PRICE_PARTITION_KEYS).items():
        lines = [columns, *[select_columns(bar, *columns).values() for bar in bars]]
        size = sum(
            len(",".join(map(str, cells)).replace("None", "")) + 1 for cells in lines
        )
        expected.append(
            {
                "pair": pair,
                "year": year,
                "n_files": 1,
                "n_bytes": size,
                "undersized": size <= 5000,
            }
        )
    assert_same_rows(ingestion.landed_price_folders(spark, sample_dir), expected)


def test_ingest_bars_supports_pair_filter_and_include_last_day(spark, lake):
    rows = [
        pull(1, "2024-12-31", "2025-01-01"),
        pull(2, "2024-06-03", "2025-01-01", symbol="GBPUSD=X"),
    ]
    vendor_bars_df = create_df(spark, "vendor_bars", rows)
    coverage = Coverage(pairs=("EURUSD",))
    landing.ingest_bars(lake, vendor_bars_df, coverage)
    assert not lake.raw_prices.exists()
    landing.ingest_bars(lake, vendor_bars_df, coverage, include_last_day=True)
    assert values(lake.raw_prices.read(), "pair") == ["EURUSD"]


def test_load_logs_invalid_inputs_and_skips_completed_partitions(spark, lake):
    def load(payload_rows, file_rows):
        payloads_df = create_df(spark, "calendar_payloads", payload_rows)
        runs.load_typed_layer(
            lake, payloads_df, create_df(spark, "price_files", file_rows)
        )

    payload_rows = [fetch(1, make_calendar_payload({})), fetch(2, "{cut", "2024-02")]
    file_rows = [
        make_price_file(1, CSV),
        make_price_file(2, CSV + "soon,1,1,1,1", year="2025"),
    ]
    load(payload_rows, file_rows)
    for log in (lake.calendar_log, lake.prices_log):
        assert values(log.failures(), "input_id") == [2]
    files_before = list_data_files(lake.path("silver"))
    assert all(name.endswith(".snappy.parquet") for name in files_before)

    load(
        [*payload_rows, fetch(3, make_calendar_payload({}))],
        [*file_rows, make_price_file(3, CSV)],
    )
    assert list_data_files(lake.path("silver")) == files_before
    load(
        [fetch(4, make_calendar_payload({}), "2024-02")],
        [make_price_file(4, CSV, year="2025")],
    )
    assert values(lake.calendar.read(), "month") == ["01", "02"]
    assert values(lake.prices.read(), "year") == ["2024", "2025"]


def test_partially_written_partition_is_reloaded(spark, lake, monkeypatch):
    files_df = create_df(
        spark, "price_files", [make_price_file(1, CSV), make_price_file(2, CSV)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake.prices_log, "record", lambda *_: 1 / 0)
        loading.load_prices(lake, files_df.filter("file_id = 1"))
    assert lake.prices.read().count() == 1
    loading.load_prices(lake, files_df)
    assert lake.prices.read().count() == 2


@pytest.mark.parametrize(
    ("newest", "titles"),
    [(make_calendar_payload({"name": "New"}), ["New"]), ("{cut", [])],
)
def test_reload_month_removes_stale_rows_and_preserves_other_months(
    spark, lake, newest, titles
):
    rows = [
        fetch(1, make_calendar_payload({})),
        fetch(2, make_calendar_payload({}), "2024-02"),
        fetch(3, newest, "2024-02"),
    ]
    payloads_df = create_df(spark, "calendar_payloads", rows)
    landing.ingest_documents(lake, payloads_df, Coverage())
    loading.load_calendar(lake, lake.raw_calendar.read())
    january_files = [
        get_partition_files(t, "year=2024/month=01")
        for t in (lake.raw_calendar, lake.calendar)
    ]
    for _ in range(2):
        loading.reload_month(lake, payloads_df, "2024", "02")
        assert values(lake.calendar.read().filter("month = '02'"), "title") == titles
        assert values(lake.raw_calendar.read(), "payload_id") == [1, 3]
    assert january_files == [
        get_partition_files(table, "year=2024/month=01")
        for table in (lake.raw_calendar, lake.calendar)
    ]


def test_reload_prices_rebuilds_selected_partitions(spark, lake):
    initial_files = [
        make_price_file(n, CSV, year=year)
        for n, year in enumerate(("2023", "2024", "2025"))
    ]
    loading.load_prices(lake, create_df(spark, "price_files", initial_files))
    late_files = [make_price_file(7, CSV), make_price_file(8, CSV, year="2023")]
    updated_files_df = create_df(spark, "price_files", initial_files[:2] + late_files)
    loading.reload_prices(
        lake, updated_files_df, lake.prices.read().filter("year > '2023'")
    )
    assert values(lake.prices.read(), "year") == ["2023", "2024", "2024"]


def test_raw_files_load_like_input_tables(spark, lake, tmp_path):
    content_by_path = {
        "calendar/year=2024/month=01/page.json": make_calendar_payload({}).replace(
            ", ", ",\n", 1
        ),
        "prices/pair=USDJPY/year=2024/raw_h1.csv": CSV,
        "prices/pair=USDJPY/year=2024/raw_m1.csv": CSV,
    }
    for path, content in content_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    runs.load_typed_layer(
        lake,
        files.read_document_files(spark, str(tmp_path / "calendar")),
        files.read_price_files(
            spark, str(tmp_path / "prices"), file_pattern="*_h1.csv"
        ),
    )
    assert values(lake.calendar.read(), "month") == ["01"]
    assert values(lake.prices.read(), "pair") == ["USDJPY"]
    assert files.read_document_files(spark, str(tmp_path / "missing")).isEmpty()


@pytest.mark.parametrize("max_named", [0, folders.MAX_NAMED_FOLDERS])
def test_vendor_bar_upsert_rewrites_only_affected_partitions(
    spark, lake, monkeypatch, max_named
):
    monkeypatch.setattr(folders, "MAX_NAMED_FOLDERS", max_named)
    mispartitioned_row = candle("EURUSD", "2024-01-01 00:00", year="2023")
    seed_rows = [
        mispartitioned_row,
        mispartitioned_row,
        candle("GBPUSD", "2024-01-01 00:00"),
    ]
    candles.seed_candles(lake, create_df(spark, "candles", seed_rows))
    table = candles.corrected_candles(lake)
    unaffected_files = get_partition_files(table, "pair=GBPUSD")
    vendor_bars_df = create_df(
        spark, "vendor_bars", [pull(1, "2024-01-01 00:00", "2024-01-02", close=None)]
    )
    for _ in range(2):
        candles.upsert_vendor_bars(lake, vendor_bars_df)
        (row,) = collect_rows(table.read().filter("pair = 'EURUSD'"))
        assert (row["year"], row["close"], row["action"]) == ("2024", None, "replaced")
    assert (
        unaffected_files
        and get_partition_files(table, "pair=GBPUSD") == unaffected_files
    )


def test_validation_splits_input_and_overwrites_previous_output(
    spark, lake, awkward_dir
):
    candles_df = Inputs(spark, awkward_dir).candles
    for input_df in (candles_df, candles_df.filter("pair = 'EURUSD' AND close > 0")):
        candles.validate_and_store_candles(lake, input_df)
        quarantined_df = candles.quarantined_candles(lake).read().drop("reason")
        assert_same_rows(
            candles.accepted_candles(lake).read().union(quarantined_df), input_df
        )


def test_release_upserts_can_be_replayed_in_any_order(spark, lake):
    original = event(1, "2024-01-05 13:30")
    rescheduled = event(1, "2024-02-05 13:30", actual=None)
    for row in (rescheduled, original, rescheduled, original):
        releases.upsert_releases(lake, create_df(spark, "calendar_events", [row]))
    (row,) = collect_rows(releases.release_table(lake).read())
    assert (row["month"], row["actual"], row["first_loaded_at"].month) == (
        "02",
        None,
        1,
    )


def test_interrupted_partition_swap_is_recovered_by_next_upsert(
    spark, lake, monkeypatch
):
    def upsert(*rows):
        releases.upsert_releases(lake, create_df(spark, "calendar_events", list(rows)))

    def fail_after_partial_swap(table, df, partitions):
        original_swap(table, df.filter("event_id = 2"), partitions)
        raise InterruptedError

    upsert(event(1, "2024-01-05 13:30"))
    original_swap = FolderTable._swap
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "_swap", fail_after_partial_swap)
        upsert(event(2, "2024-01-06 13:30"))
    assert values(releases.release_table(lake).read(), "event_id") == [2]
    staging_dir = Path(
        releases.release_table(lake).path.removeprefix("file:"), "_staging"
    )
    staging_entries = list(staging_dir.iterdir())

    upsert(event(3, "2024-01-07 13:30"))
    upsert(event(4, "2024-03-05 13:30"))
    assert values(releases.release_table(lake).read(), "event_id") == [1, 2, 3, 4]
    assert list(staging_dir.iterdir()) == staging_entries


@pytest.mark.parametrize("pair", ["", "..", "*", "EUR/U D+%='"])
def test_clearing_partition_with_special_name_preserves_other_partitions(
    spark, lake, pair
):
    partitions = [(pair, "2023"), (pair, "2024"), ("EURUSD", "2023")]
    df = create_df(
        spark, "candles", [candle(name, f"{year}-01-05") for name, year in partitions]
    )
    table = candles.accepted_candles(lake)
    table.replace(df)
    expected_df = df.filter("pair = 'EURUSD' OR year = '2024'")
    table.replace(df.limit(0), table.folders_of(df.subtract(expected_df)))
    assert_same_rows(table.read(), expected_df)


def test_monthly_update_is_idempotent(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    batches = [
        inputs.events.filter(f"(event_id < 400) = {is_first_batch}")
        for is_first_batch in (True, False)
    ]
    for batch_id in (0, 0, 1, 1, 0):
        monthly.update_monthly_features(
            lake, batches[batch_id], inputs.candles, batch_id
        )
    stored_df = monthly.monthly_table(lake).read().select(*MONTHLY_COLUMNS)
    assert_same_rows(stored_df, monthly_features(inputs.events, inputs.candles))


def test_late_release_rewrites_only_its_month_and_previous_stored_month(spark, lake):
    times = [f"2024-{month}-05 13:00" for month in ("01", "02", "04", "05")]
    candles_df = create_df(
        spark, "candles", [candle("EURUSD", t, 0, 9, 0, int(t[5:7])) for t in times]
    )
    events_df = create_df(
        spark, "calendar_events", [event(n, time) for n, time in enumerate(times)]
    )
    table = monthly.monthly_table(lake)
    monthly.update_monthly_features(
        lake, events_df.filter("month <> '04'"), candles_df, update=0
    )
    files_before = list_data_files(table.path)
    monthly.update_monthly_features(
        lake, events_df.filter("month = '04'"), candles_df, update=1
    )
    written_partitions = {
        name.split("/")[0]
        for name in list_data_files(table.path).keys() - files_before.keys()
    }
    assert written_partitions == {"year_month=2024-02", "year_month=2024-04"}
    labels = collect_rows(table.read().orderBy("year_month").select(TARGET))
    assert [row[TARGET] for row in labels] == [2, 4, 5, None]


def test_catalog_sync_registers_new_partitions_without_modifying_files(spark, lake):
    loading.load_prices(
        lake, create_df(spark, "price_files", [make_price_file(1, CSV)])
    )
    catalog.publish_catalog(lake)
    loading.load_prices(
        lake, create_df(spark, "price_files", [make_price_file(2, CSV, year="2025")])
    )
    files_before = list_data_files(lake.prices.path)
    assert values(catalog.read_table(lake, catalog.CANDLES_TABLE), "year") == ["2024"]
    catalog.recover_partitions(lake, catalog.CANDLES_TABLE, lake.prices)
    assert values(catalog.read_table(lake, catalog.CANDLES_TABLE), "year") == [
        "2024",
        "2025",
    ]
    catalog.publish_catalog(lake)
    assert catalog.read_table(lake, catalog.CANDLES_TABLE).count() == 2
    assert list_data_files(lake.prices.path) == files_before


def test_published_view_matches_gold_features(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    lake.calendar.replace(
        inputs.events.selectExpr("*", "actual - forecast AS surprise_factor")
    )
    lake.prices.replace(
        inputs.candles.selectExpr("*", "high - low AS candle_volatility")
    )
    catalog.publish_catalog(lake)
    view_df = catalog.read_table(lake, catalog.GOLD_VIEW)
    assert_same_rows(view_df, gold_features(inputs.events, inputs.candles))


def test_backfill_forecasts_every_year_and_is_idempotent(spark, lake, sample_dir):
    def run_backfill():
        coverage = Coverage(date(2023, 1, 1), date(2024, 6, 30))
        runs.backfill(
            lake,
            coverage,
            inputs.payloads,
            inputs.vendor_bars,
            inputs.currencies,
            FAST_BOOSTING,
        )
        return [
            list_data_files(lake.path(layer)) for layer in ("silver", "gold", "models")
        ]

    inputs = Inputs(spark, sample_dir)
    assert run_backfill() == run_backfill()
    forecasts_df = lake.predictions.read()
    assert values(
        forecasts_df.select("year", "forecast_generated_at").distinct(), "year"
    ) == [
        "2023",
        "2024",
    ]
    assert (
        max(values(forecasts_df.filter("year = '2023'"), "current_month")) == "2023-12"
    )
    assert all(load_model(spark, lake.model_path(year)) for year in ("2023", "2024"))


def test_forecast_writes_nothing_without_labelled_months(spark, lake):
    features_df = monthly_features(
        create_df(spark, "calendar_events", [event(1, "2024-01-05 13:30")]),
        create_df(spark, "candles", [candle("EURUSD", "2024-01-05 13:00")]),
    )
    assert forecasting.forecast_year(lake, features_df, "2024") is None
    assert lake.predictions.read().isEmpty()
    assert not Path(lake.root.removeprefix("file:")).exists()
