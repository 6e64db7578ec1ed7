"""Check the parsing and loading queries against row-by-row Python reference implementations."""

from collections import Counter
from datetime import datetime

import pytest

from ratewake.operators.documents import EVENT_KEY
from ratewake.operators.fetches import FEED_MONTH
from ratewake.plans import features_sql, ingestion, ingestion_sql, operations, streams
from ratewake.schemas import SILVER_CALENDAR_SCHEMA
from ratewake.settings import Coverage
from tests import plain, tables
from tests.compare import assert_same_rows, group_rows, select_columns, run_sql


@pytest.fixture(scope="module", autouse=True)
def results_ready(run_ahead, data_dir):
    queries = [
        ingestion.repair_payload_text,
        ingestion.flatten_calendar_payloads,
        ingestion.parse_release_figures,
        ingestion.resolve_event_times,
        ingestion.load_silver_calendar,
        ingestion.calendar_load_report,
        ingestion.refetch_changes,
        ingestion.load_silver_prices,
        ingestion.price_load_report,
        operations.reload_calendar_month,
        operations.reload_price_folders,
        streams.stream_calendar_load,
        streams.stream_price_load,
    ]
    run_ahead(queries, data_dir)


@pytest.fixture(scope="module")
def whole_runs_ready(run_ahead, data_dir):
    run_ahead([operations.backfill_lake, operations.run_target_year], data_dir)


@pytest.fixture(scope="module")
def fetches(data_dir):
    return run_sql(data_dir, "FROM calendar_payloads ORDER BY fetched_at, payload_id")


@pytest.fixture(scope="module")
def files(data_dir):
    return run_sql(data_dir, "FROM price_files ORDER BY landed_at, file_id")


@pytest.fixture(scope="module")
def lookup(data_dir):
    return run_sql(data_dir, "FROM country_currencies")


@pytest.fixture(scope="module")
def events(fetches):
    return [event for fetch in fetches for event in plain.events_of(fetch)]


def get_year_month(row):
    return f"{row['year']}-{row['month']}"


def stored(events):
    return [select_columns(event, *SILVER_CALENDAR_SCHEMA.names) for event in events]


def test_repair_payload_text(result_of, data_dir, fetches):
    expected = [
        {
            "payload_id": fetch["payload_id"],
            "repaired": text,
            "changed": text != fetch["payload"],
        }
        for fetch in fetches
        for text in [plain.repair_json(fetch["payload"])]
    ]
    assert_same_rows(result_of(ingestion.repair_payload_text, data_dir), expected)


def test_flatten_calendar_payloads(result_of, data_dir, events):
    columns = (*EVENT_KEY, "title", "country", "impact", "date_text", "time_label")
    expected = [select_columns(event, *columns) for event in events]
    assert_same_rows(result_of(ingestion.flatten_calendar_payloads, data_dir), expected)


def test_parse_release_figures(result_of, data_dir, events):
    expected = [
        select_columns(event, *EVENT_KEY)
        | {"field": field, "cleaned": text}
        | {
            "value": plain.parse_numeric_value(text),
            "scaled_value": plain.parse_numeric_value(text, scaled=True),
        }
        for event in events
        for field, text in event["texts"].items()
    ]
    assert_same_rows(result_of(ingestion.parse_release_figures, data_dir), expected)


def test_resolve_event_times(result_of, data_dir, events):
    expected = [
        select_columns(event, *EVENT_KEY)
        | {"untimed": plain.untimed(event["time_label"]), "datetime_utc": time}
        | {"outside_month": time and f"{time:%Y-%m}" != get_year_month(event)}
        for event in events
        for time in [event["datetime_utc"]]
    ]
    assert_same_rows(result_of(ingestion.resolve_event_times, data_dir), expected)


def test_load_silver_calendar(result_of, data_dir, fetches, lookup):
    expected = stored(plain.parse_events(fetches, lookup))
    assert_same_rows(result_of(ingestion.load_silver_calendar, data_dir), expected)


def test_calendar_load_report(result_of, data_dir, fetches):
    expected = []
    for (feed_id,), feed_fetches in group_rows(fetches, "feed_id").items():
        for month in Coverage().months:
            documents = [
                fetch for fetch in feed_fetches if get_year_month(fetch) == month
            ]
            has_timestamp = [
                bool(e["datetime_utc"])
                for fetch in documents
                for e in plain.events_of(fetch)
            ]
            n_failed = sum(
                plain.decode(fetch["payload"]) is None for fetch in documents
            )
            statuses = {
                "missing": not documents,
                "loaded": any(has_timestamp),
                "failed": n_failed,
            }
            expected.append(
                {"feed_id": feed_id, "year": month[:4], "month": month[5:]}
                | {"n_documents": len(documents), "n_failed": n_failed}
                | {
                    "n_events": has_timestamp.count(True),
                    "n_dropped": has_timestamp.count(False),
                }
                | {
                    "status": next(
                        (status for status, condition in statuses.items() if condition),
                        "empty",
                    )
                }
            )
    assert_same_rows(result_of(ingestion.calendar_load_report, data_dir), expected)


def test_refetch_changes(result_of, data_dir, fetches):
    columns = (*FEED_MONTH, "title", "country", "datetime_utc", "actual", "forecast")
    expected = []
    for versions in group_rows(
        list(filter(plain.events_of, fetches)), *FEED_MONTH
    ).values():
        first_counts, last_counts = (
            Counter(
                tuple(select_columns(e, *columns).items())
                for e in plain.parse_events([fetch], [])
            )
            for fetch in (versions[0], versions[-1])
        )
        expected += [
            dict(event) | {"n_first": first_counts[event], "n_last": last_counts[event]}
            for event in first_counts | last_counts
            if first_counts[event] != last_counts[event]
        ]
    assert_same_rows(result_of(ingestion.refetch_changes, data_dir), expected)


def test_load_silver_prices(result_of, data_dir, files):
    expected = plain.parse_candles(files)
    assert_same_rows(result_of(ingestion.load_silver_prices, data_dir), expected)


def test_price_load_report(result_of, data_dir, files):
    expected = []
    for file in files:
        status, n_lines, bars = plain.parse_price_file(file["content"])
        timestamps = [bar["timestamp"] for bar in bars if bar["timestamp"]]
        expected.append(
            select_columns(file, "file_id", "pair", "year", "timeframe")
            | {"n_lines": n_lines, "status": status, "n_rows": len(bars)}
            | {
                "first_time": min(timestamps, default=None),
                "last_time": max(timestamps, default=None),
            }
        )
    assert_same_rows(result_of(ingestion.price_load_report, data_dir), expected)


def test_reload_calendar_month(result_of, data_dir, fetches, lookup):
    unchanged = [
        f
        for f in plain.deduplicate_by_feed_month(fetches)
        if "2023-01" <= get_year_month(f) < "2026-02"
    ]
    reloaded = [
        f
        for f in plain.deduplicate_by_feed_month(fetches, max)
        if get_year_month(f) == "2026-02"
    ]
    expected = stored(plain.parse_events(unchanged + reloaded, lookup))
    assert_same_rows(result_of(operations.reload_calendar_month, data_dir), expected)


def test_reload_price_folders(result_of, data_dir, files):
    expected = plain.parse_candles(files)
    assert_same_rows(result_of(operations.reload_price_folders, data_dir), expected)


@pytest.mark.slow
@pytest.mark.usefixtures("whole_runs_ready")
def test_run_target_year(result_of, data_dir, fetches, files):
    cutoff = datetime(2026, 1, 15)
    existing_partitions = plain.build_typed_partitions(
        [fetch for fetch in fetches if fetch["fetched_at"] < cutoff],
        [file for file in files if file["landed_at"] < cutoff],
    )
    actions = [
        (p, "skipped" if p["year"] == "2026" else "untouched")
        for p in existing_partitions.values()
    ]
    actions += [
        (partition, "loaded")
        for key, partition in plain.build_typed_partitions(fetches, files).items()
        if partition["year"] == "2026" and key not in existing_partitions
    ]
    expected = [
        select_columns(partition, "dataset", "folder")
        | {"action": action, "n_rows": partition["n_rows"]}
        for partition, action in actions
    ]
    assert_same_rows(result_of(operations.run_target_year, data_dir), expected)


@pytest.mark.slow
@pytest.mark.usefixtures("whole_runs_ready")
def test_backfill_lake(result_of, data_dir, fetches, lookup, tmp_path):
    landed = [
        f
        for f in plain.deduplicate_by_feed_month(fetches)
        if "2023-01" <= get_year_month(f) <= "2026-02"
    ]
    typed_dir = tables.write(
        tmp_path,
        calendar_events=plain.parse_events(landed, lookup),
        candles=run_sql(data_dir, ingestion_sql.LAND_VENDOR_BARS),
    )
    expected = run_sql(typed_dir, features_sql.MONTHLY_MACRO_FEATURES)
    assert_same_rows(result_of(operations.backfill_lake, data_dir), expected)


def test_stream_calendar_load(result_of, data_dir, fetches, lookup):
    valid_fetches = [fetch for fetch in fetches if plain.parse_events([fetch], [])]
    expected = [
        select_columns(event, "feed_id", "payload_id", *SILVER_CALENDAR_SCHEMA.names)
        for event in plain.parse_events(
            plain.deduplicate_by_feed_month(valid_fetches, max), lookup
        )
    ]
    assert_same_rows(result_of(streams.stream_calendar_load, data_dir), expected)


def test_stream_price_load(result_of, data_dir, files):
    rows = [
        select_columns(file, "pair", "timeframe")
        | bar
        | select_columns(file, "file_id")
        for file in files
        for bar in plain.parse_price_file(file["content"])[2]
        if bar["timestamp"]
    ]
    expected = [
        versions[-1]
        for versions in group_rows(rows, "pair", "timeframe", "timestamp").values()
    ]
    assert_same_rows(result_of(streams.stream_price_load, data_dir), expected)
