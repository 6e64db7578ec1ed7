"""Synthetic input rows for tests. Many are deliberately invalid."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratewake import schemas

SCHEMAS = {
    "calendar_payloads": schemas.CALENDAR_PAYLOADS_SCHEMA,
    "price_files": schemas.PRICE_FILES_SCHEMA,
    "vendor_bars": schemas.VENDOR_BARS_SCHEMA,
    "calendar_events": schemas.CALENDAR_EVENTS_SCHEMA,
    "candles": schemas.CANDLES_SCHEMA,
    "predictions": schemas.PREDICTIONS_SCHEMA,
    "country_currencies": schemas.COUNTRY_CURRENCIES_SCHEMA,
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(event_id: int, time: str, **overrides) -> dict:
    return {
        "event_id": event_id,
        "title": "Output",
        "country": "United States",
        "currency": "USD",
        "impact": "high",
        "actual": 2.0,
        "forecast": 1.0,
        "previous": 1.0,
        "datetime_utc": at(time),
        "year": time[:4],
        "month": time[5:7],
        "loaded_at": at(time),
    } | overrides


def candle(pair: str, time: str, *prices: float | None, **overrides) -> dict:
    bar = dict(zip(schemas.PRICES, prices or (1.0, 2.0, 0.5, 1.5)))
    return {"pair": pair, "timestamp": at(time), **bar, "year": time[:4]} | overrides


def pull(quote_id: int, time: str, fetch_time: str, **overrides) -> dict:
    bar = dict(zip(schemas.PRICES, (1.0, 2.0, 0.5, 1.5)))
    key_fields = {"quote_id": quote_id, "symbol": "EURUSD=X", "datetime": at(time)}
    return key_fields | bar | {"volume": 1, "fetched_at": at(fetch_time)} | overrides


def make_calendar_payload(*events: dict) -> str:
    defaults = {
        "name": "Output",
        "country": "Japan",
        "date": "Jan 5, 2024",
        "timeLabel": "8:30am",
    }
    return json.dumps({"days": [{"events": [defaults | item for item in events]}]})


def fetch(
    payload_id: int, payload: str | None, month: str = "2024-01", **overrides
) -> dict:
    return {
        "payload_id": payload_id,
        "feed_id": 1,
        "year": month[:4],
        "month": month[5:],
        "fetched_at": at(f"{month}-01") + timedelta(hours=payload_id),
        "payload": payload,
    } | overrides


def make_price_file(file_id: int, content: str, **overrides) -> dict:
    return {
        "file_id": file_id,
        "pair": "EURUSD",
        "year": "2024",
        "timeframe": "h1",
        "landed_at": at("2024-06-01") + timedelta(hours=file_id),
        "content": content,
    } | overrides


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Tables not given in ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


# Keep cardinality low so that ties, key conflicts and duplicates are common.
_VALID_PAIRS = ("EURUSD", "USDEUR", "GBPUSD", "EURGBP", "GBPJPY", "JPYCHF", "AUDNZD")
_INVALID_PAIRS = ("USDUSD", "gbpusd", "GBPUSDm", "USD", "", "EUR/U D+%=")
_CURRENCIES = ("USD", "USD", "USD", "EUR", "GBP", "JPY", "NOK", "Unknown", "usd", "")
_COUNTRIES = (
    "United States",
    "Euro Zone",
    "Japan",
    " japan ",
    "JAPAN",
    "Atlantis",
    "",
    None,
)
_IMPACTS = (
    "high",
    "HIGH",
    " high ",
    "High Impact Expected",
    "Low to Medium",
    "low",
    "",
    None,
)
_PERIOD_START_DATES = (
    "2022-12-30",
    "2023-12-29",
    "2024-03-08",
    "2024-10-31",
    "2025-06-29",
    "2025-12-30",
)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate adversarial rows per table, honoring only nullability and key constraints."""
    rng = random.Random(seed)
    hours = [
        at(day) + timedelta(hours=hour)
        for day in _PERIOD_START_DATES
        for hour in range(80)
    ]
    hours += [
        at(f"{year}-{month:02d}-15") for year in (2023, 2024) for month in range(1, 13)
    ] * 4
    return {
        "calendar_payloads": [
            _random_fetch(rng, payload_id, hours) for payload_id in range(160)
        ],
        "price_files": [
            _random_price_file(rng, file_id, hours) for file_id in range(120)
        ],
        "vendor_bars": _add_duplicates(
            rng, [_random_vendor_bar(rng, n, hours) for n in range(3000)]
        ),
        "calendar_events": _add_duplicates(
            rng,
            [
                row
                for event_id in range(900)
                for row in _random_release_versions(rng, event_id, hours)
            ],
        ),
        "candles": _add_duplicates(
            rng, [_random_candle(rng, hours) for _ in range(6000)]
        ),
        "predictions": _add_duplicates(
            rng, [_random_forecast(rng, n, hours) for n in range(300)]
        ),
        "country_currencies": [
            {"country": country, "currency": currency}
            for country, currency in zip(
                _COUNTRIES[:3] + ("japan",), ("USD", "EUR", "JPY", "AAA")
            )
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _maybe_corrupt(rng: random.Random, value: object, *edge_cases: object) -> object:
    return value if rng.random() < 0.88 else rng.choice(edge_cases)


def _random_timestamp(rng: random.Random, hours: list[datetime]) -> datetime | None:
    hour = rng.choice(hours)
    return _maybe_corrupt(
        rng, hour, None, hour + timedelta(minutes=30), hour + timedelta(seconds=1)
    )


def _random_pair(rng: random.Random) -> str:
    return _maybe_corrupt(rng, rng.choice(_VALID_PAIRS), *_INVALID_PAIRS)


def _random_prices(rng: random.Random) -> dict:
    open_price, close_price = (1 + rng.randrange(40) / 4000 for _ in range(2))
    high = max(open_price, close_price) + rng.randrange(3) / 1000
    low = min(open_price, close_price)
    prices = dict(zip(schemas.PRICES, (open_price, high, low, close_price)))
    column = rng.choice(schemas.PRICES)
    return prices | {
        column: _maybe_corrupt(rng, prices[column], None, 0.0, -1.0, 1.5, 1e-7)
    }


def _random_candle(rng: random.Random, hours: list[datetime]) -> dict:
    time = _random_timestamp(rng, hours)
    if time and rng.random() < 0.01:
        time += timedelta(microseconds=1)
    year = _maybe_corrupt(rng, str(time.year) if time else "2024", "2021", "2024")
    return {
        "pair": _random_pair(rng),
        "timestamp": time,
        **_random_prices(rng),
        "year": year,
    }


def _random_vendor_bar(
    rng: random.Random, quote_id: int, hours: list[datetime]
) -> dict:
    time = _random_timestamp(rng, hours)
    delay = timedelta(
        hours=rng.choice((-1, 1, 48, 9000)), seconds=rng.choice((0, 0, 0.5))
    )
    return {
        "quote_id": quote_id,
        "symbol": f"{_random_pair(rng)}=X",
        "datetime": time,
        **_random_prices(rng),
        "volume": _maybe_corrupt(rng, rng.randrange(9), None),
        "fetched_at": (time or hours[0]) + delay,
    }


def _random_release_versions(
    rng: random.Random, event_id: int, hours: list[datetime]
) -> list[dict]:
    def random_figures() -> dict:
        return {
            name: _maybe_corrupt(rng, rng.randrange(4) / 10, None)
            for name in schemas.FIGURES
        }

    def random_time_fields() -> dict:
        time = rng.choice(hours) + timedelta(minutes=rng.choice((0, 0, 30, 59)))
        return {"datetime_utc": time, "year": f"{time:%Y}", "month": f"{time:%m}"}

    row = (
        random_figures()
        | random_time_fields()
        | {
            "event_id": event_id,
            "title": _maybe_corrupt(
                rng, rng.choice(("Output", "Prices")), "", "output", "会議", "😀"
            ),
            "country": rng.choice(_COUNTRIES),
            "currency": rng.choice(_CURRENCIES),
            "impact": rng.choice(_IMPACTS),
        }
    )
    versions = []
    for day in rng.sample(range(0, 1500, 50), rng.choice((1, 1, 2, 4))):
        overrides = rng.choice(
            (
                {},
                random_figures(),
                random_time_fields(),
                {"impact": rng.choice(_IMPACTS)},
            )
        )
        versions.append(
            row | overrides | {"loaded_at": at("2022-12-01") + timedelta(days=day)}
        )
    return versions


def _random_forecast(rng: random.Random, index: int, hours: list[datetime]) -> dict:
    return {
        "pair": _random_pair(rng),
        "forecast_generated_at": at("2024-01-01") + timedelta(seconds=4321 * index),
        "current_month": f"{rng.choice(hours):%Y-%m}",
        "predicted_next_month_trend": rng.choice(
            (0.0, 0.03125, -1e-6, 1234.56785, -0.5)
        ),
        "year": rng.choice(("2024", "2025")),
    }


def _random_fetch(rng: random.Random, payload_id: int, hours: list[datetime]) -> dict:
    time = rng.choice(hours)

    def random_event() -> dict:
        local_time = time + timedelta(hours=rng.randrange(-6, 6))
        raw_figures = (
            "<b>1,234.5</b>&nbsp;",
            "216K",
            "<0.1%",
            "1.5d",
            "1e3",
            "",
            2.5,
            None,
            "5%K",
        )
        fields = {
            "name": _maybe_corrupt(
                rng, "Output", "", None, 7, "\xa0R&amp;D ", "<i>R&amp;D&#39;s</i> "
            ),
            "title": rng.choice(("Details", "a, ]b // c", None)),
            "country": rng.choice(_COUNTRIES),
            "date": _maybe_corrupt(
                rng, f"{local_time:%b %d, %Y}", "Feb 30, 2024", "NOV  3, 2024", None
            ),
            "timeLabel": _maybe_corrupt(
                rng, f"{local_time:%I:%M%p}", "All Day", "Day 3", "1:30am", None
            ),
            "impactTitle": rng.choice(_IMPACTS),
            "impactName": rng.choice(_IMPACTS),
        } | {
            name: _maybe_corrupt(rng, f"{rng.randrange(3)}%", *raw_figures)
            for name in schemas.FIGURES
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    days = [
        _maybe_corrupt(
            rng,
            {"events": [random_event() for _ in range(6)]},
            {},
            {"events": None},
            None,
        )
        for _ in range(rng.randrange(3))
    ]
    text = json.dumps({"days": days}, indent=rng.choice((None, 1)), ensure_ascii=False)
    script = text.replace('"days"', "/* x */ k: jan1, days").replace("}]", "},]")
    payload = rng.choice(
        (text, text, f"var x = {script.replace('null', 'undefined')};")
    )
    payload = _maybe_corrupt(
        rng, payload, None, "", "{}", "null", "[]", text[:-9], "<p>{a: 0}</p>"
    )
    fetched_at = time.replace(day=1, hour=0) + timedelta(days=rng.choice((0, 20, 500)))
    return fetch(
        payload_id,
        payload,
        f"{time:%Y-%m}",
        feed_id=rng.randrange(3),
        fetched_at=fetched_at,
    )


def _random_price_file(rng: random.Random, file_id: int, hours: list[datetime]) -> dict:
    start = rng.choice(hours[::20])
    time_column = _maybe_corrupt(
        rng, rng.choice(("timestamp", "Local time", '"Date"')), "when"
    )
    columns = [
        time_column,
        " Open ",
        "HIGH",
        "low",
        _maybe_corrupt(rng, "close", "last"),
        "desk",
    ]
    column_order = rng.sample(range(len(columns)), len(columns))
    lines = [",".join(columns[i] for i in column_order)]
    for _ in range(rng.choice((0, 2, 5, 5))):
        time = start + timedelta(hours=rng.randrange(6))
        time_strings = (f"{time:%F %T}", f'"{time:%FT%T}Z"', f"{time:%F %T}+02:00")
        cells = [
            _maybe_corrupt(
                rng, rng.choice(time_strings), "", "NaN", '""', "2024-02-30 00:00:00"
            )
        ]
        cells += [str(price or "NaN") for price in _random_prices(rng).values()] + [
            '"north, 2"'
        ]
        cells[1] = _maybe_corrupt(rng, cells[1], "", "+.5", '"2.5"', "1.5d")
        line = [cells[i] for i in column_order]
        lines.append(",".join(_maybe_corrupt(rng, line, line[:3], [], [*line, "more"])))
    return make_price_file(
        file_id,
        _maybe_corrupt(rng, rng.choice(("\n", "\r\n")).join(lines), "", "\n\n"),
        pair=_maybe_corrupt(rng, "EURUSD", *_INVALID_PAIRS),
        year=f"{start:%Y}",
        timeframe=_maybe_corrupt(rng, "h1", "m1"),
        landed_at=start + timedelta(days=rng.choice((1, 30, 500))),
    )
