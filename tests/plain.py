"""Unoptimized pure-Python reference parsers for the raw formats, used to verify the Spark parsers."""

import csv
import html
import io
import json
import math
import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from ratewake.schemas import (
    CALENDAR_PARTITION_KEYS,
    FIGURES,
    PRICE_PARTITION_KEYS,
    PRICES,
)
from tests.compare import group_rows, select_columns

_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|/\*.*?\*/|//[^\n]*|[\w.+-]+|\S""", re.DOTALL
)


def repair_json(payload: str | None) -> str | None:
    if payload is None:
        return None
    if "{" in payload and "}" in payload:
        payload = payload[payload.index("{") : payload.rindex("}") + 1]
    parts = re.split(r"(\w+)", payload.replace("undefined", "null"))
    for index in range(1, len(parts), 2):
        if re.fullmatch("[A-Za-z_]+[0-9]+", parts[index]):
            is_key = parts[index + 1].lstrip().startswith(":")
            if is_key:
                parts[index + 1] = parts[index + 1].lstrip()
            if is_key or parts[index - 1].rstrip().endswith(":"):
                parts[index] = f'"{parts[index]}"'
    return "".join(parts)


def decode(payload: str | None) -> list[list[dict]] | None:
    """Return the payload's events grouped by day, or None if parsing fails."""
    tokens = [
        x
        for x in _TOKEN_PATTERN.findall(repair_json(payload) or "")
        if not x.startswith(("//", "/*"))
    ]
    json_tokens = []
    for token, next_token in zip(tokens, [*tokens[1:], ""]):
        if token[0] in "'\"" and len(token) > 1:
            escapes = {"\\'": "'", '"': '\\"'}
            body = re.sub(
                r'\\.|"', lambda match: escapes.get(match[0], match[0]), token[1:-1]
            )
            json_tokens.append(f'"{body}"')
        elif next_token == ":":
            json_tokens.append(f'"{token}"')
        elif token != "," or next_token not in ("]", "}"):
            json_tokens.append(token)
    try:
        root = json.loads(" ".join(json_tokens))
        return [_get_objects(day, "events") for day in _get_objects(root, "days")]
    except ValueError:
        return None


def _get_objects(parent: object, key: str) -> list[dict]:
    items = parent.get(key, []) if isinstance(parent, dict) else None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise ValueError(f"{key} is not a list of objects")
    return items


def strip_html(value: object) -> str:
    text = value if isinstance(value, str) else ""
    return (
        html.unescape(re.sub("</?[A-Za-z][^>]*>", "", text))
        if "<" in text
        else text.strip()
    )


def parse_decimal(text: str) -> float | None:
    well_formed = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if well_formed and math.isfinite(float(text)) else None


def parse_numeric_value(text: str, scaled: bool = False) -> float | None:
    cleaned = re.sub("[,%]", "", text).strip()
    if parse_decimal(cleaned) is not None:
        return parse_decimal(cleaned) / (100 if "%" in text else 1)
    if (
        scaled
        and "%" not in text
        and parse_decimal(cleaned[:-1]) is not None
        and cleaned[-1] in "KMBT"
    ):
        return parse_decimal(cleaned[:-1]) * 1000.0 ** ("KMBT".index(cleaned[-1]) + 1)
    return None


def untimed(time_label: str | None) -> bool:
    return time_label in (None, "", "All Day", "Tentative", "Day 1", "Day 2")


def parse_event_time(date_text: str | None, time_label: str | None) -> datetime | None:
    try:
        day = datetime.strptime(date_text or "", "%b %d, %Y")
        time_of_day = (
            datetime.min
            if untimed(time_label)
            else datetime.strptime(time_label, "%I:%M%p")
        )
    except ValueError:
        return None
    local_time = datetime.combine(day, time_of_day.time())
    zone = ZoneInfo("America/New_York")
    is_dst = all(zone.dst(local_time.replace(fold=fold)) for fold in (0, 1))
    return local_time + timedelta(hours=4 if is_dst else 5)


def events_of(fetch: dict) -> list[dict]:
    """Return all events in a fetched payload, including the fields derived by every pipeline step."""
    events = []
    for day_index, day in enumerate(decode(fetch["payload"]) or []):
        for event_index, raw_event in enumerate(day):
            non_empty_fields = {
                name: value
                for name, value in raw_event.items()
                if value not in (None, "")
            }
            texts = {name: strip_html(raw_event.get(name)) for name in FIGURES}
            values = {name: parse_numeric_value(text) for name, text in texts.items()}
            events.append(
                {
                    **fetch,
                    **values,
                    "day_index": day_index,
                    "event_index": event_index,
                    "title": strip_html(
                        non_empty_fields.get("name", raw_event.get("title"))
                    ),
                    "country": raw_event.get("country", ""),
                    "impact": non_empty_fields.get(
                        "impactTitle", raw_event.get("impactName")
                    ),
                    "date_text": raw_event.get("date"),
                    "time_label": raw_event.get("timeLabel"),
                    "texts": texts,
                    "surprise_factor": subtract_nullable(
                        values["actual"], values["forecast"]
                    ),
                    "datetime_utc": parse_event_time(
                        raw_event.get("date"), raw_event.get("timeLabel")
                    ),
                }
            )
    return events


def parse_events(fetches: list[dict], lookup: list[dict]) -> list[dict]:
    currencies = {entry["country"]: entry["currency"] for entry in lookup}
    return [
        event | {"currency": currencies.get(event["country"], "Unknown")}
        for fetch in fetches
        for event in events_of(fetch)
        if event["datetime_utc"]
    ]


def deduplicate_by_feed_month(fetches: list[dict], selector=min) -> list[dict]:
    non_empty_fetches = [
        fetch for fetch in fetches if fetch["payload"] not in (None, "", "{}", "null")
    ]
    return [
        selector(
            candidates, key=lambda fetch: (fetch["fetched_at"], fetch["payload_id"])
        )
        for candidates in group_rows(
            non_empty_fetches, "feed_id", "year", "month"
        ).values()
    ]


def parse_price_file(content: str) -> tuple[str, int, list[dict]]:
    """Parse a price CSV and return its status, data row count and bars (empty unless it loads)."""
    lines = [
        cells for cells in csv.reader(io.StringIO(content)) if ",".join(cells).strip()
    ]
    if len(lines) < 2:
        return "empty", 0, []
    columns = [name.strip().lower() for name in lines.pop(0)]
    time_columns = [
        name for name in ("local time", "date", "timestamp") if name in columns
    ]
    if not time_columns or not set(PRICES) <= set(columns):
        return "bad_header", len(lines), []
    records = [
        {n: c for n, c in zip(columns, cells) if c not in ("", "NaN")}
        for cells in lines
    ]
    try:
        bars = [
            {"timestamp": _parse_bar_time(record.get(time_columns[0]))}
            for record in records
        ]
    except ValueError:
        return "bad_time", len(lines), []
    for bar, record in zip(bars, records):
        bar.update({price: parse_decimal(record.get(price, "")) for price in PRICES})
        if any(bar[price] is None for price in PRICES if price in record):
            return "bad_price", len(lines), []
        bar["candle_volatility"] = subtract_nullable(bar["high"], bar["low"])
    return "loaded", len(lines), bars


def parse_candles(files: list[dict]) -> list[dict]:
    return [
        select_columns(file, "pair", "year") | bar
        for file in files
        if file["timeframe"] == "h1"
        for bar in parse_price_file(file["content"])[2]
    ]


def build_typed_partitions(fetches: list[dict], files: list[dict]) -> dict[str, dict]:
    """Return the expected metadata for each typed partition after loading the inputs, keyed by path."""
    datasets = [
        (
            "calendar",
            CALENDAR_PARTITION_KEYS,
            "datetime_utc",
            parse_events(fetches, []),
        ),
        ("prices", PRICE_PARTITION_KEYS, "timestamp", parse_candles(files)),
    ]
    partitions = {}
    for dataset, partition_keys, time_column, typed_rows in datasets:
        for partition_values, rows in group_rows(typed_rows, *partition_keys).items():
            partition_path = "/".join(
                f"{key}={value}" for key, value in zip(partition_keys, partition_values)
            )
            timestamps = [row[time_column] for row in rows if row[time_column]]
            partitions[partition_path] = {
                "dataset": dataset,
                "folder": partition_path,
                "year": rows[0]["year"],
                "n_rows": len(rows),
                "first_time": min(timestamps, default=None),
                "last_time": max(timestamps, default=None),
            }
    return partitions


def _parse_bar_time(text: str | None) -> datetime | None:
    if text is None:
        return None
    text_with_offset = text if len(text) > len("2024-01-05 13:00:00") else f"{text}Z"
    timestamp = datetime.strptime(
        text_with_offset.replace("T", " "), "%Y-%m-%d %H:%M:%S%z"
    )
    return timestamp.astimezone(UTC).replace(tzinfo=None)


def subtract_nullable(left: float | None, right: float | None) -> float | None:
    return None if left is None or right is None else left - right
