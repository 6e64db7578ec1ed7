"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC regardless of the system time zone."""
    return [_normalize_timestamps(row) for row in df.toArrow().to_pylist()]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the input tables and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        relation = connection.sql(statement)
        columns = relation.columns
        return [
            _normalize_timestamps(dict(zip(columns, row)))
            for row in relation.fetchall()
        ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both results have the same columns and rows, including duplicates, in any row order."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(side)
                if isinstance(side, DataFrame)
                else map(_normalize_timestamps, side)
            ),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def list_data_files(path: str) -> dict[str, int]:
    """Map each non-hidden file in a local table to its modification time."""
    root = Path(path.removeprefix("file:"))
    files = {file.relative_to(root): file for file in root.rglob("*") if file.is_file()}
    return {
        str(relative_path): file.stat().st_mtime_ns
        for relative_path, file in files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by ``keys``, preserving input order within each group."""
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def select_columns(row: dict, *columns: str) -> dict:
    """Return only the given columns of a row."""
    return {name: row[name] for name in columns}


def _normalize_timestamps(row: dict) -> dict:
    return {
        name: (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )
        for name, value in row.items()
    }


def _sort_key(row: dict) -> tuple:
    non_float_key = [
        "float" if isinstance(value, float) else repr(value) for value in row.values()
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return type(actual) is type(expected) and actual == expected
