"""Parse CSV price files into candles.

Each file is a single row, parsed using its own header and validated within that row. Files with
different layouts therefore load in one pass, and rejecting a whole file needs no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.functions.figures import parse_decimal
from ratewake.functions.prices import price_range
from ratewake.functions.text import trim_whitespace
from ratewake.functions.times import to_utc_instant
from ratewake.operators.rows import with_columns_no_pushdown
from ratewake.schemas import PRICES
from ratewake.settings import MIN_COMPLETE_PARTITION_BYTES

# Timestamp column headers in order of preference, and cell values treated as null.
TIME_HEADERS = ("local time", "date", "timestamp")
MISSING_CELLS = ("", "NaN")

_REQUIRED_COLUMNS = ("timestamp", *PRICES)
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_LINE_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED_CELL_PATTERN}|")++'


def parse_price_files(
    files: DataFrame, *, fractional_seconds: bool = False
) -> DataFrame:
    """Replace ``content`` with ``n_lines``, ``status`` and, for a loaded file, its ``bars``.

    The status is the first match among ``empty``, ``bad_header``, ``bad_time``, ``bad_price``
    and ``loaded``. A single unparseable cell rejects the whole file. Timestamps must be in
    whole seconds unless ``fractional_seconds`` is set.
    """
    lines, positions, raw_rows, parsed_bars = map(
        F.col, ("lines", "places", "texts", "parsed")
    )
    data_cells = F.transform(F.slice(lines, 2, F.size(lines)), _cells)
    parsed_files = (
        files.withColumn("lines", _split_lines(F.col("content")))
        .withColumn("names", _parse_header(F.get(lines, 0)))
        .withColumn("places", _find_column_positions(F.col("names")))
        .withColumn(
            "texts",
            F.transform(
                data_cells, lambda cells: _select_required_cells(cells, positions)
            ),
        )
        .withColumn(
            "parsed",
            F.transform(raw_rows, lambda row: _parse_bar(row, fractional_seconds)),
        )
    )
    status = (
        F.when(F.size(raw_rows) == 0, "empty")
        .when(
            F.least(*[positions[name] for name in _REQUIRED_COLUMNS]) == 0, "bad_header"
        )
        .when(_has_parse_errors(raw_rows, parsed_bars, ["timestamp"]), "bad_time")
        .when(_has_parse_errors(raw_rows, parsed_bars, PRICES), "bad_price")
        .otherwise("loaded")
    )
    validated = with_columns_no_pushdown(
        parsed_files,
        n_lines=F.size(raw_rows).cast("long"),
        status=status,
        bars=parsed_bars,
    )
    bars = F.when(F.col("status") == "loaded", F.col("bars"))
    return validated.select(
        *files.drop("content").columns, "n_lines", "status", bars.alias("bars")
    )


def explode_candles(parsed_files: DataFrame) -> DataFrame:
    """Explode loaded files to one candle per data ``line`` and add ``candle_volatility``."""
    passthrough_columns = parsed_files.drop("n_lines", "status", "bars").columns
    return (
        parsed_files.select(
            *passthrough_columns, F.posexplode("bars").alias("line", "bar")
        )
        .select(*passthrough_columns, F.col("line").cast("long"), "bar.*")
        .withColumn("candle_volatility", price_range())
    )


def summarize_file_status(parsed_files: DataFrame) -> DataFrame:
    """Return each file's status, loaded row count and time range."""
    return parsed_files.withColumns(
        {
            "n_rows": F.when(F.col("status") == "loaded", F.col("n_lines")).otherwise(
                0
            ),
            "first_time": F.array_min("bars.timestamp"),
            "last_time": F.array_max("bars.timestamp"),
        }
    ).drop("bars")


def compute_partition_sizes(
    files: DataFrame, threshold_bytes: int = MIN_COMPLETE_PARTITION_BYTES
) -> DataFrame:
    """Count files and bytes per pair/year/timeframe, flagging those too small to be complete."""
    size_bytes = F.octet_length("content").cast("long")
    return (
        files.groupBy("pair", "year", "timeframe")
        .agg(
            F.count("*").alias("n_files"),
            F.sum(size_bytes).alias("total_bytes"),
            F.max(size_bytes).alias("largest_bytes"),
        )
        .withColumn("undersized", F.col("total_bytes") <= threshold_bytes)
    )


def _split_lines(content: Column) -> Column:
    """Split content into non-blank lines, preserving line breaks inside quoted cells."""
    return F.filter(
        F.regexp_extract_all(content, F.lit(_LINE_PATTERN), 0),
        lambda line: line.rlike(r"\S"),
    )


def _cells(line: Column) -> Column:
    cell_pattern = rf"((?:{_QUOTED_CELL_PATTERN})?+[^,]*+),"
    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(cell_pattern), 1)
    unquoted = F.transform(
        raw_cells, lambda text: F.regexp_replace(text, r'(?s)^"(.*)" *\z', "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _parse_header(header: Column) -> Column:
    without_bom = F.replace(header, F.lit("\N{BYTE ORDER MARK}"))
    return F.transform(_cells(without_bom), lambda name: F.lower(trim_whitespace(name)))


def _find_column_positions(headers: Column) -> Column:
    """Return each required column's 1-based position in the header, or 0 if it is missing."""
    time_positions = [
        F.nullifzero(F.array_position(headers, name)) for name in TIME_HEADERS
    ]
    return F.struct(
        F.coalesce(*time_positions, F.lit(0)).cast("int").alias("timestamp"),
        *[
            F.array_position(headers, price).cast("int").alias(price)
            for price in PRICES
        ],
    )


def _select_required_cells(cells: Column, positions: Column) -> Column:
    return F.struct(
        *[
            F.trim(F.get(cells, positions[name] - 1)).alias(name)
            for name in _REQUIRED_COLUMNS
        ]
    )


def _parse_bar(raw_row: Column, fractional_seconds: bool) -> Column:
    timestamp = to_utc_instant(
        raw_row["timestamp"], fractional_seconds=fractional_seconds
    )
    prices = [parse_decimal(raw_row[price]).alias(price) for price in PRICES]
    return F.struct(timestamp.alias("timestamp"), *prices)


def _has_parse_errors(
    raw_rows: Column, parsed_bars: Column, fields: Iterable[str]
) -> Column:
    def row_has_error(raw_row: Column, bar: Column) -> Column:
        has_error = F.lit(False)
        for name in fields:
            has_error |= bar[name].isNull() & ~raw_row[name].isin(*MISSING_CELLS)
        return has_error

    return F.array_contains(F.zip_with(raw_rows, parsed_bars, row_has_error), True)
