"""Explicit table schemas. Types are never inferred, so ``month=01`` stays the string ``01``."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

PRICES = ("open", "high", "low", "close")
FIGURES = ("actual", "forecast", "previous")

CALENDAR_PARTITION_KEYS = ("year", "month")
PRICE_PARTITION_KEYS = ("pair", "year")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_COLUMNS = dict.fromkeys(PRICES, DOUBLE)
FIGURE_COLUMNS = dict.fromkeys(FIGURES, DOUBLE)

# Input tables.

CALENDAR_PAYLOADS_SCHEMA = build_schema(
    payload_id=LONG,
    feed_id=LONG,
    year=STRING,
    month=STRING,
    fetched_at=TIMESTAMP,
    payload=STRING,
)
PRICE_FILES_SCHEMA = build_schema(
    file_id=LONG,
    pair=STRING,
    year=STRING,
    timeframe=STRING,
    landed_at=TIMESTAMP,
    content=STRING,
)
VENDOR_BARS_SCHEMA = build_schema(
    quote_id=LONG,
    symbol=STRING,
    datetime=TIMESTAMP,
    **PRICE_COLUMNS,
    volume=LONG,
    fetched_at=TIMESTAMP,
)
CALENDAR_EVENTS_SCHEMA = build_schema(
    event_id=LONG,
    title=STRING,
    country=STRING,
    currency=STRING,
    impact=STRING,
    **FIGURE_COLUMNS,
    datetime_utc=TIMESTAMP,
    year=STRING,
    month=STRING,
    loaded_at=TIMESTAMP,
)
CANDLES_SCHEMA = build_schema(
    pair=STRING, timestamp=TIMESTAMP, **PRICE_COLUMNS, year=STRING
)
PREDICTIONS_SCHEMA = build_schema(
    pair=STRING,
    forecast_generated_at=TIMESTAMP,
    current_month=STRING,
    predicted_next_month_trend=DOUBLE,
    year=STRING,
)
COUNTRY_CURRENCIES_SCHEMA = build_schema(country=STRING, currency=STRING)

# Data lake tables.

BRONZE_PRICES_SCHEMA = build_schema(
    pair=STRING, year=STRING, timestamp=TIMESTAMP, **PRICE_COLUMNS, volume=LONG
)
SILVER_PRICES_SCHEMA = build_schema(
    pair=STRING,
    year=STRING,
    timestamp=TIMESTAMP,
    **PRICE_COLUMNS,
    candle_volatility=DOUBLE,
)
SILVER_CALENDAR_SCHEMA = build_schema(
    title=STRING,
    country=STRING,
    currency=STRING,
    impact=STRING,
    **FIGURE_COLUMNS,
    surprise_factor=DOUBLE,
    datetime_utc=TIMESTAMP,
    year=STRING,
    month=STRING,
)
