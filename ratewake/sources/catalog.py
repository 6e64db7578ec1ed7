"""Register the lake's external tables and gold feature view in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.operators.alignment import gold_features
from ratewake.settings import Bounds
from ratewake.sources.folders import FolderTable
from ratewake.sources.lake import Lake

EVENTS_TABLE = "calendar_events"
CANDLES_TABLE = "candles"
GOLD_VIEW = "gold_event_features"

# A persistent view must be defined in SQL. This query mirrors `alignment.gold_features`.
_GOLD_VIEW_QUERY = """
    SELECT e.datetime_utc AS event_time, e.title AS event_name, e.country, e.currency, e.impact,
           e.actual, e.forecast, e.actual - e.forecast AS surprise_factor,
           c.pair, c.open AS candle_open, c.close AS candle_close,
           c.high - c.low AS candle_volatility, c.close - c.open AS price_change_label
    FROM (
        SELECT *, explode(array_distinct(array(left(pair, 3), substr(pair, 4, 3)))) AS leg
        FROM (SELECT coalesce(pair, '') AS pair, timestamp, open, high, low, close FROM {candles})
    ) c
    JOIN {events} e ON e.currency = c.leg AND date_trunc('hour', e.datetime_utc) = c.timestamp
    WHERE e.actual IS NOT NULL AND e.impact ILIKE ANY ('%high%', '%medium%')
"""


def qualified_name(lake: Lake, name: str) -> str:
    """Return the quoted table name, qualified with the lake's namespace."""
    return f"{_quote_identifier(lake.namespace)}.{_quote_identifier(name)}"


def register_table(lake: Lake, name: str, table: FolderTable) -> None:
    """Drop and recreate an external table without modifying its data files."""
    spark = lake.spark
    full_name = qualified_name(lake, name)
    location = _quote_literal(lake.path("catalog"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(lake.namespace)} LOCATION {location}"
    )
    spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    spark.sql(
        f"CREATE EXTERNAL TABLE {full_name} ({table.schema.toDDL()}) USING {table.format} "
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.keys))}) LOCATION {_quote_literal(table.path)}"
    )
    recover_partitions(lake, name, table)


def recover_partitions(lake: Lake, name: str, table: FolderTable) -> None:
    """Register all stored partitions in the catalog; queries only see registered partitions."""
    if table.exists():
        lake.spark.catalog.recoverPartitions(qualified_name(lake, name))


def list_partitions(lake: Lake, name: str) -> DataFrame:
    """Return the paths of the currently registered partitions in a ``folder`` column."""
    partitions = lake.spark.sql(f"SHOW PARTITIONS {qualified_name(lake, name)}")
    # The catalog percent-encodes special characters but not "+", which would decode to a space.
    encoded = F.replace("partition", F.lit("+"), F.lit("%2B"))
    decoded = F.replace(F.url_decode(encoded), F.lit("__HIVE_DEFAULT_PARTITION__"))
    return partitions.select(decoded.alias("folder"))


def read_table(lake: Lake, name: str) -> DataFrame:
    """Read a registered table or view through the catalog."""
    return lake.spark.table(qualified_name(lake, name))


def create_gold_view(spark: SparkSession, view: str, events: str, candles: str) -> None:
    """Create or replace the feature view over the registered events and candles tables."""
    query = _GOLD_VIEW_QUERY.format(events=events, candles=candles)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def publish_catalog(lake: Lake) -> None:
    """Register the lake's typed tables, their partitions and the gold feature view."""
    register_table(lake, EVENTS_TABLE, lake.calendar)
    register_table(lake, CANDLES_TABLE, lake.prices)
    names = [
        qualified_name(lake, name) for name in (GOLD_VIEW, EVENTS_TABLE, CANDLES_TABLE)
    ]
    create_gold_view(lake.spark, *names)


def create_session_view(
    lake: Lake, bounds: Bounds = Bounds(), name: str = GOLD_VIEW
) -> DataFrame:
    """Create a temporary feature view filtered to ``bounds`` and return it as a DataFrame.

    Unlike the persistent view, it supports typed files with nanosecond timestamps, which Spark
    cannot read through a catalog table.
    """
    features = gold_features(lake.calendar.read(bounds), lake.prices.read(bounds))
    features.createOrReplaceTempView(name)
    return lake.spark.table(name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
