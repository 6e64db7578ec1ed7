"""Data lake operations: backfills, daily runs, recovery, reloads and catalog management.

Operations need an existing lake, so these queries first seed one with the rows that arrived
before a cutoff, then run the job against it with the full input.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.jobs import landing, loading, runs
from ratewake.operators import coverage
from ratewake.operators.rows import flag_matches
from ratewake.schemas import (
    CALENDAR_EVENTS_SCHEMA,
    CALENDAR_PARTITION_KEYS,
    CANDLES_SCHEMA,
    PRICE_PARTITION_KEYS,
)
from ratewake.session import background
from ratewake.settings import HOURLY, Coverage
from ratewake.sources import catalog, inventory
from ratewake.sources.folders import FolderTable
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake

_PREVIOUS_RUN = datetime(2026, 1, 15, tzinfo=UTC)


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partition a backfill must cover and whether to skip, load or fetch it."""
    inputs = Inputs(spark, data_dir)
    files = inputs.price_files
    candles = inputs.candles
    pairs = files.select("pair").union(candles.select("pair"))
    hourly_files = files.filter(F.col("timeframe") == HOURLY)
    return coverage.plan_calendar_backfill(
        inputs.payloads, inputs.events, Coverage()
    ).unionByName(
        coverage.plan_price_backfill(hourly_files, candles, pairs, Coverage())
    )


def backfill_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake year by year, including forecasts, and return its monthly features."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    runs.backfill(
        lake, Coverage(), inputs.payloads, inputs.vendor_bars, inputs.currencies
    )
    return runs.build_lake_features(lake)


def run_target_year(
    spark: SparkSession,
    data_dir: str,
    year: str = "2026",
    previous_run: datetime = _PREVIOUS_RUN,
) -> DataFrame:
    """Run the daily job on a lake loaded as of ``previous_run``; report each partition's action."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    payloads = inputs.payloads
    files = inputs.price_files
    currencies = inputs.currencies
    runs.load_typed_layer(
        lake,
        payloads.filter(F.col("fetched_at") < previous_run),
        files.filter(F.col("landed_at") < previous_run),
        currencies,
    )
    completed_partitions = inventory.finished_folders(lake)
    runs.run_year(lake, year, payloads, files, currencies)
    action = (
        F.when(F.col("year") != year, "untouched")
        .when(F.col("was_finished"), "skipped")
        .otherwise("loaded")
    )
    partitions = flag_matches(
        inventory.typed_folders(lake), completed_partitions, ["folder"], "was_finished"
    )
    return partitions.select("dataset", "folder", action.alias("action"), "n_rows")


def reload_calendar_month(
    spark: SparkSession, data_dir: str, year: str = "2026", month: str = "02"
) -> DataFrame:
    """Load the earliest fetches, reload one month from the latest, and return the full calendar."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    payloads = inputs.payloads
    currencies = inputs.currencies
    landing.ingest_documents(lake, payloads, Coverage())
    loading.load_calendar(lake, lake.raw_calendar.read(), currencies)
    loading.reload_month(lake, payloads, year, month, currencies)
    return lake.calendar.read()


def reload_price_folders(
    spark: SparkSession, data_dir: str, previous_run: datetime = _PREVIOUS_RUN
) -> DataFrame:
    """Rebuild the silver price partitions that have new source files since ``previous_run``.

    Daily runs skip completed partitions, so a year's partition stays stale until it is reloaded.
    """
    files = Inputs(spark, data_dir).price_files
    lake = Lake.scratch(spark)
    is_late = F.col("landed_at") >= previous_run
    loading.load_prices(lake, files.filter(~is_late))
    loading.reload_prices(
        lake, files, files.filter(is_late & (F.col("timeframe") == HOURLY))
    )
    return lake.prices.read()


def register_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, register and re-register both silver tables, then summarize their partitions."""
    lake = Lake.scratch(spark)

    def register_and_summarize(
        name: str, table: FolderTable, df: DataFrame, time_col: str
    ) -> DataFrame:
        table.replace(df)
        catalog.register_table(lake, name, table)
        # Re-registering drops the table, which must leave its data files intact.
        catalog.register_table(lake, name, table)
        partitions = inventory.summarize_partitions(
            catalog.read_table(lake, name), table.keys, time_col
        )
        return partitions.drop("year")

    return _apply_to_silver_tables(lake, data_dir, register_and_summarize)


def sync_catalog_partitions(
    spark: SparkSession, data_dir: str, new_from: str = "2026"
) -> DataFrame:
    """Write the latest years directly to storage, sync the catalog, and flag added partitions."""
    lake = Lake.scratch(spark)
    is_new = F.col("year") >= new_from

    def sync_partitions(
        name: str, table: FolderTable, df: DataFrame, time_col: str
    ) -> DataFrame:
        table.replace(df.filter(~is_new))
        catalog.register_table(lake, name, table)
        table.append(df.filter(is_new))
        registered_partitions = catalog.list_partitions(lake, name)
        catalog.recover_partitions(lake, name, table)
        partitions = inventory.summarize_partitions(
            catalog.read_table(lake, name), table.keys, time_col
        )
        return flag_matches(
            partitions, registered_partitions, ["folder"], "known"
        ).select("folder", (~F.col("known")).alias("added"), "n_rows")

    return _apply_to_silver_tables(lake, data_dir, sync_partitions)


def _apply_to_silver_tables(
    lake: Lake,
    data_dir: str,
    operation: Callable[[str, FolderTable, DataFrame, str], DataFrame],
) -> DataFrame:
    """Run ``operation(name, table, df, time_col)`` on both silver tables and union the results."""
    inputs = Inputs(lake.spark, data_dir)
    candles = lake.table("silver/candles", CANDLES_SCHEMA, PRICE_PARTITION_KEYS)
    events = lake.table(
        "silver/calendar_events", CALENDAR_EVENTS_SCHEMA, CALENDAR_PARTITION_KEYS
    )
    table_args = {
        catalog.CANDLES_TABLE: (candles, inputs.candles, "timestamp"),
        catalog.EVENTS_TABLE: (events, inputs.events, "datetime_utc"),
    }
    with background(lake.spark) as submit:
        futures = {
            name: submit(operation, name, *args) for name, args in table_args.items()
        }
    candles_result, events_result = (
        future.result().select(F.lit(name).alias("table_name"), "*")
        for name, future in futures.items()
    )
    return candles_result.unionByName(events_result)
