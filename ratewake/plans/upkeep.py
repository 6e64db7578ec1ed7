"""Incremental table maintenance for corrections and late-arriving data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.jobs import candles, monthly, releases
from ratewake.operators.monthly import MONTHLY_COLUMNS
from ratewake.operators.releases import build_version_history
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake

_LAST_REFRESH = datetime(2026, 1, 1, tzinfo=UTC)


def upsert_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest vendor bars into a stored copy of the candles and return the result."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    candles.seed_candles(lake, inputs.candles)
    candles.upsert_vendor_bars(lake, inputs.vendor_bars)
    return candles.corrected_candles(lake).read()


def merge_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert calendar events into the current releases table, one load year at a time."""
    events = Inputs(spark, data_dir).events
    lake = Lake.scratch(spark)
    load_year = F.year("loaded_at")
    for year in events.select(F.sort_array(F.collect_set(load_year))).first()[0]:
        releases.upsert_releases(lake, events.filter(load_year == year))
    return releases.release_table(lake).read()


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 version history of each release."""
    return build_version_history(Inputs(spark, data_dir).events)


def refresh_monthly_features(
    spark: SparkSession, data_dir: str, last_refresh: datetime = _LAST_REFRESH
) -> DataFrame:
    """Write the monthly features as of ``last_refresh``, then merge in releases loaded since."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    is_new = F.col("loaded_at") >= last_refresh
    monthly.update_monthly_features(
        lake, inputs.events.filter(~is_new), inputs.candles, update=0
    )
    monthly.update_monthly_features(
        lake, inputs.events.filter(is_new), inputs.candles, update=1
    )
    n_new_rows = F.when(F.col("progress")["batch"] == 1, F.col("added_rows")).otherwise(
        0
    )
    features_df = monthly.monthly_table(lake).read()
    return features_df.select(*MONTHLY_COLUMNS, n_new_rows.alias("new_gold_rows"))
