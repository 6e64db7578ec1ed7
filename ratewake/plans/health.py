"""Data quality checks for the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.jobs.candles import quarantined_candles, validate_and_store_candles
from ratewake.operators import calendar_quality, coverage, price_quality
from ratewake.operators.related_pairs import compute_cross_rate_deviations
from ratewake.operators.vendor import get_latest_bars
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake


def diagnose_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event, candle and gold rows, flagging an empty gold view when both inputs have data."""
    inputs = Inputs(spark, data_dir)
    return coverage.count_layers(inputs.events, inputs.candles)


def approx_lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplication of releases, indicators and bars using approximate distinct counts."""
    inputs = Inputs(spark, data_dir)
    return coverage.profile_distinct_counts(inputs.events, inputs.candles)


def event_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why calendar rows do or do not reach the feature view, per currency and month."""
    inputs = Inputs(spark, data_dir)
    return calendar_quality.build_match_funnel(inputs.events, inputs.candles)


def impact_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the significance filter and both impact encodings treat each raw impact label."""
    return calendar_quality.audit_impact_labels(Inputs(spark, data_dir).events)


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country values with no currency mapping, whose releases cannot join to any pair."""
    inputs = Inputs(spark, data_dir)
    return calendar_quality.find_unmapped_countries(inputs.events, inputs.currencies)


def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid candles, quarantine invalid ones with a reason, and return the quarantined rows."""
    lake = Lake.scratch(spark)
    validate_and_store_candles(lake, Inputs(spark, data_dir).candles)
    return quarantined_candles(lake).read()


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading hours with no candle, where releases are dropped from the features."""
    return price_quality.find_gaps(Inputs(spark, data_dir).candles)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that close more than 1% from the median close of their ten neighbours."""
    return price_quality.find_spikes(Inputs(spark, data_dir).candles)


def cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deviations between implied and quoted closes per currency triangle and month."""
    return compute_cross_rate_deviations(Inputs(spark, data_dir).candles)


def stale_price_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pair/year partitions whose candles are missing or differ from the latest vendor bars."""
    inputs = Inputs(spark, data_dir)
    return price_quality.find_stale_partitions(
        get_latest_bars(inputs.vendor_bars), inputs.candles
    )
