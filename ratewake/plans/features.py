"""Queries that align releases with candles and build the feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.functions.lookups import encode_impact_level, encode_impact_title
from ratewake.models import trend
from ratewake.models.evaluation import split_holdout
from ratewake.operators import alignment, monthly, reactions, serving
from ratewake.operators.bars import hourly_bars
from ratewake.operators.releases import (
    get_latest_releases,
    get_releases_as_of_month_end,
)
from ratewake.session import checkpoint
from ratewake.sources.catalog import GOLD_VIEW
from ratewake.sources.inputs import Inputs


def gold_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the view joining significant releases to each affected pair's candle."""
    inputs = Inputs(spark, data_dir)
    alignment.gold_features(inputs.events, inputs.candles).createOrReplaceTempView(
        GOLD_VIEW
    )
    return spark.table(GOLD_VIEW)


def training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows, oldest first, with the columns used for training."""
    inputs = Inputs(spark, data_dir)
    return serving.build_training_rows(inputs.events, inputs.candles)


def monthly_macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per pair and month, labelled with the next month's trend."""
    inputs = Inputs(spark, data_dir)
    return monthly.monthly_features(inputs.events, inputs.candles)


def deduplicated_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly features from deduplicated releases and bars, counting all high-impact labels.

    The standard features join every loaded version of a release to every duplicate of a candle,
    and recognize only the short label ``high``. This shows the model inputs without those biases.
    """
    inputs = Inputs(spark, data_dir)
    releases = get_latest_releases(inputs.events)
    bars = hourly_bars(inputs.candles)
    return monthly.monthly_features(releases, bars, encode_impact_level)


def point_in_time_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each month's features using only the release versions loaded by month end.

    Figures are revised long after release. Training on the revisions would introduce look-ahead
    bias and overstate backtest performance.
    """
    inputs = Inputs(spark, data_dir)
    versions = inputs.events.drop("title", "country", "previous", "year", "month")
    totals = monthly.monthly_totals(
        get_releases_as_of_month_end(versions), inputs.candles
    )
    return monthly.build_labelled_features(totals, "n_rows")


def trend_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend model's feature matrix, marking each month for training or inference."""
    features = monthly_macro_features(spark, data_dir)
    is_live = F.col(monthly.TARGET).isNull().alias("is_live")
    raw_inputs = features.select(
        *monthly.MONTH_KEY, is_live, monthly.TARGET, *trend.FEATURES
    )
    return trend.build_input_transformer().transform(raw_inputs).drop(*trend.FEATURES)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled feature matrix 80/20 by position, encoding impact from the long labels."""
    inputs = Inputs(spark, data_dir)
    features = monthly.monthly_features(
        inputs.events, inputs.candles, encode_impact_title
    )
    return split_holdout(checkpoint(features))


def full_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's full price change with the model's trend, which spans only its releases."""
    features = monthly_macro_features(spark, data_dir)
    return monthly.compare_with_full_month(features, Inputs(spark, data_dir).candles)


def hourly_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both currencies' news to one row per pair and hour to avoid double-counting candles."""
    inputs = Inputs(spark, data_dir)
    return reactions.build_hourly_features(inputs.events, inputs.candles)


def align_events_to_next_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join releases to each affected pair's next bar within 72 hours, keeping weekend releases."""
    inputs = Inputs(spark, data_dir)
    return alignment.align_to_next_candle(inputs.events, inputs.candles)
