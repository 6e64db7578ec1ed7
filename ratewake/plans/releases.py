"""Economic release analyses: surprises and the price reactions to them."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators import reactions, surprises
from ratewake.operators.releases import get_latest_releases
from ratewake.sources.inputs import Inputs


def standardized_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each surprise against its indicator's history to make units comparable."""
    return surprises.standardize_surprises(_load_latest_releases(spark, data_dir))


def currency_surprise_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index of each currency's beats and misses over a trailing 90-day window."""
    return surprises.surprise_index(_load_latest_releases(spark, data_dir))


def consensus_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consensus bias and error per indicator, with the previous value as a baseline."""
    return surprises.score_consensus(_load_latest_releases(spark, data_dir))


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases that restate their indicator's previous value."""
    return surprises.find_restatements(_load_latest_releases(spark, data_dir))


def news_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each currency's releases that are at most an hour apart, as their effects overlap."""
    return surprises.cluster_releases(_load_latest_releases(spark, data_dir))


def surprise_move_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator's surprise with each pair's price move in the release hour."""
    inputs = Inputs(spark, data_dir)
    return reactions.correlate_surprise_with_move(inputs.events, inputs.candles)


def top_market_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten indicators per pair by mean absolute price move in the release hour."""
    inputs = Inputs(spark, data_dir)
    return reactions.rank_market_movers(inputs.events, inputs.candles)


def reaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price reactions by currency, impact and year, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return reactions.roll_up_reactions(inputs.events, inputs.candles)


def event_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average returns by currency and outcome, from three hours before a release to six after."""
    inputs = Inputs(spark, data_dir)
    return reactions.compute_event_window_returns(inputs.events, inputs.candles)


def news_versus_quiet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's range in hours with high-impact news, medium-impact news or neither."""
    inputs = Inputs(spark, data_dir)
    return reactions.compare_news_and_quiet_hours(inputs.events, inputs.candles)


def _load_latest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_releases(Inputs(spark, data_dir).events)
