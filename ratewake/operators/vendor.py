"""Convert raw quotes from the market-data vendor into standardized bars."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.prices import has_positive_prices
from ratewake.functions.times import format_year
from ratewake.operators.bars import BAR_KEY, ohlc_aggregates
from ratewake.operators.rows import first_per_key
from ratewake.schemas import PRICES
from ratewake.settings import Coverage

_SYMBOL_PATTERN = r"^[A-Z]{6}=X\z"


def standardize_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Drop quotes with a null time or malformed symbol, and derive ``pair`` and ``timestamp``."""
    return raw_quotes.filter(
        F.col("datetime").isNotNull() & F.col("symbol").rlike(_SYMBOL_PATTERN)
    ).select(
        F.substring("symbol", 1, 6).alias("pair"),
        F.col("datetime").alias("timestamp"),
        *PRICES,
        "volume",
        "fetched_at",
        "quote_id",
    )


def deduplicate_quotes(standardized: DataFrame) -> DataFrame:
    """Keep the most recently fetched quote per bar, since later fetches correct earlier ones."""
    return first_per_key(
        standardized, BAR_KEY, [F.desc("fetched_at"), F.desc("quote_id")]
    )


def get_latest_bars(raw_quotes: DataFrame) -> DataFrame:
    """Return the latest version of each vendor bar, with the bar's UTC ``year``."""
    return deduplicate_quotes(standardize_quotes(raw_quotes)).select(
        "pair", format_year("timestamp").alias("year"), "timestamp", *PRICES, "volume"
    )


def filter_bars_by_coverage(
    bars: DataFrame, coverage: Coverage, *, include_last_day: bool = False
) -> DataFrame:
    """Filter bars to the years and pairs in ``coverage``.

    Yearly vendor requests end before December 31; set ``include_last_day`` to keep that day.
    """
    start = datetime(coverage.start.year, 1, 1, tzinfo=UTC)
    end_exclusive = datetime(coverage.end.year + 1, 1, 1, tzinfo=UTC)
    filtered = bars.filter(
        (F.col("timestamp") >= start) & (F.col("timestamp") < end_exclusive)
    )
    if coverage.pairs is not None:
        filtered = filtered.filter(F.col("pair").isin(list(coverage.pairs)))
    if include_last_day:
        return filtered
    return filtered.filter(
        (F.month("timestamp") < 12) | (F.dayofmonth("timestamp") < 31)
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars whose OHLC prices are all positive into one candle per pair and UTC day."""
    return (
        bars.filter(has_positive_prices())
        .groupBy("pair", F.to_date("timestamp").alias("day"))
        .agg(
            *ohlc_aggregates("timestamp"),
            F.zeroifnull(F.sum("volume")).alias("volume"),
            F.count("*").alias("n_bars"),
        )
    )


def check_quote_quality(raw_quotes: DataFrame) -> DataFrame:
    """Return each quote's fetch date, delay in microseconds and a missing or invalid price flag."""
    return raw_quotes.select(
        "quote_id",
        "symbol",
        F.to_date("fetched_at").alias("fetch_day"),
        (F.unix_micros("fetched_at") - F.unix_micros("datetime")).alias("delay"),
        (~has_positive_prices()).alias("unpriced"),
    )


def aggregate_daily_health(
    checks: DataFrame, late_threshold: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Count missing timestamps, invalid prices and late arrivals per symbol and fetch date."""
    delay_seconds = F.col("delay") / 1e6
    return checks.groupBy("symbol", "fetch_day").agg(
        F.count("*").alias("n_quotes"),
        F.count_if(delay_seconds.isNull()).alias("n_untimed"),
        F.count_if("unpriced").alias("n_bad_prices"),
        F.count_if(delay_seconds > late_threshold.total_seconds()).alias("n_late"),
        F.floor(F.max(delay_seconds)).alias("max_delay_seconds"),
    )
