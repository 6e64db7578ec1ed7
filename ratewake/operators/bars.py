"""Validate and deduplicate stored candles into bars, and resample them to longer periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.functions.prices import has_positive_prices, price_range
from ratewake.functions.times import HOUR, is_on_the_hour, period_number
from ratewake.operators.rows import first_per_key
from ratewake.schemas import PRICES

BAR_KEY = ("pair", "timestamp")

# Deduplication keeps the row with the highest values in these columns, compared in this order.
TIEBREAK_COLUMNS = ("close", "open", "high", "low")


def filter_valid_candles(candles: DataFrame) -> DataFrame:
    """Keep rows with a pair, a timestamp and four positive prices. Does not deduplicate."""
    is_valid = (
        F.col("pair").isNotNull()
        & F.col("timestamp").isNotNull()
        & has_positive_prices()
    )
    return candles.filter(is_valid).select(*BAR_KEY, *PRICES)


def clean_bars(candles: DataFrame) -> DataFrame:
    """Deduplicate valid candles to one row per pair and timestamp."""
    return first_per_key(
        filter_valid_candles(candles), BAR_KEY, [F.desc(c) for c in TIEBREAK_COLUMNS]
    )


def hourly_bars(candles: DataFrame) -> DataFrame:
    """Return the clean bars timestamped on the hour, with a numeric ``hour`` index.

    A pair has at most 8,784 hourly bars per year regardless of its input row count, so a
    window over one pair's hourly bars is bounded.
    """
    bars = clean_bars(candles.filter(is_on_the_hour("timestamp")))
    return bars.withColumn("hour", period_number("timestamp", HOUR))


def compute_period_open_close(candles: DataFrame, period: Column) -> DataFrame:
    """Return the first ``open`` and last ``close`` of the clean bars per pair and named ``period``.

    Duplicates are resolved inside the aggregation, so only one row per pair and period is shuffled.
    """
    first_open = F.min_by(
        "open", F.struct("timestamp", -F.col("close"), -F.col("open"))
    )
    last_close = F.max(F.struct("timestamp", "close"))["close"]
    return (
        filter_valid_candles(candles)
        .groupBy("pair", period)
        .agg(first_open.alias("open"), last_close.alias("close"))
    )


def ohlc_aggregates(order_col: str) -> list[Column]:
    """Return OHLC aggregates that roll up bars. ``order_col`` must be unique within each group."""
    return [
        F.min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_col).alias("close"),
    ]


def resample(candles: DataFrame) -> DataFrame:
    """Return daily candles and their weekly (starting Monday) and monthly roll-ups."""
    daily_bars = (
        clean_bars(candles)
        .groupBy("pair", F.to_date("timestamp").alias("day"))
        .agg(*ohlc_aggregates("timestamp"), F.count("*").alias("n_bars"))
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(timeframe).alias("timeframe"), start.alias("period_start"))
        for timeframe, start in period_starts.items()
    ]
    keys = ("pair", "timeframe", "period_start")
    return (
        daily_bars.select("*", F.inline(F.array(*periods)))
        .groupBy(*keys)
        .agg(*ohlc_aggregates("day"), F.sum("n_bars").alias("n_bars"))
        .select(*keys, *PRICES, price_range().alias("candle_volatility"), "n_bars")
    )
