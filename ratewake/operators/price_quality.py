"""Data quality checks for stored candles: invalid rows, gaps, spikes and staleness."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewake.functions.prices import has_all_prices, has_positive_prices, is_tradable
from ratewake.functions.times import (
    HOUR,
    WEEK,
    is_on_the_hour,
    period_number,
    format_year,
)
from ratewake.operators.bars import BAR_KEY, TIEBREAK_COLUMNS, filter_valid_candles
from ratewake.operators.rows import with_columns_no_pushdown
from ratewake.operators.series import with_bounded_window_columns
from ratewake.schemas import PRICES
from ratewake.session import broadcast_if_small, checkpoint

# The trading week runs for 120 hours from Sunday 22:00 UTC; this is one such weekly open.
_REFERENCE_WEEK_OPEN = datetime(2023, 1, 1, 22, tzinfo=UTC)
_TRADING_HOURS = 120
_WEEK_HOURS = WEEK // HOUR


def split_valid(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candles into accepted rows and rejected rows with the first applicable ``reason``.

    If a bar has several valid rows, all but the preferred one are rejected as ``repeat``. Only
    these duplicates are ranked, and detecting them shuffles only the keys of the valid rows.
    """
    min_price = F.least(*PRICES)
    max_price = F.greatest(*PRICES)
    rejection_reason = (
        F.when(F.col("timestamp").isNull(), "no_timestamp")
        .when(~is_tradable(F.col("pair")), "bad_pair")
        .when(~has_all_prices(), "missing_price")
        .when(~has_positive_prices(), "not_positive")
        .when((F.col("high") < max_price) | (F.col("low") > min_price), "bad_range")
        .when(~is_on_the_hour("timestamp"), "off_hour")
    )
    checked = candles.withColumn("reason", rejection_reason)
    valid = checked.filter(F.col("reason").isNull())
    join_key = list(BAR_KEY)
    duplicate_keys = broadcast_if_small(
        valid.groupBy(*join_key).count().filter(F.col("count") > 1)
    )
    duplicates = checkpoint(
        _flag_duplicates(valid.join(duplicate_keys, join_key, "left_semi"))
    )
    accepted = valid.join(duplicate_keys, join_key, "left_anti").unionByName(
        duplicates.filter("reason IS NULL")
    )
    return accepted.drop("reason"), checked.unionByName(duplicates).filter(
        "reason IS NOT NULL"
    )


def _flag_duplicates(duplicates: DataFrame) -> DataFrame:
    """Set ``reason`` to ``repeat`` on all but the preferred row of each bar.

    Rows are ranked within their input partition first, and only the top rows are ranked across
    partitions, so a heavily duplicated bar cannot overload one task.
    """
    reason = F.col("reason")
    sort_order = [reason.asc_nulls_first(), *map(F.desc, (*TIEBREAK_COLUMNS, "year"))]
    rank = F.row_number().over(
        Window.partitionBy(*BAR_KEY, "heat").orderBy(*sort_order)
    )
    updated_reason = F.coalesce(reason, F.when(rank > 1, "repeat"))
    return (
        duplicates.withColumn("heat", F.spark_partition_id())
        .withColumn("reason", updated_reason)
        .withColumn("heat", F.when(reason.isNotNull(), F.col("heat")))
        .withColumn("reason", updated_reason)
        .drop("heat")
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find runs of trading hours with no closed candle between two hours that have one.

    Bars are deduplicated first, so the window holds at most one row per trading hour.
    """
    hours = period_number("timestamp", HOUR) - period_number(
        F.lit(_REFERENCE_WEEK_OPEN), HOUR
    )
    hour_of_week = F.pmod(hours, F.lit(_WEEK_HOURS))
    trading_hour = F.floor(hours / _WEEK_HOURS) * _TRADING_HOURS + hour_of_week
    covers_trading_hour = (
        F.col("close").isNotNull()
        & is_on_the_hour("timestamp")
        & (hour_of_week < _TRADING_HOURS)
    )
    pair_window = Window.partitionBy("pair").orderBy("timestamp")
    return (
        candles.filter(covers_trading_hour)
        .select(*BAR_KEY)
        .distinct()
        .select(
            "pair",
            F.lag("timestamp").over(pair_window).alias("last_before"),
            F.col("timestamp").alias("first_after"),
            (trading_hour - F.lag(trading_hour).over(pair_window) - 1).alias(
                "missing_hours"
            ),
        )
        .filter(F.col("missing_hours") > 0)
    )


def find_spikes(
    candles: DataFrame, reach: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Find bars whose close deviates from the median close of the ``reach`` bars on either side."""

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        offsets = [offset for offset in range(-reach, reach + 1) if offset != 0]
        return {
            "neighbours": F.array(
                *[F.lead("close", offset).over(window) for offset in offsets]
            )
        }

    closes = (
        filter_valid_candles(candles)
        .groupBy(*BAR_KEY)
        .agg(F.max("close").alias("close"))
    )
    sorted_closes = F.col("around")
    # Nulls sort first, so the first element is null if any neighbour is missing.
    median = F.when(
        sorted_closes[0].isNotNull(),
        (sorted_closes[reach - 1] + sorted_closes[reach]) / 2,
    )
    windowed = with_bounded_window_columns(
        closes, ["pair"], ["timestamp"], neighbour_columns, before=reach, after=reach
    )
    return (
        with_columns_no_pushdown(windowed, around=F.sort_array("neighbours"))
        .select(*BAR_KEY, "close", median.alias("neighbour_median"))
        .withColumn("deviation", F.col("close") / F.col("neighbour_median") - 1)
        .filter(F.abs("deviation") > tolerance)
    )


def find_stale_partitions(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """Per pair and year, count current vendor ``bars`` that are missing or differ in ``candles``.

    The comparison uses aggregations instead of joins, so large numbers of duplicate or
    conflicting rows are combined before the shuffle.
    """
    tagged_inputs = [
        df.select(*BAR_KEY, *PRICES, F.lit(is_stored).alias("stored"))
        for df, is_stored in ((bars, False), (candles, True))
    ]
    is_quoted = F.col("quoted")
    is_present = F.col("present")
    is_equal = F.col("equal")
    return (
        DataFrame.unionByName(*tagged_inputs)
        .groupBy(*BAR_KEY, *PRICES)
        .agg(
            F.bool_or(~F.col("stored")).alias("quoted"),
            F.bool_or("stored").alias("present"),
        )
        .withColumn("equal", is_quoted & is_present)
        .groupBy(*BAR_KEY)
        .agg(*[F.bool_or(name).alias(name) for name in ("quoted", "present", "equal")])
        .filter(is_quoted)
        .groupBy("pair", format_year("timestamp").alias("year"))
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(~is_present).alias("n_missing"),
            F.count_if(is_present & ~is_equal).alias("n_differing"),
            F.min(F.when(~is_equal, F.col("timestamp"))).alias("first_stale_time"),
        )
        .withColumn("needs_reload", F.col("first_stale_time").isNotNull())
    )
