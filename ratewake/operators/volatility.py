"""Volatility metrics: trailing windows, EWMA, weekly seasonality and quantiles."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewake.functions.prices import to_basis_points, price_change, price_range
from ratewake.functions.times import (
    CALENDAR_TIMEZONE,
    DAY,
    micros_since_period_start,
    period_number,
)
from ratewake.operators.bars import (
    BAR_KEY,
    clean_bars,
    hourly_bars,
    filter_valid_candles,
)
from ratewake.operators.crowds import find_skew_boundaries, with_split_index
from ratewake.operators.series import with_bounded_window_columns, with_ewma
from ratewake.session import broadcast_if_small

_PERIOD_KEY = ["pair", "period"]
_MEASURE_AGGREGATES = {"n": F.sum, "squares": F.sum, "high": F.max, "low": F.min}


def trailing_volatility(candles: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Compute realized volatility and price range over the trailing ``span`` ending at each bar.

    A sliding window frame is quadratic in the number of bars per span. Instead, time is bucketed
    into periods of length ``span``, so a bar's window is a prefix of its own period plus a suffix
    of the previous one. Both are running aggregates, which keeps the cost linear at any bar
    density. Skewed periods are divided into splits that exchange only their partial aggregates.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_close": F.lag("close").over(window)}

    bars = with_bounded_window_columns(
        clean_bars(candles), ["pair"], ["timestamp"], build_lag_columns, before=1
    )
    returns = bars.select(
        *BAR_KEY,
        "high",
        "low",
        F.log(F.col("close") / F.col("previous_close")).alias("log_return"),
    )
    boundaries = find_skew_boundaries(
        _replicate_to_next_period(filter_valid_candles(candles), span),
        _PERIOD_KEY,
        "offset",
    )
    split_bars = with_split_index(
        _replicate_to_next_period(returns, span), boundaries, "offset", "part"
    )
    is_replica = F.col("carried")
    offset = F.col("offset")

    def build_running_aggregate(condition: Column, *sort_cols: Column) -> Column:
        split_window = Window.partitionBy(*_PERIOD_KEY, "part").orderBy(*sort_cols)
        return _aggregate_measures(
            _bar_measures(condition),
            split_window.rowsBetween(Window.unboundedPreceding, 0),
        )

    aggregated = (
        split_bars.withColumn(
            "old", build_running_aggregate(is_replica, offset.desc(), is_replica.asc())
        )
        .filter(~is_replica)
        .withColumn("own", build_running_aggregate(F.lit(True), offset.asc()))
    )
    partial_cols = ["old", "own"]
    if boundaries is not None:
        aggregated = aggregated.join(
            _aggregate_other_splits(split_bars, boundaries),
            [*_PERIOD_KEY, "part"],
            "left",
        )
        partial_cols += ["old_elsewhere", "own_elsewhere"]
    counts, squares, highs, lows = (
        [F.col(col_name)[name] for col_name in partial_cols]
        for name in _MEASURE_AGGREGATES
    )
    volatility = F.when(
        F.coalesce(*squares).isNotNull(), F.sqrt(sum(map(F.zeroifnull, squares)))
    )
    return aggregated.select(
        *BAR_KEY,
        "log_return",
        sum(map(F.zeroifnull, counts)).alias("n_bars"),
        volatility.alias("realized_volatility"),
        (F.greatest(*highs) - F.least(*lows)).alias("range"),
    )


def _replicate_to_next_period(bars: DataFrame, span: timedelta) -> DataFrame:
    """Emit each bar in its ``period`` and a ``carried`` replica in the next, at the same ``offset``."""
    return bars.select(
        "*",
        micros_since_period_start("timestamp", span).alias("offset"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("carried"),
    ).withColumn(
        "period", period_number("timestamp", span) + F.col("carried").cast("int")
    )


def _bar_measures(condition: Column) -> Column:
    """Build a struct of a bar's aggregation inputs, with null fields unless ``condition`` holds."""
    values = (F.lit(1), F.col("log_return") ** 2, F.col("high"), F.col("low"))
    return F.struct(
        *(
            F.when(condition, v).alias(name)
            for name, v in zip(_MEASURE_AGGREGATES, values)
        )
    )


def _aggregate_measures(measures: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate the ``measures`` struct over a group, or over ``window`` if given."""
    aggregates = {
        name: agg_func(measures[name]) for name, agg_func in _MEASURE_AGGREGATES.items()
    }
    return F.struct(
        *(
            (expr.over(window) if window else expr).alias(name)
            for name, expr in aggregates.items()
        )
    )


def _aggregate_other_splits(split_bars: DataFrame, boundaries: DataFrame) -> DataFrame:
    """For each split of a skewed period, aggregate the other splits' contributions to its windows."""
    is_replica = F.col("carried")
    period_window = Window.partitionBy(*_PERIOD_KEY)
    later_splits_window, earlier_splits_window = (
        period_window.orderBy(sort_col).rowsBetween(Window.unboundedPreceding, -1)
        for sort_col in (F.desc("part"), F.asc("part"))
    )
    return broadcast_if_small(
        split_bars.join(boundaries, _PERIOD_KEY, "left_semi")
        .groupBy(*_PERIOD_KEY, "part")
        .agg(
            _aggregate_measures(_bar_measures(is_replica)).alias("old"),
            _aggregate_measures(_bar_measures(~is_replica)).alias("own"),
        )
        .select(
            *_PERIOD_KEY,
            "part",
            _aggregate_measures(F.col("old"), later_splits_window).alias(
                "old_elsewhere"
            ),
            _aggregate_measures(F.col("own"), earlier_splits_window).alias(
                "own_elsewhere"
            ),
        )
    )


def smooth_volatility(candles: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute each bar's EWMA volatility, using the previous bar's value as its forecast."""
    returns = clean_bars(candles).select(
        *BAR_KEY, F.log(F.col("close") / F.col("open")).alias("log_return")
    )
    return with_ewma(
        returns, ["pair"], "timestamp", F.col("log_return") ** 2, decay
    ).select(
        *returns.columns,
        F.sqrt("smoothed").alias("volatility"),
        F.sqrt("previous_smoothed").alias("forecast_volatility"),
    )


def compute_weekly_profile(
    candles: DataFrame, timezone: str = CALENDAR_TIMEZONE
) -> DataFrame:
    """Aggregate each pair's hourly price range by local weekday (1 is Monday) and hour.

    Each group has about one bar per week of history, so the exact median is cheap.
    """
    local_ts = F.from_utc_timestamp("timestamp", timezone)
    bar_range = to_basis_points(price_range())
    return (
        hourly_bars(candles)
        .groupBy(
            "pair",
            (F.weekday(local_ts) + 1).alias("weekday"),
            F.hour(local_ts).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("n_bars"),
            F.avg(bar_range).alias("mean_range_bp"),
            F.median(bar_range).alias("median_range_bp"),
            F.max(bar_range).alias("max_range_bp"),
        )
    )


def compute_move_quantiles(
    candles: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of each pair's raw ranges and moves, with rank error ``1 / accuracy``."""

    def summarize(value: Column) -> Column:
        probabilities = [percentile / 100 for percentile in percentiles]
        estimates = F.percentile_approx(value, probabilities, accuracy)
        return F.struct(F.count(value).alias("n_values"), estimates.alias("estimates"))

    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "summary.estimates")
    return (
        candles.groupBy("pair")
        .agg(
            summarize(price_range()).alias("range"),
            summarize(price_change()).alias("move"),
        )
        .unpivot("pair", ["range", "move"], "measure", "summary")
        .select("*", F.explode(percentile_map).alias("percent", "estimate"))
        .select("pair", "measure", "percent", "summary.n_values", "estimate")
    )
