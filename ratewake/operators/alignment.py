"""Align releases with the candles of the pairs that contain their currency.

A release matches a pair on its base or quote currency. Exploding each candle by currency turns
that OR condition into an equi-join on currency and hour, which distributes a high-volume currency
across its hours and lets Spark split any remaining skewed partitions.

A *gold row* is a significant calendar event joined to a candle timestamped at the start of its hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.figures import surprise
from ratewake.functions.prices import pair_currencies, price_change, price_range
from ratewake.functions.times import HOUR, is_on_the_hour, period_number
from ratewake.operators.bars import hourly_bars
from ratewake.operators.releases import get_latest_releases, filter_significant_events
from ratewake.schemas import PRICES

JOIN_KEY = ["hour", "currency"]

GOLD_COLUMNS = (
    "event_time",
    "event_name",
    "country",
    "currency",
    "impact",
    "actual",
    "forecast",
    "surprise_factor",
    "pair",
    "candle_open",
    "candle_close",
    "candle_volatility",
    "price_change_label",
)


def with_hour(events: DataFrame) -> DataFrame:
    """Add ``hour``, the index of the UTC hour in which each release falls."""
    return events.withColumn("hour", period_number("datetime_utc", HOUR))


def explode_by_currency(bars: DataFrame) -> DataFrame:
    """Explode each bar into one row per distinct ``currency`` in its pair."""
    return bars.withColumn("currency", F.explode(pair_currencies()))


def prepare_events_for_join(events: DataFrame) -> DataFrame:
    """Filter to significant calendar events and add the ``hour`` join key."""
    return with_hour(filter_significant_events(events))


def prepare_candles_for_join(candles: DataFrame) -> DataFrame:
    """Filter to on-the-hour candles and add the join keys. Prices are not validated."""
    hour = period_number("timestamp", HOUR).alias("hour")
    return explode_by_currency(
        candles.filter(is_on_the_hour("timestamp")).select("pair", hour, *PRICES)
    )


def join_events_to_candles(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Build the gold rows, keeping all event columns and the candle's pair and prices."""
    return (
        prepare_events_for_join(events)
        .join(prepare_candles_for_join(candles), JOIN_KEY)
        .withColumns(_gold_column_mapping())
    )


def gold_features(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the gold rows in the published schema."""
    return join_events_to_candles(events, candles).select(*GOLD_COLUMNS)


def count_candles(candles: DataFrame) -> DataFrame:
    """Count candles per currency and hour, which is the number of gold rows per matching release."""
    return (
        prepare_candles_for_join(candles)
        .groupBy(*JOIN_KEY)
        .agg(F.count("*").alias("n_candles"))
    )


def count_gold_rows(
    events: DataFrame, candles: DataFrame, *group_cols: str
) -> DataFrame:
    """Count gold rows by the event columns ``group_cols``, without materializing the rows."""
    keys = dict.fromkeys([*JOIN_KEY, *group_cols])
    return (
        prepare_events_for_join(events)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_events"))
        .join(count_candles(candles), JOIN_KEY)
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.sum(F.col("n_events") * F.col("n_candles"))).alias(
                "gold_rows"
            )
        )
    )


def align_to_next_candle(
    events: DataFrame, candles: DataFrame, max_wait_hours: int = 72
) -> DataFrame:
    """Join each current significant release to every pair's first hourly bar at or after its hour.

    Each bar is backfilled into the missing hours before it, up to ``max_wait_hours``. This turns
    the as-of join into an equi-join with at most one candidate per pair and hour.
    """
    bar_hour = F.col("bar_hour")
    previous_hour = F.lag(bar_hour).over(Window.partitionBy("pair").orderBy(bar_hour))
    backfilled_bars = (
        hourly_bars(candles)
        .withColumnRenamed("hour", "bar_hour")
        .withColumn(
            "first_hour", F.greatest(previous_hour + 1, bar_hour - max_wait_hours)
        )
        .withColumn("hour", F.explode(F.sequence("first_hour", bar_hour)))
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows and could trigger a broadcast.
    return (
        prepare_events_for_join(get_latest_releases(events))
        .join(explode_by_currency(backfilled_bars).hint("merge"), JOIN_KEY)
        .select(
            "event_id",
            "pair",
            F.col("datetime_utc").alias("event_time"),
            F.col("timestamp").alias("candle_time"),
            (bar_hour - F.col("hour")).cast("int").alias("wait_hours"),
            F.col("open").alias("candle_open"),
            F.col("close").alias("candle_close"),
        )
    )


def _gold_column_mapping() -> dict[str, Column]:
    return {
        "event_time": F.col("datetime_utc"),
        "event_name": F.col("title"),
        "surprise_factor": surprise(),
        "candle_open": F.col("open"),
        "candle_close": F.col("close"),
        "candle_volatility": price_range(),
        "price_change_label": price_change(),
    }
