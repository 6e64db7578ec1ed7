"""Monthly features per pair and the target label for the trend model.

Gold rows are never materialized. Releases are pre-aggregated by currency and hour, so the join
returns at most two rows per candle regardless of how many releases share its hour. The resulting
*totals* are mergeable partial aggregates, so stored months can be updated incrementally.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.figures import surprise
from ratewake.functions.lookups import HIGH, encode_impact
from ratewake.functions.prices import price_change, same_direction
from ratewake.functions.times import format_month
from ratewake.operators.alignment import (
    JOIN_KEY,
    prepare_candles_for_join,
    prepare_events_for_join,
)
from ratewake.operators.bars import compute_period_open_close
from ratewake.schemas import DOUBLE, TIMESTAMP, LONG, STRING, build_schema
from ratewake.session import broadcast_if_small

MONTH_KEY = ["pair", "year_month"]
TARGET = "target_next_month_trend"

MONTHLY_COLUMNS = (
    *MONTH_KEY,
    "total_surprise",
    "avg_surprise",
    "high_impact_count",
    "first_open",
    "last_close",
    "total_move",
    "this_month_trend",
    TARGET,
)

_SUM_COLUMNS = {
    "n_rows": LONG,
    "n_surprises": LONG,
    "total_surprise": DOUBLE,
    "high_impact_count": LONG,
    "total_move": DOUBLE,
}
_TIMESTAMPED_PRICE_SCHEMA = build_schema(time=TIMESTAMP, price=DOUBLE)
TOTALS_SCHEMA = build_schema(
    pair=STRING,
    year_month=STRING,
    **_SUM_COLUMNS,
    opening=_TIMESTAMPED_PRICE_SCHEMA,
    closing=_TIMESTAMPED_PRICE_SCHEMA,
)

ImpactEncoder = Callable[[Column], Column]


def monthly_features(
    events: DataFrame, candles: DataFrame, encode: ImpactEncoder = encode_impact
) -> DataFrame:
    """Build one labelled feature row for each pair and UTC month that has gold rows.

    ``encode`` determines which impact labels count towards ``high_impact_count``.
    """
    return build_labelled_features(monthly_totals(events, candles, encode))


def build_labelled_features(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive features and a label from totals; select ``MONTHLY_COLUMNS`` and ``extra_columns``."""
    return with_target(with_features(totals)).select(*MONTHLY_COLUMNS, *extra_columns)


def monthly_totals(
    events: DataFrame, candles: DataFrame, encode: ImpactEncoder = encode_impact
) -> DataFrame:
    """Compute the sums and the first and last prices of gold rows per pair and month."""
    hourly_totals = (
        prepare_events_for_join(events)
        .groupBy(*JOIN_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(surprise()).alias("n_surprises"),
            F.sum(surprise()).alias("total_surprise"),
            F.count_if(encode(F.col("impact")) == HIGH).alias("high_impact_count"),
            F.min("datetime_utc").alias("first_time"),
            F.max("datetime_utc").alias("last_time"),
        )
        .withColumn("year_month", format_month("first_time"))
    )
    joined = (
        prepare_candles_for_join(candles)
        .join(broadcast_if_small(hourly_totals), JOIN_KEY)
        .withColumns(
            {
                "total_move": F.col("n_rows") * price_change(),
                "opening": _timestamped_price("first_time", "open"),
                "closing": _timestamped_price("last_time", "close"),
            }
        )
    )
    return merge_totals(joined)


def merge_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial totals by pair and month, also computing any ``extra_aggs``."""
    return totals.groupBy(*MONTH_KEY).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS],
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        *extra_aggs,
    )


def with_features(totals: DataFrame) -> DataFrame:
    """Add the mean surprise and the trend from the month's first release to its last."""
    return totals.withColumns(
        {
            "avg_surprise": F.try_divide("total_surprise", "n_surprises"),
            "first_open": F.col("opening.price"),
            "last_close": F.col("closing.price"),
            "this_month_trend": F.col("closing.price") - F.col("opening.price"),
        }
    )


def next_month_value(column: str) -> Column:
    """Return ``column`` from the pair's next available month, skipping missing months."""
    return F.lead(column).over(Window.partitionBy("pair").orderBy("year_month"))


def with_target(features: DataFrame) -> DataFrame:
    """Label each month with the next month's trend."""
    return features.withColumn(TARGET, next_month_value("this_month_trend"))


def compare_with_full_month(monthly: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare each full month's price change with the trend from its first to last release."""
    full_trends = compute_period_open_close(
        candles, F.trunc("timestamp", "month").alias("month")
    ).select(
        "pair",
        format_month("month").alias("year_month"),
        F.col("open").alias("month_open"),
        F.col("close").alias("month_close"),
        price_change().alias("full_trend"),
    )
    event_trends = monthly.select(
        *MONTH_KEY, F.col("this_month_trend").alias("event_trend")
    )
    return full_trends.join(event_trends, MONTH_KEY, "left").withColumn(
        "same_direction", same_direction(F.col("full_trend"), F.col("event_trend"))
    )


def _timestamped_price(time_col: str, price_col: str) -> Column:
    """Return a struct that sorts by time and then price, or null if the price is null."""
    price_struct = F.struct(
        F.col(time_col).alias("time"), F.col(price_col).alias("price")
    )
    return F.when(F.col(price_col).isNotNull(), price_struct)
