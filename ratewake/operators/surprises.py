"""Calendar-only analyses that compare releases with forecasts and with earlier releases.

Each function expects the latest version of every release, as returned by ``get_latest_releases``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewake.functions.figures import EPSILON, surprise, surprise_sign
from ratewake.functions.lookups import (
    UNKNOWN_CURRENCY,
    encode_impact_level,
    impact_level,
    is_significant,
)
from ratewake.functions.times import HOUR, period_number
from ratewake.operators.releases import INDICATOR_KEY
from ratewake.operators.series import with_bounded_window_columns, with_expanding_stddev
from ratewake.schemas import FIGURES


def standardize_surprises(releases: DataFrame, min_history: int = 6) -> DataFrame:
    """Scale each surprise by the standard deviation of its indicator's strictly earlier surprises."""
    surprises = releases.select(
        "event_id", *INDICATOR_KEY, "datetime_utc", surprise().alias("surprise")
    ).dropna(subset="surprise")
    stddev = F.when(F.col("n_earlier") >= min_history, F.col("earlier_stddev"))
    return with_expanding_stddev(
        surprises, INDICATOR_KEY, "datetime_utc", "surprise"
    ).select(
        *surprises.columns,
        F.col("n_earlier").alias("n_history"),
        stddev.alias("history_stddev"),
        F.when(stddev >= EPSILON, F.col("surprise") / stddev).alias("z_score"),
    )


def surprise_index(releases: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute a rolling weighted mean of significant releases' surprise signs per currency and day.

    High impact has twice the weight of medium. The window covers the last ``window_days`` days,
    with one row per day.
    """
    weight = encode_impact_level(F.col("impact"))
    measures = {
        "n": F.count("*"),
        "weight": F.sum(weight),
        "net": F.sum(weight * surprise_sign()),
    }
    daily_totals = (
        _filter_known_currencies(releases)
        .filter(surprise().isNotNull() & is_significant(F.col("impact")))
        .groupBy("currency", F.to_date("datetime_utc").alias("release_day"))
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )
    currency_window = Window.partitionBy("currency").orderBy("release_day")
    fill_end_day = F.coalesce(
        F.date_sub(F.lead("release_day").over(currency_window), 1), "release_day"
    )
    gap_filled = daily_totals.withColumn("until", fill_end_day).withColumn(
        "day", F.explode(F.sequence("release_day", "until"))
    )
    rolling_window = (
        Window.partitionBy("currency").orderBy("day").rowsBetween(1 - window_days, 0)
    )
    is_release_day = F.col("day") == F.col("release_day")
    rolling_sums = {
        name: F.sum(F.when(is_release_day, F.col(name))).over(rolling_window)
        for name in measures
    }
    return gap_filled.select(
        "currency",
        "day",
        F.zeroifnull(rolling_sums["n"]).alias("n_releases"),
        (rolling_sums["net"] / rolling_sums["weight"]).alias("surprise_index"),
    )


def score_consensus(releases: DataFrame) -> DataFrame:
    """Compute consensus bias and MAE per indicator, with ``previous`` as a naive baseline."""
    return (
        releases.dropna(subset=list(FIGURES))
        .groupBy(*INDICATOR_KEY)
        .agg(
            F.count("*").alias("n_releases"),
            F.count_if(surprise() > 0).alias("n_beats"),
            F.count_if(surprise() == 0).alias("n_inline"),
            F.count_if(surprise() < 0).alias("n_misses"),
            F.avg(surprise()).alias("bias"),
            F.avg(F.abs(surprise())).alias("mae"),
            F.avg(F.abs(F.col("actual") - F.col("previous"))).alias("naive_mae"),
        )
    )


def find_restatements(releases: DataFrame) -> DataFrame:
    """Find releases whose ``previous`` differs from the ``actual`` of the indicator's prior release."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"prior_{name}": F.lag(name).over(window) for name in ("event_id", "actual")
        }

    valid_releases = (
        _filter_known_currencies(releases)
        .filter(F.col("title") != "")
        .select("event_id", *INDICATOR_KEY, "datetime_utc", "actual", "previous")
    )
    sort_cols = ["datetime_utc", "event_id"]
    return (
        with_bounded_window_columns(
            valid_releases,
            INDICATOR_KEY,
            sort_cols,
            build_lag_columns,
            before=1,
            slice_length=None,
        )
        .withColumn("restated_actual", F.col("previous"))
        .withColumn("revision", F.col("previous") - F.col("prior_actual"))
        .filter(F.abs("revision") > EPSILON)
        .drop("actual", "previous")
    )


def cluster_releases(releases: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each currency's significant releases, splitting at gaps longer than ``max_gap``.

    Releases in the same period of length ``max_gap`` always belong to the same cluster, so they
    are pre-aggregated and the window processes at most one row per period.
    """
    period_totals = (
        _filter_known_currencies(releases)
        .filter(is_significant(F.col("impact")))
        .groupBy("currency", period_number("datetime_utc", max_gap))
        .agg(
            F.min("datetime_utc").alias("start_time"),
            F.max("datetime_utc").alias("end_time"),
            F.count("*").alias("n_releases"),
            F.count_if(impact_level(F.col("impact")) == "high").alias("n_high"),
            F.zeroifnull(F.sum(surprise_sign())).alias("net_beats"),
        )
    )
    currency_window = Window.partitionBy("currency").orderBy("start_time")
    is_new_cluster = F.col("start_time") > F.lag("end_time").over(
        currency_window
    ) + F.lit(max_gap)
    return (
        period_totals.withColumn("after_pause", is_new_cluster)
        .withColumn("cluster", F.count_if("after_pause").over(currency_window))
        .groupBy("currency", "cluster")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *[
                F.sum(name).alias(name)
                for name in ("n_releases", "n_high", "net_beats")
            ],
        )
        .drop("cluster")
    )


def _filter_known_currencies(releases: DataFrame) -> DataFrame:
    return releases.filter(F.col("currency") != UNKNOWN_CURRENCY)
