"""Analyses of price reactions to economic releases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.figures import EPSILON, surprise_sign
from ratewake.functions.lookups import (
    HIGH,
    MEDIUM,
    encode_impact_level,
    impact_level,
    is_significant,
    map_lookup,
)
from ratewake.functions.prices import (
    BASIS_POINTS,
    currency_side,
    to_basis_points,
    pair_currencies,
    split_currency_pair,
    price_change,
    price_range,
)
from ratewake.operators.alignment import (
    JOIN_KEY,
    join_events_to_candles,
    prepare_candles_for_join,
    prepare_events_for_join,
    with_hour,
)
from ratewake.operators.bars import hourly_bars
from ratewake.operators.crowds import estimate_num_partitions
from ratewake.operators.releases import INDICATOR_KEY, get_latest_releases
from ratewake.operators.rows import top_n_per_key
from ratewake.session import broadcast_if_small

# Larger buckets duplicate fewer bars at their boundaries; smaller ones increase parallelism.
TIME_BUCKET_HOURS = 72

_OUTCOMES = {1: "beat", 0: "inline", -1: "miss"}
_NEWS_LEVELS = {HIGH: "high", MEDIUM: "medium"}


def correlate_surprise_with_move(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute the correlation and slope of the hourly move on the surprise per pair and indicator.

    Both are null when either variable is nearly constant.
    """
    x, y = "surprise_factor", "price_change_label"
    has_variance = (F.max(x) - F.min(x) >= EPSILON) & (F.max(y) - F.min(y) >= EPSILON)
    covariance = F.covar_pop(x, y)
    return (
        join_events_to_candles(events, candles)
        .filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy("pair", *INDICATOR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.when(
                has_variance, covariance / F.sqrt(F.var_pop(x) * F.var_pop(y))
            ).alias("correlation"),
            F.when(has_variance, covariance / F.var_pop(x)).alias("slope"),
        )
    )


def rank_market_movers(
    events: DataFrame, candles: DataFrame, top_n: int = 10, min_rows: int = 6
) -> DataFrame:
    """Return each pair's ``top_n`` indicators by mean absolute move in their release hours."""
    indicator_stats = (
        join_events_to_candles(events, _filter_positive_prices(candles))
        .groupBy("pair", *INDICATOR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(_absolute_move()).alias("mean_move_bp"),
            F.max(_absolute_move()).alias("max_move_bp"),
        )
        .filter(F.col("n_rows") >= min_rows)
    )
    sort_order = [F.round("mean_move_bp", 6).desc(), *INDICATOR_KEY]
    return top_n_per_key(indicator_stats, ["pair"], sort_order, top_n).select(
        "pair", "rank", *INDICATOR_KEY, "n_rows", "mean_move_bp", "max_move_bp"
    )


def roll_up_reactions(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Roll up reactions by currency, impact level and year, with subtotals and a grand total.

    Distinct releases are counted from the events and distinct pairs from the candles, each joined
    to an hourly aggregate of the other side, so the row-level gold table is never materialized.
    """
    group_cols = ["currency", "impact_level", "event_year"]
    releases = prepare_events_for_join(events).withColumns(
        {
            "impact_level": impact_level(F.col("impact")),
            "event_year": F.year("datetime_utc"),
        }
    )
    bars = prepare_candles_for_join(_filter_positive_prices(candles))
    depth = sum(1 - F.grouping(name) for name in group_cols).cast("int").alias("depth")
    weight = F.col("count")
    move_stats = (
        bars.join(
            broadcast_if_small(releases.groupBy(*group_cols, "hour").count()), JOIN_KEY
        )
        .groupBy(*group_cols, "pair")
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * _absolute_move()).alias("moved"),
            F.sum(F.when(price_change() > 0, weight).otherwise(0)).alias("n_up"),
        )
        .rollup(*group_cols)
        .agg(
            depth,
            F.sum("n").alias("n_rows"),
            F.count_distinct("pair").alias("n_pairs"),
            (F.sum("moved") / F.sum("n")).alias("mean_move_bp"),
            (F.sum("n_up") / F.sum("n")).alias("up_share"),
        )
    )
    release_counts = (
        releases.join(broadcast_if_small(bars.select(*JOIN_KEY).distinct()), JOIN_KEY)
        .rollup(*group_cols)
        .agg(F.count_distinct("event_id").alias("n_releases"))
        .select(F.struct(*group_cols).alias("group"), "n_releases")
    )
    return (
        move_stats.withColumn("group", F.struct(*group_cols))
        .join(release_counts, "group")
        .select(
            "depth",
            *group_cols,
            "n_rows",
            "n_releases",
            "n_pairs",
            "mean_move_bp",
            "up_share",
        )
    )


def compute_event_window_returns(
    events: DataFrame, candles: DataFrame, hours_before: int = 3, hours_after: int = 6
) -> DataFrame:
    """Compute each currency's mean log return from the release hour's open to surrounding closes.

    Returns are in basis points and signed so that a stronger currency is positive.
    """
    news = (
        prepare_events_for_join(get_latest_releases(events))
        .dropna(subset="forecast")
        .groupBy(*JOIN_KEY, surprise_sign().alias("sign"))
        .count()
    )
    weight = F.col("count")
    return (
        _collect_news_and_return_paths(
            news, hourly_bars(candles), range(-hours_before, hours_after + 1)
        )
        .select("currency", "path", F.explode("releases").alias("sign", "count"))
        .filter(weight > 0)
        .select("currency", "sign", "count", F.inline("path"))
        .filter(F.col("n_pairs") > 0)
        .groupBy("currency", "sign", "offset_hours")
        .agg(
            F.sum(weight * F.col("n_pairs")).alias("n_returns"),
            F.sum(weight * BASIS_POINTS * F.col("summed_return")).alias("total"),
        )
        .select(
            "currency",
            map_lookup(F.col("sign"), _OUTCOMES).alias("outcome"),
            "offset_hours",
            "n_returns",
            (F.col("total") / F.col("n_returns")).alias("mean_return_bp"),
        )
    )


def _collect_news_and_return_paths(
    news: DataFrame, bars: DataFrame, offsets: range
) -> DataFrame:
    """Per currency and hour, collect ``releases`` by sign and the ``path`` of its pairs' returns.

    News and bars are partitioned together by time bucket, with boundary bars replicated into
    adjacent buckets. Bars are therefore shuffled before their neighbouring closes are attached,
    and no join is needed regardless of news volume.
    """

    def bucket_at(offset: int) -> Column:
        return F.floor((F.col("hour") - offset) / TIME_BUCKET_HOURS)

    def aggregate_returns(offset: int) -> Column:
        log_return = F.log(F.col(f"close_{offset}") / F.col("open"))
        return F.struct(
            F.lit(offset).alias("offset_hours"),
            F.count(f"close_{offset}").alias("n_pairs"),
            F.sum(F.col("side") * log_return).alias("summed_return"),
        )

    target_buckets = F.sequence(
        bucket_at(max([0, *offsets])), bucket_at(min([0, *offsets]))
    )
    # Bars have no currency yet and news rows have no pair, so they never share a window partition.
    bucket_window = Window.partitionBy("stretch", "pair", "currency").orderBy("hour")
    closes = {
        f"close_{n}": F.first("close").over(bucket_window.rangeBetween(n, n))
        for n in offsets
    }
    currencies = F.when(F.col("pair").isNull(), F.array("currency")).otherwise(
        pair_currencies()
    )
    release_counts = [
        F.sum(F.when(F.col("sign") == sign, F.col("count"))) for sign in _OUTCOMES
    ]
    return (
        bars.select(
            "pair", "hour", "open", "close", F.explode(target_buckets).alias("stretch")
        )
        .unionByName(news.withColumn("stretch", bucket_at(0)), allowMissingColumns=True)
        .repartition(estimate_num_partitions(bars, ["pair"], "timestamp"), "stretch")
        .withColumns(closes)
        .filter(F.col("stretch") == bucket_at(0))
        .withColumn("currency", F.explode(currencies))
        .withColumn("side", currency_side())
        .groupBy("stretch", *JOIN_KEY)
        .agg(
            F.map_from_arrays(F.lit(list(_OUTCOMES)), F.array(*release_counts)).alias(
                "releases"
            ),
            F.array(*map(aggregate_returns, offsets)).alias("path"),
        )
    )


def with_leg_news(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Join ``news``, unique per currency and hour, to hourly bars as ``base`` and ``quote``.

    Each is a struct of the news columns, null where that currency has no row for the hour.
    """
    news_struct = F.struct(*news.drop(*JOIN_KEY).columns).alias("news")
    news_lookup = broadcast_if_small(news.select(*JOIN_KEY, news_struct))
    for name, leg in zip(("base", "quote"), split_currency_pair()):
        joined = bars.withColumn("currency", leg).join(news_lookup, JOIN_KEY, "left")
        bars = joined.withColumnRenamed("news", name)
    return bars.drop("currency")


def count_scheduled_news(events: DataFrame) -> DataFrame:
    """Count high- and medium-impact releases per currency and hour, with or without figures."""
    impact_code = encode_impact_level(F.col("impact"))
    return (
        with_hour(get_latest_releases(events).filter(is_significant(F.col("impact"))))
        .groupBy(*JOIN_KEY)
        .agg(
            F.count_if(impact_code == HIGH).alias("n_high"),
            F.count_if(impact_code == MEDIUM).alias("n_medium"),
        )
    )


def with_scheduled_news(bars: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``n_high`` and ``n_medium`` release counts across both currencies to hourly bars."""
    base, quote = split_currency_pair()

    def sum_leg_counts(name: str) -> Column:
        quote_count = F.when(base != quote, F.col("quote")[name])
        return F.zeroifnull(F.col("base")[name]) + F.zeroifnull(quote_count)

    return (
        with_leg_news(bars, count_scheduled_news(events))
        .withColumns({name: sum_leg_counts(name) for name in ("n_high", "n_medium")})
        .drop("base", "quote")
    )


def compare_news_and_quiet_hours(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare each pair's mean hourly range, by the hour's highest news impact, to quiet hours."""
    impact_code = F.when(F.col("n_high") > 0, HIGH).when(F.col("n_medium") > 0, MEDIUM)
    range_stats = (
        with_scheduled_news(hourly_bars(candles), events)
        .groupBy(
            "pair", map_lookup(impact_code, _NEWS_LEVELS, "quiet").alias("news_level")
        )
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(to_basis_points(price_range())).alias("mean_range_bp"),
        )
    )
    mean_range = F.col("mean_range_bp")
    quiet_range = F.max(
        F.when((F.col("news_level") == "quiet") & (mean_range > 0), mean_range)
    )
    return range_stats.withColumn(
        "ratio_to_quiet", mean_range / quiet_range.over(Window.partitionBy("pair"))
    )


def build_hourly_features(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Build one row per hourly bar with both currencies' news and this and the next hour's move."""
    pair_window = Window.partitionBy("pair").orderBy("hour")
    has_next_hour = F.lead("hour").over(pair_window) == F.col("hour") + 1
    bars = (
        hourly_bars(candles)
        .withColumn("price_change", price_change())
        .withColumn(
            "next_hour_change",
            F.when(has_next_hour, F.lead("price_change").over(pair_window)),
        )
    )
    base, quote = F.col("base"), F.col("quote")
    last_news_hour = F.greatest(base["last_news_hour"], quote["last_news_hour"])
    return with_leg_news(bars, _build_news_timeline(events, candles)).select(
        "pair",
        "timestamp",
        base["n_releases"].alias("base_releases"),
        quote["n_releases"].alias("quote_releases"),
        (base["net_beats"] - quote["net_beats"]).alias("net_beats"),
        (F.col("hour") - last_news_hour).alias("hours_since_news"),
        "price_change",
        "next_hour_change",
    )


def _build_news_timeline(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Return news totals and the previous news hour per currency and hour with news or a candle."""
    releases = prepare_events_for_join(get_latest_releases(events)).select(
        *JOIN_KEY, F.zeroifnull(surprise_sign()).alias("sign")
    )
    prior_hours_window = (
        Window.partitionBy("currency")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    news_hour = F.when(F.col("n_releases") > 0, F.col("hour"))
    return (
        releases.unionByName(
            prepare_candles_for_join(candles).select(*JOIN_KEY),
            allowMissingColumns=True,
        )
        .groupBy(*JOIN_KEY)
        .agg(
            F.count("sign").alias("n_releases"),
            F.zeroifnull(F.sum("sign")).alias("net_beats"),
        )
        .withColumn("last_news_hour", F.max(news_hour).over(prior_hours_window))
    )


def _filter_positive_prices(candles: DataFrame) -> DataFrame:
    return candles.filter((F.col("open") > 0) & (F.col("close") > 0))


def _absolute_move() -> Column:
    return to_basis_points(F.abs(price_change()))
