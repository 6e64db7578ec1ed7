"""Ordered, limited and sampled tables for the dashboard and model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.display import (
    format_event_time,
    format_move,
    format_run_time,
    trend_direction,
)
from ratewake.functions.figures import surprise
from ratewake.functions.prices import price_change
from ratewake.functions.times import (
    DAY,
    HOUR,
    is_on_the_hour,
    period_number,
    period_start,
)
from ratewake.operators.alignment import (
    GOLD_COLUMNS,
    JOIN_KEY,
    join_events_to_candles,
    prepare_candles_for_join,
    prepare_events_for_join,
    count_gold_rows,
    gold_features,
    explode_by_currency,
)
from ratewake.operators.releases import filter_significant_events
from ratewake.operators.rows import in_order, top_n_per_key
from ratewake.operators.series import with_global_rank
from ratewake.session import broadcast_if_small, checkpoint

HISTORY_ROWS = 1000

_CHART_AXES = ["surprise_factor", "price_change_label"]


def latest_events(
    events: DataFrame, candles: DataFrame, n: int = HISTORY_ROWS
) -> DataFrame:
    """Return the ``n`` most recent gold rows, numbered newest first.

    The remaining columns break ties. Hourly row counts determine the cutoff time needed for
    ``n`` rows, so only that time range is joined.
    """
    events, candles = _prune_to_recent(events, candles, n)
    newer_hours_window = Window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = (
        count_gold_rows(events, candles, "hour")
        .orderBy(F.desc("hour"))
        .limit(n)
        .withColumn(
            "newer_rows", F.zeroifnull(F.sum("gold_rows").over(newer_hours_window))
        )
        .filter(F.col("newer_rows") < n)
        .select(period_start(F.min("hour"), HOUR))
        .scalar()
    )
    recent = gold_features(*_filter_since(events, candles, cutoff))
    sort_cols = [
        F.desc(name) if name == "event_time" else F.asc(name) for name in GOLD_COLUMNS
    ]
    return (
        recent.orderBy(*sort_cols)
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
            *GOLD_COLUMNS,
            format_event_time("event_time").alias("event_time_text"),
        )
    )


def _prune_to_recent(
    events: DataFrame, candles: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """Drop rows before the hour of the ``n``-th latest significant release from both tables.

    Return the inputs unchanged if pruning would leave fewer than ``n`` gold rows.
    """
    latest = filter_significant_events(events).orderBy(F.desc("datetime_utc")).limit(n)
    cutoff_hour = latest.agg(period_number(F.min("datetime_utc"), HOUR)).first()[0]
    pruned = _filter_since(
        events, candles, period_start(F.lit(cutoff_hour).cast("long"), HOUR)
    )
    return (
        pruned if count_gold_rows(*pruned).first().gold_rows >= n else (events, candles)
    )


def _filter_since(
    events: DataFrame, candles: DataFrame, cutoff: Column
) -> tuple[DataFrame, DataFrame]:
    return events.filter(F.col("datetime_utc") >= cutoff), candles.filter(
        F.col("timestamp") >= cutoff
    )


def select_scatter_points(latest: DataFrame) -> DataFrame:
    """Select scatter plot points from the latest events, dropping null surprises or price changes."""
    return latest.dropna(subset=_CHART_AXES).select(
        "position", "pair", "event_name", "impact", "event_time", *_CHART_AXES
    )


def sample_points(
    events: DataFrame, candles: DataFrame, per_pair: int = 200, seed: int = 42
) -> DataFrame:
    """Draw a deterministic uniform sample of each pair's chart points, without replacement.

    Each gold row gets an exponentially distributed sort key (``wait``) from a hash of its values,
    and the rows with the smallest keys are selected. Duplicate rows would hash to the same key,
    so they are grouped and assigned the successive order statistics of one independent draw per
    duplicate (Renyi, 1953). Rows whose key exceeds a threshold based on the pair's population
    size are rejected before sorting (Meng, 2013).
    """
    valid_events = prepare_events_for_join(events).filter(surprise().isNotNull())
    valid_candles = candles.filter(
        is_on_the_hour("timestamp") & price_change().isNotNull()
    )
    population_sizes = (
        prepare_candles_for_join(valid_candles)
        .join(broadcast_if_small(valid_events.groupBy(*JOIN_KEY).count()), JOIN_KEY)
        .groupBy("pair")
        .agg(F.sum("count").alias("n_population"))
    )
    event_counts = valid_events.groupBy(
        *JOIN_KEY,
        "event_id",
        F.col("datetime_utc").alias("event_time"),
        surprise().alias("surprise_factor"),
    ).agg(F.count("*").alias("event_copies"))
    candle_counts = valid_candles.groupBy(
        "pair",
        period_number("timestamp", HOUR).alias("hour"),
        price_change().alias("price_change_label"),
    ).agg(F.count("*").alias("candle_copies"))
    n_copies = F.col("event_copies") * F.col("candle_copies")
    output_cols = ["pair", "event_id", "event_time", *_CHART_AXES]

    def draw_spacing(copy_index: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "currency", *output_cols, copy_index), 11
        )
        return -F.log((hash_bits + 1) / 2.0**53) / (n_copies - copy_index + 1)

    first_index = F.lit(1).cast("long")
    sort_key = F.aggregate(
        F.sequence(first_index, "copy"),
        F.lit(0.0),
        lambda acc, i: acc + draw_spacing(i),
    )
    # The probability that this filter leaves a pair with fewer than `per_pair` rows is below 1e-100.
    is_candidate = (
        -F.expm1(-draw_spacing(first_index)) * F.col("n_population")
        <= 2 * per_pair + 500
    )
    candidates = (
        explode_by_currency(
            candle_counts.join(broadcast_if_small(population_sizes), "pair")
        )
        .join(event_counts, JOIN_KEY)
        .filter(is_candidate)
        .withColumn(
            "copy",
            F.explode(F.sequence(first_index, F.least(n_copies, F.lit(per_pair)))),
        )
        .select(*output_cols, "n_population", sort_key.alias("wait"))
    )
    return top_n_per_key(candidates, ["pair"], ["wait", *output_cols], per_pair).drop(
        "wait", "rank"
    )


def build_training_rows(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Return all gold rows, oldest first; rows with the same event time share a ``position``.

    Positions are computed from row counts per event time and joined to the releases before the
    candle join fans them out.
    """
    counts = checkpoint(count_gold_rows(events, candles, "datetime_utc"))
    counts_with_day = counts.withColumn("day", period_number("datetime_utc", DAY))
    positions = with_global_rank(
        counts_with_day, ["day"], ["datetime_utc"], weight="gold_rows"
    )
    ranked_events = events.join(
        positions.select("datetime_utc", "position"), "datetime_utc"
    )
    training_rows = join_events_to_candles(ranked_events, candles).select(
        "position",
        "pair",
        "impact",
        "surprise_factor",
        "event_time",
        "candle_open",
        "candle_close",
        "price_change_label",
    )
    return in_order(training_rows, "position")


def outlook(predictions: DataFrame) -> DataFrame:
    """Return the forecasts for the latest month of the latest run year, formatted for display.

    The year is collected first so that partition pruning applies when reading a stored table.
    """
    latest = predictions.filter(
        F.col("year") == predictions.agg(F.max("year")).first()[0]
    )
    month = F.col("current_month")
    trend = F.col("predicted_next_month_trend")
    return latest.filter(month == latest.select(F.max(month)).scalar()).select(
        "pair",
        "year",
        "current_month",
        trend,
        trend_direction(trend).alias("direction"),
        format_move(trend).alias("move_text"),
        format_run_time("forecast_generated_at").alias("generated_text"),
    )


def registry(predictions: DataFrame) -> DataFrame:
    """Rank all forecasts by run year and month descending, then by pair; ties share a position."""
    descending_cols = ["year", "current_month"]
    counts = (
        predictions.groupBy(*descending_cols, "pair")
        .count()
        .withColumn("initial", F.substring("pair", 1, 1))
    )
    positions = with_global_rank(
        counts,
        [*descending_cols, "initial"],
        ["pair"],
        descending=descending_cols,
        weight="count",
    )
    ranked_predictions = predictions.join(positions, [*descending_cols, "pair"]).select(
        "position",
        "pair",
        "current_month",
        "predicted_next_month_trend",
        format_run_time("forecast_generated_at").alias("generated_text"),
        "year",
    )
    return in_order(ranked_predictions, "position")
