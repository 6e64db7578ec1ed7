"""Data lake completeness checks and backfill planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.functions.display import format_partition_path
from ratewake.operators.alignment import count_gold_rows
from ratewake.operators.releases import INDICATOR_KEY
from ratewake.operators.rows import flag_matches
from ratewake.schemas import CALENDAR_PARTITION_KEYS, PRICE_PARTITION_KEYS
from ratewake.settings import Coverage

# Sketches with 2 ** 14 entries are exact up to that cardinality and within about 1% above it.
_SKETCH_BITS = 14


def cross_join_covered_months(df: DataFrame, coverage: Coverage) -> DataFrame:
    """Repeat each row for every covered month, adding ``year`` and ``month`` columns."""
    date_parts = F.split("year_month", "-")
    return (
        df.withColumn("year_month", F.explode(F.lit(coverage.months)))
        .withColumns({"year": date_parts[0], "month": date_parts[1]})
        .drop("year_month")
    )


def plan_calendar_backfill(
    raw: DataFrame, typed: DataFrame, coverage: Coverage
) -> DataFrame:
    """Return the backfill action (skip, load or fetch) for each covered month partition."""
    expected = cross_join_covered_months(raw.sparkSession.range(1).select(), coverage)
    return _build_backfill_plan(
        "calendar", CALENDAR_PARTITION_KEYS, expected, raw, typed
    )


def plan_price_backfill(
    raw: DataFrame, typed: DataFrame, known_pairs: DataFrame, coverage: Coverage
) -> DataFrame:
    """Return the backfill action (skip, load or fetch) for each covered pair/year partition.

    Falls back to ``known_pairs`` when ``coverage.pairs`` is None.
    """
    if coverage.pairs is not None:
        configured_pairs = F.explode(F.lit(list(coverage.pairs))).alias("pair")
        known_pairs = raw.sparkSession.range(1).select(configured_pairs)
    expected = known_pairs.distinct().withColumn(
        "year", F.explode(F.lit(coverage.years))
    )
    return _build_backfill_plan("prices", PRICE_PARTITION_KEYS, expected, raw, typed)


def _build_backfill_plan(
    dataset: str,
    keys: Sequence[str],
    expected: DataFrame,
    raw: DataFrame,
    typed: DataFrame,
) -> DataFrame:
    flagged = flag_matches(
        flag_matches(expected, raw, keys, "has_raw"), typed, keys, "has_typed"
    )
    action = (
        F.when(F.col("has_typed"), "skip")
        .when(F.col("has_raw"), "load")
        .otherwise("fetch")
    )
    return flagged.select(
        F.lit(dataset).alias("dataset"),
        format_partition_path(keys).alias("folder"),
        "has_raw",
        "has_typed",
        action.alias("action"),
    )


def count_layers(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Return one row of layer counts, flagging an empty gold view when both inputs have rows."""
    counts = count_gold_rows(events, candles).select(
        candles.select(F.count("*")).scalar().alias("candle_rows"),
        events.select(F.count("*")).scalar().alias("event_rows"),
        "gold_rows",
    )
    is_unexpectedly_empty = (F.least("candle_rows", "event_rows") > 0) & (
        F.col("gold_rows") == 0
    )
    return counts.withColumn("gold_stuck_empty", is_unexpectedly_empty)


def profile_distinct_counts(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Count rows and estimate distinct releases, indicators and bars, per year and overall.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect
    them. Sketches for the year partitions merge into the overall one without another scan.
    """

    def hash_measure(measure: str, *columns: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"), F.xxhash64(*columns).alias("hash")
        )

    event_hashes = F.array(
        hash_measure("releases", "event_id"), hash_measure("indicators", *INDICATOR_KEY)
    )
    candle_hashes = F.array(hash_measure("bars", "pair", "timestamp"))
    distinct_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _SKETCH_BITS)
    )
    return (
        events.select("year", F.inline(event_hashes))
        .unionByName(
            candles.dropna(subset="timestamp").select("year", F.inline(candle_hashes))
        )
        .groupBy("measure", "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("hash", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("year", F.explode(F.array("year", F.lit("all"))))
        .groupBy("measure", "year")
        .agg(F.sum("n_rows").alias("n_rows"), distinct_estimate.alias("n_distinct"))
    )
