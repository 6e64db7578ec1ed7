"""Incrementally update monthly features as releases arrive, without reprocessing old releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ratewake.functions.prices import split_currency_pair
from ratewake.functions.times import HOUR, format_month
from ratewake.operators.monthly import (
    MONTH_KEY,
    TARGET,
    TOTALS_SCHEMA,
    merge_totals,
    monthly_totals,
    with_features,
    with_target,
)
from ratewake.operators.releases import filter_significant_events
from ratewake.operators.rows import upsert_by_key
from ratewake.schemas import DOUBLE, LONG, STRING, build_schema
from ratewake.session import broadcast_if_small, checkpoint
from ratewake.sources.folders import FolderTable
from ratewake.sources.lake import Lake

# Above these limits, months or currencies are not listed individually in the scan filter.
MAX_FILTER_MONTHS = 24
MAX_FILTER_CURRENCIES = 10_000

_DERIVED_COLUMNS = (
    "avg_surprise",
    "first_open",
    "last_close",
    "this_month_trend",
    TARGET,
)
_SCHEMA = build_schema(
    TOTALS_SCHEMA,
    **dict.fromkeys(_DERIVED_COLUMNS, DOUBLE),
    progress=MapType(STRING, LONG),
    added_rows=LONG,
)


def monthly_table(lake: Lake) -> FolderTable:
    """Return the table of totals, features and labels per pair and month.

    ``progress`` maps each writer to the ID of its last update that added gold rows to the month.
    ``added_rows`` is the number of gold rows added by the most recent such update.
    """
    return lake.table(
        "gold/monthly_features", _SCHEMA, ("year_month",), order=("pair",)
    )


def update_monthly_features(
    lake: Lake,
    events: DataFrame,
    candles: DataFrame,
    update: int,
    writer: str = "batch",
) -> None:
    """Merge the gold rows for new ``events`` into the monthly totals and recompute the labels.

    Each ``writer`` must use increasing ``update`` IDs. Updates already applied to a month by that
    writer are skipped, so retries are idempotent.
    """
    totals = checkpoint(
        monthly_totals(events, prune_candles_for_events(events, candles))
    )
    table = monthly_table(lake)
    table.finish_merge()
    pairs = broadcast_if_small(totals.select("pair").distinct())
    existing = table.read().join(pairs, "pair", "left_semi")
    table.merge(
        _compute_monthly_updates(existing, totals, writer, update),
        upsert_by_key(MONTH_KEY),
    )


def prune_candles_for_events(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Filter candles to the releases' currencies and the time range they span in each month.

    The currency filter prunes pair partitions. The time filter relies on file statistics rather
    than year partitions, because a candle's partition year may differ from its timestamp's year.
    """
    releases = filter_significant_events(events)
    event_micros = F.unix_micros("datetime_utc")
    currency_rows = (
        releases.select("currency").distinct().take(MAX_FILTER_CURRENCIES + 1)
    )
    if len(currency_rows) <= MAX_FILTER_CURRENCIES:
        (base, quote), currencies = split_currency_pair(), [
            row.currency for row in currency_rows
        ]
        candles = candles.filter(base.isin(currencies) | quote.isin(currencies))

    monthly_bounds = releases.groupBy(format_month("datetime_utc")).agg(
        F.min(event_micros), F.max(event_micros)
    )
    time_ranges = monthly_bounds.take(MAX_FILTER_MONTHS + 1)
    if len(time_ranges) > MAX_FILTER_MONTHS:
        time_ranges = releases.agg(F.min(event_micros), F.max(event_micros)).collect()
    in_range = F.lit(False)
    for time_range in time_ranges:
        start, end = (F.timestamp_micros(F.lit(micros)) for micros in time_range[-2:])
        in_range |= F.col("timestamp").between(start - F.lit(HOUR), end)
    return candles.filter(in_range)


def _compute_monthly_updates(
    existing: DataFrame, totals: DataFrame, writer: str, update: int
) -> DataFrame:
    """Return updated rows for months with new ``totals`` and earlier months whose label changes."""
    last_update = F.try_element_at("progress", F.lit(writer))
    writer_progress = F.create_map(F.lit(writer), F.lit(update).cast(LONG))
    other_progress = F.map_filter("progress", lambda name, _: name != writer)
    pending_totals = (
        totals.join(existing.select(*MONTH_KEY, "progress"), MONTH_KEY, "left")
        .filter(last_update.isNull() | (last_update < update))
        .withColumn(
            "progress",
            F.coalesce(F.map_concat(other_progress, writer_progress), writer_progress),
        )
        .withColumns({"added_rows": F.col("n_rows"), "gained": F.lit(True)})
    )
    merged_totals = merge_totals(
        existing.withColumn("gained", F.lit(False)).unionByName(
            pending_totals, allowMissingColumns=True
        ),
        F.max_by("progress", "gained").alias("progress"),
        F.max_by("added_rows", "gained").alias("added_rows"),
        F.max("gained").alias("gained"),
        F.max(TARGET).alias("old_label"),
    )
    label_changed = ~F.col(TARGET).eqNullSafe(F.col("old_label"))
    features = with_target(with_features(merged_totals))
    return features.filter(F.col("gained") | label_changed).select(*_SCHEMA.names)
