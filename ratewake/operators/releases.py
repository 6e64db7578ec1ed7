"""Release deduplication and versioning. The calendar holds one row per load of a release."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.lookups import is_significant
from ratewake.operators.crowds import find_skew_boundaries, with_split_index
from ratewake.operators.rows import first_per_key
from ratewake.schemas import FIGURES

INDICATOR_KEY = ("currency", "title")

_VERSIONED_COLUMNS = ("datetime_utc", *FIGURES)


def get_latest_releases(events: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each release."""
    return first_per_key(events, ["event_id"], [F.desc("loaded_at")])


def filter_significant_events(events: DataFrame) -> DataFrame:
    """Keep high- and medium-impact events that have a published actual value."""
    return events.filter(F.col("actual").isNotNull() & is_significant(F.col("impact")))


def get_releases_as_of_month_end(events: DataFrame) -> DataFrame:
    """Return the latest version of each release as of the end of the release's UTC month.

    A release rescheduled to another month can have a version in each. Only a month's last load can
    qualify, so the window holds one row per month regardless of how often a release was loaded.
    """
    loads = events.withColumn("load_month", F.date_trunc("month", "loaded_at"))
    last_loads = first_per_key(loads, ["event_id", "load_month"], [F.desc("loaded_at")])
    month_end = F.date_trunc("month", "datetime_utc") + F.make_ym_interval(
        months=F.lit(1)
    )
    next_load = F.lead("loaded_at").over(
        Window.partitionBy("event_id").orderBy("loaded_at")
    )
    was_latest = (F.col("loaded_at") < month_end) & (
        F.coalesce(next_load, month_end) >= month_end
    )
    return (
        last_loads.withColumn("known", was_latest)
        .filter("known")
        .select(*events.columns)
    )


def build_version_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each release's time and figures.

    Loads are deduplicated first. To handle skew, a release with very many loads is divided into
    splits that are versioned independently and then renumbered consecutively.
    """
    loads = events.select(
        "event_id", *_VERSIONED_COLUMNS, F.col("loaded_at").alias("valid_from")
    )
    boundaries = find_skew_boundaries(loads, ["event_id"], "valid_from")
    load_window = Window.partitionBy("event_id", "part").orderBy("valid_from")
    state = F.struct(*_VERSIONED_COLUMNS)
    versions = (
        with_split_index(loads.distinct(), boundaries, "valid_from", "part")
        .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(load_window)))
        .filter("changed")
        .withColumn("version", F.row_number().over(load_window))
        .withColumn("valid_to", F.lead("valid_from").over(load_window))
    )
    if boundaries is not None:
        versions = _merge_split_histories(versions)
    is_current = F.col("valid_to").isNull().alias("is_current")
    return versions.select(
        "event_id", "version", *_VERSIONED_COLUMNS, "valid_from", "valid_to", is_current
    )


def _merge_split_histories(versions: DataFrame) -> DataFrame:
    """Merge per-split histories, collapsing versions that are unchanged across a split boundary."""
    state = F.struct(*_VERSIONED_COLUMNS)
    is_continuation = F.col("continues")
    event_window = Window.partitionBy("event_id").orderBy("part")
    later_splits_window = event_window.orderBy(F.desc("part")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_change = F.when(is_continuation, F.col("first_end")).otherwise(
        F.col("first_start")
    )
    split_adjustments = (
        versions.groupBy("event_id", "part")
        .agg(
            F.count("*").alias("n"),
            F.min_by(state, "version").alias("opening"),
            F.max_by(state, "version").alias("closing"),
            F.min("valid_from").alias("first_start"),
            F.min("valid_to").alias("first_end"),
        )
        .withColumn(
            "continues",
            F.col("opening").eqNullSafe(F.lag("closing").over(event_window)),
        )
        .select(
            "event_id",
            "part",
            is_continuation,
            (
                F.sum(F.col("n") - is_continuation.cast("int")).over(event_window)
                - F.col("n")
            ).alias("offset"),
            F.min(first_change).over(later_splits_window).alias("next_change"),
        )
    )
    return (
        versions.join(split_adjustments, ["event_id", "part"])
        .filter((F.col("version") > 1) | ~is_continuation)
        .withColumn("version", (F.col("version") + F.col("offset")).cast("int"))
        .withColumn("valid_to", F.coalesce("valid_to", "next_change"))
    )
