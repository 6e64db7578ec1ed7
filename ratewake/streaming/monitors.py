"""Streaming monitors for release surprises and vendor feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratewake.functions.figures import surprise
from ratewake.functions.lookups import impact_level
from ratewake.operators.rows import upsert_by_key
from ratewake.operators.vendor import aggregate_daily_health, check_quote_quality
from ratewake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from ratewake.sources.folders import FolderTable
from ratewake.sources.lake import LIVE_PARTITION_KEYS, Lake
from ratewake.streaming.runner import build_foreach_batch_writer

_ALERTS_SCHEMA = build_schema(
    event_id=LONG,
    currency=STRING,
    title=STRING,
    event_time=TIMESTAMP,
    alerted_at=TIMESTAMP,
    outcome=STRING,
    surprise_factor=DOUBLE,
    overturned=BOOLEAN,
    period=STRING,
    bucket=STRING,
)
_QUOTES_SCHEMA = build_schema(
    quote_id=LONG,
    symbol=STRING,
    fetch_day=DATE,
    delay=LONG,
    unpriced=BOOLEAN,
    period=STRING,
    bucket=STRING,
)
_HEALTH_SCHEMA = build_schema(
    symbol=STRING,
    fetch_day=DATE,
    n_quotes=LONG,
    n_untimed=LONG,
    n_bad_prices=LONG,
    n_late=LONG,
    max_delay_seconds=LONG,
    period=STRING,
    bucket=STRING,
)


def alerts(lake: Lake) -> FolderTable:
    """Return the table with one alert per release, partitioned by the period it was raised in."""
    return lake.table(
        "live/alerts", _ALERTS_SCHEMA, LIVE_PARTITION_KEYS, order=("event_id",)
    )


def feed_health(lake: Lake) -> FolderTable:
    """Return the table of vendor quote counts per symbol and fetch day."""
    return lake.table(
        "live/feed_health",
        _HEALTH_SCHEMA,
        LIVE_PARTITION_KEYS,
        order=("symbol", "fetch_day"),
    )


def follow_alerts(lake: Lake, events: DataFrame) -> DataStreamWriter:
    """Alert on the first load in which a high-impact release beats or misses its forecast.

    An alert is ``overturned`` while the release's latest load has a different outcome. The state
    store keeps a few values per release, and only releases with new loads are upserted. A late
    load can move an alert to an earlier period, so the state also tracks the period partitions
    that may contain it, which avoids a full table scan.
    """
    outcome = (
        F.when(surprise() > 0, "beat").when(surprise() < 0, "miss").otherwise("none")
    )
    should_alert = (impact_level(F.col("impact")) == "high") & (outcome != "none")
    alert = F.struct(
        F.col("loaded_at").alias("alerted_at"),
        "currency",
        "title",
        F.col("datetime_utc").alias("event_time"),
        outcome.alias("outcome"),
        surprise().alias("surprise_factor"),
    )
    updates_df = (
        events.groupBy("event_id")
        .agg(
            F.min(F.when(should_alert, alert)).alias("alert"),
            F.max_by(outcome, "loaded_at").alias("latest"),
            F.collect_set(F.when(should_alert, lake.period_of("loaded_at"))).alias(
                "periods"
            ),
        )
        .filter(F.col("alert").isNotNull())
        .withColumn("overturned", F.col("latest") != F.col("alert.outcome"))
        .select("event_id", "alert.*", "overturned", "periods")
    )

    def upsert_alerts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return upsert_by_key(["event_id"])(stored, incoming.drop("periods"))

    def get_previous_partitions(incoming: DataFrame) -> DataFrame:
        return incoming.select(F.explode("periods").alias("period"), "bucket")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        alerts(lake).merge(
            lake.filed(batch_df, "alerted_at", "event_id"),
            upsert_alerts,
            get_previous_partitions,
        )

    return build_foreach_batch_writer(
        lake, "alerts", updates_df, process_batch
    ).outputMode("update")


def follow_feed_health(lake: Lake, pulls: DataFrame) -> DataStreamWriter:
    """Deduplicate quotes and count those with missing timestamps, bad prices or late arrival.

    A redelivered quote keeps its fetch time, so it lands in the original's partition. Unlike a
    streaming ``dropDuplicates``, this combines duplicates before the shuffle and keeps no IDs in memory.
    """
    quotes_table = lake.table(
        "live/quotes", _QUOTES_SCHEMA, LIVE_PARTITION_KEYS, order=("quote_id",)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        quotes_table.merge(
            batch_df, lambda stored, incoming: stored.unionByName(incoming).distinct()
        )
        feed_health(lake).summarize(
            quotes_table,
            batch_df,
            lambda checks: lake.filed(
                aggregate_daily_health(checks), "fetch_day", "symbol"
            ),
        )

    checked_df = lake.filed(check_quote_quality(pulls), "fetch_day", "symbol")
    return build_foreach_batch_writer(lake, "feed_health", checked_df, process_batch)
