"""Streaming jobs replayed over the input tables.

Historical data arrives in two batches, split at ``RESTART_AT``. The job stops after the first and
resumes from its checkpoint for the second. Each query returns the final output table.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.jobs.monthly import monthly_table
from ratewake.models.trend import FEATURES
from ratewake.operators.monthly import MONTH_KEY
from ratewake.schemas import PRICES, SILVER_CALENDAR_SCHEMA
from ratewake.settings import Coverage, LiveLayout
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import LIVE_PARTITION_KEYS, Lake
from ratewake.streaming import features, loads, monitors
from ratewake.streaming.runner import StreamJob, replay

RESTART_AT = datetime(2025, 1, 1, tzinfo=UTC)

_ROWS_PER_FILE = 100


def stream_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the silver calendar, overwriting a feed's month with each newer valid fetch."""
    inputs = Inputs(spark, data_dir)
    job = partial(loads.follow_documents, currencies=inputs.currencies)
    lake = _replay_into_new_lake(
        spark, job, _ROWS_PER_FILE, payloads=(inputs.payloads, "fetched_at")
    )
    return (
        loads.live_calendar(lake)
        .read()
        .select("feed_id", "payload_id", *SILVER_CALENDAR_SCHEMA.names)
    )


def stream_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price files as they arrive, deduplicating bars by pair, timeframe and timestamp."""
    files = Inputs(spark, data_dir).price_files
    lake = _replay_into_new_lake(
        spark, loads.follow_price_files, _ROWS_PER_FILE, files=(files, "landed_at")
    )
    bars = loads.live_prices(lake).read()
    return bars.select(
        "pair", "timeframe", "timestamp", *PRICES, "candle_volatility", "file_id"
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the vendor stream into daily candles; later fetches supersede earlier ones."""
    vendor_bars = Inputs(spark, data_dir).vendor_bars
    lake = _replay_into_new_lake(
        spark, loads.follow_vendor_bars, pulls=(vendor_bars, "fetched_at")
    )
    return loads.live_days(lake).read().drop(*LIVE_PARTITION_KEYS)


def stream_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the release and candle streams to build gold rows."""
    inputs = Inputs(spark, data_dir)
    lake = _replay_into_new_lake(
        spark,
        features.follow_gold_rows,
        events=(inputs.events, "loaded_at"),
        candles=(inputs.candles, "timestamp"),
    )
    return features.live_gold(lake).read().drop("batch")


def stream_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trend model's monthly features from the release stream."""
    inputs = Inputs(spark, data_dir)
    job = partial(features.follow_monthly_features, candles=inputs.candles)
    lake = _replay_into_new_lake(spark, job, events=(inputs.events, "loaded_at"))
    return monthly_table(lake).read().select(*MONTH_KEY, "n_rows", *FEATURES)


def stream_release_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per high-impact beat or miss, flagged if a correction changes the outcome."""
    events = Inputs(spark, data_dir).events
    lake = _replay_into_new_lake(
        spark, monitors.follow_alerts, events=(events, "loaded_at")
    )
    return monitors.alerts(lake).read().drop(*LIVE_PARTITION_KEYS)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late quotes, null timestamps and invalid prices per vendor symbol and arrival date."""
    vendor_bars = Inputs(spark, data_dir).vendor_bars
    lake = _replay_into_new_lake(
        spark, monitors.follow_feed_health, pulls=(vendor_bars, "fetched_at")
    )
    return monitors.feed_health(lake).read().drop(*LIVE_PARTITION_KEYS)


def _replay_into_new_lake(
    spark: SparkSession,
    job: StreamJob,
    expansion: int = 1,
    **history: tuple[DataFrame, str]
) -> Lake:
    """Replay each stream through ``job``, batched by its arrival column, and return the new lake.

    Partitions are sized for ``history``, assuming about ``expansion`` output rows per input row.
    """
    n_rows = sum(df.count() for df, _ in history.values())
    lake = Lake.scratch(
        spark, LiveLayout.for_volume(n_rows * expansion // len(Coverage().months))
    )
    batches = [
        {
            name: df.filter(
                (F.col(arrival_col) < RESTART_AT).eqNullSafe(True) == before_restart
            )
            for name, (df, arrival_col) in history.items()
        }
        for before_restart in (True, False)
    ]
    replay(lake, job, batches)
    return lake
