"""Streaming jobs that build gold rows and monthly features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratewake.functions.times import is_on_the_hour
from ratewake.jobs.monthly import update_monthly_features
from ratewake.operators.alignment import join_events_to_candles
from ratewake.operators.releases import filter_significant_events
from ratewake.schemas import (
    CALENDAR_EVENTS_SCHEMA,
    CANDLES_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from ratewake.sources.folders import FolderTable
from ratewake.sources.lake import Lake
from ratewake.streaming.runner import build_foreach_batch_writer

ARRIVAL_SLOTS = 16

_MATCHES = build_schema(
    event_id=LONG,
    event_time=TIMESTAMP,
    event_name=STRING,
    currency=STRING,
    impact=STRING,
    surprise_factor=DOUBLE,
    pair=STRING,
    candle_open=DOUBLE,
    candle_close=DOUBLE,
    candle_volatility=DOUBLE,
    price_change_label=DOUBLE,
    batch=STRING,
)
_ARRIVALS = build_schema(
    event=CALENDAR_EVENTS_SCHEMA,
    candle=CANDLES_SCHEMA,
    batch=STRING,
    period=STRING,
    slot=STRING,
)


def live_gold(lake: Lake) -> FolderTable:
    """Return the gold table, partitioned by the micro-batch in which the later join side arrived."""
    return lake.table("live/gold_rows", _MATCHES, ("batch",), rebalance=False)


def follow_gold_rows(
    lake: Lake, events: DataFrame, candles: DataFrame
) -> DataStreamWriter:
    """Append each event-candle match to ``live_gold`` exactly once, whichever side arrives first.

    Without a watermark, Spark's stream-stream join would keep both histories in its state store
    and could not split a hot key. Incoming rows are stored in period partitions instead, and each
    micro-batch runs a batch join against the affected periods. To limit small files, batches are
    assigned round-robin to a period's ``ARRIVAL_SLOTS`` subpartitions and merged with existing rows.
    """
    arrivals_table = lake.table("live/gold_arrivals", _ARRIVALS, ("period", "slot"))

    def pack_side(df: DataFrame, side: str, time_col: str) -> DataFrame:
        fields = _ARRIVALS[side].dataType.names
        return df.select(
            F.struct(*fields).alias(side), lake.period_of(time_col).alias("period")
        )

    def unpack_side(df: DataFrame, side: str) -> DataFrame:
        return df.filter(F.col(side).isNotNull()).select(f"{side}.*")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_batch = F.lit(str(batch_id))
        slot = F.lit(str(batch_id % ARRIVAL_SLOTS))
        is_new = F.col("batch") == current_batch
        arrivals_table.merge(
            batch_df.withColumns({"batch": current_batch, "slot": slot}),
            lambda stored, incoming: stored.filter(~is_new).unionByName(incoming),
        )
        arrivals_df = arrivals_table.read_folders(batch_df.select("period").distinct())
        new_df = arrivals_df.filter(is_new)
        previous_df = arrivals_df.filter(~is_new)
        new_event_matches = join_events_to_candles(
            unpack_side(new_df, "event"), unpack_side(arrivals_df, "candle")
        )
        new_candle_matches = join_events_to_candles(
            unpack_side(previous_df, "event"), unpack_side(new_df, "candle")
        )
        matches = new_event_matches.unionByName(new_candle_matches)
        live_gold(lake).replace(matches.withColumn("batch", current_batch))

    combined_df = pack_side(
        filter_significant_events(events), "event", "datetime_utc"
    ).unionByName(
        pack_side(candles.filter(is_on_the_hour("timestamp")), "candle", "timestamp"),
        allowMissingColumns=True,
    )
    return build_foreach_batch_writer(lake, "gold_rows", combined_df, process_batch)


def follow_monthly_features(
    lake: Lake, events: DataFrame, candles: DataFrame
) -> DataStreamWriter:
    """Update the stored monthly features from a stream of releases joined to static candles."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_monthly_features(
            lake, batch_df, candles, update=batch_id, writer="stream"
        )

    return build_foreach_batch_writer(
        lake, "monthly_features", filter_significant_events(events), process_batch
    )
