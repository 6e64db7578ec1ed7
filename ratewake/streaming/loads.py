"""Streaming ingestion of calendar documents, price files and vendor bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratewake.operators.documents import (
    parse_documents,
    filter_timestamped_events,
    with_currency,
)
from ratewake.operators.fetches import FEED_MONTH, FETCH_ORDER
from ratewake.operators.price_files import explode_candles, parse_price_files
from ratewake.operators.rows import first_per_key
from ratewake.operators.vendor import daily_bars, deduplicate_quotes, standardize_quotes
from ratewake.schemas import (
    CALENDAR_PARTITION_KEYS,
    CALENDAR_PAYLOADS_SCHEMA,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    PRICE_COLUMNS,
    PRICE_FILES_SCHEMA,
    SILVER_CALENDAR_SCHEMA,
    STRING,
    build_schema,
)
from ratewake.session import cached
from ratewake.sources.folders import FolderTable
from ratewake.sources.lake import LIVE_PARTITION_KEYS, Lake
from ratewake.streaming.runner import build_foreach_batch_writer

_BAR_SCHEMA = build_schema(
    pair=STRING, timestamp=TIMESTAMP, **PRICE_COLUMNS, period=STRING, bucket=STRING
)


def live_calendar(lake: Lake) -> FolderTable:
    """Return the table of typed events from each feed month's current document."""
    lineage_schema = build_schema(
        feed_id=LONG, payload_id=LONG, fetched_at=TIMESTAMP, bucket=STRING
    )
    schema = build_schema(SILVER_CALENDAR_SCHEMA, lineage_schema)
    return lake.table(
        "live/calendar",
        schema,
        (*CALENDAR_PARTITION_KEYS, "bucket"),
        order=("feed_id",),
    )


def live_prices(lake: Lake) -> FolderTable:
    """Return the table with one bar per pair, timeframe and timestamp, plus its source file and line."""
    schema = build_schema(
        _BAR_SCHEMA,
        timeframe=STRING,
        candle_volatility=DOUBLE,
        file_id=LONG,
        landed_at=TIMESTAMP,
        line=LONG,
    )
    return lake.table(
        "live/prices", schema, LIVE_PARTITION_KEYS, order=("pair", "timestamp")
    )


def live_days(lake: Lake) -> FolderTable:
    """Return the table of daily candles aggregated from the vendor's latest pulls."""
    schema = build_schema(
        pair=STRING,
        day=DATE,
        **PRICE_COLUMNS,
        volume=LONG,
        n_bars=LONG,
        period=STRING,
        bucket=STRING
    )
    return lake.table(
        "live/daily_bars", schema, LIVE_PARTITION_KEYS, order=("pair", "day")
    )


def failed_documents(lake: Lake) -> FolderTable:
    """Return the quarantine table of documents that failed to decode, partitioned by micro-batch."""
    return lake.table(
        "quarantine/documents",
        build_schema(CALENDAR_PAYLOADS_SCHEMA, batch=STRING),
        ("batch",),
    )


def rejected_files(lake: Lake) -> FolderTable:
    """Return the quarantine table of price files and their ``status``, partitioned by micro-batch."""
    schema = build_schema(PRICE_FILES_SCHEMA, status=STRING, batch=STRING)
    return lake.table("quarantine/price_files", schema, ("batch",))


def follow_documents(
    lake: Lake, payloads: DataFrame, currencies: DataFrame | None = None
) -> DataStreamWriter:
    """Update ``live_calendar`` with each feed month's latest fetch that yields at least one event."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_documents(batch_df)) as parsed_df:
            events = with_currency(filter_timestamped_events(parsed_df), currencies)
            bucketed_df = events.withColumn("bucket", lake.bucket_of("feed_id"))
            live_calendar(lake).merge(bucketed_df, _merge_latest_documents)
            failed_df = batch_df.join(
                parsed_df.filter("failed"), "payload_id", "left_semi"
            )
            failed_documents(lake).replace(
                failed_df.withColumn("batch", F.lit(str(batch_id)))
            )

    return build_foreach_batch_writer(lake, "documents", payloads, process_batch)


def follow_price_files(lake: Lake, files: DataFrame) -> DataStreamWriter:
    """Upsert bars into ``live_prices``, keeping each bar's last line in the latest file containing it."""
    latest_first = [F.desc(name) for name in ("landed_at", "file_id", "line")]

    def merge_latest_bars(stored: DataFrame, bars: DataFrame) -> DataFrame:
        combined_df = stored.unionByName(bars.select(*stored.columns))
        return first_per_key(
            combined_df, ["pair", "timeframe", "timestamp"], latest_first
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_price_files(batch_df)) as parsed_df:
            bars = explode_candles(parsed_df).dropna(subset="timestamp")
            live_prices(lake).merge(
                lake.filed(bars, "timestamp", "pair"), merge_latest_bars
            )
            invalid_df = parsed_df.filter(F.col("status").startswith("bad_")).select(
                "file_id", "status"
            )
            rejected_df = batch_df.join(invalid_df, "file_id")
            rejected_files(lake).replace(
                rejected_df.withColumn("batch", F.lit(str(batch_id)))
            )

    return build_foreach_batch_writer(lake, "price_files", files, process_batch)


def follow_vendor_bars(lake: Lake, pulls: DataFrame) -> DataStreamWriter:
    """Update ``live_days`` from a stream of vendor pulls.

    A correction can lower a day's high, which a running aggregate cannot retract. The latest pull
    of each bar is therefore stored too, and used to recompute the days in the affected partitions.
    """
    schema = build_schema(_BAR_SCHEMA, volume=LONG, fetched_at=TIMESTAMP, quote_id=LONG)
    hourly_table = lake.table(
        "live/vendor_bars", schema, LIVE_PARTITION_KEYS, order=("pair", "timestamp")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        hourly_table.merge(
            batch_df,
            lambda stored, incoming: deduplicate_quotes(stored.unionByName(incoming)),
        )
        live_days(lake).summarize(
            hourly_table,
            batch_df,
            lambda bars: lake.filed(daily_bars(bars), "day", "pair"),
        )

    standardized_df = lake.filed(standardize_quotes(pulls), "timestamp", "pair")
    return build_foreach_batch_writer(
        lake, "vendor_bars", standardized_df, process_batch
    )


def _merge_latest_documents(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Keep all rows of each feed month's latest document. On replay, new rows replace stored ones."""
    combined_df = stored.withColumn("is_new", F.lit(False)).unionByName(
        events.select(*stored.columns, F.lit(True).alias("is_new"))
    )
    latest_first = Window.partitionBy(*FEED_MONTH).orderBy(
        *map(F.desc, (*FETCH_ORDER, "is_new"))
    )
    return combined_df.withColumn("rank", F.rank().over(latest_first)).filter(
        F.col("rank") == 1
    )
