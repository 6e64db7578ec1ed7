"""Queries that ingest raw source data, parse it and load it into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.jobs import landing, loading
from ratewake.operators import calendar_quality, documents, price_files
from ratewake.operators.fetches import FEED_MONTH
from ratewake.settings import Coverage
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import Lake


def land_calendar_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first usable fetch per feed and month, and list stored payloads with checksums."""
    lake = Lake.scratch(spark)
    landing.ingest_documents(lake, Inputs(spark, data_dir).payloads, Coverage())
    return lake.raw_calendar.read().select(
        *FEED_MONTH,
        "payload_id",
        F.octet_length("payload").cast("long").alias("n_bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )


def land_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest vendor bars as CSV partitioned by pair and year, and read them back."""
    lake = Lake.scratch(spark)
    landing.ingest_bars(lake, Inputs(spark, data_dir).vendor_bars, Coverage())
    return lake.raw_prices.read()


def landed_price_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vendor bars and report each stored partition's size, flagging those to re-ingest."""
    lake = Lake.scratch(spark)
    landing.ingest_bars(lake, Inputs(spark, data_dir).vendor_bars, Coverage())
    return landing.list_raw_price_partitions(lake)


def load_silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all calendar documents into the typed event table, and read it back."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    loading.load_calendar(lake, inputs.payloads, inputs.currencies)
    return lake.calendar.read()


def load_silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly price files into the typed candle table, and read it back."""
    lake = Lake.scratch(spark)
    loading.load_prices(lake, Inputs(spark, data_dir).price_files)
    return lake.prices.read()


def repair_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar document after converting JavaScript notation to JSON."""
    return documents.build_repair_report(Inputs(spark, data_dir).payloads)


def flatten_calendar_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents to one row per event, keyed by source payload and position."""
    return _load_flattened_events(spark, data_dir).select(
        *documents.EVENT_KEY, "title", "country", "impact", "date_text", "time_label"
    )


def parse_release_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw figure as a number, including values such as ``216K`` that the load drops."""
    return documents.build_figure_report(_load_flattened_events(spark, data_dir))


def resolve_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert event times to UTC, flagging those that are missing, unparseable or cross months."""
    return documents.build_timestamp_report(_load_flattened_events(spark, data_dir))


def calendar_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load status per feed and expected month: loaded, failed, empty or missing."""
    return calendar_quality.build_load_report(
        Inputs(spark, data_dir).payloads, Coverage()
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that would change if a feed month were reloaded from its latest parseable fetch."""
    return calendar_quality.diff_fetches(Inputs(spark, data_dir).payloads)


def price_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price file's load status or rejection reason."""
    parsed = price_files.parse_price_files(Inputs(spark, data_dir).price_files)
    return price_files.summarize_file_status(parsed).drop("landed_at")


def undersized_price_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each input price partition, flagging undersized ones to refetch."""
    return price_files.compute_partition_sizes(Inputs(spark, data_dir).price_files)


def _load_flattened_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.flatten_events(
        documents.decode_documents(Inputs(spark, data_dir).payloads)
    )
