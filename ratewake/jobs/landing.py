"""Ingest source data into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.times import format_partition_month, format_year
from ratewake.operators.fetches import FEED_MONTH, get_earliest_fetches
from ratewake.operators.vendor import (
    filter_bars_by_coverage,
    deduplicate_quotes,
    standardize_quotes,
)
from ratewake.schemas import PRICE_PARTITION_KEYS
from ratewake.session import broadcast_if_small
from ratewake.settings import MIN_COMPLETE_PARTITION_BYTES, Coverage
from ratewake.sources.lake import Lake


def ingest_documents(lake: Lake, payloads: DataFrame, coverage: Coverage) -> None:
    """Append the earliest usable fetch for each feed and month in ``coverage`` not yet ingested.

    Documents are stored verbatim as Parquet rows to avoid the small files problem.
    """
    in_range = payloads.filter(
        F.col("year").isin(coverage.years)
        & format_partition_month().isin(coverage.months)
    )
    existing = lake.raw_calendar.read().filter(F.col("year").isin(coverage.years))
    lake.raw_calendar.append(
        get_earliest_fetches(in_range).join(existing, FEED_MONTH, "left_anti")
    )


def ingest_bars(
    lake: Lake,
    vendor_bars: DataFrame,
    coverage: Coverage,
    *,
    include_last_day: bool = False
) -> None:
    """Write the latest vendor bars as CSV with headers, skipping complete partitions."""
    quotes = standardize_quotes(vendor_bars).withColumn(
        "year", format_year("timestamp")
    )
    pending = filter_bars_by_coverage(
        quotes, coverage, include_last_day=include_last_day
    )
    if lake.raw_prices.exists():
        complete_partitions = broadcast_if_small(
            list_raw_price_partitions(lake).filter(~F.col("undersized"))
        )
        pending = pending.join(
            complete_partitions, list(PRICE_PARTITION_KEYS), "left_anti"
        )
    bars = deduplicate_quotes(pending)
    # Casting to string includes fractional seconds only when they are nonzero.
    lake.raw_prices.replace(
        bars.withColumn("timestamp", F.col("timestamp").cast("string"))
    )


def list_raw_price_partitions(
    lake: Lake, threshold_bytes: int = MIN_COMPLETE_PARTITION_BYTES
) -> DataFrame:
    """List raw price partitions and their sizes, flagging ``undersized`` ones for re-ingestion."""
    return lake.raw_prices.sizes().withColumn(
        "undersized", F.col("n_bytes") <= threshold_bytes
    )
