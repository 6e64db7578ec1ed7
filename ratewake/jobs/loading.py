"""Load raw inputs into the typed layer.

A load skips complete partitions, parses each remaining input once and overwrites whole
partitions. Invalid inputs are logged without failing the job. An interrupted load leaves its
partitions marked as in progress, so the next run rewrites them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.operators.documents import (
    summarize_document_status,
    parse_documents,
    filter_timestamped_events,
    with_currency,
)
from ratewake.operators.fetches import get_latest_fetches
from ratewake.operators.price_files import (
    explode_candles,
    summarize_file_status,
    parse_price_files,
)
from ratewake.session import broadcast_if_small, cached, checkpoint
from ratewake.sources.lake import Lake
from ratewake.sources.load_log import LoadLog


def load_calendar(
    lake: Lake, payloads: DataFrame, currencies: DataFrame | None = None
) -> None:
    """Parse documents for all pending months and write the events, partitioned by source month."""
    _store_events(lake, lake.calendar_log.pending(payloads), currencies)


def load_prices(
    lake: Lake, files: DataFrame, *, fractional_seconds: bool = False
) -> None:
    """Load price files matching the lake's timeframe into all pending pair/year partitions."""
    _store_candles(
        lake, lake.prices_log.pending(files), fractional_seconds=fractional_seconds
    )


def reload_month(
    lake: Lake,
    payloads: DataFrame,
    year: str,
    month: str,
    currencies: DataFrame | None = None,
) -> None:
    """Rebuild one month in the raw and typed layers from each feed's latest fetch.

    Regular loads skip complete partitions, so use this to refresh a month that was loaded before
    it ended. All its existing rows are removed, even if the latest fetches produce no rows.
    """
    partition = lake.spark.range(1).select(
        F.lit(year).alias("year"), F.lit(month).alias("month")
    )
    in_month = (F.col("year") == year) & (F.col("month") == month)
    with cached(get_latest_fetches(payloads.filter(in_month))) as latest_fetches:
        lake.raw_calendar.replace(latest_fetches, partition)
        _store_events(lake, latest_fetches, currencies, partition)


def reload_prices(lake: Lake, files: DataFrame, partitions: DataFrame) -> None:
    """Rebuild the given typed ``pair``/``year`` partitions from all their source files."""
    partitions = checkpoint(lake.prices.folders_of(partitions))
    matching_files = files.join(
        broadcast_if_small(partitions), list(lake.prices.keys), "left_semi"
    )
    _store_candles(lake, matching_files, partitions)


def _store_events(
    lake: Lake,
    payloads: DataFrame,
    currencies: DataFrame | None,
    partitions: DataFrame | None = None,
) -> None:
    with cached(parse_documents(payloads)) as parsed:
        events = with_currency(filter_timestamped_events(parsed), currencies)
        _overwrite_partitions(
            lake.calendar_log,
            events,
            summarize_document_status(parsed),
            "payload_id",
            partitions,
        )


def _store_candles(
    lake: Lake,
    files: DataFrame,
    partitions: DataFrame | None = None,
    fractional_seconds: bool = False,
) -> None:
    matching_files = files.filter(F.col("timeframe") == lake.timeframe)
    with cached(
        parse_price_files(matching_files, fractional_seconds=fractional_seconds)
    ) as parsed:
        _overwrite_partitions(
            lake.prices_log,
            explode_candles(parsed),
            summarize_file_status(parsed),
            "file_id",
            partitions,
        )


def _overwrite_partitions(
    load_log: LoadLog,
    df: DataFrame,
    statuses: DataFrame,
    id_col: str,
    partitions: DataFrame | None,
) -> None:
    """Overwrite the inputs' partitions, or the given ``partitions``, with ``df``."""
    table, existing_partitions = load_log.table, None
    affected_partitions = table.folders_of(statuses.filter(F.col("n_rows") > 0))
    if table.exists():
        target_partitions = table.folders_of(
            statuses if partitions is None else partitions
        )
        existing_partitions = checkpoint(
            target_partitions.join(table.sizes(), list(table.keys), "left_semi")
        )
        affected_partitions = affected_partitions.union(existing_partitions).distinct()
    with load_log.writing(checkpoint(affected_partitions)):
        table.replace(df, existing_partitions)
        load_log.record(statuses, id_col)
