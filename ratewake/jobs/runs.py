"""Pipeline entry points, from raw data ingestion to forecasting."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.times import format_month
from ratewake.jobs.forecasting import forecast_year, has_forecasts
from ratewake.jobs.landing import ingest_bars, ingest_documents
from ratewake.jobs.loading import load_calendar, load_prices
from ratewake.models.trend import BoostingParams
from ratewake.operators.monthly import (
    build_labelled_features,
    monthly_features,
    monthly_totals,
)
from ratewake.session import background, checkpoint
from ratewake.settings import Bounds, Coverage
from ratewake.sources import catalog
from ratewake.sources.files import read_price_files
from ratewake.sources.lake import Lake

log = logging.getLogger(__name__)


def build_lake_features(lake: Lake, bounds: Bounds = Bounds()) -> DataFrame:
    """Build monthly features from the typed-layer data within ``bounds``."""
    return monthly_features(lake.calendar.read(bounds), lake.prices.read(bounds))


def load_typed_layer(
    lake: Lake,
    payloads: DataFrame,
    price_files: DataFrame,
    currencies: DataFrame | None = None,
) -> None:
    """Load the calendar and price tables concurrently."""
    with background(lake.spark) as submit:
        submit(load_calendar, lake, payloads, currencies)
        submit(load_prices, lake, price_files)


def load_years(
    lake: Lake,
    years: Sequence[str],
    payloads: DataFrame,
    price_files: DataFrame,
    currencies: DataFrame | None = None,
    pairs: Sequence[str] | None = None,
) -> None:
    """Load missing calendar and price data for ``years``, limiting prices to ``pairs`` if given."""
    log.info("loading %s", ", ".join(years))
    year_filter = F.col("year").isin(list(years))
    if pairs is not None:
        price_files = price_files.filter(F.col("pair").isin(list(pairs)))
    load_typed_layer(
        lake, payloads.filter(year_filter), price_files.filter(year_filter), currencies
    )


def run_year(
    lake: Lake,
    year: str,
    payloads: DataFrame,
    price_files: DataFrame,
    currencies: DataFrame | None = None,
    boosting_params: BoostingParams = BoostingParams(),
    pairs: Sequence[str] | None = None,
) -> None:
    """Run the daily job: load missing data for ``year``, refresh the catalog and forecast.

    ``pairs`` only limits which prices are loaded. The model trains on all data in the lake.
    """
    load_years(lake, [year], payloads, price_files, currencies, pairs)
    catalog.publish_catalog(lake)
    if not has_forecasts(lake, year):
        log.info("forecasting %s", year)
        forecast_year(
            lake, checkpoint(build_lake_features(lake)), year, boosting_params
        )


def backfill(
    lake: Lake,
    coverage: Coverage,
    payloads: DataFrame,
    pulls: DataFrame,
    currencies: DataFrame | None = None,
    boosting_params: BoostingParams = BoostingParams(),
) -> None:
    """Ingest, load, publish and forecast each covered year in order, skipping completed outputs.

    Each year's model trains on a feature snapshot taken after that year is loaded, so training
    can overlap with loading the next year.
    """
    totals = None
    with background(lake.spark) as submit:
        for year in coverage.years:
            log.info("loading %s", year)
            with background(lake.spark) as submit_load:
                submit_load(
                    _backfill_calendar,
                    lake,
                    coverage.of_year(year),
                    payloads,
                    currencies,
                )
                submit_load(_backfill_prices, lake, coverage.of_year(year), pulls)
            catalog.publish_catalog(lake)
            totals = (
                None
                if has_forecasts(lake, year)
                else refresh_monthly_totals(lake, year, totals)
            )
            if totals is not None:
                log.info("forecasting %s", year)
                submit(
                    forecast_year,
                    lake,
                    checkpoint(build_labelled_features(totals)),
                    year,
                    boosting_params,
                )


def refresh_monthly_totals(
    lake: Lake, year: str, previous_totals: DataFrame | None
) -> DataFrame:
    """Incrementally refresh the monthly totals after the partitions for ``year`` are loaded.

    Months that end before the earliest row in those partitions are reused from ``previous_totals``.
    """
    events = lake.calendar.read()
    candles = lake.prices.read()
    if previous_totals is None:
        return checkpoint(monthly_totals(events, candles))
    timestamps = events.select("year", "datetime_utc").union(
        candles.select("year", "timestamp")
    )
    first_month = F.unix_micros(F.date_trunc("month", F.min("datetime_utc")))
    start_micros = timestamps.filter(F.col("year") == year).agg(first_month).first()[0]
    if start_micros is None:
        return previous_totals
    start_ts = F.timestamp_micros(F.lit(start_micros))
    recomputed = monthly_totals(
        events.filter(F.col("datetime_utc") >= start_ts),
        candles.filter(F.col("timestamp") >= start_ts),
    )
    return checkpoint(
        previous_totals.filter(
            F.col("year_month") < format_month(start_ts)
        ).unionByName(recomputed)
    )


def _backfill_calendar(
    lake: Lake, coverage: Coverage, payloads: DataFrame, currencies: DataFrame | None
) -> None:
    ingest_documents(lake, payloads, coverage)
    raw_df = lake.raw_calendar.read()
    load_calendar(lake, raw_df.filter(F.col("year").isin(coverage.years)), currencies)


def _backfill_prices(lake: Lake, coverage: Coverage, pulls: DataFrame) -> None:
    ingest_bars(lake, pulls, coverage)
    raw_df = read_price_files(lake.spark, lake.raw_prices.path, lake.timeframe)
    # Ingestion keeps exact timestamps. Accept fractional seconds so file boundaries don't matter.
    load_prices(
        lake, raw_df.filter(F.col("year").isin(coverage.years)), fractional_seconds=True
    )
