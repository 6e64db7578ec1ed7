"""Candle table maintenance: apply vendor corrections and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.times import format_year
from ratewake.operators.bars import BAR_KEY
from ratewake.operators.price_quality import split_valid
from ratewake.operators.rows import flag_matches
from ratewake.operators.vendor import get_latest_bars
from ratewake.schemas import CANDLES_SCHEMA, PRICE_PARTITION_KEYS, STRING, build_schema
from ratewake.sources.folders import FolderTable
from ratewake.sources.lake import Lake


def corrected_candles(lake: Lake) -> FolderTable:
    """Return the corrected candle table; ``action`` marks rows as kept, replaced or inserted."""
    schema = build_schema(CANDLES_SCHEMA, action=STRING)
    return lake.table(
        "silver/corrected_candles", schema, PRICE_PARTITION_KEYS, order=("timestamp",)
    )


def accepted_candles(lake: Lake) -> FolderTable:
    """Return the table of candles that passed validation, with one row per pair and hour."""
    return lake.table(
        "silver/accepted_candles",
        CANDLES_SCHEMA,
        PRICE_PARTITION_KEYS,
        order=("timestamp",),
    )


def quarantined_candles(lake: Lake) -> FolderTable:
    """Return the table of candles that failed validation, partitioned by ``reason``."""
    schema = build_schema(CANDLES_SCHEMA, reason=STRING)
    return lake.table("quarantine/candles", schema, ("reason",))


def seed_candles(lake: Lake, candles: DataFrame) -> None:
    """Write the initial candles that vendor corrections will be applied to."""
    corrected_candles(lake).replace(candles.withColumn("action", F.lit("kept")))


def upsert_vendor_bars(lake: Lake, vendor_bars: DataFrame) -> None:
    """Upsert the latest vendor bars, replacing all existing rows with the same pair and timestamp.

    Reads only the affected pairs and rewrites only partitions with inserts or deletes. These can
    differ: a bar is written to its UTC year partition even if the old rows are in another one.
    """
    table = corrected_candles(lake)

    def find_mispartitioned_rows(bars: DataFrame) -> DataFrame:
        pair_candles = table.read_folders(bars.select("pair").distinct())
        mispartitioned = pair_candles.filter(F.col("year") != format_year("timestamp"))
        return mispartitioned.join(bars, list(BAR_KEY), "left_semi")

    table.merge(
        get_latest_bars(vendor_bars).drop("volume"),
        _apply_corrections,
        find_mispartitioned_rows,
    )


def validate_and_store_candles(lake: Lake, candles: DataFrame) -> None:
    """Validate ``candles`` and overwrite the accepted and quarantine tables with the results.

    ``candles`` must not read from either output table.
    """
    accepted, rejected = split_valid(candles)
    accepted_candles(lake).replace_all(accepted)
    quarantined_candles(lake).replace_all(rejected)


def _apply_corrections(stored: DataFrame, bars: DataFrame) -> DataFrame:
    action = F.when(F.col("known"), "replaced").otherwise("inserted")
    upserts = flag_matches(bars, stored, BAR_KEY, "known").withColumn("action", action)
    return stored.join(bars, list(BAR_KEY), "left_anti").unionByName(
        upserts.drop("known")
    )
