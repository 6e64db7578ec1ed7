"""Readers for raw files written by external tools to ``key=value`` partition directories.

Each file becomes one row matching the input table schema, so the same loaders handle both sources.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake import schemas
from ratewake.settings import HOURLY
from ratewake.sources.whole_files import read_whole_files


def read_document_files(spark: SparkSession, root: str, feed_id: int = 0) -> DataFrame:
    """Read a feed's calendar documents from ``root/year=Y/month=MM``, one document per file."""
    return (
        read_whole_files(spark, root, schemas.CALENDAR_PARTITION_KEYS, "*")
        .withColumnsRenamed(
            {"id": "payload_id", "modified_at": "fetched_at", "value": "payload"}
        )
        .withColumn("feed_id", F.lit(feed_id).cast("long"))
        .select(*schemas.CALENDAR_PAYLOADS_SCHEMA.names)
    )


def read_price_files(
    spark: SparkSession, root: str, timeframe: str = HOURLY, file_pattern: str = "*.csv"
) -> DataFrame:
    """Read one timeframe's CSV files from ``root/pair=P/year=Y``, regardless of their headers.

    If a directory contains several timeframes, select one with a pattern such as ``*_h1.csv``.
    """
    return (
        read_whole_files(spark, root, schemas.PRICE_PARTITION_KEYS, file_pattern)
        .withColumnsRenamed(
            {"id": "file_id", "modified_at": "landed_at", "value": "content"}
        )
        .withColumn("timeframe", F.lit(timeframe))
        .select(*schemas.PRICE_FILES_SCHEMA.names)
    )
