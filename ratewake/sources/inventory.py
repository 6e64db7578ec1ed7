"""Partition-level statistics and load status for a lake."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.display import format_partition_path
from ratewake.session import checkpoint
from ratewake.sources.lake import Lake
from ratewake.sources.load_log import LoadLog


def summarize_partitions(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the path, year, row count and time range of each non-empty partition."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )
        .fillna("", list(keys))
        .select(
            format_partition_path(keys).alias("folder"),
            "year",
            "n_rows",
            "first_time",
            "last_time",
        )
    )


def typed_folders(lake: Lake) -> DataFrame:
    """Summarize the typed partitions of each ``dataset``, including incomplete ones."""
    calendar = summarize_partitions(
        lake.calendar.read(), lake.calendar.keys, "datetime_utc"
    )
    prices = summarize_partitions(lake.prices.read(), lake.prices.keys, "timestamp")
    return calendar.select(F.lit("calendar").alias("dataset"), "*").unionByName(
        prices.withColumn("dataset", F.lit("prices"))
    )


def summarize_raw_partitions(
    lake: Lake, payloads: DataFrame, price_files: DataFrame
) -> DataFrame:
    """Return input size, failure count and typed row statistics per dataset and raw partition."""

    def summarize(
        dataset: str, inputs: DataFrame, content_col: str, log: LoadLog
    ) -> DataFrame:
        partition_path = format_partition_path(log.table.keys).alias("folder")
        failure_counts = (
            log.failures().groupBy(partition_path).agg(F.count("*").alias("n_failed"))
        )
        return (
            inputs.groupBy(partition_path)
            .agg(
                F.count("*").alias("n_files"),
                F.sum(F.octet_length(content_col)).alias("n_bytes"),
            )
            .join(failure_counts, "folder", "left")
            .withColumn("dataset", F.lit(dataset))
        )

    return (
        summarize("calendar", payloads, "payload", lake.calendar_log)
        .unionByName(summarize("prices", price_files, "content", lake.prices_log))
        .join(typed_folders(lake).drop("year"), ["dataset", "folder"], "left")
        .fillna(0, ["n_failed", "n_rows"])
    )


def list_attempted_partitions(lake: Lake) -> DataFrame:
    """Return a snapshot of the partition paths (``folder``) of all inputs processed so far."""
    return _get_partition_labels(lake, LoadLog.outcomes)


def finished_folders(lake: Lake) -> DataFrame:
    """Return a snapshot of the paths (``folder``) of all complete typed partitions."""
    return _get_partition_labels(lake, LoadLog.finished_folders)


def _get_partition_labels(
    lake: Lake, read_log: Callable[[LoadLog], DataFrame]
) -> DataFrame:
    calendar, prices = (
        read_log(log).select(format_partition_path(log.table.keys).alias("folder"))
        for log in (lake.calendar_log, lake.prices_log)
    )
    return checkpoint(calendar.unionByName(prices))
