"""Maintain the table that holds the latest version of each release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.figures import surprise
from ratewake.schemas import (
    CALENDAR_PARTITION_KEYS,
    TIMESTAMP,
    LONG,
    SILVER_CALENDAR_SCHEMA,
    STRING,
    build_schema,
)
from ratewake.session import checkpoint
from ratewake.sources.folders import FolderTable
from ratewake.sources.lake import Lake

INDEX_BUCKETS = 32

_SCHEMA = build_schema(
    build_schema(event_id=LONG),
    SILVER_CALENDAR_SCHEMA,
    loaded_at=TIMESTAMP,
    first_loaded_at=TIMESTAMP,
)


def release_table(lake: Lake) -> FolderTable:
    """Return the table with one row per release, partitioned by its latest version's month."""
    return lake.table(
        "silver/releases", _SCHEMA, CALENDAR_PARTITION_KEYS, order=("event_id",)
    )


def release_index(lake: Lake) -> FolderTable:
    """Return the index of each release's current and past partitions, bucketed by ``event_id``."""
    schema = build_schema(event_id=LONG, year=STRING, month=STRING, bucket=STRING)
    return lake.table("silver/release_index", schema, ("bucket",), order=("event_id",))


def upsert_releases(lake: Lake, events: DataFrame) -> None:
    """Upsert a batch of calendar rows into the release table.

    The row with the latest ``loaded_at`` is kept in full, and a rescheduled release is removed
    from its old partition. Batches may be replayed or applied in any order.
    """
    batch = events.withColumns(
        {"surprise_factor": surprise(), "first_loaded_at": F.col("loaded_at")}
    )
    changes = checkpoint(_get_latest_versions(batch))
    existing_entries = _update_partition_index(lake, changes)
    release_table(lake).merge(
        changes,
        lambda existing, updates: _get_latest_versions(existing.unionByName(updates)),
        lambda _: existing_entries,
    )


def _update_partition_index(lake: Lake, changes: DataFrame) -> DataFrame:
    """Index the partitions in ``changes`` and return the pre-existing entries for those releases.

    The index is append-only and written before the table, so even after a failure it lists every
    partition that may contain a release.
    """

    def build_entries(df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("event_id"), F.lit(INDEX_BUCKETS)).cast("string")
        return df.select("event_id", *CALENDAR_PARTITION_KEYS, bucket.alias("bucket"))

    table = release_table(lake)
    index = release_index(lake)
    entries = build_entries(changes)
    if table.exists() and not index.exists():
        table.finish_merge()
        index.append(build_entries(table.read()))
    existing_entries = checkpoint(
        index.read_folders(index.folders_of(entries)).join(
            entries, "event_id", "left_semi"
        )
    )
    index.append(entries.join(existing_entries, entries.columns, "left_anti"))
    return existing_entries


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    row = F.struct(*versions.drop("event_id", "first_loaded_at").columns)
    return (
        versions.groupBy("event_id")
        .agg(
            F.max_by(row, "loaded_at").alias("newest"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select("event_id", "newest.*", "first_loaded_at")
    )
