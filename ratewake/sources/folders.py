"""Tables stored in Hive-style ``key=value`` partition directories.

Rows are only replaced in whole partitions, using Spark's dynamic partition overwrite. Partitions
that a write does not target are left unchanged.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from ratewake.functions.display import format_partition_path
from ratewake.schemas import TIMESTAMP, LONG, STRING, build_schema
from ratewake.session import broadcast_if_small, checkpoint
from ratewake.sources import staging, storage

# Maximum number of partitions to list in an IN filter for partition pruning.
MAX_NAMED_FOLDERS = 10_000
# Maximum number of partitions to read directly by path, without listing the rest of the table.
MAX_OPENED_FOLDERS = 256

_STAGING = "_staging"
# Partition values that need no escaping in a path.
_PLAIN_VALUE = re.compile("[A-Za-z0-9_-]+")
# Readers skip files whose names begin with an underscore.
_EMPTY_MARKER = {"mapreduce.output.basename": "_emptied"}
_FILE_LISTING = (
    StructType()
    .add("path", STRING, nullable=False)
    .add("modificationTime", TIMESTAMP, nullable=False)
    .add("length", LONG, nullable=False)
    .add("content", BinaryType())
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class FolderTable:
    """A table at ``path``, partitioned by string ``keys`` and sorted within files by ``order``.

    With ``rebalance``, small partitions are written as one file and large ones are split across
    tasks. Disable it when each write targets a single partition and the shuffle has no benefit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    rebalance: bool = True
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any partition contains a non-hidden file."""
        return storage.holds(
            self.spark, self.path, *[f"{key}=*" for key in self.keys], "[!_.]*"
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.load(self.path, self.format, self.schema, **self.options)
        return self._declared(df, self.schema)

    def read_folders(self, folders: DataFrame) -> DataFrame:
        """Read the distinct partitions in ``folders``, identified by all keys or a key prefix."""
        partitions = folders.take(MAX_OPENED_FOLDERS + 1)
        path_safe = all(
            _PLAIN_VALUE.fullmatch(value or "") for row in partitions for value in row
        )
        if len(partitions) > MAX_OPENED_FOLDERS or not path_safe:
            return filter_to_partitions(self.read(), folders)
        keys = self.keys[: len(folders.columns)]
        relative_paths = [
            "/".join(f"{key}={row[key]}" for key in keys) for row in partitions
        ]
        paths = storage.list_existing_paths(self.spark, self.path, relative_paths)
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(basePath=self.path, **self.options)
        return self._declared(reader.load(paths, self.format, self.schema), self.schema)

    def folders_of(self, rows: DataFrame) -> DataFrame:
        """Return the distinct partition key values in ``rows``."""
        return rows.select(*self.keys).distinct()

    def files(self) -> DataFrame:
        """List each file's partition, ``name``, ``path`` and ``length`` from metadata only."""
        listing_schema = build_schema(_FILE_LISTING, **dict.fromkeys(self.keys, STRING))
        output_schema = build_schema(listing_schema, name=STRING)
        if not self.exists():
            return empty_dataframe(self.spark, output_schema)
        df = self.spark.read.load(self.path, "binaryFile", listing_schema)
        return self._declared(
            df.withColumn("name", F.col("_metadata.file_name")), output_schema
        )

    def sizes(self) -> DataFrame:
        """Return ``n_files`` and ``n_bytes`` for each stored partition."""
        return (
            self.files()
            .groupBy(*self.keys)
            .agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self.finish_merge()
        self._writer(rows).mode("append").save(self.path)

    def replace(self, rows: DataFrame, folders: DataFrame | None = None) -> None:
        """Overwrite the partitions in ``rows`` and truncate any others listed in ``folders``.

        ``rows`` must not read from this table; use ``merge`` in that case.
        """
        self.finish_merge()
        self._swap(rows, folders)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(
            rows, checkpoint(self.folders_of(self.sizes())) if self.exists() else None
        )

    def summarize(
        self,
        source: "FolderTable",
        changes: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Recompute the partitions affected by ``changes`` from ``source`` using ``agg_fn``."""
        partitions = checkpoint(self.folders_of(changes))
        self.replace(checkpoint(agg_fn(source.read_folders(partitions))), partitions)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        get_old_partitions: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        If a change can move a row between partitions, ``get_old_partitions(changes)`` returns
        those that may contain the old rows. No others are read. ``merge_fn`` must be idempotent.
        """
        self.finish_merge()
        if not self.exists():
            self._swap(merge_fn(self.read(), changes))
            return
        changes = checkpoint(changes)
        affected, outputs = self.folders_of(changes), {}
        if get_old_partitions:
            affected = checkpoint(
                self.folders_of(get_old_partitions(changes)).union(affected).distinct()
            )
            outputs["folders"] = affected
        outputs["rows"] = merge_fn(self.read_folders(affected), changes).select(
            *self.schema.names
        )
        staging.stage_and_publish(
            self.spark, f"{self.path}/{_STAGING}", self._swap, outputs
        )

    def finish_merge(self) -> None:
        """Resume an interrupted merge, if any. Called before every write."""
        staging.resume_interrupted_publish(
            self.spark, f"{self.path}/{_STAGING}", self._swap
        )

    def _swap(self, rows: DataFrame, folders: DataFrame | None = None) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        if folders is not None:
            self._empty(
                folders.join(self.folders_of(rows), list(self.keys), "left_anti")
            )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.select(*self.schema.names)
        if self.rebalance:
            rows = rows.hint("rebalance", *self.keys)
        writer = rows.sortWithinPartitions(*self.keys, *self.order).write.format(
            self.format
        )
        return writer.options(**self.options).partitionBy(*self.keys)

    def _declared(self, df: DataFrame, schema: StructType) -> DataFrame:
        # Partition keys are never null, but Spark reads an empty partition value back as null.
        return df.fillna("", list(self.keys)).select(*schema.names)

    def _empty(self, folders: DataFrame) -> None:
        """Truncate the partitions in ``folders`` in a single job.

        Dynamic overwrite only replaces partitions it writes to, so write a hidden marker file to
        each. The marker is a CSV containing a single null, which takes no bytes.
        """
        if folders.isEmpty() or not self.exists():
            return
        markers = folders.withColumn("nothing", F.lit(None).cast(STRING)).repartition(
            *self.keys
        )
        writer = markers.write.options(
            partitionOverwriteMode="dynamic", **_EMPTY_MARKER
        )
        writer.partitionBy(*self.keys).mode("overwrite").csv(self.path)


def filter_to_partitions(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Filter ``df`` to the distinct partitions in ``folders``, identified by some or all keys."""
    partition_path = format_partition_path(folders.columns)
    partitions = folders.select(partition_path).take(MAX_NAMED_FOLDERS + 1)
    if len(partitions) > MAX_NAMED_FOLDERS:
        return df.join(folders, folders.columns, "left_semi")
    return df.filter(partition_path.isin([row[0] for row in partitions]))


def exclude_partitions(rows: DataFrame, folders: DataFrame) -> DataFrame:
    """Drop rows in the distinct partitions listed in ``folders``, which is evaluated eagerly."""
    # Unlike a partition path, JSON is unambiguous for null values and values containing a slash.
    key = F.to_json(F.array(*[F.col(name).cast(STRING) for name in folders.columns]))
    partitions = folders.select(key).take(MAX_NAMED_FOLDERS + 1)
    if len(partitions) > MAX_NAMED_FOLDERS:
        return rows.join(broadcast_if_small(folders), folders.columns, "left_anti")
    return rows.filter(~key.isin([row[0] for row in partitions]))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*columns).limit(0)
