"""Read large numbers of small files from ``key=value`` partition directories, one row per file.

Spark's file sources hold every file's status on the driver and assign about 32 files to a task,
however small they are. Here, tasks build the listing as a DataFrame using Arrow, the read is
partitioned by total size, and a file is opened only if its row passes the partition filters.
Filesystems, glob patterns and compressed files that Arrow cannot handle fall back to Spark's reader.
"""

import math
import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ratewake.schemas import TIMESTAMP, LONG, STRING, build_schema
from ratewake.session import checkpoint
from ratewake.sources import storage
from ratewake.sources.folders import empty_dataframe

TASK_BYTES = 32 << 20
# Opening a file costs about as much as parsing this many bytes.
OPEN_COST_BYTES = 1 << 10

_WHOLE_FILE = build_schema(id=LONG, modified_at=TIMESTAMP, value=STRING)
# Paths are relative to the root. Length is null for directories.
_ENTRY = build_schema(
    path=STRING, uri=STRING, name=STRING, length=LONG, modified_ms=LONG
)
_EMPTY_KEY = "__HIVE_DEFAULT_PARTITION__"
_HIDDEN = r"/\.|(/_[^/=]*|\._COPYING_)(/|\z)"
_COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd)\z"
_HADOOP_GLOB = re.compile(r"[{\\^]")
_ESCAPED_IN_URI = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


def read_whole_files(
    spark: SparkSession, root: str, keys: tuple[str, ...], pattern: str
) -> DataFrame:
    """Return ``id``, ``modified_at``, text ``value`` and partition keys for files matching ``pattern``.

    Files are listed eagerly, and empty or hidden files are skipped. The ``id`` is a hash of the
    file's URI, so it is stable across runs.
    """
    root_uri = storage.qualify_path(spark, root)
    if _HADOOP_GLOB.search(pattern) or not _is_arrow_accessible(root_uri):
        return read_with_spark(spark, root, keys, pattern)
    files_df = checkpoint(_list_files(spark, root_uri, keys, pattern))
    cost_bytes, n_compressed = files_df.agg(
        F.sum(F.col("length") + OPEN_COST_BYTES),
        F.count_if(F.col("path").rlike(_COMPRESSED)),
    ).first()
    if cost_bytes is None:
        return _empty_files_dataframe(spark, keys)
    if n_compressed:
        return read_with_spark(spark, root, keys, pattern)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(cost_bytes / TASK_BYTES)
    )
    return files_df.repartition(n_tasks).select(
        "id",
        "modified_at",
        _read_file_bytes(root_uri).cast(STRING).alias("value"),
        *keys,
    )


def read_with_spark(
    spark: SparkSession, root: str, keys: tuple[str, ...], pattern: str
) -> DataFrame:
    """Read the same rows as ``read_whole_files`` with Spark's text reader, best for fewer, larger files."""
    if not storage.holds(spark, root, *[f"{key}=*" for key in keys], pattern):
        return _empty_files_dataframe(spark, keys)
    return (
        spark.read.schema(build_schema(value=STRING, **dict.fromkeys(keys, STRING)))
        .text(root, wholetext=True, pathGlobFilter=pattern)
        .select(
            F.xxhash64("_metadata.file_path").alias("id"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            "value",
            *keys,
        )
        .fillna("", list(keys))
    )


def _empty_files_dataframe(spark: SparkSession, keys: tuple[str, ...]) -> DataFrame:
    return empty_dataframe(
        spark, build_schema(_WHOLE_FILE, **dict.fromkeys(keys, STRING))
    )


def _open_filesystem(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(root, safe=":/@"))


def _is_arrow_accessible(root: str) -> bool:
    try:
        fs, base_path = _open_filesystem(root)
        return fs.get_file_info(base_path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_files(
    spark: SparkSession, root: str, keys: tuple[str, ...], pattern: str
) -> DataFrame:
    """List files one partition level at a time, scanning each level's directories in parallel."""
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    for key in keys:
        partition_value = F.substr("name", F.lit(len(f"{key}=") + 1))
        folders = (
            _list_entries(folders, root, f"{key}=*")
            .where(F.col("length").isNull())
            .withColumn(
                key,
                F.when(partition_value != _EMPTY_KEY, partition_value).otherwise(""),
            )
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return (
        _list_entries(folders, root, pattern, recursive=True)
        .where(F.col("length") > 0)
        .select(
            F.xxhash64("uri").alias("id"),
            F.timestamp_millis("modified_ms").alias("modified_at"),
            "path",
            "length",
            *keys,
        )
    )


def _list_entries(
    folders: DataFrame, root: str, pattern: str, recursive: bool = False
) -> DataFrame:
    """List non-hidden entries in ``folders`` matching ``pattern``, with their parent partition keys."""
    schema = build_schema(
        _ENTRY, **dict.fromkeys(folders.drop(*_ENTRY.names).columns, STRING)
    )
    arrow_schema = to_arrow_schema(schema)

    def entry_to_row(entry: FileInfo, base_path: str) -> dict:
        path = entry.path.removeprefix(base_path)
        return {
            "path": path,
            "uri": _ESCAPED_IN_URI.sub(lambda match: quote(match[0]), root + path),
            # Spark decodes each percent-escape in a directory name as a single character.
            "name": unquote(entry.base_name, "latin-1"),
            "length": entry.size if entry.is_file else None,
            "modified_ms": (entry.mtime_ns or 0) // 10**6,
        }

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _open_filesystem(root)
        for batch in batches:
            for folder in batch.to_pylist():
                selector = FileSelector(base_path + folder["path"], recursive=recursive)
                entries = [
                    folder | entry_to_row(entry, base_path)
                    for entry in fs.get_file_info(selector)
                    if fnmatchcase(entry.base_name, pattern)
                ]
                yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return folders.mapInArrow(list_folders, schema).where(~F.col("path").rlike(_HIDDEN))


def _read_file_bytes(root: str) -> Column:
    """Return the bytes of the file at ``path`` as a lazy column, so filtered-out files are not read."""

    @F.arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        fs, base_path = _open_filesystem(root)

        def read_file(path: str) -> bytes:
            with fs.open_input_file(base_path + path) as file:
                return file.read()

        return pa.array([read_file(path) for path in paths.to_pylist()], pa.binary())

    return read_files("path")
