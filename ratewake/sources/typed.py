"""Full and filtered reads of typed (silver) tables, which may contain externally written files.

pandas and Arrow store timestamps in nanoseconds, which Spark can only read as integers. Spark
never writes them, so only files that do not follow its naming pattern need their Parquet footers
checked. Executors read the footers, and the files are then read in place.
"""

import json
from collections.abc import Iterable, Iterator
from datetime import UTC, date, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.schemas import LONG, build_schema
from ratewake.session import broadcast_if_small
from ratewake.settings import Bounds
from ratewake.sources.folders import FolderTable, filter_to_partitions

_SPARK_FILE_NAME_PATTERN = (
    r"^part-\d+-\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}[-.]c\d+"
)
_TICKS_PER_SECOND = {"milliseconds": 10**3, "microseconds": 10**6, "nanoseconds": 10**9}


class TypedTable(FolderTable):
    """A Parquet table whose first ``order`` column is its timestamp column."""

    def read(self, bounds: Bounds = Bounds()) -> DataFrame:
        """Read the rows within ``bounds``, truncating nanosecond timestamps to microseconds.

        Date bounds apply to each row's timestamp, regardless of its partition. Partitions with
        matching rows are identified first, mostly from file statistics, and only those are read.
        """
        if not self.exists():
            return super().read()
        df = self._rows(bounds)
        return (
            filter_to_partitions(df, self.folders_of(df))
            if bounds.start or bounds.end
            else df
        )

    def _rows(self, bounds: Bounds) -> DataFrame:
        time_col = self.order[0]
        pair_filter = F.lit(True)
        if bounds.pairs is not None and "pair" in self.keys:
            pair_filter = F.col("pair").isin(list(bounds.pairs))
        time_filter = _is_within_bounds(F.col(time_col), bounds)
        is_external = ~F.col("_metadata.file_name").rlike(_SPARK_FILE_NAME_PATTERN)
        df = self.spark.read.schema(self.schema).parquet(self.path).where(pair_filter)
        if df.where(is_external).isEmpty():
            return self._declared(df.where(time_filter), self.schema)

        files = self.files().where(
            pair_filter & ~F.col("name").rlike(_SPARK_FILE_NAME_PATTERN)
        )
        time_units = broadcast_if_small(
            self._time_units(files.select(*self.keys, "name", "path"))
        )
        if time_units.where(
            F.col("ticks") == _TICKS_PER_SECOND["nanoseconds"]
        ).isEmpty():
            return self._declared(df.where(time_filter), self.schema)

        read_types = {field.name: field.dataType for field in self.schema} | {
            time_col: LONG
        }
        # The unit is unknown at scan time, but values out of bounds in every unit can be skipped.
        pushdown_filter = F.lit(False)
        for ticks_per_sec in _TICKS_PER_SECOND.values():
            pushdown_filter |= _is_within_bounds(F.col(time_col), bounds, ticks_per_sec)
        external_rows = (
            self.spark.read.schema(build_schema(**read_types))
            .parquet(self.path)
            .where(pair_filter & is_external & pushdown_filter)
            .withColumn("name", F.col("_metadata.file_name"))
            .fillna("", list(self.keys))
            .join(time_units, [*self.keys, "name"])
            .withColumn(time_col, _ticks_to_timestamp(time_col))
        )
        spark_rows = self._declared(df.where(~is_external), self.schema)
        return spark_rows.unionByName(external_rows.select(*self.schema.names)).where(
            time_filter
        )

    def _time_units(self, files: DataFrame) -> DataFrame:
        """Replace ``path`` with the ``ticks`` per second from each footer, or null if absent."""
        time_col = self.order[0]

        def read_resolution(path: str) -> int | None:
            schema = pq.read_metadata(quote(path, safe=":/@")).schema
            dtype = json.loads(
                schema.column(schema.names.index(time_col)).logical_type.to_json()
            )
            return _TICKS_PER_SECOND.get(dtype.get("timeUnit"))

        def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ticks = pa.array(
                    map(read_resolution, batch["path"].to_pylist()), pa.int64()
                )
                yield batch.drop_columns("path").append_column("ticks", ticks)

        return files.mapInArrow(
            read_footers, build_schema(files.drop("path").schema, ticks=LONG)
        )


def _is_within_bounds(
    ts: Column, bounds: Bounds, ticks_per_sec: int | None = None
) -> Column:
    """Build a date range filter. With ``ticks_per_sec``, ``ts`` is epoch time in that unit."""

    def to_bound(day: date) -> datetime | int:
        midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
        if ticks_per_sec is None:
            return midnight
        return max(-(2**63), min(int(midnight.timestamp()) * ticks_per_sec, 2**63 - 1))

    predicate = F.lit(True)
    if bounds.start:
        predicate &= ts >= to_bound(bounds.start)
    if bounds.end:
        predicate &= ts < to_bound(bounds.end)
    return predicate


def _ticks_to_timestamp(time_col: str) -> Column:
    """Convert integer epoch times to timestamps using each row's ``ticks`` per second."""
    from_nanos = F.expr(f"(`{time_col}` - pmod(`{time_col}`, 1000)) div 1000")
    from_millis_or_micros = F.col(time_col) * F.expr("1000000 div ticks")
    is_nanos = F.col("ticks") == _TICKS_PER_SECOND["nanoseconds"]
    return F.timestamp_micros(
        F.when(is_nanos, from_nanos).otherwise(from_millis_or_micros)
    )
