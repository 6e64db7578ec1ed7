"""The layout of a lake: raw (bronze), typed (silver) and derived (gold) tables under one root."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewake import schemas
from ratewake.schemas import CALENDAR_PARTITION_KEYS, PRICE_PARTITION_KEYS
from ratewake.session import configure, make_scratch_path, make_unique_name
from ratewake.settings import HOURLY, PERIOD_FORMATS, LiveLayout
from ratewake.sources import storage
from ratewake.sources.folders import FolderTable
from ratewake.sources.load_log import LoadLog
from ratewake.sources.typed import TypedTable

DEFAULT_NAMESPACE = "ratewake"

# Partition keys of most streaming tables; see ``LiveLayout``.
LIVE_PARTITION_KEYS = ("period", "bucket")

_RAW_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    # Each raw file is validated as a whole, so it must fit in a task's memory.
    "maxRecordsPerFile": "200000",
}


class Lake:
    """All tables under ``root``, which may be any path or URI that Spark can write to.

    A lake stores prices for one ``timeframe`` and is registered in the catalog as ``namespace``.
    Streaming tables are partitioned by the ``live`` layout, which must not change between runs.
    Concurrent writes to the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        timeframe: str = HOURLY,
        live: LiveLayout = LiveLayout(),
    ) -> None:
        self.spark = configure(spark)
        self.root = storage.qualify_path(spark, root)
        self.namespace = namespace
        self.timeframe = timeframe
        self.live = live

        self.raw_calendar = self.table(
            "bronze/calendar", schemas.CALENDAR_PAYLOADS_SCHEMA, CALENDAR_PARTITION_KEYS
        )
        self.raw_prices = self.table(
            f"bronze/prices_{timeframe}",
            schemas.BRONZE_PRICES_SCHEMA,
            PRICE_PARTITION_KEYS,
            order=("timestamp",),
            format="csv",
            options=_RAW_CSV_OPTIONS,
        )
        self.calendar = TypedTable(
            self.spark,
            self.path("silver/calendar"),
            schemas.SILVER_CALENDAR_SCHEMA,
            CALENDAR_PARTITION_KEYS,
            order=("datetime_utc",),
        )
        self.prices = TypedTable(
            self.spark,
            self.path(f"silver/prices_{timeframe}"),
            schemas.SILVER_PRICES_SCHEMA,
            PRICE_PARTITION_KEYS,
            order=("timestamp",),
            options={"compression": "snappy"},
        )
        self.calendar_log = LoadLog(self.calendar, self.path("logs/calendar"))
        self.prices_log = LoadLog(self.prices, self.path(f"logs/prices_{timeframe}"))
        self.predictions = self.table(
            "gold/predictions", schemas.PREDICTIONS_SCHEMA, ("year",)
        )

    @classmethod
    def scratch(cls, spark: SparkSession, live: LiveLayout = LiveLayout()) -> "Lake":
        """Create an empty lake with a unique namespace under the checkpoint directory."""
        return cls(
            spark, make_scratch_path(spark, "lake"), make_unique_name("lake"), live=live
        )

    def path(self, name: str) -> str:
        """Return the full path of ``name`` under the lake root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType, keys: tuple[str, ...], **kwargs
    ) -> FolderTable:
        """Return a table under the lake root, partitioned by ``keys``."""
        return FolderTable(self.spark, self.path(name), schema, keys, **kwargs)

    def period_of(self, time_col: str) -> Column:
        """Derive a streaming table's ``period`` partition value from ``time_col``."""
        return F.date_format(time_col, PERIOD_FORMATS[self.live.period])

    def bucket_of(self, key_col: str) -> Column:
        """Derive a streaming table's ``bucket`` partition value by hashing ``key_col``."""
        return F.pmod(F.xxhash64(key_col), F.lit(self.live.buckets)).cast("string")

    def filed(self, df: DataFrame, time_col: str, key_col: str) -> DataFrame:
        """Add the ``period`` and ``bucket`` partition columns."""
        return df.withColumns(
            {"period": self.period_of(time_col), "bucket": self.bucket_of(key_col)}
        )

    def model_path(self, name: str) -> str:
        """Return the trend model path for a run year or named experiment."""
        return self.path(f"models/trend/{name}")
