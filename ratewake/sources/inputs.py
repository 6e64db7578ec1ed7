"""Input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewake import schemas
from ratewake.session import configure


class Inputs:
    """Lazy readers for the input tables, with explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self.data_dir = data_dir

    @property
    def payloads(self) -> DataFrame:
        """One row per fetch of a feed's monthly calendar page."""
        return repartition_for_parsing(
            self._read("calendar_payloads", schemas.CALENDAR_PAYLOADS_SCHEMA)
        )

    @property
    def price_files(self) -> DataFrame:
        """One row per input price CSV file."""
        return repartition_for_parsing(
            self._read("price_files", schemas.PRICE_FILES_SCHEMA)
        )

    @property
    def vendor_bars(self) -> DataFrame:
        """One row per hourly bar per pull from the market data vendor."""
        return self._read("vendor_bars", schemas.VENDOR_BARS_SCHEMA)

    @property
    def events(self) -> DataFrame:
        """One row per economic release per load."""
        return self._read("calendar_events", schemas.CALENDAR_EVENTS_SCHEMA)

    @property
    def candles(self) -> DataFrame:
        """One row per stored price bar."""
        return self._read("candles", schemas.CANDLES_SCHEMA)

    @property
    def predictions(self) -> DataFrame:
        """One row per pair per previous forecasting run."""
        return self._read("predictions", schemas.PREDICTIONS_SCHEMA)

    @property
    def currencies(self) -> DataFrame:
        """Lookup table mapping country names to currencies."""
        return self._read("country_currencies", schemas.COUNTRY_CURRENCIES_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` so that expensive parsing runs on all cores.

    Text compresses well, so a few input splits can hold a lot of data to parse. A scan with enough
    partitions is returned unchanged, which avoids shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
