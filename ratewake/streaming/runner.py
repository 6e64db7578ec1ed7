"""Helpers for reading inbox directories as streams and running streaming jobs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ratewake.sources import storage
from ratewake.sources.lake import Lake

# Cap the micro-batch size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 64 * 2**30

StreamJob = Callable[..., DataStreamWriter]


def read_inbox(lake: Lake, name: str, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving in the lake's ``inbox/<name>`` directory as a stream."""
    inbox_path = lake.path(f"inbox/{name}")
    storage.make_directory(lake.spark, inbox_path)
    reader = lake.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(inbox_path)


def write_to_inbox(lake: Lake, name: str, df: DataFrame) -> None:
    """Append rows to an inbox as Parquet files."""
    df.write.mode("append").parquet(lake.path(f"inbox/{name}"))


def build_foreach_batch_writer(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch and checkpoints to the lake."""
    checkpoint_path = lake.path(f"progress/{name}")
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    lake: Lake, job: StreamJob, input_batches: Sequence[Mapping[str, DataFrame]]
) -> None:
    """Replay historical data through a streaming job, stopping and resuming it after each input batch.

    Each input batch maps the job's stream argument names to their incoming rows.
    """
    for input_batch in input_batches:
        for name, df in input_batch.items():
            write_to_inbox(lake, name, df)
        streams = {
            name: read_inbox(lake, name, df.schema) for name, df in input_batch.items()
        }
        run_available_now(job(lake, **streams))
