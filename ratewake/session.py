"""Spark session configuration, checkpointing and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
# Size limit for variable-length columns (cast to string), which a row count alone does not bound.
MAX_BROADCAST_BYTES = 32 << 20

_UNBOUNDED_TYPES = ("string", "binary", "array", "map", "struct")
_OWN_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(config: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``config``."""
    builder = SparkSession.builder.appName("ratewake")
    return configure(
        builder.config(map=_OWN_SESSION_SETTINGS | (config or {})).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, as the library requires, and apply tuning defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _default_tuning_config(
        spark.sparkContext.defaultParallelism
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _default_tuning_config(parallelism: int) -> dict[str, str]:
    """Return defaults for unset Spark options. They affect performance, never results."""
    return {
        # Writing many small partitions is bound by file creation, not data volume. The 1 MB
        # default would coalesce all of an incremental load's partitions into a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # Prefer a shuffled hash join to sort-merge when every partition of one side is this small.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # The default INT96 timestamps have no statistics, which prevents data skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # The default uses one task per directory, whose overhead exceeds the cost of the listing.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(32, 4 * parallelism)
        ),
    }


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratewake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_name(purpose: str) -> str:
    """Generate a unique directory or namespace name prefixed with ``purpose``."""
    return f"{purpose}_{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{make_unique_name(purpose)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it is within the row and byte limits.

    Spark learns an aggregate's actual size only after it has started shuffling the other side of
    the join. Measuring first avoids that shuffle; a large DataFrame is joined as usual.
    """
    checkpointed = checkpoint(df)
    varlen_cols = [
        c for c, dtype in checkpointed.dtypes if dtype.startswith(_UNBOUNDED_TYPES)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *(F.col(c).cast("string") for c in varlen_cols))
    )
    n_rows, n_bytes = checkpointed.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    is_small = n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
    return checkpointed.hint("broadcast") if is_small else checkpointed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` callable that runs Spark jobs in background threads.

    On exit, wait for all submitted work and raise the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable[..., Any], *args: Any) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
