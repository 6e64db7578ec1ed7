"""Stage merge results so that an interrupted partition overwrite can be resumed.

Partition overwrite is not atomic, so a failure partway through could permanently lose existing
rows. A merge therefore stages its full result before modifying the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratewake.session import make_unique_name
from ratewake.sources import storage

_COMPLETE, _PUBLISHED = "_COMPLETE", "_PUBLISHED"


def stage_and_publish(
    spark: SparkSession,
    staging_root: str,
    publish: Callable[..., None],
    dfs: dict[str, DataFrame],
) -> None:
    """Stage ``dfs`` in a new directory under ``staging_root``, publish them, then delete it."""
    staging_dir = f"{staging_root}/{make_unique_name('staged')}"
    for name, df in dfs.items():
        df.write.parquet(f"{staging_dir}/{name}")
    storage.touch(spark, f"{staging_dir}/{_COMPLETE}")
    staged_dfs = {
        name: spark.read.schema(df.schema).parquet(f"{staging_dir}/{name}")
        for name, df in dfs.items()
    }
    publish(**staged_dfs)
    # Delete the marker first so a partially deleted directory is never treated as complete.
    storage.delete_path(spark, f"{staging_dir}/{_COMPLETE}")
    storage.delete_path(spark, staging_dir)


def resume_interrupted_publish(
    spark: SparkSession, staging_root: str, publish: Callable[..., None]
) -> None:
    """Publish fully staged results left by an interrupted run. The staged files are retained."""
    for marker in storage.glob_paths(spark, f"{staging_root}/*/{_COMPLETE}"):
        staging_dir = marker.removesuffix(f"/{_COMPLETE}")
        if not storage.exists(spark, f"{staging_dir}/{_PUBLISHED}"):
            staged_paths = storage.glob_paths(spark, f"{staging_dir}/[a-z]*")
            publish(
                **{
                    path.rpartition("/")[2]: spark.read.parquet(path)
                    for path in staged_paths
                }
            )
            storage.touch(spark, f"{staging_dir}/{_PUBLISHED}")
