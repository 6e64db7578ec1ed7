"""Split skewed groups of ordered rows into ranges that each fit in one task.

Rows whose hash is divisible by the target split size become range boundaries. This needs one
narrow scan and no sort, and is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.session import broadcast_if_small

PART_ROWS = 250_000
# Bit width of a split index.
PART_BITS = 20

# Small groups can get a boundary by chance, so only split groups with at least this many.
_MIN_CUTS = 3
_SEARCH_STEPS = [1 << power for power in reversed(range(PART_BITS))]


def find_skew_boundaries(
    rows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame | None:
    """Return each skewed group's range boundaries as ``cuts``, or None if no group is skewed.

    Boundaries are values of ``position``, about ``PART_ROWS`` distinct values apart.
    """
    boundaries = broadcast_if_small(
        _sample_boundaries(rows, keys, position)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(position)).alias("cuts"))
        .filter(F.size("cuts") >= _MIN_CUTS)
    )
    return None if boundaries.isEmpty() else boundaries


def estimate_num_partitions(rows: DataFrame, keys: Sequence[str], position: str) -> int:
    """Estimate the partition count needed for about ``PART_ROWS`` distinct positions each.

    Returns at least one partition per core. Spark sizes tasks by compressed bytes, but narrow
    rows need many times that much memory during a sort.
    """
    n_splits = (
        _sample_boundaries(rows, keys, position)
        .select(*keys, position)
        .distinct()
        .count()
    )
    return max(rows.sparkSession.sparkContext.defaultParallelism, n_splits)


def with_split_index(
    rows: DataFrame, boundaries: DataFrame | None, position: str, name: str
) -> DataFrame:
    """Add each row's split index: the number of its group's boundaries at or before it."""
    if boundaries is None:
        return rows.withColumn(name, F.lit(0))

    def binary_search_step(index: Column, step: Column) -> Column:
        should_advance = F.get("cuts", index + step - 1) <= F.col(position)
        return F.when(should_advance, index + step).otherwise(index)

    boundary_count = F.aggregate(F.lit(_SEARCH_STEPS), F.lit(0), binary_search_step)
    split_index = F.when(F.col("cuts").isNull(), 0).otherwise(boundary_count)
    keys = boundaries.drop("cuts").columns
    return rows.join(boundaries, keys, "left").select(
        *rows.columns, split_index.alias(name)
    )


def _sample_boundaries(
    rows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    return rows.filter(F.xxhash64(*keys, position) % PART_ROWS == 0)
