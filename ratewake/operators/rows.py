"""Row selection helpers that tolerate key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered in a ``rank`` column.

    Spark applies limits up to 1000 on both sides of the shuffle, so a hot key shuffles at
    most ``n`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank")


def in_order(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key``, breaking ties by input partition so that a hot key can be split."""
    return df.orderBy(key, F.spark_partition_id())


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``other`` has a row with the same ``keys``."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return df.join(other_keys, list(keys), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def upsert_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function in which updates replace all existing rows with the same ``keys``."""

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, list(keys), "left_anti").unionByName(updates)

    return upsert


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, preventing predicate pushdown from re-evaluating them.

    Spark pushes a filter through a projection by inlining the expressions, which would parse
    a document once per reference. It does not push filters through a generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
