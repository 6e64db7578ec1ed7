"""Window computations over long time series that avoid sending a whole series to one task.

A window partitioned by a pair or an indicator sends all of that key's rows to one task. These
operators split each series into time slices, process the slices in parallel, and pass only a few
rows per slice through the window over the whole key. Results match those of a plain window.
Bounded windows and exponential smoothing further split skewed slices into row ranges.
"""

import math
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewake.functions.times import WEEK, period_number
from ratewake.operators.crowds import (
    PART_BITS,
    find_skew_boundaries,
    estimate_num_partitions,
    with_split_index,
)
from ratewake.session import checkpoint

_SLICE_COLUMN = "_slice"


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    slice_length: timedelta | None = WEEK,
) -> DataFrame:
    """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

    ``order_by`` must start with a non-null time column and be unique within a key. Interior rows
    are computed within their slice; edge rows use a window over the boundary rows of all slices.

    If ``slice_length`` is None, slices are range partitions of roughly equal size. That costs an
    extra shuffle and a checkpoint, but also splits a series that is skewed on a single timestamp.
    """
    time_col = order_by[0]
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    series_window = Window.partitionBy(*keys).orderBy(*order_by)

    def is_near_edge(lookback: int, lookahead: int) -> Column:
        lag_time = F.lag(time_col, lookback).over(slice_window)
        lead_time = F.lead(time_col, lookahead).over(slice_window)
        return lag_time.isNull() | lead_time.isNull()

    if slice_length is None:
        partitioned = df.repartitionByRange(*keys, *order_by)
        sliced = checkpoint(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
    else:
        sliced = _assign_time_slices(df, keys, time_col, slice_length)
    window_span = before + after
    flagged = sliced.withColumns(
        {
            "_edge": is_near_edge(before, after),
            "_rim": is_near_edge(window_span, window_span),
        }
    )
    interior_rows = flagged.withColumns(build_columns(slice_window)).filter(
        ~F.col("_edge")
    )
    edge_rows = (
        flagged.filter("_rim").withColumns(build_columns(series_window)).filter("_edge")
    )
    return interior_rows.unionByName(edge_rows).drop(_SLICE_COLUMN, "_edge", "_rim")


def _assign_time_slices(
    df: DataFrame, keys: Sequence[str], time_col: str, slice_length: timedelta
) -> DataFrame:
    """Add slice IDs that increase with time: one per period, or several for a skewed period.

    The partition count scales with the row count to keep per-task sorts small.
    """
    period_df = df.withColumn("_period", period_number(time_col, slice_length))
    split_df = with_split_index(
        period_df,
        find_skew_boundaries(period_df, [*keys, "_period"], time_col),
        time_col,
        "_part",
    )
    slice_id = F.shiftleft("_period", PART_BITS) + F.col("_part")
    num_partitions = estimate_num_partitions(df, keys, time_col)
    return split_df.select(*df.columns, slice_id.alias(_SLICE_COLUMN)).repartition(
        num_partitions, *keys, _SLICE_COLUMN
    )


def with_expanding_stddev(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slice_length: timedelta = WEEK,
) -> DataFrame:
    """Add ``n_earlier`` and ``earlier_stddev`` of ``value_col`` over strictly earlier rows per key.

    A row's history consists of the earlier timestamps in its own slice plus all earlier slices.
    The two are combined through their means and variances (Chan, Golub and LeVeque, 1979), which
    avoids the catastrophic cancellation that sums of squares suffer for nearly constant values.
    """
    sliced = df.withColumn(_SLICE_COLUMN, period_number(time_col, slice_length))
    timestamp_moments = _compute_prior_moments(
        sliced, [*keys, _SLICE_COLUMN], time_col, value_col, "_near"
    )
    slice_moments = _compute_prior_moments(
        sliced, keys, _SLICE_COLUMN, value_col, "_far"
    )
    current_slice = F.col("_near")
    prior_slices = F.col("_far")
    n = current_slice["n"] + prior_slices["n"]
    between_group_ss = (
        (current_slice["mean"] - prior_slices["mean"]) ** 2
        * current_slice["n"]
        * prior_slices["n"]
        / n
    )
    stddev = F.sqrt(
        (current_slice["squares"] + prior_slices["squares"] + between_group_ss)
        / (n - 1)
    )
    expanding_stats = timestamp_moments.join(
        slice_moments, [*keys, _SLICE_COLUMN]
    ).select(
        *keys,
        time_col,
        n.alias("n_earlier"),
        F.when(n > 1, stddev).alias("earlier_stddev"),
    )
    return df.join(expanding_stats, [*keys, time_col]).select(
        *df.columns, "n_earlier", "earlier_stddev"
    )


def _compute_prior_moments(
    df: DataFrame, keys: Sequence[str], step_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Per key and step, compute ``n``, ``mean`` and the sum of squared deviations of prior steps.

    Values are centered on the first step's mean to keep the sums small.
    """
    step_stats = df.groupBy(*keys, step_col).agg(
        F.count(value_col).alias("_n"),
        F.avg(value_col).alias("_mean"),
        F.var_pop(value_col).alias("_variance"),
    )
    step_window = Window.partitionBy(*keys).orderBy(step_col)

    def prior_weighted_sum(value: Column) -> Column:
        frame = step_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.zeroifnull(F.sum(F.col("_n") * value).over(frame))

    shift = F.col("_mean") - F.col("_origin")
    prior_sums = step_stats.withColumn(
        "_origin", F.first("_mean").over(step_window)
    ).withColumns(
        {
            "_count": prior_weighted_sum(F.lit(1)),
            "_first": prior_weighted_sum(shift),
            "_second": prior_weighted_sum(F.col("_variance") + shift**2),
        }
    )
    mean_shift = F.col("_first") / F.greatest("_count", F.lit(1))
    moments = F.struct(
        F.col("_count").alias("n"),
        (F.col("_origin") + mean_shift).alias("mean"),
        F.greatest(F.col("_second") - F.col("_first") * mean_shift, F.lit(0.0)).alias(
            "squares"
        ),
    )
    return prior_sums.select(*keys, step_col, moments.alias(output_col))


def with_ewma(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    decay: float,
    slice_length: timedelta = 4 * WEEK,
) -> DataFrame:
    """Add the EWMA of ``value`` as ``smoothed`` and the previous row's as ``previous_smoothed``.

    ``smoothed = decay * previous_smoothed + (1 - decay) * value``, starting at the first value;
    ``time_col`` must be unique within a key. Unrolled over a run of rows starting from ``seed``,
    this is ``decay ** step * (seed + running sum of (1 - decay) * value * decay ** -step)``, so
    runs can be summed in parallel, and only their totals are needed to compute the seeds.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    # Cap the run length so that the weights decay ** -step stay far from overflow.
    run_length = max(1, int(math.log(1e-100, decay)))
    row_index = (
        F.row_number().over(Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(time_col))
        - 1
    )
    step = F.col("_step")
    runs = (
        _assign_time_slices(df, keys, time_col, slice_length)
        .withColumn("_place", row_index)
        .withColumns(
            {
                "_run": F.floor(F.col("_place") / run_length),
                "_step": F.col("_place") % run_length + 1,
                "_value": value,
            }
        )
        .withColumn("_weighted", (1 - decay) * F.col("_value") * F.pow(decay, -step))
    )
    run_window = Window.partitionBy(*keys, _SLICE_COLUMN, "_run").orderBy(time_col)
    running_sums = runs.join(
        _compute_run_initial_states(runs, keys, time_col, decay),
        [*keys, _SLICE_COLUMN],
        "left",
    ).withColumns(
        {
            name: F.sum("_weighted").over(
                run_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for name, frame_end in {"_through": 0, "_before": -1}.items()
        }
    )
    initial_state = F.col("_starts")[F.col("_run")]
    seed = initial_state["seed"]
    previous_ewma = F.pow(decay, step - 1) * (seed + F.zeroifnull("_before"))
    return running_sums.select(
        *df.columns,
        (F.pow(decay, step) * (seed + F.col("_through"))).alias("smoothed"),
        F.when(initial_state["rows_before"] + step > 1, previous_ewma).alias(
            "previous_smoothed"
        ),
    )


def _compute_run_initial_states(
    runs: DataFrame, keys: Sequence[str], time_col: str, decay: float
) -> DataFrame:
    """Build a map per slice from each run to its EWMA seed and the number of preceding rows."""
    series_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN, "_run")
    run_totals = (
        runs.groupBy(*keys, _SLICE_COLUMN, "_run")
        .agg(
            F.count("*").alias("_n"),
            (F.sum("_weighted") * F.pow(decay, F.count("*"))).alias("_left"),
            F.min_by("_value", time_col).alias("_opening"),
        )
        .withColumns(
            {
                "_rows": F.sum("_n").over(series_window),
                "_start": F.first("_opening").over(series_window),
            }
        )
    )
    # Beyond this many rows, decay ** distance underflows to exactly zero in double precision.
    max_lookback = math.ceil(math.log(math.ulp(0.0), decay) + math.log(0.5, decay))
    lookback_window = (
        Window.partitionBy(*keys).orderBy("_rows").rangeBetween(-max_lookback, 0)
    )
    run_end_ewma = F.aggregate(
        "_reachable",
        F.col("_start") * F.pow(decay, "_rows"),
        lambda acc, run: acc
        + run["_left"] * F.pow(decay, F.col("_rows") - run["_rows"]),
    )
    initial_state = F.struct(
        F.coalesce(F.lag("_ending").over(series_window), "_start").alias("seed"),
        (F.col("_rows") - F.col("_n")).alias("rows_before"),
    )
    return (
        run_totals.withColumn(
            "_reachable",
            F.collect_list(F.struct("_rows", "_left")).over(lookback_window),
        )
        .withColumn("_ending", run_end_ewma)
        .withColumn("_entry", F.struct("_run", initial_state))
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(F.map_from_entries(F.collect_list("_entry")).alias("_starts"))
    )


def with_global_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: Collection[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based global rank ordered by ``partition_by`` and then ``order_by``.

    Rows must be unique on those columns; ``weight`` holds the number of tied rows each represents.
    Rows are ranked within each partition, and only the partition sizes go through a single task,
    so choose partition columns whose cardinality does not grow with data volume, such as days.
    """

    def build_sort_order(names: Sequence[str]) -> list[Column]:
        return [F.desc(name) if name in descending else F.asc(name) for name in names]

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    row_weight = F.col(weight) if weight else F.lit(1)
    offsets = (
        df.groupBy(*partition_by)
        .agg(F.sum(row_weight).alias("_size"))
        .withColumn(
            "_offset",
            sum_preceding(
                F.col("_size"), Window.orderBy(*build_sort_order(partition_by))
            ),
        )
    )
    partition_window = Window.partitionBy(*partition_by).orderBy(
        *build_sort_order(order_by)
    )
    return df.join(offsets, list(partition_by)).select(
        *df.columns,
        (F.col("_offset") + sum_preceding(row_weight, partition_window) + 1).alias(
            "position"
        ),
    )
