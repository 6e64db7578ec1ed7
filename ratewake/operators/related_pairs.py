"""Cross rates and correlations for pairs that share a currency."""

from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewake.functions.figures import EPSILON
from ratewake.functions.prices import (
    is_valid_pair_format,
    is_tradable,
    split_currency_pair,
)
from ratewake.functions.times import format_month, is_on_the_hour
from ratewake.operators.alignment import explode_by_currency
from ratewake.operators.bars import compute_period_open_close, filter_valid_candles

_TRIANGLE_KEY = ("currency_a", "currency_b", "currency_c")


def compute_cross_rate_deviations(
    candles: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compute the deviation of ``ab * bc`` from ``ac`` per month and triangle of pairs ab, bc, ac.

    Triangles are enumerated from the distinct pairs before joining to prices, which are shuffled
    as one row of 24 hourly closes per pair and day.
    """
    hourly = filter_valid_candles(candles).where(
        is_on_the_hour("timestamp") & is_tradable(F.col("pair"))
    )
    closes = [
        F.max(F.when(F.col("hour") == hour, F.col("close"))) for hour in range(24)
    ]
    closes_by_day = (
        hourly.withColumn("hour", F.hour("timestamp"))
        .groupBy("pair", F.to_date("timestamp").alias("day"))
        .agg(F.array(*closes).alias("closes"))
    )

    def join_prices(df: DataFrame, edge: str, *extra_keys: str) -> DataFrame:
        pair = F.concat(*[f"currency_{vertex}" for vertex in edge])
        prices = closes_by_day.withColumnRenamed("closes", edge)
        return df.withColumn("pair", pair).join(prices, ["pair", *extra_keys])

    triangles = find_triangles(
        candles.select("pair").distinct().where(is_tradable(F.col("pair")))
    )
    triangle_prices = join_prices(
        join_prices(join_prices(triangles, "ab"), "bc", "day"), "ac", "day"
    )
    deviation = F.abs(F.col("ab") * F.col("bc") / F.col("ac") - 1)
    return (
        triangle_prices.withColumn("year_month", format_month("day"))
        .select(*_TRIANGLE_KEY, "year_month", F.inline(F.arrays_zip("ab", "bc", "ac")))
        .where(deviation.isNotNull())
        .groupBy(*_TRIANGLE_KEY, "year_month")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(deviation).alias("mean_gap"),
            F.max(deviation).alias("max_gap"),
            F.count_if(deviation > tolerance).alias("n_breaks"),
        )
    )


def find_triangles(pairs: DataFrame) -> DataFrame:
    """Find currencies a, b and c for which ab, bc and ac are all among the distinct ``pairs``.

    Edges are directed from lower- to higher-degree currencies (Chiba and Nishizeki, 1985), so
    paths end at a hub such as USD and the self-join never pairs up all of its neighbours.
    """
    degrees = explode_by_currency(pairs).groupBy("currency").count()
    for leg_name, leg in zip(("base", "quote"), split_currency_pair()):
        ranks = degrees.select(
            "currency", F.struct("count", "currency").alias(leg_name)
        )
        pairs = (
            pairs.withColumn("currency", leg).join(ranks, "currency").drop("currency")
        )
    edges = pairs.groupBy(
        F.least("base", "quote")["currency"], F.greatest("base", "quote")["currency"]
    ).agg(F.collect_list("pair"))
    triangles = (
        edges.toDF("x", "y", "xy")
        .join(edges.toDF("y", "z", "yz"), "y")
        .join(edges.toDF("x", "z", "xz"), ["x", "z"])
    )
    vertex_orderings = [
        F.struct(
            *[
                F.col(vertex).alias(name)
                for vertex, name in zip(vertices, _TRIANGLE_KEY)
            ]
        )
        for vertices in permutations("xyz")
    ]
    required_pairs = F.array(
        *[F.concat(*endpoints) for endpoints in combinations(_TRIANGLE_KEY, 2)]
    )
    return (
        triangles.select(
            F.concat("xy", "yz", "xz").alias("quoted"),
            F.inline(F.array(*vertex_orderings)),
        )
        .where(F.size(F.array_except(required_pairs, "quoted")) == 0)
        .select(*_TRIANGLE_KEY)
    )


def compute_return_correlations(
    candles: DataFrame, min_days: int = 10, block_size: int = 128
) -> DataFrame:
    """Compute the correlation of daily log returns for every two pairs that share a currency.

    A currency's pairs are split into blocks, and each task correlates two blocks as matrices.
    This avoids a row per pair combination and day, and spreads a hub currency over many tasks.
    """
    daily_bars = compute_period_open_close(
        candles.where(is_valid_pair_format(F.col("pair"))),
        F.to_date("timestamp").alias("day"),
    )
    daily_return = F.struct(
        F.unix_date("day").alias("day"),
        F.log(F.col("close") / F.col("open")).alias("value"),
    )
    return_series = daily_bars.groupBy("pair").agg(
        F.collect_list(daily_return).alias("points")
    )

    # These windows hold only pair names, and three-letter codes limit a currency to 35,151 pairs.
    currency_window = Window.partitionBy("currency")
    pair_index = F.row_number().over(currency_window.orderBy("pair")) - 1
    tiles = (
        explode_by_currency(
            candles.select("pair").distinct().where(is_valid_pair_format(F.col("pair")))
        )
        .withColumn("block", F.floor(pair_index / block_size))
        .withColumn("last_block", F.max("block").over(currency_window))
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last_block")))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
    )

    def correlate_tile(key: tuple, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        return _correlate_blocks(tile_pdf, *key, min_days)

    return (
        return_series.where(F.size("points") >= min_days)
        .join(tiles, "pair")
        .select(
            "currency", "left", "right", "block", "pair", "points.day", "points.value"
        )
        .groupBy("currency", "left", "right")
        .applyInPandas(
            correlate_tile,
            "pair_a STRING, pair_b STRING, n_days LONG, correlation DOUBLE",
        )
    )


def _correlate_blocks(
    tile_pdf: pd.DataFrame,
    currency: str,
    left_block: int,
    right_block: int,
    min_days: int,
) -> pd.DataFrame:
    pairs = tile_pdf["pair"].to_numpy()
    blocks = tile_pdf["block"].to_numpy()
    days, col_indices = np.unique(
        np.concatenate(tile_pdf["day"].tolist()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(pairs)), tile_pdf["day"].map(len))
    returns = np.full((len(pairs), len(days)), np.nan)
    returns[row_indices, col_indices] = np.concatenate(tile_pdf["value"].tolist())

    results = []
    for row in np.flatnonzero(blocks == left_block):
        pair = pairs[row]
        base, quote = pair[:3], pair[3:]
        candidates = (blocks == right_block) & (pairs > pair)
        if currency != base:
            # A pair and its inverse share both currencies; emit under only one to avoid duplicates.
            candidates &= pairs != quote + base
        overlap_mask = ~np.isnan(returns[candidates] + returns[row])
        has_min_days = overlap_mask.sum(axis=1) >= min_days
        overlap_mask = overlap_mask[has_min_days]
        candidates = np.flatnonzero(candidates)[has_min_days]
        pair_returns = np.broadcast_to(returns[row], overlap_mask.shape)
        correlation = _pearson(pair_returns, returns[candidates], overlap_mask)
        results += zip(
            [pair] * len(candidates),
            pairs[candidates],
            overlap_mask.sum(axis=1),
            correlation,
        )
    return pd.DataFrame(results, columns=["pair_a", "pair_b", "n_days", "correlation"])


def _pearson(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute row-wise correlation where ``mask`` is true; NaN if a side is nearly constant."""

    def center_and_normalize(values: np.ndarray) -> np.ndarray:
        reduce_kwargs = {"axis": 1, "where": mask, "keepdims": True}
        row_max = values.max(initial=-np.inf, **reduce_kwargs)
        row_min = values.min(initial=np.inf, **reduce_kwargs)
        deviations = np.where(mask, values - values.mean(**reduce_kwargs), 0.0)
        norm = np.linalg.norm(deviations, axis=1, keepdims=True)
        return deviations / np.where(row_max - row_min >= EPSILON, norm, np.nan)

    return (center_and_normalize(x) * center_and_normalize(y)).sum(axis=1)
