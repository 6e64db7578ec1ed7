"""Graph algorithms with currencies as nodes and quoted pairs as edges.

Candles are first aggregated to one edge per pair and period, so graph size depends on the number
of pairs rather than bars. If every period's graph fits in one task, periods are solved in
parallel with NumPy. Larger graphs use iterative joins, which give the same result.
"""

from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.functions.prices import is_tradable, split_currency_pair
from ratewake.functions.times import format_month
from ratewake.operators.bars import compute_period_open_close
from ratewake.operators.currency_graph import by_joins, in_tasks
from ratewake.session import checkpoint

MAX_EDGES_PER_TASK = 1_000_000


def compute_conversion_rates(candles: DataFrame, anchor: str = "USD") -> DataFrame:
    """Compute each currency's daily ``value`` in ``anchor`` along the shortest conversion path.

    ``via`` is the next currency on the path, with ties broken by the smallest code. If a pair is
    quoted in both directions, the symbol that sorts first is used. Currencies with no path to
    the anchor on a given day have nulls.
    """
    edges = _build_edges(candles, F.to_date("timestamp"))
    return (
        _select_solver(edges)
        .chain_values(edges, anchor)
        .withColumnRenamed("period", "day")
    )


def compute_currency_strengths(candles: DataFrame) -> DataFrame:
    """Fit monthly currency strengths whose ratios best explain the returns of all pairs.

    The fit is least squares on log returns, centred within each connected component.
    """
    edges = _build_edges(candles, F.trunc("timestamp", "month"))
    scores = _select_solver(edges).fit_scores(edges)
    return scores.select(
        format_month("period").alias("year_month"),
        "currency",
        "group_code",
        "n_pairs",
        F.exp("score").alias("strength"),
    )


def _build_edges(candles: DataFrame, period: Column) -> DataFrame:
    base, quote = split_currency_pair()
    prices = compute_period_open_close(candles, period.alias("period")).filter(
        is_tradable(F.col("pair"))
    )
    log_return = F.log(F.col("close") / F.col("open")).alias("log_return")
    edges = prices.select(
        "period", base.alias("base"), quote.alias("quote"), "close", log_return
    )
    return checkpoint(edges)


def _select_solver(edges: DataFrame) -> ModuleType:
    oversized_periods = (
        edges.groupBy("period").count().filter(F.col("count") > MAX_EDGES_PER_TASK)
    )
    return in_tasks if oversized_periods.isEmpty() else by_joins
