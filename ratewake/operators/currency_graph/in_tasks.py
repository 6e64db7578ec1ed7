"""NumPy solvers that process each period's currency graph in one task, using O(edges) memory."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Conjugate gradient stops when the squared residual falls to this fraction of the squared returns.
# With exact arithmetic it would need at most one iteration per currency.
TOLERANCE = 1e-26
STEPS_PER_CURRENCY = 10


def chain_values(edges: DataFrame, anchor: str) -> DataFrame:
    """Find each currency's shortest path to ``anchor`` per period: ``hops``, ``via``, ``value``."""

    def compute_period_rates(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute_anchor_rates(pdf, anchor).assign(period=pdf["period"].iloc[0])

    schema = "period DATE, currency STRING, hops INT, via STRING, value DOUBLE"
    return edges.groupBy("period").applyInPandas(compute_period_rates, schema)


def fit_scores(edges: DataFrame) -> DataFrame:
    """Return ``group_code``, ``n_pairs`` and the centred ``score`` per period and currency."""
    schema = (
        "period DATE, currency STRING, group_code STRING, n_pairs LONG, score DOUBLE"
    )
    return edges.groupBy("period").applyInPandas(_fit_scores, schema)


def _index_currencies(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted currency codes and each edge's base and quote indices into them."""
    codes, indices = np.unique([*edges["base"], *edges["quote"]], return_inverse=True)
    return codes.astype(object), indices[: len(edges)], indices[len(edges) :]


def _compute_anchor_rates(edges: pd.DataFrame, anchor: str) -> pd.DataFrame:
    codes, base, quote = _index_currencies(edges)
    close = edges["close"].to_numpy()
    # One unit of `source` is worth `rate` units of `target`. Sort edges to break ties: smallest
    # target first, then the symbol that sorts first if a pair is quoted in both directions.
    source = np.concatenate([base, quote])
    target = np.concatenate([quote, base])
    sort_order = np.lexsort((np.tile(base, 2), target))
    source = source[sort_order]
    target = target[sort_order]
    rate = np.concatenate([close, 1 / close])[sort_order]

    hops = np.where(codes == anchor, 0, -1)
    value = np.where(codes == anchor, 1.0, np.nan)
    via = np.full(len(codes), None)
    while len(
        frontier_edges := np.flatnonzero((hops[source] < 0) & (hops[target] >= 0))
    ):
        new_nodes, first_indices = np.unique(source[frontier_edges], return_index=True)
        parents = target[frontier_edges[first_indices]]
        hops[new_nodes] = hops[parents] + 1
        via[new_nodes] = codes[parents]
        value[new_nodes] = rate[frontier_edges[first_indices]] * value[parents]
    nullable_hops = pd.arrays.IntegerArray(hops.astype("int32"), hops < 0)
    return pd.DataFrame(
        {"currency": codes, "hops": nullable_hops, "via": via, "value": value}
    )


def _fit_scores(edges: pd.DataFrame) -> pd.DataFrame:
    codes, base, quote = _index_currencies(edges)
    components = _label_connected_components(base, quote, len(codes))
    degree = np.bincount(np.concatenate([base, quote]))
    score = _solve_least_squares(base, quote, edges["log_return"].to_numpy(), degree)
    score -= (
        np.bincount(components, score)[components] / np.bincount(components)[components]
    )
    return pd.DataFrame(
        {
            "period": edges["period"].iloc[0],
            "currency": codes,
            "group_code": codes[components],
            "n_pairs": degree,
            "score": score,
        }
    )


def _label_connected_components(
    base: np.ndarray, quote: np.ndarray, size: int
) -> np.ndarray:
    """Label each currency with the smallest index in its connected component."""
    labels = np.arange(size)
    while (labels[base] != labels[quote]).any():
        min_labels = np.minimum(labels[base], labels[quote])
        np.minimum.at(labels, np.concatenate([base, quote]), np.tile(min_labels, 2))
        labels = labels[labels]
    return labels


def _solve_least_squares(
    base: np.ndarray, quote: np.ndarray, returns: np.ndarray, degree: np.ndarray
) -> np.ndarray:
    """Solve for the scores whose differences best fit ``returns``.

    Conjugate gradient runs on the edge list, so no currency-by-currency matrix is built.
    """
    size = len(degree)

    def net_by_node(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(base, edge_values, size) - np.bincount(
            quote, edge_values, size
        )

    score, direction = np.zeros(size), np.zeros(size)
    residual = net_by_node(returns)
    prev_norm_sq = np.inf
    threshold = TOLERANCE * (returns @ returns)
    for _ in range(STEPS_PER_CURRENCY * size):
        preconditioned_residual = residual / degree
        residual_norm_sq = residual @ preconditioned_residual
        if residual_norm_sq <= threshold:
            return score
        direction = (
            preconditioned_residual + residual_norm_sq / prev_norm_sq * direction
        )
        edge_delta = direction[base] - direction[quote]
        step_size = residual_norm_sq / (edge_delta @ edge_delta)
        score += step_size * direction
        residual = residual - step_size * net_by_node(edge_delta)
        prev_norm_sq = residual_norm_sq
    raise ArithmeticError("currency scores did not converge")
