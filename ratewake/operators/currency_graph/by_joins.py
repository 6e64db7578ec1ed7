"""Join-based solvers for currency graphs too large for one task.

Each iteration joins the edges to a state with one row per period and currency, then checkpoints
the new state. Three-letter currency codes limit each per-period window to 17,576 rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.operators.currency_graph.in_tasks import STEPS_PER_CURRENCY, TOLERANCE
from ratewake.operators.rows import first_per_key
from ratewake.session import checkpoint

_NODE = ["period", "currency"]


def chain_values(edges: DataFrame, anchor: str) -> DataFrame:
    """Find each currency's shortest path to ``anchor`` per period: ``hops``, ``via``, ``value``."""

    def build_path(hops: Column, via: Column, value: Column) -> Column:
        return F.struct(
            hops.alias("hops"), via.cast("string").alias("via"), value.alias("value")
        )

    initial_path = F.when(
        F.col("currency") == anchor, build_path(F.lit(0), F.lit(None), F.lit(1.0))
    )
    extended_path = build_path(
        F.col("best.hops") + 1, F.col("other"), F.col("rate") * F.col("best.value")
    )
    keyed_edges = edges.withColumn(
        "ends", F.concat(F.least("base", "quote"), F.greatest("base", "quote"))
    )
    adjacency = _make_bidirectional(
        first_per_key(keyed_edges, ["period", "ends"], ["base"])
    )
    return _propagate_min(adjacency, initial_path, extended_path).select(
        *_NODE, "best.*"
    )


def fit_scores(edges: DataFrame) -> DataFrame:
    """Return ``group_code``, ``n_pairs`` and the centred ``score`` per period and currency."""
    adjacency = _make_bidirectional(edges)
    components = _propagate_min(adjacency, F.col("currency"), F.col("best"))
    component_mean = F.avg("score").over(Window.partitionBy("period", "best"))
    return (
        _solve_least_squares(adjacency)
        .join(components, _NODE)
        .withColumn("score", F.col("score") - component_mean)
        .select(*_NODE, F.col("best").alias("group_code"), "n_pairs", "score")
    )


def _make_bidirectional(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with ``rate`` in units of ``other`` per ``currency``."""
    forward = edges.select("period", "base", "quote", "close", "log_return")
    backward = edges.select(
        "period", "quote", "base", 1 / F.col("close"), -F.col("log_return")
    )
    return forward.union(backward).toDF(*_NODE, "other", "rate", "log_return")


def _join_neighbour_state(
    adjacency: DataFrame, state: DataFrame, column: str
) -> DataFrame:
    """Add ``column`` from the neighbouring node's state to each edge."""
    neighbours = state.select("period", F.col("currency").alias("other"), column)
    return adjacency.join(neighbours, ["period", "other"])


def _propagate_min(adjacency: DataFrame, start: Column, message: Column) -> DataFrame:
    """Lower each node's ``best`` to the minimum ``message`` from its neighbours until stable."""
    nodes = adjacency.select(*_NODE).distinct()
    state = checkpoint(nodes.withColumns({"best": start, "changed": start.isNotNull()}))
    new_best = F.least(F.min("best"), F.min("offer"))
    while not state.filter("changed").isEmpty():
        active_edges = _join_neighbour_state(adjacency, state.filter("changed"), "best")
        state = checkpoint(
            state.unionByName(
                active_edges.select(*_NODE, message.alias("offer")),
                allowMissingColumns=True,
            )
            .groupBy(*_NODE)
            .agg(
                new_best.alias("best"),
                (~new_best.eqNullSafe(F.min("best"))).alias("changed"),
            )
        )
    return state.drop("changed")


def _solve_least_squares(adjacency: DataFrame) -> DataFrame:
    """Fit scores for all periods at once using the conjugate gradient method."""
    nodes = adjacency.groupBy(*_NODE).agg(
        F.count("*").alias("n_pairs"),
        F.sum("log_return").alias("residual"),
        F.sum(F.col("log_return") ** 2 / 2).alias("squares"),
    )
    initial_values = {
        "score": F.lit(0.0),
        "direction": F.col("residual") / F.col("n_pairs"),
        "remaining": _squared_residual_norm(),
        "enough": TOLERANCE * _sum_over_period(F.col("squares")),
    }
    state = checkpoint(nodes.withColumns(initial_values).drop("squares"))
    for _ in range(STEPS_PER_CURRENCY * state.select("currency").distinct().count()):
        if state.filter(F.col("remaining") > F.col("enough")).isEmpty():
            return state
        state = checkpoint(_conjugate_gradient_step(adjacency, state))
    raise ArithmeticError("currency scores did not converge")


def _conjugate_gradient_step(adjacency: DataFrame, state: DataFrame) -> DataFrame:
    """Run one conjugate gradient iteration, leaving the scores of converged periods unchanged."""
    direction = F.col("direction")
    residual_norm_sq = F.col("remaining")
    messages = _join_neighbour_state(adjacency, state, "direction").select(
        *_NODE, direction.alias("pull")
    )
    # A second join with the state would square Spark's size estimate on every iteration.
    aggregated = (
        state.unionByName(messages, allowMissingColumns=True)
        .groupBy(*_NODE)
        .agg(
            *[F.sum(name).alias(name) for name in (*state.drop(*_NODE).columns, "pull")]
        )
    )
    is_active = residual_norm_sq > F.col("enough")
    laplacian_product = F.col("n_pairs") * direction - F.col("pull")
    step_size = F.when(
        is_active, residual_norm_sq / _sum_over_period(direction * laplacian_product)
    ).otherwise(0.0)
    beta = F.when(is_active, _squared_residual_norm() / residual_norm_sq).otherwise(0.0)
    solution_updates = {
        "score": F.col("score") + step_size * direction,
        "residual": F.col("residual") - step_size * laplacian_product,
    }
    direction_updates = {
        "direction": F.col("residual") / F.col("n_pairs") + beta * direction,
        "remaining": _squared_residual_norm(),
    }
    return (
        aggregated.withColumns(solution_updates)
        .withColumns(direction_updates)
        .drop("pull")
    )


def _squared_residual_norm() -> Column:
    return _sum_over_period(F.col("residual") ** 2 / F.col("n_pairs"))


def _sum_over_period(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("period"))
