"""Solve a sparse linear system over a graph by preconditioned conjugate gradients.

Uses the recurrence of Chronopoulos and Gear (1989), which computes both inner products in one
pass. Each iteration is therefore a single job: a join with the edges, an aggregation and a write.
Only a few scalar aggregates are sent to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_dimension, union_by_name
from hoopmart.workspace import materialize, store_with_metrics, staging

# ``pull`` is the matrix times the preconditioned residual; ``effect`` is it times ``direction``.
_STATE_COLUMNS = ("diagonal", "slack", "value", "residual", "direction", "effect")

# Lower bound on the scale of the relative tolerance, so that values near 0 can converge.
_MIN_SCALE = 1e-3


def solve(
    nodes: DataFrame, edges: DataFrame, tolerance: float, max_iterations: int = 1000
) -> DataFrame:
    """Return each ``node`` with a ``value`` within relative ``tolerance`` of the solution of

        diagonal * value - sum(weight * the neighbour's value) = right-hand side.

    ``edges`` has ``node``, ``neighbour`` and a positive ``weight``, in both directions. ``nodes``
    has ``node``, ``diagonal``, an initial ``value``, the initial ``residual``, and a positive
    ``slack``: the diagonal minus the node's edge weights. The largest absolute residual / slack
    then bounds the error of every value, so the accuracy is guaranteed rather than estimated.
    """
    with staging(nodes.sparkSession) as stage:
        edges = stage(edges.select("node", "neighbour", "weight"))
        state = stage(nodes.selectExpr("*", "0D AS direction", "0D AS effect"))
        prev_energy = alpha = None
        for _ in range(max_iterations):
            state, metrics = store_with_metrics(
                stage,
                _with_neighbour_sums(state, edges),
                energy=F.expr("sum(residual * residual / diagonal)"),
                curvature=F.expr("sum(pull * residual / diagonal)"),
                error=F.expr("coalesce(max(abs(residual) / slack), 0)"),
                scale=F.expr(f"greatest(min(abs(value)), {_MIN_SCALE}D)"),
            )
            if metrics["error"] <= tolerance * metrics["scale"]:
                return materialize(state.select("node", "value"), "solution")
            energy = metrics["energy"]
            beta = energy / prev_energy if prev_energy else 0.0
            alpha = energy / (
                metrics["curvature"] - (beta * energy / alpha if alpha else 0.0)
            )
            state, prev_energy = _update_solver_state(state, alpha, beta), energy
    raise ArithmeticError(
        f"no solution within {tolerance} after {max_iterations} iterations"
    )


def _with_neighbour_sums(state: DataFrame, edges: DataFrame) -> DataFrame:
    preconditioned = state.selectExpr(
        "node AS neighbour", "residual / diagonal AS scaled"
    )
    neighbour_terms = join_dimension(edges, preconditioned, ["neighbour"]).selectExpr(
        "node", "-weight * scaled AS pull"
    )
    diagonal_terms = state.selectExpr("node", *_STATE_COLUMNS, "residual AS pull")
    sums = (
        F.expr(f"double(sum({name})) AS {name}") for name in (*_STATE_COLUMNS, "pull")
    )
    return union_by_name([diagonal_terms, neighbour_terms]).groupBy("node").agg(*sums)


def _update_solver_state(state: DataFrame, alpha: float, beta: float) -> DataFrame:
    direction = F.expr("residual / diagonal") + beta * F.col("direction")
    matrix_times_direction = F.col("pull") + beta * F.col("effect")
    return state.withColumns(
        {
            "direction": direction,
            "effect": matrix_times_direction,
            "value": F.col("value") + alpha * direction,
            "residual": F.col("residual") - alpha * matrix_times_direction,
        }
    )
