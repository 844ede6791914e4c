"""Estimate the per-station reflectivity offsets that best fit the biases between overlapping stations.

The weighted least-squares problem is a linear system in the Laplacian of the overlap graph. Fixing the first station of
each network (connected component) at zero makes the solution unique; it is then centered to sum to zero. The system is
solved by the conjugate gradient method with a Jacobi preconditioner (each station's weighted degree), and each
iteration joins the edges with the stations.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, Observation

from polargrid.functions.sql import exprs, literal
from polargrid.operators.components import label_components
from polargrid.session import drop_materialized, materialize

# The solver stops once every offset is guaranteed to be within this tolerance of the exact solution, in dB.
SOLVER_TOLERANCE = 1e-7
# In exact arithmetic, one iteration per station would be enough.
STEPS_PER_STATION = 25

_SOLVER_AGGREGATES = (
    "sum(if(ease > 0, abs(residual), 0)) AS imbalance",
    "sum(heading * response) AS curvature",
    "sum(ease * residual * residual) AS error",
    "sum(ease * residual * response) AS mixed",
    "sum(ease * response * response) AS reaction",
)


def compute_station_offsets(
    biases: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return the network, neighbour count and offset of each station in the output of ``compute_overlap_bias``.

    A positive offset means the station reads too high. Raises ``ArithmeticError`` if the solver stalls or does not
    converge within ``max_steps``.
    """
    edges = materialize(
        biases.selectExpr(
            "stack(2, station_a, station_b, mean_diff, station_b, station_a, -mean_diff) AS (node, other, excess)",
            "double(n_samples) AS weight",
        )
    )
    aggregates = exprs(
        "int(count(*)) AS n_neighbours",
        "sum(weight) AS degree",
        "sum(weight * excess) AS pull",
    )
    stations = materialize(
        edges.groupBy("node").agg(*aggregates).join(label_components(edges), "node")
    )
    solved = stations.join(
        _solve_conjugate_gradient(edges, stations, max_steps), "node"
    )
    return solved.join(
        solved.groupBy("label").agg(*exprs("avg(solution) AS mean")), "label"
    ).selectExpr(
        "node AS station",
        "label AS network",
        "n_neighbours",
        "solution - mean AS offset_db",
    )


def _solve_conjugate_gradient(
    edges: DataFrame, stations: DataFrame, max_steps: int | None
) -> DataFrame:
    """Solve the Laplacian system and return each node's ``solution``.

    ``pull`` is the right-hand side, ``heading`` is the search direction, and ``ease`` is the preconditioner, which is
    zero for the fixed reference stations.
    """
    n_stations = stations.count()
    min_weight = edges.selectExpr("min(weight)").first()[0]
    preconditioner_sql = "if(node = label, 0, 1 / degree) AS ease"
    state = stations.selectExpr(
        "node",
        preconditioner_sql,
        "0D AS solution",
        "pull AS residual",
        "ease * pull AS heading",
    )
    if not n_stations:
        return state.select("node", "solution")
    previous_states = []
    for _ in range(
        1 + (STEPS_PER_STATION * n_stations if max_steps is None else max_steps)
    ):
        observation = Observation()
        observed_state = materialize(
            _with_laplacian_product(state, edges).observe(
                observation, *exprs(*_SOLVER_AGGREGATES)
            )
        )
        drop_materialized(*previous_states)
        previous_states = [observed_state]
        metrics = SimpleNamespace(**observation.get)
        # Worst-case offset error: the total residual propagates through every station over minimum-weight edges.
        if metrics.imbalance * n_stations / min_weight <= SOLVER_TOLERANCE / 2:
            return observed_state.select("node", "solution")
        if not metrics.curvature > 0:
            break
        alpha = metrics.error / metrics.curvature
        beta = max(
            0.0,
            1 + alpha * (alpha * metrics.reaction - 2 * metrics.mixed) / metrics.error,
        )
        residual_sql = f"residual - {literal(alpha)} * response"
        state = observed_state.selectExpr(
            "node",
            "ease",
            f"solution + {literal(alpha)} * heading AS solution",
            f"{residual_sql} AS residual",
            f"ease * ({residual_sql}) + {literal(beta)} * heading AS heading",
        )
    raise ArithmeticError("the calibration offsets don't converge")


def _with_laplacian_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``response``, the product of the Laplacian and the search direction ``heading``.

    Summing per-edge differences keeps low-weight edges from being lost to rounding error in high-weight ones.
    """
    return (
        edges.join(state.selectExpr("node AS other", "heading AS beside"), "other")
        .join(state, "node")
        .groupBy(*state.columns)
        .agg(*exprs("sum(weight * (heading - beside)) AS response"))
    )
