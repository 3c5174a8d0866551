"""PageRank on the station graph, weighted by trip count.

The iteration solves ``x = 1 + damping * inflow`` without redistributing the mass of dangling nodes. Normalized to sum
to one, this equals PageRank with uniform teleportation from dangling nodes, and avoids a global sum in each step.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.operators.joins import join_lookup
from pedalake.session import materialize, materialize_with_metrics

_STEPS_PER_CYCLE = 8


def pagerank(
    routes: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank score of each station_id in ``routes`` (start_station_id, end_station_id, trip_count).

    Stops when the largest relative change in a step is at most ``tolerance``. After each cycle of steps, reduced
    rank extrapolation combines the iterates to minimize the residual, which saves about two thirds of the steps.
    This only requires collecting a few dot products to the driver.
    """
    edges = materialize(_build_transition_edges(routes, damping))
    scores = edges.where("stays").select("station_id", F.lit(1.0).alias("x0"))
    steps = range(_STEPS_PER_CYCLE)
    deltas = [f"(x{step + 1} - x{step})" for step in steps]
    last_col = f"x{_STEPS_PER_CYCLE}"
    metric_exprs = {
        f"dot_{i}_{j}": f"sum({deltas[i]} * {deltas[j]})"
        for i, j in combinations_with_replacement(steps, 2)
    }
    metric_exprs |= {
        "total": f"sum({last_col})",
        "moved": f"sum(abs{deltas[-1]})",
        "worst": f"max(abs{deltas[-1]} / {last_col})",
    }
    previous_residual = float("inf")
    extrapolate = True
    while True:
        for step in steps:
            scores = _propagate_scores(scores, edges, step)
        iterates, metrics = materialize_with_metrics(
            scores, **{name: F.expr(sql) for name, sql in metric_exprs.items()}
        )
        if not metrics["worst"] or metrics["worst"] <= tolerance:
            return iterates.select(
                "station_id", (F.col(last_col) / F.lit(metrics["total"])).alias("score")
            )
        # Plain iteration always converges, so disable extrapolation permanently if it falls below that guaranteed rate.
        extrapolate &= metrics["moved"] <= previous_residual * damping**_STEPS_PER_CYCLE
        previous_residual = metrics["moved"]
        gram_matrix = np.array(
            [[metrics[f"dot_{min(i, j)}_{max(i, j)}"] for j in steps] for i in steps]
        )
        extrapolated = sum(
            weight * F.col(f"x{step + 1}")
            for step, weight in zip(steps, _solve_extrapolation_weights(gram_matrix))
        )
        scores = iterates.select(
            "station_id", (extrapolated if extrapolate else F.col(last_col)).alias("x0")
        )


def _build_transition_edges(routes: DataFrame, damping: float) -> DataFrame:
    """Build edges with damped transition probabilities, plus a self-loop per station to retain earlier iterates."""
    departures = routes.groupBy("start_station_id").agg(
        F.sum("trip_count").alias("departures")
    )
    weight = damping * F.col("trip_count") / F.col("departures")
    weighted_routes = join_lookup(routes, departures, ["start_station_id"]).withColumn(
        "share", weight
    )
    edges = weighted_routes.selectExpr(
        "stack(3, start_station_id, end_station_id, share, false,"
        " start_station_id, start_station_id, 0D, true,"
        " end_station_id, end_station_id, 0D, true) AS (station_id, target, share, stays)"
    )
    return edges.distinct()


def _propagate_scores(scores: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    history = [
        F.expr(f"max(x{i}) FILTER (WHERE stays) AS x{i}") for i in range(step + 1)
    ]
    inflow = scores.join(edges, "station_id").groupBy(
        F.col("target").alias("station_id")
    )
    return inflow.agg(*history, F.expr(f"1 + sum(share * x{step}) AS x{step + 1}"))


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for the weights that sum to one and minimize the norm of the combined residual."""
    ridge = np.diag(1e-13 * gram_matrix.diagonal() + 1e-30 * gram_matrix.max())
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))
    return (weights / weights.sum()).tolist()
