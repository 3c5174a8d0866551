"""Community detection on the station graph using a parallel variant of the Louvain method.

Each node moves to the neighbouring community with the highest modularity gain. Once this converges, each community
is aggregated into one node and the process repeats. Sampling and tie-breaking use hashes and ids for reproducibility.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.operators.joins import join_lookup
from pedalake.session import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


class CommunityResult(NamedTuple):
    """Community assignments (station_id, community_id, trip_ends) and their modularity."""

    stations: DataFrame
    modularity: float


def detect_communities(
    routes: DataFrame, min_gain: float = 0.01, max_iterations: int = 100
) -> CommunityResult:
    """Detect communities in ``routes`` (start_station_id, end_station_id, trip_count), treated as undirected.

    A level ends when the total estimated modularity gain of the remaining moves falls below ``min_gain``, or
    with a warning after ``max_iterations``.
    """
    bidirectional_expr = "stack(2, start_station_id, end_station_id, end_station_id, start_station_id) AS (node, other)"
    raw_edges = routes.selectExpr(bidirectional_expr, "trip_count AS weight")
    edges, metrics = materialize_with_metrics(
        _summed(raw_edges), trip_ends=F.sum("weight")
    )
    stations = edges.groupBy(F.col("node").alias("station_id"), "node").agg(
        F.sum("weight").alias("trip_ends")
    )
    modularity = 0.0
    while metrics["trip_ends"]:
        membership, modularity = _move_nodes(
            edges, float(metrics["trip_ends"]), min_gain, max_iterations
        )
        if membership is None:
            break
        stations = _map_to_community(stations, "node", membership)
        edges = materialize(
            _summed(
                _map_to_community(
                    _map_to_community(edges, "node", membership), "other", membership
                )
            )
        )
    community_ids = stations.groupBy("node").agg(
        F.min("station_id").alias("community_id")
    )
    labelled = join_lookup(stations, community_ids, ["node"])
    return CommunityResult(
        labelled.select("station_id", "community_id", "trip_ends"), modularity
    )


def _move_nodes(
    edges: DataFrame, total_weight: float, min_gain: float, max_iterations: int
) -> tuple[DataFrame | None, float]:
    """Run the local moving phase and return the best membership (None if singletons are best) and its modularity.

    Simultaneous moves can cancel out each other's gains, so each iteration moves only a sample of the nodes. An
    iteration that does not improve modularity is discarded and retried with a smaller sample.
    """
    singletons = edges.groupBy("node", F.col("node").alias("community")).agg(
        F.sum("weight").alias("degree")
    )
    best, modularity, estimated_gain = _evaluate_moves(edges, singletons, total_weight)
    improved, move_fraction = False, 0.9
    for iteration in range(max_iterations):
        if estimated_gain < min_gain:
            break
        should_move = (
            F.pmod(F.xxhash64(F.lit(iteration), "node"), F.lit(1000))
            < move_fraction * 1000
        )
        moved = best.withColumn(
            "community",
            F.when(should_move, F.col("wish")).otherwise(F.col("community")),
        )
        candidate = _evaluate_moves(
            edges, moved.select("node", "community", "degree"), total_weight
        )
        if candidate[1] > modularity + 1e-9:
            (best, modularity, estimated_gain), improved = candidate, True
        else:
            move_fraction = max(0.6 * move_fraction, 0.25)
    if estimated_gain >= min_gain:
        log.warning(
            "A level ended after %d sweeps with %.3f of modularity still promised",
            max_iterations,
            estimated_gain,
        )
    return best if improved else None, modularity


def _evaluate_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: float
) -> tuple[DataFrame, float, float]:
    """Return the nodes with their target community (``wish``), the current modularity and the total estimated gain."""
    volumes = nodes.groupBy(F.col("community").alias("other")).agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    # Add a zero-weight self-loop so that each node's current community is always a candidate.
    adjacency = edges.withColumn(
        "loop", F.expr("if(node = other, weight, 0)")
    ).withColumn("weight", F.expr("weight - loop"))
    adjacency = _map_to_community(
        adjacency.union(nodes.selectExpr("node", "node", "0", "0")), "other", nodes
    )
    candidates = adjacency.groupBy("node", "other").agg(
        F.sum("weight").alias("weight"), F.sum("loop").alias("loop")
    )

    is_current = F.col("other") == F.col("community")
    degree = F.col("degree") / total_weight
    score = F.col("weight") / total_weight - degree * (
        F.col("volume") / total_weight - F.when(is_current, degree).otherwise(0)
    )
    candidate = F.struct(score.alias("fit"), is_current, "other", "size")
    by_node = (
        candidates.join(volumes, "other")
        .join(nodes, "node")
        .groupBy("node", "community", "degree")
    )
    best_moves = by_node.agg(
        F.max(candidate).alias("best"),
        F.max(F.when(is_current, candidate)).alias("own"),
        F.sum("loop").alias("loop"),
    )

    # A singleton may only join another singleton with a smaller id; otherwise the two could just swap communities.
    skip_move = F.expr("best.size = 1 AND own.size = 1 AND best.other > community")
    target_community = F.when(skip_move, F.col("community")).otherwise(
        F.col("best.other")
    )
    scored = best_moves.select(
        *nodes.columns,
        target_community.alias("wish"),
        (F.col("own.fit") + F.col("loop") / total_weight - degree * degree).alias(
            "modularity"
        ),
        (2 * (F.col("best.fit") - F.col("own.fit"))).alias("promise"),
    )
    materialized, metrics = materialize_with_metrics(
        scored, modularity=F.sum("modularity"), promise=F.sum("promise")
    )
    return materialized, metrics["modularity"], metrics["promise"]


def _map_to_community(df: DataFrame, column: str, membership: DataFrame) -> DataFrame:
    lookup = membership.select(F.col("node").alias(column), "community")
    return df.join(lookup, column).drop(column).withColumnRenamed("community", column)


def _summed(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
