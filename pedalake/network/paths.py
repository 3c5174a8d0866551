"""Shortest travel times over the routes observed in the trip data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.models.silver import exclude_round_trips, filter_eligible_trips
from pedalake.operators.medians import histogram, with_lower_median
from pedalake.schemas import STATION_PAIR_KEYS
from pedalake.session import materialize, materialize_with_metrics

_STEPS_PER_CYCLE = 6


def compute_route_times(silver: DataFrame) -> DataFrame:
    """Compute trip_count and exact median_seconds for each route between two different stations."""
    counts = histogram(
        exclude_round_trips(filter_eligible_trips(silver)),
        STATION_PAIR_KEYS,
        "trip_duration_seconds",
    )
    medians = with_lower_median(
        counts, STATION_PAIR_KEYS, F.col("trip_duration_seconds"), "median_seconds"
    )
    return medians.select(
        *STATION_PAIR_KEYS, F.col("group_size").alias("trip_count"), "median_seconds"
    ).distinct()


def shortest_times_from_hub(silver: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest time from the busiest station to each reachable station, breaking ties by fewest legs."""
    routes = materialize(compute_route_times(silver))
    departures = routes.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.sum("trip_count").alias("trips")
    )
    hub = (
        departures.orderBy(F.desc("trips"), "station_id").limit(1).select("station_id")
    )
    return shortest_times(routes.where(F.col("trip_count") >= min_trips), hub)


def shortest_times(routes: DataFrame, origins: DataFrame) -> DataFrame:
    """Run Bellman-Ford from ``origins`` over ``routes``, weighted by median_seconds, until convergence.

    Each step relaxes only the edges of stations that improved in the previous step. A zero-cost self-loop carries
    each station's best distance forward, so each step reads the previous result only once.
    """
    stations = (
        routes.select(F.col("end_station_id").alias("station_id"))
        .unionByName(origins)
        .distinct()
    )
    self_loops = stations.selectExpr(
        "station_id", "station_id AS target", "0L AS seconds", "0 AS legs"
    )
    edges = materialize(
        self_loops.union(routes.select(*STATION_PAIR_KEYS, "median_seconds", F.lit(1)))
    )
    distances = origins.selectExpr(
        "station_id", "0L AS total_seconds", "0 AS leg_count", "true AS improved"
    )
    path_cost = F.expr(
        "struct(total_seconds + seconds AS total_seconds, leg_count + legs AS leg_count)"
    )
    cost_aggs = [
        F.min(path_cost).alias("best"),
        F.min(F.when(F.col("legs") == 0, path_cost)).alias("known"),
    ]
    while True:
        for _ in range(_STEPS_PER_CYCLE):
            candidates = distances.join(edges, "station_id").where(
                "improved OR legs = 0"
            )
            best_paths = candidates.groupBy(F.col("target").alias("station_id")).agg(
                *cost_aggs
            )
            distances = best_paths.selectExpr(
                "station_id", "best.*", "NOT best <=> known AS improved"
            )
        distances, metrics = materialize_with_metrics(
            distances, improved=F.count_if("improved")
        )
        if not metrics["improved"]:
            return distances.drop("improved")
