"""Clusters stations by hourly departure profile, for example into residential, office and leisure stations."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.models.gold import trip_count
from pedalake.models.silver import filter_eligible_trips
from pedalake.session import run_concurrently, materialize_with_metrics
from pedalake.sinks.warehouse import Warehouse

CENTROIDS_TABLE = "models.station_rhythm_centres"

_HOURS = range(24)
_STATIONS_PER_TASK = 100_000

log = logging.getLogger(__name__)


def hourly_profiles(silver: DataFrame, min_trips: int) -> DataFrame:
    """Return trip_count and the 24 hourly departure shares (``inputs``) for stations with at least ``min_trips``."""
    trips = filter_eligible_trips(silver).select(
        "start_station_id", F.hour("started_at").alias("hour")
    )
    shares = F.array(
        *[F.expr(f"count_if(hour = {hour}) / count(*)") for hour in _HOURS]
    ).alias("inputs")
    return (
        trips.groupBy("start_station_id")
        .agg(trip_count(), shares)
        .where(F.col("trip_count") >= min_trips)
    )


def cluster_stations(
    silver: DataFrame,
    warehouse: Warehouse,
    num_clusters: int = 4,
    min_trips: int = 20,
    restarts: int = 8,
    max_iterations: int = 500,
) -> DataFrame:
    """Save the centroids of the best of several k-means runs; return each station's cluster and centroid distance."""
    profiles, metrics = materialize_with_metrics(
        hourly_profiles(silver, min_trips), stations=F.count("*")
    )
    # MLlib fails if k is 1 or exceeds the number of distinct points.
    num_clusters = profiles.select("inputs").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        model = _fit_best_kmeans(
            profiles, metrics["stations"], num_clusters, restarts, max_iterations
        )
        if model.summary.numIter >= max_iterations:
            log.warning(
                "The best clustering stopped after %d iterations without converging",
                max_iterations,
            )
        assignments = model.transform(
            profiles.withColumn("features", array_to_vector("inputs"))
        )
    else:
        assignments = profiles.withColumn("cluster_no", F.lit(0))

    means = F.array(*[F.expr(f"avg(inputs[{hour}])") for hour in _HOURS]).alias(
        "centre"
    )
    centroids = warehouse.table(CENTROIDS_TABLE).replace(
        assignments.groupBy("cluster_no").agg(means)
    )
    squared_diffs = F.zip_with(
        "inputs", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    joined = assignments.join(centroids, "cluster_no")
    return joined.select(
        "start_station_id",
        "trip_count",
        "cluster_no",
        distance.alias("centre_distance"),
    )


def _fit_best_kmeans(
    profiles: DataFrame,
    station_count: int,
    num_clusters: int,
    restarts: int,
    max_iterations: int,
) -> KMeansModel:
    # MLlib samples initial centroids per partition, so partition and sort deterministically for reproducible results.
    partitioned = profiles.repartition(
        1 + station_count // _STATIONS_PER_TASK, "start_station_id"
    )
    points = partitioned.sortWithinPartitions("start_station_id").select(
        array_to_vector("inputs").alias("features")
    )

    def fit(seed: int) -> KMeansModel:
        # Each initialization step adds at least one centroid, even with very few points.
        estimator = KMeans(
            k=num_clusters,
            initSteps=num_clusters - 1,
            seed=seed,
            maxIter=max_iterations,
        )
        return estimator.setPredictionCol("cluster_no").fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return -sum(size > 0 for size in model.summary.clusterSizes), round(
            model.summary.trainingCost, 9
        )

    points.cache()
    try:
        return min(
            run_concurrently(profiles.sparkSession, fit, range(restarts)),
            key=selection_key,
        )
    finally:
        points.unpersist()
