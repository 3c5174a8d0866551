"""Route reports: popularity, directional imbalance and trip duration outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalake.models.gold import trip_count
from pedalake.models.silver import exclude_round_trips, filter_eligible_trips
from pedalake.operators.joins import join_lookup
from pedalake.operators.medians import histogram, with_lower_median
from pedalake.operators.ranking import top_n_per_group
from pedalake.schemas import NAMED_ROUTE_KEYS, STATION_PAIR_KEYS
from pedalake.session import materialize_with_metrics


def busiest(routes: DataFrame, count: int = 20) -> DataFrame:
    """Return the busiest routes in the route mart, ranked deterministically and with their share of all trips."""
    sort_order = [F.desc("trip_count"), *map(F.asc_nulls_last, NAMED_ROUTE_KEYS)]
    routes, metrics = materialize_with_metrics(routes, trips=F.sum("trip_count"))
    top_routes = routes.orderBy(*sort_order).limit(count)
    return top_routes.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("route_rank"),
        *routes.columns,
        (F.col("trip_count") / F.lit(metrics["trips"])).alias("trip_share"),
    )


def top_destinations(silver: DataFrame, count: int = 5) -> DataFrame:
    """Return each station's most frequent destinations, with their share of all its departures."""
    routes = trips_per_route(silver)
    departures = routes.groupBy("start_station_id").agg(
        F.sum("trip_count").alias("departures")
    )
    sort_order = [F.desc("trip_count"), F.asc("end_station_id")]
    top_routes = top_n_per_group(
        routes, ["start_station_id"], sort_order, count, "destination_rank"
    )
    share = (F.col("trip_count") / F.col("departures")).alias("trip_share")
    ranked = top_routes.join(departures, "start_station_id")
    return ranked.select(
        "start_station_id", "destination_rank", "end_station_id", "trip_count", share
    )


def pair_imbalance(silver: DataFrame) -> DataFrame:
    """Count trips in both directions for each station pair and compute their imbalance, from -1 to 1."""
    is_forward = F.col("start_station_id") < F.col("end_station_id")
    pair_keys = [
        F.least(*STATION_PAIR_KEYS).alias("station_a"),
        F.greatest(*STATION_PAIR_KEYS).alias("station_b"),
    ]
    counts = [
        F.count_if(is_forward).alias("a_to_b"),
        F.count_if(~is_forward).alias("b_to_a"),
        trip_count(),
    ]
    pairs = (
        exclude_round_trips(filter_eligible_trips(silver))
        .groupBy(*pair_keys)
        .agg(*counts)
    )
    return pairs.withColumn(
        "imbalance", (F.col("a_to_b") - F.col("b_to_a")) / F.col("trip_count")
    )


def duration_outliers(
    silver: DataFrame, min_trips: int = 10, max_deviations: float = 5
) -> DataFrame:
    """Find trips more than ``max_deviations`` median absolute deviations from their route's median duration."""
    trips = exclude_round_trips(filter_eligible_trips(silver)).select(
        "ride_id", *STATION_PAIR_KEYS, "trip_duration_seconds"
    )
    seconds = F.col("trip_duration_seconds")
    deviation = F.abs(seconds - F.col("median_seconds"))
    counts = histogram(trips, STATION_PAIR_KEYS, "trip_duration_seconds", min_trips)
    counts = with_lower_median(counts, STATION_PAIR_KEYS, seconds, "median_seconds")
    counts = with_lower_median(counts, STATION_PAIR_KEYS, deviation, "mad_seconds")
    route_stats = (
        counts.select(*STATION_PAIR_KEYS, "median_seconds", "mad_seconds")
        .where("mad_seconds > 0")
        .distinct()
    )
    outliers = join_lookup(trips, route_stats, STATION_PAIR_KEYS).where(
        deviation > max_deviations * F.col("mad_seconds")
    )
    return outliers.select(*trips.columns, "median_seconds", "mad_seconds")


def heavy_hitter_routes(silver: DataFrame, min_share: float) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips, with trip_count and total_trips.

    An exact count shuffles only one small row per route and task, so a sketch would save nothing.
    """
    routes = trips_per_route(silver)
    with_total = routes.withColumn(
        "total_trips", routes.agg(F.sum("trip_count")).scalar()
    )
    return with_total.where(F.col("trip_count") / F.col("total_trips") >= min_share)


def trips_per_route(silver: DataFrame) -> DataFrame:
    """Count eligible trips per ordered pair of station ids, ignoring station names."""
    return filter_eligible_trips(silver).groupBy(*STATION_PAIR_KEYS).agg(trip_count())
