"""Named queries for the reports. Each takes a session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pedalake.analytics import (
    fleet,
    rebalancing,
    ridership,
    routes,
    stations,
    summaries,
)
from pedalake.models import gold
from pedalake.models.publish import publish_silver
from pedalake.models.queries import silver_trips_keep_incomplete
from pedalake.models.silver import load_silver, build_silver_with_bike_ids
from pedalake.schemas import LEGACY
from pedalake.session import materialize
from pedalake.sources.datasets import read_raw_era, raw_trips, get_results_warehouse


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per station, with its most frequent name and position."""
    dimension = stations.build_station_dimension(load_silver(spark, data_dir))
    return (
        get_results_warehouse(spark, data_dir).table("gold.stations").replace(dimension)
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of station names and positions, after checking for gaps and overlaps."""
    versions = materialize(stations.history(load_silver(spark, data_dir)))
    if not stations.seamless_versions().violations(versions).isEmpty():
        raise ValueError("Station versions overlap or leave gaps")
    return (
        get_results_warehouse(spark, data_dir)
        .table("gold.station_history")
        .replace(versions)
    )


def trips_with_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with the station names valid at trip time, replacing inconsistent spellings."""
    silver = load_silver(spark, data_dir)
    return stations.with_station_versions(silver, stations.history(silver))


def station_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a station's departures far exceed its same-weekday mean over the previous eight weeks."""
    return stations.demand_spikes(load_silver(spark, data_dir))


def station_intraday_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks that each station needs at midnight to meet each day's demand."""
    return stations.intraday_swing(load_silver(spark, data_dir))


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a week or more in which a station had no trips."""
    return stations.idle_gaps(load_silver(spark, data_dir))


def undocked_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station, within a kilometre, to each bike that was left outside a dock."""
    trips = silver_trips_keep_incomplete(spark, data_dir)
    trips = materialize(
        trips.select("ride_id", "is_complete_trip", *stations.OBSERVATION_COLUMNS)
    )
    return stations.match_undocked_to_nearest_station(
        trips, stations.build_station_dimension(trips.where("is_complete_trip"))
    )


def daily_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bike moves that offset each day's net flow while keeping total distance low."""
    silver = load_silver(spark, data_dir)
    return rebalancing.plan_moves(
        gold.balanced_net_flow(silver), stations.build_station_dimension(silver)
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by rider type, weekday and hour."""
    return ridership.weekly_profile(load_silver(spark, data_dir))


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a management summary by year, month and rider type, with subtotals."""
    return ridership.rollup(load_silver(spark, data_dir))


def daily_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ridership with moving averages and a same-weekday year-over-year comparison."""
    return ridership.daily_trend(load_silver(spark, data_dir))


def trip_distance_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line distance and speed by year, bike type and rider type."""
    return ridership.distance_and_speed(load_silver(spark, data_dir))


def legacy_rider_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate legacy ridership by age and gender."""
    return ridership.legacy_demographics(read_raw_era(spark, data_dir, LEGACY))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty busiest routes in a deterministic order."""
    return routes.busiest(gold.popular_routes(load_silver(spark, data_dir)))


def top_destinations_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations for each station."""
    return routes.top_destinations(load_silver(spark, data_dir))


def route_pair_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional traffic imbalance for each station pair."""
    return routes.pair_imbalance(load_silver(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is an outlier for their route."""
    return routes.duration_outliers(load_silver(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with at least 0.05 percent of all trips. The reported estimates are exact counts."""
    return routes.heavy_hitter_routes(
        load_silver(spark, data_dir), 0.0005
    ).withColumnRenamed("trip_count", "estimated_trips")


def unreturned_bike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that suggest a lost bike, by start station and year."""
    return fleet.unreturned_report(silver_trips_keep_incomplete(spark, data_dir))


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips on the same bike that overlap in time."""
    return fleet.overlapping_trips(
        build_silver_with_bike_ids(raw_trips(spark, data_dir))
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, for fleet sizing."""
    return fleet.peak_concurrency(load_silver(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff relocations per station pair, with the average gap between the surrounding trips."""
    return fleet.relocations(build_silver_with_bike_ids(raw_trips(spark, data_dir)))


def bike_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage and cumulative ride time per bike, for maintenance planning."""
    return fleet.monthly_utilization(
        build_silver_with_bike_ids(raw_trips(spark, data_dir))
    )


def approx_station_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles for each station and for the whole system."""
    return summaries.duration_quantiles(load_silver(spark, data_dir))


def approx_distinct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct routes, stations and bikes by month, year and overall."""
    sketches = summaries.monthly_sketches(load_silver(spark, data_dir))
    stored = (
        get_results_warehouse(spark, data_dir)
        .table("gold.monthly_sketches")
        .replace(sketches)
    )
    return summaries.distinct_usage(stored)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic one-percent sample of each era and month as the silver table of an isolated target."""
    sampled_trips = summaries.stratified_sample(load_silver(spark, data_dir))
    published = publish_silver(
        sampled_trips, get_results_warehouse(spark, data_dir).isolated("sample")
    )
    return published.select(
        "ride_id", "schema_era", "trip_month", "started_at", "rider_type"
    )
