"""The four business marts. Each takes the silver table and aggregates only eligible trips."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.models.silver import filter_eligible_trips, station_events
from pedalake.schemas import NAMED_ROUTE_KEYS, RIDER_TYPES

STATION_DAY_KEYS = ["station_id", "activity_date"]

# All silver columns that the marts read.
MART_INPUT_COLUMNS = [
    *NAMED_ROUTE_KEYS,
    "started_at",
    "ended_at",
    "trip_duration_seconds",
    "rider_type",
    "is_complete_trip",
    "is_over24hour_trip",
]


def trips_by_station_hour(silver: DataFrame) -> DataFrame:
    """Count departures per station, date and hour. Unknown rider types are included only in the total."""
    rider_type_counts = [
        F.count_if(F.col("rider_type") == rider).alias(f"{rider}_trip_count")
        for rider in RIDER_TYPES
    ]
    hour = F.hour("started_at").alias("trip_hour")
    grouped = filter_eligible_trips(silver).groupBy(
        "start_station_id", "start_station_name", trip_date(), hour
    )
    return grouped.agg(trip_count(), *rider_type_counts)


def member_vs_casual(silver: DataFrame) -> DataFrame:
    """Compute trip count, mean and median duration per day and rider type. The median is exact below 5000 trips."""
    median = F.percentile_approx("trip_duration_seconds", 0.5, 10_000).alias(
        "median_trip_duration_seconds"
    )
    trips_with_rider_type = filter_eligible_trips(silver).where(
        F.col("rider_type").isNotNull()
    )
    return trips_with_rider_type.groupBy(trip_date(), "rider_type").agg(
        trip_count(), mean_duration(), median
    )


def popular_routes(silver: DataFrame) -> DataFrame:
    """Compute trip count and mean duration per directed route. Stored unordered; see ``sort_by_trip_count_desc``."""
    return (
        filter_eligible_trips(silver)
        .groupBy(*NAMED_ROUTE_KEYS)
        .agg(trip_count(), mean_duration())
    )


def sort_by_trip_count_desc(routes: DataFrame) -> DataFrame:
    return routes.orderBy(F.desc("trip_count"))


def station_net_flow(silver: DataFrame) -> DataFrame:
    """Compute daily departures minus arrivals per station, aggregated by station name and matched on station id.

    A station with several names on one day gets a row per combination of departure and arrival name, which
    duplicates counts. Existing consumers expect this fan-out; ``balanced_net_flow`` counts every trip once.

    Rows are range-partitioned by date before names are matched, so writing by month needs no extra shuffle.
    """
    counts_by_name = (
        _count_events_by_station_name(silver)
        .drop("last_event_at")
        .repartitionByRange("activity_date", "station_id")
    )

    def collect_name_counts(count_col: str) -> Column:
        return F.collect_list(
            F.when(F.col(count_col) > 0, F.struct("station_name", count_col))
        )

    station_days = counts_by_name.groupBy(*STATION_DAY_KEYS).agg(
        collect_name_counts("departure_count").alias("leaving"),
        collect_name_counts("arrival_count").alias("arriving"),
    )
    exploded = station_days.withColumn(
        "leaving", F.explode_outer("leaving")
    ).withColumn("arriving", F.explode_outer("arriving"))
    name = F.coalesce("leaving.station_name", "arriving.station_name").alias(
        "station_name"
    )
    counts = exploded.select(
        "station_id",
        name,
        "activity_date",
        "leaving.departure_count",
        "arriving.arrival_count",
    )
    return counts.fillna(0, ["departure_count", "arrival_count"]).select(
        "*", net_flow()
    )


def balanced_net_flow(silver: DataFrame) -> DataFrame:
    """Return one row per station and day, using that day's latest station name. Net flow sums to zero.

    Events are pre-aggregated by name, so the sort needed to pick the latest name runs only on aggregated rows.
    """
    timestamped_name = F.when(
        F.col("station_name").isNotNull(), F.struct("last_event_at", "station_name")
    )
    counts_by_name = _count_events_by_station_name(silver)
    station_days = counts_by_name.groupBy(*STATION_DAY_KEYS).agg(
        F.max(timestamped_name)["station_name"].alias("station_name"),
        F.sum("departure_count").alias("departure_count"),
        F.sum("arrival_count").alias("arrival_count"),
    )
    return station_days.select("*", net_flow())


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gold_trips_by_station_hour": trips_by_station_hour,
    "gold_member_vs_casual": member_vs_casual,
    "gold_popular_routes": popular_routes,
    "gold_station_net_flow": station_net_flow,
}

# The date column of each mart that has one.
MART_DATE_COLUMNS = {
    "gold_trips_by_station_hour": "trip_date",
    "gold_member_vs_casual": "trip_date",
    "gold_station_net_flow": "activity_date",
}


def trip_date() -> Column:
    return F.to_date("started_at").alias("trip_date")


def trip_count() -> Column:
    return F.count("*").alias("trip_count")


def mean_duration() -> Column:
    return F.avg("trip_duration_seconds").alias("avg_trip_duration_seconds")


def net_flow() -> Column:
    """Return departures minus arrivals, which is positive when a station loses bikes."""
    return (F.col("departure_count") - F.col("arrival_count")).alias("net_flow")


def _count_events_by_station_name(silver: DataFrame) -> DataFrame:
    events = station_events(filter_eligible_trips(silver), "station_name").withColumn(
        "activity_date", F.to_date("event_at")
    )
    return events.groupBy(*STATION_DAY_KEYS, "station_name").agg(
        F.count_if("is_departure").alias("departure_count"),
        F.count_if(~F.col("is_departure")).alias("arrival_count"),
        F.max("event_at").alias("last_event_at"),
    )
