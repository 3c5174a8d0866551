"""Fleet usage reports. Only legacy trips have a bike id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.analytics.ridership import trip_year
from pedalake.functions.calendar import HOUR_SECONDS, month_start, time_bucket
from pedalake.models.gold import trip_count
from pedalake.models.silver import (
    filter_eligible_trips,
    station_events,
    filter_known_bikes,
)
from pedalake.operators.balances import compute_daily_extremes
from pedalake.operators.intervals import find_overlapping_pairs
from pedalake.operators.sequences import cumulative_window, with_previous_row
from pedalake.schemas import STATION_PAIR_KEYS


def unreturned_report(trips: DataFrame) -> DataFrame:
    """Count undocked and over-24-hour trips per start station and year. The input must include incomplete trips."""
    is_undocked = F.col("end_station_id").isNull()
    is_over_24h = F.col("is_over24hour_trip")
    counts = trips.groupBy("start_station_id", trip_year()).agg(
        trip_count(),
        F.count_if(is_undocked).alias("undocked_count"),
        F.count_if(is_over_24h).alias("over24hour_count"),
        F.count_if(is_undocked | is_over_24h).alias("suspect_count"),
    )
    return counts.withColumn(
        "suspect_share", F.col("suspect_count") / F.col("trip_count")
    )


def overlapping_trips(silver: DataFrame) -> DataFrame:
    """Find all pairs of trips on the same bike that overlap in time, which indicates invalid data."""
    pairs = find_overlapping_pairs(
        filter_known_bikes(silver), "bike_id", "ride_id", "started_at", "ended_at"
    )
    return pairs.withColumnsRenamed(
        {"first_id": "first_ride_id", "second_id": "second_ride_id"}
    )


def peak_concurrency(silver: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips, measured at checkouts, and when it is first reached."""
    net_change = F.sum(F.when(F.col("is_departure"), 1).otherwise(-1))
    checkout_change = F.when(F.bool_or("is_departure"), net_change)
    events = station_events(filter_eligible_trips(silver)).groupBy("event_at")
    daily = compute_daily_extremes(
        events.agg(
            net_change.alias("net"),
            checkout_change.alias("high"),
            checkout_change.alias("low"),
        ),
        [],
    )
    # This window is unpartitioned, but its input has only one row per calendar day.
    active_at_midnight = F.sum("net").over(cumulative_window([], "day")) - F.col("net")
    peaks = daily.select(
        F.col("day").alias("trip_date"),
        (active_at_midnight + F.col("high")).alias("peak_trips"),
        F.col("high_at").alias("peak_at"),
    )
    return peaks.where(F.col("peak_trips").isNotNull())


def relocations(silver: DataFrame) -> DataFrame:
    """Count staff relocations per station pair, inferred from trips that start away from the bike's last station."""
    trips = filter_known_bikes(silver).select(
        "bike_id", "ride_id", "started_at", "ended_at", *STATION_PAIR_KEYS
    )
    hour = time_bucket("started_at", HOUR_SECONDS)
    lagged = with_previous_row(
        trips,
        ["bike_id"],
        hour,
        ["started_at", "ride_id"],
        "end_station_id",
        "ended_at",
    )
    gap_seconds = (
        F.unix_micros("started_at") - F.unix_micros("previous.ended_at")
    ) / 1e6
    from_station = F.col("previous.end_station_id")
    to_station = F.col("start_station_id")
    moves = lagged.where((from_station != to_station) & (gap_seconds >= 0))
    return moves.groupBy(
        from_station.alias("from_station_id"), to_station.alias("to_station_id")
    ).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("bike_id").alias("bike_count"),
        F.avg(gap_seconds).alias("avg_gap_seconds"),
    )


def monthly_utilization(silver: DataFrame) -> DataFrame:
    """Compute monthly usage and cumulative ride time per bike. Active days use a bitmask to avoid a shuffle."""
    day_mask = F.bit_or(F.expr("shiftleft(1L, day(started_at))"))
    by_month = filter_known_bikes(filter_eligible_trips(silver)).groupBy(
        "bike_id", month_start("started_at").alias("month_start")
    )
    usage = by_month.agg(
        trip_count(),
        F.bit_count(day_mask).alias("active_days"),
        F.sum("trip_duration_seconds").alias("ride_seconds"),
    )
    return usage.withColumn(
        "lifetime_seconds",
        F.sum("ride_seconds").over(cumulative_window(["bike_id"], "month_start")),
    )
