"""The warehouse's 40 data tests: 12 on silver and 28 on the marts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.models.silver import filter_eligible_trips
from pedalake.quality.expectations import (
    DataTest,
    RowTest,
    accepted_range,
    accepted_values,
    not_null,
    total_within,
    unique,
)
from pedalake.schemas import RIDER_TYPES

# Sanity bounds for trip timestamps and durations.
MIN_TRIP_TIMESTAMP = datetime(2013, 1, 1, tzinfo=UTC)
MAX_TRIP_DURATION_SECONDS = 999_999_999


def trip_tests(run_time: datetime) -> list[DataTest]:
    """Return the tests that apply to all conformed trips. Trip timestamps must not be later than ``run_time``."""
    return [
        unique("ride_id"),
        *not_null("ride_id", "started_at", "ended_at", "trip_duration_seconds"),
        accepted_range("started_at", MIN_TRIP_TIMESTAMP, run_time),
        accepted_range("ended_at", MIN_TRIP_TIMESTAMP, run_time),
        accepted_range("trip_duration_seconds", 1, MAX_TRIP_DURATION_SECONDS),
        accepted_values("rider_type", RIDER_TYPES),
        RowTest("started_before_ended", "started_at", F.expr("started_at >= ended_at")),
    ]


def silver_tests(run_time: datetime) -> list[DataTest]:
    """Return the trip tests plus not-null tests for silver's two quality flags."""
    return [*trip_tests(run_time), *not_null("is_over24hour_trip", "is_complete_trip")]


def mart_tests(silver: DataFrame) -> dict[str, list[DataTest]]:
    """Return the tests for each mart, given the silver table the marts were built from."""
    return {
        "gold_trips_by_station_hour": [
            *not_null("start_station_id", "trip_date", "trip_hour"),
            *not_null("trip_count", "member_trip_count", "casual_trip_count"),
            accepted_range("trip_hour", 0, 23),
            accepted_range("trip_count", 0),
            total_within(
                "not_exceed_silver", "trip_count", filter_eligible_trips(silver)
            ),
        ],
        "gold_member_vs_casual": [
            *not_null("trip_date", "rider_type"),
            *not_null(
                "trip_count",
                "avg_trip_duration_seconds",
                "median_trip_duration_seconds",
            ),
            accepted_range("trip_count", 0),
            accepted_values("rider_type", RIDER_TYPES),
        ],
        "gold_popular_routes": [
            *not_null("start_station_id", "end_station_id", "trip_count"),
            accepted_range("trip_count", 1),
        ],
        "gold_station_net_flow": [
            *not_null(
                "station_id",
                "activity_date",
                "departure_count",
                "arrival_count",
                "net_flow",
            ),
            accepted_range("departure_count", 0),
            accepted_range("arrival_count", 0),
            RowTest(
                "net_flow_arithmetic",
                "net_flow",
                F.expr("net_flow != departure_count - arrival_count"),
            ),
        ],
    }
