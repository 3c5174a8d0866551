"""Check that each of the 40 data tests passes on valid rows and fails on an injected violation."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from pedalake.analytics.stations import history, seamless_versions
from pedalake.models.gold import MARTS
from pedalake.quality.expectations import failing_rows, run_tests
from pedalake.quality.suites import MIN_TRIP_TIMESTAMP, mart_tests, silver_tests
from pedalake.sources.datasets import AS_OF
from tests.builders import make_df, silver, make_trip
from tests.comparison import rows_of

# Per model: the test count, and values that violate every test except the not-null and uniqueness checks.
INVALID_VALUES_BY_TABLE = {
    "silver_trips": (
        12,
        {
            "started_at": datetime(2088, 1, 1, tzinfo=UTC),
            "ended_at": datetime(2001, 1, 1, tzinfo=UTC),
            "trip_duration_seconds": 1_000_000_000,
            "rider_type": "Member",
        },
    ),
    "gold_trips_by_station_hour": (9, {"trip_hour": 24, "trip_count": -1}),
    "gold_member_vs_casual": (7, {"rider_type": "staff", "trip_count": -1}),
    "gold_popular_routes": (4, {"trip_count": 0}),
    "gold_station_net_flow": (
        8,
        {"departure_count": -1, "arrival_count": -1, "net_flow": 5},
    ),
}


@pytest.mark.parametrize("model", INVALID_VALUES_BY_TABLE)
def test_suite_passes_on_valid_rows_and_reports_each_violation_once(spark, model):
    trips_df = silver(spark, [make_trip(), make_trip()])
    valid_df = MARTS[model](trips_df) if model in MARTS else trips_df
    test_count, invalid_values = INVALID_VALUES_BY_TABLE[model]

    def run_suite(df, source_df):
        suite = mart_tests(source_df).get(model) or silver_tests(AS_OF)
        return rows_of(run_tests(df, suite), "failures", "passed")

    assert run_suite(valid_df, trips_df) == [(0, True)] * test_count
    row = valid_df.first().asDict()
    invalid_df = make_df(
        spark,
        [row, row | invalid_values, {}],
        ", ".join(map(" ".join, valid_df.dtypes)),
    )
    assert run_suite(invalid_df, trips_df.limit(0)) == [(1, False)] * test_count


def test_range_bounds_are_inclusive(spark):
    boundary_trip = make_trip(
        started_at=MIN_TRIP_TIMESTAMP, ended_at=AS_OF, trip_duration_seconds=999_999_999
    )
    assert (
        run_tests(
            silver(spark, [boundary_trip, make_trip(seconds=1)]), silver_tests(AS_OF)
        )
        .where("NOT passed")
        .isEmpty()
    )


def test_failing_rows_are_listed_once_per_test(spark):
    duplicates = [
        make_trip(ride_id="twice"),
        make_trip(ride_id="twice", rider_type="staff"),
    ]
    trips_df = silver(spark, [*duplicates, make_trip(ride_id=None), make_trip()])
    expected = [
        (None, "not_null"),
        ("twice", "accepted_values"),
        ("twice", "unique"),
        ("twice", "unique"),
    ]
    assert (
        rows_of(failing_rows(trips_df, silver_tests(AS_OF)), "ride_id", "test_name")
        == expected
    )


def test_detects_gap_between_station_versions(spark):
    versions_df = history(
        silver(
            spark,
            [
                make_trip(),
                make_trip(at="2024-03-05 08:00", start_station_name="Ash Plaza"),
            ],
        )
    )
    assert seamless_versions().violations(versions_df).isEmpty()
    with_gap_df = versions_df.withColumn("valid_to", F.date_sub("valid_to", 1))
    assert rows_of(
        seamless_versions().violations(with_gap_df), "station_id", "version_no"
    ) == [("A", 1)]
