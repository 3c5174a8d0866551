"""Tests for the silver and mart transformation rules, using small hand-written datasets."""

from datetime import date, datetime

from pyspark.sql import functions as F

from pedalake.functions.geo import BoundingBox
from pedalake.models import gold
from pedalake.models.conform import conform
from pedalake.models.publish import publish_with_quarantine
from pedalake.models.silver import (
    SILVER_TABLE,
    SilverRules,
    build_silver,
    build_filtered_silver,
    build_silver_with_bike_ids,
)
from pedalake.quality.accounting import compare_rules
from pedalake.schemas import SILVER_COLUMNS
from tests.builders import (
    LOAD_TIMESTAMPS,
    make_current_row,
    make_legacy_row,
    raw,
    silver,
    make_trip,
)
from tests.comparison import rows_of

DAY = date(2024, 1, 5)


def test_legacy_and_current_rows_conform_to_silver_schema(spark):
    trips_df = build_silver(raw(spark, [make_legacy_row(), make_current_row()]))
    assert trips_df.columns == SILVER_COLUMNS
    assert rows_of(
        trips_df,
        "ride_id",
        "rideable_type",
        "started_at",
        "trip_duration_seconds",
        "end_lat",
        "bike_id",
    ) == [
        ("R1", "classic_bike", datetime(2024, 1, 5, 8), 600, 40.71, None),
        ("legacy72015-01-05 08:00:00", None, datetime(2015, 1, 5, 8), 600, 40.71, "7"),
    ]


def test_only_legacy_rider_types_are_normalized(spark):
    rows = [
        make_legacy_row(usertype=user_type)
        for user_type in ("Subscriber", "Customer", "SUBSCRIBER", None)
    ]
    rider_types = rows_of(
        conform(raw(spark, [*rows, make_current_row(member_casual="Member ")])),
        "rider_type",
    )
    assert rider_types == [
        (None,),
        ("Member ",),
        ("casual",),
        ("member",),
        ("subscriber",),
    ]


def test_current_duration_truncates_timestamps_and_tolerates_unparsed_start(spark):
    rows = [
        make_current_row(
            "floored",
            started_at="2024-01-05 08:00:00.900",
            ended_at="2024-01-05 08:00:01.100",
        ),
        make_current_row("no fraction", started_at="2024-01-05 08:09:00"),
    ]
    actual_df = conform(raw(spark, rows)).selectExpr(
        "ride_id", "trip_duration_seconds", "started_at IS NULL"
    )
    assert rows_of(actual_df) == [("floored", 1, False), ("no fraction", 60, True)]


def test_deduplication_selects_latest_record_even_if_invalid(spark):
    rows = [
        make_current_row("mended", end_station_id=None),
        make_current_row(
            "mended", end_station_id="C", ingestion_timestamp=LOAD_TIMESTAMPS[1]
        ),
        make_current_row("broken"),
        make_current_row(
            "broken", start_lat="0", ingestion_timestamp=LOAD_TIMESTAMPS[1]
        ),
        make_current_row("tied", end_station_id="D"),
        make_current_row("tied", end_station_id="E"),
        make_current_row("tied", end_station_id=None),
        make_current_row(None, end_station_id="F", source_file="z"),
        make_current_row(None, end_station_id="G"),
    ]
    expected = [(None, "F"), ("mended", "C"), ("tied", "E")]
    for input_rows in (rows, rows[::-1] * 2):
        assert (
            rows_of(build_silver(raw(spark, input_rows)), "ride_id", "end_station_id")
            == expected
        )


def test_valid_rides_are_published_and_invalid_rides_quarantined_with_all_reasons(
    warehouse,
):
    rows = [
        make_current_row("on the edge", start_lat="40.4", end_lng="-73.6"),
        make_current_row("outside", end_lat="41.0001", end_station_id=None),
        make_current_row("too early", started_at="2019-12-31 23:59:59.999"),
        make_current_row("backwards", ended_at="2024-01-05 07:00:00.000"),
        make_current_row("within a second", ended_at="2024-01-05 08:00:00.500"),
    ]
    assert rows_of(
        publish_with_quarantine(raw(warehouse.spark, rows), warehouse),
        "ride_id",
        "reasons",
    ) == [
        ("backwards", ["bad_duration", "bad_times"]),
        ("outside", ["missing_station", "out_of_area"]),
        ("too early", ["before_era"]),
        ("within a second", ["bad_duration"]),
    ]
    assert rows_of(warehouse.table(SILVER_TABLE).read(), "ride_id") == [
        ("on the edge",)
    ]


def test_trip_flags_with_custom_silver_rules(spark):
    rows = [
        make_legacy_row("1", tripduration="86400"),
        make_legacy_row("2", tripduration="86401"),
        make_legacy_row("3", end_station_id=None),
        make_legacy_row("4", end_station_latitude="45.5"),
    ]
    trips_df = build_silver(
        raw(spark, rows),
        SilverRules(area=BoundingBox(40, 46, -75, -73), keep_incomplete=True),
    )
    expected = [
        ("1", True, False),
        ("2", True, True),
        ("3", False, False),
        ("4", True, False),
    ]
    assert (
        rows_of(trips_df, "bike_id", "is_complete_trip", "is_over24hour_trip")
        == expected
    )


def test_relaxed_rules_retain_rides_with_colliding_ids_or_nonstandard_timestamps(spark):
    rows = [
        make_legacy_row("7", starttime="11/5/2015 8:00", stoptime="11/5/2015 8:10"),
        make_legacy_row("71", starttime="1/5/2015 8:00", stoptime="1/5/2015 8:10"),
        make_current_row("usual"),
        make_current_row("unusual", started_at="2024-01-05T08:00:00"),
        make_current_row("unreadable", started_at="soon"),
    ]
    comparison_df = compare_rules(
        raw(spark, rows), SilverRules(id_separator="@", lenient_times=True)
    )
    expected = [
        ("current", "202401", 1, 2, 1),
        ("legacy", "201501", 0, 1, 1),
        ("legacy", "201511", 1, 1, 0),
    ]
    assert rows_of(comparison_df) == expected


def test_filtered_silver_builds_exclude_superseded_records(spark):
    later_lineage = {
        "ingestion_timestamp": LOAD_TIMESTAMPS[1],
        "source_file": "later.csv",
    }
    superseded_rows = [
        make_legacy_row("7"),
        make_legacy_row(None),
        make_current_row("moved"),
    ]
    latest_rows = [
        make_current_row(ride_id, **later_lineage)
        for ride_id in ("legacy72015-01-05 08:00:00", None, "moved")
    ]
    bronze = raw(
        spark,
        [
            *superseded_rows,
            *latest_rows,
            make_legacy_row("8"),
            make_current_row("stayed"),
        ],
    )
    assert rows_of(build_silver_with_bike_ids(bronze), "bike_id") == [("8",)]
    filtered_df = build_filtered_silver(bronze, F.col("source_file") != "later.csv")
    assert rows_of(filtered_df, "ride_id") == [
        ("legacy82015-01-05 08:00:00",),
        ("stayed",),
    ]


def test_marts_exclude_incomplete_and_over_24_hour_trips(spark):
    eligible_rows = [
        make_trip(seconds=100),
        make_trip(seconds=300),
        make_trip(rider_type="casual"),
        make_trip(rider_type=None),
        make_trip("B", "A"),
    ]
    trips_df = silver(
        spark, [*eligible_rows, make_trip(end=None), make_trip(seconds=86401)]
    )
    hourly_df = gold.trips_by_station_hour(trips_df)
    assert rows_of(hourly_df) == [
        ("A", "A St", DAY, 8, 4, 2, 1),
        ("B", "B St", DAY, 8, 1, 1, 0),
    ]
    assert rows_of(gold.member_vs_casual(trips_df)) == [
        (DAY, "casual", 1, 600, 600),
        (DAY, "member", 3, 1000 / 3, 300),
    ]
    routes = gold.sort_by_trip_count_desc(gold.popular_routes(trips_df)).collect()
    assert list(map(tuple, routes)) == [
        ("A", "A St", "B", "B St", 4, 400),
        ("B", "B St", "A", "A St", 1, 600),
    ]


def test_net_flow_duplicates_counts_across_station_names_unless_balanced(spark):
    renamed_station_trip = make_trip(
        at="2024-01-05 23:55", start_station_name="Ash Plaza"
    )
    trips_df = silver(spark, [make_trip(), renamed_station_trip, make_trip("B", "A")])
    next_day = date(2024, 1, 6)
    assert rows_of(gold.station_net_flow(trips_df)) == [
        ("A", "A St", DAY, 1, 1, 0),
        ("A", "Ash Plaza", DAY, 1, 1, 0),
        ("B", "B St", DAY, 1, 1, 0),
        ("B", "B St", next_day, 0, 1, -1),
    ]
    assert rows_of(gold.balanced_net_flow(trips_df)) == [
        ("A", DAY, "Ash Plaza", 2, 1, 1),
        ("B", DAY, "B St", 1, 1, 0),
        ("B", next_day, "B St", 0, 1, -1),
    ]
