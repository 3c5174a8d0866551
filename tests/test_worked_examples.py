"""Check reports on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from itertools import count
from math import radians, sqrt

import pytest

from pedalake.catalog import named_queries
from pedalake.schemas import CURRENT
from tests.builders import (
    ARRIVED_AT,
    LOAD_TIMESTAMPS,
    make_csv_text,
    make_current_row,
    file_path,
    make_legacy_row,
    write_tables,
)
from tests.comparison import assert_same_rows, get_selected_names

DAY, FRIDAY = 86_400, date(2024, 1, 5)
KM_PER_DEGREE = radians(6371)
JANUARY = file_path("202401")
FEBRUARY = file_path("202402")

Rows = list[dict]

_serial = count()


@dataclass(frozen=True)
class Example:
    """A report test case. ``expected`` holds the result rows that match the SQL predicate ``shown``."""

    rows: Rows
    expected: list[tuple]
    shown: str = "true"
    landing: dict[str, str] = field(default_factory=dict)


def rides(
    route: str = "A B",
    at: str = "2024-01-05 08:00",
    seconds: int = 600,
    times: int = 1,
    **overrides,
) -> Rows:
    """Build current-era rides with unique IDs. A hyphen in ``route`` denotes a null station ID."""
    start, (origin, destination) = datetime.fromisoformat(at), (
        station_id.strip("-") or None for station_id in route.split()
    )
    time_fields = {
        "started_at": f"{start}.000",
        "ended_at": f"{start + timedelta(seconds=seconds)}.000",
    }
    trip_fields = time_fields | {
        "start_station_id": origin,
        "end_station_id": destination,
    }
    return [
        make_current_row(f"ride {next(_serial)}") | trip_fields | overrides
        for _ in range(times)
    ]


def make_legacy_ride(
    bike_id: str | None,
    route: str = "1 2",
    at: str = "2015-01-05 08:00",
    seconds: int = 600,
    **overrides,
) -> Rows:
    start, (origin, destination) = datetime.fromisoformat(at), route.split()
    time_fields = {
        "starttime": str(start),
        "stoptime": str(start + timedelta(seconds=seconds)),
        "tripduration": str(seconds),
    }
    return [
        make_legacy_row(bike_id, start_station_id=origin, end_station_id=destination)
        | time_fields
        | overrides
    ]


def make_round_trip(
    station_id: str, station_name: str | None, metres_north: float, **overrides
) -> Rows:
    """Build a round trip that defines a station's name and coordinates."""
    station_fields = {
        "station_name": station_name,
        "lat": str(40.7 + metres_north / 1000 / KM_PER_DEGREE),
        "lng": "-74.0",
    }
    endpoint_fields = {
        f"{prefix}_{key}": station_fields[key]
        for prefix in ("start", "end")
        for key in station_fields
    }
    return rides(f"{station_id} {station_id}", **endpoint_fields, **overrides)


def make_rides_with_durations(route: str, *durations: int) -> Rows:
    return [
        rides(route, seconds=seconds, ride_id=f"{route} {i}")[0]
        for i, seconds in enumerate(durations)
    ]


OVER_MAX_DURATION_RIDES = rides(seconds=DAY + 1)

EXAMPLES = {
    "weekly_demand_profile": Example(
        rides(times=2)
        + rides(seconds=DAY)
        + rides(at="2024-01-07 23:59:59")
        + rides(member_casual=None)
        + OVER_MAX_DURATION_RIDES,
        [
            ("member", 5, 8, 3, 0.75, 29_200.0),
            ("member", 7, 23, 1, 0.25, 600.0),
            ("member", 1, 0, 0, 0.0, None),
        ]
        + [(None, 5, 8, 1, 1.0, 600.0), (None, 1, 0, 0, 0.0, None)],
        "trip_count > 0 OR weekday = 1 AND trip_hour = 0",
    ),
    "ridership_rollup": Example(
        rides()
        + rides(member_casual=None, rideable_type="electric_bike")
        + rides("C B", "2024-02-01")
        + OVER_MAX_DURATION_RIDES,
        [
            (3, 2024, 1, "member", 1, 600, 0, 1),
            (3, 2024, 1, None, 1, 600, 1, 1),
            (3, 2024, 2, "member", 1, 600, 0, 1),
        ]
        + [(2, 2024, 1, None, 2, 1200, 1, 1), (2, 2024, 2, None, 1, 600, 0, 1)]
        + [(1, 2024, None, None, 3, 1800, 1, 2), (0, None, None, None, 3, 1800, 1, 2)],
    ),
    "daily_ridership_trend": Example(
        rides(at="2023-01-06", times=2)
        + rides(at="2023-12-29")
        + rides(at="2023-12-30")
        + rides(times=3)
        + OVER_MAX_DURATION_RIDES,
        [
            (date(2023, 1, 6), 2, 2 / 7, 2 / 28, 2, 0, None),
            (date(2023, 12, 29), 1, 1 / 7, 1 / 28, 3, 0, None),
            (date(2023, 12, 30), 1, 2 / 7, 2 / 28, 4, 0, None),
            (FRIDAY, 3, 4 / 7, 5 / 28, 3, 2, 1.5),
        ],
    ),
    "trip_distance_and_speed": Example(
        [
            row | {"end_lng": "-74.0", "rideable_type": None}
            for row in make_rides_with_durations("A B", 100, 101, 3399) + rides("A A")
        ],
        [(2024, None, "member", 3, 0.03 * KM_PER_DEGREE, 0.03 * KM_PER_DEGREE, 1)],
    ),
    "legacy_rider_demographics": Example(
        make_legacy_ride("1", birth_year="1999")
        + make_legacy_ride(
            "1", birth_year="1999", ingestion_timestamp=LOAD_TIMESTAMPS[1]
        )
        + make_legacy_ride("2", birth_year="1916", gender="2")
        + make_legacy_ride("3", seconds=DAY + 1)
        + make_legacy_ride("4", seconds=0)
        + make_legacy_ride("5", seconds=1, birth_year="2000", gender="0")
        + make_legacy_ride("6", seconds=DAY, birth_year="1915", gender=None),
        [
            (2015, 10, "male", 1, 600.0),
            (2015, 90, "female", 1, 600.0),
            (2015, None, "unknown", 2, 43_200.5),
        ],
    ),
    "top_routes": Example(
        rides("Z B", times=3)
        + rides(start_station_name=None)
        + rides()
        + [rides(f"B{n:02} B")[0] for n in range(20)],
        [
            (1, "Z", "Ash St", "B", "Bay St", 3, 600.0, 0.12),
            (2, "A", "Ash St", "B", "Bay St", 1, 600.0, 0.04),
        ]
        + [
            (3, "A", None, "B", "Bay St", 1, 600.0, 0.04),
            (20, "B16", "Ash St", "B", "Bay St", 1, 600.0, 0.04),
        ],
        "route_rank NOT BETWEEN 4 AND 19",
    ),
    "top_destinations_per_station": Example(
        rides("A z", times=3)
        + [rides(f"A {destination}")[0] for destination in ("A", "B", "a", "10", "9")]
        + OVER_MAX_DURATION_RIDES,
        [("A", 1, "z", 3, 0.375)]
        + [
            ("A", rank, destination, 1, 0.125)
            for rank, destination in enumerate(["10", "9", "A", "B"], 2)
        ],
    ),
    "route_pair_imbalance": Example(
        rides()
        + rides("B A", times=3)
        + rides("9 10")
        + rides("A A")
        + OVER_MAX_DURATION_RIDES,
        [("A", "B", 1, 3, 4, -0.5), ("10", "9", 0, 1, 1, -1.0)],
    ),
    "route_duration_outliers": Example(
        make_rides_with_durations(
            "A B", 549, 590, 590, 590, 600, 610, 610, 610, 650, 651
        )
        + make_rides_with_durations("A C", *[600] * 9, 9000)
        + make_rides_with_durations("A D", *range(600, 608), 9000)
        + make_rides_with_durations("A A", *range(600, 609), 9000),
        [("A B 0", "A", "B", 549, 600, 10), ("A B 9", "A", "B", 651, 600, 10)],
    ),
    "approx_heavy_routes": Example(
        rides(times=3997)
        + rides("A A", times=2)
        + rides("B A")
        + OVER_MAX_DURATION_RIDES,
        [("A", "B", 3997, 4000), ("A", "A", 2, 4000)],
    ),
    "station_dimension": Example(
        rides(
            "1.10 1.1",
            start_station_name="b",
            start_lat="40.8",
            start_lng="-74.1",
            end_station_name=None,
        )
        + rides(
            "1.10 1.1", seconds=2 * DAY, start_station_name="C", end_station_name=None
        ),
        [
            (
                "1.10",
                "C",
                40.7,
                -74.0,
                datetime(2024, 1, 5, 8),
                datetime(2024, 1, 5, 8),
                2,
                2,
            ),
            (
                "1.1",
                None,
                40.71,
                -73.99,
                datetime(2024, 1, 5, 8, 10),
                datetime(2024, 1, 7, 8),
                2,
                0,
            ),
        ],
    ),
    "trips_with_station_versions": Example(
        make_round_trip("A", "Old", 0, ride_id="first")
        + make_round_trip("A", "New", 0, at="2024-03-09", ride_id="renamed")
        + make_round_trip("A", "Old", 0, at="2024-04-01", ride_id="back")
        + make_round_trip("A", None, 0, at="2024-02-29 23:50", ride_id="across")
        + make_round_trip("A", None, 0, at="2023-12-31 23:55", ride_id="before"),
        [
            ("first", 1, "Old", 1, "Old"),
            ("renamed", 2, "New", 2, "New"),
            ("back", 3, "Old", 3, "Old"),
        ]
        + [("across", 1, "Old", 2, "New"), ("before", None, None, 1, "Old")],
    ),
    "station_demand_spikes": Example(
        rides(at="2023-11-03", times=2)
        + rides(at="2023-11-10", times=2)
        + rides(times=4)
        + rides("C B", times=3)
        + OVER_MAX_DURATION_RIDES,
        [("A", FRIDAY, 4, 0.25, 3.75 / sqrt(1.25)), ("C", FRIDAY, 3, 0.0, 3.0)],
    ),
    "station_intraday_swing": Example(
        rides(times=2)
        + rides("B A", "2024-01-05 08:10")
        + rides("B A", "2024-01-05 23:55")
        + OVER_MAX_DURATION_RIDES,
        [
            ("A", FRIDAY, 2, 0, 1),
            ("B", FRIDAY, 0, 1, 0),
            ("A", date(2024, 1, 6), 0, 1, -1),
        ],
    ),
    "station_idle_gaps": Example(
        rides(at="2024-01-05 23:55")
        + rides(at="2024-01-13")
        + rides("C A", "2024-01-20", seconds=12 * DAY),
        [
            ("A", FRIDAY, date(2024, 1, 13), 7),
            ("A", date(2024, 1, 13), date(2024, 2, 1), 18),
        ],
    ),
    "station_identity_groups": Example(
        make_round_trip("9", "Ash St.", 0)
        + make_round_trip("10", "ASH  ST", 299)
        + make_round_trip("near", "Other", 313)
        + make_round_trip("far", "ash st", 601)
        + make_round_trip("blank", "?", 900)
        + make_round_trip("nameless", "!", 916),
        [
            ("9", "10", 3),
            ("10", "10", 3),
            ("near", "10", 3),
            ("far", "far", 1),
            ("blank", "blank", 1),
        ]
        + [("nameless", "nameless", 1)],
    ),
    "undocked_nearest_station": Example(
        make_round_trip("9", "Twin", 999)
        + make_round_trip("10", "Twin", 999)
        + make_round_trip("shut", "Gone", 5, at="2023-01-01")
        + rides("A -", ride_id="found", end_lat="40.7", end_lng="-74.0")
        + rides("A -", ride_id="too far", end_lat="40.6999", end_lng="-74.0")
        + rides(
            "A -", seconds=601, ride_id="too late", end_lat="40.7", end_lng="-74.0"
        ),
        [("found", "10", 999.0), ("too far", None, None), ("too late", None, None)],
    ),
    "unreturned_bike_report": Example(
        rides(seconds=DAY)
        + rides("A -")
        + rides("A -", seconds=DAY + 1)
        + OVER_MAX_DURATION_RIDES
        + rides("- B"),
        [("A", 2024, 4, 2, 2, 3, 0.75), (None, 2024, 1, 0, 0, 0, 0.0)],
    ),
    "peak_concurrent_trips": Example(
        rides()
        + rides(at="2024-01-05 08:10")
        + rides(at="2024-01-05 23:59")
        + rides(at="2024-01-06 00:08")
        + OVER_MAX_DURATION_RIDES,
        [
            (FRIDAY, 1, datetime(2024, 1, 5, 8)),
            (date(2024, 1, 6), 2, datetime(2024, 1, 6, 0, 8)),
        ],
    ),
    "bike_relocations": Example(
        make_legacy_ride("7")
        + make_legacy_ride("7", "3 2", "2015-01-05 08:10")
        + make_legacy_ride("7", "3 4", "2015-01-05 08:21")
        + make_legacy_ride("7", "4 5", "2015-01-06")
        + make_legacy_ride("8")
        + make_legacy_ride("8", "3 2", "2015-01-05 08:09"),
        [("2", "3", 2, 1, 30.0)],
    ),
    "bike_monthly_utilization": Example(
        make_legacy_ride("7")
        + make_legacy_ride("7", at="2015-01-05 08:05")
        + make_legacy_ride("7", at="2015-01-31 23:59")
        + make_legacy_ride("7", at="2015-02-02", seconds=DAY + 1)
        + make_legacy_ride("7", at="2015-03-01")
        + rides(),
        [
            ("7", date(2015, 1, 1), 3, 2, 1800, 1800),
            ("7", date(2015, 3, 1), 1, 1, 600, 2400),
        ],
    ),
    "mart_total_reconciliation": Example(
        rides()
        + rides(start_station_name="Renamed", member_casual=None)
        + rides("B A")
        + rides("C D", "2024-01-31 23:55")
        + OVER_MAX_DURATION_RIDES,
        [
            ("hourly_trips", "2024-01", 4, 4, 0, False),
            ("rider_trips", "2024-01", 3, 4, -1, False),
        ]
        + [
            ("route_trips", "all", 4, 4, 0, False),
            ("departures", "2024-01", 4, 4, 0, False),
        ]
        + [
            ("arrivals", "2024-01", 4, 3, 1, True),
            ("arrivals", "2024-02", 1, 1, 0, False),
        ],
    ),
    "source_file_funnel": Example(
        rides() * 2
        + rides("A -")
        + OVER_MAX_DURATION_RIDES
        + rides(ride_id="moved", ingestion_timestamp=LOAD_TIMESTAMPS[1])
        + rides(ride_id="moved", source_file=FEBRUARY),
        [(JANUARY, 2, 5, 1, 1, 1, 2), (FEBRUARY, 1, 1, 1, 0, 0, 0)],
    ),
    "conflicting_ride_copies": Example(
        rides(ride_id="tied") * 2
        + rides("A -", ride_id="tied", member_casual="casual")
        + rides(ride_id="mended")
        + rides("A C", ride_id="mended", ingestion_timestamp="unreadable")
        + rides(ride_id="same")
        + rides(ride_id="same", source_file=FEBRUARY)
        + rides(ride_id=None)
        + rides("A C", ride_id=None),
        [
            ("tied", 3, 2, ["end_station_id", "rider_type"], True),
            ("mended", 2, 2, ["end_station_id"], False),
        ],
    ),
    "legacy_ride_id_losses": Example(
        make_legacy_ride("7", starttime="11/5/2015 8:00") * 2
        + make_legacy_ride("71", starttime="1/5/2015 8:00")
        + make_legacy_ride("8") * 2
        + make_legacy_ride(None) * 2
        + make_legacy_ride(None, at="2015-02-01")
        + make_legacy_ride("9", starttime=None),
        [
            ("legacy711/5/2015 8:00", "joined_text", 2, 1, ["7", "71"]),
            (None, "null_id", 3, 2, ["9"]),
        ],
    ),
    "bronze_load_yield": Example(
        rides(ride_id="again") * 2
        + rides(ride_id="again", ingestion_timestamp=LOAD_TIMESTAMPS[1])
        + rides(ride_id=None, times=2, ingestion_timestamp=LOAD_TIMESTAMPS[1])
        + rides(ingestion_timestamp="unreadable"),
        [(None, 1, 1, 1), (date(2026, 1, 1), 2, 1, 1), (date(2026, 2, 1), 3, 2, 1)],
    ),
    "bronze_column_profile": Example(
        [
            make_current_row(start_station_name=name, rideable_type=None)
            for name in ("b", "b", "NULL", "NULL", "", "ééééé", None)
        ],
        [
            ("trips_raw_current", "start_station_name", 7, 1, 4, 5, "NULL", 2),
            ("trips_raw_current", "rideable_type", 7, 7, 0, None, None, 0),
            ("trips_raw_legacy", "start_station_name", 0, 0, 0, None, None, 0),
        ],
        "column_name IN ('start_station_name', 'rideable_type')",
    ),
    "timestamp_format_census": Example(
        rides(ended_at=None)
        + rides(started_at="2024-02-30 08:00:00.000", ended_at="2024-01-05 08:10:00"),
        [
            (
                JANUARY,
                "started_at",
                "9999-99-99 99:99:99.999",
                2,
                1,
                "2024-01-05 08:00:00.000",
            ),
            (JANUARY, "ended_at", "9999-99-99 99:99:99", 1, 0, "2024-01-05 08:10:00"),
            (JANUARY, "ended_at", None, 1, 0, None),
        ],
    ),
    "out_of_area_positions": Example(
        rides("A -", start_lng="-73.5", end_lat="40.9", end_lng="-73.1")
        + rides(start_lat="41.0", end_lng="-74.3")
        + rides(start_lat="1001", end_lat="NaN")
        + rides(start_lat="0", start_lng="0", end_lat=None),
        [(40, -74, 2, 1, 1, 40.8, -73.3), (0, 0, 1, 1, 1, 0.0, 0.0)],
    ),
    "duration_histogram": Example(
        make_rides_with_durations(
            "A B", 1, 60, 61, 3601, DAY, DAY + 1, 30 * DAY, 30 * DAY + 1
        )
        + make_legacy_ride("7", seconds=3600),
        [("current", 60, 2, 0.25), ("legacy", 3600, 1, 1.0)]
        + [
            ("current", upper_bound, 1, n / 8)
            for n, upper_bound in enumerate(
                [120, 7200, DAY, 2 * DAY, 30 * DAY, None], 3
            )
        ],
    ),
    "legacy_duration_mismatch": Example(
        make_legacy_ride("1", tripduration="660")
        + make_legacy_ride("2", tripduration="539")
        + make_legacy_ride("3", tripduration="4260")
        + make_legacy_ride("4", tripduration="4261")
        + make_legacy_ride("5", seconds=3541, tripduration="1"),
        [
            ("legacy22015-01-05 08:00:00", 539, 600, -61, False),
            ("legacy32015-01-05 08:00:00", 4260, 600, 3660, True),
        ]
        + [("legacy42015-01-05 08:00:00", 4261, 600, 3661, False)]
        + [("legacy52015-01-05 08:00:00", 1, 3541, -3540, True)],
    ),
    "late_filed_trips": Example(
        rides()
        + OVER_MAX_DURATION_RIDES
        + rides(at="2023-11-30")
        + rides(at="2024-02-01")
        + rides(source_file="202401/202413.csv")
        + rides(source_file="202401/x.csv"),
        [
            ("202401", "202401", 0, 2),
            ("202401", "202311", 2, 1),
            ("202401", "202402", -1, 1),
        ]
        + [(None, "202401", None, 2)],
    ),
    "landing_month_inventory": Example(
        [],
        [
            ("202401", "present", 2, 5, JANUARY, ARRIVED_AT),
            ("202402", "missing", 0, 0, None, None),
        ]
        + [("201312", "unexpected", 1, 1, file_path("201312"), ARRIVED_AT)],
        "status != 'missing' OR month_key = '202402'",
        {
            JANUARY: "été",
            file_path("202401", "2"): "",
            f"{FEBRUARY}.tmp": "x",
            file_path("201312"): "x",
        },
    ),
    "unread_landing_files": Example(
        [],
        [
            ("2024-tripdata/a.csv", "wrong_depth", 5),
            ("2024-Tripdata/a/b.txt", "no_year_folder", 0),
        ]
        + [
            ("2013-tripdata/a/b.CSV", "not_csv", 0),
            ("2027-tripdata/a/b.csv", "no_era", 0),
        ],
        landing={"2024-tripdata/a.csv": "été", JANUARY: ""}
        | dict.fromkeys(
            ["2024-Tripdata/a/b.txt", "2013-tripdata/a/b.CSV", "2027-tripdata/a/b.csv"],
            "",
        ),
    ),
    "bronze_append_new_column": Example(
        [],
        [(JANUARY, "day ", 2), (JANUARY, None, 1), (FEBRUARY, None, 1)],
        landing={
            JANUARY: make_csv_text(
                [*CURRENT.header, "Fare Plan"], rides(Fare_Plan="day ") * 2 + rides()
            ),
            FEBRUARY: make_csv_text([*CURRENT.header, "other"], rides(other="day")),
        },
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    queries = named_queries()
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        example = EXAMPLES[name]
        tables_dir = write_tables(root / name, example.rows, example.landing)
        return queries[name](spark, tables_dir).where(example.shown).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_example, name) for name in get_selected_names(request)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(name, results):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
