"""Tests that building and refreshing the marts avoids unnecessary shuffles."""

from pedalake.plans.mart_refresh import ROUTE_MART, IncrementalMarts
from tests.builders import LOAD_TIMESTAMPS, make_current_row, raw
from tests.comparison import rows_of
from tests.traffic import shuffled_rows

STATIONS = [f"S{i:02}" for i in range(100)]
ROUND_TRIPS = [
    make_current_row(s, start_station_id=s, end_station_id=s, end_station_name=None)
    for s in STATIONS
]


def test_net_flow_mart_build_uses_two_shuffles(spark, warehouse):
    marts = IncrementalMarts(warehouse)
    marts.rides.merge_loads(raw(spark, ROUND_TRIPS))
    with shuffled_rows("station_id") as row_counts:
        marts._build("gold_station_net_flow")
    assert len(row_counts) == 2
    net_flow_df = marts.mart("gold_station_net_flow").read()
    assert rows_of(net_flow_df, "station_id", "departure_count", "arrival_count") == [
        (s, 1, 1) for s in STATIONS
    ]


def test_incremental_refresh_does_not_shuffle_unchanged_routes(spark, warehouse):
    marts = IncrementalMarts(warehouse)
    updated_row = ROUND_TRIPS[1] | {
        "ride_id": "S00",
        "ingestion_timestamp": LOAD_TIMESTAMPS[1],
    }
    marts.apply_loads(raw(spark, ROUND_TRIPS))
    marts.rides.merge_loads(raw(spark, [*ROUND_TRIPS, updated_row]))
    with shuffled_rows("end_station_name") as row_counts:
        marts.refresh()
    assert 0 < sum(row_counts) < 20
    routes = rows_of(marts.mart(ROUTE_MART).read(), "start_station_id", "trip_count")
    assert routes == [("S01", 2), *((s, 1) for s in STATIONS[2:])]
