"""Tests that bike rebalancing plans are feasible, complete and near-optimal in total distance."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from pedalake.analytics.queries import daily_rebalancing_moves
from pedalake.analytics.rebalancing import plan_moves
from tests.brute_force import min_assignment_cost, haversine_km
from tests.builders import make_df
from tests.comparison import rows_of, run_sql


def validate_moves_and_get_distance_ratio(
    moves_df, net_flows: list[tuple], positions: dict
) -> float:
    """Validate moves against (station, date, net flow) rows and return the ratio of planned to optimal distance."""
    moved_bikes = defaultdict(Counter)
    planned_km = 0.0
    for day, source, sink, bike_count, km in rows_of(moves_df):
        assert bike_count > 0 and km == pytest.approx(
            haversine_km(positions[source], positions[sink]), abs=1e-9
        )
        moved_bikes[day, "spare"][source] += bike_count
        moved_bikes[day, "lacking"][sink] += bike_count
        planned_km += bike_count * km

    imbalances, optimal_km = defaultdict(Counter), 0.0
    for station, day, net_flow in net_flows:
        imbalances[day, "lacking" if net_flow > 0 else "spare"][station] += abs(
            net_flow
        )
    assert all(moved_bikes[key] <= imbalances[key] for key in moved_bikes)
    for day in {day for _, day, _ in net_flows}:
        surplus, deficit = (
            list(imbalances[day, kind].elements()) for kind in ("spare", "lacking")
        )
        assert moved_bikes[day, "spare"].total() == min(len(surplus), len(deficit))
        if surplus and deficit:
            distances = [
                [haversine_km(positions[source], positions[sink]) for sink in deficit]
                for source in surplus
            ]
            optimal_km += min_assignment_cost(np.array(distances))
    return planned_km / optimal_km


def test_plan_is_near_optimal_on_sample_data(spark, data_dir):
    net_flows = rows_of(
        run_sql("station_net_flow_conserving", data_dir),
        "station_id",
        "activity_date",
        "net_flow",
    )
    stations = rows_of(
        run_sql("station_dimension", data_dir), "station_id", "lat", "lng"
    )
    positions = {station: position for station, *position in stations}
    assert (
        validate_moves_and_get_distance_ratio(
            daily_rebalancing_moves(spark, data_dir), net_flows, positions
        )
        <= 1.2
    )


def test_plan_is_complete_when_station_count_exceeds_district_size(spark):
    rng, busy_day = random.Random(5), date(2024, 1, 5)
    positions = {
        str(i): (rng.uniform(40.6, 40.8), rng.uniform(-74.1, -73.9)) for i in range(120)
    }
    positions["twin"] = positions["0"]
    net_flows = [(station, busy_day, rng.randint(-3, 3)) for station in positions]
    net_flows += [
        ("1", date(2024, 1, 6), 4),
        ("0", date(2024, 1, 7), -2),
        ("twin", date(2024, 1, 7), 1),
    ]
    moves_df = plan_moves(
        make_df(
            spark, net_flows, "station_id string, activity_date date, net_flow bigint"
        ),
        make_df(
            spark,
            [(station, *position) for station, position in positions.items()],
            "station_id string, lat double, lng double",
        ),
        district_size=40,
    )
    assert validate_moves_and_get_distance_ratio(moves_df, net_flows, positions) <= 1.2


def test_plan_is_near_optimal_for_twelve_thousand_stations(spark, caplog):
    """Each deficit station is a fixed distance north of a surplus station, so matching those pairs is optimal."""
    rng = random.Random(7)
    day = date(2024, 1, 5)
    lat_offset = 0.008
    surplus_positions = [
        (rng.uniform(40.6, 40.8), rng.uniform(-74.1, -73.85)) for _ in range(6_000)
    ]
    stations = [
        (f"spare {i}", lat, lng) for i, (lat, lng) in enumerate(surplus_positions)
    ]
    stations += [
        (f"lacking {i}", lat + lat_offset, lng)
        for i, (lat, lng) in enumerate(surplus_positions)
    ]
    net_flows = [
        (station, day, -1 if station.startswith("spare") else 1)
        for station, *_ in stations
    ]
    with caplog.at_level("INFO", "pedalake"):
        moves_pdf = plan_moves(
            make_df(
                spark,
                net_flows,
                "station_id string, activity_date date, net_flow bigint",
            ),
            make_df(spark, stations, "station_id string, lat double, lng double"),
        ).toPandas()
    assert (
        moves_pdf["from_station_id"].nunique()
        == moves_pdf["to_station_id"].nunique()
        == moves_pdf["bikes"].sum()
        == 6_000
    )
    planned_km, lower_bound_km = caplog.records[-1].args
    optimal_km = 6_000 * haversine_km((40.6, -74), (40.6 + lat_offset, -74))
    assert 0 < lower_bound_km <= optimal_km <= planned_km <= 1.2 * optimal_km
    assert planned_km == pytest.approx(moves_pdf["distance_km"].sum())
