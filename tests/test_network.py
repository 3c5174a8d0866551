"""Tests comparing the graph algorithms with dense single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pedalake.network.communities import detect_communities
from pedalake.network.pagerank import pagerank
from pedalake.network.paths import shortest_times
from tests.brute_force import exact_pagerank, modularity
from tests.builders import make_df
from tests.comparison import rows_of, run_sql, running


def make_routes_df(
    spark, routes: dict[tuple[str, str], int], weight_col: str = "trip_count"
):
    rows = [(*route, weight) for route, weight in routes.items()]
    return make_df(
        spark,
        rows,
        f"start_station_id string, end_station_id string, {weight_col} bigint",
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with running(
        spark, ["station_pagerank", "station_communities"], data_dir
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def sample_routes(data_dir):
    pairs = rows_of(
        run_sql("eligible_trips", data_dir), "start_station_id", "end_station_id"
    )
    return Counter((start, end) for start, end in pairs if start != end)


def test_pagerank_handles_hub_cycle_and_dangling_node(spark):
    spokes = {(f"spoke {i}", "hub"): i for i in range(1, 9)}
    routes = spokes | {
        ("hub", "a"): 1000,
        ("hub", "dead end"): 1,
        ("a", "b"): 1,
        ("b", "c"): 1,
        ("c", "a"): 1,
    }
    assert dict(rows_of(pagerank(make_routes_df(spark, routes)))) == pytest.approx(
        exact_pagerank(routes), rel=1e-8
    )


def test_detects_planted_communities_and_separates_disconnected_components(spark):
    rng = random.Random(4)
    communities = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"] + [
        ["x", "y"]
    ]
    routes = {
        pair: rng.randint(3, 9)
        for community in communities
        for pair in combinations(community, 2)
    }
    routes |= {("a1", "b2"): 2, ("b3", "c0"): 1, ("d5", "a0"): 3}
    expected = {
        station: community[0] for community in communities for station in community
    }
    result = detect_communities(make_routes_df(spark, routes))
    assert dict(rows_of(result.stations, "station_id", "community_id")) == expected
    assert result.modularity == pytest.approx(modularity(routes, expected))


def test_shortest_paths_minimize_time_and_break_ties_by_hop_count(spark):
    edges = {(f"{n:02}", f"{n + 1:02}"): 10 for n in range(9)} | {
        ("00", "09"): 91,
        ("00", "02"): 20,
        ("off", "00"): 1,
    }
    actual_df = shortest_times(
        make_routes_df(spark, edges, "median_seconds"),
        make_df(spark, [("00",)], "station_id string"),
    )
    assert rows_of(actual_df) == [
        (f"{n:02}", 10 * n, n if n < 2 else n - 1) for n in range(10)
    ]


def test_pagerank_converges_on_sample_data(results, sample_routes):
    scores = dict(rows_of(results["station_pagerank"].result()))
    assert scores == pytest.approx(exact_pagerank(sample_routes), rel=1e-8)


def test_communities_meet_modularity_threshold_on_sample_data(results, sample_routes):
    stations = rows_of(results["station_communities"].result())
    weighted_degrees = Counter(
        station for route in sample_routes.elements() for station in route
    )
    members_by_community = defaultdict(list)
    for station, community, _ in stations:
        members_by_community[community].append(station)
    assert {station: degree for station, _, degree in stations} == weighted_degrees
    assert all(
        community == min(members) for community, members in members_by_community.items()
    )
    assert (
        modularity(
            sample_routes, {station: community for station, community, _ in stations}
        )
        >= 0.6
    )
