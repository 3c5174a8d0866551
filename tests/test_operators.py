"""Tests comparing skew-resistant operators with brute force on random data where one key has about half the rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from pedalake.functions.geo import SERVICE_AREA
from pedalake.operators.components import label_connected_components
from pedalake.operators.intervals import find_overlapping_pairs
from pedalake.operators.joins import join_lookup, semi_join, anti_join
from pedalake.operators.medians import histogram, with_lower_median
from pedalake.operators.proximity import find_nearest_places
from pedalake.operators.ranking import top_n_per_group
from pedalake.operators.sequences import with_running_totals, with_previous_row
from tests.brute_force import haversine_km
from tests.builders import make_df
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    rows_by_key = defaultdict(list)
    for position in range(400):
        rows_by_key[rng.choice(["hot"] * 5 + list("abcde"))].append(
            (position, rng.randrange(-5, 30))
        )
    return dict(rows_by_key) | {"single": [(7, 7)]}


@pytest.fixture(scope="module")
def amounts(spark, groups):
    rows = [
        (key, *row)
        for key, group_rows in groups.items()
        for row in reversed(group_rows)
    ]
    return make_df(spark, rows, "key string, place int, amount bigint").repartition(3)


def test_running_totals_accumulate_across_buckets(amounts, groups):
    totals_df = with_running_totals(
        amounts, ["key"], F.floor(F.col("place") / 16), ["place"], total=F.col("amount")
    )
    expected = [
        (key, *row, total)
        for key, rows in groups.items()
        for row, total in zip(rows, accumulate(a for _, a in rows))
    ]
    assert_same_rows(totals_df, expected)


def test_previous_row_is_found_across_buckets(amounts, groups):
    lagged_df = with_previous_row(
        amounts, ["key"], F.floor(F.col("place") / 16), ["place"], "place"
    )
    expected = [
        (key, row[0], prev_row[0])
        for key, rows in groups.items()
        for row, prev_row in zip(rows, [(None,), *rows])
    ]
    assert_same_rows(
        lagged_df.select("key", "place", F.col("previous.place").alias("before")),
        expected,
    )


def test_top_n_per_group(amounts, groups):
    top_df = top_n_per_group(
        amounts, ["key"], [F.desc("amount"), F.asc("place")], 3, "rank"
    )
    expected_by_key = {
        key: sorted(rows, key=lambda row: (-row[1], row[0]))[:3]
        for key, rows in groups.items()
    }
    assert_same_rows(
        top_df,
        [
            (key, *row, rank)
            for key, rows in expected_by_key.items()
            for rank, row in enumerate(rows, 1)
        ],
    )


def test_lower_median_for_groups_meeting_minimum_size(amounts, groups):
    medians_df = with_lower_median(
        histogram(amounts, ["key"], "amount", 2), ["key"], F.col("amount"), "median"
    )
    expected = [
        (key, median_low(amount for _, amount in rows))
        for key, rows in groups.items()
        if len(rows) >= 2
    ]
    assert_same_rows(medians_df.select("key", "median").distinct(), expected)


def test_semi_and_anti_joins_are_null_safe_but_lookup_join_is_not(spark):
    df = make_df(
        spark, [("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, number int"
    )
    keys_df = make_df(spark, [("a",), (None,)], "key string")
    assert rows_of(semi_join(df, keys_df), "number") == [(1,), (2,), (3,)]
    assert rows_of(anti_join(df, keys_df), "number") == [(4,)]
    assert rows_of(join_lookup(df, keys_df, ["key"]), "number") == [(1,), (2,)]


def test_finds_all_overlaps_and_excludes_adjacent_intervals(spark):
    rng = random.Random(2)
    base_time = datetime(2015, 1, 1)
    intervals = [("hot", "covers all", base_time, base_time + timedelta(days=30))]
    for i in range(250):
        start = base_time + timedelta(hours=rng.randrange(200))
        key = rng.choice(["hot", "hot", "a", "b"])
        intervals.append(
            (key, str(i), start, start + timedelta(hours=rng.randint(1, 4)))
        )
    expected = [
        (left[1], right[1], left[0], right[2], min(left[3], right[3]))
        for left, right in combinations(
            sorted(intervals, key=lambda interval: (interval[2], interval[1])), 2
        )
        if left[0] == right[0] and right[2] < left[3]
    ]
    intervals_df = make_df(
        spark, intervals, "key string, id string, start timestamp, stop timestamp"
    )
    assert_same_rows(
        find_overlapping_pairs(intervals_df, "key", "id", "start", "stop"), expected
    )


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = (
        [(node_id, node_id + 1) for node_id in range(19)]
        + [(20, leaf) for leaf in range(21, 40)]
        + [(40, 40)]
    )
    nodes_df = make_df(
        spark, [(node_id, node_id) for node_id in range(41)], "id int, label int"
    )
    components = defaultdict(list)
    for node_id, label in rows_of(
        label_connected_components(
            nodes_df, "label", make_df(spark, edges, "a int, b int")
        ),
        "id",
        "label",
    ):
        components[label].append(node_id)
    assert sorted(components.values()) == [list(range(20)), list(range(20, 40)), [40]]


def test_expanding_radius_search_finds_nearest_eligible_place(spark):
    rng = random.Random(3)

    def make_random_points(count: int) -> list[tuple]:
        return [
            (i, rng.uniform(40.9, 41), rng.uniform(-74.05, -73.95))
            for i in range(count)
        ]

    points, places = make_random_points(300), make_random_points(90)
    places += [(place_id + 100, lat, lng) for place_id, lat, lng in places[:20]]
    expected = []
    for point_id, *point_coords in points:
        km, place_id = min(
            (haversine_km(point_coords, place_coords), place_id)
            for place_id, *place_coords in places
            if (point_id + place_id) % 2
        )
        expected += [(point_id, place_id, 1000 * km)] if km <= 1 else []
    actual_df = find_nearest_places(
        make_df(spark, points, "point_id int, lat double, lng double"),
        make_df(spark, places, "place_id int, lat double, lng double"),
        F.expr("(point_id + place_id) % 2 = 1"),
        SERVICE_AREA,
        [200, 1000],
    )
    assert 0 < len(expected) < len(points)
    assert_same_rows(actual_df, expected)
