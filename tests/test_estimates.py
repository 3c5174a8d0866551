"""Test that sketch estimates and the stratified sample stay within their documented error bounds."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalake.analytics.summaries import stratified_sample
from tests.builders import silver, make_trip
from tests.comparison import rows_of, run_sql, running

QUERIES = [
    "approx_station_duration_quantiles",
    "approx_distinct_usage",
    "stratified_trip_sample",
]


@pytest.fixture(scope="module", params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    with running(spark, QUERIES, folder) as futures:
        yield futures


@pytest.fixture(scope="module")
def trips(folder, results) -> pd.DataFrame:
    df = run_sql("silver_trips", folder).to_pandas()
    return df.assign(month=df.started_at.dt.strftime("%Y-%m"))


def test_approx_quantiles_are_within_rank_error(trips, results):
    filtered_df = trips[~trips.is_over24hour_trip]
    durations = {
        station: sorted(group.trip_duration_seconds)
        for station, group in filtered_df.groupby("start_station_id")
    }
    durations[None] = sorted(filtered_df.trip_duration_seconds)
    estimates = rows_of(results["approx_station_duration_quantiles"].result())
    assert [row[:2] for row in estimates] == rows_of(
        (station, len(values)) for station, values in durations.items()
    )
    for station, size, *quantiles in estimates:
        for percentile, estimate in zip((50, 90, 99), quantiles):
            rank = math.ceil(percentile * size / 100)
            tolerance = math.ceil(size / 1000)
            assert (
                estimate
                in durations[station][max(rank - 1 - tolerance, 0) : rank + tolerance]
            )


def test_approx_distinct_counts_roll_up_across_months(trips, results):
    filtered_df = trips[~trips.is_over24hour_trip]
    periods = dict(
        [
            *filtered_df.groupby("month"),
            *filtered_df.groupby(filtered_df.month.str[:4]),
            ("all", filtered_df),
        ]
    )
    estimates = rows_of(results["approx_distinct_usage"].result())
    assert [row[:2] for row in estimates] == sorted(
        (period, len(df)) for period, df in periods.items()
    )
    for period, _, *approx_counts in estimates:
        df = periods[period]
        route_count = len(set(zip(df.start_station_id, df.end_station_id)))
        for estimate, exact in zip(
            approx_counts,
            (route_count, df.start_station_id.nunique(), df.bike_id.nunique()),
        ):
            assert abs(estimate - exact) <= (exact and max(0.05 * exact, 2))


def test_stratified_sample_is_proportional_and_unbiased(trips, results):
    sample_df = results["stratified_trip_sample"].result().to_pandas()
    matched_df = trips[trips.ride_id.isin(sample_df.ride_id)]
    stratum_sizes, sample_sizes = (
        df.groupby(["schema_era", "month"]).size() for df in (trips, matched_df)
    )
    assert len(matched_df) == len(sample_df)
    assert sample_sizes.to_dict() == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    for mask in (trips.rider_type == "member", trips.started_at.dt.day <= 15):
        assert abs(mask[matched_df.index].mean() - mask.mean()) <= 2.5 / math.sqrt(
            len(matched_df)
        )


def test_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    trips_df = silver(
        spark, [make_trip() for _ in range(500)] + [make_trip(ride_id=None)]
    )
    expected_df = trips_df.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "ride_id"), 1)
    ).limit(51)
    assert rows_of(
        stratified_sample(trips_df.repartition(3), one_in=10), "ride_id"
    ) == rows_of(expected_df, "ride_id")
