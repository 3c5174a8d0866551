"""Tests that the models outperform their baselines on held-out trips without target leakage."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from pedalake.learning.destinations import predict_destinations
from pedalake.learning.durations import predict_durations
from pedalake.learning.lost_bikes import suspect_trips
from pedalake.learning.queries import lost_bike_detection
from pedalake.learning.rhythms import cluster_stations
from pedalake.learning.rider_types import predict_rider_types
from pedalake.sources.datasets import LOSS_REPORTS_SCHEMA
from tests.brute_force import area_under_roc, min_kmeans_inertia
from tests.builders import make_df, silver, make_trip
from tests.comparison import rows_of, run_sql, running

QUERIES = [
    "station_usage_clusters",
    "trip_duration_model",
    "rider_type_model",
    "destination_prediction",
    "station_demand_forecast",
]
HOLDOUT_TIMESTAMP = "2025-07-01 08:00"


@pytest.fixture(scope="module")
def results(spark, large_dir):
    with running(spark, QUERIES, large_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def trips(large_dir, results) -> pd.DataFrame:
    trips_pdf = run_sql("eligible_trips", large_dir).to_pandas()
    return trips_pdf.assign(
        day=trips_pdf.started_at.dt.date, is_earlier=trips_pdf.started_at < "2025-07-01"
    )


def test_duration_model_beats_median_baseline(trips, results):
    predictions = results["trip_duration_model"].result().to_pandas()
    assert Counter(predictions.ride_id) == Counter(trips[~trips.is_earlier].ride_id)
    baseline_mae = (
        (
            predictions.actual_seconds
            - trips[trips.is_earlier].trip_duration_seconds.median()
        )
        .abs()
        .mean()
    )
    assert (
        predictions.actual_seconds - predictions.predicted_seconds
    ).abs().mean() <= 0.75 * baseline_mae


def test_rider_type_model_meets_auc_threshold(trips, results):
    predictions = results["rider_type_model"].result().to_pandas()
    is_training = trips.is_earlier & trips.rider_type.isin(["member", "casual"])
    assert Counter(predictions.ride_id) == Counter(trips[~is_training].ride_id)
    assert predictions.casual_probability.between(0, 1).all()
    casual_scores, member_scores = (
        predictions[predictions.rider_type == label].casual_probability.tolist()
        for label in ("casual", "member")
    )
    assert area_under_roc(casual_scores, member_scores) >= 0.72


def test_destination_hit_rate_beats_popularity_baseline(trips, results):
    predictions = results["destination_prediction"].result().to_pandas()
    assert all(len(set(candidates)) == 5 for candidates in predictions.candidates)
    hits = sum(
        destination in candidates
        for destination, candidates in zip(
            predictions.end_station_id, predictions.candidates
        )
    )
    top_destinations = trips[trips.is_earlier].end_station_id.value_counts().index[:5]
    assert hits >= 1.5 * predictions.end_station_id.isin(top_destinations).sum()


def test_forecast_beats_seasonal_naive_baseline(trips, results):
    forecast = results["station_demand_forecast"].result().to_pandas()
    start = date(2026, 5, 4)
    departures = Counter(zip(trips.start_station_id, trips.day))
    stations = {
        station for station, day in departures if start - timedelta(56) <= day < start
    }
    day_pairs = [
        (start + timedelta(offset), start + timedelta(offset % 7 - 7))
        for offset in range(28)
    ]
    expected = [
        (station, day, departures[station, day], departures[station, baseline_day])
        for station in stations
        for day, baseline_day in day_pairs
    ]
    assert sorted(row[:4] for row in forecast.itertuples(index=False)) == sorted(
        expected
    )
    actual = forecast.actual_trips
    assert ((forecast.predicted_trips - actual) ** 2).mean() < (
        (forecast.naive_trips - actual) ** 2
    ).mean()
    assert (
        forecast.predicted_trips.min() >= 0
        and 0.5 <= forecast.predicted_trips.sum() / actual.sum() <= 2
    )


def test_cluster_inertia_is_close_to_best_reference_run(trips, results):
    hourly_counts = pd.crosstab(trips.start_station_id, trips.started_at.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    assignments = (
        results["station_usage_clusters"]
        .result()
        .to_pandas()
        .set_index("start_station_id")
        .sort_index()
    )
    assert assignments.trip_count.to_dict() == hourly_counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(assignments.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert assignments.centre_distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments.cluster_no]
    )
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.95
    assert (assignments.centre_distance**2).sum() <= 1.1 * min_kmeans_inertia(
        profiles.to_numpy(), 4
    )


def test_cluster_count_is_limited_by_distinct_usage_profiles(spark, warehouse):
    rows = [
        make_trip(station, at=f"2024-01-05 {hour}:00")
        for station, hour in [("A", "08"), ("B", "08"), ("C", "17")]
    ]
    assignments = rows_of(
        cluster_stations(
            silver(spark, rows * 2 + [make_trip("D")]), warehouse, min_trips=2
        )
    )
    assert [
        (station, trip_count, distance)
        for station, trip_count, _, distance in assignments
    ] == [(name, 2, 0) for name in "ABC"]
    assert assignments[0][2] == assignments[1][2] != assignments[2][2]


def test_duration_prediction_has_no_target_leakage(spark, warehouse):
    train_rows = [make_trip(seconds=600), make_trip(seconds=1200, end_lat=40.73)] * 5
    unseen_trip = make_trip(
        "new", "new", HOLDOUT_TIMESTAMP, rider_type=None, end_lat=41.0, end_lng=-73.6
    )
    holdout_rows = [
        make_trip(at=HOLDOUT_TIMESTAMP, seconds=5),
        make_trip(at=HOLDOUT_TIMESTAMP, seconds=80_000),
        unseen_trip,
    ]
    short_pred, long_pred, unseen_pred = (
        row[2]
        for row in rows_of(
            predict_durations(silver(spark, train_rows + holdout_rows), warehouse)
        )
    )
    assert short_pred == long_pred == pytest.approx(600, rel=0.1)
    assert 0 < unseen_pred <= 86_400


def test_rider_type_model_is_saved_and_has_no_target_leakage(
    spark, warehouse, tmp_path
):
    train_rows = [
        make_trip(seconds=400),
        make_trip(seconds=1500, rider_type="casual"),
    ] * 5
    scoring_rows = [
        make_trip(at=HOLDOUT_TIMESTAMP, seconds=1500, rider_type=label)
        for label in ("member", "casual")
    ]
    scoring_rows += [make_trip(seconds=400, rider_type=None)]
    probabilities = [
        row[2]
        for row in rows_of(
            predict_rider_types(silver(spark, train_rows + scoring_rows), warehouse)
        )
    ]
    assert probabilities[0] == probabilities[1] > 0.5 > probabilities[2]
    (model_path,) = tmp_path.glob("warehouse/models/rider_type/*")
    assert LogisticRegressionModel.load(str(model_path)).coefficients[-1] > 0


def test_predicts_destinations_for_unseen_stations_and_undocked_trips(spark, warehouse):
    train_rows = (
        [make_trip("A", "B")] * 3
        + [make_trip("C", "D")] * 2
        + [make_trip("C", "E"), make_trip("C", None)]
    )
    holdout_rows = [
        make_trip("C", "never seen", HOLDOUT_TIMESTAMP),
        make_trip("new", None, HOLDOUT_TIMESTAMP),
    ]
    predictions_df = predict_destinations(
        silver(spark, train_rows + holdout_rows), warehouse
    )
    assert [row[1:] for row in rows_of(predictions_df)] == [
        ("never seen", ["D", "E", "B"]),
        (None, ["B", "D", "E"]),
    ]


def test_suspect_trips_are_labeled_from_loss_reports(spark):
    undocked_dates = {"named": "2024-01-05", "unreported": "2024-01-05"}
    undocked_dates |= {"recent": "2024-03-01", "recent and named": "2024-03-01"}
    rows = [
        make_trip(end=None, at=day, ride_id=ride_id.upper())
        for ride_id, day in undocked_dates.items()
    ]
    rows += [
        make_trip(end=None, at="2015-01-05", ride_id=bike_id, bike_id=bike_id)
        for bike_id in ("gone", "found")
    ]
    rows += [make_trip(at="2015-06-01", bike_id="found")]
    ride_reports = [
        (None, ride_id, None)
        for ride_id in ("named", "NAMED", "recent and named", None)
    ]
    reports_df = make_df(
        spark,
        ride_reports
        + [(bike_id, None, date(2015, 1, 5)) for bike_id in ("gone", "found")],
        LOSS_REPORTS_SCHEMA,
    )
    labeled_df = suspect_trips(
        silver(spark, rows), reports_df, datetime(2024, 2, 1, tzinfo=UTC)
    )
    assert dict(rows_of(labeled_df, "ride_id", "was_lost")) == {
        "NAMED": True,
        "UNREPORTED": False,
        "RECENT": None,
        "RECENT AND NAMED": True,
        "gone": True,
        "found": False,
    }
