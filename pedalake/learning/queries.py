"""Named queries for the predictive models. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pedalake.learning.demand import forecast_demand
from pedalake.learning.destinations import predict_destinations
from pedalake.learning.durations import predict_durations
from pedalake.learning.lost_bikes import detect_lost_bikes
from pedalake.learning.rhythms import cluster_stations
from pedalake.learning.rider_types import predict_rider_types
from pedalake.models.queries import silver_trips_keep_incomplete
from pedalake.models.silver import load_silver
from pedalake.sources.datasets import AS_OF, read_loss_reports, get_results_warehouse


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for trips since July 2025, using a model trained on earlier trips."""
    return predict_durations(
        load_silver(spark, data_dir), get_results_warehouse(spark, data_dir)
    )


def rider_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the casual-rider probability for trips since July 2025 and trips with a missing or invalid rider type."""
    return predict_rider_types(
        load_silver(spark, data_dir), get_results_warehouse(spark, data_dir)
    )


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's forecast and actual departures for the four weeks from 4 May 2026."""
    return forecast_demand(
        load_silver(spark, data_dir), get_results_warehouse(spark, data_dir)
    )


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five destinations for every trip since July 2025, including trips that never docked."""
    return predict_destinations(
        silver_trips_keep_incomplete(spark, data_dir),
        get_results_warehouse(spark, data_dir),
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly departure profile."""
    return cluster_stations(
        load_silver(spark, data_dir), get_results_warehouse(spark, data_dir)
    )


def lost_bike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the bike was lost for each trip that never docked or lasted over 24 hours."""
    trips = silver_trips_keep_incomplete(spark, data_dir)
    reports = read_loss_reports(spark, data_dir)
    return detect_lost_bikes(
        trips, reports, get_results_warehouse(spark, data_dir), AS_OF
    )
