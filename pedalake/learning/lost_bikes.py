"""Distinguishes lost or stolen bikes from legitimate long rentals.

Staff loss reports arrive up to three weeks late. The model is trained on suspect trips with a known outcome and
scores all suspect trips from trip features alone, so that a search can start immediately.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.learning.features import (
    area_under_roc,
    fit_logistic,
    indicator,
    trip_features,
)
from pedalake.models.silver import filter_known_bikes
from pedalake.operators.joins import join_lookup
from pedalake.session import materialize, materialize_with_metrics
from pedalake.sinks.warehouse import Warehouse

NAME = "lost_bike"


def detect_lost_bikes(
    trips: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    reporting_lag_days: int = 21,
    training_fraction: float = 0.75,
) -> DataFrame:
    """Fit, save and evaluate the model, and score every trip that never docked or lasted over 24 hours.

    ``trips`` must include incomplete trips. The earliest ``training_fraction`` of labeled trips is used for training.
    The rest are used to evaluate the model against a baseline that treats every bike that never docked as lost.

    Columns: ride_id, is_undocked, is_over24hour_trip, was_lost (null if the outcome is not yet known), is_training,
    lost_probability and looks_lost, whose threshold is set so the flagged rate roughly matches the training loss rate.
    """
    suspects, label_counts = materialize_with_metrics(
        suspect_trips(trips, reports, as_of - timedelta(reporting_lag_days)),
        known_fates=F.count("was_lost"),
        lost=F.count_if("was_lost"),
    )
    is_labeled = F.col("was_lost").isNotNull()
    start_micros = F.unix_micros("started_at")
    cutoff = (
        suspects.where(is_labeled)
        .agg(F.percentile_approx(start_micros, training_fraction))
        .first()[0]
    )
    features = trip_features() | {
        "log_seconds": F.log("trip_duration_seconds"),
        "undocked": indicator("is_undocked"),
        "over_a_day": indicator("is_over24hour_trip"),
        "casual": indicator("rider_type = 'casual'"),
    }
    label_and_split = {
        "label": F.col("was_lost").cast("double"),
        "is_training": is_labeled & (start_micros <= F.lit(cutoff)),
    }
    examples = suspects.withColumns(features | label_and_split)
    probability = fit_logistic(
        examples.where("is_training"),
        list(features),
        warehouse.model_folder(NAME),
        penalty=0.01,
    )
    scored = examples.withColumn("chance", probability)

    training = scored.where("is_training")
    holdout = scored.where("NOT is_training")
    baseline_auc = area_under_roc(holdout.withColumn("chance", F.col("undocked")))
    warehouse.report(
        NAME,
        area_under_roc=area_under_roc(holdout),
        undocked_rule_area_under_roc=baseline_auc,
        **label_counts
    )

    return_rate = 1 - (training.agg(F.avg("label")).first()[0] or 0.0)
    threshold = training.agg(F.percentile_approx("chance", return_rate)).first()[0]
    predicted_lost = (
        (F.col("chance") > F.lit(threshold)).eqNullSafe(True).alias("looks_lost")
    )
    base_cols = [
        "ride_id",
        "is_undocked",
        "is_over24hour_trip",
        "was_lost",
        "is_training",
    ]
    return scored.select(
        *base_cols, F.col("chance").alias("lost_probability"), predicted_lost
    )


def suspect_trips(
    trips: DataFrame, reports: DataFrame, reporting_cutoff: datetime
) -> DataFrame:
    """Return the trips that never docked or lasted over 24 hours, with is_undocked and was_lost.

    was_lost is null for an unreported trip that ended after ``reporting_cutoff``, as its report may still arrive.
    """
    flagged = trips.withColumn("is_undocked", F.col("end_station_id").isNull())
    suspects = flagged.where("is_undocked OR is_over24hour_trip")
    lost_rides = materialize(
        _lost_rides(trips, reports).withColumn("is_reported", F.lit(True))
    )
    joined = suspects.join(lost_rides, F.upper("ride_id") == F.col("lost_ride"), "left")
    default_label = F.when(F.col("ended_at") <= F.lit(reporting_cutoff), False)
    return joined.withColumn("was_lost", F.coalesce("is_reported", default_label)).drop(
        "lost_ride", "is_reported"
    )


def _lost_rides(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the uppercased ids of the rides on which a bike was lost.

    A report has either a ride id or, in the legacy era, a bike id and a date. A legacy report matches the bike's
    latest ride if it started on that date, since a bike that was ridden again wasn't lost.
    """
    last_rides = (
        filter_known_bikes(trips)
        .groupBy("bike_id")
        .agg(F.max(F.struct("started_at", "ride_id")).alias("last"))
    )
    bike_reports = join_lookup(
        reports.select("bike_id", "missing_since"), last_rides, ["bike_id"]
    )
    matched_reports = bike_reports.where(
        "missing_since IS NULL OR missing_since = date(last.started_at)"
    )
    ride_ids = reports.select("ride_id").unionByName(
        matched_reports.select("last.ride_id")
    )
    return ride_ids.select(F.upper("ride_id").alias("lost_ride")).dropna().distinct()
