"""Predicts trip duration from the destination and the features available at checkout."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.functions.calendar import DAY_SECONDS
from pedalake.learning.features import (
    HOLDOUT_START,
    fit_linear,
    indicator,
    starts_before,
    trip_features,
)
from pedalake.models.silver import filter_eligible_trips
from pedalake.session import materialize
from pedalake.sinks.warehouse import Warehouse

NAME = "trip_duration"

# Fallback prediction when the training set is empty.
_TYPICAL_SECONDS = 600.0


def predict_durations(
    silver: DataFrame, warehouse: Warehouse, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Fit, save and evaluate the model, and return ride_id, actual_seconds and predicted_seconds for holdout trips.

    The model is a linear regression on log duration. This targets the median, which minimizes absolute error.
    """
    features = trip_features() | {"casual": indicator("rider_type = 'casual'")}
    columns = features | {
        "actual_seconds": F.col("trip_duration_seconds"),
        "is_training": starts_before(holdout_start),
    }
    examples = materialize(
        filter_eligible_trips(silver).withColumns(columns).select("ride_id", *columns)
    )
    training = examples.where("is_training").withColumn(
        "label", F.log("actual_seconds")
    )

    estimator = LinearRegression(solver="normal", regParam=1e-6)
    log_seconds = fit_linear(
        estimator, training, list(features), warehouse.model_folder(NAME)
    )
    seconds = F.lit(_TYPICAL_SECONDS) if log_seconds is None else F.exp(log_seconds)
    predicted = F.least(F.greatest(seconds, F.lit(1.0)), F.lit(DAY_SECONDS)).alias(
        "predicted_seconds"
    )
    scored = examples.where("NOT is_training").select(
        "ride_id", "actual_seconds", predicted
    )

    median = training.agg(F.percentile_approx("actual_seconds", 0.5)).scalar()
    metrics = scored.withColumn("median", median).agg(
        F.count("*").alias("trips"),
        F.expr("avg(abs(actual_seconds - predicted_seconds)) AS mean_absolute_error"),
        F.expr("avg(abs(actual_seconds - median)) AS baseline_mean_absolute_error"),
    )
    warehouse.report(NAME, **metrics.first().asDict())
    return scored
