"""Classifies riders as casual or member. Members tend to commute on weekdays and ride faster."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.learning.features import (
    HOLDOUT_START,
    area_under_roc,
    fit_logistic,
    starts_before,
    trip_features,
)
from pedalake.models.silver import filter_eligible_trips
from pedalake.session import materialize
from pedalake.sinks.warehouse import Warehouse

NAME = "rider_type"


def predict_rider_types(
    silver: DataFrame, warehouse: Warehouse, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Fit, save and evaluate the model; return casual_probability for holdout trips and those with no valid rider type."""
    label = F.when(F.col("rider_type") == "casual", 1.0).when(
        F.col("rider_type") == "member", 0.0
    )
    features = trip_features() | {"log_seconds": F.log("trip_duration_seconds")}
    columns = features | {
        "label": label,
        "is_training": starts_before(holdout_start) & label.isNotNull(),
    }
    examples = materialize(
        filter_eligible_trips(silver)
        .withColumns(columns)
        .select("ride_id", "rider_type", *columns)
    )
    probability = fit_logistic(
        examples.where("is_training"),
        list(features),
        warehouse.model_folder(NAME),
        penalty=1e-4,
    )
    scored = examples.where("NOT is_training").withColumn("chance", probability)
    warehouse.report(NAME, area_under_roc=area_under_roc(scored))
    return scored.select(
        "ride_id", "rider_type", F.col("chance").alias("casual_probability")
    )
