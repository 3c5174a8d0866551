"""Shared feature engineering, fitting and scoring for the trip models.

The models are linear in a few features. Training trips are aggregated by rounded feature values, and MLlib uses the
counts as sample weights. Every trip thus contributes but is read only once, regardless of the number of iterations.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.functions.geo import trip_km
from pedalake.session import materialize_with_metrics

# Trips before this date form the training set; the rest form the holdout set.
HOLDOUT_START = date(2025, 7, 1)

# Time-of-day buckets as inclusive hour ranges; the remaining night hours are the reference category.
_DAY_PARTS = {"morning": (5, 9), "midday": (10, 15), "evening": (16, 19)}

# Features are binary or log-scaled, so this rounds a distance or a duration to within five percent.
_STEPS_PER_UNIT = 10

_SCORE_BINS = 1_000

log = logging.getLogger(__name__)


def starts_before(cutoff: date) -> Column:
    return F.col("started_at") < cutoff.isoformat()


def indicator(condition: str) -> Column:
    """Return 1 where the SQL condition is true, and 0 where it is false or null."""
    return F.expr(f"if({condition}, 1D, 0D)")


def trip_features() -> dict[str, Column]:
    """Return route, bike type and start time features, keyed by feature name.

    Distance is offset, since even the shortest ride takes time. Weekdays and weekends have separate time-of-day
    indicators, since only weekdays have commuters.
    """
    log_distance = F.log(trip_km() + 0.25)
    day_types = {
        "weekday": "weekday(started_at) < 5",
        "weekend": "weekday(started_at) >= 5",
    }
    time_features = {
        f"{day_type}_{day_part}": indicator(
            f"{condition} AND hour(started_at) BETWEEN {first_hour} AND {last_hour}"
        )
        for day_type, condition in day_types.items()
        for day_part, (first_hour, last_hour) in _DAY_PARTS.items()
    }
    return {
        "reach": log_distance,
        "reach_squared": log_distance * log_distance,
        "same_station": indicator("start_station_id = end_station_id"),
        "electric": indicator("rideable_type = 'electric_bike'"),
        "weekend": indicator(day_types["weekend"]),
        **time_features,
    }


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    feature_cols: list[str],
    model_path: str,
) -> Column | None:
    """Fit and save a model of ``label`` and return its linear predictor, or None if the training set is empty.

    The predictor is a native column expression, which Spark compiles with the rest of the plan.
    """
    rounded = [
        f"rint({name} * {_STEPS_PER_UNIT}) / {_STEPS_PER_UNIT} AS {name}"
        for name in (*feature_cols, "label")
    ]
    counts = training.selectExpr(*rounded).groupBy(*feature_cols, "label").count()
    counts, metrics = materialize_with_metrics(counts, combinations=F.count("*"))
    if not metrics["combinations"]:
        return None
    model = estimator.setWeightCol("count").fit(
        counts.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    if model.summary.totalIterations >= estimator.getMaxIter():
        log.warning(
            "The fit for %s stopped after %d iterations without converging",
            model_path,
            estimator.getMaxIter(),
        )
    model.save(model_path)
    terms = [
        f"{weight}D * {name}"
        for name, weight in zip(feature_cols, model.coefficients.toArray().tolist())
    ]
    return F.expr(" + ".join(terms)) + model.intercept


def fit_logistic(
    training: DataFrame,
    feature_cols: list[str],
    model_path: str,
    penalty: float,
    max_iterations: int = 500,
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is 1, or 0.5 if the training set is empty."""
    estimator = LogisticRegression(regParam=penalty, maxIter=max_iterations, tol=1e-4)
    log_odds = fit_linear(estimator, training, feature_cols, model_path)
    return F.lit(0.5) if log_odds is None else 1 / (1 + F.exp(-log_odds))


def area_under_roc(scored: DataFrame) -> float | None:
    """Approximate the ROC AUC of ``chance`` against ``label`` using a fixed-size histogram."""
    bins = scored.groupBy(F.floor(F.col("chance") * _SCORE_BINS))
    counts = sorted(
        bins.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).collect()
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in counts:
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
