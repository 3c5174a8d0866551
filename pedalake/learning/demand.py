"""Forecasts each station's daily departures.

A station's forecast is its recent weekday or weekend demand level, multiplied by a system-wide seasonal factor from
the same weeks of earlier years. History is weighted with exponential decay, and the weekend share of low-volume
stations is shrunk toward the system-wide share.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.models.silver import filter_eligible_trips
from pedalake.session import materialize
from pedalake.sinks.warehouse import Warehouse

NAME = "station_demand_forecast"
FORECAST_START = date(2026, 5, 4)

_HISTORY_DAYS = 56
_HALF_LIFE_DAYS = 28
_DAYS_IN_52_WEEKS = 364

# Prior strengths, in trips, for shrinkage toward the system-wide weekend share and toward a seasonal factor of 1.
_STATION_PRIOR_TRIPS = 10
_SEASON_PRIOR_TRIPS = 50

log = logging.getLogger(__name__)


def forecast_demand(
    silver: DataFrame,
    warehouse: Warehouse,
    start: date = FORECAST_START,
    horizon_days: int = 28,
    max_factor: float = 1.5,
) -> DataFrame:
    """Write a forecast for each recently active station, with actuals and a naive baseline repeating the last week.

    The seasonal factor is clipped to between ``1 / max_factor`` and ``max_factor``; clipping logs a warning.
    """
    day = F.datediff("started_at", F.lit(start.isoformat())).alias("day")
    daily = materialize(
        filter_eligible_trips(silver)
        .groupBy("start_station_id", day)
        .agg(F.count("*").alias("trips"))
    )
    rates = fit(daily.where("day < 0"), start, horizon_days, max_factor)

    station_days = rates.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    actuals = daily.where("day >= 0").withColumnRenamed("trips", "actual_trips")
    last_week = daily.where("day BETWEEN -7 AND -1").toDF(
        "start_station_id", "same_weekday", "naive_trips"
    )
    joined = (
        station_days.withColumn("same_weekday", F.col("day") % 7 - 7)
        .join(actuals, ["start_station_id", "day"], "left")
        .join(last_week, ["start_station_id", "same_weekday"], "left")
        .fillna(0, ["actual_trips", "naive_trips"])
    )
    predicted = F.when(_is_weekend(start), F.col("weekend_rate")).otherwise(
        F.col("weekday_rate")
    )
    forecast_date = F.date_add(F.lit(start.isoformat()), "day").alias("forecast_date")
    columns = [
        "start_station_id",
        forecast_date,
        "actual_trips",
        "naive_trips",
        predicted.alias("predicted_trips"),
    ]
    forecast = warehouse.table(f"gold.{NAME}").replace(joined.select(*columns))

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg((F.col(column) - F.col("actual_trips")) ** 2))

    metrics = forecast.agg(
        rmse("predicted_trips").alias("rmse"), rmse("naive_trips").alias("naive_rmse")
    )
    warehouse.report(NAME, **metrics.first().asDict())
    return forecast


def fit(
    history: DataFrame, start: date, horizon_days: int, max_factor: float
) -> DataFrame:
    """Estimate weekday_rate and weekend_rate for each recently active station.

    ``history`` holds daily trip counts per station, with ``day`` as a negative offset from ``start``.
    """
    weights = {day: 2 ** (day / _HALF_LIFE_DAYS) for day in range(-_HISTORY_DAYS, 0)}
    total_weight = sum(weights.values())
    weekend_weight = sum(
        weight for day, weight in weights.items() if (start.weekday() + day) % 7 >= 5
    )

    day = F.col("day")
    is_recent = day >= -_HISTORY_DAYS
    seasonal_day = F.pmod(day + _HISTORY_DAYS, F.lit(_DAYS_IN_52_WEEKS)) - _HISTORY_DAYS
    weighted_trips = F.col("trips") * F.pow(F.lit(2), seasonal_day / _HALF_LIFE_DAYS)

    def sum_if(condition: Column, value: Column = weighted_trips) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    recent_trips = sum_if(is_recent)
    weekend_trips = sum_if(is_recent & _is_weekend(start))
    past_baseline = (
        sum_if(~is_recent & (seasonal_day < 0)) / total_weight * horizon_days
    )
    past_actuals = sum_if(
        ~is_recent & seasonal_day.between(0, horizon_days - 1), F.col("trips")
    )
    seasonal_ratio = (past_actuals + _SEASON_PRIOR_TRIPS) / (
        past_baseline + _SEASON_PRIOR_TRIPS
    )
    global_share, seasonal_factor = history.agg(
        F.try_divide(weekend_trips, recent_trips), seasonal_ratio
    ).first()

    if not 1 / max_factor <= seasonal_factor <= max_factor:
        log.warning(
            "Earlier years suggest a seasonal factor of %.2f, which is limited by %.2f",
            seasonal_factor,
            max_factor,
        )
    level = recent_trips * min(max(seasonal_factor, 1 / max_factor), max_factor)
    weekend_share = (weekend_trips + _STATION_PRIOR_TRIPS * (global_share or 0)) / (
        recent_trips + _STATION_PRIOR_TRIPS
    )
    weekday_rate = (
        level * (1 - weekend_share) / (total_weight - weekend_weight)
    ).alias("weekday_rate")
    weekend_rate = (level * weekend_share / weekend_weight).alias("weekend_rate")
    return (
        history.where(is_recent)
        .groupBy("start_station_id")
        .agg(weekday_rate, weekend_rate)
    )


def _is_weekend(start: date) -> Column:
    return F.pmod(F.col("day") + start.weekday(), F.lit(7)) >= 5
