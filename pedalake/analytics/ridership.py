"""Ridership reports: trip volume, time patterns, speed and rider demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.functions.calendar import DAY_SECONDS, HOUR_SECONDS
from pedalake.functions.geo import trip_km
from pedalake.functions.parsing import legacy_time
from pedalake.models.conform import legacy_duration
from pedalake.models.gold import mean_duration, trip_count, trip_date
from pedalake.models.silver import exclude_round_trips, filter_eligible_trips
from pedalake.schemas import LEGACY

_HOURS_PER_WEEK = 7 * 24
_DAYS_IN_52_WEEKS = 364


def weekly_profile(silver: DataFrame) -> DataFrame:
    """Aggregate trips per rider type for all 168 hours of the week, including hours with no trips."""
    week_hour = (F.weekday("started_at") * 24 + F.hour("started_at")).alias("week_hour")
    hourly = (
        filter_eligible_trips(silver)
        .groupBy("rider_type", week_hour)
        .agg(F.struct(trip_count(), mean_duration()).alias("use"))
    )
    profiles = hourly.groupBy("rider_type").agg(
        F.map_from_entries(F.collect_list(F.struct("week_hour", "use"))).alias("week"),
        F.sum("use.trip_count").alias("all_trips"),
    )
    all_hours = profiles.withColumn(
        "week_hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    )
    hourly_stats = F.try_element_at("week", "week_hour")
    hourly_count = F.coalesce(hourly_stats["trip_count"], F.lit(0))
    return all_hours.select(
        "rider_type",
        (F.floor(F.col("week_hour") / 24) + 1).cast("int").alias("weekday"),
        (F.col("week_hour") % 24).alias("trip_hour"),
        hourly_count.alias("trip_count"),
        (hourly_count / F.col("all_trips")).alias("trip_share"),
        hourly_stats["avg_trip_duration_seconds"].alias("avg_trip_duration_seconds"),
    )


def rollup(silver: DataFrame) -> DataFrame:
    """Aggregate trips, ride time and active stations by year, month and rider type, with subtotals.

    Trips are pre-aggregated per station, so the four rollup levels expand those aggregates instead of every trip.
    """
    dimensions = [
        trip_year(),
        F.month("started_at").alias("trip_month"),
        F.col("rider_type"),
    ]
    measures = {
        "trip_count": F.count("*"),
        "total_seconds": F.sum("trip_duration_seconds"),
        "electric_count": F.count_if(F.col("rideable_type") == "electric_bike"),
    }
    station_totals = (
        filter_eligible_trips(silver)
        .groupBy(*dimensions, "start_station_id")
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )
    rollup_keys = ["trip_year", "trip_month", "rider_type"]
    totals = station_totals.rollup(*rollup_keys).agg(
        (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("level"),
        *[F.sum(name).alias(name) for name in measures],
        F.count_distinct("start_station_id").alias("station_count"),
    )
    return totals.select("level", *rollup_keys, *measures, "station_count")


def daily_trend(silver: DataFrame) -> DataFrame:
    """Return daily trips with moving averages, year-to-date totals and a same-weekday year-over-year comparison.

    The window is partitioned by year, and each partition also includes the previous year's rows for lookback.
    """
    daily_counts = filter_eligible_trips(silver).groupBy(trip_date()).agg(trip_count())
    year = F.year("trip_date")
    in_window_year = year == F.col("window_year")
    year_window = Window.partitionBy("window_year").orderBy(F.unix_date("trip_date"))

    def sum_trips(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("trip_count").over(
                year_window.rangeBetween(start_offset, end_offset)
            ),
            F.lit(0),
        )

    trend = daily_counts.withColumn(
        "window_year", F.explode(F.array(year, year + 1))
    ).withColumns(
        {
            "avg_7_days": sum_trips(-6, 0) / 7,
            "avg_28_days": sum_trips(-27, 0) / 28,
            "year_to_date": F.sum(F.when(in_window_year, F.col("trip_count"))).over(
                year_window
            ),
            "count_year_before": sum_trips(-_DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS),
        }
    )
    ratio = F.try_divide("trip_count", "count_year_before")
    return (
        trend.where(in_window_year).drop("window_year").withColumn("year_ratio", ratio)
    )


def distance_and_speed(silver: DataFrame, max_speed_kmh: float = 40) -> DataFrame:
    """Compute straight-line distance and overall speed by year, bike type and rider type, excluding round trips."""
    trips = exclude_round_trips(filter_eligible_trips(silver)).withColumn(
        "km", trip_km()
    )
    seconds = F.col("trip_duration_seconds")
    return trips.groupBy(trip_year(), "rideable_type", "rider_type").agg(
        trip_count(),
        F.sum("km").alias("total_km"),
        (F.sum("km") / (F.sum(seconds) / HOUR_SECONDS)).alias("speed_kmh"),
        F.count_if(F.col("km") / (seconds / HOUR_SECONDS) > max_speed_kmh).alias(
            "too_fast_count"
        ),
    )


def legacy_demographics(raw_legacy: DataFrame) -> DataFrame:
    """Aggregate legacy trips by year, age band and gender. Uses bronze because silver has no personal data."""
    parsed_columns = {
        "started_at": legacy_time("starttime"),
        "trip_duration_seconds": legacy_duration(),
    }
    deduplicated = (
        raw_legacy.select(*LEGACY.columns).distinct().withColumns(parsed_columns)
    )
    trips = deduplicated.where(
        F.col("started_at").isNotNull()
        & F.col("trip_duration_seconds").between(1, DAY_SECONDS)
    )
    birth_year = F.when(
        F.col("birth_year").rlike(r"^\d{4}\z"), F.col("birth_year").try_cast("int")
    )
    age = F.year("started_at") - birth_year
    age_band = F.when(age.between(16, 99), age - age % 10).alias("age_band")
    gender = (
        F.when(F.col("gender") == "1", "male")
        .when(F.col("gender") == "2", "female")
        .otherwise("unknown")
    )
    return trips.groupBy(trip_year(), age_band, gender.alias("gender")).agg(
        trip_count(), mean_duration()
    )


def trip_year() -> Column:
    return F.year("started_at").alias("trip_year")
