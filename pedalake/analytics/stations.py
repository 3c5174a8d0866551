"""Station tables derived from trips: the station dimension, version history and daily demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.functions.calendar import month_start
from pedalake.functions.geo import SERVICE_AREA, BoundingBox
from pedalake.models.gold import trip_count, trip_date
from pedalake.models.silver import filter_eligible_trips, station_events
from pedalake.operators.balances import compute_daily_extremes
from pedalake.operators.joins import join_lookup
from pedalake.operators.proximity import find_nearest_places
from pedalake.operators.ranking import first_per_group
from pedalake.quality.expectations import TableTest
from pedalake.schemas import NAMED_ROUTE_KEYS
from pedalake.session import materialize

# The silver columns needed to build the station tables.
OBSERVATION_COLUMNS = [
    *NAMED_ROUTE_KEYS,
    "started_at",
    "start_lat",
    "start_lng",
    "ended_at",
    "end_lat",
    "end_lng",
]

_TRACKED_COLUMNS = ["station_name", "lat", "lng"]


def build_station_dimension(silver: DataFrame) -> DataFrame:
    """Build one record per station id, with its most frequent name and position, each chosen independently."""
    by_name = ["station_id", "station_name"]
    by_position = ["station_id", "lat", "lng"]
    variants = station_events(silver, *_TRACKED_COLUMNS).groupingSets(
        [by_name, by_position], "station_id", *_TRACKED_COLUMNS
    )
    variant_counts = variants.agg(
        (F.grouping("lat") == 0).alias("is_position"),
        F.count("*").alias("sightings"),
        F.min("event_at").alias("first_seen"),
        F.max("event_at").alias("last_seen"),
    )

    def most_frequent(condition: Column, *columns: str) -> Column:
        return F.min(F.when(condition, F.struct(-F.col("sightings"), *columns)))

    position = most_frequent(F.col("is_position"), "lat", "lng")
    return variant_counts.groupBy("station_id").agg(
        most_frequent(F.col("station_name").isNotNull(), "station_name")[
            "station_name"
        ].alias("station_name"),
        position["lat"].alias("lat"),
        position["lng"].alias("lng"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum(F.when(F.col("is_position"), F.col("sightings"))).alias("sighting_count"),
        F.count("station_name").alias("name_count"),
    )


def history(silver: DataFrame) -> DataFrame:
    """Build SCD Type 2 station versions from runs of observed months with the same most frequent name and position."""
    events = station_events(silver, *_TRACKED_COLUMNS).where(
        F.col("station_name").isNotNull()
    )
    counts = events.groupBy(
        "station_id", month_start("event_at").alias("valid_from"), *_TRACKED_COLUMNS
    ).count()
    monthly = first_per_group(
        counts,
        ["station_id", "valid_from"],
        [F.desc("count"), *map(F.asc, _TRACKED_COLUMNS)],
    )

    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    state = F.struct(*_TRACKED_COLUMNS)
    changes = monthly.withColumn(
        "is_new", ~state.eqNullSafe(F.lag(state).over(station_window))
    ).where("is_new")
    versions = changes.select(
        "station_id",
        F.row_number().over(station_window).alias("version_no"),
        *_TRACKED_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(station_window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def seamless_versions() -> TableTest:
    """Return a test that each station's versions have no gaps or overlaps and that only the last is open-ended."""

    def find_violations(versions: DataFrame) -> DataFrame:
        next_from = F.lead("valid_from").over(
            Window.partitionBy("station_id").orderBy("version_no")
        )
        return versions.withColumn("next_from", next_from).where(
            "NOT valid_to <=> next_from OR valid_to <= valid_from"
        )

    return TableTest("seamless_versions", "valid_to", find_violations)


def with_station_versions(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Look up the point-in-time version and name of each trip's start and end stations; null if none is valid."""
    version = F.struct("valid_from", "valid_to", "version_no", "station_name")
    # A station has at most one version per calendar month, so the collected list stays small.
    timelines = versions.groupBy("station_id").agg(
        F.collect_list(version).alias("timeline")
    )

    def join_version(trips: DataFrame, prefix: str, time_col: str) -> DataFrame:
        join_key = f"{prefix}_station_id"
        day = F.to_date(time_col)
        joined = join_lookup(
            trips,
            timelines.withColumnRenamed("station_id", join_key),
            [join_key],
            "left",
        )
        valid_versions = F.filter(
            "timeline",
            lambda v: (v.valid_from <= day)
            & (v.valid_to.isNull() | (day < v.valid_to)),
        )
        version_columns = {
            f"{prefix}_{name}": F.col(f"valid.{name}")
            for name in ("version_no", "station_name")
        }
        return (
            joined.withColumn("valid", F.get(valid_versions, 0))
            .withColumns(version_columns)
            .drop(join_key, time_col, "timeline", "valid")
        )

    trips = silver.select(
        "ride_id", "start_station_id", "started_at", "end_station_id", "ended_at"
    )
    return join_version(join_version(trips, "start", "started_at"), "end", "ended_at")


def demand_spikes(
    silver: DataFrame, lookback_weeks: int = 8, min_score: float = 3
) -> DataFrame:
    """Find days when a station's departures far exceed its same-weekday mean over the preceding weeks."""
    daily_counts = (
        filter_eligible_trips(silver)
        .groupBy("start_station_id", trip_date())
        .agg(trip_count())
    )
    weekday_window = Window.partitionBy(
        "start_station_id", F.weekday("trip_date")
    ).orderBy(F.unix_date("trip_date"))
    lookback_total = F.coalesce(
        F.sum("trip_count").over(weekday_window.rangeBetween(-7 * lookback_weeks, -7)),
        F.lit(0),
    )
    score = (F.col("trip_count") - F.col("expected_count")) / F.sqrt(
        F.col("expected_count") + 1
    )
    return (
        daily_counts.withColumn("expected_count", lookback_total / lookback_weeks)
        .withColumn("score", score)
        .where(score >= min_score)
    )


def intraday_swing(silver: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to meet the day's demand without restocking."""
    outflow = F.sum(F.when(F.col("is_departure"), 1).otherwise(-1))
    events = station_events(filter_eligible_trips(silver)).groupBy(
        "station_id", "event_at"
    )
    daily = compute_daily_extremes(
        events.agg(*[outflow.alias(name) for name in ("net", "high", "low")]),
        ["station_id"],
    )
    return daily.select(
        "station_id",
        F.col("day").alias("activity_date"),
        F.greatest("high", F.lit(0)).alias("bikes_needed"),
        F.greatest(-F.col("low"), F.lit(0)).alias("docks_needed"),
        F.col("net").alias("net_flow"),
    )


def idle_gaps(silver: DataFrame, min_idle_days: int = 7) -> DataFrame:
    """Find long gaps between a station's active days, which suggest outages or missing data."""
    active_dates = (
        station_events(silver)
        .select("station_id", F.to_date("event_at").alias("last_active_date"))
        .distinct()
    )
    next_date = F.lead("last_active_date").over(
        Window.partitionBy("station_id").orderBy("last_active_date")
    )
    idle_days = F.datediff("next_active_date", "last_active_date") - 1
    return (
        active_dates.withColumn("next_active_date", next_date)
        .withColumn("idle_days", idle_days)
        .where(idle_days >= min_idle_days)
    )


def match_undocked_to_nearest_station(
    trips: DataFrame,
    stations: DataFrame,
    radius_m: float = 1000,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Match each undocked trip to the nearest station from ``build_station_dimension`` in service at its end time."""
    undocked = trips.where(F.col("end_station_id").isNull())
    points = materialize(
        undocked.selectExpr(
            "ride_id AS point_id", "end_lat AS lat", "end_lng AS lng", "ended_at"
        )
    )
    places = materialize(
        stations.selectExpr(
            "station_id AS place_id", "lat", "lng", "first_seen", "last_seen"
        )
    )
    in_service = F.col("ended_at").between(F.col("first_seen"), F.col("last_seen"))
    nearest = find_nearest_places(
        points, places, in_service, area, [radius_m / 5, radius_m]
    )
    matched = points.selectExpr("point_id AS ride_id").join(
        nearest, F.expr("ride_id <=> point_id"), "left"
    )
    return matched.select(
        "ride_id", F.col("place_id").alias("nearest_station_id"), "distance_m"
    )
