"""Data profiling reports that inform how raw values should be cast and filtered."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.functions.calendar import (
    DAY_SECONDS,
    HOUR_SECONDS,
    leading_digits,
    month_ordinal,
    whole_seconds_between,
)
from pedalake.functions.geo import SERVICE_AREA, BoundingBox
from pedalake.functions.parsing import current_time, legacy_time
from pedalake.models.gold import trip_count
from pedalake.operators.joins import union_all
from pedalake.operators.sequences import cumulative_window
from pedalake.schemas import LEGACY, RawTrips
from pedalake.session import create_report_df

# Histogram buckets, as (bucket width, maximum duration for that width) in seconds.
_DURATION_BUCKETS = [
    (60, HOUR_SECONDS),
    (HOUR_SECONDS, DAY_SECONDS),
    (DAY_SECONDS, 30 * DAY_SECONDS),
]

# Some legacy timestamps have only minute precision.
_DURATION_TOLERANCE_SECONDS = 60

# Values outside this box are treated as malformed data rather than out-of-area coordinates.
_PLOTTABLE_AREA = BoundingBox(south=-1000, north=1000, west=-1000, east=1000)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, maximum length and mode of every string column in one scan."""
    values = df.select(F.posexplode(F.array(*df.columns)).alias("place", "value"))
    value_counts = values.groupBy("place", "value").agg(F.count("*").alias("uses"))
    is_not_null = F.col("value").isNotNull()
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-F.col("uses")).alias("rank"), "value"))
    )
    profile = value_counts.groupBy("place").agg(
        F.sum("uses").alias("row_count"),
        F.sum(F.when(~is_not_null, F.col("uses"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
    )
    column_names = create_report_df(
        df.sparkSession, list(enumerate(df.columns)), "place int, column_name string"
    )
    count_cols = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        column_names.join(profile, "place", "left").drop("place").fillna(0, count_cols)
    )


def profile_timestamp_formats(raw: RawTrips) -> DataFrame:
    """Count total and parseable values per file, timestamp column and format pattern (digits masked as 9)."""
    sources = [
        (raw.legacy, ["starttime", "stoptime"], legacy_time),
        (raw.current, ["started_at", "ended_at"], current_time),
    ]
    values = union_all(
        df.unpivot("source_file", columns, "column_name", "text").withColumn(
            "time", parse("text")
        )
        for df, columns, parse in sources
    )
    by_pattern = values.groupBy(
        "source_file",
        "column_name",
        F.translate("text", "012345678", "9" * 9).alias("shape"),
    )
    return by_pattern.agg(
        F.count("*").alias("value_count"),
        F.count("time").alias("parsed_count"),
        F.min("text").alias("example"),
    )


def profile_out_of_bounds_positions(
    rides: DataFrame, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Summarize trip endpoints outside ``area`` by one-degree grid cell. Real locations cluster; bad data is at zero."""

    def out_of_bounds_cell(prefix: str) -> Column:
        lat, lng = f"{prefix}_lat", f"{prefix}_lng"
        cell = F.struct(
            F.floor(lat).cast("int").alias("lat_cell"),
            F.floor(lng).cast("int").alias("lng_cell"),
        )
        return F.when(
            _PLOTTABLE_AREA.contains(lat, lng) & ~area.contains(lat, lng), cell
        )

    def endpoint_struct(prefix: str, counts_as_trip: Column) -> Column:
        fields = [
            F.col(f"{prefix}_{name}").alias(name)
            for name in ("cell", "station_id", "lat", "lng")
        ]
        return F.struct(*fields, counts_as_trip.alias("counts_trip"))

    rides_with_cells = rides.withColumns(
        {f"{prefix}_cell": out_of_bounds_cell(prefix) for prefix in ("start", "end")}
    )
    endpoints = F.array(
        endpoint_struct("start", F.lit(True)),
        endpoint_struct("end", ~F.col("end_cell").eqNullSafe(F.col("start_cell"))),
    )
    points = rides_with_cells.select(F.inline(endpoints)).where(
        F.col("cell").isNotNull()
    )
    return points.groupBy("cell.lat_cell", "cell.lng_cell").agg(
        F.count("*").alias("point_count"),
        F.count_if("counts_trip").alias("trip_count"),
        F.count_distinct("station_id").alias("station_count"),
        F.avg("lat").alias("avg_lat"),
        F.avg("lng").alias("avg_lng"),
    )


def duration_histogram(silver: DataFrame) -> DataFrame:
    """Bucket trip durations per era: by minute up to an hour, by hour up to a day, by day up to 30 days, then null."""
    seconds = F.col("trip_duration_seconds")
    upper_bound = F.coalesce(
        *[
            F.when(seconds <= limit, F.ceil(seconds / width) * width)
            for width, limit in _DURATION_BUCKETS
        ]
    )
    buckets = silver.groupBy("schema_era", upper_bound.alias("upper_seconds")).agg(
        trip_count()
    )
    cumulative_count = F.sum("trip_count").over(
        cumulative_window(["schema_era"], F.asc_nulls_last("upper_seconds"))
    )
    era_total = F.sum("trip_count").over(Window.partitionBy("schema_era"))
    return buckets.withColumn("cumulative_share", cumulative_count / era_total)


def has_duration_mismatch() -> Column:
    """Flag legacy trips whose reported duration differs from the elapsed time by more than the one-minute tolerance."""
    gap = F.try_subtract(
        "trip_duration_seconds", whole_seconds_between("started_at", "ended_at")
    )
    return (F.col("schema_era") == LEGACY.name) & ~gap.between(
        -_DURATION_TOLERANCE_SECONDS, _DURATION_TOLERANCE_SECONDS
    )


def find_duration_mismatches(silver: DataFrame) -> DataFrame:
    """Return trips with a duration mismatch, its size, and whether a daylight saving transition could explain it."""
    elapsed = whole_seconds_between("started_at", "ended_at")
    gap = F.col("trip_duration_seconds") - elapsed
    return silver.where(has_duration_mismatch()).select(
        "ride_id",
        "trip_duration_seconds",
        elapsed.alias("elapsed_seconds"),
        gap.alias("gap_seconds"),
        F.abs(gap)
        .between(
            HOUR_SECONDS - _DURATION_TOLERANCE_SECONDS,
            HOUR_SECONDS + _DURATION_TOLERANCE_SECONDS,
        )
        .alias("is_clock_shift"),
    )


def profile_arrival_delays(silver: DataFrame) -> DataFrame:
    """Count trips by source file month and trip month, to size the refresh lookback window for late-arriving data."""
    filename_prefix = leading_digits(F.substring_index("source_file", "/", -1), 6)
    file_month = F.when(
        month_ordinal(filename_prefix).isNotNull(), filename_prefix
    ).alias("file_month")
    monthly_counts = silver.groupBy(
        file_month, F.date_format("started_at", "yyyyMM").alias("trip_month")
    ).agg(trip_count())
    months_late = month_ordinal(F.col("file_month")) - month_ordinal(
        F.col("trip_month")
    )
    return monthly_counts.select(
        "file_month", "trip_month", months_late.alias("months_late"), "trip_count"
    )
