"""Conform raw rows from both schema eras to a single typed trip schema, without adding or dropping rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.functions.calendar import whole_seconds_between
from pedalake.functions.parsing import (
    current_time,
    decimal_number,
    iso_time,
    legacy_time,
)
from pedalake.schemas import TRIP_COLUMNS, RawTrips

LEGACY_ID_PREFIX = "legacy"

# Maps legacy user types to current rider types.
LEGACY_RIDER_TYPES = {"Subscriber": "member", "Customer": "casual"}

# Maps each coordinate column in the trip schema to its legacy source column.
_LEGACY_COORDINATE_COLUMNS = {
    "start_lat": "start_station_latitude",
    "start_lng": "start_station_longitude",
    "end_lat": "end_station_latitude",
    "end_lng": "end_station_longitude",
}


def legacy_ride_id(separator: str = "") -> Column:
    """Build a surrogate key for legacy rows, which have no ride id. It is null if the bike id or start time is null.

    Existing ids have no separator, so bike 7 on 11/5/2015 and bike 71 on 1/5/2015 can collide.
    """
    return F.concat(F.lit(LEGACY_ID_PREFIX), "bikeid", F.lit(separator), "starttime")


def legacy_duration() -> Column:
    """Return a legacy row's reported duration, which may not match its timestamps."""
    return F.col("tripduration").try_cast("bigint")


def conform_legacy(raw: DataFrame, id_separator: str = "") -> DataFrame:
    """Conform legacy rows to the trip schema. Unknown user types are lowercased and passed through."""
    rider_type_cases = [
        F.when(F.col("usertype") == old, new) for old, new in LEGACY_RIDER_TYPES.items()
    ]
    return _project_to_trip_schema(
        raw,
        ride_id=legacy_ride_id(id_separator),
        rideable_type=F.lit(None).cast("string"),
        started_at=legacy_time("starttime"),
        ended_at=legacy_time("stoptime"),
        trip_duration_seconds=legacy_duration(),
        rider_type=F.coalesce(*rider_type_cases, F.lower("usertype")),
        bike_id=F.col("bikeid"),
        **{
            name: decimal_number(source)
            for name, source in _LEGACY_COORDINATE_COLUMNS.items()
        },
    )


def conform_current(raw: DataFrame, lenient_times: bool = False) -> DataFrame:
    """Conform current-era rows. Timestamps must use the publisher's standard format unless ``lenient_times`` is set.

    The duration is computed from any ISO 8601 timestamps, so it may be populated even when a timestamp is null.
    """
    strict = {name: current_time(name) for name in ("started_at", "ended_at")}
    lenient = {
        name: F.coalesce(timestamp, iso_time(name))
        for name, timestamp in strict.items()
    }
    return _project_to_trip_schema(
        raw,
        **(lenient if lenient_times else strict),
        trip_duration_seconds=whole_seconds_between(
            lenient["started_at"], lenient["ended_at"]
        ),
        rider_type=F.col("member_casual"),
        bike_id=F.lit(None).cast("string"),
        **{name: decimal_number(name) for name in _LEGACY_COORDINATE_COLUMNS},
    )


def conform(
    raw: RawTrips, id_separator: str = "", lenient_times: bool = False
) -> DataFrame:
    """Conform both eras to the trip schema and union them, without deduplicating."""
    return conform_current(raw.current, lenient_times).unionByName(
        conform_legacy(raw.legacy, id_separator)
    )


def _project_to_trip_schema(raw: DataFrame, **derived: Column) -> DataFrame:
    """Project to the trip schema; columns that aren't derived pass through unchanged."""
    return raw.withColumns(
        derived | {"ingestion_timestamp": iso_time("ingestion_timestamp")}
    ).selectExpr(*TRIP_COLUMNS)
