"""Schemas for the two raw data eras and the conformed trip table."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField, StructType

LINEAGE_COLUMNS = ["source_file", "ingestion_timestamp", "schema_era"]


def identifier(header_name: str) -> str:
    """Convert a CSV header name to a column name by replacing spaces with underscores."""
    return header_name.replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns using ``identifier``."""
    return df.toDF(*map(identifier, df.columns))


def string_schema(columns: list[str]) -> StructType:
    """Build a schema of nullable strings, since raw data is never cast during ingestion."""
    return StructType([StructField(column, StringType()) for column in columns])


@dataclass(frozen=True)
class Era:
    """A range of years during which the publisher used the same CSV schema."""

    name: str
    years: range
    header: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [identifier(name) for name in self.header]

    @property
    def table_name(self) -> str:
        return f"trips_raw_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.table_name}"

    @property
    def raw_schema(self) -> StructType:
        return string_schema(self.columns + LINEAGE_COLUMNS)


# The published CSV headers, in file order.
LEGACY = Era(
    "legacy",
    range(2014, 2020),
    (
        "tripduration",
        "starttime",
        "stoptime",
        "start station id",
        "start station name",
        "start station latitude",
        "start station longitude",
        "end station id",
        "end station name",
        "end station latitude",
        "end station longitude",
        "bikeid",
        "usertype",
        "birth year",
        "gender",
    ),
)
CURRENT = Era(
    "current",
    range(2020, 2027),
    (
        "ride_id",
        "rideable_type",
        "started_at",
        "ended_at",
        "start_station_name",
        "start_station_id",
        "end_station_name",
        "end_station_id",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        "member_casual",
    ),
)
ERAS = (LEGACY, CURRENT)

# Ride attributes, excluding the key and lineage columns.
FACT_COLUMNS = [
    "rideable_type",
    "started_at",
    "ended_at",
    "trip_duration_seconds",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lng",
    "rider_type",
    "bike_id",
]
TRIP_COLUMNS = ["ride_id", *FACT_COLUMNS, *LINEAGE_COLUMNS]
SILVER_COLUMNS = [*TRIP_COLUMNS, "is_complete_trip", "is_over24hour_trip"]

STATION_PAIR_KEYS = ["start_station_id", "end_station_id"]
NAMED_ROUTE_KEYS = [
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
]
RIDER_TYPES = ["member", "casual"]


class RawTrips(NamedTuple):
    """The raw, untyped DataFrames for both eras, in the same order as ``ERAS``."""

    legacy: DataFrame
    current: DataFrame

    def by_era(self) -> list[tuple[Era, DataFrame]]:
        return list(zip(ERAS, self))

    def where(self, condition: Column) -> "RawTrips":
        return RawTrips(*(df.where(condition) for df in self))
