"""Builders for small test inputs. All rides, stations and files are synthetic."""

import csv
import io
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalake.models.silver import with_quality_flags
from pedalake.schemas import CURRENT, LEGACY, RawTrips
from pedalake.sources.landing import LandingFolder

LOAD_TIMESTAMPS = [f"2026-0{month}-01T06:00:00+00:00" for month in (1, 2, 3)]
ARRIVED_AT = datetime(2026, 6, 15)

_TRIP_SCHEMA = """
    ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, trip_duration_seconds bigint,
    start_station_id string, start_station_name string, start_lat double, start_lng double,
    end_station_id string, end_station_name string, end_lat double, end_lng double,
    rider_type string, bike_id string, source_file string, ingestion_timestamp timestamp, schema_era string
"""


def file_path(month: str, suffix: str = "1") -> str:
    return f"{month[:4]}-tripdata/{month}-tripdata/{month}-tripdata_{suffix}.csv"


def make_current_row(ride_id: str | None = "R1", **overrides: str | None) -> dict:
    """Build a valid current-era raw row for a ten-minute trip from station A to B."""
    times = ["2024-01-05 08:00:00.000", "2024-01-05 08:10:00.000"]
    stations = ["Ash St", "A", "Bay St", "B", "40.7", "-74.0", "40.71", "-73.99"]
    values = [ride_id, "classic_bike", *times, *stations, "member"]
    return (
        dict(
            zip(
                CURRENT.raw_schema.names,
                [*values, file_path("202401"), LOAD_TIMESTAMPS[0], "current"],
            )
        )
        | overrides
    )


def make_legacy_row(bikeid: str | None = "7", **overrides: str | None) -> dict:
    """Build a valid legacy-era raw row for a ten-minute trip from station 1 to 2."""
    stations = ["1", "Ash St", "40.7", "-74.0", "2", "Bay St", "40.71", "-73.99"]
    values = [
        "600",
        "2015-01-05 08:00:00",
        "2015-01-05 08:10:00",
        *stations,
        bikeid,
        "Subscriber",
        "1980",
        "1",
    ]
    return (
        dict(
            zip(
                LEGACY.raw_schema.names,
                [*values, file_path("201501"), LOAD_TIMESTAMPS[0], "legacy"],
            )
        )
        | overrides
    )


def make_trip(
    start: str = "A",
    end: str | None = "B",
    at: str = "2024-01-05 08:00",
    seconds: int = 600,
    **overrides,
) -> dict:
    """Build a typed trip record, deriving the station names from their IDs."""
    started_at = datetime.fromisoformat(at)
    return {
        "started_at": started_at,
        "ended_at": started_at + timedelta(seconds=seconds),
        "trip_duration_seconds": seconds,
        "start_station_id": start,
        "start_station_name": f"{start} St",
        "start_lat": 40.7,
        "start_lng": -74.0,
        "end_station_id": end,
        "end_station_name": end and f"{end} St",
        "end_lat": 40.71,
        "end_lng": -73.99,
        "rider_type": "member",
        "schema_era": "current",
    } | overrides


def make_df(spark, rows, schema: str | StructType):
    """Create a DataFrame from tuples or dictionaries."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def raw(spark, rows: list[dict]) -> RawTrips:
    legacy, current = _split_by_era(rows)
    return RawTrips(
        make_df(spark, legacy, LEGACY.raw_schema),
        make_df(spark, current, CURRENT.raw_schema),
    )


def silver(spark, trips: list[dict]):
    """Build a silver DataFrame from the trips. Ride IDs default to T000, T001 and so on."""
    return with_quality_flags(
        make_df(
            spark,
            [{"ride_id": f"T{n:03}"} | row for n, row in enumerate(trips)],
            _TRIP_SCHEMA,
        )
    )


def make_csv_text(columns, rows: list[dict], **dialect) -> str:
    """Serialize the rows as CSV text with ``columns`` as the header."""
    buffer = io.StringIO()
    records = [[row.get(name.replace(" ", "_")) for name in columns] for row in rows]
    csv.writer(buffer, **({"lineterminator": "\n"} | dialect)).writerows(
        [columns, *records]
    )
    return buffer.getvalue()


def make_zip(
    *entries: tuple[str, str | bytes], method: int = zipfile.ZIP_STORED
) -> bytes:
    """Build a zip archive, uncompressed by default, from (path, content) entries. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for path, content in entries:
            archive.writestr(path, content)
    return buffer.getvalue()


def make_sample_archives() -> dict[str, bytes]:
    """Build three archives: one with two legacy rides, one with a duplicated current-era ride, and a corrupt one."""
    return {
        "2015-tripdata.zip": make_zip(
            (
                "1_January/a.csv",
                make_csv_text(
                    LEGACY.header, [make_legacy_row("7"), make_legacy_row("8")]
                ),
            )
        ),
        "202401-tripdata.zip": make_zip(
            ("a.csv", make_csv_text(CURRENT.header, [make_current_row()] * 2))
        ),
        "202402-tripdata.zip": b"not a zip",
    }


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_landing_folder(spark, parent: Path, files: dict[str, str]) -> LandingFolder:
    """Add the files to the landing folder under ``parent`` and return that folder."""
    return LandingFolder.at(spark, write_files(parent / "landing", files))


def write_tables(
    folder: Path, rows=(), landing: dict | None = None, archives: dict | None = None
) -> str:
    """Write all input tables to ``folder`` and return its path. The bike loss reports table is empty."""
    folder.mkdir(exist_ok=True)
    loss_report_schema = pa.schema(
        {"bike_id": pa.string(), "ride_id": pa.string(), "missing_since": pa.date32()}
    )
    pq.write_table(
        loss_report_schema.empty_table(), folder / "bike_loss_reports.parquet"
    )
    for era, era_rows in zip((LEGACY, CURRENT), _split_by_era(rows)):
        table = pa.Table.from_pylist(era_rows, to_arrow_schema(era.raw_schema))
        pq.write_table(table, folder / f"{era.table_name}.parquet")
    for name, columns, content_type, files in [
        (
            "landing_files",
            ["file_path", "landed_at", "file_text"],
            pa.string(),
            landing or {},
        ),
        (
            "trip_archives",
            ["archive_name", "fetched_at", "zip_bytes"],
            pa.binary(),
            archives or {},
        ),
    ]:
        schema = pa.schema(
            zip(columns, [pa.string(), pa.timestamp("us", "UTC"), content_type])
        )
        table = pa.table(
            [list(files), [ARRIVED_AT] * len(files), list(files.values())],
            schema=schema,
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _split_by_era(rows) -> tuple[list[dict], list[dict]]:
    return [row for row in rows if "bikeid" in row], [
        row for row in rows if "ride_id" in row
    ]
