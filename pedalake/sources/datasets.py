"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``.

For jobs that read only trips, the folder may instead be a warehouse, in which case its bronze tables are read.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalake.files import SharedPath, literal_path
from pedalake.schemas import ERAS, Era, RawTrips, normalize_column_names
from pedalake.session import use_utc
from pedalake.sinks.warehouse import Warehouse

# Fixed as-of timestamp for the named queries, so that their results are reproducible.
AS_OF = datetime(2026, 7, 1, tzinfo=UTC)

ARCHIVES_TABLE = "trip_archives"
ARCHIVES_SCHEMA = "archive_name string, fetched_at timestamp, zip_bytes binary"
LANDING_FILES_TABLE = "landing_files"
LANDING_FILES_SCHEMA = "file_path string, landed_at timestamp, file_text string"
LOSS_REPORTS_TABLE = "bike_loss_reports"
LOSS_REPORTS_SCHEMA = "bike_id string, ride_id string, missing_since date"

_MIN_REPARTITION_BYTES = 1 << 20
_REPARTITION_FILE_THRESHOLD = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_era(spark: SparkSession, data_dir: str, era: Era) -> DataFrame:
    """Read one era's untyped rows, one per CSV line per load."""
    bronze = Warehouse(spark, data_dir).table(era.bronze_table)
    if bronze.exists():
        return normalize_column_names(bronze.read())
    return _read_table(spark, data_dir, era.table_name, era.raw_schema)


def raw_trips(spark: SparkSession, data_dir: str) -> RawTrips:
    return RawTrips(*(read_raw_era(spark, data_dir, era) for era in ERAS))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landing file, with its full text."""
    return _read_table(spark, data_dir, LANDING_FILES_TABLE, LANDING_FILES_SCHEMA)


def trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fetched zip file, with its binary content."""
    return _read_table(spark, data_dir, ARCHIVES_TABLE, ARCHIVES_SCHEMA)


def read_loss_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staff report of a lost or stolen bike."""
    return _read_table(spark, data_dir, LOSS_REPORTS_TABLE, LOSS_REPORTS_SCHEMA)


def get_results_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return the warehouse for a report's tables and models: ``data_dir`` if it is one, else a scratch warehouse."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse
        if any(warehouse.table(era.bronze_table).exists() for era in ERAS)
        else Warehouse.scratch(spark)
    )


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table, repartitioning it if it has so few row groups that most cores would be idle.

    Parquet splits only at row group boundaries. Tables with many files or row groups are never shuffled here.
    """
    path = table_path(data_dir, name)
    df = use_utc(spark).read.schema(schema).parquet(literal_path(path))
    row_group_sizes = SharedPath(spark, path).row_group_sizes(
        _REPARTITION_FILE_THRESHOLD
    )
    num_cores = spark.sparkContext.defaultParallelism
    if (
        row_group_sizes
        and 2 * len(row_group_sizes) < num_cores
        and sum(row_group_sizes) > _MIN_REPARTITION_BYTES
    ):
        return df.repartition(num_cores, F.col("_metadata.row_index"))
    return df
