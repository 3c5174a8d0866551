"""Named queries for ingestion. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.ingest import (
    archives,
    bronze,
    headers,
    inventory,
    member_audit,
    month_files,
    repair,
)
from pedalake.operators.joins import union_all
from pedalake.schemas import CURRENT, LEGACY, NAMED_ROUTE_KEYS, Era
from pedalake.session import new_scratch_path
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.datasets import AS_OF, landing_files, trip_archives
from pedalake.sources.landing import PackedLanding, era_from_path


def resolve_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month key from each folder or file name in the yearly archives, under both naming conventions."""
    return archives.entry_month_keys(trip_archives(spark, data_dir))


def archive_member_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive member with its month and the reason it is accepted or skipped."""
    members = archives.route_entries(trip_archives(spark, data_dir)).where(
        F.col("member_path").isNotNull()
    )
    return members.select(
        "archive_name", "member_path", "month_key", "decision", "size_bytes"
    )


def archive_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ledger reconciling the expected archive periods with the received and loadable archives."""
    return archives.publish_ledger(
        trip_archives(spark, data_dir), Warehouse.scratch(spark)
    )


def skipped_archive_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that yield no trips, with the reason, so they can be downloaded again."""
    return archives.skipped_archives(
        archives.route_entries(trip_archives(spark, data_dir))
    )


def suspect_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV members with an invalid header or month, which can't be detected once they are combined."""
    return member_audit.find_invalid_members(trip_archives(spark, data_dir))


def combine_month_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each month's CSV members into one numbered sequence of records."""
    return month_files.month_records(trip_archives(spark, data_dir))


def archives_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives, write one combined CSV per month, and return one row per written file."""
    return month_files.land_archives(
        trip_archives(spark, data_dir), Warehouse.scratch(spark)
    )


def landing_month_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landing file counts and sizes by month, including missing months."""
    return inventory.month_inventory(PackedLanding(landing_files(spark, data_dir)))


def unread_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files that are not loaded by either era, with the reason."""
    return inventory.unread_files(PackedLanding(landing_files(spark, data_dir)))


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file's header against its era's column names and order."""
    return headers.publish_audit(
        PackedLanding(landing_files(spark, data_dir)), Warehouse.scratch(spark)
    )


def read_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy-era landing files permissively into 15 string columns plus lineage."""
    return _read_from_folder(spark, data_dir, LEGACY)


def read_current_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current-era landing files permissively into 13 string columns plus lineage."""
    return _read_from_folder(spark, data_dir, CURRENT)


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into two empty bronze tables and return each file's row count and header check."""
    tables = bronze.Bronze(Warehouse.scratch(spark))
    landing = PackedLanding(landing_files(spark, data_dir)).restore(
        tables.warehouse.folder(month_files.LANDING_FOLDER)
    )
    bronze.load_all_files(landing, tables, AS_OF)
    return bronze.publish_load_report(landing, tables)


def bronze_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current-era bronze with schema evolution for fare_plan and return row counts per file and plan."""
    tables = bronze.Bronze(Warehouse.scratch(spark))
    landing = PackedLanding(landing_files(spark, data_dir))
    bronze.load_with_schema_evolution(landing, tables, CURRENT, ("fare_plan",), AS_OF)
    return (
        tables.read(CURRENT)
        .groupBy("source_file", "fare_plan")
        .agg(F.count("*").alias("row_count"))
    )


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and return the lines quarantined for a wrong field count or a repeated header."""
    landing = PackedLanding(landing_files(spark, data_dir))
    return repair.load_with_quarantine(
        landing, bronze.Bronze(Warehouse.scratch(spark)), AS_OF
    )


def realign_reordered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover files with reordered columns and return the start time and stations of each recovered line."""
    recovered = repair.realign_files(
        PackedLanding(landing_files(spark, data_dir)), Warehouse.scratch(spark)
    )
    return union_all(
        recovered[era].select(
            "file_path",
            "line_no",
            "schema_era",
            F.col(start_col).alias("start_time"),
            *NAMED_ROUTE_KEYS
        )
        for era, start_col in ((LEGACY, "starttime"), (CURRENT, "started_at"))
    )


def _read_from_folder(spark: SparkSession, data_dir: str, era: Era) -> DataFrame:
    packed = PackedLanding(
        landing_files(spark, data_dir).where(era_from_path("file_path") == era.name)
    )
    return bronze.read_era(
        packed.restore(new_scratch_path(spark, "landing")), era, AS_OF
    )
