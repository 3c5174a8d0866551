"""Bronze tables, one per schema era, that store every CSV line of every load as strings with lineage columns."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pedalake.files import SharedPath, literal_path, normalize_uri
from pedalake.ingest.headers import audit_headers, expected_header
from pedalake.operators.joins import union_all, semi_join, anti_join
from pedalake.schemas import ERAS, Era, RawTrips, identifier, normalize_column_names
from pedalake.session import run_concurrently, materialize
from pedalake.sinks.table import POINTER_FOLDER, Table
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.datasets import table_path
from pedalake.sources.landing import Landing
from pedalake.sources.streams import FILE_STREAM_OPTIONS

LOAD_REPORT_TABLE = "reports.bronze_load"
FILE_KEY = ["source_file", "schema_era"]

_WRITES_PER_BATCH = 100

log = logging.getLogger(__name__)


class Bronze:
    """A warehouse's bronze tables. CSV column names are stored as is, including spaces, and normalized on read."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @classmethod
    def adopt(cls, warehouse: Warehouse, data_dir: str) -> "Bronze":
        """Initialize bronze from the raw tables in ``data_dir``, without copying or ever modifying them."""
        bronze = cls(warehouse)
        for era in ERAS:
            bronze.table(era).adopt(table_path(data_dir, era.table_name))
        return bronze

    def table(self, era: Era) -> Table:
        return self.warehouse.table(era.bronze_table)

    def read(self, era: Era, locations: set[str] | None = None) -> DataFrame:
        """Read the era's current snapshot, optionally limited to ``locations``; empty if nothing has been loaded."""
        table = self.table(era)
        if not table.exists():
            return self.spark.createDataFrame([], era.raw_schema).limit(0)
        return normalize_column_names(
            table.read()
            if locations is None
            else table.read_folders(locations & set(table.locations()))
        )

    def raw_trips(self) -> RawTrips:
        return RawTrips(*map(self.read, ERAS))

    def write_stream(self) -> DataFrame:
        """Return a stream with one row per commit to either table. Use ``rows_of`` to read the committed trips."""
        folder = self.warehouse.folder("bronze")
        SharedPath(self.spark, folder).make_folder()
        reader = self.spark.readStream.schema("added array<string>")
        reader = reader.options(
            pathGlobFilter="*.json",
            maxFilesPerTrigger=_WRITES_PER_BATCH,
            **FILE_STREAM_OPTIONS,
        )
        return reader.json(f"{literal_path(folder)}/*/{POINTER_FOLDER}")

    def rows_of(self, commits_df: DataFrame) -> RawTrips:
        """Read the rows added by a ``write_stream`` batch that remain in the tables. Rewritten rows are redelivered."""
        added_locations = {
            location for (location,) in commits_df.select(F.explode("added")).collect()
        }
        return RawTrips(*(self.read(era, added_locations) for era in ERAS))

    def append(self, era: Era, df: DataFrame, *batch_ids: str) -> None:
        """Append rows to the era's table, unless the batches are already committed."""
        self.table(era).append(self._as_stored(era, df), *batch_ids)

    def reorganize(self, era: Era, df: DataFrame) -> None:
        """Rewrite the era's table with an equivalent set of rows. Completed runs still can't append again."""
        self.table(era).swap(self.table(era).locations(), self._as_stored(era, df))

    def replace_files(
        self, era: Era, files_df: DataFrame, replacement_df: DataFrame
    ) -> None:
        """Replace rows whose source_file is in ``files_df`` with ``replacement_df``, rewriting only affected loads."""
        table = self.table(era)
        source_files_df = files_df.select("source_file")
        if not table.exists():
            return
        folder = F.regexp_extract("_metadata.file_path", "^(.*/)", 1)
        matched_folders_df = (
            semi_join(table.read().withColumn("folder", folder), source_files_df)
            .select("folder")
            .distinct()
        )
        folders = [normalize_uri(uri) for (uri,) in matched_folders_df.collect()]
        affected_locations = [
            path
            for path in table.locations()
            if any(_location_covers_folder(path, folder) for folder in folders)
        ]
        retained_df = anti_join(table.read_folders(affected_locations), source_files_df)
        table.swap(
            affected_locations,
            retained_df.unionByName(
                self._as_stored(era, replacement_df), allowMissingColumns=True
            ),
        )

    def rows_per_file(self, count_column: str) -> DataFrame:
        """Count the stored rows per source_file and schema_era, returning the count in ``count_column``."""
        era_dfs = (
            self.read(era).select("source_file", F.lit(era.name).alias("schema_era"))
            for era in ERAS
        )
        return (
            union_all(era_dfs).groupBy(*FILE_KEY).agg(F.count("*").alias(count_column))
        )

    def _as_stored(self, era: Era, df: DataFrame) -> DataFrame:
        stored_names = self.table(era).schema().names or era.header
        return df.withColumnsRenamed({identifier(name): name for name in stored_names})


def with_lineage(df: DataFrame, era: Era, run_time: datetime) -> DataFrame:
    """Add the ingestion_timestamp and schema_era lineage columns to records that already have source_file."""
    return df.withColumns(
        {
            "ingestion_timestamp": F.lit(_to_utc_iso(run_time)),
            "schema_era": F.lit(era.name),
        }
    )


def read_era(landing: Landing, era: Era, run_time: datetime) -> DataFrame:
    """Read the era's landing files as bronze rows, without casting, trimming or filtering."""
    return with_lineage(landing.records(era), era, run_time)


def source_files(landing: Landing) -> DataFrame:
    """List the landing files by their bronze key columns, source_file and schema_era."""
    return landing.files().select(F.col("file_path").alias("source_file"), "schema_era")


def filter_source_files(landing: Landing, files_df: DataFrame) -> Landing:
    """Filter the landing files to those whose path matches a source_file in ``files_df``."""
    return landing.only(files_df.select(F.col("source_file").alias("file_path")))


def load_era(
    landing: Landing, bronze: Bronze, era: Era, run_time: datetime, *batch_ids: str
) -> None:
    """Append the era's landing files to its table and log the row count, unless the batches are already committed."""
    if not bronze.table(era).holds(*batch_ids):
        observation = Observation()
        bronze.append(
            era,
            read_era(landing, era, run_time).observe(
                observation, F.count("*").alias("rows")
            ),
            *batch_ids,
        )
        log.info("%s: appended %d rows", era.name, observation.get["rows"])


def load_all_files(landing: Landing, bronze: Bronze, run_time: datetime) -> RawTrips:
    """Append every landing file to its era's table, even if previously loaded, and return this run's stored rows."""
    run_concurrently(
        bronze.spark, lambda era: load_era(landing, bronze, era, run_time), ERAS
    )
    return RawTrips(
        *(
            df.where(F.col("ingestion_timestamp") == _to_utc_iso(run_time))
            for df in bronze.raw_trips()
        )
    )


def publish_load_report(landing: Landing, bronze: Bronze) -> DataFrame:
    """Write and return a report of each landing file's bronze row count and header validity; log totals per era."""
    files_df = audit_headers(landing).withColumnRenamed("file_path", "source_file")
    counts_df = files_df.join(
        bronze.rows_per_file("row_count"), FILE_KEY, "left"
    ).fillna(0, ["row_count"])
    report_df = bronze.warehouse.table(LOAD_REPORT_TABLE).replace(
        counts_df.select(*FILE_KEY, "row_count", "header_ok")
    )
    totals_df = report_df.groupBy("schema_era").agg(
        F.sum("row_count"), F.count("*"), F.count_if(~F.col("header_ok"))
    )
    for era, row_count, file_count, mismatch_count in totals_df.collect():
        level = logging.WARNING if mismatch_count else logging.INFO
        log.log(
            level,
            "%s: %d rows from %d files, %d with a wrong header",
            era,
            row_count,
            file_count,
            mismatch_count,
        )
    return report_df


def load_new_files(landing: Landing, bronze: Bronze, run_time: datetime) -> DataFrame:
    """Append only the files that aren't in bronze yet, and return the action and row counts for each file.

    Load state is derived from the table itself and appends are atomic, so an interrupted run never loads a partial file.
    """
    files_df = source_files(landing).join(
        bronze.rows_per_file("rows_before"), FILE_KEY, "left"
    )
    files_df = materialize(files_df.fillna(0, ["rows_before"]))
    is_new = F.col("rows_before") == 0
    load_all_files(
        filter_source_files(landing, files_df.where(is_new)), bronze, run_time
    )
    post_load_df = files_df.join(
        bronze.rows_per_file("rows_in_bronze"), FILE_KEY, "left"
    ).fillna(0, ["rows_in_bronze"])
    return post_load_df.select(
        *FILE_KEY,
        F.when(is_new, "loaded").otherwise("skipped").alias("action"),
        (F.col("rows_in_bronze") - F.col("rows_before")).alias("rows_added"),
        "rows_in_bronze",
    )


def load_with_schema_evolution(
    landing: Landing,
    bronze: Bronze,
    era: Era,
    extra_columns: tuple[str, ...],
    run_time: datetime,
) -> None:
    """Append the era's standard files, then those whose header ends in ``extra_columns``, evolving the table schema."""
    audit_df = audit_headers(landing)
    has_extra_columns = F.col("normalized").eqNullSafe(expected_header(extra_columns))
    bronze.append(
        era, read_era(landing.only(audit_df.where(~has_extra_columns)), era, run_time)
    )
    bronze.append(
        era,
        with_lineage(
            landing.only(audit_df.where(has_extra_columns)).records(era, extra_columns),
            era,
            run_time,
        ),
    )


def _location_covers_folder(location: str, folder: str) -> bool:
    """Check whether a table location (a folder or a single external file) includes files in ``folder``."""
    return (
        folder.startswith(f"{location}/") or folder == f"{location.rpartition('/')[0]}/"
    )


def _to_utc_iso(run_time: datetime) -> str:
    return run_time.astimezone(UTC).isoformat()
