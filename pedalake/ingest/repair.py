"""Handles malformed lines and reordered columns that a permissive, positional load would silently misparse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.functions.csv_text import field_value, split_raw_fields
from pedalake.ingest.bronze import Bronze, with_lineage
from pedalake.ingest.headers import audit_headers, expected_header
from pedalake.operators.joins import join_lookup
from pedalake.schemas import ERAS, Era
from pedalake.session import run_concurrently, materialize
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.landing import Landing, parse_lines

MALFORMED_TABLE = "quarantine.malformed_lines"
UNRECOVERABLE_TABLE = "reports.unrecoverable_files"


def validate_lines(landing: Landing) -> DataFrame:
    """Return every data line with its field_count and rejection reason, which is null for valid lines."""
    expected_count = F.coalesce(
        *[F.when(F.col("schema_era") == era.name, len(era.header)) for era in ERAS]
    )
    reason = (
        F.when(
            F.ltrim("line_text", F.lit("\ufeff")) == F.col("header_line"),
            "repeated_header",
        )
        .when(F.col("field_count") < expected_count, "too_few_fields")
        .when(F.col("field_count") > expected_count, "too_many_fields")
    )
    lines = landing.lines().withColumn(
        "field_count", F.size(split_raw_fields(F.col("line_text")))
    )
    return lines.withColumn("reason", reason).drop("header_line")


def load_with_quarantine(
    landing: Landing, bronze: Bronze, run_time: datetime
) -> DataFrame:
    """Append valid lines to bronze, quarantine malformed lines unchanged, and return the quarantined lines."""
    lines = materialize(validate_lines(landing))
    is_malformed = F.col("reason").isNotNull()

    def load_era(era: Era) -> None:
        valid_lines = lines.where(~is_malformed & (F.col("schema_era") == era.name))
        bronze.append(
            era, with_lineage(parse_lines(valid_lines, era.columns), era, run_time)
        )

    malformed_lines = lines.where(is_malformed).select(
        "file_path", "line_no", "reason", "field_count", "line_text"
    )
    quarantined = bronze.warehouse.table(MALFORMED_TABLE).replace(malformed_lines)
    run_concurrently(bronze.spark, load_era, ERAS)
    return quarantined


def realign_files(landing: Landing, warehouse: Warehouse) -> dict[Era, DataFrame]:
    """Recover files that have the expected columns in the wrong order by mapping their fields by name.

    Writes and returns each era's recovered rows, with file_path, line_no, schema_era and all of the era's columns.
    Mismatched files with missing or duplicate column names are reported as unrecoverable.
    """
    header = F.col("normalized")
    is_recoverable = F.forall(
        expected_header(),
        lambda name: F.size(F.array_remove(header, name)) == F.size(header) - 1,
    )
    positions = F.transform(
        expected_header(), lambda name: F.array_position(header, name).cast("int")
    )
    mismatched = audit_headers(landing).where(~F.col("header_ok"))
    mismatched = materialize(
        mismatched.withColumn("places", F.when(is_recoverable, positions))
    )
    column_mappings = mismatched.where(F.col("places").isNotNull()).select(
        "file_path", "places"
    )
    lines = join_lookup(
        landing.only(column_mappings).lines(), column_mappings, ["file_path"]
    )
    split_lines = lines.withColumn("fields", split_raw_fields(F.col("line_text")))

    def realign_era(era: Era) -> DataFrame:
        values = [
            field_value(F.try_element_at("fields", F.col("places")[index])).alias(
                column
            )
            for index, column in enumerate(era.columns)
        ]
        return split_lines.where(F.col("schema_era") == era.name).select(
            "file_path", "line_no", "schema_era", *values
        )

    table_names = {era: f"recovered.{era.table_name}" for era in ERAS}
    unrecoverable = mismatched.where(F.col("places").isNull()).select(
        "file_path", "schema_era", "header_line"
    )
    written = warehouse.replace_all(
        {table_names[era]: realign_era(era) for era in ERAS}
        | {UNRECOVERABLE_TABLE: unrecoverable}
    )
    return {era: written[name] for era, name in table_names.items()}
