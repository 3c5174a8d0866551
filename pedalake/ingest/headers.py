"""Validate landing file headers, since the load maps columns by position and would not detect reordered columns."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.functions.csv_text import normalized_header
from pedalake.schemas import ERAS
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.landing import Landing

AUDIT_TABLE = "reports.header_audit"

log = logging.getLogger(__name__)


class WrongHeaders(Exception):
    """Raised when a landing file's header doesn't match its era's column names and order."""


def expected_header(extra_columns: tuple[str, ...] = ()) -> Column:
    """Return the expected normalized header for the row's schema_era."""
    header_lines = [
        F.when(F.col("schema_era") == era.name, ",".join(era.header + extra_columns))
        for era in ERAS
    ]
    return normalized_header(F.coalesce(*header_lines))


def audit_headers(landing: Landing) -> DataFrame:
    """Return each file's raw and normalized header, and whether it matches its era's column names and order."""
    files_df = landing.files().withColumn(
        "normalized", normalized_header(F.col("header_line"))
    )
    return files_df.withColumn(
        "header_ok", F.col("normalized").eqNullSafe(expected_header())
    )


def mismatches_per_era(audit_df: DataFrame) -> DataFrame:
    """Count the files checked and the header mismatches per era."""
    count_exprs = F.count("*").alias("files_checked"), F.count_if(
        ~F.col("header_ok")
    ).alias("mismatches")
    return audit_df.groupBy("schema_era").agg(*count_exprs)


def publish_audit(
    landing: Landing, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Write and return the header audit, logging totals per era. If ``strict``, raise on any header mismatch."""
    audit_df = warehouse.table(AUDIT_TABLE).replace(audit_headers(landing))
    totals = mismatches_per_era(audit_df).collect()
    for era, file_count, mismatch_count in totals:
        log.log(
            logging.WARNING if mismatch_count else logging.INFO,
            "%s: %d of %d headers are wrong",
            era,
            mismatch_count,
            file_count,
        )
    if strict and any(row.mismatches for row in totals):
        raise WrongHeaders(f"Some headers are wrong; see {AUDIT_TABLE}")
    return audit_df
