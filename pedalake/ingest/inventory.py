"""Inventory of the landing folder: files per month, missing months, and files that ingestion skips."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pedalake.functions.calendar import leading_digits
from pedalake.ingest.archives import PUBLICATION_SCHEDULE, Publication
from pedalake.session import create_report_df
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.landing import (
    LANDING_PATH_PATTERN,
    NAME_SUFFIX,
    Landing,
    era_from_year,
)

UNREAD_TABLE = "reports.unread_files"

log = logging.getLogger(__name__)


def month_inventory(
    landing: Landing, schedule: Publication = PUBLICATION_SCHEDULE
) -> DataFrame:
    """Return file counts and sizes for each month that is expected or has a landing folder."""
    files = landing.listing()
    month_key = leading_digits(
        F.regexp_extract("file_path", LANDING_PATH_PATTERN, 2), 6
    )
    files_by_month = files.where(month_key.isNotNull()).groupBy(
        month_key.alias("month_key")
    )
    month_stats = files_by_month.agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("file_path").alias("first_path"),
        F.max("landed_at").alias("last_landed_at"),
    )
    expected_rows = [(key, True) for key in schedule.months]
    expected = create_report_df(
        files.sparkSession, expected_rows, "month_key string, expected boolean"
    )
    status = F.when(F.col("expected").isNull(), "unexpected").when(
        F.col("file_count") == 0, "missing"
    )
    joined = expected.join(month_stats, "month_key", "full").fillna(
        0, ["file_count", "total_bytes"]
    )
    return joined.select(
        "month_key",
        status.otherwise("present").alias("status"),
        *month_stats.columns[1:],
    )


def unread_files(landing: Landing) -> DataFrame:
    """Return file_path, the first matching reason and size_bytes for landing files not loaded by any era."""
    segments = F.split("file_path", "/")
    reason = (
        F.when(F.size(segments) != 3, "wrong_depth")
        .when(~segments[0].rlike(rf"^\d{{4}}{NAME_SUFFIX}\z"), "no_year_folder")
        .when(~F.col("file_path").endswith(".csv"), "not_csv")
        .when(
            era_from_year(F.left("file_path", F.lit(4)), landing.eras).isNull(),
            "no_era",
        )
        .when(
            F.col("is_hidden") | ~F.col("file_path").rlike(LANDING_PATH_PATTERN),
            "hidden",
        )
    )
    return (
        landing.listing()
        .select("file_path", reason.alias("reason"), "size_bytes")
        .where("reason IS NOT NULL")
    )


def publish_unread_files(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Write and return ``unread_files``, warning if there are any so trips aren't silently left out of bronze."""
    metrics = Observation()
    unread = warehouse.table(UNREAD_TABLE).replace(
        unread_files(landing).observe(metrics, F.count("*").alias("files"))
    )
    if metrics.get["files"]:
        log.warning(
            "No load reads %d of the landed files; see %s",
            metrics.get["files"],
            UNREAD_TABLE,
        )
    return unread
