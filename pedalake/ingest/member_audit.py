"""Validates CSV archive members before they are combined.

A monthly file keeps only its first member's header, so schema mismatches in later members can't be detected afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.functions.calendar import month_ordinal
from pedalake.functions.csv_text import normalized_header
from pedalake.ingest.archives import (
    PUBLICATION_SCHEDULE,
    Publication,
    is_accepted,
    route_entries,
)
from pedalake.ingest.headers import expected_header
from pedalake.sources.landing import era_from_year


def find_invalid_members(
    archives: DataFrame, schedule: Publication = PUBLICATION_SCHEDULE
) -> DataFrame:
    """Return accepted members that would corrupt a monthly file or create a spurious one, with all failed checks."""
    members = route_entries(archives, published=schedule).where(is_accepted())
    year = F.substring("month_key", 1, 4)
    checks = {
        "impossible_month": month_ordinal(F.col("month_key")).isNull(),
        "other_year": ~F.col("archive_name").startswith(year),
        "empty": F.col("header").isNull(),
        "wrong_header": normalized_header(F.array_join("header", ","))
        != expected_header(),
    }
    failures = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    validated = members.withColumn(
        "schema_era", era_from_year(year, schedule.eras)
    ).withColumn("faults", failures)
    return validated.where(F.size("faults") > 0).select(
        "archive_name", "member_path", "month_key", "faults"
    )
