"""Route the files in the publisher's archives to their trip month, and report those that are skipped.

Up to 2023, archives are yearly, with month folders or month zips at the root or inside one wrapper folder.
Later archives are monthly, with CSV files at any depth.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.functions.calendar import MONTH_PATTERN, month_key, month_keys
from pedalake.schemas import CURRENT, LEGACY, Era
from pedalake.session import materialize, create_report_df
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.zips import list_entry_paths, read_entries

LEDGER_TABLE = "reports.archive_ledger"
SKIPPED_TABLE = "reports.skipped_archives"

# Matches a zip named after a month, either at the archive root or in a top-level folder not named after a month.
_MONTH_ZIP = rf"(?:(?!{MONTH_PATTERN})[^/]*/)?(?={MONTH_PATTERN})[^/]*\.(?i:zip)"


@dataclass(frozen=True)
class Publication:
    """The periods for which the publisher has released archives: yearly at first, then monthly."""

    first_year: int = 2014
    first_monthly_year: int = 2024
    last_month: str = "202605"

    @property
    def periods(self) -> list[str]:
        """The expected archive name prefixes: ``yyyy`` or ``yyyyMM``."""
        years = [str(year) for year in range(self.first_year, self.first_monthly_year)]
        return years + month_keys(f"{self.first_monthly_year}01", self.last_month)

    @property
    def months(self) -> list[str]:
        """The keys of all months that the archives cover."""
        return month_keys(f"{self.first_year}01", self.last_month)

    @property
    def eras(self) -> tuple[Era, ...]:
        """The schema eras, with the current era extended if needed to cover the year of ``last_month``."""
        stop_year = max(CURRENT.years.stop, int(self.last_month[:4]) + 1)
        return LEGACY, replace(CURRENT, years=range(CURRENT.years.start, stop_year))


PUBLICATION_SCHEDULE = Publication()


def entry_month_keys(archives_df: DataFrame) -> DataFrame:
    """Return each distinct folder and file name in the yearly archives with its parsed month key."""
    entries_df = list_entry_paths(
        archives_df.where(F.col("archive_name").rlike(r"^\d{4}-"))
    )
    names_df = entries_df.select(
        _period().alias("archive_year"),
        F.explode(F.split("member_path", "/")).alias("entry_name"),
    )
    distinct_df = names_df.where(F.col("entry_name") != "").distinct()
    return distinct_df.withColumn(
        "month_key", month_key(F.col("entry_name"), F.col("archive_year"))
    )


def route_entries(
    archives_df: DataFrame,
    pieces: str | None = None,
    published: Publication = PUBLICATION_SCHEDULE,
) -> DataFrame:
    """Return each file in the expected archives with its month_key and decision (``taken`` or a skip reason).

    Only accepted files are decompressed, and their records are written to the ``pieces`` folder if given. Every
    archive also has a row with a null member_path, so that archives that yield no data can be reported.
    """
    is_expected = F.col("archive_name").rlike(f"^({'|'.join(published.periods)})-")
    path = F.col("member_path")
    entries_df = read_entries(
        archives_df.where(is_expected),
        F.when(_is_yearly(), _MONTH_ZIP),
        _is_accepted_path,
        pieces,
    )
    keyed_df = entries_df.where(path.isNull() | ~path.endswith("/")).withColumn(
        "month_key", _month(path)
    )
    routed_df = keyed_df.withColumn(
        "decision",
        F.when(path.isNotNull(), _routing_decision(path, F.col("month_key"))),
    )
    unexpected_df = archives_df.where(~is_expected).select(
        "archive_name", F.lit("unexpected period").alias("problem")
    )
    return routed_df.unionByName(unexpected_df, allowMissingColumns=True)


def is_accepted() -> Column:
    """Return a predicate for the ``route_entries`` rows whose trips are written to the landing folder."""
    return F.col("decision") == "taken"


def skipped_archives(routed_df: DataFrame) -> DataFrame:
    """Return the archives with no accepted files, each with its skip reason."""
    outcomes_df = routed_df.groupBy("archive_name").agg(
        F.count_if(is_accepted()).alias("taken"),
        F.coalesce(F.max("problem"), F.lit("no month data")).alias("reason"),
    )
    return outcomes_df.where("taken = 0").drop("taken")


def load_ledger(
    routed_df: DataFrame, published: Publication = PUBLICATION_SCHEDULE
) -> DataFrame:
    """Return the load status and the archive, month and CSV counts for each expected or received period."""
    count_exprs = {
        "archive_count": F.count_if(F.col("member_path").isNull()),
        "loaded_count": F.count_distinct(F.when(is_accepted(), F.col("archive_name"))),
        "months_loaded": F.count_distinct(F.when(is_accepted(), F.col("month_key"))),
        "csv_count": F.count_if(is_accepted()),
    }
    received_df = routed_df.groupBy(_period().alias("period")).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    periods = [(period, True) for period in published.periods]
    expected_df = create_report_df(
        routed_df.sparkSession, periods, "period string, expected boolean"
    )
    skipped_count = F.col("archive_count") - F.col("loaded_count")
    status = (
        F.when(F.col("expected").isNull(), "unexpected")
        .when(F.col("archive_count") == 0, "missing")
        .when(F.col("loaded_count") == 0, "skipped")
        .when(skipped_count > 0, "partial")
        .otherwise("loaded")
    )
    ledger_df = expected_df.join(received_df, "period", "full").fillna(
        0, list(count_exprs)
    )
    return ledger_df.select(
        "period",
        status.alias("status"),
        "archive_count",
        skipped_count.alias("skipped_count"),
        "months_loaded",
        "csv_count",
    )


def publish_ledger(
    archives_df: DataFrame,
    warehouse: Warehouse,
    published: Publication = PUBLICATION_SCHEDULE,
) -> DataFrame:
    """Write the ledger and the skipped archives report, and return the ledger."""
    routed_df = materialize(route_entries(archives_df, published=published))
    reports = {
        LEDGER_TABLE: load_ledger(routed_df, published),
        SKIPPED_TABLE: skipped_archives(routed_df),
    }
    return warehouse.replace_all(reports)[LEDGER_TABLE]


def _period() -> Column:
    return F.substring_index("archive_name", "-", 1)


def _is_yearly() -> Column:
    return F.length(_period()) == 4


def _routing_decision(path: Column, month: Column) -> Column:
    return (
        F.when(path.contains("__MACOSX"), "junk")
        .when(month.isNull(), "no_month")
        .when(~path.endswith(".csv"), "not_csv")
        .when(path.rlike(r"(^|/)\."), "hidden")
        .otherwise("taken")
    )


def _is_accepted_path(path: Column) -> Column:
    return _routing_decision(path, _month(path)) == "taken"


def _month(path: Column) -> Column:
    return F.when(_is_yearly(), _month_in_year(path, _period())).otherwise(_period())


def _month_in_year(path: Column, year: Column) -> Column:
    """Parse the month key from the first path segment, or else the second. File names are used only for zips."""
    segments = F.split(path, "/")
    is_zip = F.lower(path).endswith(".zip")

    def parse_segment(depth: int) -> Column:
        return F.when(
            (F.size(segments) > depth + 1) | is_zip,
            month_key(F.get(segments, depth), year),
        )

    return F.coalesce(parse_segment(0), parse_segment(1))
