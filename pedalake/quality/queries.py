"""Named data quality queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.models.conform import conform
from pedalake.models.gold import MART_INPUT_COLUMNS, MARTS
from pedalake.models.queries import dedup_latest_ride
from pedalake.models.silver import SilverRules, load_silver, build_filtered_silver
from pedalake.operators.joins import union_all
from pedalake.quality import accounting, expectations, profiles, suites
from pedalake.schemas import LEGACY
from pedalake.session import materialize
from pedalake.sources.datasets import (
    AS_OF,
    read_raw_era,
    raw_trips,
    get_results_warehouse,
)


def silver_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 12 silver table tests."""
    tests = suites.silver_tests(AS_OF)
    return expectations.run_tests(_load_silver_for_tests(spark, data_dir, tests), tests)


def silver_test_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that fail each silver test, with their source files."""
    tests = suites.silver_tests(AS_OF)
    silver = _load_silver_for_tests(spark, data_dir, tests, "source_file")
    return expectations.failing_rows(silver, tests).select(
        "test_name", "column_name", "ride_id", "source_file"
    )


def gold_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 28 mart tests."""
    silver, marts = _load_silver_and_marts(spark, data_dir)
    return union_all(
        expectations.run_tests(marts[name], tests).select(
            F.lit(name).alias("model"), "*"
        )
        for name, tests in suites.mart_tests(silver).items()
    )


def unfiltered_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail a trip test before deduplication and filtering, and return counts per file and test."""
    failures = expectations.failing_rows(
        conform(raw_trips(spark, data_dir)), suites.trip_tests(AS_OF)
    )
    quarantined = (
        get_results_warehouse(spark, data_dir)
        .table("quarantine.failing_rows")
        .replace(failures)
    )
    return quarantined.groupBy("source_file", "test_name", "column_name").agg(
        F.count("*").alias("failing_rows")
    )


def mart_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's monthly totals against silver to detect lost or double-counted trips."""
    return accounting.reconcile_totals(*_load_silver_and_marts(spark, data_dir))


def source_file_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's bronze rows by outcome: superseded, rejected, flagged or eligible."""
    return accounting.build_file_funnel(raw_trips(spark, data_dir))


def bronze_load_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new rides per load to show how much each load duplicates earlier ones."""
    return accounting.count_new_rides_per_load(conform(raw_trips(spark, data_dir)))


def relaxed_rules_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips silver would gain per month with a separator in legacy ids and lenient ISO 8601 parsing."""
    return accounting.compare_rules(
        raw_trips(spark, data_dir), SilverRules(id_separator="@", lenient_times=True)
    )


def conflicting_ride_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides for which deduplication chooses between conflicting records rather than identical ones."""
    return accounting.find_conflicting_duplicates(conform(raw_trips(spark, data_dir)))


def legacy_ride_id_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report legacy rides that are lost because their surrogate ids collide or are null."""
    return accounting.find_ride_id_collisions(read_raw_era(spark, data_dir, LEGACY))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw tables."""
    return union_all(
        profiles.profile_columns(df).select(
            F.lit(era.table_name).alias("table_name"), "*"
        )
        for era, df in raw_trips(spark, data_dir).by_era()
    )


def timestamp_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats in each source file and which of them fail to parse."""
    return profiles.profile_timestamp_formats(raw_trips(spark, data_dir))


def out_of_area_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coordinates outside the service area to distinguish remote stations from bad data."""
    return profiles.profile_out_of_bounds_positions(dedup_latest_ride(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip duration distribution per era, including trips over the 24-hour limit."""
    return profiles.duration_histogram(load_silver(spark, data_dir))


def legacy_duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy trips whose reported duration disagrees with their timestamps, e.g. across a DST transition."""
    return profiles.find_duration_mismatches(
        build_filtered_silver(
            raw_trips(spark, data_dir), profiles.has_duration_mismatch()
        )
    )


def late_filed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in months between trips and their source files."""
    return profiles.profile_arrival_delays(load_silver(spark, data_dir))


def _load_silver_and_marts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    silver = materialize(load_silver(spark, data_dir).select(*MART_INPUT_COLUMNS))
    return silver, {name: build_mart(silver) for name, build_mart in MARTS.items()}


def _load_silver_for_tests(
    spark: SparkSession,
    data_dir: str,
    tests: list[expectations.DataTest],
    *extra_cols: str
) -> DataFrame:
    """Materialize the tested columns and ``extra_cols`` so that silver is computed only once."""
    return materialize(
        load_silver(spark, data_dir).select(
            *extra_cols, *sorted({test.column for test in tests})
        )
    )
