"""Named queries for the multi-step jobs. Each runs its job in a new warehouse on a folder of input tables."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.ingest.bronze import Bronze, load_all_files, load_new_files
from pedalake.models.conform import conform
from pedalake.models.gold import MARTS
from pedalake.models.publish import publish_mart, publish_silver
from pedalake.models.silver import build_silver
from pedalake.plans import backfill, build, changes
from pedalake.plans.catalog_audit import audit_published_objects
from pedalake.plans.daily import DailyRefresh
from pedalake.plans.loads import list_loads
from pedalake.plans.mart_refresh import ROUTE_MART, IncrementalMarts
from pedalake.plans.ride_store import RideStore
from pedalake.session import run_concurrently, create_report_df
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.datasets import AS_OF, landing_files, raw_trips, trip_archives
from pedalake.sources.landing import PackedLanding


def transform_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled transform: build silver and all marts, then run all 40 tests. Return one row per model."""
    report = build.build_models(
        raw_trips(spark, data_dir), Warehouse.scratch(spark), AS_OF
    )
    return report.per_model(spark).drop("status")


def gated_release_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release build, which builds the marts only if silver passes its tests. Return one row per model."""
    report = build.build_models(
        raw_trips(spark, data_dir),
        Warehouse.scratch(spark),
        AS_OF,
        build.PROD,
        gated=True,
    )
    return report.per_model(spark)


def ci_month_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated CI build on one month's source files in an isolated target. Return one row per model."""
    report = build.build_models(
        raw_trips(spark, data_dir),
        Warehouse.scratch(spark),
        AS_OF,
        build.CI,
        gated=True,
    )
    return report.per_model(spark)


def silver_ci_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CI build's silver rows: rides whose deduplicated record comes from the CI month's files."""
    return build.CI.silver(raw_trips(spark, data_dir))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job from the archives. Return each dataset's row count and number of failed tests."""
    job = DailyRefresh(trip_archives(spark, data_dir), Warehouse.scratch(spark), AS_OF)
    failed_test_counts = {
        result.model: len(result.failed_tests) for result in job.run().outcomes
    }
    rows = [
        (dataset, row_count, failed_test_counts.get(dataset))
        for dataset, row_count in job.stored_sizes().items()
    ]
    return create_report_df(
        spark, rows, "dataset string, row_count bigint, tests_failed int"
    )


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop the daily job between its bronze appends, restart it, then run the next day's job.

    Return the row counts after each day. The restart loads nothing twice, and the second day doubles bronze
    while leaving silver and the marts unchanged.
    """
    archives = trip_archives(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    DailyRefresh(archives, warehouse, AS_OF).run(stop_after="append_legacy")
    rows = []
    for run_no, run_time in enumerate([AS_OF, AS_OF + timedelta(days=1)], start=1):
        job = DailyRefresh(archives, warehouse, run_time)
        job.run()
        rows += [
            (run_no, dataset, row_count)
            for dataset, row_count in job.stored_sizes().items()
        ]
    return create_report_df(spark, rows, "run_no int, dataset string, row_count bigint")


def append_and_rebuild_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to the existing bronze tables, rebuild silver, and return the rides that changed."""
    changed_rides = backfill.append_and_rebuild(
        *_create_landing_and_bronze(spark, data_dir), AS_OF
    )
    return changed_rides.select(
        "ride_id", "change_type", "source_file", "started_at", "rider_type"
    )


def ingest_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the landing files not yet in bronze, so daily runs don't append duplicate rows."""
    return load_new_files(*_create_landing_and_bronze(spark, data_dir), AS_OF)


def replace_republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace republished files in bronze to remove withdrawn rides from silver. Return one row per replaced file."""
    return backfill.replace_republished(
        *_create_landing_and_bronze(spark, data_dir), AS_OF
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bronze tables after repeated loads. Return row counts per source file before and after."""
    return backfill.compact(Bronze.adopt(Warehouse.scratch(spark), data_dir))


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver incrementally by merging one bronze load at a time, and return the resulting table."""
    store = RideStore(Warehouse.scratch(spark))
    store.merge_loads(raw_trips(spark, data_dir))
    return store.silver()


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change feed of silver inserts, updates and deletes for each load."""
    feed = changes.publish_changes(raw_trips(spark, data_dir), Warehouse.scratch(spark))
    return feed.select(
        "load_date",
        "ride_id",
        "change_type",
        "started_at",
        "end_station_id",
        "trip_duration_seconds",
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from all but the latest load, apply that load incrementally, and return the route mart."""
    raw = raw_trips(spark, data_dir)
    marts = IncrementalMarts(Warehouse.scratch(spark))
    loads = list_loads(*raw)
    if len(loads) > 1:
        *earlier_loads, latest_load = loads
        marts.rides.merge(
            conform(raw.where(~latest_load.holds_row())),
            *[load.name for load in earlier_loads],
        )
        marts.refresh()
    marts.apply_loads(raw)
    return marts.mart(ROUTE_MART).read()


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bronze and silver as tables with descriptions and the marts as views, then load the landing files.

    Return a catalog audit from a new session after each of the two stages. The views are published only once.
    """
    warehouse = Warehouse.scratch(
        spark, catalog_prefix=f"trial_{uuid.uuid4().hex[:12]}_"
    )
    bronze = Bronze(warehouse)
    run_concurrently(
        spark,
        lambda era_and_df: bronze.append(*era_and_df),
        raw_trips(spark, data_dir).by_era(),
    )
    publish_silver(build_silver(bronze.raw_trips(), screened=True), warehouse)
    for name in MARTS:
        publish_mart(name, warehouse, as_view=True)
    initial_audit = audit_published_objects(warehouse).select(
        F.lit(1).alias("stage"), "*"
    )

    load_all_files(PackedLanding(landing_files(spark, data_dir)), bronze, AS_OF)
    publish_silver(build_silver(bronze.raw_trips(), screened=True), warehouse)
    return initial_audit.unionByName(
        audit_published_objects(warehouse).select(F.lit(2).alias("stage"), "*")
    )


def _create_landing_and_bronze(
    spark: SparkSession, data_dir: str
) -> tuple[PackedLanding, Bronze]:
    return PackedLanding(landing_files(spark, data_dir)), Bronze.adopt(
        Warehouse.scratch(spark), data_dir
    )
