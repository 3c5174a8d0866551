"""Maintenance of existing bronze tables: reloading, replacing republished files and compacting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.functions.parsing import iso_time
from pedalake.ingest.bronze import (
    FILE_KEY,
    Bronze,
    load_all_files,
    filter_source_files,
    read_era,
    source_files,
)
from pedalake.models.conform import conform
from pedalake.models.publish import publish_silver
from pedalake.models.silver import (
    build_silver,
    deduplicate_rides,
    get_distinct_ride_ids,
    build_silver_for_rides,
    filter_valid_trips,
)
from pedalake.operators.joins import semi_join
from pedalake.operators.ranking import first_per_group
from pedalake.operators.screens import KeyScreen, key_hash
from pedalake.plans.changes import diff_silver
from pedalake.schemas import ERAS, Era
from pedalake.session import run_concurrently, materialize
from pedalake.sources.landing import Landing


def append_and_rebuild(
    landing: Landing, bronze: Bronze, run_time: datetime
) -> DataFrame:
    """Append all landing files to bronze, replace silver, and return the rides that changed.

    Only rides in the appended rows can change, so only those are compared. A Bloom filter selects them without a
    shuffle; its few false positives are unchanged rides and don't appear in the diff.
    """
    bronze_before = bronze.raw_trips()
    appended = load_all_files(landing, bronze, run_time)
    silver = publish_silver(
        build_silver(bronze.raw_trips(), screened=True), bronze.warehouse
    )
    ride_ids = get_distinct_ride_ids(conform(appended))
    bloom_filter = KeyScreen.of(ride_ids.select(key_hash("ride_id")), ride_ids.count())
    silver_before = filter_valid_trips(
        deduplicate_rides(bloom_filter.candidates(conform(bronze_before), "ride_id"))
    )
    return diff_silver(silver_before, bloom_filter.candidates(silver, "ride_id"))


def replace_republished(
    landing: Landing, bronze: Bronze, run_time: datetime
) -> DataFrame:
    """Replace the bronze rows of republished files with their new versions, and rebuild silver.

    Appending would retain rides that were deleted upstream. Returns the bronze and silver row counts of each
    republished file, before and after.
    """
    bronze_before = bronze.raw_trips()
    republished = materialize(
        source_files(landing).join(bronze.rows_per_file("bronze_rows_before"), FILE_KEY)
    )
    new_versions = filter_source_files(landing, republished)

    def replace_era_files(era: Era) -> None:
        bronze.replace_files(
            era,
            republished.where(F.col("schema_era") == era.name),
            read_era(new_versions, era, run_time),
        )

    run_concurrently(bronze.spark, replace_era_files, ERAS)
    silver = publish_silver(build_silver(bronze.raw_trips()), bronze.warehouse)

    silver_before = build_silver_for_rides(
        bronze_before,
        get_distinct_ride_ids(
            semi_join(conform(bronze_before), republished.select("source_file"))
        ),
    )
    report = republished.join(
        bronze.rows_per_file("bronze_rows_after"), FILE_KEY, "left"
    ).drop("schema_era")
    for column, trips in (
        ("silver_rows_before", silver_before),
        ("silver_rows_after", silver),
    ):
        report = report.join(
            trips.groupBy("source_file").agg(F.count("*").alias(column)),
            "source_file",
            "left",
        )
    return report.fillna(0)


def compact(bronze: Bronze) -> DataFrame:
    """Deduplicate bronze rows that differ only in ingestion time, keeping the latest. Silver is unaffected.

    Returns each table's row counts per source_file, before and after.
    """
    counts_before = bronze.rows_per_file("rows_before")

    def compact_era(era: Era) -> None:
        df = bronze.read(era)
        dedup_keys = [name for name in df.columns if name != "ingestion_timestamp"]
        latest_first = [
            iso_time("ingestion_timestamp").desc(),
            F.desc("ingestion_timestamp"),
        ]
        bronze.reorganize(era, first_per_group(df, dedup_keys, latest_first))

    run_concurrently(bronze.spark, compact_era, ERAS)
    table_name = F.coalesce(
        *[F.when(F.col("schema_era") == era.name, era.table_name) for era in ERAS]
    )
    counts = counts_before.join(bronze.rows_per_file("rows_after"), FILE_KEY)
    return counts.select(
        table_name.alias("table_name"), "source_file", "rows_before", "rows_after"
    )
