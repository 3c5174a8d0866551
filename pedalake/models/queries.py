"""Named queries for the silver and gold models. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pedalake.models import conform, gold, publish, silver
from pedalake.schemas import CURRENT, LEGACY
from pedalake.sources import datasets


def conform_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all legacy rows to the trip schema, with a surrogate ride id."""
    return conform.conform_legacy(datasets.read_raw_era(spark, data_dir, LEGACY))


def conform_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all current-era rows to the trip schema, with a derived duration."""
    return conform.conform_current(datasets.read_raw_era(spark, data_dir, CURRENT))


def dedup_latest_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested record for each ride across both eras, without validating it."""
    return silver.deduplicate_rides(
        conform.conform(datasets.raw_trips(spark, data_dir))
    )


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table and return its stored rows."""
    silver_df = silver.build_silver(datasets.raw_trips(spark, data_dir))
    return publish.publish_silver(
        silver_df, datasets.get_results_warehouse(spark, data_dir)
    )


def silver_trips_keep_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver with trips missing a station id retained and flagged, for analysis of unreturned bikes."""
    return silver.load_silver(spark, data_dir, silver.SilverRules(keep_incomplete=True))


def silver_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, quarantine invalid rides, and return them with their rejection reasons."""
    raw = datasets.raw_trips(spark, data_dir)
    warehouse = datasets.get_results_warehouse(spark, data_dir)
    return publish.publish_with_quarantine(raw, warehouse).select(
        "ride_id", "schema_era", "source_file", "reasons"
    )


def gold_trips_by_station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trip counts by start station, date and hour, split into members and casual riders."""
    return _build_and_publish_mart("gold_trips_by_station_hour", spark, data_dir)


def gold_member_vs_casual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each rider type's daily trip count, mean duration and median duration."""
    return _build_and_publish_mart("gold_member_vs_casual", spark, data_dir)


def gold_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trip count and mean duration per route, and return the routes by descending trip count."""
    return gold.sort_by_trip_count_desc(
        _build_and_publish_mart("gold_popular_routes", spark, data_dir)
    )


def gold_station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily departures minus arrivals, showing which stations lose or gain bikes."""
    return _build_and_publish_mart("gold_station_net_flow", spark, data_dir)


def station_net_flow_conserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net flow, counting every trip once even when a station has several names that day."""
    return gold.balanced_net_flow(silver.load_silver(spark, data_dir))


def _build_and_publish_mart(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mart from the stored silver table, building silver first if it doesn't exist."""
    warehouse = datasets.get_results_warehouse(spark, data_dir)
    if not warehouse.table(silver.SILVER_TABLE).exists():
        publish.publish_silver(silver.load_silver(spark, data_dir), warehouse)
    return publish.publish_mart(name, warehouse)
