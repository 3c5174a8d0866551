"""Named queries for the streaming jobs. Each replays whole input tables in batches and returns the final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.functions.parsing import iso_time
from pedalake.ingest.bronze import FILE_KEY, Bronze
from pedalake.ingest.month_files import LANDING_FOLDER
from pedalake.models.conform import conform, conform_current, conform_legacy
from pedalake.operators.joins import union_all
from pedalake.schemas import (
    CURRENT,
    ERAS,
    LEGACY,
    LINEAGE_COLUMNS,
    STATION_PAIR_KEYS,
    Era,
    RawTrips,
)
from pedalake.session import run_concurrently
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.datasets import (
    ARCHIVES_SCHEMA,
    ARCHIVES_TABLE,
    landing_files,
    read_raw_era,
    table_path,
)
from pedalake.sources.landing import PackedLanding
from pedalake.sources.streams import (
    REPLAY_BATCHES,
    replay,
    replay_batch_bytes,
    replay_in_order,
)
from pedalake.streaming.events import BikeSessions, SlidingNetFlow
from pedalake.streaming.ingestion import ArchiveIngestor, BronzeLoader
from pedalake.streaming.lateness import LateRowRouter
from pedalake.streaming.rides import SilverUpserter, StationHourCounter


def stream_archives_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archives into monthly files as they arrive, and return one row per monthly file."""
    job = ArchiveIngestor(Warehouse.scratch(spark))
    job.follow(replay(spark, table_path(data_dir, ARCHIVES_TABLE), ARCHIVES_SCHEMA))
    return job.months().select("month_key", "member_count", "record_count")


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing file into bronze exactly once as it arrives, and return one row per non-empty file."""
    warehouse = Warehouse.scratch(spark)
    landing = PackedLanding(landing_files(spark, data_dir)).restore(
        warehouse.folder(LANDING_FOLDER)
    )
    batch_bytes = replay_batch_bytes(spark, landing.root, REPLAY_BATCHES + 1)

    def load_era(era: Era) -> None:
        BronzeLoader(warehouse, era).follow(landing.record_stream(era, batch_bytes))

    run_concurrently(spark, load_era, ERAS)
    bronze_df = union_all(
        df.select(*LINEAGE_COLUMNS, *STATION_PAIR_KEYS)
        for df in Bronze(warehouse).raw_trips()
    )
    return bronze_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.expr("start_station_id IS NULL OR end_station_id IS NULL")).alias(
            "incomplete_count"
        ),
        F.count_distinct("ingestion_timestamp").alias("load_count"),
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert both raw tables into the silver table, and return it."""
    job = SilverUpserter(Warehouse.scratch(spark))
    job.follow(
        conform(
            RawTrips(
                *run_concurrently(
                    spark, lambda era: _replay_era(spark, data_dir, era), ERAS
                )
            )
        )
    )
    return job.rides.silver()


def stream_station_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly trip counts per station as current-era trips and their corrections arrive."""
    job = StationHourCounter(Warehouse.scratch(spark))
    job.follow(conform_current(_replay_era(spark, data_dir, CURRENT)))
    return job.counts()


def stream_sliding_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow per station over 60-minute windows with a 30-minute slide as current-era trips arrive."""
    job = SlidingNetFlow(Warehouse.scratch(spark))
    job.follow(conform_current(_replay_era(spark, data_dir, CURRENT)))
    return job.windows()


def stream_bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bike's checkouts as legacy trips arrive."""
    job = BikeSessions(Warehouse.scratch(spark))
    job.follow(conform_legacy(_replay_era(spark, data_dir, LEGACY)))
    return job.sessions.read()


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route current-era rows by lateness in ingestion order, and return row counts per load and output table."""
    job = LateRowRouter(Warehouse.scratch(spark))
    job.follow(
        conform_current(
            replay_in_order(
                read_raw_era(spark, data_dir, CURRENT), iso_time("ingestion_timestamp")
            )
        )
    )
    return job.summary()


def _replay_era(spark: SparkSession, data_dir: str, era: Era) -> DataFrame:
    return replay(spark, table_path(data_dir, era.table_name), era.raw_schema)
