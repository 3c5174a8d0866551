"""Streaming jobs over conformed trips that deduplicate rides, keeping the highest-priority record seen for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.ingest.bronze import Bronze
from pedalake.models.silver import filter_eligible_trips
from pedalake.plans.ride_store import RideStore
from pedalake.schemas import RIDER_TYPES
from pedalake.sinks.warehouse import Warehouse
from pedalake.streaming.job import StreamJob
from pedalake.streaming.state import RunningCounts


class SilverUpserter(StreamJob):
    """Upserts trips into the silver table. The result is independent of the order in which duplicates arrive."""

    name = "silver_upsert"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.rides = RideStore(warehouse)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.rides.needs_rebuild():
            self.rides.rebuild(Bronze(self.warehouse).raw_trips())
        self.rides.merge(batch_df, batch_id)


class StationHourCounter(StreamJob):
    """Maintains departure counts per station and hour. A correction can move a ride to another group or retract it."""

    name = "station_hour_counts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._totals = RunningCounts(
            warehouse.table("gold.live_station_hours"), "start_station_id", "hour_start"
        )
        self._rides = RideStore(warehouse, "state.counted_rides")

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        self._rides.merge(batch_df, batch_id)
        changes = filter_eligible_trips(
            self._rides.changes_since(self._rides.version_in(self._totals.table))
        )
        weight = F.col("weight")
        deltas = changes.select(
            "start_station_id",
            F.date_trunc("hour", "started_at").alias("hour_start"),
            weight.alias("trip_count"),
            *[
                F.when(F.col("rider_type") == r, weight)
                .otherwise(0)
                .alias(f"{r}_trip_count")
                for r in RIDER_TYPES
            ],
        )
        self._totals.add(deltas, self._rides.mark())

    def counts(self) -> DataFrame:
        """Return the current trip counts, in total and by rider type, per start_station_id and hour_start."""
        return self._totals.read()
