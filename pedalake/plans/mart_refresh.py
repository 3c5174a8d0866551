"""Refreshes the materialized marts incrementally, updating only the dates and routes affected by new loads."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.models.gold import MART_DATE_COLUMNS, MART_INPUT_COLUMNS, MARTS
from pedalake.models.silver import filter_eligible_trips
from pedalake.operators.dates import (
    collect_distinct_dates,
    month_partition,
    collect_distinct_months,
    is_on_dates,
)
from pedalake.operators.screens import KeyScreen, key_hash
from pedalake.plans.ride_store import RideStore
from pedalake.schemas import NAMED_ROUTE_KEYS, RawTrips
from pedalake.session import run_concurrently, materialize, materialize_with_metrics
from pedalake.sinks.table import Table, rebalance_for_write
from pedalake.sinks.warehouse import Warehouse

ROUTE_MART = "gold_popular_routes"

# These marts are already clustered by date range after their final shuffle.
_CLUSTERED_MARTS = {"gold_station_net_flow"}


class IncrementalMarts:
    """Incrementally maintains silver and the four marts as materialized tables.

    Each mart records the silver version it was last synced to, so a restart only processes the remaining changes.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.rides = RideStore(warehouse)

    def mart(self, name: str) -> Table:
        return self.warehouse.table(f"gold.{name}")

    def apply_loads(self, raw: RawTrips) -> None:
        """Merge pending bronze loads into silver and refresh the marts."""
        self.rides.merge_loads(raw)
        self.refresh()

    def refresh(self) -> None:
        """Sync every mart with silver. Marts that are new or were overwritten by another job get a full refresh."""
        marts_by_version = defaultdict(list)
        for name in MARTS:
            marts_by_version[self.rides.version_in(self.mart(name))].append(name)
        for version, names in marts_by_version.items():
            if version == 0:
                run_concurrently(self.warehouse.spark, self._build, names)
            elif version < self.rides.table.version():
                self._catch_up(names, version)

    def _build(self, name: str) -> None:
        partition = (
            None if name == ROUTE_MART else month_partition(MART_DATE_COLUMNS[name])
        )
        self.mart(name).replace(
            MARTS[name](self.rides.silver()),
            self.rides.mark(),
            by=partition,
            arranged=name in _CLUSTERED_MARTS,
        )

    def _catch_up(self, names: list[str], version: int) -> None:
        grouped_changes = filter_eligible_trips(
            self.rides.changes_since(version)
        ).groupBy(*MART_INPUT_COLUMNS)
        deltas, metrics = materialize_with_metrics(
            grouped_changes.agg(F.sum("weight").alias("weight")).where("weight != 0"),
            months=collect_distinct_months("started_at", "ended_at"),
        )
        dates = collect_distinct_dates(deltas, "started_at", "ended_at")
        trips = self.rides.silver_in(metrics["months"]).where(
            is_on_dates("started_at", dates) | is_on_dates("ended_at", dates)
        )
        trips = materialize(trips.select(*MART_INPUT_COLUMNS))

        def update_mart(name: str) -> None:
            if name == ROUTE_MART:
                self._adjust_routes(deltas)
            else:
                self._recompute_dates(name, trips, metrics["months"], dates)

        run_concurrently(self.warehouse.spark, update_mart, names)

    def _recompute_dates(
        self, name: str, trips: DataFrame, months: list[str], dates: list[str]
    ) -> None:
        """Recompute the affected dates, since medians and name pairings can't be updated from deltas."""
        mart = self.mart(name)
        is_affected = is_on_dates(MART_DATE_COLUMNS[name], dates)
        month = month_partition(MART_DATE_COLUMNS[name])
        recomputed = MARTS[name](trips).where(is_affected)
        updated = (
            mart.read(months)
            .where(~is_affected)
            .unionByName(
                recomputed
                if name in _CLUSTERED_MARTS
                else rebalance_for_write(recomputed, month)
            )
        )
        mart.swap(
            mart.locations(months), updated, self.rides.mark(), by=month, arranged=True
        )

    def _adjust_routes(self, deltas: DataFrame) -> None:
        """Apply deltas to the route totals, since recomputing a route would scan the full history.

        Total duration in whole seconds is recovered as mean * count. A key filter keeps unchanged routes out of
        the shuffle.
        """
        trip_count = F.col("trip_count")
        avg_column = "avg_trip_duration_seconds"
        delta_seconds = (F.col("weight") * F.col("trip_duration_seconds")).alias(
            "seconds"
        )
        route_deltas = deltas.select(
            *NAMED_ROUTE_KEYS, F.col("weight").alias("trip_count"), delta_seconds
        )
        route_key = F.struct(*NAMED_ROUTE_KEYS).alias("route")
        route_filter = KeyScreen.of(
            deltas.select(route_key).select(key_hash("route")), deltas.count()
        )
        mart = self.mart(ROUTE_MART).read().select("*", route_key)
        candidates = route_filter.candidates(mart, "route")
        unchanged = route_filter.others(mart, "route").drop("route")
        totals = candidates.select(
            *NAMED_ROUTE_KEYS,
            trip_count,
            F.rint(F.col(avg_column) * trip_count).cast("bigint").alias("seconds"),
        )
        new_avg = F.try_divide(F.sum("seconds"), F.sum(trip_count)).alias(avg_column)
        routes = (
            totals.unionByName(route_deltas)
            .groupBy(*NAMED_ROUTE_KEYS)
            .agg(F.sum(trip_count).alias("trip_count"), new_avg)
        )
        self.mart(ROUTE_MART).replace(
            unchanged.unionByName(routes.where(trip_count > 0)), self.rides.mark()
        )
