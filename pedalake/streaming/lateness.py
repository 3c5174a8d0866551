"""Routes incoming rows by lateness, so that late trips can be backfilled and invalid timestamps are quarantined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.operators.joins import union_all
from pedalake.session import run_concurrently, materialize
from pedalake.sinks.warehouse import Warehouse
from pedalake.streaming.job import StreamJob

ROUTES = ("on_time", "late", "implausible")


class LateRowRouter(StreamJob):
    """Routes a stream of conformed trips, arriving in ingestion order, to on-time, late and implausible tables.

    A row is implausible if it starts after its ingestion time or either timestamp is null. Otherwise it is late if
    it starts more than ``allowed_lateness_days`` before the latest plausible start of all earlier loads. Unlike a
    watermark, this cutoff ignores far-future timestamps and drops no rows. A batch may contain several loads or
    part of one.
    """

    name = "late_row_routing"

    def __init__(self, warehouse: Warehouse, allowed_lateness_days: int = 30):
        super().__init__(warehouse)
        self.allowed_days = allowed_lateness_days
        self.outputs = {
            route: warehouse.table(f"routed.{route}_trips") for route in ROUTES
        }
        self._loads = warehouse.table("state.load_cutoffs")

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        cutoffs = self._update_cutoffs(batch_df).select("load_time", "cutoff")
        route_col = (
            F.when(~_is_plausible(), "implausible")
            .when(F.expr("started_at < cutoff"), "late")
            .otherwise("on_time")
        )
        trips = batch_df.join(
            cutoffs, F.expr("ingestion_timestamp <=> load_time")
        ).drop("load_time")
        run_concurrently(
            self.warehouse.spark,
            lambda route: self.outputs[route].append(
                trips.where(route_col == route), batch_id
            ),
            ROUTES,
        )

    def _update_cutoffs(self, batch_df: DataFrame) -> DataFrame:
        """Store and return each load's latest start and cutoff. Both derive from maxima, so the update is idempotent."""
        plausible_start = F.when(_is_plausible(), F.col("started_at")).alias(
            "latest_start"
        )
        starts = batch_df.select(
            F.col("ingestion_timestamp").alias("load_time"), plausible_start
        )
        if self._loads.exists():
            starts = starts.unionByName(self._loads.read().drop("cutoff"))
        loads = starts.groupBy("load_time").agg(
            F.max("latest_start").alias("latest_start")
        )
        # An unpartitioned window is safe here because there is only one row per load.
        preceding_window = Window.orderBy("load_time").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = F.max("latest_start").over(preceding_window) - F.make_dt_interval(
            F.lit(self.allowed_days)
        )
        return self._loads.replace(loads.withColumn("cutoff", cutoff))

    def summary(self) -> DataFrame:
        """Return each load's cutoff and its row count in each output table."""
        routed_trips = union_all(
            table.read().withColumn("route", F.lit(route))
            for route, table in self.outputs.items()
        )
        counts = [
            F.count_if(F.col("route") == route).alias(f"{route}_rows")
            for route in ROUTES
        ]
        return routed_trips.groupBy(
            F.col("ingestion_timestamp").alias("load_time"), "cutoff"
        ).agg(*counts)


def _is_plausible() -> Column:
    return F.expr("(started_at <= ingestion_timestamp) IS TRUE")
