"""Streaming jobs over conformed trips that count each distinct event once, despite duplicates and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalake.functions.calendar import DAY_SECONDS, HOUR_SECONDS, time_bucket
from pedalake.models.gold import net_flow
from pedalake.models.silver import DEFAULT_RULES, station_events, with_quality_flags
from pedalake.operators.dates import (
    MULTI_MONTH_PARTITION,
    interval_month_partition,
    collect_distinct_months,
)
from pedalake.operators.sequences import cumulative_window
from pedalake.session import materialize, materialize_with_metrics
from pedalake.sinks.warehouse import Warehouse
from pedalake.streaming.job import StreamJob
from pedalake.streaming.state import RunningCounts, SeenEvents


class SlidingNetFlow(StreamJob):
    """Maintains departure and arrival counts over sliding windows to detect stations that are emptying or filling."""

    name = "sliding_net_flow"

    def __init__(
        self,
        warehouse: Warehouse,
        length: str = "60 minutes",
        slide: str = "30 minutes",
    ):
        super().__init__(warehouse)
        self.length, self.slide = length, slide
        self._seen = SeenEvents(warehouse.table("state.station_events"), "event_at")
        self._totals = RunningCounts(
            warehouse.table("gold.sliding_net_flow"), "station_id", "window_start"
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        # Null out ineligible trips' timestamps. A filter would be pushed below the parsing and repeat it for each rule.
        is_eligible = DEFAULT_RULES.accepts() & ~F.col("is_over24hour_trip")
        trips = with_quality_flags(batch_df).withColumns(
            {c: F.when(is_eligible, F.col(c)) for c in ("started_at", "ended_at")}
        )
        new_events = materialize(
            self._seen.unseen(station_events(trips, keep=("ride_id",)).dropna())
        )
        counts = new_events.select(
            "station_id",
            F.window("event_at", self.length, self.slide)["start"].alias(
                "window_start"
            ),
            F.col("is_departure").cast("bigint").alias("departure_count"),
            (~F.col("is_departure")).cast("bigint").alias("arrival_count"),
        )
        self._totals.add(counts.select("*", net_flow()), batch_id)
        self._seen.record(new_events, batch_id)

    def windows(self) -> DataFrame:
        """Return the current departures, arrivals and net flow per station_id and window_start."""
        return self._totals.read()


class BikeSessions(StreamJob):
    """Sessionizes each bike's checkouts by inactivity gap. A late checkout may merge two existing sessions."""

    name = "bike_sessions"

    def __init__(self, warehouse: Warehouse, gap_seconds: int = HOUR_SECONDS):
        super().__init__(warehouse)
        if not 0 < gap_seconds <= 28 * DAY_SECONDS:
            raise ValueError(
                "The gap must be positive and no longer than the shortest month."
            )
        self.gap_seconds = gap_seconds
        self.sessions = warehouse.table("gold.bike_sessions")
        self._seen = SeenEvents(warehouse.table("state.checkouts"), "started_at")
        self._gap = F.make_dt_interval(
            mins=F.lit(gap_seconds // 60), secs=F.lit(gap_seconds % 60)
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        started_at = F.col("started_at")
        new_checkouts, metrics = materialize_with_metrics(
            self._seen.unseen(batch_df.select("bike_id", "started_at").dropna()),
            months=collect_distinct_months(
                started_at - self._gap, started_at, started_at + self._gap
            ),
        )
        # Checkouts in one gap-sized bucket always share a session, so pre-aggregating leaves few rows even for hot keys.
        buckets = new_checkouts.groupBy(
            "bike_id", time_bucket("started_at", self.gap_seconds).alias("slice")
        )
        intervals = buckets.agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            F.count("*").alias("checkout_count"),
        ).drop("slice")
        affected_partitions = [*metrics["months"], MULTI_MONTH_PARTITION]
        if self.sessions.exists():
            intervals = intervals.unionByName(self.sessions.read(affected_partitions))
        partition_col = interval_month_partition("first_start", "last_start")
        self.sessions.swap(
            self.sessions.locations(affected_partitions),
            self._joined(intervals),
            batch_id,
            by=partition_col,
        )
        self._seen.record(new_checkouts, batch_id)

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Merge each bike's intervals into sessions when they overlap or are at most the session gap apart."""
        bike_window = Window.partitionBy("bike_id").orderBy("first_start")
        session_expiry = (
            F.max("last_start").over(
                bike_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + self._gap
        )
        flagged = intervals.withColumn("opens", F.col("first_start") > session_expiry)
        sessionized = flagged.withColumn(
            "session",
            F.count_if("opens").over(cumulative_window(["bike_id"], "first_start")),
        )
        sessions = sessionized.groupBy("bike_id", "session").agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("checkout_count").alias("checkout_count"),
        )
        return sessions.drop("session")
