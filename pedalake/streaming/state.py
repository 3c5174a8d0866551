"""State tables for streaming jobs. They are partitioned by month, so each batch reads only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.operators.dates import month_partition, collect_distinct_months
from pedalake.session import materialize_with_metrics
from pedalake.sinks.table import Table


@dataclass(frozen=True)
class SeenEvents:
    """Deduplicates events across batches. ``time`` names the event-time column, and events must not contain nulls."""

    table: Table
    time: str

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the distinct events that have not been recorded yet. ``events`` is evaluated only once."""
        distinct_events, metrics = materialize_with_metrics(
            events.distinct(), months=collect_distinct_months(self.time)
        )
        if not self.table.exists():
            return distinct_events
        return distinct_events.join(
            self.table.read(metrics["months"]), events.columns, "left_anti"
        )

    def record(self, events: DataFrame, batch_id: str) -> None:
        """Mark events as seen. Call this last, so that retrying an interrupted batch finds the same unseen events."""
        self.table.append(events, batch_id, by=month_partition(self.time))


@dataclass(frozen=True)
class RunningCounts:
    """Running totals grouped by the ``key`` and ``time`` columns. Every other column is a count."""

    table: Table
    key: str
    time: str

    def add(self, deltas: DataFrame, batch_id: str) -> None:
        """Add deltas, which may be negative, to the stored counts.

        A single range-partitioning shuffle on time serves both the aggregation with the stored counts and the
        month-partitioned write.
        """
        totals, metrics = materialize_with_metrics(
            self._summed(deltas), months=collect_distinct_months(self.time)
        )
        if self.table.exists():
            totals = self.table.read(metrics["months"]).unionByName(totals)
        totals = self._summed(totals.repartitionByRange(self.time, self.key))
        self.table.swap(
            self.table.locations(metrics["months"]),
            totals,
            batch_id,
            by=month_partition(self.time),
            arranged=True,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _summed(self, counts: DataFrame) -> DataFrame:
        """Sum the counts by key and time, dropping groups in which every count is zero."""
        measures = [
            name for name in counts.columns if name not in (self.key, self.time)
        ]
        totals = counts.groupBy(self.key, self.time).agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        return totals.where(" OR ".join(f"{name} != 0" for name in measures))
