"""Groups bronze rows from both schema eras into loads, one per UTC ingestion date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.functions.parsing import iso_time
from pedalake.operators.joins import union_all


@dataclass(frozen=True)
class Load:
    """One day's ingestion batch. ``day`` is None for rows with unparseable timestamps, which form the first load."""

    day: date | None
    row_count: int
    first_text: str
    last_text: str

    @property
    def name(self) -> str:
        """The batch name recorded in tables. It changes if the load gains rows, so the load is applied again."""
        return f"load {self.day or 'undated'} of {self.row_count} rows up to {self.last_text}"

    def holds_row(self) -> Column:
        """Return a predicate for this load's raw rows. The string range is pushed down to skip other loads' files."""
        matches_date = _ingestion_date().eqNullSafe(
            F.lit(self.day and self.day.isoformat()).cast("date")
        )
        return (
            F.col("ingestion_timestamp").between(self.first_text, self.last_text)
            & matches_date
        )


def list_loads(*raw_dfs: DataFrame) -> list[Load]:
    """List the loads in the given raw tables, oldest first, with at most one per calendar day."""
    timestamp_counts = (
        union_all(df.select("ingestion_timestamp") for df in raw_dfs)
        .groupBy("ingestion_timestamp")
        .count()
    )
    daily_stats = timestamp_counts.groupBy(_ingestion_date()).agg(
        F.sum("count"), F.min("ingestion_timestamp"), F.max("ingestion_timestamp")
    )
    return sorted(
        (Load(*row) for row in daily_stats.collect()),
        key=lambda load: load.day or date.min,
    )


def _ingestion_date() -> Column:
    return F.to_date(iso_time("ingestion_timestamp"))
