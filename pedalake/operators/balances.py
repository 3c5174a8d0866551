"""Minimum and maximum of a running balance, computed without sorting a whole group's events in one task.

A *segment* of events is summarized by its ``net`` change and the ``high`` and ``low`` of its balance, relative to
the segment's start; ``high_at`` is when the high is first reached. Consecutive segments can be merged, so
timestamps are rolled up into short time buckets and then into days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.functions.calendar import time_bucket
from pedalake.operators.sequences import cumulative_window

_SLICE_SECONDS = 600


def compute_daily_extremes(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Roll up one segment per group and ``event_at`` into one per group and ``day``, ignoring null highs and lows."""
    event_at = F.col("event_at")
    bucketed = segments.withColumns(
        {
            "day": F.to_date(event_at),
            "slice": time_bucket(event_at, _SLICE_SECONDS),
            "high_at": event_at,
        }
    )
    return _merge_segments(
        _merge_segments(bucketed, [*keys, "day", "slice"], "event_at"),
        [*keys, "day"],
        "slice",
    )


def _merge_segments(segments: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    with_opening = segments.withColumn(
        "opening", F.sum("net").over(cumulative_window(keys, order_by)) - F.col("net")
    )
    high = F.col("opening") + F.col("high")
    return with_opening.groupBy(*keys).agg(
        F.sum("net").alias("net"),
        F.max(high).alias("high"),
        F.min(F.col("opening") + F.col("low")).alias("low"),
        F.min(F.when(high.isNotNull(), F.struct(-high, "high_at")))["high_at"].alias(
            "high_at"
        ),
    )
