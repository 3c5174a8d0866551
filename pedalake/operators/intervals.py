"""Interval overlap join whose cost scales with the number of overlaps rather than quadratically with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.functions.calendar import DAY_SECONDS, time_bucket
from pedalake.operators.sequences import with_running_totals

_BLOCK_SIZE = 32


def find_overlapping_pairs(
    intervals: DataFrame, group_col: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Find all overlapping pairs of half-open, non-empty intervals within each group.

    Intervals are numbered by start time and id. The later intervals that overlap a given one are exactly those
    numbered after it, up to the count of starts before its end. That range is matched with an equi-join on blocks.

    Output columns: first_id, second_id, ``group_col``, overlap_start, overlap_end.
    """
    # Ends sort before starts at the same timestamp, so adjacent intervals don't count as overlapping.
    endpoints = [
        F.struct(F.col(time_col).alias("at"), F.lit(is_start).alias("opens"))
        for time_col, is_start in ((start_col, 1), (end_col, 0))
    ]
    events = intervals.select(group_col, id_col, F.inline(F.array(*endpoints)))
    day = time_bucket("at", DAY_SECONDS)
    running_counts = with_running_totals(
        events, [group_col], day, ["at", "opens", id_col], starts=F.col("opens")
    )
    numbered = running_counts.groupBy(group_col, id_col).agg(
        F.min("starts").alias("number"),
        F.max("starts").alias("reach"),
        F.min("at").alias(start_col),
        F.max("at").alias(end_col),
    )

    blocks = F.sequence(
        F.floor((F.col("number") + 1) / _BLOCK_SIZE),
        F.floor(F.col("reach") / _BLOCK_SIZE),
    )
    earlier = (
        numbered.where("reach > number")
        .withColumn("block", F.explode(blocks))
        .alias("earlier")
    )
    later = numbered.withColumn("block", F.floor(F.col("number") / _BLOCK_SIZE)).alias(
        "later"
    )
    pairs = earlier.join(later, [group_col, "block"]).where(
        "later.number BETWEEN earlier.number + 1 AND earlier.reach"
    )
    return pairs.select(
        F.col(f"earlier.{id_col}").alias("first_id"),
        F.col(f"later.{id_col}").alias("second_id"),
        group_col,
        F.col(f"later.{start_col}").alias("overlap_start"),
        F.least(f"earlier.{end_col}", f"later.{end_col}").alias("overlap_end"),
    )
