"""Exact medians of integers in a bounded range, such as seconds within a day.

Rows are pre-aggregated into counts per value, so each window partition has at most one row per distinct value,
regardless of group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.operators.sequences import cumulative_window


def histogram(
    df: DataFrame, keys: list[str], value_col: str, min_group_size: int = 1
) -> DataFrame:
    """Return ``frequency`` and ``group_size`` per group and value, for groups with at least ``min_group_size`` rows."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    with_group_size = counts.withColumn(
        "group_size", F.sum("frequency").over(Window.partitionBy(*keys))
    )
    return with_group_size.where(F.col("group_size") >= min_group_size)


def with_lower_median(
    counts: DataFrame, keys: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add each group's lower median (the ``value`` at position ceil(n/2) in ascending order) to a ``histogram``."""
    cumulative_count = F.sum("frequency").over(cumulative_window(keys, value))
    upper_half = counts.withColumn(
        output_col, F.when(cumulative_count * 2 >= F.col("group_size"), value)
    )
    return upper_half.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*keys))
    )
