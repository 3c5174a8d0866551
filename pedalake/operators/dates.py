"""Partition pruning helpers that restrict a large table to the months and dates affected by a few new rows.

The number of distinct months and dates is small, so they can be pushed down as literals to skip all other files.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTI_MONTH_PARTITION = "several"


def month_partition(time_col: Column | str) -> Column:
    """Return the partition value of a timestamp or date: its month as yyyyMM, or ``none`` if null."""
    return F.coalesce(
        (F.year(time_col) * 100 + F.month(time_col)).cast("string"), F.lit("none")
    )


def collect_distinct_months(*time_cols: Column | str) -> Column:
    """Return an aggregate expression that collects the distinct month partitions across the given columns."""
    return F.array_distinct(
        F.concat(*[F.collect_set(month_partition(time_col)) for time_col in time_cols])
    )


def collect_distinct_dates(df: DataFrame, *time_cols: str) -> list[str]:
    """Collect the distinct non-null dates in the given timestamp or date columns as sorted ISO strings."""
    dates = (
        df.select(F.explode(F.array(*map(F.to_date, time_cols))).alias("date"))
        .dropna()
        .distinct()
    )
    return sorted(
        date for (date,) in dates.select(F.col("date").cast("string")).collect()
    )


def is_on_dates(time_col: str, dates: Collection[str]) -> Column:
    """Return a predicate that is true where a timestamp or date column falls on one of ``dates``."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return F.expr(f"date({time_col}) IN ({literals})") if dates else F.lit(False)


def interval_month_partition(start_col: str, end_col: str) -> Column:
    """Return an interval's month partition, or ``MULTI_MONTH_PARTITION`` for the few that cross a month boundary."""
    return F.when(
        month_partition(start_col) == month_partition(end_col),
        month_partition(start_col),
    ).otherwise(MULTI_MONTH_PARTITION)
