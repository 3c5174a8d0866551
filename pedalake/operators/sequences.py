"""Window functions over groups that may be too large for one task.

The caller splits each ordered group into contiguous slices, such as hours. Slices are processed in parallel, and
only one or two rows per slice pass through the group-wide window. Keys and slice values must not be null.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def cumulative_window(keys: list[str], *order_by: Column | str) -> WindowSpec:
    """Return a window whose frame runs from the first row of the group to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_totals(
    df: DataFrame,
    keys: list[str],
    slice_by: Column,
    order_by: list[str],
    **amounts: Column,
) -> DataFrame:
    """Add the running total of each amount within its group, including the current row."""
    sliced = df.withColumn("_slice", slice_by)
    slice_keys = [*keys, "_slice"]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = {
        f"_before_{name}": F.sum(name).over(cumulative_window(keys, "_slice"))
        - F.col(name)
        for name in amounts
    }
    slice_window = cumulative_window(slice_keys, *order_by)
    totals = {
        name: F.col(f"_before_{name}") + F.sum(amount).over(slice_window)
        for name, amount in amounts.items()
    }
    joined = sliced.join(slice_totals.withColumns(offsets).drop(*amounts), slice_keys)
    return joined.withColumns(totals).drop("_slice", *offsets)


def with_previous_row(
    df: DataFrame,
    keys: list[str],
    slice_by: Column,
    order_by: list[Column | str],
    *lag_cols: str,
) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the preceding row in the group; null for the first row."""
    row_struct = F.struct(*lag_cols)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    lagged = df.withColumn("_slice", slice_by).select(
        *df.columns,
        F.lag(row_struct).over(slice_window).alias("previous"),
        F.lead(row_struct).over(slice_window).isNull().alias("_closes_slice"),
    )
    is_first_in_slice = F.col("previous").isNull()
    boundaries = lagged.where(is_first_in_slice | F.col("_closes_slice"))
    lagged_boundaries = boundaries.withColumn(
        "_across", F.lag(row_struct).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    first_rows = lagged_boundaries.where(is_first_in_slice).select(
        *df.columns, F.col("_across").alias("previous")
    )
    return (
        lagged.where(~is_first_in_slice).drop("_closes_slice").unionByName(first_rows)
    )
