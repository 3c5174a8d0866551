"""Top-N row selection per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``count`` rows per key, even for
    heavily skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= count)


def first_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, with all columns. Null keys form one group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
