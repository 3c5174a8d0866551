"""Globally ordered prefix sums that avoid moving all rows to a single partition. Uses only built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.operators.sequences import cumulative_window
from pedalake.session import materialize, materialize_with_metrics, task_count


def with_prefix_sums(
    df: DataFrame, order_cols: list[str], amount_col: str
) -> tuple[DataFrame, int]:
    """Add ``rows_before`` and ``amount_before`` by ascending ``order_cols``, and also return the ``amount_col`` total.

    Rows are range-partitioned, and each partition adds its running sums to the totals of the preceding partitions.
    The partitions are materialized first, so task retries see the same ranges. Tied rows get consecutive positions
    and may span partitions. Intended for narrow rows, since the data is written twice.
    """
    order_cols = [*order_cols, "_tie"]
    materialized, metrics = materialize_with_metrics(
        df.withColumn("_tie", F.monotonically_increasing_id()), total=F.sum(amount_col)
    )
    repartitioned = materialized.repartitionByRange(
        task_count(df.sparkSession), *order_cols
    )
    with_partition_id = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )

    # The unpartitioned window and the broadcast are safe because both process only one row per range partition.
    partition_totals = with_partition_id.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.sum(amount_col).alias("_amount")
    )
    offsets = {
        name: F.sum(name).over(cumulative_window([], "_range")) - F.col(name)
        for name in ("_rows", "_amount")
    }

    partition_window = cumulative_window(["_range"], *order_cols)
    result = with_partition_id.join(
        F.broadcast(partition_totals.withColumns(offsets)), "_range"
    ).select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(partition_window) - 1).alias(
            "rows_before"
        ),
        (
            F.col("_amount")
            + F.sum(amount_col).over(partition_window)
            - F.col(amount_col)
        ).alias("amount_before"),
    )
    return result, metrics["total"] or 0
