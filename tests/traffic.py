"""Test helpers that count the rows written or shuffled during a job's Parquet writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def shuffled_rows(column: str = "start_lat") -> Iterator[list[int]]:
    """Yield a list that collects the row count of each shuffle containing ``column``. The default matches full trip rows."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, *args, **options) -> None:
        plan = writer._df.select("*")._jdf.queryExecution().executedPlan()
        original_parquet(writer, *args, **options)
        plan.execute().count()
        for node in _iter_plan_nodes(plan):
            if (
                node.nodeName() == "Exchange"
                and column in node.schema().catalogString()
            ):
                row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        yield row_counts


@contextmanager
def written_rows(column: str = "start_lat") -> Iterator[list[int]]:
    """Yield a list that collects the row count of each table or scratch write containing ``column``."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path: str, **options) -> None:
        original_parquet(writer, path, **options)
        if column in writer._df.columns:
            row_counts.append(
                writer._spark.read.schema(writer._df.select(column).schema)
                .parquet(path)
                .count()
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        yield row_counts


def without_automatic_broadcasts(spark):
    """Return a new session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _iter_plan_nodes(children.apply(i))
