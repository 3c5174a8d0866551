"""Helpers for reading corpus tables and joining results computed on narrow rows back to the full documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.files import literal_path
from pedalake.session import materialize_with_metrics
from pedalake.sources.datasets import table_path

MAX_BROADCAST_BYTES = 64 << 20
_KEY_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``MAX_BROADCAST_BYTES``.

    Each row is estimated as a short key plus ``payload_bytes``. Broadcasting avoids shuffling the document texts in a
    join. Without it, both sides are shuffled.
    """
    materialized, metrics = materialize_with_metrics(
        df, size=F.sum(F.lit(_KEY_BYTES) + payload_bytes)
    )
    return (
        F.broadcast(materialized)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by hashing the unique ``key`` column, so the result is independent of partitioning.

    A hash threshold first filters to about ``2 * size`` rows, since a limit alone would collect ``size`` rows from
    every partition into a single task.
    """
    uniform = F.xxhash64(key) / 2.0**64 + 0.5
    return df.where(uniform * df.count() <= 2 * size).orderBy(uniform, key).limit(size)


def row_key(*columns: str) -> Column:
    """Build a join key from doc_id and a hash of ``columns``, usable even when the id is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*columns).alias("content"),
    )


def fetch_documents(plan: DataFrame, documents: DataFrame, key: Column) -> DataFrame:
    """Join each row of ``plan`` to one document on ``row_key`` and append the plan's other columns.

    Documents with equal keys are treated as duplicates. Plan columns overwrite document columns of the same name.
    """
    plan_columns = [name for name in plan.columns if name != "row_key"]
    keyed = documents.select(
        key.alias("row_key"), F.struct("*").dropFields(*plan_columns).alias("document")
    )
    return plan.join(keyed.dropDuplicates(["row_key"]), "row_key").select(
        "document.*", *plan_columns
    )
