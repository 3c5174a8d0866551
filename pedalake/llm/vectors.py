"""Shared helpers for embedding operators: vector validation, dense linear algebra and bounded-size cogroups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalake.llm.arrays import flatten_list_array
from pedalake.session import materialize, task_count


def is_valid_vector(vector_col: str) -> Column:
    """Return false for vectors that are null, empty or all zeros, or have a null or non-finite component."""
    is_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda component: component != 0), F.lit(False)
    )


def to_matrix(rows: pa.Table | pa.RecordBatch, width: int | None = None) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix, truncated or zero-padded to ``width`` (default: longest)."""
    components, lengths = flatten_list_array(rows["vector"])
    padded = np.zeros((len(lengths), lengths.max(initial=width or 0)))
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = components
    return padded[:, :width]


def scale_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Scale each vector by a power of two so its norm can't overflow or underflow. Preserves cosine similarity."""
    vectors = to_matrix(rows)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))[1]
    )


def normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = scale_vectors(rows)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def deterministic_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute dot products of row pairs, summing in a fixed order so that results are identical across tasks."""
    total = np.zeros(len(left_indices))
    for left_components, right_components in zip(left.T.copy(), right.T.copy()):
        total += left_components[left_indices] * right_components[right_indices]
    return total


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def fit_centroids(points: np.ndarray, count: int, iterations: int = 12) -> np.ndarray:
    """Run k-means (Lloyd's algorithm) from seeded random points. Poor centroids reduce index speed, not recall."""
    centroids = points[
        np.random.default_rng(0).choice(len(points), count, replace=count > len(points))
    ]
    for _ in range(iterations):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids


def apply_in_slices(
    rows: DataFrame,
    context: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    slice_rows: int = 4096,
) -> DataFrame:
    """Salt each key's ``rows`` into slices and apply ``function`` to each slice with that key's full ``context``.

    The size of ``context`` per key must be bounded; ``rows`` has no such limit. ``rows`` is scanned twice.
    """
    slice_counts = materialize(
        rows.groupBy(key).agg(F.ceil(F.count("*") / slice_rows).alias("slice"))
    )
    salted = rows.join(slice_counts, key).withColumn(
        "slice", F.pmod(F.xxhash64(key, "id"), "slice")
    )
    replicated = context.join(slice_counts, key).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slice") - 1))
    )
    left, right = (
        df.toDF(*df.columns)
        .repartition(task_count(rows.sparkSession), key, "slice")
        .groupBy(key, "slice")
        for df in (salted, replicated)
    )

    def apply_if_nonempty(slice_table: pa.Table, context_table: pa.Table) -> pa.Table:
        return (
            function(slice_table.drop_columns("slice"), context_table)
            if len(slice_table) and len(context_table)
            else pa.table({})
        )

    return left.cogroup(right).applyInArrow(apply_if_nonempty, schema)
