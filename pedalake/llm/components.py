"""Distributed connected components using partition-local merging and graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.llm.arrays import column, coalesce_batches, mix64
from pedalake.operators.joins import join_lookup
from pedalake.session import materialize, materialize_with_metrics

LINK_SCHEMA = "a long, b long"


def connected_components(
    edges: DataFrame, links_per_task: int = 500_000, depth: int = 0
) -> DataFrame:
    """Return each vertex ``id`` of the edges (a, b) with the smallest reachable id as its ``component``.

    Self-loops are ignored. Each task contracts the vertices connected by its own edges, and the remaining edges form
    the next, smaller graph. Labels are randomized on each pass, so that even a chain shrinks by a constant factor.
    No task holds much more than ``links_per_task`` edges, regardless of component size.
    """
    edges, metrics = materialize_with_metrics(
        edges.where("a != b").select("a", "b"), count=F.count("*")
    )
    merge = partial(_merge_locally, links_per_task=links_per_task)
    if metrics["count"] <= links_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(merge, "id long, component long")
        )

    candidate_labels = edges.mapInArrow(
        partial(merge, seed=depth), "id long, component long"
    )
    selected_label = F.min_by("component", F.xxhash64("component", F.lit(depth)))
    labels = materialize(
        candidate_labels.groupBy("id").agg(selected_label.alias("label"))
    )
    contracted_edges = relabel(relabel(edges, "a", labels), "b", labels).distinct()
    labelled = materialize(
        relabel(
            labels,
            "label",
            connected_components(contracted_edges, links_per_task, depth + 1),
        )
    )
    component_ids = labelled.groupBy("label").agg(F.min("id").alias("component"))
    return materialize(
        join_lookup(labelled, component_ids, ["label"]).select("id", "component")
    )


def relabel(df: DataFrame, id_column: str, labels: DataFrame) -> DataFrame:
    """Map ``id_column`` through the two-column lookup table ``labels``, leaving unmatched ids unchanged."""
    joined = df.join(labels.toDF(id_column, "_label"), id_column, "left")
    return joined.withColumn(id_column, F.coalesce("_label", id_column)).drop("_label")


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertex ids of the edges (a, b) and the smallest id in each vertex's component."""
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return ids, ids[root]


def _merge_locally(
    batches: Iterator[pa.RecordBatch], links_per_task: int, seed: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Label each local component with its smallest id, or with a random member's id if ``seed`` is set."""
    for edges in coalesce_batches(batches, links_per_task):
        ids, labels = local_connected_components(column(edges, "a"), column(edges, "b"))
        if seed is not None:
            permutation = np.argsort(
                mix64(mix64(ids.view(np.uint64)) + np.uint64(seed))
            )
            ids = ids[permutation]
            _, first_indices, group_indices = np.unique(
                labels[permutation], return_index=True, return_inverse=True
            )
            labels = ids[first_indices][group_indices]
        yield pa.record_batch({"id": ids, "component": labels})
