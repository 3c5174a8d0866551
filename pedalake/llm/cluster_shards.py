"""Partitions vectors into overlapping shards of bounded size by recursively clustering oversized shards."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.llm.arrays import column, flatten_list_array, mix64
from pedalake.llm.vectors import (
    apply_in_slices,
    fit_centroids,
    squared_distances,
    normalize_vectors,
)
from pedalake.session import materialize, materialize_with_metrics

# HOME marks a vector's single primary shard and GUEST a replica; both are shard members. VISITOR rows are query-only.
HOME, GUEST, VISITOR = range(3)
IS_MEMBER = f"role != {VISITOR}"

_MAX_CLUSTERS = 64
_SAMPLE_ROWS = 2048


def overlapping_shards(points: DataFrame, max_members: int, margin: float) -> DataFrame:
    """Split oversized shards of ``points`` (shard, id, vector, ...), returning a row and ``role`` per point and shard.

    Each split fits centroids on a bounded sample. Members are assigned to the nearest centroid, and primary members
    are also replicated to the second nearest. A vector is routed to further clusters as a query while the sum of its
    squared distances to the boundaries it crosses stays below ``margin`` squared. A dense cluster that is too large
    for one shard is therefore split, but each of its vectors still queries all of the resulting shards.
    """
    assignments = materialize(
        points.withColumns(
            {"role": F.lit(HOME).cast("long"), "slack": F.lit(margin**2)}
        )
    )
    while True:
        sizes = (
            assignments.where(IS_MEMBER)
            .groupBy("shard")
            .agg(F.count("*").alias("members"))
        )
        oversized, metrics = materialize_with_metrics(
            sizes.where(F.col("members") > max_members), count=F.count("*")
        )
        if not metrics["count"]:
            return assignments.drop("slack")
        members = assignments.where(IS_MEMBER).join(oversized, "shard")
        sample = members.where(
            F.pmod(F.xxhash64("id", "shard"), "members") < _SAMPLE_ROWS
        )
        centroids = sample.groupBy("shard").applyInArrow(
            lambda shard_sample: _fit_clusters(shard_sample, max_members),
            "shard long, centroids array<double>",
        )
        routed = apply_in_slices(
            assignments.join(oversized, "shard", "left_semi"),
            centroids,
            "shard",
            _route_to_shards,
            assignments.schema,
        )
        assignments = materialize(
            assignments.join(oversized, "shard", "left_anti").unionByName(routed)
        )


def _fit_clusters(sample: pa.Table, max_members: int) -> pa.Table:
    """Fit centroids for one shard. The cluster count is doubled for replicas and doubled again to allow for skew."""
    num_clusters = min(
        4 * sample["members"][0].as_py() // max_members + 1, _MAX_CLUSTERS
    )
    centroids = fit_centroids(normalize_vectors(sample.sort_by("id")), num_clusters)
    return pa.table({"shard": sample["shard"][:1], "centroids": [centroids.ravel()]})


def _route_to_shards(rows: pa.Table, clusters: pa.Table) -> pa.Table:
    points = normalize_vectors(rows)
    roles = column(rows, "role")
    row_indices = np.arange(len(rows))
    centroids = flatten_list_array(clusters["centroids"])[0].reshape(
        -1, points.shape[1]
    )
    shard_ids = mix64(
        mix64(column(clusters, "shard").view(np.uint64))
        + np.arange(len(centroids), dtype=np.uint64)
    )

    # Break ties with a small jitter to spread out vectors that the centroids cannot separate.
    jitter = mix64(column(rows, "id").view(np.uint64)[:, None] + shard_ids) * (
        1e-12 / 2**64
    )
    distances = squared_distances(points, centroids) + jitter
    nearest, second_nearest = np.argsort(distances, axis=1)[:, :2].T
    gaps = distances - distances[row_indices, nearest, None]
    slack = column(rows, "slack")[:, None] - gaps**2 / (
        4 * squared_distances(centroids, centroids)[nearest] + 1e-12
    )

    new_roles = np.where(slack >= 0, VISITOR, -1)
    new_roles[row_indices, nearest] = roles
    new_roles[row_indices[roles == HOME], second_nearest[roles == HOME]] = GUEST
    row, cluster = np.nonzero(new_roles >= 0)
    updates = {
        "shard": shard_ids.view(np.int64)[cluster],
        "role": new_roles[row, cluster],
        "slack": slack[row, cluster],
    }
    return pa.table(
        {
            name: updates[name] if name in updates else rows[name].take(row)
            for name in rows.column_names
        }
    )
