"""Detects near-duplicate embeddings by range search on a flat proximity graph built shard by shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.llm.arrays import (
    column,
    flatten_list_array,
    parent_indices,
    to_list_array,
)
from pedalake.llm.cluster_shards import HOME, IS_MEMBER, overlapping_shards
from pedalake.llm.components import connected_components, local_connected_components
from pedalake.llm.proximity_graph import ShardGraph, robust_edges
from pedalake.llm.vectors import (
    apply_in_slices,
    deterministic_dot_products,
    is_valid_vector,
    scale_vectors,
    normalize_vectors,
)
from pedalake.operators.joins import join_lookup
from pedalake.session import (
    materialize,
    materialize_with_metrics,
    create_report_df,
    task_count,
)

_QUERY_BATCH_SIZE = 1024
# The search runs in single precision, so relax its threshold to avoid losing matches to rounding error.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit.

    Shards have up to ``shard_size`` members with ``degree`` edges each, pruned by the factor ``alpha``. Searches keep
    ``beam`` candidates and cross cluster boundaries by up to ``border_deviations`` standard deviations of a linked
    pair's offset.

    The audit compares blocks of about ``audit_sample`` vectors against all vectors until it finds ``audit_linked``
    with a link or exhausts the input, so it costs more when links are rare. If recall is below ``min_recall``, the
    search is retried with double the degree, beam and margin, for up to ``max_attempts`` attempts.
    """

    shard_size: int = 768
    degree: int = 12
    alpha: float = 1.2
    beam: int = 12
    border_deviations: float = 3.0
    audit_sample: int = 1000
    min_recall: float = 0.95
    max_attempts: int = 5
    audit_linked: int = 100


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return one row per vec_id with n_links, component_id (the smallest reachable id), kept and audit_recall.

    Two vectors are linked if they have the same ``label`` and dimension and their double-precision cosine similarity
    is at least ``min_cosine``. Exact duplicates are searched once. Tasks emit counts and spanning edges, never all
    pairs. audit_recall applies to the whole run, and is null if the audit found no links among all distinct vectors.

    Rows with a null label or a null, zero or non-finite vector have no links. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest (label, vector). Other columns are ignored, and empty input
    returns no rows. Raises RuntimeError if every attempt fails the recall audit.
    """
    vectors = embeddings.where("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    vectors = vectors.agg(
        F.max(F.struct("label", F.col("embedding").alias("vector"))).alias("row")
    ).select("vec_id", "row.*")
    shard_key = F.when(
        is_valid_vector("vector") & F.col("label").isNotNull(),
        F.xxhash64("label", F.size("vector")),
    )
    # Give invalid rows unique fingerprints, since null keys would all land in one partition.
    fingerprint = F.array(
        *[
            F.xxhash64(F.lit(seed), F.coalesce(shard_key, "vec_id"), "vector")
            for seed in range(2)
        ]
    )
    vectors = materialize(
        vectors.select(
            "vec_id",
            "vector",
            shard_key.alias("shard"),
            fingerprint.alias("fingerprint"),
        )
    )

    duplicate_groups = vectors.where("shard IS NOT NULL").groupBy(
        "shard", "fingerprint"
    )
    deduped, metrics = materialize_with_metrics(
        duplicate_groups.agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        ),
        width=F.min(F.size("vector")),
    )
    matches, recall = _audited_search(
        deduped.drop("fingerprint"), metrics["width"] or 1, min_cosine, settings
    )

    counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(matches.selectExpr("id AS a", "anchor AS b"))
    linked = (
        deduped.select("fingerprint", "id", "copies")
        .join(counts, "id", "left")
        .join(components, "id", "left")
    )
    component = F.coalesce("component", "id", "vec_id")
    return join_lookup(
        vectors.select("vec_id", "fingerprint"), linked, ["fingerprint"], "left"
    ).select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )


def _audited_search(
    points: DataFrame, width: int, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    ground_truth = _sample_ground_truth(points, min_cosine, settings)
    stddev = np.sqrt((2 - 2 * min_cosine) / width).item()
    for multiplier in (2**attempt for attempt in range(settings.max_attempts)):
        assignments = overlapping_shards(
            points,
            settings.shard_size,
            multiplier * settings.border_deviations * stddev,
        )
        members = assignments.where(IS_MEMBER)
        graph = members.join(
            _adjacency(members, multiplier * settings.degree, settings.alpha), "id"
        )
        search = partial(
            _search_shard, min_cosine=min_cosine, beam=multiplier * settings.beam
        )
        matches = materialize(
            apply_in_slices(
                assignments, graph, "shard", search, "id long, links long, anchor long"
            )
        )
        recall = _recall(matches, ground_truth)
        if recall is None or recall >= settings.min_recall:
            return matches, recall
    raise RuntimeError(f"The search found only {recall:.1%} of the audited links.")


def _adjacency(members: DataFrame, degree: int, alpha: float) -> DataFrame:
    """Build the flat graph's adjacency lists by taking the union of each id's ``neighbours`` across its shards."""

    def build_shard_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = column(shard, "id")
        sources, targets = robust_edges(normalize_vectors(shard), degree, alpha)
        return pa.table(
            {
                "id": ids,
                "neighbours": to_list_array(
                    ids[targets], np.bincount(sources, minlength=len(ids))
                ),
            }
        )

    shards = members.repartition(task_count(members.sparkSession), "shard").groupBy(
        "shard"
    )
    adjacency = shards.applyInArrow(
        build_shard_adjacency, "id long, neighbours array<long>"
    )
    return adjacency.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )


def _search_shard(
    queries: pa.Table, members: pa.Table, min_cosine: float, beam: int
) -> pa.Table:
    """Return the link count and smallest connected id for each id with a verified link in this shard.

    A pair is counted only in the primary shard of its larger id, so overlapping shards never double-count it.
    """
    members = members.sort_by("id")
    member_ids = column(members, "id")
    query_ids = column(queries, "id")

    def to_node_indices(ids: np.ndarray) -> np.ndarray:
        return pc.index_in(ids, pa.array(member_ids)).fill_null(-1).to_numpy()

    neighbours, degrees = flatten_list_array(members["neighbours"])
    targets = to_node_indices(neighbours)
    graph = ShardGraph(
        normalize_vectors(members),
        parent_indices(degrees)[targets >= 0],
        targets[targets >= 0],
    )
    query_vectors = normalize_vectors(queries)
    query_nodes = to_node_indices(query_ids)
    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query, node = graph.range_search(
            query_vectors[batch],
            query_nodes[batch],
            min_cosine - _ROUNDING_TOLERANCE,
            beam,
        )
        owned_by_shard = (query_ids[start + query] < member_ids[node]) & (
            column(members, "role")[node] == HOME
        )
        hits.append((start + query[owned_by_shard], node[owned_by_shard]))

    query, node = np.concatenate(hits, axis=1)
    verified = (
        _exact_cosines(scale_vectors(queries), scale_vectors(members), query, node)
        >= min_cosine
    )
    query, node = query[verified], node[verified]
    ids, component_ids = local_connected_components(query_ids[query], member_ids[node])
    endpoints = np.searchsorted(
        ids, np.concatenate([query_ids[query], member_ids[node]])
    )
    weights = np.concatenate(
        [column(members, "copies")[node], column(queries, "copies")[query]]
    )
    return pa.table(
        {
            "id": ids,
            "links": np.bincount(endpoints, weights).astype(np.int64),
            "anchor": component_ids,
        }
    )


def _exact_cosines(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    norms = (
        np.linalg.norm(left, axis=1)[left_rows]
        * np.linalg.norm(right, axis=1)[right_rows]
    )
    return deterministic_dot_products(left, right, left_rows, right_rows) / norms


def _recall(found: DataFrame, expected: list[tuple[int, int]]) -> float | None:
    """Return the mean recall over audited vectors with at least one link, or None if there are none."""
    if not expected:
        return None
    ground_truth = create_report_df(
        found.sparkSession, expected, "id long, expected long"
    )
    combined = ground_truth.unionByName(
        found.select("id", "links"), allowMissingColumns=True
    )
    recall_by_id = combined.groupBy("id").agg(
        F.expr("coalesce(sum(links), 0) / sum(expected)").alias("share")
    )
    return min(recall_by_id.agg(F.avg("share")).first()[0], 1.0)


def _sample_ground_truth(
    points: DataFrame, min_cosine: float, settings: GraphSettings
) -> list[tuple[int, int]]:
    """Return (id, exact link count) for at least ``audit_linked`` linked vectors, or for all if there are fewer."""
    num_blocks = -(-points.count() // settings.audit_sample)
    ground_truth = []
    for block in range(num_blocks):
        sample = points.where(
            F.pmod(F.xxhash64("id"), F.lit(num_blocks)) == block
        ).toArrow()
        if len(sample):
            ground_truth += _exact_link_counts(sample, points, min_cosine)
        if len(ground_truth) >= settings.audit_linked:
            break
    return ground_truth


def _exact_link_counts(
    sample: pa.Table, points: DataFrame, min_cosine: float
) -> list[tuple[int, int]]:
    """Compute (id, link count) by brute force for each vector in ``sample`` with at least one link."""
    ids = column(sample, "id")
    shard_keys = column(sample, "shard")
    sample_vectors = normalize_vectors(sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(ids), np.int64)
        for rows in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE)
        ):
            batch_vectors = normalize_vectors(rows)
            dim = min(sample_vectors.shape[1], batch_vectors.shape[1])
            query, candidate = np.nonzero(
                sample_vectors[:, :dim] @ batch_vectors[:, :dim].T >= min_cosine + 1e-12
            )
            is_link = (shard_keys[query] == column(rows, "shard")[candidate]) & (
                ids[query] != column(rows, "id")[candidate]
            )
            np.add.at(
                link_counts, query[is_link], column(rows, "copies")[candidate[is_link]]
            )
        yield pa.record_batch(
            {"id": ids[link_counts > 0], "expected": link_counts[link_counts > 0]}
        )

    partial_counts = points.mapInArrow(count_links, "id long, expected long")
    return [
        tuple(row) for row in partial_counts.groupBy("id").sum("expected").collect()
    ]
