"""Approximate nearest neighbours by inner product, using an inverted multi-index (Babenko and Lempitsky, CVPR 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pedalake.llm.arrays import (
    column,
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    run_start_mask,
    to_list_array,
)
from pedalake.llm.tables import hash_sample
from pedalake.llm.vectors import (
    apply_in_slices,
    deterministic_dot_products,
    fit_centroids,
    is_valid_vector,
    to_matrix,
    squared_distances,
)
from pedalake.session import (
    materialize,
    materialize_with_metrics,
    create_report_df,
    task_count,
)

_ENTRIES_PER_CELL = 32
_QUERY_BATCH_SIZE = 256
_SCORE_SCHEMA = "query_id long, vec_id long, cell long, score double"
_NEIGHBOUR_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)


@dataclass(frozen=True)
class SearchSettings:
    """Index and search settings.

    Each half of the vector has up to ``max_centroids`` centroids, fitted on up to ``training_sample`` vectors.
    Up to ``audit_queries`` queries also run by brute force to calibrate how many entries every query must scan to
    reach ``recall``. A task holds up to about ``segment_rows`` entries.
    """

    recall: float = 0.96
    audit_queries: int = 256
    training_sample: int = 16_384
    max_centroids: int = 512
    segment_rows: int = 8192


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate top ``count`` vectors by inner product. Both inputs need vec_id and embedding.

    Returns query_id, rank (1-based, ties broken by smaller id), vec_id, score (exact) and sample_recall (measured
    against brute force). A query never matches the vector with its own id. Rows with a null id or a null, zero or
    non-finite vector are excluded, and duplicate ids resolve to the smallest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    vectors, metrics = materialize_with_metrics(
        _clean_vectors(embeddings), count=F.count("*"), width=F.max(F.size("vector"))
    )
    if not metrics["count"]:
        return create_report_df(spark, [], _NEIGHBOUR_SCHEMA)
    queries = materialize(_clean_vectors(queries))

    centroid_count = int(
        np.clip(
            np.sqrt(metrics["count"] / _ENTRIES_PER_CELL), 1, settings.max_centroids
        )
    )
    sample = to_matrix(
        hash_sample(vectors, "id", settings.training_sample).toArrow(), metrics["width"]
    )
    codebooks = _Codebooks(
        *(
            fit_centroids(half, centroid_count)
            for half in np.array_split(sample, 2, axis=1)
        )
    )
    entries = materialize(
        vectors.mapInArrow(
            codebooks.quantise, vectors.schema.toNullable().add("cell", "long")
        )
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.bincount(
        column(cell_counts, "cell"), column(cell_counts, "count"), centroid_count**2
    ).astype(np.int64)

    budget, recall = _calibrate_probe_budget(
        entries, queries, codebooks, sizes, count, settings
    )
    rows_per_task = metrics["count"] // task_count(spark)
    segment_rows = int(
        np.clip(rows_per_task, 1 + settings.segment_rows // 8, settings.segment_rows)
    )
    generate_probes = partial(
        _generate_probes,
        codebooks=codebooks,
        sizes=sizes,
        budget=budget,
        segment_rows=segment_rows,
    )
    probe_schema = (
        queries.schema.toNullable()
        .add("segment", LongType())
        .add("cells", ArrayType(LongType()))
    )
    probes = queries.repartition(task_count(spark), "id").mapInArrow(
        generate_probes, probe_schema
    )

    # Lay out cells contiguously and split them into segments, so a skewed cell spans as many segments as it needs.
    cells = spark.createDataFrame(
        cell_counts.append_column(
            "start", [lengths_to_offsets(sizes)[column(cell_counts, "cell")]]
        )
    )
    segment = F.expr(f"(start + pmod(xxhash64(id), count)) DIV {segment_rows}").alias(
        "segment"
    )
    segments = entries.join(F.broadcast(cells), "cell").select(
        segment, "cell", "id", "vector"
    )
    rerank = partial(_rerank, width=codebooks.width, count=count)
    top_k = _top_k_per_query(
        apply_in_slices(
            materialize(probes), segments, "segment", rerank, _SCORE_SCHEMA
        ),
        count,
    )
    return top_k.select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("sample_recall")
    )


def cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield the cell id of every centroid pair by ascending total distance, using the multi-sequence algorithm."""
    first_order = np.argsort(first_distances).tolist()
    second_order = np.argsort(second_distances).tolist()
    first_sorted = first_distances[first_order].tolist()
    second_sorted = second_distances[second_order].tolist()
    heap = [(first_sorted[0] + second_sorted[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield first_order[i] * len(second_order) + second_order[j]
        if j + 1 < len(second_order):
            heapq.heappush(heap, (first_sorted[i] + second_sorted[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first_order):
            heapq.heappush(heap, (first_sorted[i + 1] + second_sorted[0], i + 1, 0))


@dataclass(frozen=True)
class _Codebooks:
    """Centroids for the two halves of a vector. A cell is a pair of centroids, one from each codebook."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def quantise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = zip(
                np.array_split(to_matrix(batch, self.width), 2, axis=1),
                (self.first, self.second),
            )
            first_codes, second_codes = (
                squared_distances(half, centroids).argmin(axis=1)
                for half, centroids in halves
            )
            yield batch.append_column(
                "cell", pa.array(first_codes * len(self.second) + second_codes)
            )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Iterate over cells, nearest first, using the negative inner product of half and centroid as the distance."""
        first_half, second_half = np.array_split(query, 2)
        return cells_by_distance(-self.first @ first_half, -self.second @ second_half)


def _clean_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(is_valid_vector("embedding") & F.col("vec_id").isNotNull())
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _top_k_per_query(scores: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.withColumn("rank", rank).where(F.col("rank") <= count)


def _calibrate_probe_budget(
    entries: DataFrame,
    queries: DataFrame,
    codebooks: _Codebooks,
    sizes: np.ndarray,
    count: int,
    settings: SearchSettings,
) -> tuple[int, float]:
    """Return the number of entries a query must scan to reach the target recall, and the recall on the sample."""
    sample = hash_sample(queries, "id", settings.audit_queries).toArrow()
    query_ids = column(sample, "id")
    query_vectors = to_matrix(sample, codebooks.width)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = to_matrix(batch, codebooks.width)
            yield _exact_top_k(
                query_ids,
                query_vectors,
                batch,
                candidates,
                query_vectors @ candidates.T,
                count,
            )

    ground_truth = _top_k_per_query(
        entries.mapInArrow(search_brute_force, _SCORE_SCHEMA), count
    ).toArrow()
    scan_depths = []
    for query_id, vector in zip(query_ids, query_vectors):
        cell_order = np.fromiter(codebooks.traverse(vector), np.int64)
        true_cells = column(ground_truth, "cell")[
            column(ground_truth, "query_id") == query_id
        ]
        scan_depths.extend(
            lengths_to_offsets(sizes[cell_order])[np.argsort(cell_order)[true_cells]]
        )
    scan_depths = np.array(scan_depths or [0])
    budget = (
        max(count, int(np.quantile(scan_depths, settings.recall, method="higher"))) + 1
    )
    return budget, float(np.mean(scan_depths < budget))


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    codebooks: _Codebooks,
    sizes: np.ndarray,
    budget: int,
    segment_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and segment, listing the cells to probe in that segment."""
    offsets = lengths_to_offsets(sizes)
    cell_sizes = sizes.tolist()
    first_segment = offsets[:-1] // segment_rows
    segment_counts = np.where(
        sizes > 0, (offsets[1:] - 1) // segment_rows - first_segment + 1, 0
    )

    def select_cells(query: np.ndarray) -> list[int]:
        cells, entry_count = [], 0
        for cell in codebooks.traverse(query):
            cells.append(cell)
            if (entry_count := entry_count + cell_sizes[cell]) >= budget:
                break
        return sorted(cells)

    for query_batch in (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE)
    ):
        cells, cell_counts = flatten_list_array(
            pa.array(
                map(select_cells, to_matrix(query_batch, codebooks.width)),
                pa.list_(pa.int64()),
            )
        )
        spans = segment_counts[cells]
        query_idx, cells = np.repeat(parent_indices(cell_counts), spans), np.repeat(
            cells, spans
        )
        segments = first_segment[cells] + positions_in_runs(spans)
        run_starts = np.flatnonzero(
            run_start_mask(query_idx) | run_start_mask(segments)
        )
        probes = query_batch.take(query_idx[run_starts]).append_column(
            "segment", pa.array(segments[run_starts])
        )
        yield probes.append_column(
            "cells", to_list_array(cells, np.diff(run_starts, append=len(cells)))
        )


def _rerank(probes: pa.Table, entries: pa.Table, width: int, count: int) -> pa.Table:
    entries = entries.sort_by("cell")
    candidates = to_matrix(entries, width)
    cells, starts, sizes = np.unique(
        column(entries, "cell"), return_index=True, return_counts=True
    )

    def rerank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        query_vectors, (probed_cells, counts) = to_matrix(
            batch, width
        ), flatten_list_array(batch["cells"])
        query_idx = parent_indices(counts)
        scores = np.full((len(batch), len(entries)), -np.inf)
        for cell, start, end in zip(cells, starts, starts + sizes):
            cell_query_idx = query_idx[probed_cells == cell]
            scores[cell_query_idx, start:end] = (
                query_vectors[cell_query_idx] @ candidates[start:end].T
            )
        return _exact_top_k(
            column(batch, "id"), query_vectors, entries, candidates, scores, count
        )

    return pa.Table.from_batches(
        map(rerank_batch, probes.to_batches(_QUERY_BATCH_SIZE))
    )


def _exact_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    entries: pa.Table,
    candidates: np.ndarray,
    scores: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Return each query's top entries, after exactly rescoring those above or within rounding error of the cutoff."""
    entry_ids = column(entries, "id")
    scores[query_ids[:, None] == entry_ids] = -np.inf
    kth = max(len(entry_ids) - count, 0)
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(candidates).max()
    cutoff = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_idx, entry_idx = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))

    exact_scores = deterministic_dot_products(
        query_vectors, candidates, query_idx, entry_idx
    )
    top_k = np.lexsort([entry_ids[entry_idx], -exact_scores, query_idx])[
        positions_in_runs(np.bincount(query_idx)) < count
    ]
    neighbours = {
        "vec_id": entry_ids[entry_idx[top_k]],
        "cell": column(entries, "cell")[entry_idx[top_k]],
        "score": exact_scores[top_k],
    }
    return pa.record_batch({"query_id": query_ids[query_idx[top_k]], **neighbours})
