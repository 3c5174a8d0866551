"""Proximity graph construction and search for a bounded shard of unit vectors (Subramanya et al., NeurIPS 2019)."""

import numpy as np

from pedalake.llm.arrays import run_start_mask
from pedalake.llm.vectors import squared_distances

_PAIR_BATCH_SIZE = 1 << 14


def robust_edges(
    points: np.ndarray, max_degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``max_degree`` outgoing edges per point and return their source and target arrays.

    Candidates are the nearest neighbours plus points at evenly spaced distance ranks, which provide long-range edges.
    They are selected nearest first. A candidate is pruned if an already selected neighbour is ``alpha`` times closer
    to it than the source is, since a search can reach it through that neighbour.
    """
    distances = squared_distances(points, points)
    np.fill_diagonal(distances, -1)
    nearest_ranks = np.arange(1, min(2 * max_degree + 1, len(points)))
    ranks = np.union1d(
        nearest_ranks, np.arange(1, len(points), 1 + len(points) // max_degree)
    )
    candidates = np.argsort(distances, axis=1)[:, ranks]
    source_distances = np.take_along_axis(distances, candidates, axis=1)

    keep_mask = np.ones(candidates.shape, bool)
    out_degrees = np.zeros(len(points), np.int64)
    for i in range(len(ranks)):
        keep_mask[:, i] &= out_degrees < max_degree
        sources = np.flatnonzero(keep_mask[:, i])
        remaining = slice(i + 1, None)
        neighbour_distances = distances[
            candidates[sources, i, None], candidates[sources, remaining]
        ]
        keep_mask[sources, remaining] &= (
            alpha**2 * neighbour_distances >= source_distances[sources, remaining]
        )
        out_degrees[sources] += 1
    return np.nonzero(keep_mask)[0], candidates[keep_mask]


class ShardGraph:
    """An undirected proximity graph for searching the points of one shard."""

    def __init__(self, points: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self.points = points.astype(np.float32)
        self.medoid = int(np.argmax(points @ points.mean(axis=0)))
        adjacency = np.zeros((len(points), len(points)), bool)
        adjacency[sources, targets] = adjacency[targets, sources] = True
        self.adjacent_bits = np.packbits(adjacency, axis=1)

    def range_search(
        self, queries: np.ndarray, query_nodes: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search all queries as a batch and return the query and point indices of matches at or above ``min_cosine``.

        Each search starts at the medoid and at the query's own node, unless its entry in ``query_nodes`` is -1. It
        greedily expands the most similar candidate until ``beam`` expanded nodes are better. Matches are always
        expanded and don't count against the beam width, so the search can cover a cluster of any size.
        """
        queries = queries.astype(np.float32)
        node_count = len(self.points)
        frontier = np.full((len(queries), node_count), -np.inf, np.float32)
        beam_scores = np.full((len(queries), beam), -np.inf, np.float32)
        query_indices = np.arange(len(queries))
        is_new = np.zeros(frontier.shape, bool)
        is_new[:, self.medoid] = is_new[
            query_indices[query_nodes >= 0], query_nodes[query_nodes >= 0]
        ] = True
        visited_bits = np.packbits(is_new, axis=1)
        active = query_indices
        matches = []

        while len(active):
            rows, nodes = np.divmod(np.flatnonzero(is_new), node_count)
            rows = active[rows]
            cosines = self._cosines(queries, rows, nodes)
            in_range = cosines >= min_cosine
            matches.append((rows[in_range], nodes[in_range]))
            frontier[rows, nodes] = np.where(in_range, -np.inf, cosines)

            best = frontier[active].argmax(axis=1)
            worst = beam_scores[active].argmin(axis=1)
            improves = frontier[active, best] > beam_scores[active, worst]
            improved_rows = active[improves]
            best = best[improves]
            worst = worst[improves]
            beam_scores[improved_rows, worst], frontier[improved_rows, best] = (
                frontier[improved_rows, best],
                -np.inf,
            )

            rows, nodes = np.concatenate([matches[-1], (improved_rows, best)], axis=1)
            row_order = np.argsort(rows, kind="stable")
            starts = np.flatnonzero(run_start_mask(rows[row_order]))
            active = rows[row_order][starts]
            neighbour_bits = np.bitwise_or.reduceat(
                self.adjacent_bits[nodes[row_order]], starts
            )
            is_new = np.unpackbits(
                neighbour_bits & ~visited_bits[active], axis=1, count=node_count
            ).view(bool)
            visited_bits[active] |= neighbour_bits
        return tuple(np.concatenate(matches, axis=1))

    def _cosines(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(rows), np.float32)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            cosines[batch] = np.einsum(
                "ij,ij->i",
                queries.take(rows[batch], 0),
                self.points.take(nodes[batch], 0),
            )
        return cosines
