"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from pedalake.llm import embedding_dedup, queries
from pedalake.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from pedalake.llm.multi_index import (
    SearchSettings,
    cells_by_distance,
    nearest_neighbours,
)
from pedalake.llm.tables import read_table
from pedalake.session import create_report_df
from tests.llm.brute_force import components

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def embeddings(spark, rows):
    df = create_report_df(
        spark, list(rows), "vec_id long, embedding array<double>, label int"
    )
    return df.selectExpr(
        "*", "'mine' AS id", "'mine' AS vector", "'mine' AS shard"
    ).repartition(3)


def collect_neighbours(rows) -> dict:
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def assert_recall(neighbours_by_query: dict, vectors: np.ndarray, count: int) -> None:
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:count]
        ids = [vec_id for vec_id, _ in neighbours]
        assert neighbours == sorted(
            zip(ids, scores[ids]), key=lambda pair: (-pair[1], pair[0])
        )
        assert len(set(ids) - {query_id}) == count
        hits += len(set(ids) & set(expected_ids))
    assert hits >= 0.9 * count * len(neighbours_by_query)


def test_edges_and_groups_match_brute_force_across_shards(spark):
    """Cover pairs above and below the threshold, a cluster far larger than a shard, a chain, and exact and scaled copies."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 32))
    pairs = base[:200] + rng.normal(size=(200, 32)) * rng.uniform(0.05, 0.3, (200, 1))
    cluster = base[0] + 0.08 * rng.normal(size=(250, 32))
    chain = [
        np.cos(angle) * base[300] + np.sin(angle) * base[301]
        for angle in np.arange(0, 1.5, 0.1)
    ]
    vectors = np.concatenate(
        [base, pairs, cluster, chain, [base[5]] * 30, [3 * base[6]], base[7:9]]
    )
    labels = np.array([0] * (len(vectors) - 2) + [1, 1])

    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalised @ normalised.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalised), dtype=bool)
    )
    component_ids = components(np.argwhere(adjacency).tolist(), range(len(normalised)))
    expected_groups = np.array(
        [component_ids[vec_id] for vec_id in range(len(normalised))]
    )

    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    rows = near_duplicate_vectors(df, 0.98, GraphSettings(shard_size=150)).collect()
    ids, n_links, actual_groups, is_kept, recall = map(np.array, zip(*sorted(rows)))
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        expected_groups[actual_groups] == expected_groups
    ).all()
    assert (
        n_links.sum() >= 0.98 * adjacency.sum()
        and (actual_groups == expected_groups).mean() >= 0.99
    )
    assert (is_kept == (actual_groups == ids)).all() and recall[0] >= 0.95


def test_search_is_retried_when_a_rare_edge_is_missed(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(60, 32))
    vectors[41] = vectors[40] + 0.01
    original_search = embedding_dedup.apply_in_slices
    attempts = []

    def return_empty_on_first_call(*args):
        attempts.append(original_search(*args))
        return attempts[-1].limit(0) if len(attempts) == 1 else attempts[-1]

    monkeypatch.setattr(embedding_dedup, "apply_in_slices", return_empty_on_first_call)
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    rows = (
        near_duplicate_vectors(df, 0.98, GraphSettings(audit_sample=15))
        .where("n_links > 0")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(40, 1, 40, True, 1.0), (41, 1, 40, False, 1.0)]


def test_recall_is_null_without_edges_to_audit(spark):
    result_df = near_duplicate_vectors(
        embeddings(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)])
    )
    assert dict(result_df.dtypes)["audit_recall"] == "double"
    assert [row.audit_recall for row in result_df.collect()] == [None, None]


def test_invalid_vectors_have_no_matches(spark):
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (-32, [2e-200, 4.1e-200], 1),
    ]
    actual = [
        tuple(row[:3])
        for row in near_duplicate_vectors(embeddings(spark, rows)).collect()
    ]
    singletons = [(vec_id, 0, vec_id) for vec_id in [*range(12), 20, 21, 22]]
    assert sorted(actual) == [(-32, 2, -32), *singletons, (30, 2, -32), (31, 2, -32)]


def test_cells_by_distance_yields_all_cells_sorted_by_summed_distance():
    dists_a = np.random.default_rng(0).normal(size=7)
    dists_b = np.random.default_rng(1).normal(size=5)
    assert (
        list(cells_by_distance(dists_a, dists_b))
        == np.argsort(np.add.outer(dists_a, dists_b).ravel()).tolist()
    )


def test_embedding_neighbours_query_meets_recall_target(spark, large_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, large_dir, "embeddings").collect())
        ]
    )
    neighbours_by_query = collect_neighbours(
        queries.embedding_neighbours(spark, large_dir).collect()
    )
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    assert_recall(neighbours_by_query, vectors, 20)


def test_recall_generalises_beyond_audit_sample_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12, 15))[rng.integers(12, size=3000)] + 0.4 * rng.normal(
        size=(3000, 15)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = 2 * vectors[0]
    df = embeddings(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    )
    settings = SearchSettings(audit_queries=80, segment_rows=200)
    neighbours_df = nearest_neighbours(df, df.where("vec_id % 7 = 0"), 10, settings)
    assert_recall(collect_neighbours(neighbours_df.collect()), vectors, 10)


def test_search_excludes_invalid_vectors(spark):
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_EMBEDDINGS)] + [
        (None, [9.0, 9.0], 1)
    ]
    df = embeddings(
        spark,
        rows
        + [
            (10, [1.0, 1.0], 1),
            (10, [1.0, 1.0], 1),
            (12, [2.0], None),
            (11, [0.0, 2.0], 2),
        ],
    )
    assert collect_neighbours(nearest_neighbours(df, df, 20).collect()) == {
        10: [(11, 2.0), (12, 2.0)],
        11: [(10, 2.0), (12, 0.0)],
        12: [(10, 2.0), (11, 0.0)],
    }
    assert nearest_neighbours(df, df.limit(0), 20).collect() == []


@pytest.mark.parametrize(
    "operator", [near_duplicate_vectors, lambda df: nearest_neighbours(df, df, 5)]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(embeddings(spark, [])).collect() == []
