"""Test source mixing targets, exact quota allocation and the mixed output corpus."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pedalake.llm import queries
from pedalake.llm.mixing import (
    MixRecipe,
    capped_targets,
    mix_sources,
    permute,
    plan_mix,
    shard_block_ranges,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def test_excess_over_cap_is_redistributed():
    assert capped_targets(
        np.array([3.0, 1, 2, 0]), np.array([10, 500, 50, 9]), 120
    ).tolist() == [10, 60, 50, 0]
    assert capped_targets(np.array([1.0, 1]), np.array([4, 0]), 100).tolist() == [4, 0]


def test_shard_block_ranges_preserve_quotas_and_balance_shards():
    quotas = np.array([5000, 0, 3, 1200, 77])
    offsets, counts = map(
        np.array,
        zip(*(shard_block_ranges(quotas, shard, 13, seed=1) for shard in range(13))),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        shard_block_ranges(np.array([400, 600]), 3, 10, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(40, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.4 * 0.6 * 900 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 16, 17, 1000])
def test_blocks_are_permuted(size):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, 5, np.uint64))
    ) == list(range(size))


def test_source_mix_query_is_within_half_a_document_of_each_target(spark, data_dir):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).collect():
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    sources = [by_source[name] for name in sorted(by_source)]
    assert sum(rows[0].target for rows in sources) == pytest.approx(
        1.5 * sum(rows[0].source_size for rows in sources)
    )
    target_per_weight = max(
        rows[0].target / [3, 1, 2][i % 3] for i, rows in enumerate(sources)
    )
    for i, rows in enumerate(sources):
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(
            min(2 * rows[0].source_size, target_per_weight * [3, 1, 2][i % 3])
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_mixed_corpus_matches_plan_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        [(i, generate_text(i, 20), "web" if i % 4 else "books") for i in range(400)],
    )
    recipe = MixRecipe(
        {"web": 1, "books": 1}, volume=0.8, block_words=40, shard_words=800
    )
    planned = plan_mix(docs_df, recipe).selectExpr("doc_id", "inline(copies)").collect()
    mixed = mix_sources(docs_df.repartition(5), recipe).collect()
    assert sorted(
        (row.doc_id, row.epoch, row.shard, row.shard_order) for row in mixed
    ) == sorted(map(tuple, planned))
    assert all(row.text == generate_text(row.doc_id, 20) for row in mixed)
    assert Counter(row.source for row in mixed) == {"web": 160, "books": 160}
    assert Counter(row.shard for row in mixed) == dict.fromkeys(range(8), 40)
    assert len({(row.shard, row.source) for row in mixed}) == 16


def test_plan_includes_every_edge_case_row(odd_documents):
    plan = plan_mix(odd_documents, queries.TRAINING_MIX).collect()
    assert Counter(row.doc_id for row in plan) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert {(row.doc_id, row.taken) for row in plan if row.size == 0} == {
        (1, 0),
        (2, 0),
        (3, 0),
    }
    assert [row.taken for row in plan if row.source is None and row.size] == [60]
    mixed_df = mix_sources(odd_documents, queries.TRAINING_MIX)
    assert mixed_df.where("size = 'mine'").count() == sum(
        len(row.copies) for row in plan
    )


def test_empty_input_returns_empty_mix(no_documents):
    assert mix_sources(no_documents, queries.TRAINING_MIX).collect() == []
