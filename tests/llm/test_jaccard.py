"""Test the n-gram Jaccard similarity join against brute-force results."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalake.llm import queries, tables
from pedalake.llm.jaccard import (
    JaccardRule,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from pedalake.llm.signature_tree import similar_sets
from tests.llm.brute_force import components, jaccard_pairs, shingles
from tests.llm.corpus import documents, apply_random_edits, generate_text


def expected_groups(texts: dict) -> set:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    return {
        (doc_id, len(sets[doc_id]), group_id)
        for doc_id, group_id in components(jaccard_pairs(sets), sets).items()
    }


@pytest.fixture(scope="module")
def hard_texts():
    """Return a loose near-duplicate cluster, a long chain, boilerplate, short texts and pairs at the threshold."""
    words = [f"w{i}" for i in range(400)]
    cluster = [
        apply_random_edits(generate_text(1, 120), seed, 1 + seed % 4)
        for seed in range(70)
    ]
    chain = [" ".join(words[start : start + 80]) for start in range(0, 320, 8)]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(seed, 4 + seed % 20)}"
        for seed in range(10, 50)
    ]
    edge_cases = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    edge_cases += ["Hi  THERE", "hi\nthere", "É", "é", "", None]
    return dict(enumerate(cluster + chain + boilerplate + edge_cases + cluster[:5]))


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
)
def test_tree_traversal_matches_brute_force_pairs(sets, threshold_pct):
    tokens = np.array([token for token_set in sets for token in token_set])
    sizes = np.array(list(map(len, sets)))
    left, right, _ = similar_sets(
        tokens, sizes, np.arange(len(sets))[:, None], threshold_pct
    )
    expected = jaccard_pairs(dict(enumerate(sets)), threshold_pct)
    assert sorted(zip(np.minimum(left, right), np.maximum(left, right))) == sorted(
        expected
    )


def test_groups_spanning_many_blocks_match_brute_force(spark, hard_texts):
    groups_df = near_duplicate_groups(
        documents(spark, hard_texts.items()), JaccardRule(block_weight=3000)
    )
    assert {tuple(row[:3]) for row in groups_df.collect()} == expected_groups(
        hard_texts
    )


def test_similar_pairs_returns_all_matches_between_equivalence_classes(
    spark, hard_texts
):
    pairs_df, classes_df = similar_pairs(
        documents(spark, hard_texts.items()), JaccardRule(3, 60, block_weight=20_000)
    )
    sets = {
        class_id: shingles(hard_texts[class_id], 3)
        for _, class_id in classes_df.collect()
    }
    assert all(
        sets[class_id] == shingles(hard_texts[doc_id], 3)
        for doc_id, class_id in classes_df.collect()
    )
    assert sorted(((a, b), jaccard) for a, b, jaccard in pairs_df.collect()) == sorted(
        jaccard_pairs(sets, 60).items()
    )


def test_near_duplicate_documents_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    actual = queries.near_duplicate_documents(spark, data_dir).collect()
    assert {tuple(row[:3]) for row in actual} == expected_groups(
        dict(zip(table["doc_id"], table["text"]))
    )


def test_deduplicates_edge_case_rows_with_broadcast_disabled(
    odd_documents, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert sorted((row.doc_id or 0, row.size) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (-4, 0, 0, 1, 2, 3, 7, 2**62)
    ]


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
