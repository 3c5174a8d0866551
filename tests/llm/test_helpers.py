"""Test word hashing, prefix sums and connected components against pure Python implementations."""

import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalake.llm.components import connected_components
from pedalake.llm.prefix_sums import with_prefix_sums
from pedalake.llm.words import Words
from pedalake.session import create_report_df
from tests.llm.brute_force import components


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00  \n\x0b", max_size=40), max_size=8))
def test_word_hashes_match_iff_words_match_ignoring_ascii_case(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    words = Words.split(pa.array(texts, pa.string()))
    flat_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_prefix_sums_are_contiguous_across_range_partitions_and_ties(spark):
    rows = [(key % 50 if key % 3 else 7, 1 + key % 5) for key in range(600)]
    sums_df, total = with_prefix_sums(
        create_report_df(spark, rows, "key int, amount long"), ["key"], "amount"
    )
    actual = sorted(sums_df.collect(), key=lambda row: row.rows_before)
    assert [row.rows_before for row in actual] == list(range(600))
    assert [row.key for row in actual] == sorted(key for key, _ in rows)
    assert [row.amount_before for row in actual] + [total] == [
        0,
        *accumulate(row.amount for row in actual),
    ]


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, -node) for node in range(1, 100)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    result_df = connected_components(
        create_report_df(spark, edges, "a long, b long").repartition(4), links_per_task
    )
    assert dict(result_df.collect()) == components(
        [edge for edge in edges if edge[0] != edge[1]]
    )
