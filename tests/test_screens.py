"""Tests that KeyScreen has no false negatives, regardless of its size limit."""

import pytest

from pedalake.operators.screens import BLOOM_FILTER_BYTES, KeyScreen, key_hash
from tests.builders import make_df


@pytest.mark.parametrize(
    ("max_bytes", "most_candidates"), [(0, 1102), (BLOOM_FILTER_BYTES, 230)]
)
def test_all_duplicates_are_candidates_and_split_preserves_rows(
    spark, max_bytes, most_candidates
):
    duplicate_keys = [None, *map(str, range(100))]
    keys = [*duplicate_keys, *duplicate_keys, *map(str, range(100, 1000))]
    df = make_df(spark, [(key,) for key in keys], "key string")
    key_filter = KeyScreen.of_repeats(df.select(key_hash("key")), max_bytes)
    candidates, non_candidates = (
        [key for (key,) in filter_fn(df, "key").collect()]
        for filter_fn in (key_filter.candidates, key_filter.others)
    )
    assert set(duplicate_keys).isdisjoint(non_candidates)
    assert sorted(candidates + non_candidates, key=str) == sorted(keys, key=str)
    assert len(candidates) <= most_candidates
