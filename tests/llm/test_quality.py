"""Test importance resampling: held-out accuracy, sampling distribution and edge cases."""

import numpy as np
import pytest

from pedalake.llm import queries
from pedalake.llm.quality import fit_log_ratios, filter_sampled, resample
from pedalake.llm.tables import read_table
from tests.llm.corpus import documents


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, data_dir):
    corpus_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    sample_df = queries.sample_like_good_labels(
        corpus_df, labels_df.where("doc_id % 3 != 0")
    )
    held_out_df = sample_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).selectExpr("quality", "int(kept) AS kept")
    retention_rates = dict(held_out_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] >= 0.99
    assert retention_rates[0] <= 0.05


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    corpus_df = documents(
        spark,
        [(doc_id, "alpha" if doc_id % 2 else "omega") for doc_id in range(20_000)],
    )
    log_ratios = fit_log_ratios(
        corpus_df, corpus_df.where("doc_id % 2 = 1 OR doc_id % 6 = 0")
    )
    sample = resample(corpus_df, log_ratios, count=1000).where("kept").collect()
    weights = {row.doc_id % 2: np.exp(row.log_weight) for row in sample}
    assert sorted(row.sample_rank for row in sample) == list(range(1, 1001))
    assert weights[1] / weights[0] == pytest.approx(3, rel=0.02)
    assert np.mean([row.doc_id % 2 for row in sample]) == pytest.approx(0.75, abs=0.04)


def test_empty_target_set_drops_only_blank_texts(odd_documents):
    sample_df = resample(
        odd_documents, fit_log_ratios(odd_documents, odd_documents.limit(0))
    )
    filtered_df = filter_sampled(odd_documents, sample_df)
    assert filtered_df.columns == odd_documents.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        -4,
        -4,
        0,
        0,
        5,
        7,
        2**62,
    ]


def test_empty_input_returns_empty_sample(no_documents):
    assert (
        resample(no_documents, fit_log_ratios(no_documents, no_documents)).collect()
        == []
    )
