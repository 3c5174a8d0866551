"""Test positive-unlabelled learning: held-out accuracy, label leakage and edge cases."""

import numpy as np
import pytest

from pedalake.llm import queries
from pedalake.llm.tables import read_table
from pedalake.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# Synthetic placeholders for slurs.
INSULTS = ["grobnik", "zarf", "plonkard"]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where 20% of documents are toxic and only 25% of those are labelled positive."""
    texts = [
        generate_text(i, 40) + (f" {INSULTS[i % 3]}!" if i % 5 == 0 else "")
        for i in range(1000)
    ]
    corpus_df = documents(spark, enumerate(texts))
    return fit_toxicity_model(corpus_df, corpus_df.where("doc_id % 20 = 0"), prior=0.2)


def test_detects_unlabelled_toxic_texts_regardless_of_length(spark, model):
    texts = [
        f"{generate_text(-1, 50_000)} ZARF",
        "(grobnik)",
        generate_text(-2, 40),
        generate_text(-3, 50_000),
        "",
        None,
    ]
    scores = dict(model.score(documents(spark, enumerate(texts))).collect())
    assert min(scores[0], scores[1]) > 0.7
    assert max(scores[2], scores[3], scores[4]) < 0.1
    assert scores[4] == scores[5]


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    labels, predictions = np.array(
        scored_df.where("held_out").select("toxic", "predicted").collect()
    ).T
    assert predictions[labels == 1].mean() >= 0.9
    assert labels[predictions == 1].mean() >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    read_table(spark, data_dir, "labels").selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    score_dfs = (
        queries.toxicity_scores(spark, input_dir)
        for input_dir in (data_dir, str(tmp_path))
    )
    baseline_scores, flipped_label_scores = (
        dict(df.select("doc_id", "score").collect()) for df in score_dfs
    )
    assert flipped_label_scores == pytest.approx(baseline_scores)


@pytest.mark.parametrize("positives", ["true", "doc_id = 1", "false"])
def test_fits_and_scores_edge_case_rows(odd_documents, positives):
    scores = (
        fit_toxicity_model(odd_documents, odd_documents.where(positives), prior=0.1)
        .score(odd_documents)
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scores)


def test_empty_input_returns_no_scores(no_documents):
    assert (
        fit_toxicity_model(no_documents, no_documents, prior=0.0)
        .score(no_documents)
        .collect()
        == []
    )
