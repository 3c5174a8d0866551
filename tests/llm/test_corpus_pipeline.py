"""Test that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

import corpus_pipeline
from pedalake.session import materialize, create_report_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

# Synthetic address used only for testing.
EMAIL_ADDRESS = "kim.roe@mail.example.org"


def test_stages_filter_deduplicate_redact_mix_and_tokenize(spark, tmp_path):
    clean = [
        (100 + i, generate_text(100 + i, 150), f"source {i % 3}") for i in range(60)
    ]
    noisy = [
        (200 + i, "!! ".join(generate_text(200 + i, 150).upper().split()), "source 0")
        for i in range(8)
    ]
    duplicates = [
        (300, clean[0][1], "source 0"),
        (301, apply_random_edits(clean[1][1], 0, 1), "source 0"),
    ]
    rows = [
        *clean,
        *noisy,
        *duplicates,
        (400, f"{generate_text(400, 150)} {EMAIL_ADDRESS}", "source 0"),
        *EDGE_CASE_ROWS[:8],
    ]
    labels = [(doc_id, 1, 0) for doc_id, *_ in clean[::2]]
    create_report_df(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = input_df = with_conflicting_columns(documents(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }

    assert id_counts["quality"] == Counter(
        [*range(100, 160), 300, 301, 400, None, None, -4, -4, 5]
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == id_counts["quality"] - Counter([300, 301, -4, 5])
    )
    assert not any(
        EMAIL_ADDRESS in row.text or row.n_chars != len(row.text)
        for row in results["personal_data"]
    )
    assert set(results["mixing"]) <= set(results["personal_data"])
    assert set(Counter(results["mixing"]).values()) == {1, 2}
    assert id_counts["tokens"] == id_counts["mixing"]
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) > 0
        for row in results["tokens"]
    )


def test_empty_corpus_returns_no_tokens(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    create_report_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
