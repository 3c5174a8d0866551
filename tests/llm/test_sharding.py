"""Test shard balancing, contiguous slot assignment and shard output files."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from pedalake.llm import queries
from pedalake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def assert_balanced(rows, shard_count):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    target_size = sum(row.size for row in rows) / shard_count
    max_row_size = max(row.size for row in rows)
    assert sorted(shards) == list(range(shard_count))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            max_row_size, 0.01 * target_size
        )


def test_balanced_shards_query_balances_by_bytes(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    assignments = queries.balanced_shards(spark, data_dir).collect()
    assert_balanced(assignments, 8)
    assert {
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in assignments
    } == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in zip(table["doc_id"], table["text"])
    }


def test_colocates_small_duplicate_groups_and_splits_oversized_group(spark):
    texts = (
        [generate_text(0, 10)] * 300
        + [generate_text(1 + i // 3, 10) for i in range(600)]
        + [generate_text(0, 50)]
    )
    assignments = assign_shards(documents(spark, enumerate(texts)), 16).collect()
    assert_balanced(assignments, 16)
    shards_per_text = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in assignments}
    )
    assert shards_per_text.pop(texts[0]) >= 5
    assert set(shards_per_text.values()) == {1}


def test_writes_all_edge_case_rows_in_slot_order(odd_documents, tmp_path):
    write_shards(odd_documents, str(tmp_path / "shards"), 3)
    written_rows = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += rows
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in written_rows
    ) == Counter(EDGE_CASE_ROWS)
    assert {row["size"] for row in written_rows} == {"mine"}


def test_empty_input_returns_no_shard_assignments(no_documents):
    assert assign_shards(no_documents, 8).collect() == []
