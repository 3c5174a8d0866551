"""Tests for warehouse tables, their catalog entries and shared scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pedalake.files import SharedPath
from pedalake.session import (
    CHECKPOINT_SETTING,
    materialize_with_metrics,
    require_shared_storage,
    new_scratch_path,
)
from pedalake.sinks.warehouse import Warehouse
from tests.builders import make_df
from tests.comparison import rows_of


def counts(spark, *rows):
    return make_df(spark, rows, "key string, total bigint").coalesce(1)


def test_reader_keeps_its_snapshot_after_table_is_replaced(spark, warehouse):
    table = warehouse.table("gold.counts")
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(counts(spark, ("a", 1)))
    table.replace(snapshot_df.withColumn("total", F.col("total") + 1))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([("a", 1)], [("a", 2)])


def test_failed_write_is_not_committed(spark, warehouse):
    table = warehouse.table("gold.counts")
    table.append(counts(spark, ("a", 1)))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'b' AS key", "if(id = 3, raise_error('planted'), id) AS total"
    )
    with pytest.raises(Exception, match="planted"):
        table.append(failing_df, "second")
    assert (rows_of(table.read()), table.batches()) == ([("a", 1)], set())


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("gold.counts")
    for batch_id, total in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(counts(spark, ("a", total)), batch_id)
    assert rows_of(table.read()) == [("a", 1), ("a", 2)]
    assert rows_of(table.read_last_write()) == [("a", 2)]


def test_only_latest_batch_id_per_stream_is_retained(spark, warehouse):
    table = warehouse.table("gold.counts")
    for batch_id in ("load", "stream#0", "stream#1", "stream#1"):
        table.append(counts(spark, ("a", 1)), batch_id)
    assert (table.batches(), warehouse.table("gold.counts").version()) == (
        {"load", "stream#1"},
        3,
    )


def test_new_column_evolves_schema_without_rewriting_files(spark, warehouse):
    table = warehouse.table("gold.counts")
    original_files = set(table.replace(counts(spark, ("a", 1))).inputFiles())
    table.append(counts(spark, ("b", 2)).withColumn("note", F.lit("new")))
    assert rows_of(table.read()) == [("a", 1, None), ("b", 2, "new")]
    assert original_files < set(table.read().inputFiles())


def test_partition_swap_leaves_other_partitions_unchanged(spark, warehouse):
    table = warehouse.table("gold.counts")
    table.append(counts(spark, ("a", 1), ("b", 2), ("c", 3)), by=F.col("key"))
    original_files = table.read(["a"]).inputFiles()
    for total in (20, 30):
        table.swap(
            table.locations(["b", "c"]),
            counts(spark, ("b", total)),
            "more",
            by=F.col("key"),
        )
    assert (
        rows_of(table.read())
        == rows_of(spark.table("gold.counts"))
        == [("a", 1), ("b", 20)]
    )
    assert table.read(["a"]).inputFiles() == original_files
    table.swap(table.locations(), counts(spark), by=F.col("key"))
    assert rows_of(table.read()) == rows_of(spark.table("gold.counts")) == []


def test_catalog_stays_in_sync_for_paths_with_special_characters(spark, tmp_path):
    table = Warehouse(
        spark, str(tmp_path / "odd [name] {a,b} it's 100%"), "trial_"
    ).table("gold.counts")
    for expected in ([("a", 1)], [("a", 1)] * 2):
        table.append(counts(spark, ("a", 1)))
        assert rows_of(spark.table("trial_gold.counts")) == expected
    table.append(counts(spark, ("b", 2)).withColumn("a note", F.lit("new")))
    assert rows_of(spark.table("trial_gold.counts")) == [
        ("a", 1, None),
        ("a", 1, None),
        ("b", 2, "new"),
    ]


def test_table_not_owned_by_warehouse_is_never_replaced(spark, tmp_path):
    spark.sql("CREATE DATABASE theirs_gold")
    counts(spark, ("theirs", 1)).write.saveAsTable("theirs_gold.counts")
    with pytest.raises(FileExistsError, match="another catalog prefix"):
        Warehouse(spark, str(tmp_path), "theirs_").table("gold.counts").replace(
            counts(spark, ("ours", 2))
        )
    assert rows_of(spark.table("theirs_gold.counts")) == [("theirs", 1)]


def test_reports_are_saved_as_json(warehouse, tmp_path):
    warehouse.report("model", error=1.5)
    assert [
        json.loads(path.read_text()) for path in tmp_path.glob("*/reports/model/*.json")
    ] == [{"error": 1.5}]


def test_text_files_are_never_overwritten(spark, tmp_path):
    marker = SharedPath(spark, str(tmp_path / "marker"))
    marker.create_text("first")
    with pytest.raises(FileExistsError):
        marker.create_text("second")
    assert marker.read_text() == "first"


def test_temp_dir_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").write_text("")
    with SharedPath(spark, str(tmp_path)).temporary_child() as temp_dir:
        Path(temp_dir.removeprefix("file:"), "piece").write_text("")
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_materialize_writes_to_checkpoint_dir_and_returns_metrics(spark):
    df, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in df.inputFiles())


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session, "step")


def test_dir_unreadable_by_executors_is_rejected(spark, tmp_path, monkeypatch):
    require_shared_storage(spark, str(tmp_path))
    monkeypatch.setattr(SharedPath, "create_text", lambda *_: None)
    with pytest.raises(RuntimeError, match="shared storage"):
        require_shared_storage(spark, str(tmp_path))
