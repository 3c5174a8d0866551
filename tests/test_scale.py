"""Tests that query plans scale to large, skewed data and that task retries are safe."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pedalake.ingest.archives import is_accepted, route_entries
from pedalake.ingest.month_files import write_month_files
from pedalake.models import gold
from pedalake.models.conform import conform
from pedalake.models.publish import publish_silver
from pedalake.models.silver import load_silver
from pedalake.operators.joins import join_lookup
from pedalake.plans.ride_store import RideStore
from pedalake.session import materialize
from pedalake.sinks.table import Table
from pedalake.sources import zips
from pedalake.sources.datasets import trip_archives
from pedalake.streaming.events import SlidingNetFlow
from tests.builders import (
    make_current_row,
    make_df,
    raw,
    silver,
    make_trip,
    write_tables,
    make_zip,
)
from tests.comparison import rows_of


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_silver_uses_one_shuffle_with_map_side_deduplication(spark, odd_dir, capsys):
    plan = get_query_plan(load_silver(spark, odd_dir), capsys)
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "Python" not in plan


def test_mart_uses_column_pruning_and_predicate_pushdown(spark, warehouse, capsys):
    plan = get_query_plan(
        gold.member_vs_casual(publish_silver(silver(spark, [make_trip()]), warehouse)),
        capsys,
        "formatted",
    )
    assert "EqualTo(is_complete_trip,true)" in plan
    assert "station" not in plan


def test_non_broadcast_lookup_join_splits_skewed_partition(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1_000)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1_000
    )
    facts_df = session.range(0, 20_000, 1, 8).withColumn(
        "key", F.expr("if(id % 100 = 0, id, 0)")
    )
    joined_df = join_lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def make_monthly_rides() -> list[dict]:
    """Return one ride for each month of 2024, using the month as the ride ID."""
    hour_prefixes = {f"{month:02}": f"2024-{month:02}-05 08" for month in range(1, 13)}
    return [
        make_current_row(
            month, started_at=f"{prefix}:00:00.0", ended_at=f"{prefix}:10:00.0"
        )
        for month, prefix in hour_prefixes.items()
    ]


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the names of the partitions requested from any table."""
    partition_names = set()
    original_read_folders = Table.read_folders

    def read_folders_spy(table, locations):
        partition_names.update(
            location.rpartition("=")[2]
            for location in locations
            if "/part=" in location
        )
        return original_read_folders(table, locations)

    monkeypatch.setattr(Table, "read_folders", read_folders_spy)
    return partition_names


def test_merge_rewrites_only_partitions_with_changed_records(
    spark, warehouse, partitions_read
):
    store = RideStore(warehouse)
    history = make_monthly_rides()
    store.merge(conform(raw(spark, history)))
    locations_before = set(store.table.locations())
    partitions_read.clear()
    store.merge(conform(raw(spark, [history[0] | {"end_station_id": "C"}, history[1]])))
    assert partitions_read == {"202401", "202402"}
    assert [
        location[-6:] for location in locations_before ^ set(store.table.locations())
    ] == ["202401"] * 2
    assert rows_of(store.changes_since(1), "ride_id", "end_station_id", "weight") == [
        ("01", "B", -1),
        ("01", "C", 1),
    ]


def test_single_day_batch_reads_only_its_monthly_state_partition(
    spark, warehouse, partitions_read
):
    job = SlidingNetFlow(warehouse)
    history = make_monthly_rides()
    job.absorb(conform(raw(spark, history)), "flow#0")
    job.absorb(conform(raw(spark, [history[2] | {"ride_id": "new"}])), "flow#1")
    assert partitions_read == {"202403"}


def test_archive_arrow_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    def measure_batch_sizes(batches, pieces, schema):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"size_bytes": batch.nbytes}], schema)

    monkeypatch.setattr(zips, "_unpack", measure_batch_sizes)
    zip_files = {
        f"202401-{i}.zip": make_zip(("a.csv", "h\n" * (1 << 19))) for i in range(16)
    }
    archives_df = trip_archives(
        spark.newSession(), write_tables(tmp_path, archives=zip_files)
    ).coalesce(1)
    batch_sizes = [
        size
        for (size,) in rows_of(
            zips.read_entries(archives_df, F.lit(None), F.isnotnull), "size_bytes"
        )
    ]
    assert sum(batch_sizes) > 16 << 20
    assert max(batch_sizes) < 6 << 20


def test_task_retry_after_extraction_does_not_duplicate_records(
    spark, warehouse, tmp_path
):
    @F.udf("bigint")
    def fail_on_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planted")
        return value

    zip_files = [("202401-x.zip", make_zip(("a.csv", "h\n1"), ("b.csv", "h\n2")))]
    archives_df = make_df(spark, zip_files, "archive_name string, zip_bytes binary")
    entries_df = route_entries(archives_df, warehouse.folder("pieces")).where(
        is_accepted()
    )
    entries_df = materialize(
        entries_df.withColumn("record_count", fail_on_first_attempt("record_count"))
    )
    assert len(list(tmp_path.glob("warehouse/pieces/*"))) == 2
    assert rows_of(
        write_month_files(entries_df, warehouse.folder("landing")), "record_count"
    ) == [(2,)]
    assert [path.read_text() for path in tmp_path.glob("warehouse/landing/*/*/*")] == [
        "h\n1\n2\n"
    ]
