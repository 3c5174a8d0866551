"""Test that silver matches the reference SQL after existing bronze tables are backfilled or compacted."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from pedalake.ingest.bronze import Bronze
from pedalake.models.silver import SILVER_TABLE, build_silver
from pedalake.plans.backfill import compact, replace_republished
from pedalake.plans.ride_store import RideStore
from pedalake.schemas import CURRENT, ERAS
from pedalake.sources.datasets import AS_OF
from pedalake.streaming.rides import SilverUpserter, StationHourCounter
from tests.builders import (
    LOAD_TIMESTAMPS,
    make_csv_text,
    make_current_row,
    file_path,
    make_landing_folder,
    raw,
    write_tables,
)
from tests.comparison import assert_same_rows, rows_of, run_sql, running


@pytest.fixture(scope="module")
def results(spark, folder):
    with running(
        spark, ["append_and_rebuild_silver", "replace_republished_files"], folder
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def stored(folder):
    return [
        row
        for era in ERAS
        for row in pq.read_table(f"{folder}/{era.table_name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def landed(folder):
    return [
        row
        for era in ERAS
        for row in run_sql(f"read_{era.name}_csv", folder).to_pylist()
    ]


def get_silver_trips_by_ride_id(folder: str) -> dict:
    return {row["ride_id"]: row for row in run_sql("silver_trips", folder).to_pylist()}


def test_append_reports_every_changed_ride(folder, results, stored, landed, tmp_path):
    old = get_silver_trips_by_ride_id(folder)
    new = get_silver_trips_by_ride_id(write_tables(tmp_path, stored + landed))
    expected = []
    for ride_id, row in (old | new).items():
        if ride_id in old and ride_id in new:
            changed_cols = {name for name in row if old[ride_id][name] != row[name]}
            change_type = (
                "update"
                if changed_cols - {"source_file", "ingestion_timestamp"}
                else changed_cols and "reload"
            )
        else:
            change_type = "insert" if ride_id in new else "delete"
        if change_type:
            expected.append(
                (
                    ride_id,
                    change_type,
                    row["source_file"],
                    row["started_at"],
                    row["rider_type"],
                )
            )
    assert_same_rows(results["append_and_rebuild_silver"].result(), expected)


def test_republished_files_replace_their_existing_rows(
    folder, results, stored, landed, tmp_path
):
    republished = {row["source_file"] for row in stored} & set(
        run_sql("header_audit", folder)["file_path"].to_pylist()
    )
    backfilled = [row for row in stored if row["source_file"] not in republished]
    backfilled += [row for row in landed if row["source_file"] in republished]
    snapshots = (
        stored,
        backfilled,
        get_silver_trips_by_ride_id(folder).values(),
        get_silver_trips_by_ride_id(write_tables(tmp_path, backfilled)).values(),
    )
    counts = [Counter(row["source_file"] for row in rows) for rows in snapshots]
    expected = [(name, *(count[name] for count in counts)) for name in republished]
    assert expected
    assert_same_rows(results["replace_republished_files"].result(), expected)


def test_backfill_deletes_or_reverts_removed_rides_and_is_idempotent(
    spark, warehouse, tmp_path
):
    january = file_path("202401")
    february = file_path("202402")
    original_rows = [
        make_current_row(ride_id, ingestion_timestamp=LOAD_TIMESTAMPS[1])
        for ride_id in ("kept", "withdrawn", "shared")
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        [*original_rows, make_current_row("shared", source_file=february)],
    )
    bronze = Bronze.adopt(warehouse, tables_dir)
    landing = make_landing_folder(
        spark, tmp_path, {january: make_csv_text(CURRENT.header, original_rows[:1])}
    )
    expected = [("kept", january), ("shared", february)]
    ride_store, snapshots = RideStore(warehouse), []
    ride_store.merge_loads(bronze.raw_trips())
    for _ in range(2):
        replace_republished(landing, bronze, AS_OF)
        snapshots.append(rows_of(bronze.read(CURRENT)))
        assert (
            rows_of(warehouse.table(SILVER_TABLE).read(), "ride_id", "source_file")
            == expected
        )
    assert snapshots[0] == snapshots[1]

    uncommitted_path = f"{bronze.table(CURRENT).location}/data/never-published"
    raw(spark, [make_current_row("unpublished")]).current.write.parquet(
        uncommitted_path
    )
    SilverUpserter(warehouse).follow_bronze()
    assert rows_of(ride_store.silver(), "ride_id", "source_file") == expected
    counter = StationHourCounter(warehouse)
    counter.follow_bronze()
    assert rows_of(counter.counts(), "trip_count") == [(2,)]


def test_compaction_preserves_silver_and_batch_history(spark, warehouse, odd_dir):
    bronze = Bronze.adopt(warehouse, odd_dir)
    bronze.append(CURRENT, raw(spark, []).current, "earlier run")
    assert not compact(bronze).where("rows_after < rows_before").isEmpty()
    assert_same_rows(build_silver(bronze.raw_trips()), run_sql("silver_trips", odd_dir))
    assert compact(bronze).where("rows_after != rows_before").isEmpty()
    assert bronze.table(CURRENT).batches() == {"earlier run"}
