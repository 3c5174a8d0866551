"""Tests that a merge writes unique rides once and deduplicates the rest in a single shuffle."""

from pedalake.models.conform import conform
from pedalake.models.silver import build_silver
from pedalake.plans import ride_store
from pedalake.plans.ride_store import RideStore
from tests.builders import LOAD_TIMESTAMPS, make_current_row, raw
from tests.comparison import rows_of
from tests.traffic import shuffled_rows, written_rows

HISTORY = [make_current_row(f"old {i}") for i in range(100)]


def test_large_loads_write_each_new_ride_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr(ride_store, "_SMALL_BATCH_ROWS", 0)
    new_rows = [
        make_current_row(f"new {i:02}", ingestion_timestamp=LOAD_TIMESTAMPS[1])
        for i in range(100)
    ]
    store = RideStore(warehouse)
    bronze = raw(spark, HISTORY + new_rows)
    with written_rows() as row_counts:
        store.merge_loads(bronze)
    assert sum(row_counts) == 200
    assert (
        rows_of(store.silver())
        == rows_of(spark.table("silver.silver_trips"))
        == rows_of(build_silver(bronze))
    )
    assert rows_of(store.changes_since(1), "ride_id", "weight") == [
        (row["ride_id"], 1) for row in new_rows
    ]


def test_merge_compares_duplicates_in_one_shuffle(spark, warehouse):
    updated_rows = [
        row | {"end_station_id": "C", "ingestion_timestamp": LOAD_TIMESTAMPS[1]}
        for row in HISTORY
    ]
    store = RideStore(warehouse)
    store.merge(conform(raw(spark, HISTORY)))
    with shuffled_rows() as row_counts:
        store.merge(conform(raw(spark, updated_rows)))
    assert [count for count in row_counts if count] == [200, 100]
    assert rows_of(store.silver()) == rows_of(build_silver(raw(spark, updated_rows)))


def test_ride_with_multiple_tombstones_can_be_restored_and_updated(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ride_store, "_SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(ride_store, "_MAX_FOLDERS", 2)
    store, rows = RideStore(warehouse), []
    for day, overrides in enumerate(
        [{"start_lat": "0"}, {"end_lat": "0"}, {}, {"end_station_id": "C"}], start=1
    ):
        ride_version = make_current_row(
            ingestion_timestamp=f"2026-01-0{day}T06:00:00+00:00", **overrides
        )
        batch = [
            ride_version,
            make_current_row(f"valid {day}"),
            make_current_row(f"invalid {day}", end_lat="0"),
        ]
        store.merge(conform(raw(spark, batch)))
        rows += batch
    assert rows_of(store.silver()) == rows_of(build_silver(raw(spark, rows)))
    expected = [("R1", "B", -1), ("R1", "C", 1), ("valid 4", "B", 1)]
    assert (
        rows_of(store.changes_since(3), "ride_id", "end_station_id", "weight")
        == expected
    )
