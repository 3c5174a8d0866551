"""Test that incrementally updated tables match a full rebuild, including after an interrupted run."""

from datetime import date

import pytest

from pedalake.models.conform import conform
from pedalake.models.gold import MARTS
from pedalake.plans.changes import publish_changes
from pedalake.plans.loads import list_loads
from pedalake.plans.mart_refresh import ROUTE_MART, IncrementalMarts
from pedalake.plans.ride_store import RideStore
from pedalake.sources.datasets import raw_trips
from tests.builders import LOAD_TIMESTAMPS, make_current_row, raw
from tests.comparison import assert_same_rows, rows_of, run_sql

VALID_ROW = make_current_row()
INVALID_ROW = make_current_row(start_lat="0", ingestion_timestamp=LOAD_TIMESTAMPS[1])
CORRECTED_ROW = make_current_row(
    end_station_id="C", ingestion_timestamp=LOAD_TIMESTAMPS[2]
)


@pytest.mark.parametrize("broadcast_bytes", [0, RideStore.broadcast_bytes])
def test_only_newer_version_restores_deleted_ride(spark, warehouse, broadcast_bytes):
    ride_store = RideStore(warehouse)
    ride_store.broadcast_bytes = broadcast_bytes
    ride_store.merge(conform(raw(spark, [VALID_ROW, make_current_row(None)])))
    for row, expected in [
        (INVALID_ROW, []),
        (VALID_ROW, []),
        (CORRECTED_ROW, [("R1", "C")]),
    ]:
        ride_store.merge(conform(raw(spark, [row])))
        assert rows_of(ride_store.silver(), "ride_id", "end_station_id") == [
            (None, "B"),
            *expected,
        ]


def test_change_feed_resumes_from_last_processed_load(spark, warehouse):
    publish_changes(raw(spark, [VALID_ROW]), warehouse)
    changes_df = publish_changes(
        raw(spark, [VALID_ROW, INVALID_ROW, CORRECTED_ROW]), warehouse
    )
    expected = [
        (date(2026, 1, 1), "insert", "B"),
        (date(2026, 2, 1), "delete", "B"),
        (date(2026, 3, 1), "insert", "C"),
    ]
    assert rows_of(changes_df, "load_date", "change_type", "end_station_id") == expected


def test_all_marts_recover_from_interrupted_refresh(
    spark, warehouse, odd_dir, tmp_path, monkeypatch
):
    bronze = raw_trips(spark, odd_dir)
    IncrementalMarts(warehouse).apply_loads(
        bronze.where(~list_loads(*bronze)[-1].holds_row())
    )

    def inject_failure(*_) -> None:
        raise OSError("planted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planted"):
        patch.setattr(IncrementalMarts, "_adjust_routes", inject_failure)
        IncrementalMarts(warehouse).apply_loads(bronze)

    monkeypatch.setattr(IncrementalMarts, "_build", inject_failure)
    marts = IncrementalMarts(warehouse)
    marts.apply_loads(bronze)
    for name in MARTS:
        assert_same_rows(marts.mart(name).read(), run_sql(name, odd_dir))

    files_before = set(tmp_path.rglob("*"))
    marts.apply_loads(bronze)
    assert set(tmp_path.rglob("*")) == files_before


def test_load_is_not_double_counted_after_external_mart_rebuild(spark, warehouse):
    marts = IncrementalMarts(warehouse)
    marts.apply_loads(raw(spark, [VALID_ROW]))
    routes_table = marts.mart(ROUTE_MART)
    routes_table.replace(routes_table.read().replace(1, 2, "trip_count"))
    marts.apply_loads(
        raw(
            spark,
            [VALID_ROW, make_current_row("R2", ingestion_timestamp=LOAD_TIMESTAMPS[1])],
        )
    )
    assert rows_of(routes_table.read(), "trip_count") == [(2,)]
