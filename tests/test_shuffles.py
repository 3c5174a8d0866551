"""Jobs shuffle full trip rows only when a ride has multiple records to deduplicate or compare."""

from pedalake.models.conform import conform
from pedalake.models.silver import build_silver
from pedalake.plans import ride_store
from pedalake.plans.queries import (
    append_and_rebuild_silver,
    catalog_publish,
    gold_incremental_refresh,
)
from pedalake.plans.ride_store import RideStore
from pedalake.quality.queries import unfiltered_test_failures
from pedalake.schemas import CURRENT
from pedalake.streaming.rides import SilverUpserter, StationHourCounter
from tests.builders import (
    LOAD_TIMESTAMPS,
    make_csv_text,
    make_current_row,
    file_path,
    raw,
    write_tables,
)
from tests.comparison import rows_of
from tests.traffic import shuffled_rows, without_automatic_broadcasts

HISTORY = [make_current_row(f"old {i}") for i in range(200)]
CORRECTION = HISTORY[0] | {
    "start_station_id": "C",
    "ingestion_timestamp": LOAD_TIMESTAMPS[1],
}
NEXT_LOAD = [
    CORRECTION,
    *(
        make_current_row(f"new {i}", ingestion_timestamp=LOAD_TIMESTAMPS[1])
        for i in range(200)
    ),
]
SMALL_ROW_COUNT = 20


def test_upsert_shuffles_only_duplicate_rides(spark, warehouse, monkeypatch):
    monkeypatch.setattr(ride_store, "_SMALL_BATCH_ROWS", 0)
    job = SilverUpserter(warehouse)
    first_load = [
        *HISTORY,
        make_current_row(None),
        make_current_row(None, end_station_id="C"),
    ]
    with shuffled_rows() as shuffle_counts:
        for batch_id, rows in enumerate([first_load, NEXT_LOAD]):
            job.absorb(conform(raw(spark, rows)), f"upsert#{batch_id}")
    assert 0 < sum(shuffle_counts) < SMALL_ROW_COUNT
    assert rows_of(job.rides.silver()) == rows_of(
        build_silver(raw(spark, first_load + NEXT_LOAD))
    )


def test_month_partition_is_compacted_when_folder_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ride_store, "_MAX_FOLDERS", 2)
    store, folder_counts = RideStore(warehouse), []
    for rows in ([HISTORY[0]], [HISTORY[1]], [HISTORY[1], HISTORY[2]]):
        store.merge(conform(raw(spark, rows)))
        folder_counts.append(len(store.table.locations()))
    assert folder_counts == [1, 2, 1]
    assert rows_of(store.silver(), "ride_id") == [("old 0",), ("old 1",), ("old 2",)]


def test_load_too_large_to_broadcast_does_not_shuffle_existing_partition(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ride_store, "_SMALL_BATCH_ROWS", 0)
    store = RideStore(warehouse)
    bronze_df = raw(spark, HISTORY + NEXT_LOAD)
    store.broadcast_bytes = 0
    with shuffled_rows() as shuffle_counts:
        store.merge_loads(bronze_df)
    assert 0 < sum(shuffle_counts) < SMALL_ROW_COUNT
    assert rows_of(store.silver()) == rows_of(build_silver(bronze_df))


def test_streaming_counts_shuffle_only_corrected_rides(spark, warehouse, monkeypatch):
    monkeypatch.setattr(ride_store, "_SMALL_BATCH_ROWS", 0)
    job = StationHourCounter(warehouse)
    with shuffled_rows() as shuffle_counts:
        for batch_id, rows in enumerate([HISTORY, NEXT_LOAD]):
            job.absorb(conform(raw(spark, rows)), f"counts#{batch_id}")
    assert 0 < sum(shuffle_counts) < SMALL_ROW_COUNT
    assert rows_of(job.counts(), "start_station_id", "trip_count") == [
        ("A", 399),
        ("C", 1),
    ]


def test_rebuild_and_diff_shuffle_only_reloaded_rides(spark, tmp_path):
    landing_csv = make_csv_text(
        CURRENT.header,
        [
            CORRECTION,
            HISTORY[1],
            HISTORY[2] | {"end_lat": "0"},
            make_current_row("new"),
        ],
    )
    tables_dir = write_tables(tmp_path, HISTORY, {file_path("202401"): landing_csv})
    with shuffled_rows() as shuffle_counts:
        append_and_rebuild_silver(
            without_automatic_broadcasts(spark), tables_dir
        ).write.parquet(f"{tables_dir}/changed")
    assert 0 < sum(shuffle_counts) < SMALL_ROW_COUNT
    expected = [
        ("new", "insert"),
        ("old 0", "update"),
        ("old 1", "reload"),
        ("old 2", "delete"),
    ]
    assert (
        rows_of(spark.read.parquet(f"{tables_dir}/changed"), "ride_id", "change_type")
        == expected
    )


def test_publish_shuffles_only_duplicate_rides(spark, tmp_path):
    landing_csv = make_csv_text(
        CURRENT.header,
        [CORRECTION, make_current_row("new"), make_current_row("broken", end_lat="0")],
    )
    with shuffled_rows() as shuffle_counts:
        result_df = catalog_publish(
            spark, write_tables(tmp_path, HISTORY, {file_path("202401"): landing_csv})
        )
    assert 0 < sum(shuffle_counts) < SMALL_ROW_COUNT
    assert rows_of(result_df.where("layer = 'silver'"), "stage", "row_count") == [
        (1, 200),
        (2, 201),
    ]


def test_rows_passing_all_quality_checks_are_not_shuffled(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        [
            *HISTORY,
            CORRECTION,
            make_current_row(None),
            make_current_row(member_casual="staff"),
        ],
    )
    with shuffled_rows() as shuffle_counts:
        failures_df = unfiltered_test_failures(
            without_automatic_broadcasts(spark), tables_dir
        )
    assert 0 < sum(shuffle_counts) < SMALL_ROW_COUNT
    assert rows_of(failures_df, "test_name", "failing_rows") == [
        ("accepted_values", 1),
        ("not_null", 1),
        ("unique", 2),
    ]


def test_mart_refresh_shuffles_full_rows_only_for_corrected_rides(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ride_store, "_SMALL_BATCH_ROWS", 0)
    with shuffled_rows() as shuffle_counts:
        routes_df = gold_incremental_refresh(
            spark, write_tables(tmp_path, HISTORY + NEXT_LOAD)
        )
    assert 0 < sum(shuffle_counts) < SMALL_ROW_COUNT
    assert rows_of(routes_df, "start_station_id", "trip_count") == [
        ("A", 399),
        ("C", 1),
    ]
