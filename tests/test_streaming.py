"""Streaming jobs neither lose nor duplicate data when rows arrive late or a micro-batch is replayed."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from pedalake.ingest.bronze import Bronze
from pedalake.models.conform import conform_current, conform_legacy
from pedalake.schemas import CURRENT, LEGACY
from pedalake.sources.streams import read_parquet_stream
from pedalake.sources.zips import read_archive_stream
from pedalake.streaming.events import BikeSessions, SlidingNetFlow
from pedalake.streaming.ingestion import ArchiveIngestor, BronzeLoader
from pedalake.streaming.lateness import LateRowRouter
from pedalake.streaming.rides import SilverUpserter, StationHourCounter
from tests.builders import (
    LOAD_TIMESTAMPS,
    make_csv_text,
    make_current_row,
    file_path,
    make_df,
    make_landing_folder,
    make_legacy_row,
    write_files,
    make_zip,
)
from tests.comparison import rows_of


def run_with_failure_and_restart(job, stream_df) -> None:
    """Fail after a micro-batch is applied but before Spark commits it to the checkpoint, then restart."""
    process_batch = job.absorb

    def process_batch_then_fail(batch_df, batch_id: str) -> None:
        process_batch(batch_df, batch_id)
        raise OSError("planted")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planted"
    ):
        patch.setattr(job, "absorb", process_batch_then_fail)
        job.follow(stream_df)
    job.follow(stream_df)


def process_batches_with_restart(
    job, first_batch: list[dict], second_batch: list[dict]
) -> None:
    """Stream two batches of raw rows through the job, forcing a failure and restart during the second."""
    era, conform = (
        (LEGACY, conform_legacy)
        if "bikeid" in first_batch[0]
        else (CURRENT, conform_current)
    )
    spark = job.warehouse.spark
    input_dir = job.warehouse.folder("inbox")
    make_df(spark, first_batch, era.raw_schema).write.parquet(input_dir)
    stream_df = conform(read_parquet_stream(spark, input_dir, era.raw_schema))
    job.follow(stream_df)
    make_df(spark, second_batch, era.raw_schema).write.mode("append").parquet(input_dir)
    run_with_failure_and_restart(job, stream_df)


def test_upsert_ignores_late_arriving_stale_records(warehouse):
    job = SilverUpserter(warehouse)
    newer_rows = [
        make_current_row("withdrawn", start_lat="0"),
        make_current_row("mended", end_station_id="C"),
    ]
    older_rows = [
        make_current_row(ride_id) for ride_id in ("withdrawn", "mended", "new")
    ]
    process_batches_with_restart(
        job,
        [row | {"ingestion_timestamp": LOAD_TIMESTAMPS[1]} for row in newer_rows],
        older_rows,
    )
    assert rows_of(job.rides.silver(), "ride_id", "end_station_id") == [
        ("mended", "C"),
        ("new", "B"),
    ]


def test_correction_regroups_ride_and_drops_empty_group(warehouse):
    job = StationHourCounter(warehouse)
    corrections = [
        make_current_row("moved", start_station_id="C", member_casual="casual"),
        make_current_row("gone", end_lat="0"),
    ]
    second_batch = [
        row | {"ingestion_timestamp": LOAD_TIMESTAMPS[1]} for row in corrections
    ]
    process_batches_with_restart(
        job, [make_current_row("moved"), make_current_row("gone")], second_batch
    )
    assert rows_of(job.counts()) == [("C", datetime(2024, 1, 5, 8), 1, 0, 1)]


def test_each_event_is_counted_once_per_sliding_window(warehouse):
    job = SlidingNetFlow(warehouse)
    process_batches_with_restart(
        job,
        [make_current_row()] * 2,
        [
            make_current_row(end_station_id="A"),
            make_current_row("R2"),
            make_current_row(None),
        ],
    )
    window_starts = [datetime(2024, 1, 5, 7, 30), datetime(2024, 1, 5, 8)]
    expected = [("A", start, 2, 1, 1) for start in window_starts] + [
        ("B", start, 0, 2, -2) for start in window_starts
    ]
    assert rows_of(job.windows()) == expected


def test_late_checkout_merges_two_sessions(warehouse):
    def make_checkouts(*times: str) -> list[dict]:
        return [make_legacy_row(starttime=f"2015-01-05 {time}") for time in times]

    job = BikeSessions(warehouse)
    process_batches_with_restart(
        job,
        make_checkouts("08:00:00", "10:00:00", "11:00:01"),
        make_checkouts("09:00:00", "10:00:00"),
    )
    merged_start, merged_end, last_checkout = (
        datetime(2015, 1, 5, *time) for time in [(8,), (10,), (11, 0, 1)]
    )
    assert rows_of(job.sessions.read()) == [
        ("7", merged_start, merged_end, 3),
        ("7", last_checkout, last_checkout, 1),
    ]


def test_watermark_survives_restart_and_ignores_invalid_event_times(warehouse):
    def make_batch(load_timestamp: str, *start_times: str) -> list[dict]:
        return [
            make_current_row(
                started_at=f"{time}:00.0", ingestion_timestamp=load_timestamp
            )
            for time in start_times
        ]

    job = LateRowRouter(warehouse)
    first_batch = make_batch(LOAD_TIMESTAMPS[0], "2025-12-31 08:00", "2088-01-01 08:00")
    process_batches_with_restart(
        job,
        first_batch,
        make_batch(LOAD_TIMESTAMPS[1], "2025-12-01 08:00", "2025-12-01 07:59", "soon"),
    )
    expected = [
        (datetime(2026, 1, 1, 6), None, 1, 0, 1),
        (datetime(2026, 2, 1, 6), datetime(2025, 12, 1, 8), 1, 1, 1),
    ]
    assert rows_of(job.summary()) == expected


def test_late_archive_is_merged_in_order_without_rewriting_other_months(
    warehouse, tmp_path
):
    def list_month_files() -> list:
        return sorted(tmp_path.glob("warehouse/landing/*/*/*"))

    job = ArchiveIngestor(warehouse)
    input_dir = tmp_path / "fetched"
    write_files(
        input_dir,
        {
            "202401-b.zip": make_zip(("a.csv", "h\n2")),
            "202402-a.zip": make_zip(("a.csv", "h\n3")),
        },
    )
    job.follow(read_archive_stream(warehouse.spark, str(input_dir)))
    february_mtime = list_month_files()[1].stat().st_mtime_ns
    write_files(
        input_dir,
        {"202401-a.zip": make_zip(("a.csv", "h\n1")), "202403-a.zip": b"not a zip"},
    )
    run_with_failure_and_restart(
        job, read_archive_stream(warehouse.spark, str(input_dir))
    )
    assert [path.read_text() for path in list_month_files()] == ["h\n1\n2\n", "h\n3\n"]
    assert list_month_files()[1].stat().st_mtime_ns == february_mtime
    assert rows_of(job.months(), "month_key", "record_count") == [
        ("202401", 2),
        ("202402", 1),
    ]
    assert rows_of(job.skipped(), "archive_name") == [("202403-a.zip",)]


def test_each_landing_file_is_loaded_once(warehouse, tmp_path):
    job = BronzeLoader(warehouse, CURRENT)
    csv_text = make_csv_text(CURRENT.header, [make_current_row()])
    on_time_path = file_path("202401")
    late_path = file_path("202001")
    job.follow(
        make_landing_folder(
            warehouse.spark, tmp_path, {on_time_path: csv_text}
        ).record_stream(CURRENT)
    )
    run_with_failure_and_restart(
        job,
        make_landing_folder(
            warehouse.spark, tmp_path, {late_path: csv_text}
        ).record_stream(CURRENT),
    )
    assert rows_of(Bronze(warehouse).read(CURRENT), "source_file") == [
        (late_path,),
        (on_time_path,),
    ]
