"""Test that streaming counts shuffle stored rows once per micro-batch and read their input in small splits."""

from pedalake.models.conform import conform
from pedalake.sources.streams import read_parquet_stream
from pedalake.streaming.rides import StationHourCounter
from tests.builders import make_current_row, raw
from tests.comparison import rows_of
from tests.traffic import shuffled_rows


def test_stored_counts_are_shuffled_once(spark, warehouse):
    job = StationHourCounter(warehouse)
    stations = [f"S{i:02}" for i in range(100)]
    job.absorb(
        conform(
            raw(
                spark,
                [
                    make_current_row(station_id, start_station_id=station_id)
                    for station_id in stations
                ],
            )
        ),
        "counts#0",
    )
    with shuffled_rows("hour_start") as shuffle_row_counts:
        job.absorb(
            conform(raw(spark, [make_current_row(start_station_id="S00")])), "counts#1"
        )
    assert shuffle_row_counts == [1, 101]
    assert rows_of(job.counts(), "start_station_id", "trip_count") == [
        ("S00", 2),
        *((s, 1) for s in stations[1:]),
    ]


def test_stream_uses_small_splits_and_preserves_session_config(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("pedalake.session._SMALL_SPLIT_BYTES", 1_000)
    job = StationHourCounter(warehouse)
    input_dir = warehouse.folder("inbox")
    partition_counts = []
    spark.range(0, 1_000, 1, 1).write.parquet(input_dir)
    monkeypatch.setattr(
        job,
        "absorb",
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
    )
    job.follow(read_parquet_stream(spark, input_dir, "id bigint"))
    assert partition_counts[0] > 1
    assert spark.read.parquet(input_dir).rdd.getNumPartitions() == 1
