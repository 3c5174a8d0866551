"""Test silver and mart builds for each target, and the daily job's failure recovery."""

import pyarrow.parquet as pq
import pytest

from pedalake.files import SharedPath
from pedalake.models.gold import MARTS
from pedalake.plans.build import (
    CI,
    MODEL_TABLES,
    TEST_REPORT_TABLE,
    BuildFailed,
    build_models,
    get_stored_violations,
)
from pedalake.plans.daily import DailyRefresh
from pedalake.plans.queries import ci_month_build
from pedalake.sources.datasets import AS_OF
from pedalake.sources.zips import read_archive_folder
from tests.builders import (
    LOAD_TIMESTAMPS,
    make_current_row,
    file_path,
    make_legacy_row,
    raw,
    make_sample_archives,
    write_files,
    write_tables,
)
from tests.comparison import assert_same_rows, rows_of, run_sql


def test_gated_build_skips_marts_when_silver_fails(spark, warehouse):
    build_models(
        raw(spark, [make_current_row()]), warehouse, AS_OF, gated=True
    ).raise_on_failure()
    assert (
        rows_of(warehouse.table(TEST_REPORT_TABLE).read(), "passed") == [(True,)] * 40
    )

    invalid_bronze = raw(
        spark, [make_current_row(), make_current_row("R2", member_casual="staff")]
    )
    report = build_models(invalid_bronze, warehouse, AS_OF, gated=True)
    assert [outcome.status for outcome in report.outcomes] == [
        "failed",
        *["skipped"] * 4,
    ]
    with pytest.raises(BuildFailed, match="accepted_values on silver_trips.rider_type"):
        report.raise_on_failure()
    assert rows_of(
        warehouse.table("gold.gold_popular_routes").read(), "trip_count"
    ) == [(1,)]
    violations = get_stored_violations(
        warehouse, "silver_trips", "accepted_values", "rider_type", AS_OF
    )
    assert rows_of(violations, "ride_id") == [("R2",)]


def test_ci_build_writes_one_month_to_isolated_warehouse(spark, warehouse):
    february = {
        "source_file": file_path("202402"),
        "ingestion_timestamp": LOAD_TIMESTAMPS[1],
    }
    other_month_rows = [
        make_current_row("moved", **february),
        make_current_row("faulty", member_casual="staff", **february),
        make_legacy_row(),
    ]
    report = build_models(
        raw(spark, [make_current_row(), make_current_row("moved"), *other_month_rows]),
        warehouse,
        AS_OF,
        CI,
        gated=True,
    )
    expected = zip(
        ["silver_trips", *MARTS],
        ["passed"] * 5,
        [1, 1, 1, 1, 2],
        [12, 9, 7, 4, 8],
        [0] * 5,
    )
    assert rows_of(report.per_model(spark)) == sorted(expected)
    assert warehouse.table_names() == []
    assert set(CI.within(warehouse).table_names()) == {
        *MODEL_TABLES.values(),
        TEST_REPORT_TABLE,
    }


def test_ci_build_matches_gated_build_of_same_rides(spark, folder, tmp_path):
    ride_ids = set(run_sql("silver_ci_slice", folder)["ride_id"].to_pylist())
    rows = [
        row
        for row in pq.read_table(f"{folder}/trips_raw_current.parquet").to_pylist()
        if row["ride_id"] in ride_ids
    ]
    assert_same_rows(
        ci_month_build(spark, folder),
        run_sql("gated_release_build", write_tables(tmp_path, rows)),
    )


def test_daily_refresh_is_idempotent_after_failure_between_append_and_marker(
    warehouse, tmp_path, monkeypatch
):
    archives_df = read_archive_folder(
        warehouse.spark, write_files(tmp_path / "fetched", make_sample_archives())
    )
    create_text = SharedPath.create_text

    def fail_on_marker_write(path: SharedPath, text: str) -> None:
        if path.qualified().endswith("append_legacy.json"):
            raise OSError("planted")
        create_text(path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planted"):
        patch.setattr(SharedPath, "create_text", fail_on_marker_write)
        DailyRefresh(archives_df, warehouse, AS_OF).run()

    restarted_job = DailyRefresh(archives_df, warehouse, AS_OF)
    assert restarted_job.run().failed_tests == []
    assert list(restarted_job.stored_sizes().values()) == [2, 2, 2, 3, 2, 2, 2, 4]

    files_before = set(tmp_path.rglob("*"))
    assert len(DailyRefresh(archives_df, warehouse, AS_OF).run().outcomes) == 5
    assert set(tmp_path.rglob("*")) == files_before
