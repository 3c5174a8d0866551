"""Test the CLI end to end, from ingesting zip files to querying the marts."""

import pyarrow.parquet as pq
import pytest

from pedalake.catalog import named_queries
from pedalake.cli import main
from pedalake.schemas import CURRENT
from tests.builders import (
    make_csv_text,
    make_current_row,
    file_path,
    make_sample_archives,
    write_files,
    write_tables,
)
from tests.comparison import rows_of


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root])


@pytest.fixture
def output(run, tmp_path_factory):
    def run_and_read_output(*args: str):
        output_dir = tmp_path_factory.mktemp("output") / "rows"
        assert run(*args, "--output", str(output_dir)) == 0
        return pq.read_table(output_dir)

    return run_and_read_output


def test_daily_run_then_reporting_and_maintenance_commands(
    run, output, tmp_path, capsys
):
    archive_dir = write_files(tmp_path / "fetched", make_sample_archives())
    assert run("daily", "--archives", archive_dir) == run("test") == 0
    assert rows_of(
        output("sql", "SELECT sum(trip_count) AS trips FROM gold.gold_popular_routes")
    ) == [(3,)]
    assert ("202402", "skipped") in rows_of(
        output("ledger", "--archives", archive_dir), "period", "status"
    )
    months = rows_of(output("inventory"), "month_key", "total_bytes")
    assert [month for month, size in months if size] == ["201501", "202401"]

    assert (
        main(["query", "station_dimension", "--data", str(tmp_path / "warehouse")]) == 0
    )
    assert "Ash St" in capsys.readouterr().out
    assert rows_of(output("sql", "SELECT station_id FROM gold.stations")) == [
        ("1",),
        ("2",),
        ("A",),
        ("B",),
    ]

    assert run("follow-bronze", "silver_upsert") == 0
    assert rows_of(
        output("sql", "SELECT count(*) AS rides FROM silver.silver_trips")
    ) == [(3,)]

    assert run("compact") == 0


def test_loaded_rides_are_visible_to_all_readers_after_build_or_refresh(
    run, spark, warehouse, tmp_path
):
    for day, command in enumerate(["build", "refresh", "refresh", "build"], start=1):
        text = make_csv_text(CURRENT.header, [make_current_row(f"R{day}")])
        landing_dir = write_files(
            tmp_path / "landing", {file_path("202401", str(day)): text}
        )
        assert (
            run("load", "--landing", landing_dir, "--run-time", f"2026-07-0{day}")
            == run(command)
            == 0
        )
        for routes_df in (
            spark.table("gold.gold_popular_routes"),
            named_queries()["top_routes"](spark, warehouse.root),
        ):
            assert rows_of(routes_df, "trip_count") == [(day,)]


def test_mart_views_reflect_silver_and_are_not_materialized(
    run, output, warehouse, tmp_path
):
    assert (
        run(
            "build",
            "--source",
            write_tables(tmp_path / "tables", [make_current_row()]),
            "--views",
        )
        == run("test")
        == 0
    )
    assert rows_of(
        output("sql", "SELECT trip_count FROM gold.gold_popular_routes")
    ) == [(1,)]
    assert warehouse.table_names() == ["reports.data_tests", "silver.silver_trips"]


def test_incremental_refresh_runs_data_tests(run, output, warehouse, tmp_path):
    text = make_csv_text(
        CURRENT.header,
        [make_current_row(), make_current_row("R2", member_casual="staff")],
    )
    landing_dir = write_files(tmp_path / "landing", {file_path("202401"): text})
    assert run("follow-landing", "current", "--landing", landing_dir) == 0
    assert run("refresh") == 1
    failed_df = warehouse.table("reports.data_tests").read().where("NOT passed")
    assert rows_of(failed_df, "model", "failures") == [
        ("gold_member_vs_casual", 1),
        ("silver_trips", 1),
    ]
    violations = output("violations", "silver_trips", "accepted_values", "rider_type")
    assert rows_of(violations, "ride_id") == [("R2",)]
    assert (
        run("test", "--target", "dev")
        == run("violations", "silver_trips", "no such test", "rider_type")
        == 2
    )


def test_failed_data_test_sets_the_exit_status(run, output, tmp_path):
    source_dir = write_tables(
        tmp_path / "tables", [make_current_row(member_casual="staff")]
    )
    assert run("build", "--source", source_dir, "--target", "dev", "--gated") == 1
    violations = output(
        "violations", "silver_trips", "accepted_values", "rider_type", "--target", "dev"
    )
    assert rows_of(violations, "rider_type") == [("staff",)]


def test_strict_load_ingests_nothing_on_header_mismatch(run, warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {
            file_path("202401"): make_csv_text(
                CURRENT.header[::-1], [make_current_row()]
            )
        },
    )
    assert run("load", "--landing", landing_dir, "--strict-headers") == 1
    assert warehouse.table_names() == ["reports.header_audit", "reports.unread_files"]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(named_queries())
