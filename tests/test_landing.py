"""Tests for folder-based and packed landing sources and their ingestion into bronze."""

from datetime import timedelta

import pytest

from pedalake.ingest.bronze import Bronze, load_all_files, load_new_files
from pedalake.ingest.headers import AUDIT_TABLE, WrongHeaders, publish_audit
from pedalake.ingest.inventory import unread_files
from pedalake.ingest.repair import (
    UNRECOVERABLE_TABLE,
    load_with_quarantine,
    realign_files,
)
from pedalake.schemas import CURRENT, ERAS, LEGACY, LINEAGE_COLUMNS
from pedalake.sources.datasets import AS_OF, landing_files
from pedalake.sources.landing import LandingFolder, PackedLanding
from pedalake.streaming.ingestion import BronzeLoader
from tests.builders import (
    make_csv_text,
    make_current_row,
    file_path,
    make_df,
    make_landing_folder,
    make_legacy_row,
    write_files,
)
from tests.comparison import assert_same_rows, rows_of


def test_folder_and_packed_landing_return_same_rows(spark, odd_dir, tmp_path):
    packed = PackedLanding(landing_files(spark, odd_dir))
    folder = packed.restore(str(tmp_path))
    assert_same_rows(folder.files(), packed.files())
    assert_same_rows(folder.lines(), packed.lines())
    folder_sizes, packed_sizes = (
        set(rows_of(landing.listing(), "file_path", "size_bytes"))
        for landing in (folder, packed)
    )
    assert (
        folder_sizes <= packed_sizes and len(folder_sizes) == folder.csv_files().count()
    )
    for era in ERAS:
        assert_same_rows(folder.records(era), packed.records(era))
    for paths in ([file_path("202403", "100%+[x]"), file_path("201501")], []):
        paths_df = make_df(spark, [(path,) for path in paths], "file_path string")
        assert_same_rows(
            folder.only(paths_df).records(CURRENT),
            packed.only(paths_df).records(CURRENT),
        )


def test_files_outside_the_layout_are_ignored(spark, tmp_path):
    invalid_paths = [
        "a.csv",
        "2024-tripdata/a.csv",
        "2024-tripdata/b/c/a.csv",
        "2024-tripdata/b/a.CSV",
        file_path("201312"),
    ]
    paths = [
        file_path("202401"),
        f"2024-tripdata/{file_path('202402')}",
        file_path("202403") + ".tmp",
        *invalid_paths,
    ]
    paths.append("2024-tripdata/_staged/a.csv")
    text = make_csv_text(CURRENT.header, [make_current_row()])
    landing = make_landing_folder(
        spark, tmp_path / "odd [name] 100%", dict.fromkeys(paths, text)
    )
    assert (
        rows_of(landing.records(CURRENT), "source_file")
        == rows_of(landing.files(), "file_path")
        == [(paths[0],)]
    )
    reasons = [
        "wrong_depth",
        "not_csv",
        "wrong_depth",
        "wrong_depth",
        "wrong_depth",
        "not_csv",
        "no_era",
        "hidden",
    ]
    assert rows_of(unread_files(landing)) == sorted(
        zip(paths[1:], reasons, [len(text)] * 8)
    )


def test_folder_packed_and_streaming_sources_parse_lines_consistently(
    warehouse, tmp_path
):
    header, line = make_csv_text(CURRENT.header, [make_current_row()]).splitlines()
    lines = [
        header,
        line.replace("Ash St", "Ash\rSt"),
        "",
        line.replace("Ash St", '"Oak, N"') + ",more" * 25_000,
        "",
    ]
    files = [(file_path("202401"), "\r\n".join(lines))]
    packed = PackedLanding(
        make_df(warehouse.spark, files, "file_path string, file_text string")
    )
    folder = packed.restore(str(tmp_path / "landing"))
    BronzeLoader(warehouse, CURRENT).follow(folder.record_stream(CURRENT))
    for records_df in (
        packed.records(CURRENT),
        folder.records(CURRENT),
        Bronze(warehouse).read(CURRENT),
    ):
        assert rows_of(records_df, "start_station_name", "member_casual") == [
            ("Ash\rSt", "member"),
            ("Oak, N", "member"),
        ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    text = make_csv_text(
        CURRENT.header, [make_current_row(str(line_no)) for line_no in range(2, 300)]
    )
    landing = LandingFolder.at(
        session, write_files(tmp_path, {file_path("202401"): text})
    )
    assert landing.records(CURRENT).rdd.getNumPartitions() > 5
    assert (
        rows_of(landing.lines(), "line_no", "line_text")
        == list(enumerate(text.splitlines(), 1))[1:]
    )
    assert landing.records(CURRENT).count() == 298


def test_bronze_preserves_csv_column_names_and_appends_each_load(warehouse, tmp_path):
    landing = make_landing_folder(
        warehouse.spark,
        tmp_path,
        {file_path("201501"): make_csv_text(LEGACY.header, [make_legacy_row()])},
    )
    bronze = Bronze(warehouse)
    for day in range(2):
        load_all_files(landing, bronze, AS_OF + timedelta(days=day))
    assert bronze.table(LEGACY).read().columns == [*LEGACY.header, *LINEAGE_COLUMNS]
    expected = [
        make_legacy_row(ingestion_timestamp=f"2026-07-0{day}T00:00:00+00:00")
        for day in (1, 2)
    ]
    assert_same_rows(bronze.read(LEGACY), map(dict.values, expected))
    assert bronze.read(CURRENT).isEmpty()


def test_only_new_files_are_loaded(warehouse, tmp_path):
    old_path = file_path("202401")
    new_path = file_path("202402")
    text = make_csv_text(CURRENT.header, [make_current_row()] * 2)
    bronze = Bronze(warehouse)
    load_new_files(
        make_landing_folder(warehouse.spark, tmp_path, {old_path: text}), bronze, AS_OF
    )
    report_df = load_new_files(
        make_landing_folder(
            warehouse.spark, tmp_path, {old_path: text + "more", new_path: text}
        ),
        bronze,
        AS_OF,
    )
    assert rows_of(report_df) == [
        (old_path, "current", "skipped", 0, 2),
        (new_path, "current", "loaded", 2, 2),
    ]


def test_strict_audit_writes_report_before_raising(warehouse, tmp_path):
    landing = make_landing_folder(
        warehouse.spark,
        tmp_path,
        {file_path("202401"): make_csv_text(CURRENT.header[::-1], [])},
    )
    with pytest.raises(WrongHeaders):
        publish_audit(landing, warehouse, strict=True)
    assert rows_of(warehouse.table(AUDIT_TABLE).read(), "header_ok") == [(False,)]


def test_valid_lines_are_loaded_and_malformed_lines_are_quarantined(
    warehouse, tmp_path
):
    header, line = make_csv_text(
        CURRENT.header, [make_current_row(start_station_name="Ash St, North")]
    ).splitlines()
    files = {
        file_path("202401"): "\r\n".join([header, line, "", "a,b", header, f"{line},"])
    }
    quarantined_df = load_with_quarantine(
        make_landing_folder(warehouse.spark, tmp_path, files), Bronze(warehouse), AS_OF
    )
    expected = [
        (4, "too_few_fields", 2),
        (5, "repeated_header", 13),
        (6, "too_many_fields", 14),
    ]
    assert rows_of(quarantined_df, "line_no", "reason", "field_count") == expected
    assert rows_of(Bronze(warehouse).read(CURRENT), "start_station_name") == [
        ("Ash St, North",)
    ]


def test_files_with_reordered_columns_are_fully_recovered(warehouse, tmp_path):
    row = make_legacy_row()
    files = {
        file_path("201501"): make_csv_text(LEGACY.header[::-1], [row]),
        file_path("201502"): "other,names\n1,2",
    }
    recovered = realign_files(
        make_landing_folder(warehouse.spark, tmp_path, files), warehouse
    )
    assert rows_of(recovered[LEGACY], *LEGACY.columns) == [
        tuple(row[name] for name in LEGACY.columns)
    ]
    assert rows_of(warehouse.table(UNRECOVERABLE_TABLE).read(), "file_path") == [
        (file_path("201502"),)
    ]
