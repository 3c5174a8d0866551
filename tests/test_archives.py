"""Compare the archive jobs with a pure-Python reference implementation. All archive corruption is synthetic."""

import calendar
import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from pedalake.ingest.archives import (
    PUBLICATION_SCHEDULE,
    SKIPPED_TABLE,
    Publication,
    route_entries,
)
from pedalake.ingest.inventory import unread_files
from pedalake.ingest.member_audit import find_invalid_members
from pedalake.ingest.month_files import land_archives, month_records
from pedalake.models.silver import SILVER_TABLE
from pedalake.plans.daily import DailyRefresh
from pedalake.schemas import CURRENT
from pedalake.sources.datasets import trip_archives
from pedalake.sources.landing import LandingFolder
from pedalake.sources.zips import read_archive_folder
from tests.builders import (
    make_csv_text,
    make_current_row,
    make_df,
    write_files,
    write_tables,
    make_zip,
)
from tests.comparison import assert_same_rows, rows_of, run_sql, running

QUERIES = [
    "daily_refresh_restart",
    "daily_refresh",
    "resolve_month_keys",
    "archive_member_routing",
    "archive_load_ledger",
    "skipped_archive_reasons",
    "combine_month_records",
    "archives_to_landing",
    "stream_archives_to_landing",
]


def parse_month_key(name: str, year: str) -> str | None:
    if re.match(r"[0-9]{6}", name):
        return name[:6]
    number, word = (re.findall(r"^([0-9]{1,2})[-_\s]+([a-zA-Z]+)", name) or [(0, "?")])[
        0
    ]
    month = {month_name: i for i, month_name in enumerate(calendar.month_name)}.get(
        word.title(), int(number)
    )
    return f"{year}{month:02}" if 1 <= month <= 12 else None


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {entry.filename: archive.read(entry) for entry in archive.infolist()}
    except zipfile.BadZipFile:
        return None


def iter_archive_members(name: str, content: bytes):
    period = name.split("-")[0]
    for path, data in (
        (period in PUBLICATION_SCHEDULE.periods and unzip(content)) or {}
    ).items():
        *folders, basename = path.split("/")
        keys = (
            [period]
            if len(period) == 6
            else [parse_month_key(folder, period) for folder in folders[:2]]
        )
        key = next(filter(None, keys), None)
        if key is None and len(folders) < 2 and basename.lower().endswith(".zip"):
            key = parse_month_key(basename, period)
            if key and (inner := unzip(data)) is not None:
                yield from (
                    (f"{path}/{inner_path}", key, inner_data)
                    for inner_path, inner_data in inner.items()
                )
                continue
        yield path, key, data


def classify_member(path: str, key: str | None) -> str:
    rules = {
        "junk": "__MACOSX" in path,
        "no_month": not key,
        "not_csv": not path.endswith(".csv"),
    }
    return next(
        (
            decision
            for decision, matches in (rules | {"hidden": "/." in f"/{path}"}).items()
            if matches
        ),
        "taken",
    )


def parse_csv_records(data: bytes) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO(data.decode("utf-8-sig", "replace"), newline=""))
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    with running(spark, QUERIES, folder) as futures:
        yield futures


@pytest.fixture(scope="module")
def archives(folder):
    return dict(
        rows_of(
            pq.read_table(f"{folder}/trip_archives.parquet"),
            "archive_name",
            "zip_bytes",
        )
    )


@pytest.fixture(scope="module")
def members(archives):
    entries = (
        (name, *member)
        for name, content in archives.items()
        for member in iter_archive_members(name, content)
    )
    return sorted(
        (name, path, key, classify_member(path, key), data)
        for name, path, key, data in entries
        if path[-1] != "/"
    )


@pytest.fixture(scope="module")
def months(members):
    """Map each month to an ordered list of (archive, member, header, data records) for its accepted members."""
    parts_by_month = defaultdict(list)
    for name, path, key, decision, data in members:
        if decision == "taken":
            header, *records = parse_csv_records(data) or [None]
            parts_by_month[key].append(
                (name, path, header, list(filter(None, records)))
            )
    return parts_by_month


def month_path(key: str) -> str:
    return f"{key[:4]}-tripdata/{key}-tripdata/{key}-tripdata.csv"


def merge_csv_parts(pieces) -> tuple[list[str] | None, list[list[str]]]:
    header = next((header for *_, header, _ in pieces if header is not None), None)
    return header, [record for *_, records in pieces for record in records]


def test_month_keys_match_reference(archives, results):
    yearly = [
        (name[:4], unzip(content) or {})
        for name, content in archives.items()
        if re.match(r"\d{4}-", name)
    ]
    names = {
        (year, part)
        for year, entries in yearly
        for path in entries
        for part in path.split("/")
        if part
    }
    assert_same_rows(
        results["resolve_month_keys"].result(),
        [(*name, parse_month_key(*name[::-1])) for name in names],
    )


def test_member_routing_matches_reference(members, results):
    assert_same_rows(
        results["archive_member_routing"].result(),
        [(*member[:4], len(member[4])) for member in members],
    )


def test_ledger_covers_every_period_and_archive(archives, members, results):
    loaded = {name for name, _, _, decision, _ in members if decision == "taken"}
    expected = []
    for period in {name.split("-")[0] for name in archives} | set(
        PUBLICATION_SCHEDULE.periods
    ):
        names = {name for name in archives if name.split("-")[0] == period}
        keys = [
            key
            for name, _, key, decision, _ in members
            if name in names and decision == "taken"
        ]
        states = {
            "unexpected": period not in PUBLICATION_SCHEDULE.periods,
            "missing": not names,
            "skipped": not keys,
        }
        status = next(
            (
                state
                for state, matches in (states | {"partial": names - loaded}).items()
                if matches
            ),
            "loaded",
        )
        expected.append(
            (period, status, len(names), len(names - loaded), len(set(keys)), len(keys))
        )
    assert_same_rows(results["archive_load_ledger"].result(), expected)
    assert (
        dict(rows_of(results["skipped_archive_reasons"].result())).keys()
        == archives.keys() - loaded
    )


def test_records_are_numbered_sequentially_per_month(months, results):
    expected = []
    for key, parts in months.items():
        records_with_source = [
            (name, path, record)
            for name, path, _, records in parts
            for record in records
        ]
        expected += [
            (key, row_number, *record)
            for row_number, record in enumerate(records_with_source, 1)
        ]
    assert_same_rows(results["combine_month_records"].result(), expected)


def test_batch_and_stream_report_the_same_months(months, results):
    expected = []
    for key, parts in months.items():
        header, records = merge_csv_parts(parts)
        expected.append((key, month_path(key), len(parts), header, len(records)))
    assert_same_rows(results["archives_to_landing"].result(), expected)
    assert_same_rows(
        results["stream_archives_to_landing"].result(),
        [month[::2] for month in expected],
    )


def test_daily_refresh_counts_match_reference(months, results, tmp_path):
    files = {}
    for key, parts in months.items():
        (header, records), buffer = merge_csv_parts(parts), io.StringIO()
        csv.writer(buffer).writerows([header, *records] if header else [])
        files[month_path(key)] = buffer.getvalue()
    landing_dir = write_tables(tmp_path / "landed", landing=files)
    legacy, current = (
        run_sql(f"read_{era}_csv", landing_dir).to_pylist()
        for era in ("legacy", "current")
    )
    build_report = run_sql(
        "transform_and_test", write_tables(tmp_path / "loaded", legacy + current)
    )

    def build_expected_summary(num_loads: int) -> list[tuple]:
        bronze = [
            ("trips_raw_legacy", num_loads * len(legacy), None),
            ("trips_raw_current", num_loads * len(current), None),
        ]
        return [
            ("landing", len(files), None),
            *bronze,
            *rows_of(build_report, "model", "row_count", "tests_failed"),
        ]

    assert_same_rows(results["daily_refresh"].result(), build_expected_summary(1))
    sizes = [
        (run, name, size)
        for run in (1, 2)
        for name, size, _ in build_expected_summary(run)
    ]
    assert_same_rows(results["daily_refresh_restart"].result(), sizes)


def test_rerun_with_less_data_fully_overwrites_month_file(spark, warehouse, tmp_path):
    members = [
        ("a.csv", "h\n1"),
        ("b.csv", "other header\n" + "2" * 3_000_000),
        ("c.csv", ""),
        ("d.csv", "h\n3"),
    ]
    for run, (entries, lines) in enumerate(
        [(members, ["h", "1", "2" * 3_000_000, "3"]), (members[2:], ["h", "3"])]
    ):
        archives = read_archive_folder(
            spark,
            write_files(
                tmp_path / f"fetched{run}", {"202401-x.zip": make_zip(*entries)}
            ),
        )
        summary_df = land_archives(archives, warehouse)
        assert rows_of(summary_df) == [
            ("202401", month_path("202401"), len(entries), ["h"], len(lines) - 1)
        ]
        written = {
            path.name: path.read_text().split()
            for path in tmp_path.glob("warehouse/landing/*/*/*")
        }
        assert written == {"202401-tripdata.csv": lines}


def test_decompresses_only_accepted_members_and_writes_one_part_per_task(
    spark, tmp_path
):
    ignored = [
        ("__MACOSX/1_January/._a.csv", "sound"),
        ("1_January/.b.csv", "sound"),
        ("loose.csv", "sound"),
    ]
    corrupt_zip = make_zip(("a.csv", "h\nlost"), ("b.csv", "h\nspoilt")).replace(
        b"spoilt", b"broken"
    )
    accepted = [(f"1_January/{i}.csv", "h\n1") for i in range(30)]
    archive = make_zip(
        *ignored, ("201502-tripdata.zip", corrupt_zip), *accepted
    ).replace(b"sound", b"wrong")
    archives_df = make_df(
        spark, [("2015-x.zip", archive)], "archive_name string, zip_bytes binary"
    )
    routed_df = route_entries(archives_df, f"file:{tmp_path}").dropna(subset="decision")
    decisions = dict(rows_of(routed_df, "member_path", "decision"))
    assert Counter(decisions.values()) == {
        "taken": 30,
        "junk": 1,
        "hidden": 1,
        "no_month": 1,
        "not_csv": 1,
    }
    assert decisions["201502-tripdata.zip"] == "not_csv"
    assert len(list(tmp_path.iterdir())) == 1


def test_archives_split_across_tasks_produce_correct_month_files(
    spark, warehouse, tmp_path, archives, months, monkeypatch
):
    monkeypatch.setattr("pedalake.sources.zips._IN_MEMORY_BYTES", 0)
    archives_df = read_archive_folder(
        spark, write_files(tmp_path / "fetched", archives), bytes_per_task=4_000
    )
    land_archives(archives_df, warehouse)
    written = {
        path.name[:6]: parse_csv_records(path.read_bytes())
        for path in tmp_path.glob("warehouse/landing/*/*/*")
    }
    expected = {key: merge_csv_parts(parts) for key, parts in months.items()}
    assert written == {
        key: [header, *records] if header else []
        for key, (header, records) in expected.items()
    }
    assert not list(tmp_path.glob("warehouse/work/*"))


def test_rerun_overwrites_month_and_skips_archive_with_corrupt_split(
    spark, warehouse, tmp_path
):
    initial_dir = write_files(
        tmp_path / "a", {"202401-x.zip": make_zip(("a.csv", "h\n1"))}
    )
    land_archives(read_archive_folder(spark, initial_dir), warehouse)
    archives = {
        "202401-x 100%.zip": make_zip(("a.csv", "h\n2")),
        "202401-y.zip": make_zip(("a.csv", "h\n3"), ("b.csv", "h\nsound")).replace(
            b"sound", b"wrong"
        ),
        "202402-x.zip": make_zip(("notes.txt", "")),
        "202403-x.zip": b"",
        "203001-x.zip": make_zip(("a.csv", "h\n4")),
    }
    land_archives(
        read_archive_folder(
            spark, write_files(tmp_path / "b", archives), bytes_per_task=100
        ),
        warehouse,
    )
    assert [path.read_text() for path in tmp_path.glob("warehouse/landing/*/*/*")] == [
        "h\n2\n"
    ]
    reasons = {
        name: reason.split(":")[0]
        for name, reason in rows_of(warehouse.table(SKIPPED_TABLE).read())
    }
    corrupt = dict.fromkeys(["202401-y.zip", "202403-x.zip"], "damaged")
    assert reasons == corrupt | {
        "202402-x.zip": "no month data",
        "203001-x.zip": "unexpected period",
    }


def test_corrupt_archives_cause_no_job_failure_or_partial_output(spark):
    # Synthetic corruption: overwrite each byte of a small archive in turn, for every compression method.
    archives = []
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = make_zip(("a.csv", "h\n1\n2\n3"), method=method)
        archives += [
            (f"202401-{method}-{i}.zip", valid_zip[:i] + b"\xff" + valid_zip[i + 1 :])
            for i in range(len(valid_zip))
        ]
    records = month_records(
        make_df(spark, archives, "archive_name string, zip_bytes binary")
    ).toArrow()
    loaded = set(records["archive_name"].to_pylist())
    assert 0 < len(loaded) < len(archives)
    assert rows_of(records, "archive_name", "fields") == sorted(
        (name, [text]) for name in loaded for text in "123"
    )


def test_later_year_archive_loads_to_silver_when_schedule_is_extended(
    spark, warehouse, tmp_path
):
    text = make_csv_text(
        CURRENT.header,
        [
            make_current_row(
                started_at="2027-01-05 08:00:00.0", ended_at="2027-01-05 08:10:00.0"
            )
        ],
    )
    archives_df = read_archive_folder(
        spark,
        write_files(tmp_path / "fetched", {"202701-x.zip": make_zip(("a.csv", text))}),
    )
    job = DailyRefresh(
        archives_df,
        warehouse,
        datetime(2027, 2, 1, tzinfo=UTC),
        Publication(last_month="202701"),
    )
    assert job.run().failed_tests == []
    assert rows_of(warehouse.table(SILVER_TABLE).read(), "source_file") == [
        (month_path("202701"),)
    ]
    unread_df = unread_files(LandingFolder.at(spark, job.landing.root))
    assert rows_of(unread_df, "file_path", "reason") == [
        (month_path("202701"), "no_era")
    ]


def test_finds_invalid_members(spark, odd_dir):
    assert rows_of(
        find_invalid_members(trip_archives(spark, odd_dir)), "member_path", "faults"
    ) == [
        ("201599-tripdata/a.csv", ["impossible_month"]),
        ("202001-tripdata/a.csv", ["other_year", "wrong_header"]),
        ("5_May/empty.csv", ["empty"]),
        ("other.csv", ["wrong_header"]),
        ("wrap/1_January/a.csv", ["empty"]),
    ]
