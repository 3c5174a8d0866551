"""Build small input tables covering a wide range of data quality issues. All defects are synthetic."""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

from pedalake.schemas import CURRENT, LEGACY
from tests.builders import (
    LOAD_TIMESTAMPS,
    make_csv_text,
    make_current_row,
    file_path,
    make_legacy_row,
    write_tables,
    make_zip,
)

_TIMES = [
    None,
    "",
    "soon",
    "2023-02-30 10:00:00.000",
    "2088-01-01 00:00:00.000",
    "2001-01-01 00:00:00.0",
    "10:00",
]
_CURRENT_TIMES = [
    *_TIMES,
    "2024-01-05 08:00:00",
    "2024-01-05T08:00:00.5",
    "2024-01-05 08:00:00.123456",
]
_LEGACY_TIMES = [
    *_TIMES,
    "1/1/2015 0:01:05",
    "2/30/2015 10:00",
    " 2015-01-05 08:00:00",
    "13/1/2015 10:00",
]
_NAMES = [
    None,
    "",
    "ASH ST",
    "Ash  St",
    "Café, Süd",
    "x" * 3000,
    "\U0001f6b2 Dock",
    "\uff21 Dock",
]
_IDS = [None, "NULL", "", "8215.1", "8215.10"]
_LATITUDES = [
    None,
    "0",
    "45.5",
    "40.4",
    "41.0",
    " 40.7 ",
    "40,7",
    "n/a",
    "NaN",
    "1e400",
    "-74.0",
]

_CURRENT_EDGE_CASES = {
    "ride_id": [None, "", "HOT"],
    "rideable_type": [None, "electric_bike"],
    "started_at": _CURRENT_TIMES,
    "ended_at": _CURRENT_TIMES,
    "start_station_name": _NAMES,
    "end_station_name": _NAMES,
    "start_station_id": _IDS,
    "end_station_id": [None, None, None, *_IDS],
    "start_lat": _LATITUDES,
    "end_lat": _LATITUDES,
    "member_casual": [None, "Member", "casual ", "staff"],
    "ingestion_timestamp": ["last week", "2026-02-01T23:30:00-05:00"],
}
_LEGACY_EDGE_CASES = {
    "tripduration": [
        None,
        "512.0",
        "1,204",
        "4294967295",
        "0",
        "-5",
        " 60 ",
        "86400",
        "86401",
        "4200",
    ],
    "starttime": _LEGACY_TIMES,
    "stoptime": _LEGACY_TIMES,
    "start_station_name": _NAMES,
    "end_station_id": _IDS,
    "end_station_latitude": _LATITUDES,
    "bikeid": [None, ""],
    "usertype": [None, "SUBSCRIBER", "Dependent"],
    "birth_year": [None, "NULL", "1885", "2012", "1975.0"],
    "gender": [None, "0", "2"],
}


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    current = [
        _inject_edge_cases(rng, _current(rng, f"R{i}"), _CURRENT_EDGE_CASES)
        for i in range(700)
    ]
    legacy = [
        _inject_edge_cases(rng, _random_legacy_row(rng), _LEGACY_EDGE_CASES)
        for _ in range(400)
    ]
    duplicate_rows = [
        _inject_edge_cases(
            rng, row | {"ingestion_timestamp": rng.choice(LOAD_TIMESTAMPS)}, edge_cases
        )
        for rows, edge_cases in (
            (current, _CURRENT_EDGE_CASES),
            (legacy, _LEGACY_EDGE_CASES),
        )
        for row in rng.choices(rows, k=200)
    ]
    hot_key_rows = [
        _inject_edge_cases(rng, _current(rng, "HOT"), _CURRENT_EDGE_CASES)
        for _ in range(500)
    ]
    key_collision_rows = [
        make_legacy_row("7", starttime="11/5/2015 8:00", stoptime="11/5/2015 8:10"),
        make_legacy_row("71", starttime="1/5/2015 8:00", stoptime="1/5/2015 8:10"),
    ]
    null_id_row = make_current_row(
        None, ingestion_timestamp="2026-03-01T07:00:00+00:00"
    )
    rows = [
        *current,
        *legacy,
        *duplicate_rows,
        *hot_key_rows,
        *key_collision_rows,
        null_id_row,
    ]
    rng.shuffle(rows)
    return write_tables(
        output_dir,
        rows,
        make_edge_case_landing_files(current, legacy),
        make_edge_case_archives(current, legacy),
    )


def make_edge_case_landing_files(
    current: list[dict], legacy: list[dict]
) -> dict[str, str]:
    base_csv = make_csv_text(CURRENT.header, current[:20])
    header, line = base_csv.splitlines()[:2]
    return {
        file_path("202401"): base_csv,
        file_path("202401", "marked"): "\ufeff"
        + make_csv_text(CURRENT.header, current[20:30], lineterminator="\r\n"),
        file_path(
            "202402", "ragged"
        ): f"{header}\n\n{line},more\nshort,line\n{header}\n{line}\n,,\n{line}",
        file_path("202402", "blank top: été"): f"\n\n{header}\n{line}\n",
        file_path("202403", "100%+[x]"): base_csv,
        file_path(
            "202403", "returns"
        ): f'{header}\r\nR\r1,bike\r\n\r\n"R\r2",,,,Ash\rSt\r\n',
        file_path("202403", "wide"): f"{header}\n{line}{',more' * 25_000}\n",
        "tripdata/202401-tripdata/a.csv": base_csv,
        file_path("202404", "reversed"): make_csv_text(
            ("note", *CURRENT.header[::-1]), current[30:40]
        )
        + "a,b\n",
        file_path("202404", "doubled"): make_csv_text(
            ("ride_id", *CURRENT.header), current[40:45]
        ),
        file_path("202605"): make_csv_text(
            (*CURRENT.header, "fare_plan"),
            [current[0] | {"fare_plan": "day"}, current[1]],
        ),
        file_path("202405", "empty"): "",
        file_path("202405", "bare"): header,
        file_path("202405", "headless"): f"{line}\n{line}\n",
        file_path("201501"): make_csv_text(
            LEGACY.header, legacy[:20], quoting=csv.QUOTE_ALL
        ),
        file_path("201502", "reversed"): make_csv_text(
            LEGACY.header[::-1], legacy[20:30]
        ),
        file_path("201912", "other era"): base_csv,
        file_path("201312"): base_csv,
        file_path("202401") + ".tmp": base_csv,
        "2024-tripdata/_staged/.hidden.csv": base_csv,
        "2024-tripdata/too-high.csv": base_csv,
        "2024-tripdata/202401-tripdata/too/deep.csv": base_csv,
    }


def make_edge_case_archives(
    current: list[dict], legacy: list[dict]
) -> dict[str, bytes]:
    legacy_csv = make_csv_text(LEGACY.header, legacy[:15])
    current_csv = make_csv_text(CURRENT.header, current[:15])
    month_zip = make_zip(
        ("b_10.csv", current_csv),
        ("b_2.csv", current_csv),
        ("__MACOSX/._b.csv", "junk"),
        ("deeper.zip", make_zip()),
    )
    return {
        "2015-tripdata_1.zip": make_zip(
            ("wrap/", ""),
            ("wrap/1_January/a.csv", ""),
            ("wrap/1_January/b.csv", "replaced"),
            (
                "wrap/1_January/b.csv",
                "\ufeff"
                + make_csv_text(LEGACY.header, legacy[15:40], quoting=csv.QUOTE_ALL),
            ),
            (
                "wrap/4_March/deep/c.csv",
                legacy_csv.encode() + b'\n\xff\xfe,"two\nlines","a ""b"""',
            ),
            ("9-Setpember/.d.csv", legacy_csv),
            ("9-Setpember/e.CSV", legacy_csv),
            ("5_May/empty.csv", ""),
            ("13_Leftovers/f.csv", legacy_csv),
            ("201501-loose.csv", legacy_csv),
            ("wrap/201501-loose.csv", legacy_csv),
            ("wrap/more/2_February/g.csv", legacy_csv),
        ),
        "2015-tripdata_2.zip": make_zip(
            ("01 january/a.csv", legacy_csv),
            ("201599-tripdata/a.csv", legacy_csv),
            ("202001-tripdata/a.csv", legacy_csv),
        ),
        "2020-tripdata_1.zip": make_zip(
            ("wrap/202001-tripdata.zip", month_zip),
            ("202002-tripdata.zip", month_zip[:-30]),
            ("wrap/more/202003-tripdata.zip", month_zip),
            ("202004-tripdata/202005-tripdata.zip", month_zip),
            ("extras.zip", month_zip),
        ),
        "202401-tripdata_1.zip": make_zip(
            ("x/y/z.csv", current_csv),
            ("other.csv", legacy_csv),
            ("202402-tripdata.zip", month_zip),
        ),
        "202401-tripdata_2.zip": make_zip(("a.csv", current_csv))[:200],
        "202402-tripdata_1.zip": b"not a zip",
        "202403-tripdata_1.zip": make_zip(("readme.txt", "nothing here")),
        "2013-tripdata_1.zip": make_zip(("7_July/a.csv", legacy_csv)),
        "notes.zip": make_zip(("a.csv", current_csv)),
    }


def _inject_edge_cases(
    rng: random.Random, row: dict, edge_cases: dict[str, list]
) -> dict:
    return row | {
        column: rng.choice(values)
        for column, values in edge_cases.items()
        if rng.random() < 0.05
    }


def _random_station(rng: random.Random) -> tuple[str, str, str, str]:
    index = rng.choice([0, 0, 0, 0, 1, 1, *range(2, 9)])
    return (
        str(index),
        f"Dock {index % 7}",
        f"{40.7 + 0.002 * (index % 7):.4f}",
        f"{-74 + 0.0003 * index:.4f}",
    )


def _random_time_range(
    rng: random.Random, dates: list[str]
) -> tuple[datetime, datetime]:
    start = datetime.fromisoformat(rng.choice(dates)) + timedelta(
        minutes=10 * rng.randrange(300)
    )
    return start, start + timedelta(
        seconds=rng.choice([540, 600, 600, 660, 720, 1200, 3600, 86400, 200_000])
    )


def _current(rng: random.Random, ride_id: str) -> dict:
    start, end = _random_time_range(
        rng,
        [
            "2023-01-01",
            "2023-12-31",
            "2024-01-28",
            "2025-06-30",
            "2026-04-27",
            "2026-05-03",
        ],
    )
    columns = [
        f"{side}_{name}"
        for side in ("start", "end")
        for name in ("station_id", "station_name", "lat", "lng")
    ]
    return make_current_row(
        ride_id,
        started_at=f"{start}.000",
        ended_at=f"{end}.0",
        member_casual=rng.choice(["member", "casual"]),
        source_file=file_path(rng.choice([f"{start:%Y%m}", "202401", "202499"])),
        ingestion_timestamp=rng.choice(LOAD_TIMESTAMPS),
        **dict(zip(columns, _random_station(rng) + _random_station(rng))),
    )


def _random_legacy_row(rng: random.Random) -> dict:
    start, end = _random_time_range(rng, ["2015-01-05", "2015-01-31", "2019-12-30"])
    ts_format = rng.choice(
        [
            "{0}",
            "{0}.1234",
            "{0.month}/{0.day}/{0:%Y %T}",
            "{0.month}/{0.day}/{0:%Y} {0.hour}:{0:%M}",
        ]
    )
    station_fields = [value for _ in range(2) for value in _random_station(rng)]
    station_fields[0], station_fields[4] = (
        f"old {station_fields[0]}",
        f"old {station_fields[4]}",
    )
    return make_legacy_row(
        rng.choice(["7", "7", "7", "71", "8", "9", "10"]),
        tripduration=str(int((end - start).total_seconds())),
        starttime=ts_format.format(start),
        stoptime=ts_format.format(end),
        usertype=rng.choice(["Subscriber", "Customer"]),
        source_file=file_path(f"{start:%Y%m}"),
        **dict(zip(LEGACY.columns[3:11], station_fields)),
    )
