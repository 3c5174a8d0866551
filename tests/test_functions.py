"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalake.functions.calendar import (
    MONTH_PATTERN,
    month_key,
    month_keys,
    month_ordinal,
)
from pedalake.functions.csv_text import field_value, normalized_header, split_raw_fields
from pedalake.functions.geo import SERVICE_AREA, distance_km
from pedalake.functions.parsing import (
    current_time,
    decimal_number,
    iso_time,
    legacy_time,
)
from tests.builders import make_df


def evaluate(spark, column_fn, inputs) -> dict:
    df = make_df(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def evaluate_parser(spark, parser, inputs) -> dict:
    return evaluate(spark, lambda _: parser("text"), inputs)


def test_month_key_parses_both_naming_conventions(spark):
    expected = {
        "202107-tripdata": "202107",
        "201399.zip": "201399",
        "2_February": "201702",
        "11_November": "201711",
        "06 - jUNE trips": "201706",
        "4_March": "201703",
        "8\N{NO-BREAK SPACE}August": "201708",
        "14_April": "201704",
        "9-Setpember": "201709",
        "3_Mayday": "201703",
        "13_Leftovers": None,
        "0_Other": None,
        "123_May": None,
        "October": None,
        "2017-tripdata": None,
        "": None,
        None: None,
    }
    assert (
        evaluate(spark, lambda name: month_key(name, F.lit("2017")), expected)
        == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"[0-9]{0,6}[-_ ]{0,2}(may|June|x)?[a-z.]?", fullmatch=True),
        min_size=30,
        max_size=60,
    )
)
def test_month_pattern_is_consistent_with_month_key(spark, names):
    is_consistent = evaluate(
        spark,
        lambda n: n.rlike(f"^{MONTH_PATTERN}")
        == month_key(n, F.lit("2017")).isNotNull(),
        names,
    )
    assert all(is_consistent.values())


def test_month_arithmetic(spark):
    assert month_keys("202311", "202402") == ["202311", "202312", "202401", "202402"]
    ordinals = evaluate(spark, month_ordinal, ["202312", "202401", "202400", "202413"])
    assert ordinals["202401"] - ordinals["202312"] == 1
    assert ordinals["202400"] is ordinals["202413"] is None


def test_parses_legacy_timestamps(spark):
    expected = {
        "2018-03-04 05:06:07": datetime(2018, 3, 4, 5, 6, 7),
        "2018-03-04 05:06:07.8": datetime(2018, 3, 4, 5, 6, 7, 800_000),
        "2018-03-04 05:06:07.8912": datetime(2018, 3, 4, 5, 6, 7, 891_200),
        "3/4/2015 05:06:07": datetime(2015, 3, 4, 5, 6, 7),
        "12/31/2015 5:06": datetime(2015, 12, 31, 5, 6),
    }
    unparseable = [
        "2018-03-04 05:06:07.89123",
        "3/4/2015 5:06:07",
        "2/30/2015 5:06",
        "2018-03-04T05:06:07",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [
            *unparseable,
            " 2018-03-04 05:06:07",
            "2018-03-04 05:06:07\n",
            "2018-03-04 24:00:00",
        ]
    )
    assert evaluate_parser(spark, legacy_time, expected) == expected


def test_current_parser_requires_short_fractional_seconds_but_iso_parser_does_not(
    spark,
):
    current_format = {"2024-03-04 05:06:07.8": datetime(2024, 3, 4, 5, 6, 7, 800_000)}
    iso_only = {
        "2024-03-04 05:06:07": datetime(2024, 3, 4, 5, 6, 7),
        "2024-03-04T05:06:07.123456": datetime(2024, 3, 4, 5, 6, 7, 123_456),
        "2024-03-04T05:06:07-05:00": datetime(2024, 3, 4, 10, 6, 7),
    }
    unparseable = dict.fromkeys(["2023-02-29 05:06:07.8", "05:06", "2024", "now", None])
    inputs = [*current_format, *iso_only, *unparseable]
    assert (
        evaluate_parser(spark, current_time, inputs)
        == current_format | dict.fromkeys(iso_only) | unparseable
    )
    assert (
        evaluate_parser(spark, iso_time, inputs)
        == current_format | iso_only | unparseable
    )


def test_parses_decimal_numbers(spark):
    unparseable = dict.fromkeys(["40,7", "n/a", "NaN", "1d", "0x1p3", "", None])
    expected = {" -73.5 ": -73.5, "4e1": 40.0, ".5": 0.5} | unparseable
    assert evaluate_parser(spark, decimal_number, expected) == expected


def test_splits_csv_line_into_fields(spark):
    expected = {
        'a,"b,c",d': ["a", "b,c", "d"],
        'a,,"",': ["a", None, None, None],
        '"say ""hi""", x ': ['say "hi"', " x "],
    }
    assert (
        evaluate(
            spark,
            lambda line: F.transform(split_raw_fields(line), field_value),
            expected,
        )
        == expected
    )


def test_header_normalization_lowercases_and_strips_quotes_spaces_and_underscores(
    spark,
):
    expected = {' "Start Time" ,Ride_ID,': ["starttime", "rideid", ""], None: None}
    assert evaluate(spark, normalized_header, expected) == expected


def test_distance_and_service_area_bounds(spark):
    df = make_df(
        spark,
        [(40.4, -74.3, 41.4, -74.3)],
        "lat double, lng double, far_lat double, far_lng double",
    )
    in_service_area = [
        SERVICE_AREA.contains("lat", "lng"),
        SERVICE_AREA.contains("far_lat", "far_lng"),
    ]
    actual = df.select(
        distance_km("lat", "lng", "far_lat", "far_lng"), *in_service_area
    ).first()
    assert tuple(actual) == (pytest.approx(111.1949, abs=1e-4), True, False)
