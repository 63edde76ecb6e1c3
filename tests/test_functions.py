import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, size, transform

from lapledger.functions import csv_fields, numbers, racing, text, times
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows


def fields(record):
    return transform(csv_fields.split_fields(record), csv_fields.unquote)


CASES = [
    (
        text.blank_to_zero,
        "string",
        {"": "0", " \t\r\n": "0", "\u00a0\u3000": "0", " a ": " a ", None: None},
    ),
    (text.strip, "string", {"Full \r": "Full", "\u00a0": "", " a b ": "a b"}),
    (text.is_filled, "string", {None: False, "": False, " ": True}),
    (
        numbers.whole_number,
        "string",
        {"007": 7, "1234567890": None, "1\n": None, " 1": None, "-1": None, "٣": None},
    ),
    (
        numbers.plain_decimal,
        "string",
        {"12.5": 12.5, "-3": -3.0, "1e3": None, "NaN": None, "": None, "1d": None},
    ),
    (numbers.finite, "double", {math.nan: None, -math.inf: None, -1e300: -1e300}),
    (racing.place, "string", {" 3 ": 3, "R": None, "\t3": None}),
    (racing.known_compound, "string", {" soft ": "SOFT", "nan": None}),
    (racing.valid_gear, "int", {0: None, 1: 1, 8: 8, 47: None}),
    (
        times.calendar_day,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2023-2-1": None},
    ),
    (
        times.without_zone_mark,
        "string",
        {"14:00:00Z": "14:00:00", "ZZ": "", None: None},
    ),
    (
        times.lap_text_ms,
        "string",
        {"1:23.456": 83_456, "10:00.001": 600_001, "0:00.000": None, "1:60.000": None},
    ),
    (
        times.clock_text,
        "bigint",
        {0: "00:00.000000", 3_599_999_999: "59:59.999999", -1: "0", None: "0"},
    ),
    (
        times.clock_text,
        "bigint",
        {5_254_500_000: "1:27:34.500000", 90_000_000_000: "25:00:00.000000"},
    ),
    (
        numbers.any_number,
        "string",
        {" +1e3 ": 1000.0, ".5": 0.5, "25d": None, "3f": None, "NaN": None},
    ),
    (
        fields,
        "string",
        {",a,": ["", "a", ""], '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""]},
    ),
]


@pytest.mark.parametrize(
    ("function", "data_type", "cases"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_scalar_functions(spark, function, data_type, cases):
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert collect_rows(df.select(function(col("value")))) == [
        (expected,) for expected in cases.values()
    ]


def test_places_gained_are_truncated_toward_zero(spark):
    cases = [
        (5.0, 2, "3"),
        (1.5, 4, "-2"),
        (1.5, 2, "0"),
        (None, 1, None),
        (math.inf, 1, None),
        (None, None, "R"),
    ]
    df = make_df(spark, "grid double, place int, wanted string", cases)
    assert_rows(
        df.select("grid", "place", racing.format_places_gained("grid", "place")), cases
    )


def test_missing_qualifying_segment_zeroes_later_segments(spark):
    df = make_df(
        spark,
        "q1 string, q2 string, q3 string",
        [("a", "", "c"), (None, "b", "c"), ("a", None, "c")],
    )
    cascaded_df = df.select(*racing.cascade_missing_segment_times("q1", "q2", "q3"))
    assert collect_rows(cascaded_df) == [
        ("a", "", "c"),
        ("0", "0", "0"),
        ("a", "0", "0"),
    ]


def test_total_points_sums_exactly_and_ignores_null_and_non_finite_values(spark):
    df = make_df(
        spark,
        "points double",
        [(0.1,), (0.2,), (0.705,), (None,), (math.nan,), (math.inf,)],
    )
    assert collect_rows(df.agg(racing.total_points("points"))) == [(1.01,)]


def test_total_points_includes_values_that_overflow_decimal(spark):
    df = make_df(spark, "points double", [(1e300,), (1e300,), (1.0,), (math.inf,)])
    assert collect_rows(df.agg(racing.total_points("points"))) == [(2e300,)]


def test_splits_record_with_very_long_quoted_field(spark):
    df = make_df(spark, "record string", [('a,"' + '"",' * 100_000 + '",b',)])
    assert collect_rows(df.select(size(fields(col("record"))))) == [(3,)]


def test_minute_start_is_independent_of_session_time_zone(spark):
    london_session = spark.newSession()
    london_session.conf.set("spark.sql.session.timeZone", "Europe/London")
    dst_gap_df = london_session.sql(
        "SELECT TIMESTAMP_NTZ '2023-03-26 01:30:59.9' AS moment"
    )
    assert dst_gap_df.select(times.minute_start("moment")).first()[0] == datetime(
        2023, 3, 26, 1, 30
    )
