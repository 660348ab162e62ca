"""Single-line cases of the parser and load rules, evaluated as one DataFrame.

Every line is made up for the test: a base trip line with one field replaced.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from linegate.operators import classify

# A made-up trip line used as the base of every case.
BASE = "2,2024-03-05 08:15:00,2024-03-05 08:32:10,1,3.4,1,N,142,236,1,15.5,0.5,0.5,3.0,0,0.3,19.8"
NAMES = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
]


def replace(field: int, text: str) -> str:
    parts = BASE.split(",")
    parts[field - 1] = text
    return ",".join(parts)


# (case, line, expected error kind or None, (column, expected value) or None)
CASES = [
    ("base line", BASE, None, None),
    ("surplus field", BASE + ",2.5", None, None),
    ("trailing comma", BASE + ",", None, None),
    ("short row", ",".join(BASE.split(",")[:16]), "missing_field", None),
    ("blank line", "", "empty_line", None),
    ("spaces only", "  ", "bad_int", None),
    ("header text in data", replace(1, "VendorID"), "bad_int", None),
    ("empty integer", replace(1, ""), "bad_int", None),
    ("decimal point in integer", replace(4, "1.0"), "bad_int", None),
    ("exponent in integer", replace(4, "1e3"), "bad_int", None),
    ("padded, signed integer", replace(4, " +007 "), None, ("passenger_count", 7)),
    ("no-break space padding", replace(4, " 3"), None, ("passenger_count", 3)),
    ("digit separator", replace(4, "1_000"), None, ("passenger_count", 1000)),
    ("doubled separator", replace(4, "1__0"), "bad_int", None),
    ("quoted integer", replace(4, '"2"'), None, ("passenger_count", 2)),
    ("largest integer", replace(4, "9223372036854775807"), None, ("passenger_count", 9223372036854775807)),
    ("integer overflow", replace(4, "9223372036854775808"), "int_overflow", None),
    ("non-ASCII digits", replace(4, "١٢"), "bad_int", None),
    ("empty float", replace(11, ""), "bad_float", None),
    ("negative amount", replace(11, "-15.5"), None, ("fare_amount", -15.5)),
    ("no leading digit", replace(11, ".5"), None, ("fare_amount", 0.5)),
    ("no trailing digit", replace(11, "5."), None, ("fare_amount", 5.0)),
    ("exponent and separator", replace(11, "1_0.5E1"), None, ("fare_amount", 105.0)),
    ("Java suffix", replace(11, "1.5d"), "bad_float", None),
    ("hex float", replace(11, "0x1p3"), "bad_float", None),
    ("currency sign", replace(11, "$5"), "bad_float", None),
    ("NaN", replace(11, "nan"), "non_finite", None),
    ("signed NaN", replace(11, "-NaN"), "non_finite", None),
    ("float overflow", replace(11, "1e999"), "non_finite", None),
    ("empty flag", replace(7, ""), None, ("store_and_fwd_flag", "")),
    ("free-text flag", replace(7, " maybe "), None, ("store_and_fwd_flag", " maybe ")),
    ("quoted comma", replace(7, '"Y,N"'), None, ("store_and_fwd_flag", "Y,N")),
    ("doubled quote", replace(7, '"a""b"'), None, ("store_and_fwd_flag", 'a"b')),
    ("text after closing quote", replace(7, '"a"b'), None, ("store_and_fwd_flag", "ab")),
    ("quote inside bare field", replace(7, 'a"b'), None, ("store_and_fwd_flag", 'a"b')),
    ("backslash is literal", replace(7, '"a\\"'), None, ("store_and_fwd_flag", "a\\")),
    ("open quote mid-line", replace(7, '"N'), "missing_field", None),
    ("open quote in last field", replace(17, '"19.8'), None, ("total_amount", 19.8)),
    ("bare CR mid-line", replace(7, "a\rb"), "bad_csv", None),
    ("quoted CR", replace(7, '"a\rb"'), None, ("store_and_fwd_flag", "a\rb")),
    ("ISO time with offset", replace(2, "2024-03-05T08:15:00-05:00"), None,
     ("tpep_pickup_datetime", dt.datetime(2024, 3, 5, 13, 15, tzinfo=dt.timezone.utc))),
    ("date only", replace(2, "2024-03-05"), None,
     ("tpep_pickup_datetime", dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc))),
    ("fraction", replace(2, "2024-03-05 08:15:00.25"), None,
     ("tpep_pickup_datetime", dt.datetime(2024, 3, 5, 8, 15, 0, 250000, tzinfo=dt.timezone.utc))),
    ("US-style time", replace(2, "03/05/2024 08:15:00 AM"), "bad_timestamp", None),
    ("impossible date", replace(2, "2024-02-30 00:00:00"), "bad_timestamp", None),
    ("time only", replace(2, "08:15:00"), "bad_timestamp", None),
    ("empty time", replace(2, ""), "bad_timestamp", None),
    ("flag at field limit", replace(7, "x" * 131072), None, None),
    ("flag over field limit", replace(7, "x" * 131073), "bad_csv", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "case string, value string")
    rows = classify.parse_lines(df, keep=["case"]).collect()
    return {r["case"]: r for r in rows}


@pytest.mark.parametrize("case,line,kind,value", CASES, ids=[c[0] for c in CASES])
def test_row_case(parsed, case, line, kind, value):
    row = parsed[case]
    assert row["error_kind"] == kind
    assert row["raw_line"] == line
    if value is not None:
        col, want = value
        got = row[col]
        if isinstance(want, dt.datetime):
            got = got.replace(tzinfo=dt.timezone.utc) if got.tzinfo is None else got
            assert got.astimezone(dt.timezone.utc) == want
        elif isinstance(want, float):
            assert math.isclose(got, want)
        else:
            assert got == want


def test_error_column_is_first_failing_column(spark):
    # Made-up lines: both the vendor and the fare are bad; the vendor comes first.
    df = spark.createDataFrame([(replace(1, "x").replace(",15.5,", ",abc,"),), ("",)], "value string")
    got = sorted((r.error_kind, r.error_column) for r in classify.diagnostics(classify.parse_lines(df)).collect())
    assert got == [("bad_int", "VendorID"), ("empty_line", None)]


def test_lines_with_empty_numbers_are_plain(spark):
    # Made-up lines: one without passengers and rate, one whose only fault is an empty fare, and an empty one.
    df = spark.createDataFrame([(replace(4, "").replace(",1,N,", ",,N,"),), (replace(11, ""),), ("",)], "value string")
    rows = classify.parse_lines(df).select("*", classify.is_plain_line(F.col("raw_line")).alias("plain")).collect()
    assert [(r.plain, r.error_kind, r.error_column) for r in rows] == [
        (True, "bad_int", "passenger_count"), (True, "bad_float", "fare_amount"), (False, "empty_line", None)
    ]
    assert rows[0].RatecodeID is None and rows[0].total_amount == 19.8 and rows[1].fare_amount is None


def test_split_fields_keeps_text_verbatim(spark):
    df = spark.createDataFrame([(replace(7, '" a"'),), ("",), ("1,2",)], "value string")
    rows = {r.raw_line: r for r in classify.split_fields(df).collect()}
    assert rows[replace(7, '" a"')].store_and_fwd_flag == " a"
    assert all(rows[""][n] is None for n in NAMES)
    assert rows["1,2"].VendorID == "1" and rows["1,2"].tpep_pickup_datetime == "2" and rows["1,2"].passenger_count is None


def test_result_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(replace(2, "2024-03-05 08:15:00"),)], "value string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = classify.parse_lines(df).selectExpr("unix_micros(tpep_pickup_datetime) AS m").first().m
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ist = classify.parse_lines(df).selectExpr("unix_micros(tpep_pickup_datetime) AS m").first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny == ist == int(dt.datetime(2024, 3, 5, 8, 15, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
