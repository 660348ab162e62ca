"""Typed fields, reject reports and recovered rejects on made-up trip lines with results written by hand."""

import datetime as dt
import uuid

import pytest

from linegate import jobs
from linegate.operators import classify
from linegate.plans import ingest, landing_reports, line_reports

# Made-up trip line, then the same with one fault each.
GOOD = "1,2024-03-05 08:15:00,2024-03-05 08:32:10,1,2.5,1,N,142,236,1,15.5,0.5,0.5,3.0,0,0.3,19.8"
BAD_INT = GOOD.replace("1,", "x,", 1)
NOT_FINITE = GOOD.replace("2.5", "nan")
APRIL = GOOD.replace("2024-03-05 08:15", "2024-04-05 08:15")


def day(n):
    return dt.datetime(2024, 3, n, 12)


@pytest.fixture()
def landed(spark):
    """Two objects in two buckets: (lines, objects)."""
    texts = {"a.csv": ["header", GOOD, BAD_INT, "", APRIL], "b.csv": ["header", GOOD, NOT_FINITE]}
    lines = spark.createDataFrame(
        [(o, n, t) for o, ts in texts.items() for n, t in enumerate(ts, start=1)],
        "object_name string, line_no long, line string",
    )
    objects = spark.createDataFrame(
        [("east", "a.csv", "trip_csv", "2024-03", day(6), 1), ("west", "b.csv", "trip_csv", "2024-03", day(7), 2)],
        "bucket string, object_name string, kind string, period string, uploaded_at timestamp, generation long",
    )
    return lines, objects


def test_cast_fields_types_each_value(spark):
    odd = "+1_0,not a time,,١,1e3,99999999999999999999,\"a,b\", 7 ,0x1,1.0,$5,-inf,1_0.5,.5"
    row = classify.cast_fields(spark.createDataFrame([(odd,)], "value string")).first()
    assert row[1:] == (10, "not a time", "", None, 1000.0, None, "a,b", 7, None, None,
                       None, float("-inf"), 10.5, 0.5, None, None, None)


def test_reject_counts_by_kind(landed):
    rows = line_reports.reject_counts_by_kind(landed[0]).collect()
    assert {tuple(r) for r in rows} == {
        ("bad_int", "VendorID", 1, 1 / 6), ("empty_line", None, 1, 1 / 6), ("non_finite", "trip_distance", 1, 1 / 6)}


def test_reject_rate_by_bucket_day(landed):
    lines, objects = landed
    rates = line_reports.reject_rate_by_bucket_day(line_reports.object_outcomes(lines, objects), objects)
    assert {tuple(r) for r in rates.collect()} == {
        ("east", dt.date(2024, 3, 6), 1, 4, 2, 0.5), ("west", dt.date(2024, 3, 7), 1, 2, 1, 0.5)}


def test_late_trip_rows(landed):
    rows = line_reports.late_trip_rows(*landed).select("object_name", "period", "months_off").collect()
    assert [tuple(r) for r in rows] == [("a.csv", "2024-03", 1)]


def test_stored_rejects_are_explained_and_recovered(spark, workdir):
    rejects = spark.createDataFrame([(GOOD,), (BAD_INT,), ("",)], "raw_line string")
    found = {r.raw_line: r.error_kind for r in classify.diagnose_lines(rejects, line_col="raw_line").collect()}
    assert found == {GOOD: None, BAD_INT: "bad_int", "": "empty_line"}
    table = f"valid_{uuid.uuid4().hex[:8]}"
    ingest.ensure_table(spark, table, classify.TAXI_TRIPS.table_schema(), f"{workdir}/valid")
    assert ingest.replay_rejects(rejects, table).count() == 1
    assert [r.total_amount for r in spark.table(table).collect()] == [19.8]


def test_announced_objects_match_their_generation(spark, landed):
    notices = spark.createDataFrame(
        [(1, "OBJECT_FINALIZE", "east", "a.csv", 1), (1, "OBJECT_FINALIZE", "east", "a.csv", 1),
         (2, "OBJECT_FINALIZE", "west", "b.csv", 1), (3, "OBJECT_DELETE", "west", "b.csv", 2),
         (4, "OBJECT_FINALIZE", "east", "x.part", 1)],
        "message_id long, event_type string, bucket string, object_name string, generation long",
    )
    found = landing_reports.announced_objects(notices, landed[1])
    assert [r.object_name for r in found.collect()] == ["a.csv"]


def test_objects_without_lines_repeat_each_other(spark):
    objects = spark.createDataFrame(
        [("first", 1), ("second", 2), ("full", 1), ("full again", 3)], "object_name string, uploaded_at int"
    )
    lines = spark.createDataFrame([("full", 1, "x"), ("full again", 1, "x")], "object_name string, line_no long, line string")
    found = {tuple(r) for r in line_reports.redelivered_objects(lines, objects).collect()}
    assert found == {("second", "first", 0), ("full again", "full", 1)}


def test_outcomes_of_objects_take_one_read_of_the_lines(spark, tables):
    plan = jobs.reject_summary_by_object(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [line_id") == 1
