"""Upkeep of the valid and invalid table: repairs, rebuilds and monthly reloads, on made-up lines and runs."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegate.operators.repair import repair_lines
from linegate.plans import run_log, trip_reports, upkeep
from linegate.schemas import REJECTS_SCHEMA, TAXI_TRIPS
from linegate.sinks import releases
from linegate.sinks.tables import SchemaMismatchError

# Made-up trip line, and how each change to it is to be repaired: the number of repaired fields, or None.
GOOD = "1,2024-03-05 08:15:00,2024-03-05 08:32:10,1,2.5,1,N,142,236,1,15.5,0.5,0.5,3.0,0,0.3,19.8"


def changed(**fields):
    texts = dict(zip(TAXI_TRIPS.names, GOOD.split(","), strict=True)) | fields
    return ",".join(texts.values())


REPAIRS = {
    GOOD: 0,
    changed(passenger_count=""): 1,
    changed(passenger_count="  ", trip_distance="", RatecodeID="1.0"): 3,
    changed(passenger_count=" +2. "): 1,
    changed(passenger_count='"1_000.000"'): 1,
    changed(passenger_count="1.5"): None,
    changed(passenger_count="1.0e0"): None,
    changed(passenger_count="1 .0"): None,
    changed(passenger_count="99999999999999999999.0"): None,
    changed(passenger_count="", trip_distance="nan"): None,
    changed(passenger_count="", tpep_pickup_datetime=""): None,
    changed(passenger_count="", tpep_pickup_datetime="2024-02-30 00:00:00"): None,
    changed(passenger_count="", store_and_fwd_flag="a\rb"): None,
    changed(passenger_count="", store_and_fwd_flag=""): 1,
    changed(passenger_count="").rpartition(",")[0]: None,
    "," * 16: None,
    "": None,
}


def test_repairs(spark):
    df = spark.createDataFrame([(line,) for line in [*REPAIRS, None]], "raw_line string")
    assert {r.raw_line: r.repaired_fields for r in repair_lines(df).collect()} == {**REPAIRS, None: None}
    row = repair_lines(df).where("repaired_fields = 3").first()
    assert (row.VendorID, row.passenger_count, row.trip_distance, row.RatecodeID) == (1, None, None, 1)
    assert repair_lines(df).where("raw_line LIKE '%+2%'").first().passenger_count == 2


def new_tables(spark, workdir, valid_schema=None, invalid_schema=REJECTS_SCHEMA):
    valid, invalid, release_table = (f"{n}_{uuid.uuid4().hex[:8]}" for n in ("valid", "invalid", "releases"))
    schemas = {valid: valid_schema or TAXI_TRIPS.table_schema(), invalid: invalid_schema}
    releases.ensure_released(spark, release_table, schemas, workdir)
    return valid, invalid, release_table


def counts(spark, valid, invalid, release_table):
    return tuple(df.count() for df in releases.read_released(spark, release_table, valid, invalid))


def test_repaired_trips_move_once_even_after_a_failure(spark, workdir, monkeypatch):
    tables = valid, invalid, release_table = new_tables(spark, workdir)
    rejects = spark.createDataFrame([(line,) for line in REPAIRS for _ in range(2)], "raw_line string")
    trips = repair_lines(rejects).where("repaired_fields = 0").select(*TAXI_TRIPS.names)
    releases.release(spark, release_table, {valid: trips, invalid: rejects})
    before = counts(spark, *tables)
    repairable = 2 * sum(bool(n) for n in REPAIRS.values())

    # The run stops after both tables are written, before the release.
    with monkeypatch.context() as patch:
        patch.setattr(releases, "RELEASES_SCHEMA", "made up")
        with pytest.raises(Exception, match="made"):
            upkeep.repair_rejects(spark, *tables)
    assert counts(spark, *tables) == before

    for expected in (repairable, 0):
        assert upkeep.repair_rejects(spark, *tables).count() == expected
        assert counts(spark, *tables) == (before[0] + repairable, before[1] - repairable)


def test_release_refuses_other_columns(spark, workdir):
    valid, invalid, release_table = tables = new_tables(spark, workdir)
    rejects = spark.createDataFrame([("x",)], "raw_line string")
    with pytest.raises(SchemaMismatchError):
        releases.release(spark, release_table, {invalid: rejects, valid: rejects})
    assert counts(spark, *tables) == (0, 0) and spark.table(invalid).count() == 0


def at(hour):
    return dt.datetime(2024, 3, 6, hour)


def test_rebuild_holds_each_committed_file_once(spark, workdir):
    objects = spark.createDataFrame(
        [("b", n, at(1)) for n in ("twice", "stopped", "old", "unread")], "bucket string, object_name string, uploaded_at timestamp"
    )
    lines = spark.createDataFrame(
        [(o, n, text) for o in ("twice", "stopped", "old", "unread") for n, text in enumerate(["header", GOOD, GOOD, ""], 1)],
        "object_name string, line_no long, line string",
    )
    past = spark.createDataFrame(
        [(1, at(5)), (2, at(4)), (3, None), (4, at(4))], "run_id long, committed_at timestamp"
    )
    files = spark.createDataFrame(
        [(1, "b", "twice", at(1)), (2, "b", "twice", at(1)), (2, "b", "twice", at(1)), (4, "b", "twice", at(1)),
         (3, "b", "stopped", at(1)), (1, "b", "old", at(0)), (1, "b", "gone", at(1)), (1, "c", "unread", at(1))],
        "run_id long, bucket string, object_name string, modified_at timestamp",
    )
    extra = [T.StructField("object_name", T.StringType()), T.StructField("run_id", T.LongType())]
    tables = new_tables(
        spark, workdir, T.StructType([*TAXI_TRIPS.table_schema().fields, *extra]), T.StructType([*REJECTS_SCHEMA.fields, extra[1]])
    )
    for _ in range(2):
        upkeep.rebuild_from_log(spark, lines, objects, past, files, *tables)
        valid, invalid = releases.read_released(spark, tables[2], *tables[:2])
        assert [(r.object_name, r.run_id) for r in valid.collect()] == [("twice", 2)] * 2
        assert [(r.raw_line, r.run_id) for r in invalid.collect()] == [("", 2)]

    notices = spark.createDataFrame(
        [("OBJECT_FINALIZE", "b", "twice", 7, at(3)), ("OBJECT_FINALIZE", "b", "twice", 7, at(2)),
         ("OBJECT_FINALIZE", "b", "twice", 6, at(1)), ("OBJECT_DELETE", "b", "old", 7, at(1))],
        "event_type string, bucket string, object_name string, generation long, publish_time timestamp",
    )
    tracked = run_log.track_object_delivery(objects.selectExpr("*", "7L AS generation"), notices, past, files)
    assert {r.object_name: (r.announced_at, r.reads, r.loads, r.first_loaded_at, r.status) for r in tracked.collect()} == {
        "twice": (at(2), 3, 3, at(4), "repeated"), "stopped": (None, 1, 0, None, "interrupted"),
        "old": (None, 0, 0, None, "outdated"), "unread": (None, 0, 0, None, "unread"),
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_backfill_replaces_one_month(spark, workdir, zone):
    def trip(text):
        return changed(tpep_pickup_datetime=text, tpep_dropoff_datetime="2024-06-01 00:00:00")

    first, last, before, after = (
        trip(t) for t in ("2024-03-01 00:00:00", "2024-03-31 23:59:59.999999", "2024-02-29 23:59:59", "2024-04-01 00:00:00")
    )
    objects = spark.createDataFrame(
        [("a", at(1)), ("late", at(2)), ("resent", at(3))], "object_name string, uploaded_at timestamp"
    )
    texts = {"a": ["header", first, first, before, after], "late": ["header", last, "1.5"], "resent": ["header", last, "1.5"]}
    lines = spark.createDataFrame(
        [(o, n, text) for o, rows in texts.items() for n, text in enumerate(rows, 1)], "object_name string, line_no long, line string"
    )
    valid, _, release_table = new_tables(spark, workdir)

    def typed(*rows):
        return repair_lines(spark.createDataFrame([(r,) for r in rows], "raw_line string")).select(*TAXI_TRIPS.names)

    setting = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        mixed, other = typed(before, before, first, last, last, last), typed(after)
        releases.release(spark, release_table, {valid: other})
        _, parts = releases.released_parts(spark, release_table)
        releases.release(spark, release_table, {valid: mixed}, keep=parts)
        wanted = Counter(map(tuple, typed(before, before, after, first, first, last).collect()))
        for _ in range(2):
            upkeep.backfill_month(spark, dt.date(2024, 3, 9), lines, objects, valid, release_table)
            (table,) = releases.read_released(spark, release_table, valid)
            assert Counter(map(tuple, table.drop(releases.PART).collect())) == wanted
            # The load without a row of the month is still the one written first.
            assert parts[valid][0] in {r.part for r in table.select(releases.PART).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", setting)


def test_peak_cabs_match_a_count_at_every_pick_up(spark):
    start = dt.datetime(2024, 3, 5, 23, 58)
    # Made-up trips around midnight, with equal times, repeats, and trips that end when or before they begin.
    trips = [(i % 2, start + dt.timedelta(seconds=i * 37 % 240), i * 53 % 200 - 20) for i in range(120)]
    trips = [(v, p, p + dt.timedelta(seconds=s)) for v, p, s in trips]
    df = spark.createDataFrame(trips + trips[:9], "VendorID long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp")
    peaks = {}
    for vendor, p, d in sorted(t for t in set(trips) if t[1] < t[2]):
        cabs = sum(v == vendor and a <= p < b for v, a, b in set(trips))
        if cabs > peaks.get((vendor, p), (0,))[0]:
            peaks[vendor, p] = (cabs,)
    got = trip_reports.peak_cabs_in_use(df).select("VendorID", "peak_cabs", "peak_time").collect()
    best = {}
    zone = spark.conf.get("spark.sql.session.timeZone")
    assert zone in ("UTC", "Etc/UTC"), "the made-up times are meant as UTC"
    for (vendor, p), (cabs,) in peaks.items():
        best[vendor, p.date()] = min(best.get((vendor, p.date()), (0, p)), (-cabs, p))
    assert {(v, -n, p) for (v, _), (n, p) in best.items()} == {tuple(r) for r in got}


def test_one_release_may_hold_a_part_per_value(spark, workdir):
    table, log = f"parts_{uuid.uuid4().hex[:8]}", f"parts_log_{uuid.uuid4().hex[:8]}"
    releases.ensure_released(spark, log, {table: T.StructType.fromDDL("month string, n long")}, workdir)
    rows = spark.createDataFrame([("2024-01", 1), ("2024-02", 2), ("2024-01", 3)], "month string, n long")
    assert releases.release(spark, log, {table: rows}, split_by=F.col("month")) == 1
    found = releases.read_released(spark, log, table)[0].collect()
    assert sorted(r.n for r in found) == [1, 2, 3]
    assert len({r.part for r in found}) == 2 and len({(r.part, r.month) for r in found}) == 2
