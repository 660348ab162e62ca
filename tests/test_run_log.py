"""Reports and catch-up loads that follow the log of ingest runs, on made-up objects and runs."""

import datetime as dt
import os
import uuid

import pytest

from linegate import jobs
from linegate.plans import run_log, runs, trip_reports
from linegate.plans.ingest import UnloadableRowsError
from linegate.sinks.tables import append_table

# Made-up trip line.
GOOD = "1,2024-03-05 08:15:00,2024-03-05 08:32:10,1,2.5,1,N,142,236,1,15.5,0.5,0.5,3.0,0,0.3,19.8"


def at(hour):
    return dt.datetime(2024, 3, 6, hour)


@pytest.fixture()
def log(spark):
    objects = spark.createDataFrame(
        [("b", "read.csv", at(1)), ("b", "stopped.csv", at(1)), ("b", "rewritten.csv", at(5)), ("b", "new.csv", at(1))],
        "bucket string, object_name string, uploaded_at timestamp",
    )
    lines = spark.createDataFrame(
        [(o, n, text) for o in ("read.csv", "stopped.csv", "rewritten.csv", "new.csv")
         for n, text in enumerate(["header", GOOD, GOOD, "", GOOD.replace("2.5", "nan")], start=1)],
        "object_name string, line_no long, line string",
    )
    runs = spark.createDataFrame(
        [(1, "batch", at(2), at(3)), (2, "stream", at(2), None), (3, "stream", at(2), at(4)), (4, "batch", at(2), at(3))],
        "run_id long, mode string, started_at timestamp, committed_at timestamp",
    )
    files = spark.createDataFrame(
        [(1, 1, "b", "read.csv", at(1)), (2, 1, "b", "read.csv", at(1)), (3, 1, "b", "gone.csv", at(1)),
         (4, 2, "b", "stopped.csv", at(1)), (5, 3, "b", "rewritten.csv", at(2)), (6, 3, "b", "read.csv", at(1))],
        "run_file_id long, run_id long, bucket string, object_name string, modified_at timestamp",
    )
    return objects, lines, runs, files


def test_summary_counts_each_file_once_per_run(log):
    objects, lines, runs, files = log
    rows = {r.run_id: r.asDict() for r in run_log.ingest_summary_by_run(runs, files, objects, lines).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert (rows[1]["files"], rows[1]["missing_files"], rows[1]["data_lines"], rows[1]["loaded"]) == (1, 1, 4, 2)
    assert (rows[3]["files"], rows[3]["empty_line"], rows[3]["non_finite"]) == (2, 2, 2)
    assert set(rows[4].values()) == {4, 0}


@pytest.fixture()
def targets(spark, log, workdir):
    """Names of an empty valid and invalid table and of a log that holds the runs so far."""
    _, _, past_runs, past_files = log
    valid, invalid, *logs = (f"{n}_{uuid.uuid4().hex[:8]}" for n in ("valid", "invalid", "runs", "files", "summaries"))
    run_tables = runs.RunLog(*logs)
    runs.ensure_log(spark, run_tables, f"{workdir}/log")
    runs.ensure_targets(spark, valid, invalid, extra=["object_name"], folder=workdir)
    for df, table in ((past_runs, run_tables.runs), (past_files, run_tables.files)):
        append_table(df.select(*spark.table(table).columns), table)
    return valid, invalid, run_tables


def loaded(spark, valid, invalid, run_tables):
    rows = runs.committed_rows(spark, valid, run_tables).groupBy("object_name").count().collect()
    return {tuple(r) for r in rows}, runs.committed_rows(spark, invalid, run_tables).count()


EACH_ONCE = ({("stopped.csv", 2), ("rewritten.csv", 2), ("new.csv", 2)}, 6)


def test_missed_objects_load_once(spark, log, targets):
    objects, lines, *_ = log
    assert [run_log.ingest_missed_objects(spark, lines, objects, *targets) for _ in range(2)] == [5, None]
    assert loaded(spark, *targets) == EACH_ONCE
    summary = spark.table(targets[2].summaries).where("run_id = 5").first()
    assert (summary.files, summary.data_lines, summary.loaded, summary.empty_line, summary.non_finite) == (3, 12, 6, 3, 3)


@pytest.mark.parametrize("stops_at", ["invalid", "files", "summaries", "runs"])
def test_a_run_that_stops_early_counts_for_nothing(spark, log, targets, monkeypatch, stops_at):
    objects, lines, *_ = log
    valid, invalid, run_tables = targets
    stop = {"invalid": invalid}.get(stops_at) or getattr(run_tables, stops_at)
    write = runs.overwrite_partition

    def failing(df, table, *place):
        if table == stop:
            raise OSError("storage is gone")
        write(df, table, *place)

    monkeypatch.setattr(runs, "overwrite_partition", failing)
    with pytest.raises(OSError, match="gone"):
        run_log.ingest_missed_objects(spark, lines, objects, *targets)
    assert spark.table(valid).count() == 6 and loaded(spark, *targets) == (set(), 0)
    monkeypatch.setattr(runs, "overwrite_partition", write)
    assert run_log.ingest_missed_objects(spark, lines, objects, *targets) == 5
    assert loaded(spark, *targets) == EACH_ONCE and spark.table(valid).count() == 6


def test_new_and_changed_files_are_read_once(spark, targets, workdir):
    valid, invalid, run_tables = targets
    landing = f"{workdir}/landing"
    os.mkdir(landing)

    def put(name, *lines):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(["header", *lines]))

    put("a b+c.csv", GOOD, "", GOOD)
    put("only header.csv")
    first = runs.ingest_new_files(spark, landing, *targets)
    assert runs.ingest_new_files(spark, landing, *targets) is None
    put("d.csv", GOOD)
    second = runs.ingest_new_files(spark, landing, *targets)
    rows = runs.committed_rows(spark, valid, run_tables).groupBy("run_id").count().collect()
    assert {tuple(r) for r in rows} == {(first, 2), (second, 1)}
    with pytest.raises(UnloadableRowsError):
        put("e.csv", GOOD.replace("2.5", "nan"))
        runs.ingest_new_files(spark, landing, *targets)
    assert runs.ingest_new_files(spark, landing, *targets, on_unloadable="quarantine") == second + 1
    names = {r.object_name.rpartition("/")[2] for r in spark.table(run_tables.files).where(f"run_id >= {first}").collect()}
    assert names == {"a b+c.csv", "only header.csv", "d.csv", "e.csv"}


def test_file_names(spark):
    paths = {
        "gs://landing/trips/a.csv": ("landing", "trips/a.csv"), "file:/data/a b.csv": ("", "data/a b.csv"),
        "file:///data/a.csv": ("", "data/a.csv"), "/data/a:b.csv": ("", "data/a:b.csv"),
    }
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    assert {r.path: (r.bucket, r.object_name) for r in df.select("path", *runs.file_names(df.path)).collect()} == paths


def test_stored_summaries_replace_those_of_the_same_runs(spark, log, targets):
    objects, lines, past_runs, past_files = log
    for _ in range(2):
        run_log.store_summaries(run_log.ingest_summary_by_run(past_runs, past_files, objects, lines), targets[2])
    assert sorted(r.run_id for r in spark.table(targets[2].summaries).collect()) == [1, 3, 4]


def test_forecast_beats_a_constant(spark, data_root):
    rows = jobs.zone_demand_forecast(spark, f"{data_root}/sf0.1").toPandas()
    trained = jobs.read_table(spark, f"{data_root}/sf0.1", "loaded_trips").where(
        "unix_micros(tpep_pickup_datetime) >= 1704067200000000 AND unix_micros(tpep_pickup_datetime) < 1717200000000000"
    ).groupBy("PULocationID").count().toPandas()
    assert len(rows) == 720 * len(trained) and (rows.forecast >= 0).all()
    rows = rows.merge(trained, on="PULocationID")
    rows["constant"] = rows["count"] / 3648
    assert ((rows.trips - rows.forecast) ** 2).sum() < ((rows.trips - rows.constant) ** 2).sum()
    hours = rows.groupby("hour")[["trips", "forecast", "constant"]].sum()
    assert ((hours.trips - hours.forecast) ** 2).sum() <= 0.9 * ((hours.trips - hours.constant) ** 2).sum()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_percentiles_do_not_depend_on_reused_shuffles(spark, reuse):
    values = spark.range(1_200_000).selectExpr("1 AS g", "(id * 7919 % 1200000 - 600000) / 8 AS v")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        row = trip_reports.nearest_rank_percentiles(values, "g", "v", {"p50": 0.5, "p90": 0.9}).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert (row.trips, row.p50, row.p90) == (1_200_000, (599_999 - 600_000) / 8, (1_079_999 - 600_000) / 8)


def test_payload_is_one_json_object_and_nothing_else(spark):
    from linegate.plans.landing_reports import parse_payloads

    # Made-up payloads, some deliberately broken.
    cases = {
        '{"size":"12"}': 12, ' {"size":"7"} \n': 7, '{"size":"1"} trailing': None, '{"size":"1"}{"size":"2"}': None,
        '{"size":"1"},{"size":"2"}': None, '{"size":"1"}] [{}': None, '{"size":"1"': None, "": None, "[1]": None,
    }
    rows = [(i, "OBJECT_FINALIZE", "o", text) for i, text in enumerate(cases)]
    notices = spark.createDataFrame(rows, "message_id long, event_type string, object_name string, payload string")
    found = {r.message_id: (r.payload_ok, r["size"]) for r in parse_payloads(notices).collect()}
    assert found == {i: (size is not None, size) for i, size in enumerate(cases.values())}
