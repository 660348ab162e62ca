"""Streams and keyed upserts: each file once, restarts add nothing, reruns change nothing.

All files and notices are made up for the test.
"""

import collections
import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from linegate.plans import ingest, landing_reports, run_log, runs
from linegate.sinks.upsert import read_upserted, replace_groups, upsert_by_key
from linegate.streaming import arrivals, ingest_stream, state


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_file_arrivals_emit_each_file_once(spark, workdir):
    landing, out, ckpt = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ckpt"
    _write(f"{landing}/a/one.csv", "x\n")
    _write(f"{landing}/two.txt", "yy\n")
    _write(f"{landing}/empty.txt", "")
    arrivals.start_file_arrivals(spark, landing, out, ckpt).awaitTermination()
    _write(f"{landing}/b/three.csv", "zzz")
    arrivals.start_file_arrivals(spark, landing, out, ckpt).awaitTermination()
    arrivals.start_file_arrivals(spark, landing, out, ckpt).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert sorted(os.path.basename(r.path) for r in rows) == ["one.csv", "three.csv", "two.txt"]
    assert sorted(r.length for r in rows) == [2, 3, 3]


def test_new_files_are_not_looked_up_in_a_task_each(spark, workdir):
    landing, files = f"{workdir}/landing", 40 + spark.sparkContext.defaultParallelism
    for n in range(files):
        _write(f"{landing}/{n}.csv", "header\nx\n")
    alerts = f"t_looked_up_{os.getpid()}"
    query = ingest_stream.start_reject_alerts(spark, landing, alerts, f"{workdir}/ckpt", alerts_location=f"{workdir}/alerts")
    query.awaitTermination()
    assert spark.table(alerts).count() == files
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup(str(query.runId))]
    assert jobs and max(status.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds) < files


NOTICE_SCHEMA = (
    "message_id bigint, publish_time timestamp, event_type string, bucket string, object_name string, "
    "generation bigint, event_time timestamp, payload string"
)


def _notice(mid, kind, name, gen, minute):
    t = dt.datetime(2024, 3, 1, 12, minute)
    return (mid, t, kind, "b", name, gen, t, "{}")


def test_notice_streams_match_batch(spark, workdir):
    source = f"{workdir}/notices"
    steps = [
        [_notice(1, "OBJECT_FINALIZE", "x", 1, 0), _notice(2, "OBJECT_FINALIZE", "y", 1, 1)],
        [_notice(1, "OBJECT_FINALIZE", "x", 1, 0), _notice(3, "OBJECT_DELETE", "y", 1, 5),
         _notice(4, "OBJECT_FINALIZE", "x", 2, 6)],
        [_notice(5, "OBJECT_DELETE", "x", 1, 3), _notice(2, "OBJECT_FINALIZE", "y", 1, 1)],
    ]
    table = f"t_state_{os.getpid()}"
    for rows in steps:
        spark.createDataFrame(rows, NOTICE_SCHEMA).write.mode("append").parquet(source)
        state.start_notice_dedup(spark, source, NOTICE_SCHEMA, f"{workdir}/dedup", f"{workdir}/ck1").awaitTermination()
        state.start_object_state(spark, source, NOTICE_SCHEMA, table, f"{workdir}/state", f"{workdir}/ck2").awaitTermination()
    dedup = spark.read.parquet(f"{workdir}/dedup")
    assert sorted(r.message_id for r in dedup.collect()) == [1, 2, 3, 4, 5]
    got = {(r.object_name, r.generation, r.state) for r in read_upserted(spark, table).collect()}
    batch = landing_reports.object_state_from_notices(spark.read.parquet(source))
    assert got == {(r.object_name, r.generation, r.state) for r in batch.collect()} == {("x", 2, "live"), ("y", 1, "deleted")}


HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"


def _trip(i):
    # A made-up valid trip line.
    return f"1,2024-03-05 08:15:00,2024-03-05 08:32:10,1,{i}.5,1,N,142,236,1,15.5,0.5,0.5,3.0,0,0.3,19.8"


def test_upsert_by_source_line_is_idempotent(spark, workdir):
    schema = "object_name string, line_no bigint, line string"
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, _trip(1)), ("a.csv", 3, _trip(2)), ("a.csv", 4, "bad"),
             ("b.csv", 1, HEADER), ("b.csv", 2, _trip(3))]
    df = spark.createDataFrame(lines, schema)
    objects = spark.createDataFrame([("a.csv",), ("b.csv",)], "object_name string")
    table, loc = f"t_upsert_{os.getpid()}", f"{workdir}/target"
    ingest.upsert_by_source_line(df, objects, table, loc)
    first = collections.Counter(tuple(r) for r in read_upserted(spark, table).collect())
    ingest.upsert_by_source_line(df, objects, table, loc)
    assert collections.Counter(tuple(r) for r in read_upserted(spark, table).collect()) == first
    assert sorted((r.object_name, r.line_no) for r in read_upserted(spark, table).collect()) == [
        ("a.csv", 2), ("a.csv", 3), ("b.csv", 2)]
    # Object a is rewritten without line 3: its row goes away; b is untouched.
    rewritten = spark.createDataFrame([("a.csv", 1, HEADER), ("a.csv", 2, _trip(1))], schema)
    ingest.upsert_by_source_line(rewritten, objects.where("object_name = 'a.csv'"), table, loc)
    assert sorted((r.object_name, r.line_no) for r in read_upserted(spark, table).collect()) == [
        ("a.csv", 2), ("b.csv", 2)]


def test_reject_kinds_by_bucket_adds_up(spark, tables):
    from linegate import jobs

    rows = jobs.reject_kinds_by_bucket(spark, tables).collect()
    summary = jobs.reject_summary_by_object(spark, tables).collect()
    rejected = sum(r.parser_rejects + r.unloadable for r in summary)
    assert sum(r.rejected_lines for r in rows) == rejected
    assert all(0 < r.share <= 1 for r in rows)


def test_payload_parse_matches_python_json(spark, data_root):
    import json

    from linegate.plans import landing_reports

    for scale in ["sf0.01", "odd"]:
        notices = spark.read.parquet(f"{data_root}/{scale}/object_notices.parquet")
        parsed = landing_reports.parse_payloads(notices).selectExpr("*", "unix_micros(time_created) AS micros")
        got = {r.message_id: r for r in parsed.collect()}
        raw = {r.message_id: r.payload for r in notices.select("message_id", "payload").collect()}
        assert set(got) == set(raw)
        for mid, payload in raw.items():
            try:
                obj = json.loads(payload)
            except (ValueError, TypeError):
                obj = None
            row = got[mid]
            assert row.payload_ok == isinstance(obj, dict), payload
            if isinstance(obj, dict):
                assert row.size == (int(obj["size"]) if obj.get("size") is not None else None)
                assert row.content_type == obj.get("contentType")
                assert row.payload_generation == (int(obj["generation"]) if obj.get("generation") is not None else None)
                if obj.get("timeCreated"):
                    text = obj["timeCreated"].replace("Z", "+00:00")
                    want = dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
                    assert row.micros == int(want.timestamp()) * 1_000_000 + want.microsecond
            else:
                assert (row.size, row.content_type, row.time_created, row.payload_generation) == (None,) * 4


def test_reject_kind_trend_by_week(spark, tables):
    import datetime as dt

    from linegate import jobs

    rows = jobs.reject_kind_trend_by_week(spark, tables).collect()
    by_bucket = {}
    for r in jobs.reject_kinds_by_bucket(spark, tables).collect():
        by_bucket[(r.bucket, r.error_kind)] = r.rejected_lines
    weekly = {}
    for r in rows:
        assert r.upload_week.weekday() == 0 and isinstance(r.upload_week, dt.date)
        weekly[(r.bucket, r.error_kind)] = weekly.get((r.bucket, r.error_kind), 0) + r.rejected_lines
    assert weekly == by_bucket
    objects = spark.read.parquet(f"{tables}/landing_objects.parquet").where("kind = 'trip_csv'")
    weeks = {
        (r.bucket, (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.m)).date())
        for r in objects.selectExpr("bucket", "unix_micros(uploaded_at) AS m").collect()
    }
    starts = {(b, d - dt.timedelta(days=d.weekday())) for b, d in weeks}
    assert {(r.bucket, r.upload_week) for r in rows} <= starts


def test_notice_dedup_with_bounded_state(spark, workdir):
    source = f"{workdir}/notices"
    rows = [_notice(1, "OBJECT_FINALIZE", "x", 1, 0), _notice(1, "OBJECT_FINALIZE", "x", 1, 0),
            _notice(2, "OBJECT_FINALIZE", "y", 1, 1)]
    spark.createDataFrame(rows, NOTICE_SCHEMA).write.parquet(source)
    state.start_notice_dedup(spark, source, NOTICE_SCHEMA, f"{workdir}/out", f"{workdir}/ck",
                             keep_ids_for="1 day").awaitTermination()
    assert sorted(r.message_id for r in spark.read.parquet(f"{workdir}/out").collect()) == [1, 2]


def _forget(spark, *tables):
    """Take external tables out of the catalog, as a new session finds it; their files stay."""
    for table in tables:
        spark.sql(f"DROP TABLE {table}")


def _ingest(spark, workdir, tag, checkpoint="ck", **options):
    valid, invalid = (f"t_{side}_{tag}_{os.getpid()}" for side in ("valid", "invalid"))
    query = ingest_stream.start_ingest_stream(
        spark, f"{workdir}/in", valid, invalid, f"{workdir}/{checkpoint}",
        valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid", **options,
    )
    query.awaitTermination()
    return valid, invalid


def test_stream_resumes_after_the_catalog_forgot_its_tables(spark, workdir):
    _write(f"{workdir}/in/a.csv", f"{HEADER}\n{_trip(1)}\nbad\n")
    _forget(spark, *_ingest(spark, workdir, "resume"))
    _write(f"{workdir}/in/b.csv", f"{HEADER}\n{_trip(2)}\n")
    valid, invalid = _ingest(spark, workdir, "resume")
    assert sorted(r.trip_distance for r in spark.table(valid).collect()) == [1.5, 2.5]
    assert [r.raw_line for r in spark.table(invalid).collect()] == ["bad"]


def test_stream_with_another_checkpoint_is_refused(spark, workdir):
    _write(f"{workdir}/in/a.csv", f"{HEADER}\n{_trip(1)}\n")
    valid, _ = _ingest(spark, workdir, "owner")
    with pytest.raises(ingest_stream.CheckpointMismatchError):
        _ingest(spark, workdir, "owner", checkpoint="other")
    assert spark.table(valid).count() == 1


def test_strict_stream_fails_before_it_writes(spark, workdir):
    # The second trip's pick-up time is no time, which only the load finds out.
    _write(f"{workdir}/in/a.csv", f"{HEADER}\n{_trip(1)}\n{_trip(2).replace('2024-03-05 08:15:00', 'soon')}\nbad\n")
    with pytest.raises(StreamingQueryException):
        _ingest(spark, workdir, "strict", on_unloadable="fail")
    for side in ("valid", "invalid"):
        assert spark.table(f"t_{side}_strict_{os.getpid()}").count() == 0


ODD_NAMES = ["with space.csv", "a+b.csv", "100%.csv", "größe.csv", "50%20off.csv"]


def test_objects_are_found_by_any_name(spark, workdir):
    for i, name in enumerate(ODD_NAMES):
        _write(f"{workdir}/in/{name}", f"{HEADER}\n{_trip(i)}\nbad\n")
    _write(f"{workdir}/in/other.csv", f"{HEADER}\n{_trip(9)}\n")
    valid, alerts = f"t_named_{os.getpid()}", f"t_alerts_{os.getpid()}"
    objects = spark.createDataFrame([(n,) for n in ODD_NAMES], "object_name string")
    ingest.ingest_objects(
        spark, f"{workdir}/in", objects, valid, f"{valid}_bad",
        valid_location=f"{workdir}/named", invalid_location=f"{workdir}/named_bad",
    )
    assert sorted(r.object_name for r in spark.table(valid).collect()) == sorted(ODD_NAMES)
    ingest_stream.start_reject_alerts(
        spark, f"{workdir}/in", alerts, f"{workdir}/ck", alerts_location=f"{workdir}/alerts"
    ).awaitTermination()
    assert {(r.object_name, r.reject_rate) for r in spark.table(alerts).collect()} == {(n, 0.5) for n in ODD_NAMES}


def test_rows_of_an_emptied_bucket_stay_removed(spark, workdir):
    table, location = f"t_emptied_{os.getpid()}", f"{workdir}/target"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    upsert_by_key(rows, table, location, ["k"])
    replace_groups(rows.where("false"), rows.where("k = 'a'").select("k"), table, location, ["k"])
    _forget(spark, table)
    upsert_by_key(rows.where("k = 'b'"), table, location, ["k"])
    assert [tuple(r) for r in read_upserted(spark, table).collect()] == [("b", 2)]


def test_micro_batches_are_logged_once_also_after_a_replay(spark, workdir):
    landing, ckpt = f"{workdir}/landing", f"{workdir}/ckpt"
    log = runs.RunLog(*(f"t_{part}_{os.getpid()}" for part in ("log_runs", "log_files", "log_summaries")))

    def ingest_arrived():
        ingest_stream.start_ingest_stream(
            spark, landing, f"t_logged_{os.getpid()}", f"t_logged_bad_{os.getpid()}", ckpt,
            valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid", log=log, log_location=f"{workdir}/log",
        ).awaitTermination()
        # The stream writes in a session of its own, so this one's file listings may be out of date.
        for table in (log.runs, log.files, log.summaries):
            spark.catalog.refreshTable(table)

    _write(f"{landing}/a.csv", "\n".join([HEADER, _trip(1), "", _trip(2)]))
    _write(f"{landing}/b.csv", HEADER)
    ingest_arrived()
    _write(f"{landing}/c.csv", "\n".join([HEADER, _trip(3)]))
    ingest_arrived()
    before = spark.table(log.runs).collect()
    # Without its commit the last micro-batch runs again.
    for name in ("1", ".1.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    ingest_arrived()
    after = spark.table(log.runs).collect()
    assert [(r.run_id, r.mode) for r in sorted(after, key=lambda r: r.run_id)] == [(0, "stream"), (1, "stream")]
    assert max(r.committed_at for r in after) > max(r.committed_at for r in before)
    summaries = {r.run_id: (r.files, r.data_lines, r.loaded, r.empty_line) for r in spark.table(log.summaries).collect()}
    assert summaries == {0: (2, 3, 2, 1), 1: (1, 1, 1, 0)}
    lag = run_log.stream_ingest_lag(spark.table(log.runs), spark.table(log.files)).collect()
    assert {r.run_id: r.files for r in lag} == {0: 2, 1: 1}
    assert all(0 <= r.min_lag_s <= r.max_lag_s < 600 for r in lag)
