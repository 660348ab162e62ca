"""File, table and stream cases: header removal, line ends, sinks, reruns and replays.

All files are made up for the test and written to a new temporary folder.
"""

import collections
import gzip
import os

import pytest
from pyspark.sql import functions as F

from linegate.operators import classify
from linegate.plans import ingest
from linegate.sinks import tables
from linegate.sources.lines import NoInputFilesError, UnreadableFileError, read_lines, read_lines_skip_header
from linegate.streaming import ingest_stream

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount")


def trip(i: int) -> str:
    # A made-up valid trip line, different for every i.
    return f"{1 + i % 2},2024-03-05 08:15:00,2024-03-05 08:32:10,1,{i % 50}.5,1,N,{1 + i % 265},236,1,15.5,0.5,0.5,3.0,0,0.3,19.8"


def write(path: str, text: str, gz: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)


def test_headers_removed_per_file_across_splits(spark, workdir):
    for n in range(3):
        write(f"{workdir}/in/plain{n}.csv", "\n".join([f"header {n}"] + [trip(n * 10000 + i) for i in range(3000)]) + "\n")
    write(f"{workdir}/in/packed.csv.gz", "\n".join(["header gz"] + [trip(90000 + i) for i in range(3000)]), gz=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ["4096", before]:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            values = [r.value for r in read_lines_skip_header(spark, f"{workdir}/in").collect()]
            assert len(values) == 12000
            assert not any(v.startswith("header") for v in values)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_first_line_dropped_even_when_data_and_repeated_header_kept(spark, workdir):
    write(f"{workdir}/a.csv", "\n".join([trip(1), trip(2), HEADER, trip(3)]))
    values = [r.value for r in read_lines_skip_header(spark, workdir).collect()]
    assert sorted(values) == sorted([trip(2), HEADER, trip(3)])
    parsed = classify.parse_lines(read_lines_skip_header(spark, workdir))
    assert [r.raw_line for r in classify.invalid_lines(parsed).collect()] == [HEADER]


def test_line_ends(spark, workdir):
    with open(f"{workdir}/e.txt", "wb") as fh:
        fh.write(b"h\r\na\rb\n\nlast")
    assert sorted(r.value for r in read_lines(spark, workdir).collect()) == sorted(["h", "a\rb", "", "last"])


def test_bad_utf8_fails(spark, workdir):
    with open(f"{workdir}/bad.txt", "wb") as fh:
        fh.write(b"ok\n\xff\n")
    with pytest.raises(Exception):
        read_lines(spark, workdir).collect()


def test_no_match_fails(spark, workdir):
    with pytest.raises(Exception):
        read_lines(spark, f"{workdir}/nothing-*.txt")
    os.makedirs(f"{workdir}/empty")
    with pytest.raises(NoInputFilesError):
        read_lines(spark, f"{workdir}/empty")


def _names(tag):
    return f"t_{tag}_{os.getpid()}_valid", f"t_{tag}_{os.getpid()}_invalid"


def test_rerun_doubles_and_fresh_catalog_keeps_rows(spark, workdir):
    write(f"{workdir}/in/a.csv", "\n".join([HEADER, trip(1), "", trip(2)]))
    valid, invalid = _names("rerun")
    locs = dict(valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid")
    ingest.ingest_csv(spark, f"{workdir}/in", valid, invalid, **locs)
    ingest.ingest_csv(spark, f"{workdir}/in", valid, invalid, **locs)
    assert spark.table(valid).count() == 4 and spark.table(invalid).count() == 2
    # The catalog forgets the tables (as a new session would); files stay and appends add to them.
    spark.sql(f"DROP TABLE {valid}")
    spark.sql(f"DROP TABLE {invalid}")
    ingest.ingest_csv(spark, f"{workdir}/in", valid, invalid, **locs)
    assert spark.table(valid).count() == 6 and spark.table(invalid).count() == 3


def test_wrong_target_schema_writes_nothing(spark, workdir):
    write(f"{workdir}/in/a.csv", "\n".join([HEADER, trip(1)]))
    valid, invalid = _names("schema")
    spark.sql(f"CREATE TABLE {valid} (a BIGINT) USING parquet LOCATION '{workdir}/valid'")
    with pytest.raises(tables.SchemaMismatchError):
        ingest.ingest_csv(spark, f"{workdir}/in", valid, invalid, invalid_location=f"{workdir}/invalid")
    assert spark.table(valid).count() == 0
    assert not spark.catalog.tableExists(invalid)


def test_strict_mode_fails_before_writing(spark, workdir):
    write(f"{workdir}/in/a.csv", "\n".join([HEADER, trip(1), trip(2).replace(",3.0,", ",nan,")]))
    valid, invalid = _names("strict")
    with pytest.raises(ingest.UnloadableRowsError) as err:
        ingest.ingest_csv(spark, f"{workdir}/in", valid, invalid,
                          valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid")
    assert [r.error_kind for r in err.value.rows.collect()] == ["non_finite"]
    assert not spark.catalog.tableExists(valid) and not spark.catalog.tableExists(invalid)


def test_header_only_file_creates_empty_tables(spark, workdir):
    write(f"{workdir}/in/a.csv", HEADER + "\n")
    valid, invalid = _names("empty")
    ingest.ingest_csv(spark, f"{workdir}/in", valid, invalid, on_unloadable="quarantine",
                      valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid")
    assert spark.table(valid).count() == 0 and spark.table(invalid).count() == 0


def test_stream_restart_and_replay_add_no_duplicates(spark, workdir):
    valid, invalid = _names("stream")
    landing, ckpt = f"{workdir}/landing", f"{workdir}/ckpt"
    write(f"{landing}/a.csv", "\n".join([HEADER, trip(1), "bad"]))
    kw = dict(valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid")
    ingest_stream.start_ingest_stream(spark, landing, valid, invalid, ckpt, **kw).awaitTermination()
    write(f"{landing}/b.csv", "\n".join([HEADER, trip(2)]))
    ingest_stream.start_ingest_stream(spark, landing, valid, invalid, ckpt, **kw).awaitTermination()
    ingest_stream.start_ingest_stream(spark, landing, valid, invalid, ckpt, **kw).awaitTermination()
    assert spark.table(valid).count() == 2 and spark.table(invalid).count() == 1
    # Replaying micro-batch 1 rewrites its own partition.
    batch = spark.read.option("lineSep", "\n").text(f"{landing}/b.csv").select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block_start"),
    )
    ingest_stream.ingest_batch_writer(valid, invalid)(batch, 1)
    assert spark.table(valid).count() == 2 and spark.table(invalid).count() == 1


def test_ingest_objects_loads_only_the_named_objects(spark, workdir):
    write(f"{workdir}/in/keep/a.csv", "\n".join([HEADER, trip(1), trip(2), "bad"]))
    write(f"{workdir}/in/skip/b.csv", "\n".join([HEADER, trip(3)]))
    write(f"{workdir}/in/keep/c.csv.gz", "\n".join([HEADER, trip(4)]), gz=True)
    chosen = spark.createDataFrame([("keep/a.csv",), ("keep/c.csv.gz",), ("keep/a.csv",)], "object_name string")
    valid, invalid = _names("objects")
    ingest.ingest_objects(spark, f"{workdir}/in", chosen, valid, invalid,
                          valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid")
    rows = spark.table(valid).collect()
    assert sorted(r.object_name for r in rows) == ["keep/a.csv", "keep/a.csv", "keep/c.csv.gz"]
    assert spark.table(valid).columns[-1] == "object_name"
    assert [r.raw_line for r in spark.table(invalid).collect()] == ["bad"]


def test_xz_files_are_refused(spark, workdir):
    import lzma

    with lzma.open(f"{workdir}/a.csv.xz", "wt") as file:
        file.write("header\n1,2\n")
    with pytest.raises(UnreadableFileError, match="a.csv.xz"):
        read_lines(spark, workdir)
