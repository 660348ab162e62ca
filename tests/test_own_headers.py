"""Files loaded by their own headers, whole-file streams and the rewrite by month. All files are made up for the test."""

import datetime as dt
import os

import pytest

from linegate.functions import csv_fields
from linegate.plans import compaction, ingest, own_headers
from linegate.schemas import TAXI_TRIPS
from linegate.sinks import tables
from linegate.streaming import ingest_stream

HEADER = TAXI_TRIPS.header


def trip(pickup_zone: int, dropoff_zone: int = 236, flag: str = "N", tip: str = "3.0") -> str:
    return (f"1,2024-03-05 08:15:00,2024-03-05 08:32:10,1,2.5,1,{flag},{pickup_zone},{dropoff_zone},1,"
            f"15.5,0.5,0.5,{tip},0,0.3,19.8")


def put(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def swapped(line: str, a: int, b: int) -> str:
    fields = line.split(",")
    fields[a], fields[b] = fields[b], fields[a]
    return ",".join(fields)


def load(spark, workdir, tag):
    valid, invalid = f"t_own_{tag}_{os.getpid()}", f"t_own_bad_{tag}_{os.getpid()}"
    own_headers.ingest_by_header_names(
        spark, f"{workdir}/in", valid, invalid, on_unloadable=ingest.QUARANTINE,
        valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid",
    )
    rows = sorted((r.object_name, r.PULocationID, r.DOLocationID, r.store_and_fwd_flag) for r in spark.table(valid).collect())
    return rows, sorted(r.raw_line for r in spark.table(invalid).collect())


def test_each_file_is_read_by_its_own_header(spark, workdir):
    put(f"{workdir}/in/a/standard.csv", f"{HEADER}\n{trip(1)}\nbad\n{HEADER}\n")
    put(f"{workdir}/in/none.csv", f"{trip(2)}\n{trip(3)}")
    put(f"{workdir}/in/mark.csv", f"\ufeff{HEADER.upper()}\r\n{trip(4)}\r\n")
    put(f"{workdir}/in/marked_data.csv", f"\ufeff{trip(5)}\n")
    put(f"{workdir}/in/swapped.csv", "\n".join([swapped(HEADER, 7, 8), swapped(trip(6, 60), 7, 8), "1,2", swapped(HEADER, 7, 8)]))
    # The flag comes last here: one is quoted with a comma, one never closes its quote.
    put(f"{workdir}/in/flag_last.csv", "\n".join([
        swapped(HEADER, 6, 16), swapped(trip(7, flag="F"), 6, 16).replace(",F", ',"a,""b"'),
        swapped(trip(8, flag="F"), 6, 16).replace(",F", ',"open'), swapped(trip(9, flag="F"), 6, 16).removesuffix(",F"),
    ]))
    put(f"{workdir}/in/twice.csv", f"{HEADER.replace('extra', 'mta_tax')}\n{trip(10)}\n")
    put(f"{workdir}/in/empty.csv", "")
    rows, rejects = load(spark, workdir, "mixed")
    assert rows == [
        ("a/standard.csv", 1, 236, "N"), ("flag_last.csv", 7, 236, 'a,"b'), ("flag_last.csv", 8, 236, "open"),
        ("mark.csv", 4, 236, "N"), ("marked_data.csv", 5, 236, "N"), ("none.csv", 2, 236, "N"), ("none.csv", 3, 236, "N"),
        ("swapped.csv", 6, 60, "N"), ("twice.csv", 10, 236, "N"),
    ]
    assert rejects == sorted([
        "bad", HEADER, "1,2", swapped(HEADER, 7, 8), swapped(trip(9, flag="F"), 6, 16).removesuffix(",F"),
        HEADER.replace("extra", "mta_tax"),
    ])


@pytest.mark.parametrize(("line", "expected"), [
    ("a,b,c", "c,a,b"), ("a,b,c,d", "c,a,b"), ("a,b", "a,b"), ("", ""), ("a\r,b,c", "a\r,b,c"),
    ('a,b,"c', '"c",a,b'), ('a,"b,b",""""', '"""",a,"b,b"'), ("a,b,c\r", "c,a,b"),
])
def test_fields_in_order(spark, line, expected):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(line,)], "line string")
    assert rows.select(csv_fields.in_order(F.col("line"), F.lit([2, 0, 1]), 3)).first()[0] == expected


def test_stream_loads_whole_files_or_nothing(spark, workdir):
    names = [f"t_whole_{side}_{os.getpid()}" for side in ("valid", "invalid", "failures")]

    def run():
        ingest_stream.start_whole_file_ingest(
            spark, f"{workdir}/in", *names, f"{workdir}/ck", valid_location=f"{workdir}/valid",
            invalid_location=f"{workdir}/invalid", failures_location=f"{workdir}/failures",
        ).awaitTermination()

    unloadable = trip(3, tip="nan")
    put(f"{workdir}/in/good.csv", f"{HEADER}\n{trip(1)}\n{trip(1)}\nbad\n")
    put(f"{workdir}/in/with space.csv", f"{HEADER}\n{trip(2)}\nworse\n{unloadable}\n")
    run()
    put(f"{workdir}/in/later.csv", f"{HEADER}\n{trip(4)}\n")
    run()
    run()
    valid, invalid, failures = (spark.table(n).collect() for n in names)
    assert sorted((r.object_name, r.PULocationID) for r in valid) == [("good.csv", 1), ("good.csv", 1), ("later.csv", 4)]
    assert [r.raw_line for r in invalid] == ["bad"]
    assert [(r.object_name, r.raw_line, r.error_column) for r in failures] == [("with space.csv", unloadable, "tip_amount")]


def test_only_folders_of_named_objects_are_read(spark, workdir):
    put(f"{workdir}/in/2024-03/[a].csv", f"{HEADER}\n{trip(1)}\n")
    put(f"{workdir}/in/2024-03/deep/b.csv", f"{HEADER}\n{trip(2)}\n")
    put(f"{workdir}/in/20{{24}}/c.csv", f"{HEADER}\n{trip(3)}\n")
    # Reading this file would fail: its second line is not UTF-8.
    os.makedirs(f"{workdir}/in/2024-04")
    with open(f"{workdir}/in/2024-04/d.csv", "wb") as fh:
        fh.write(b"header\n\xff\n")
    objects = spark.createDataFrame([("2024-03/[a].csv",), ("2024-03/deep/b.csv",), ("20{24}/c.csv",)], "object_name string")
    assert ingest.folders_of(objects) == ["2024-03", "20{24}"]
    valid = f"t_folders_{os.getpid()}"
    ingest.ingest_objects(
        spark, f"{workdir}/in", objects, valid, f"{valid}_bad",
        valid_location=f"{workdir}/valid", invalid_location=f"{workdir}/invalid",
    )
    assert sorted(r.PULocationID for r in spark.table(valid).collect()) == [1, 2, 3]


def test_rewrite_by_month_keeps_every_row(spark, workdir):
    table = f"t_months_{os.getpid()}"
    times = [dt.datetime(2024, 3, 31, 12), dt.datetime(2024, 3, 1, 12), dt.datetime(2009, 1, 5), None]
    rows = [(t, flag) for t in times for flag in ("", "N", "N")]
    for row in rows:
        tables.append_table(spark.createDataFrame([row], "tpep_pickup_datetime timestamp, flag string"), table, f"{workdir}/old")
    for run in ("first", "second"):
        former = compaction.compact_by_month(spark, table, f"{workdir}/{run}")
        assert spark.table(former).count() == len(rows)
        got = spark.table(table).collect()
        assert sorted(map(str, ((r[0], r[1]) for r in got))) == sorted(map(str, rows))
        assert {r.pickup_month for r in got} == {"2024-03", "2009-01", None}
        assert len(spark.table(table).inputFiles()) == 3


def test_failed_rewrite_leaves_the_table(spark, workdir):
    table = f"t_intact_{os.getpid()}"
    tables.append_table(spark.createDataFrame([(1, "N")], "id int, flag string"), table, f"{workdir}/old")
    with pytest.raises(Exception, match="tpep_pickup_datetime"):
        compaction.compact_by_month(spark, table, f"{workdir}/new")
    assert spark.table(table).columns == ["id", "flag"]
