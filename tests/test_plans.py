"""Plan shapes that matter at scale."""

import re

from linegate.operators import classify
from linegate.sources.lines import read_lines_skip_header


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classifier_runs_without_python_and_tokenizes_once(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/trip_lines.parquet").selectExpr("line AS value")
    df = classify.invalid_lines(classify.parse_lines(lines))
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "Generate" in plan


def test_code_for_parsing_lines_is_small_enough_to_be_compiled(spark, workdir, capsys):
    spark.createDataFrame([("1,x",)], "value string").write.parquet(f"{workdir}/lines")
    classify.parse_lines(spark.read.parquet(f"{workdir}/lines")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000


def test_header_removal_never_shuffles_lines(spark, workdir):
    import os

    os.makedirs(f"{workdir}/in")
    for n in range(3):
        with open(f"{workdir}/in/f{n}.csv", "w") as fh:
            fh.write("h\n" + "\n".join(f"line {n} {i}" for i in range(50)))
    df = read_lines_skip_header(spark, f"{workdir}/in")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert df.count() == 150


def test_ingest_outputs_read_one_persisted_parse(spark, workdir):
    import os

    from linegate.plans import ingest
    from linegate.sources import lines as line_source

    os.makedirs(f"{workdir}/in")
    for n in range(2):
        with open(f"{workdir}/in/f{n}.csv", "w") as fh:
            # Made-up trip lines under a header.
            fh.write("header\n" + "\n".join(
                f"1,2024-03-05 08:15:00,2024-03-05 08:32:10,1,{i}.5,1,N,142,236,1,15.5,0.5,0.5,3.0,0,0.3,19.8"
                for i in range(20)))
    numbered = line_source.numbered_lines(line_source.scan_text(spark, f"{workdir}/in"))
    slim, data = ingest.classify_data_lines(numbered)
    try:
        assert slim.is_cached
        plan = _plan(data)
        assert "InMemoryTableScan" in plan
        assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
        assert data.count() == 40
    finally:
        slim.unpersist()


def test_parse_reads_its_input_once(spark, workdir):
    import os

    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/f.csv", "w") as fh:
        fh.write("header\nx\n")
    lines = spark.read.text(f"{workdir}/in")
    assert _plan(classify.diagnostics(classify.parse_lines(lines))).count("FileScan text") == 1
    # Finding each file's first line takes one more read.
    lines = read_lines_skip_header(spark, f"{workdir}/in")
    assert _plan(classify.diagnostics(classify.parse_lines(lines))).count("FileScan text") == 2


def test_unloadable_rows_of_a_failed_load_are_kept(spark, workdir):
    import pytest

    from linegate.plans import ingest
    from linegate.schemas import TAXI_TRIPS

    # A made-up trip on a day that does not exist.
    with open(f"{workdir}/a.csv", "w", encoding="utf-8") as file:
        file.write(f"{TAXI_TRIPS.header}\n1,2024-02-31 10:00:00,2024-03-01 10:09:00,1,1.5,1,N,4,5,1,9.5,0,0.5,1,0,0.3,11.3")
    with pytest.raises(ingest.UnloadableRowsError) as failed:
        ingest.ingest_csv(spark, f"{workdir}/a.csv", "never_made", "never_made_either")
    assert failed.value.rows.storageLevel.useMemory
    assert [r.error_kind for r in failed.value.rows.collect()] == ["bad_timestamp"]
