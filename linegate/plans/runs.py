"""Ingest runs with a commit record: a run's rows count once its log entry is there, and not before.

Both tables are partitioned by ``run_id``. A run writes its valid rows, then its rejected
lines, then the files that it read and a summary of its lines, and last its own row in the
table of runs. That row is the commit. A run that stops earlier leaves rows that
``committed_rows`` does not show. As the next run takes the number after the last committed
one, it overwrites them. It reads the same files again, since only the files of committed
runs count as read.

Runs that share a log must not overlap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegate.operators import classify
from linegate.plans.ingest import FAIL, QUARANTINE, UnloadableRowsError, classify_data_lines, valid_table_schema
from linegate.schemas import LOAD_KINDS, PARSER_KINDS, REJECTS_SCHEMA, TAXI_TRIPS, LineSchema
from linegate.sinks.tables import ensure_table, overwrite_partition
from linegate.sources import lines as line_source

RUN_ID = "run_id"
FILE = ["bucket", "object_name"]
COMMITTED = "committed_at IS NOT NULL"
MODIFIED_AT = "modified_at"

_LOG_COLUMNS = {
    "runs": "mode string, started_at timestamp, committed_at timestamp",
    "files": "run_file_id long, bucket string, object_name string, modified_at timestamp",
    "summaries": "files long, missing_files long, data_lines long, loaded long, "
    + ", ".join(f"{kind} long" for kind in [*PARSER_KINDS, *LOAD_KINDS]),
}


@dataclass(frozen=True)
class RunLog:
    """Names of the three tables of a log: runs, the files that each read, and a summary of each run's lines."""

    runs: str
    files: str
    summaries: str


def ensure_log(spark: SparkSession, log: RunLog, folder: str | None = None) -> None:
    """Create the log's tables where they are missing, below ``folder`` if one is given."""
    for part, columns in _LOG_COLUMNS.items():
        schema = T.StructType.fromDDL(f"{columns}, {RUN_ID} long")
        ensure_table(spark, getattr(log, part), schema, folder and f"{folder}/{part}", partition_by=[RUN_ID])


def ensure_targets(
    spark: SparkSession,
    valid_table: str,
    invalid_table: str,
    schema: LineSchema = TAXI_TRIPS,
    extra: Sequence[str] = (),
    folder: str | None = None,
) -> None:
    """Create the two tables where they are missing, partitioned by run."""
    for name, table, columns in (
        ("valid", valid_table, valid_table_schema(schema, tuple(extra))),
        ("invalid", invalid_table, REJECTS_SCHEMA),
    ):
        wanted = T.StructType([*columns.fields, T.StructField(RUN_ID, T.LongType())])
        ensure_table(spark, table, wanted, folder and f"{folder}/{name}", partition_by=[RUN_ID])


def committed_rows(spark: SparkSession, table: str, log: RunLog) -> DataFrame:
    """The rows of ``table`` that committed runs have written, with their ``run_id``."""
    return spark.table(table).join(spark.table(log.runs).where(COMMITTED).select(RUN_ID), RUN_ID, "left_semi")


def next_run_id(spark: SparkSession, log: RunLog) -> int:
    """The number after the last committed run; a run that stopped early had it too."""
    return (spark.table(log.runs).where(COMMITTED).agg(F.max(RUN_ID)).first()[0] or 0) + 1


def load_run(
    parsed: DataFrame,
    files: DataFrame,
    valid_table: str,
    invalid_table: str,
    log: RunLog,
    *,
    on_unloadable: str = QUARANTINE,
    schema: LineSchema = TAXI_TRIPS,
    keep: Sequence[str] = (),
) -> int:
    """Load classified lines, which the caller has persisted, as one run and return its ``run_id``.

    ``files`` (bucket, object_name, modified_at) names what the run reads; it must not depend on the log's
    tables. With ``on_unloadable="fail"`` an unloadable line stops the run before it writes anything.
    """
    spark = parsed.sparkSession
    started = dt.datetime.now(dt.UTC)
    if on_unloadable == FAIL:
        unloadable = classify.unloadable_lines(parsed)
        if count := unloadable.count():
            raise UnloadableRowsError(unloadable, count)
    run_id = next_run_id(spark, log)
    counted, outcomes = classify.observe_outcomes(parsed)
    overwrite_partition(classify.loadable_rows(counted, schema, keep=keep), valid_table, RUN_ID, run_id)
    overwrite_partition(classify.rejected_lines(parsed), invalid_table, RUN_ID, run_id)
    log_run(files, log, run_id, "batch", started, outcomes.get)
    return run_id


def log_run(files: DataFrame, log: RunLog, run_id: int, mode: str, started: dt.datetime, outcomes: dict[str, int]) -> None:
    """Log a run's files and the counts of its lines, then the run itself, which commits it.

    A run that is logged again under the same number replaces its former entries.
    """
    spark = files.sparkSession
    last = spark.table(log.files).where(F.col(RUN_ID) != run_id).agg(F.max("run_file_id")).first()[0] or 0
    entries = files.select((F.monotonically_increasing_id() + last + 1).alias("run_file_id"), *FILE, MODIFIED_AT)
    overwrite_partition(entries, log.files, RUN_ID, run_id)
    count = spark.table(log.files).where(F.col(RUN_ID) == run_id).count()
    one = spark.range(1)
    numbers = {"files": count, "missing_files": 0, **outcomes}
    summary = one.select(*[F.lit(n).cast("long").alias(name) for name, n in numbers.items()])
    overwrite_partition(summary, log.summaries, RUN_ID, run_id)
    run = one.select(
        F.lit(mode).alias("mode"), F.lit(started).alias("started_at"), F.lit(dt.datetime.now(dt.UTC)).alias("committed_at")
    )
    overwrite_partition(run, log.runs, RUN_ID, run_id)


def file_names(path: Column) -> list[Column]:
    """Bucket (empty for paths without one) and object name of a file's decoded path."""
    parts = r"(?s)\A(?:[^:/]+:(?://([^/]*))?)?/*(.*)\z"
    return [F.regexp_extract(path, parts, n).alias(name) for n, name in enumerate(FILE, start=1)]


def unread_files(spark: SparkSession, path: str, log: RunLog) -> DataFrame:
    """Files of a path or glob (path, bucket, object_name, modified_at) that no committed run has read as they are now."""
    # The listing alone is read: contents are left out of the scan.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    listed = listed.select("path", *file_names(F.col("path")), F.col("modificationTime").alias(MODIFIED_AT))
    read = committed_rows(spark, log.files, log).select(*FILE, MODIFIED_AT)
    return listed.join(read, [*FILE, MODIFIED_AT], "left_anti")


def ingest_new_files(
    spark: SparkSession,
    path: str,
    valid_table: str,
    invalid_table: str,
    log: RunLog,
    *,
    on_unloadable: str = FAIL,
    schema: LineSchema = TAXI_TRIPS,
) -> int | None:
    """Load those CSV files of a path that are new or changed since a committed run read them.

    Valid rows carry ``object_name``. Returns the run's number, or None if there was nothing to load. The tables must
    exist (``ensure_targets`` with ``extra=["object_name"]``, ``ensure_log``).
    """
    # The choice is written down first, as it depends on the log.
    files = unread_files(spark, path, log).checkpoint()
    paths = [line_source.literal_path(r.path) for r in files.select("path").toLocalIterator()]
    if not paths:
        return None
    numbered = line_source.numbered_lines(line_source.scan_text(spark, paths))
    object_name = file_names(line_source.decoded_path(F.col(line_source.FILE_PATH)))[1]
    rows, data = classify_data_lines(numbered.withColumn("object_name", object_name), schema, ("object_name",))
    try:
        return load_run(
            data, files, valid_table, invalid_table, log, on_unloadable=on_unloadable, schema=schema, keep=["object_name"]
        )
    finally:
        rows.unpersist()
