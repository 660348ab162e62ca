"""The log of ingest runs: audits of what each run did, and catching up on files that no run has read.

A run is a row of ``ingest_runs`` (``run_id``, ``mode``, ``started_at``,
``committed_at``); ``ingest_run_files`` lists the files it read with the
modification time of the version read. A run without ``committed_at`` stopped
early and wrote nothing. Runs that start again read the same files, and a log
entry may be written twice, so files are counted once per run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.functions.timestamps import seconds_between
from linegate.operators import classify
from linegate.plans.line_reports import classified_data_lines
from linegate.plans.runs import COMMITTED, FILE, RunLog, load_run
from linegate.schemas import LOAD_KINDS, PARSER_KINDS, TAXI_TRIPS, LineSchema
from linegate.sinks.tables import dynamic_partition_overwrite


def stream_ingest_lag(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Per committed micro-batch: its files and the seconds from their arrival to its commit."""
    files = run_files.groupBy("run_id", *FILE).agg(F.min("modified_at").alias("modified_at"))
    batches = runs.where(COMMITTED).where(F.col("mode") == "stream").select("run_id", "committed_at")
    lag = seconds_between(F.col("modified_at"), F.col("committed_at"))
    return files.join(batches, "run_id").groupBy("run_id", "committed_at").agg(
        F.count(F.lit(1)).alias("files"),
        F.min(lag).alias("min_lag_s"),
        F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def ingest_summary_by_run(
    runs: DataFrame, run_files: DataFrame, objects: DataFrame, lines: DataFrame, schema: LineSchema = TAXI_TRIPS
) -> DataFrame:
    """Per committed run: files read, listed files that do not exist, data lines, loaded rows and rejects by kind.

    Lines are parsed and counted once per object, then the counts are added up
    over the runs that read the object.
    """
    kinds = [*PARSER_KINDS, *LOAD_KINDS]
    kind = F.col(classify.ERROR_KIND)
    counts = ["data_lines", "loaded", *kinds]
    per_object = classified_data_lines(lines, schema).groupBy("object_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(kind.isNull()).alias("loaded"),
        *[F.count_if(kind == k).alias(k) for k in kinds],
    )
    known = objects.select(*FILE, F.lit(True).alias("_known")).join(per_object, "object_name", "left")
    committed = runs.where(COMMITTED).select("run_id")
    read = run_files.select("run_id", *FILE).distinct().join(known, FILE, "left")
    per_run = read.groupBy("run_id").agg(
        F.count("_known").alias("files"),
        F.count_if(F.col("_known").isNull()).alias("missing_files"),
        *[F.sum(c).alias(c) for c in counts],
    )
    zero = F.lit(0).cast("bigint")
    return committed.join(per_run, "run_id", "left").select(
        "run_id", *[F.coalesce(c, zero).alias(c) for c in ["files", "missing_files", *counts]]
    )


def missed_objects(objects: DataFrame, runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Objects whose present version no committed run has read."""
    read = run_files.join(runs.where(COMMITTED).select("run_id"), "run_id", "left_semi")
    return objects.join(read.select(*FILE, F.col("modified_at").alias("uploaded_at")), [*FILE, "uploaded_at"], "left_anti")


def first_loads(objects: DataFrame, runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Objects whose present version a committed run has read, with the ``run_id`` of the first one to commit."""
    present = run_files.join(objects.select(*FILE, F.col("uploaded_at").alias("modified_at")), [*FILE, "modified_at"])
    read = present.join(runs.where(COMMITTED).select("run_id", "committed_at"), "run_id")
    first = F.min(F.struct("committed_at", "run_id"))
    return read.groupBy(*FILE).agg(first.alias("_first")).select(*FILE, "_first.run_id")


def track_object_delivery(objects: DataFrame, notices: DataFrame, runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Each object from its notice through all runs: when it was announced, how often it was read and loaded, its status.

    A load is a read by a committed run. ``status`` is the first that fits of: ``repeated`` (loaded more than once),
    ``loaded``, ``outdated`` (only an older version was loaded), ``interrupted`` (read by runs that stopped early), ``unread``.
    """
    key = [*FILE, "generation"]
    announced = notices.where("event_type = 'OBJECT_FINALIZE'").groupBy(*key).agg(F.min("publish_time").alias("announced_at"))
    age = F.col("uploaded_at") - F.col("modified_at")
    none = F.expr("INTERVAL '0' SECOND")
    # A run counts once for an object, however often it lists it.
    per_run = run_files.join(objects.select(*FILE, "uploaded_at"), FILE).groupBy("run_id", *FILE).agg(
        F.bool_or(age == none).alias("present"), F.bool_or(age > none).alias("older")
    )
    committed = F.col("committed_at").isNotNull()
    read = per_run.join(runs.select("run_id", "committed_at"), "run_id").groupBy(*FILE).agg(
        F.count_if("present").alias("reads"),
        F.count_if(F.col("present") & committed).alias("loads"),
        F.min(F.when(F.col("present"), F.col("committed_at"))).alias("first_loaded_at"),
        F.bool_or(F.col("older") & committed).alias("_outdated"),
    )
    reads, loads = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("reads", "loads"))
    status = (
        F.when(loads > 1, "repeated").when(loads == 1, "loaded").when(F.col("_outdated"), "outdated")
        .when(reads > 0, "interrupted").otherwise("unread")
    )
    return objects.join(announced, key, "left").join(read, FILE, "left").select(
        "object_name", "bucket", "uploaded_at", "announced_at",
        reads.alias("reads"), loads.alias("loads"), "first_loaded_at", status.alias("status"),
    )


def ingest_missed_objects(
    spark: SparkSession,
    lines: DataFrame,
    objects: DataFrame,
    valid_table: str,
    invalid_table: str,
    log: RunLog,
    schema: LineSchema = TAXI_TRIPS,
) -> int | None:
    """Load every missed object's lines as one run of ``log``; return its number, or None if nothing was missed.

    ``lines`` has object_name, line_no and line. The tables are those of ``runs.ensure_targets`` (with object_name) and
    ``runs.ensure_log``. A run that stops early counts for nothing, and the next one loads its objects.
    """
    # The choice of objects is written down before anything else, as the log that it depends on changes below.
    missed = missed_objects(objects, spark.table(log.runs), spark.table(log.files)).select(
        *FILE, F.col("uploaded_at").alias("modified_at")
    ).checkpoint()
    if missed.isEmpty():
        return None
    parsed = classified_data_lines(lines.join(missed, "object_name", "left_semi"), schema)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return load_run(parsed, missed, valid_table, invalid_table, log, schema=schema, keep=["object_name"])
    finally:
        parsed.unpersist()


def store_summaries(summaries: DataFrame, log: RunLog) -> None:
    """Write summaries of earlier runs (see ``ingest_summary_by_run``) to the log, replacing those of the same runs."""
    spark = summaries.sparkSession
    names = [c for c in spark.table(log.summaries).columns]
    with dynamic_partition_overwrite(spark):
        summaries.select(*names).write.insertInto(log.summaries, overwrite=True)


# Result SQL (DuckDB, tables registered as views under their names).

STREAM_INGEST_LAG_SQL = """
WITH f AS (
  SELECT run_id, bucket, object_name, min(modified_at) AS modified_at FROM ingest_run_files GROUP BY ALL)
SELECT run_id, committed_at, count(*) AS files,
       min(epoch_us(committed_at) - epoch_us(modified_at)) / 1e6 AS min_lag_s,
       avg(epoch_us(committed_at) - epoch_us(modified_at)) / 1e6 AS avg_lag_s,
       max(epoch_us(committed_at) - epoch_us(modified_at)) / 1e6 AS max_lag_s
FROM f JOIN ingest_runs USING (run_id)
WHERE mode = 'stream' AND committed_at IS NOT NULL
GROUP BY run_id, committed_at
"""

TRACK_OBJECT_DELIVERY_SQL = """
WITH o AS (SELECT * FROM landing_objects WHERE kind = 'trip_csv'),
r AS (
  SELECT o.object_name, r.run_id, r.committed_at,
         bool_or(f.modified_at = o.uploaded_at) AS present, bool_or(f.modified_at < o.uploaded_at) AS older
  FROM o JOIN ingest_run_files f USING (bucket, object_name) JOIN ingest_runs r USING (run_id)
  GROUP BY ALL),
s AS (
  SELECT o.object_name, o.bucket, o.uploaded_at,
         (SELECT min(n.publish_time) FROM object_notices n
          WHERE n.event_type = 'OBJECT_FINALIZE' AND n.bucket = o.bucket AND n.object_name = o.object_name
            AND n.generation = o.generation) AS announced_at,
         (SELECT count(*) FROM r WHERE r.object_name = o.object_name AND present) AS reads,
         (SELECT count(committed_at) FROM r WHERE r.object_name = o.object_name AND present) AS loads,
         (SELECT min(committed_at) FROM r WHERE r.object_name = o.object_name AND present) AS first_loaded_at,
         (SELECT count(committed_at) FROM r WHERE r.object_name = o.object_name AND older) AS older_loads
  FROM o)
SELECT * EXCLUDE (older_loads),
       CASE WHEN loads > 1 THEN 'repeated' WHEN loads = 1 THEN 'loaded' WHEN older_loads > 0 THEN 'outdated'
            WHEN reads > 0 THEN 'interrupted' ELSE 'unread' END AS status
FROM s
"""
