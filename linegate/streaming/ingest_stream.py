"""Incremental CSV ingest: every newly arrived file is loaded once, restartably.

The file source hands each new file to exactly one micro-batch (whole files,
never split across batches) and records progress in the checkpoint. Each
micro-batch runs the batch ingest on its lines (header line of each file
removed, lines classified) and writes both tables partitioned by
``batch_id`` with dynamic partition overwrite, so a replayed micro-batch
rewrites its own partitions instead of appending twice. A new checkpoint
starts again at batch 0 and would overwrite earlier batches, so each table
remembers the checkpoint that fills it and any other one is refused.

``reject_alerts`` uses the same per-batch classification to flag files whose
reject rate is above a threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linegate.operators import classify
from linegate.plans.ingest import (
    FAIL,
    QUARANTINE,
    UnloadableRowsError,
    classify_data_lines,
    relative_object_name,
    valid_table_schema,
)
from linegate.plans.runs import MODIFIED_AT, RunLog, ensure_log, file_names, log_run
from linegate.schemas import LOAD_KINDS, PARSER_KINDS, REJECTS_SCHEMA, TAXI_TRIPS, LineSchema
from linegate.sinks.tables import ensure_table, overwrite_partition, table_location
from linegate.sources import lines as line_source
from linegate.streaming.arrivals import start_file_stream

BATCH_ID = "batch_id"
#: Folder beside a table's partitions that names its checkpoint; readers of the table skip it.
_OWNER = "_checkpoint"


class CheckpointMismatchError(ValueError):
    """Raised when a stream starts on tables that another checkpoint fills."""


def claim_table(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Let only streams with this checkpoint write to ``table``."""
    marker = f"{table_location(spark, table)}/{_OWNER}"
    wanted = checkpoint.rstrip("/")
    try:
        owner = spark.read.text(marker).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        owner = None
    if owner is None:
        spark.createDataFrame([(wanted,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    elif owner.value != wanted:
        raise CheckpointMismatchError(f"table {table} is filled by checkpoint {owner.value}, not {wanted}")


def arriving_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of new files with their file path and split start."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(
        "value",
        F.col("_metadata.file_path").alias(line_source.FILE_PATH),
        F.col("_metadata.file_block_start").alias(line_source._BLOCK_START),
        F.col("_metadata.file_modification_time").alias(MODIFIED_AT),
    )


def number_batch(batch: DataFrame) -> DataFrame:
    """Number the lines of one micro-batch (the id is taken straight off the scan)."""
    return batch.select(
        line_source.clean_line(F.col("value")).alias(line_source.VALUE),
        line_source.FILE_PATH,
        line_source._BLOCK_START,
        F.monotonically_increasing_id().alias(line_source.LINE_ID),
        *[name for name in batch.columns if name == MODIFIED_AT],
    )


def _overwrite_batch(df: DataFrame, table: str, batch_id: int) -> None:
    overwrite_partition(df, table, BATCH_ID, batch_id)


def ingest_batch_writer(
    valid_table: str,
    invalid_table: str,
    schema: LineSchema = TAXI_TRIPS,
    on_unloadable: str = QUARANTINE,
    log: RunLog | None = None,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing one micro-batch into both tables.

    With ``on_unloadable="fail"`` a micro-batch that holds an unloadable line
    raises before either table gets any of it. With a ``log`` each micro-batch enters
    itself as a run, with its files, under the number of the batch.
    """
    if on_unloadable not in (FAIL, QUARANTINE):
        raise ValueError(f"on_unloadable must be {FAIL!r} or {QUARANTINE!r}")
    reject_kinds = PARSER_KINDS + LOAD_KINDS if on_unloadable == QUARANTINE else PARSER_KINDS

    def write(batch: DataFrame, batch_id: int) -> None:
        started = dt.datetime.now(dt.UTC)
        slim, data = classify_data_lines(number_batch(batch), schema, (MODIFIED_AT,) if log else ())
        try:
            if on_unloadable == FAIL:
                unloadable = classify.unloadable_lines(data)
                if count := unloadable.count():
                    raise UnloadableRowsError(unloadable, count)
            counted, outcomes = classify.observe_outcomes(data)
            _overwrite_batch(classify.loadable_rows(counted, schema), valid_table, batch_id)
            rejects = data.where(F.col(classify.ERROR_KIND).isin(*reject_kinds)).select(classify.RAW_LINE)
            _overwrite_batch(rejects, invalid_table, batch_id)
            if log:
                # Header lines are still among these rows, so a file with nothing but its header is listed too.
                files = slim.groupBy(line_source.FILE_PATH).agg(F.min(MODIFIED_AT).alias(MODIFIED_AT))
                path = line_source.decoded_path(F.col(line_source.FILE_PATH))
                log_run(files.select(*file_names(path), MODIFIED_AT), log, batch_id, "stream", started, outcomes.get)
        finally:
            slim.unpersist()

    return write


def start_ingest_stream(
    spark: SparkSession,
    folder: str,
    valid_table: str,
    invalid_table: str,
    checkpoint: str,
    *,
    valid_location: str | None = None,
    invalid_location: str | None = None,
    schema: LineSchema = TAXI_TRIPS,
    on_unloadable: str = QUARANTINE,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    log: RunLog | None = None,
    log_location: str | None = None,
) -> StreamingQuery:
    """Start ingesting files arriving in ``folder`` into the two tables.

    Both tables carry an extra ``batch_id`` partition column. Lines that parse
    but cannot be loaded go to the invalid table, or stop the stream before
    their micro-batch is written if ``on_unloadable`` is ``"fail"``.

    With a ``log`` of its own (see ``plans.runs``) the stream enters every micro-batch that it has
    written, its files with their modification times, and counts of its lines. A replayed
    micro-batch replaces its entries.
    """
    valid_schema = with_batch_id(schema.table_schema())
    invalid_schema = with_batch_id(REJECTS_SCHEMA)
    ensure_table(spark, valid_table, valid_schema, valid_location, partition_by=[BATCH_ID])
    ensure_table(spark, invalid_table, invalid_schema, invalid_location, partition_by=[BATCH_ID])
    if log:
        ensure_log(spark, log, log_location)
    for table in (valid_table, invalid_table, *([log.runs] if log else [])):
        claim_table(spark, table, checkpoint)
    writer = (
        arriving_lines(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch_writer(valid_table, invalid_table, schema, on_unloadable, log))
        .option("checkpointLocation", checkpoint)
    )
    return start_file_stream(spark, writer, available_now)


FAILURES_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField(classify.RAW_LINE, T.StringType()),
        T.StructField(classify.ERROR_KIND, T.StringType()),
        T.StructField(classify.ERROR_COLUMN, T.StringType()),
    ]
)


def whole_files_batch_writer(
    valid_table: str, invalid_table: str, failures_table: str, folder: str, schema: LineSchema = TAXI_TRIPS
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that loads each file of a micro-batch in full or not at all."""

    def write(batch: DataFrame, batch_id: int) -> None:
        slim, data = classify_data_lines(number_batch(batch), schema)
        try:
            named = data.withColumn("object_name", relative_object_name(folder))
            unloadable = classify.unloadable_lines(named, keep=["object_name"])
            _overwrite_batch(unloadable, failures_table, batch_id)
            failed = unloadable.select("object_name").distinct()
            size = failed.agg(F.sum(F.octet_length("object_name") + 16)).first()[0] or 0
            loaded = named.join(line_source.broadcast_if_small(failed, size), "object_name", "left_anti")
            _overwrite_batch(classify.loadable_rows(loaded, schema, keep=["object_name"]), valid_table, batch_id)
            _overwrite_batch(classify.invalid_lines(loaded), invalid_table, batch_id)
        finally:
            slim.unpersist()

    return write


def start_whole_file_ingest(
    spark: SparkSession,
    folder: str,
    valid_table: str,
    invalid_table: str,
    failures_table: str,
    checkpoint: str,
    *,
    valid_location: str | None = None,
    invalid_location: str | None = None,
    failures_location: str | None = None,
    schema: LineSchema = TAXI_TRIPS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting files arriving in ``folder``, each as a load of its own that fails on an unloadable line.

    Nothing of a failed file reaches the valid or the invalid table. Its
    unloadable lines go to ``failures_table``, and the stream goes on with the
    other files. Valid rows carry ``object_name``, the file's path below ``folder``.
    """
    targets = [
        (valid_table, valid_table_schema(schema, ("object_name",)), valid_location),
        (invalid_table, REJECTS_SCHEMA, invalid_location),
        (failures_table, FAILURES_SCHEMA, failures_location),
    ]
    for table, columns, location in targets:
        ensure_table(spark, table, with_batch_id(columns), location, partition_by=[BATCH_ID])
        claim_table(spark, table, checkpoint)
    writer = (
        arriving_lines(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(whole_files_batch_writer(valid_table, invalid_table, failures_table, folder, schema))
        .option("checkpointLocation", checkpoint)
    )
    return start_file_stream(spark, writer, available_now)


def with_batch_id(struct: T.StructType) -> T.StructType:
    return T.StructType(list(struct.fields) + [T.StructField(BATCH_ID, T.LongType(), True)])


def alerts_batch_writer(alerts_table: str, folder: str, threshold: float, schema: LineSchema = TAXI_TRIPS):
    """foreachBatch function writing per-file reject alerts of one micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        slim, data = classify_data_lines(number_batch(batch), schema)
        try:
            per_file = data.groupBy(line_source.FILE_PATH).agg(
                F.count(F.lit(1)).alias("data_lines"),
                F.count_if(F.col(classify.ERROR_KIND).isNotNull()).alias("rejected"),
            )
            alerts = per_file.select(
                relative_object_name(folder).alias("object_name"),
                F.col("data_lines").cast("bigint"),
                F.col("rejected").cast("bigint"),
                (F.col("rejected") / F.col("data_lines")).alias("reject_rate"),
            ).where((F.col("data_lines") > 0) & (F.col("reject_rate") > threshold))
            _overwrite_batch(alerts, alerts_table, batch_id)
        finally:
            slim.unpersist()

    return write


ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("reject_rate", T.DoubleType()),
        T.StructField(BATCH_ID, T.LongType()),
    ]
)


def start_reject_alerts(
    spark: SparkSession,
    folder: str,
    alerts_table: str,
    checkpoint: str,
    *,
    alerts_location: str | None = None,
    threshold: float = 0.05,
    schema: LineSchema = TAXI_TRIPS,
    available_now: bool = True,
) -> StreamingQuery:
    """Flag each arriving file whose share of rejected data lines exceeds ``threshold``.

    ``object_name`` is the file's path below ``folder``.
    """
    ensure_table(spark, alerts_table, ALERTS_SCHEMA, alerts_location, partition_by=[BATCH_ID])
    claim_table(spark, alerts_table, checkpoint)
    writer = (
        arriving_lines(spark, folder)
        .writeStream.foreachBatch(alerts_batch_writer(alerts_table, folder, threshold, schema))
        .option("checkpointLocation", checkpoint)
    )
    return start_file_stream(spark, writer, available_now)
