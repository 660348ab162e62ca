"""File arrivals: one event per new file in a landing folder, as a stream.

The file source lists the folder each micro-batch and records every file it
has handed out in the checkpoint, so a file is emitted once, also across
restarts on the same checkpoint. Only the listing metadata is selected, so
file contents are never read. Zero-byte files emit nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of (path, length, modification_time) for new non-empty files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.load(folder)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
        .where(F.col("length") > 0)
    )


def start_file_stream(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream that looks up its new files in as many tasks as run at once.

    Spark's default is a task per file, whose start takes far longer than the look-up. Streams
    read this setting from their session at each micro-batch, so the session keeps it.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    tasks = min(int(spark.conf.get(_LISTING_TASKS)), spark.sparkContext.defaultParallelism)
    spark.conf.set(_LISTING_TASKS, tasks)
    return writer.start()


def start_file_arrivals(
    spark: SparkSession, folder: str, output_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arrival events to Parquet files in ``output_folder`` (exactly once)."""
    writer = (
        file_arrivals(spark, folder)
        .writeStream.format("parquet")
        .option("path", output_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_file_stream(spark, writer, available_now)
