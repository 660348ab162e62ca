"""Stateful streams over object notices and loaded trips.

* ``start_notice_dedup``: at-least-once notices, de-duplicated by message id.
  Every id ever seen stays in the state store (a repeat may arrive at any
  time), and the file sink's commit log makes the output exactly once.
* ``start_object_state``: per object, the generations finalized and deleted,
  the highest generation and latest event time, kept as streaming state (set
  and max aggregates, so repeats and arrival order do not matter); each
  micro-batch upserts the changed objects' current state by key.
* ``start_trip_window_counts``: trips and revenue in tumbling windows of
  pick-up time aligned to the epoch (and so to the UTC hour). No watermark:
  a row is never dropped for being late, and each micro-batch upserts the
  changed windows by their start.

State lives in the checkpoint, so a restart resumes without counting a row
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linegate.plans import landing_reports
from linegate.sinks.upsert import upsert_by_key


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def notice_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(folder)


def start_notice_dedup(
    spark: SparkSession,
    folder: str,
    schema,
    output_folder: str,
    checkpoint: str,
    available_now: bool = True,
    keep_ids_for: str | None = None,
) -> StreamingQuery:
    """Write each distinct message id once to Parquet files in ``output_folder``.

    By default every id stays in state, so a repeat is removed however late
    it arrives (use the RocksDB state store when ids run into the billions).
    ``keep_ids_for`` (e.g. ``"7 days"``) bounds the state instead: ids are
    forgotten once the publish-time watermark has passed them by that much,
    and a repeat arriving later than that would be emitted again.
    """
    notices = notice_stream(spark, folder, schema)
    if keep_ids_for is None:
        deduped = notices.dropDuplicates(["message_id"])
    else:
        deduped = notices.withWatermark("publish_time", keep_ids_for).dropDuplicatesWithinWatermark(["message_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", output_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def start_object_state(
    spark: SparkSession,
    folder: str,
    schema,
    state_table: str,
    state_location: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain ``state_table`` (bucket, object_name, generation, state, last_event_time)."""
    sets = landing_reports.object_generation_sets(notice_stream(spark, folder, schema))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(landing_reports.object_state(batch), state_table, state_location, ["bucket", "object_name"])

    writer = sets.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def trip_window_counts(trips: DataFrame, minutes: int = 15) -> DataFrame:
    """Trips and revenue per tumbling pick-up window (streaming or batch)."""
    w = F.window("tpep_pickup_datetime", f"{minutes} minutes")
    return trips.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "revenue"
    )


def start_trip_window_counts(
    spark: SparkSession,
    folder: str,
    schema,
    table: str,
    location: str,
    checkpoint: str,
    minutes: int = 15,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-window counts in ``table``, upserted by window_start."""
    counts = trip_window_counts(spark.readStream.schema(schema).parquet(folder), minutes)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table, location, ["window_start"])

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


# Result SQL (DuckDB): the final result of each stream over the whole table.

NOTICE_DEDUP_SQL = "SELECT DISTINCT * FROM object_notices"

TRIP_COUNTS_STREAM_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', tpep_pickup_datetime)) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, timezone('UTC', tpep_pickup_datetime)) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS trips, sum(total_amount) AS revenue
FROM loaded_trips GROUP BY 1, 2
"""

OBJECT_STATE_FROM_NOTICES_SQL = """
WITH gens AS (
  SELECT bucket, object_name, generation,
         bool_or(event_type = 'OBJECT_FINALIZE') AS finalized,
         bool_or(event_type = 'OBJECT_DELETE') AS deleted
  FROM object_notices GROUP BY 1, 2, 3)
SELECT g.bucket, g.object_name,
       coalesce(max(g.generation) FILTER (WHERE finalized AND NOT deleted), max(g.generation)) AS generation,
       CASE WHEN bool_or(finalized AND NOT deleted) THEN 'live' ELSE 'deleted' END AS state,
       max(n.last_event_time) AS last_event_time
FROM gens g JOIN (SELECT bucket, object_name, max(event_time) AS last_event_time
                  FROM object_notices GROUP BY 1, 2) n USING (bucket, object_name)
GROUP BY 1, 2
"""
