"""Reports over the landing buckets: the object listing and object change notices.

Notices are delivered at least once: a redelivered message repeats the same
row under the same ``message_id``, so every notice report first keeps one
row per message id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegate.functions.timestamps import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    with_timestamp,
    seconds_between,
    utc_hour_start,
)

FINALIZE = "OBJECT_FINALIZE"
DELETE = "OBJECT_DELETE"
METADATA_UPDATE = "OBJECT_METADATA_UPDATE"


def distinct_notices(notices: DataFrame) -> DataFrame:
    """One row per message id (redeliveries are identical copies)."""
    return notices.dropDuplicates(["message_id"])


def bucket_upload_gaps(objects: DataFrame) -> DataFrame:
    """Per bucket: objects, first and last upload, and the longest silence in hours.

    The longest gap is found without putting a whole bucket in one task:
    uploads are cut into (bucket, UTC day) blocks; gaps inside a block come
    from a window over that block, and gaps across blocks from a window over
    the per-block first/last times (one row per bucket and day).
    """
    m = F.unix_micros(F.col("uploaded_at"))
    day = F.floor(m / F.lit(MICROS_PER_DAY))
    blocks_in = objects.select("bucket", m.alias("_m"), day.alias("_day"))
    in_block = Window.partitionBy("bucket", "_day").orderBy("_m")
    inner = blocks_in.select(
        "bucket", "_day", (F.col("_m") - F.lag("_m").over(in_block)).alias("_gap")
    ).groupBy("bucket").agg(F.max("_gap").alias("_inner"))
    blocks = blocks_in.groupBy("bucket", "_day").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    across = Window.partitionBy("bucket").orderBy("_day")
    outer = blocks.select(
        "bucket", (F.col("_first") - F.lag("_last").over(across)).alias("_gap"), "_first", "_last", "_n"
    ).groupBy("bucket").agg(
        F.max("_gap").alias("_outer"),
        F.min("_first").alias("_min"),
        F.max("_last").alias("_max"),
        F.sum("_n").alias("objects"),
    )
    gap = F.greatest(F.coalesce("_inner", F.lit(0)), F.coalesce("_outer", F.lit(0)))
    return outer.join(inner, "bucket", "left").select(
        "bucket",
        F.col("objects").cast("bigint"),
        F.timestamp_micros("_min").alias("first_upload"),
        F.timestamp_micros("_max").alias("last_upload"),
        (gap / F.lit(float(MICROS_PER_HOUR))).alias("max_gap_hours"),
    )


def month_end_micros(period: Column) -> Column:
    """Epoch microseconds of 00:00 UTC on the first day after the month ``YYYY-MM``."""
    year = F.substring(period, 1, 4).try_cast("int")
    month = F.substring(period, 6, 2).try_cast("int")
    next_year = F.when(month == 12, year + 1).otherwise(year)
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    start = F.try_make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    return F.unix_micros(start)


def late_uploads(objects: DataFrame, grace_days: int = 7) -> DataFrame:
    """Trip objects uploaded more than ``grace_days`` after the month they cover ended."""
    late_micros = F.unix_micros(F.col("uploaded_at")) - month_end_micros(F.col("period"))
    return objects.where(
        (F.col("kind") == "trip_csv") & (late_micros > F.lit(grace_days * MICROS_PER_DAY))
    ).select(
        "object_name",
        "bucket",
        "period",
        "uploaded_at",
        (late_micros / F.lit(float(MICROS_PER_DAY))).alias("days_late"),
    )


def parse_payloads(notices: DataFrame) -> DataFrame:
    """Typed fields of each distinct notice's JSON payload.

    ``payload_ok`` is true when the payload is one complete JSON object and
    nothing else; the typed fields are NULL otherwise. An object that names a
    key twice is refused, as it does not say which value holds.
    """
    # The JSON parser stops after the first value. Read as the first of two array elements, with a checksum
    # as the second, a payload with anything behind its object no longer parses or hides the checksum.
    payload = F.col("payload")
    checksum = F.xxhash64(payload)
    v = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), checksum.cast("string"), F.lit("]")))
    is_object = F.schema_of_variant(F.try_variant_get(v, "$[0]", "variant")).startswith("OBJECT")
    ok = F.coalesce(is_object & (F.try_variant_get(v, "$[1]", "bigint") == checksum), F.lit(False))

    def field(name: str, typ: str) -> Column:
        return F.when(ok, F.try_variant_get(v, f"$[0].{name}", typ))

    fields = distinct_notices(notices).select(
        "message_id",
        "event_type",
        "object_name",
        ok.alias("payload_ok"),
        field("size", "string").try_cast("bigint").alias("size"),
        field("contentType", "string").alias("content_type"),
        field("timeCreated", "string").alias("_time_created_text"),
        field("generation", "string").try_cast("bigint").alias("payload_generation"),
        "payload",
    )
    parsed = with_timestamp(fields, "_time_created_text", "time_created")
    return parsed.select(
        "message_id",
        "event_type",
        "object_name",
        "payload_ok",
        "size",
        "content_type",
        "time_created",
        "payload_generation",
        "payload",
    )


def object_generation_sets(notices: DataFrame) -> DataFrame:
    """Per object: generations finalized, generations deleted, highest generation, latest event.

    These aggregates ignore repeats and arrival order, so they can be kept as
    streaming state and merged in any order.
    """
    et = F.col("event_type")
    return notices.groupBy("bucket", "object_name").agg(
        F.collect_set(F.when(et == FINALIZE, F.col("generation"))).alias("finalized"),
        F.collect_set(F.when(et == DELETE, F.col("generation"))).alias("deleted"),
        F.max("generation").alias("max_generation"),
        F.max("event_time").alias("last_event_time"),
    )


def object_state(sets: DataFrame) -> DataFrame:
    """Current state per object from its generation sets.

    A generation is live when finalized and never deleted; the object's
    generation is its highest live one, else the highest seen.
    """
    live = F.array_except(F.col("finalized"), F.col("deleted"))
    top_live = F.array_max(live)
    return sets.select(
        "bucket",
        "object_name",
        F.coalesce(top_live, F.col("max_generation")).alias("generation"),
        F.when(top_live.isNotNull(), F.lit("live")).otherwise(F.lit("deleted")).alias("state"),
        "last_event_time",
    )


def object_state_from_notices(notices: DataFrame) -> DataFrame:
    return object_state(object_generation_sets(notices))


def notice_object_reconciliation(notices: DataFrame, objects: DataFrame) -> DataFrame:
    """Listed objects without a finalize notice, live objects missing from the listing,
    and listed live objects whose generation differs."""
    keys = ["bucket", "object_name"]
    finalized = (
        notices.where(F.col("event_type") == FINALIZE)
        .select(*keys, "generation")
        .distinct()
        .withColumn("_notified", F.lit(True))
    )
    listed = objects.select(*keys, F.col("generation").alias("listed_generation"))
    no_notice = (
        listed.join(
            finalized.withColumnRenamed("generation", "listed_generation"),
            keys + ["listed_generation"],
            "left_anti",
        )
        .select(*keys, F.lit("no_notice").alias("issue"), F.col("listed_generation").alias("generation"))
    )
    state = object_state_from_notices(notices).where(F.col("state") == "live")
    both = state.join(listed, keys, "full_outer")
    not_listed = both.where(F.col("listed_generation").isNull() & F.col("state").isNotNull()).select(
        *keys, F.lit("not_listed").alias("issue"), "generation"
    )
    mismatch = both.where(
        F.col("listed_generation").isNotNull()
        & F.col("state").isNotNull()
        & (F.col("listed_generation") != F.col("generation"))
    ).select(*keys, F.lit("generation_mismatch").alias("issue"), F.col("listed_generation").alias("generation"))
    return no_notice.unionByName(not_listed).unionByName(mismatch)


def arrival_delay_by_hour(notices: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Notice delivery delay (publish - event time) per UTC event hour."""
    delay = seconds_between(F.col("event_time"), F.col("publish_time"))
    return (
        distinct_notices(notices)
        .select(utc_hour_start(F.col("event_time")).alias("hour"), delay.alias("_d"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.avg("_d").alias("avg_delay_s"),
            F.max("_d").alias("max_delay_s"),
            F.count_if(F.col("_d") > late_seconds).alias("delayed"),
        )
    )


def announced_objects(notices: DataFrame, objects: DataFrame, kind: str = "trip_csv") -> DataFrame:
    """Listed objects of ``kind`` with a finalize notice for their listed generation.

    Notices for other generations or unlisted objects are ignored; an object
    with several notices appears once.
    """
    keys = ["bucket", "object_name", "generation"]
    finalized = notices.where(F.col("event_type") == FINALIZE).select(*keys).distinct()
    return objects.where(F.col("kind") == kind).join(finalized, keys, "left_semi")



# Result SQL (DuckDB, tables registered as views under their names).

BUCKET_UPLOAD_GAPS_SQL = """
SELECT bucket, count(*) AS objects, min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload,
       coalesce(max(gap_us), 0) / 3600e6 AS max_gap_hours
FROM (SELECT bucket, uploaded_at,
             epoch_us(uploaded_at) - lag(epoch_us(uploaded_at)) OVER (PARTITION BY bucket ORDER BY uploaded_at) AS gap_us
      FROM landing_objects)
GROUP BY 1
"""

LATE_UPLOADS_SQL = """
SELECT object_name, bucket, period, uploaded_at,
       (epoch_us(uploaded_at) - epoch_us(CAST(strptime(period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP)
                                          AT TIME ZONE 'UTC')) / 86400e6 AS days_late
FROM landing_objects
WHERE kind = 'trip_csv'
  AND epoch_us(uploaded_at) - epoch_us(CAST(strptime(period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP)
                                        AT TIME ZONE 'UTC') > 604800e6
"""

ARRIVAL_DELAY_BY_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour, count(*) AS notices,
       avg(d) AS avg_delay_s, max(d) AS max_delay_s, count(*) FILTER (WHERE d > 60) AS delayed
FROM (SELECT DISTINCT message_id, event_time,
             (epoch_us(publish_time) - epoch_us(event_time)) / 1e6 AS d
      FROM object_notices)
GROUP BY 1
"""

NOTICE_OBJECT_RECONCILIATION_SQL = """
WITH gens AS (
  SELECT bucket, object_name, generation,
         bool_or(event_type = 'OBJECT_FINALIZE') AS finalized,
         bool_or(event_type = 'OBJECT_DELETE') AS deleted
  FROM object_notices GROUP BY 1, 2, 3),
live AS (
  SELECT bucket, object_name, max(generation) AS generation
  FROM gens WHERE finalized AND NOT deleted GROUP BY 1, 2)
SELECT o.bucket, o.object_name, 'no_notice' AS issue, o.generation
FROM landing_objects o
WHERE NOT EXISTS (SELECT 1 FROM gens g WHERE g.bucket = o.bucket AND g.object_name = o.object_name
                  AND g.generation = o.generation AND g.finalized)
UNION ALL
SELECT l.bucket, l.object_name, 'not_listed', l.generation
FROM live l
WHERE NOT EXISTS (SELECT 1 FROM landing_objects o WHERE o.bucket = l.bucket AND o.object_name = l.object_name)
UNION ALL
SELECT o.bucket, o.object_name, 'generation_mismatch', o.generation
FROM landing_objects o JOIN live l ON l.bucket = o.bucket AND l.object_name = o.object_name
WHERE l.generation <> o.generation
"""
