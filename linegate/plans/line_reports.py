"""Reports over landed objects kept line by line (object_name, line_no, line).

These explain an ingest per object: what each file held, which lines were
rejected and why, which headers were odd, which lines and whole objects
repeat. Line 1 of each object is its header position; data lines are the
rest. Lines are compared as a reader returns them: one trailing CR removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegate.functions.timestamps import utc_date, utc_month_text
from linegate.operators import classify
from linegate.schemas import LOAD_KINDS, PARSER_KINDS, TAXI_TRIPS, LineSchema
from linegate.sources.lines import without_final_cr

OBJECT = "object_name"
LINE_NO = "line_no"


def as_read(line: F.Column) -> F.Column:
    """The line as a text reader returns it: one trailing CR removed."""
    return without_final_cr(line)


def data_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Data lines (line 1 of each object removed) as ``value`` with object and line number."""
    return lines.where(F.col(LINE_NO) > 1).select(OBJECT, LINE_NO, as_read(F.col(line_col)).alias("value"))


def classified_data_lines(lines: DataFrame, schema: LineSchema = TAXI_TRIPS, line_col: str = "line") -> DataFrame:
    """Every data line parsed and classified, keeping object_name and line_no."""
    return classify.parse_lines(data_lines(lines, line_col), schema, "value", keep=[OBJECT, LINE_NO])


def object_outcomes(lines: DataFrame, objects: DataFrame, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """Per listed object: lines, data lines, loaded, parser rejects and unloadable lines."""
    # Line 1 is parsed too, though only counted: so one pass over the lines gives all counts.
    text = lines.select(OBJECT, LINE_NO, as_read(F.col("line")).alias("value"))
    parsed = classify.parse_lines(text, schema, "value", keep=[OBJECT, LINE_NO])
    data, kind = F.col(LINE_NO) > 1, F.col(classify.ERROR_KIND)
    per_object = parsed.groupBy(OBJECT).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & kind.isNull()).alias("loaded"),
        F.count_if(data & kind.isin(*PARSER_KINDS)).alias("parser_rejects"),
        F.count_if(data & kind.isin(*LOAD_KINDS)).alias("unloadable"),
    )
    counts = ["lines", "data_lines", "loaded", "parser_rejects", "unloadable"]
    zero = F.lit(0).cast("bigint")
    return objects.select(OBJECT, "bucket").join(per_object, OBJECT, "left").select(
        OBJECT, "bucket", *[F.coalesce(c, zero).alias(c) for c in counts]
    )


def reject_counts_by_kind(lines: DataFrame, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """Rejected data lines per (error_kind, error_column), with their share of all data lines.

    The share's denominator is a window over the aggregated groups (a few
    dozen rows), never over the lines.
    """
    parsed = classified_data_lines(lines, schema)
    per_kind = parsed.groupBy(classify.ERROR_KIND, classify.ERROR_COLUMN).agg(
        F.count(F.lit(1)).alias("rejected_lines")
    )
    total = F.sum("rejected_lines").over(Window.partitionBy())
    return (
        per_kind.select("*", total.alias("_all"))
        .where(F.col(classify.ERROR_KIND).isNotNull())
        .select(
            classify.ERROR_KIND,
            classify.ERROR_COLUMN,
            F.col("rejected_lines").cast("bigint"),
            F.try_divide(F.col("rejected_lines").cast("double"), F.col("_all").cast("double")).alias("share"),
        )
    )


def reject_kinds_by_bucket(lines: DataFrame, objects: DataFrame, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """Rejected data lines per landing bucket and failure kind, with their share of the bucket's data lines.

    Shows which feed produces which fault. Counts are combined map-side per
    (object, kind) before the small per-object listing is joined in.
    """
    parsed = classified_data_lines(lines, schema)
    per_object = parsed.groupBy(OBJECT, classify.ERROR_KIND).agg(F.count(F.lit(1)).alias("_n"))
    with_bucket = per_object.join(objects.select(OBJECT, "bucket"), OBJECT)
    per_bucket = with_bucket.groupBy("bucket", classify.ERROR_KIND).agg(F.sum("_n").alias("_n"))
    totals = per_bucket.groupBy("bucket").agg(F.sum("_n").alias("_all"))
    return (
        per_bucket.where(F.col(classify.ERROR_KIND).isNotNull())
        .join(totals, "bucket")
        .select(
            "bucket",
            classify.ERROR_KIND,
            F.col("_n").cast("bigint").alias("rejected_lines"),
            F.col("_all").cast("bigint").alias("data_lines"),
            (F.col("_n") / F.col("_all")).alias("share"),
        )
    )


def reject_kind_trend_by_week(lines: DataFrame, objects: DataFrame, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """Weekly share of each failure kind per landing bucket, by UTC upload week (Monday start).

    A kind whose share climbs in one bucket points at a feed whose format is
    drifting. Counts are combined per object first, then per (bucket, week).
    """
    parsed = classified_data_lines(lines, schema)
    per_object = parsed.groupBy(OBJECT, classify.ERROR_KIND).agg(F.count(F.lit(1)).alias("_n"))
    week = F.trunc(utc_date(F.col("uploaded_at")), "week")
    tagged = per_object.join(objects.select(OBJECT, "bucket", week.alias("upload_week")), OBJECT)
    per_week = tagged.groupBy("bucket", "upload_week", classify.ERROR_KIND).agg(F.sum("_n").alias("_n"))
    totals = per_week.groupBy("bucket", "upload_week").agg(F.sum("_n").alias("_all"))
    return (
        per_week.where(F.col(classify.ERROR_KIND).isNotNull())
        .join(totals, ["bucket", "upload_week"])
        .select(
            "bucket",
            "upload_week",
            classify.ERROR_KIND,
            F.col("_n").cast("bigint").alias("rejected_lines"),
            F.col("_all").cast("bigint").alias("data_lines"),
            (F.col("_n") / F.col("_all")).alias("share"),
        )
    )


def reject_rate_by_bucket_day(outcomes: DataFrame, objects: DataFrame) -> DataFrame:
    """Reject rate per landing bucket and UTC upload date (NULL when no data line)."""
    joined = outcomes.join(objects.select(OBJECT, "uploaded_at"), OBJECT)
    rejected = F.col("parser_rejects") + F.col("unloadable")
    return joined.groupBy("bucket", utc_date(F.col("uploaded_at")).alias("upload_date")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.sum(rejected).cast("bigint").alias("rejected"),
        F.try_divide(F.sum(rejected).cast("double"), F.sum("data_lines").cast("double")).alias("reject_rate"),
    )


def header_anomalies(lines: DataFrame, header: str = TAXI_TRIPS.header, line_col: str = "line") -> DataFrame:
    """Objects whose line 1 is not exactly the header, or whose header repeats later."""
    text = as_read(F.col(line_col))
    per_object = lines.groupBy(OBJECT).agg(
        F.max(F.when(F.col(LINE_NO) == 1, text)).alias("first_line"),
        F.count_if((F.col(LINE_NO) > 1) & (text == header)).alias("repeated_headers"),
    )
    flagged = per_object.select(
        OBJECT,
        "first_line",
        F.coalesce(F.col("first_line") == header, F.lit(False)).alias("first_line_is_header"),
        F.col("repeated_headers").cast("bigint"),
    )
    return flagged.where(~F.col("first_line_is_header") | (F.col("repeated_headers") > 0))


def duplicate_data_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Data line values occurring at least twice, with occurrences and distinct objects."""
    data = data_lines(lines, line_col)
    per_object = data.groupBy("value", OBJECT).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_object.groupBy("value")
        .agg(F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("objects"))
        .where(F.col("occurrences") >= 2)
    )


def redelivered_objects(lines: DataFrame, objects: DataFrame, line_col: str = "line") -> DataFrame:
    """Objects whose content repeats an earlier object (same lines at every position).

    Objects are grouped by an order-aware content fingerprint (line count and
    two independent sums of per-line hashes of (line_no, text)), computed with
    map-side partial aggregation, never by collecting an object's lines. The
    original of a group is its earliest upload (ties by name). Each other
    member is then confirmed against its original line by line, so a hash
    collision can never report a false match. Objects without lines all have the
    same content.
    """
    text = F.col(line_col)
    fingerprints = lines.groupBy(OBJECT).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(F.col(LINE_NO), text).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(text, F.col(LINE_NO)).cast("decimal(38,0)")).alias("_h2"),
    )
    zero = F.lit(0)
    fp = objects.select(OBJECT, "uploaded_at").join(fingerprints, OBJECT, "left").select(
        OBJECT, "uploaded_at", *[F.coalesce(c, zero).alias(c) for c in ("lines", "_h1", "_h2")]
    )
    originals = fp.groupBy("lines", "_h1", "_h2").agg(
        F.min_by(OBJECT, F.struct("uploaded_at", OBJECT)).alias("original_object"),
        F.count(F.lit(1)).alias("_members"),
    )
    candidates = (
        fp.join(originals.where(F.col("_members") > 1), ["lines", "_h1", "_h2"])
        .where(F.col(OBJECT) != F.col("original_object"))
        .select(OBJECT, "original_object", "lines")
    )
    member_lines = lines.select(OBJECT, LINE_NO, text.alias("_text"))
    original_lines = lines.select(
        F.col(OBJECT).alias("original_object"), F.col(LINE_NO), text.alias("_orig_text")
    )
    matched = (
        candidates.where("lines > 0").join(member_lines, OBJECT)
        .join(original_lines, ["original_object", LINE_NO])
        .where(F.col("_text") == F.col("_orig_text"))
        .groupBy(OBJECT, "original_object", "lines")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    repeated = matched.where(F.col("_same") == F.col("lines")).drop("_same").union(candidates.where("lines = 0"))
    return repeated.select(OBJECT, "original_object", F.col("lines").cast("bigint"))


def late_trip_rows(lines: DataFrame, objects: DataFrame, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """Loadable trips whose UTC pick-up month differs from their object's period."""
    parsed = classified_data_lines(lines, schema)
    loadable = parsed.where(F.col(classify.ERROR_KIND).isNull()).select(OBJECT, "tpep_pickup_datetime")
    joined = loadable.join(objects.select(OBJECT, "period"), OBJECT)
    month = utc_month_text(F.col("tpep_pickup_datetime"))
    pick = F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    period = F.substring("period", 1, 4).try_cast("int") * 12 + F.substring("period", 6, 2).try_cast("int")
    return joined.where(month != F.col("period")).select(
        OBJECT, "period", "tpep_pickup_datetime", (pick - period).cast("int").alias("months_off")
    )


def text_object_line_stats(lines: DataFrame, objects: DataFrame, text_col: str = "text") -> DataFrame:
    """Per text object: lines, empty, white-space-only, CR-ended, longest and distinct lines."""
    t = F.col(text_col)
    per_value = lines.groupBy(OBJECT, t.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col("_t")
    stats = per_value.groupBy(OBJECT).agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum(F.when(v == "", F.col("_n")).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.sum(F.when((v != "") & v.rlike(r"\A\p{IsWhite_Space}+\z"), F.col("_n")).otherwise(0))
        .cast("bigint")
        .alias("blank_lines"),
        F.sum(F.when(v.endswith("\r"), F.col("_n")).otherwise(0)).cast("bigint").alias("cr_lines"),
        F.max(F.length(v)).cast("bigint").alias("max_chars"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )
    zero = F.lit(0).cast("bigint")
    return objects.select(OBJECT).join(stats, OBJECT, "left").select(
        OBJECT,
        *[F.coalesce(c, zero).alias(c) for c in ["lines", "empty_lines", "blank_lines", "cr_lines", "max_chars", "distinct_lines"]],
    )


# Result SQL (DuckDB, tables registered as views under their names).

HEADER_ANOMALIES_SQL = """
WITH l AS (
  SELECT t.object_name, t.line_no, regexp_replace(t.line, '\\r$', '') AS v
  FROM trip_lines t JOIN landing_objects o USING (object_name) WHERE o.kind = 'trip_csv'),
h AS (SELECT 'VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,'
             || 'store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,'
             || 'tolls_amount,improvement_surcharge,total_amount' AS header),
s AS (
  SELECT object_name, max(v) FILTER (WHERE line_no = 1) AS first_line,
         count(*) FILTER (WHERE line_no > 1 AND v = (SELECT header FROM h)) AS repeated_headers
  FROM l GROUP BY 1)
SELECT object_name, first_line, coalesce(first_line = (SELECT header FROM h), false) AS first_line_is_header,
       repeated_headers
FROM s WHERE NOT coalesce(first_line = (SELECT header FROM h), false) OR repeated_headers > 0
"""

DUPLICATE_DATA_LINES_SQL = """
SELECT regexp_replace(t.line, '\\r$', '') AS value, count(*) AS occurrences, count(DISTINCT t.object_name) AS objects
FROM trip_lines t JOIN landing_objects o USING (object_name)
WHERE o.kind = 'trip_csv' AND t.line_no > 1
GROUP BY 1 HAVING count(*) >= 2
"""

TEXT_OBJECT_LINE_STATS_SQL = """
SELECT o.object_name, count(t.text) AS lines,
       count(*) FILTER (WHERE t.text = '') AS empty_lines,
       count(*) FILTER (WHERE t.text <> '' AND regexp_full_match(t.text, '[\\t\\n\\x{0B}\\f\\r\\x{85}\\p{Z}]+')) AS blank_lines,
       count(*) FILTER (WHERE ends_with(t.text, chr(13))) AS cr_lines,
       coalesce(max(length(t.text)), 0) AS max_chars,
       count(DISTINCT t.text) AS distinct_lines
FROM landing_objects o LEFT JOIN text_lines t USING (object_name)
WHERE o.kind = 'text'
GROUP BY 1
"""

REDELIVERED_OBJECTS_SQL = """
WITH c AS (
  SELECT t.object_name, count(*) AS lines,
         string_agg(t.line, chr(10) ORDER BY t.line_no) AS content, min(o.uploaded_at) AS uploaded_at
  FROM trip_lines t JOIN landing_objects o USING (object_name) WHERE o.kind = 'trip_csv'
  GROUP BY 1),
g AS (
  SELECT object_name, lines,
         first_value(object_name) OVER (PARTITION BY lines, content ORDER BY uploaded_at, object_name) AS original_object
  FROM c)
SELECT object_name, original_object, lines FROM g WHERE object_name <> original_object
"""
