"""Reports over the typed trip table.

Every report counts all rows as the table holds them, repeats included. Time
buckets are taken in UTC from epoch microseconds, so results do not depend on
the session time zone.

Groupings here are low-cardinality keys (hours, days, zones, vendors) with a
hot key: one pick-up zone holds about a tenth of all rows. Every aggregate is
algebraic (counts, sums, min/max), so Spark combines rows map-side before the
shuffle and a hot key sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegate.functions.timestamps import (
    MICROS_PER_SECOND,
    seconds_between,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_month_text,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Data span of the feed: pick-ups in [2024-01-01, 2024-07-01) UTC, as epoch microseconds.
SPAN_START_MICROS = 1_704_067_200_000_000
SPAN_END_MICROS = 1_719_792_000_000_000


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def profile_columns(table: DataFrame) -> DataFrame:
    """rows, nulls and exact distinct non-NULL values of every column.

    Columns are unpivoted into typed value slots (one per Spark type family)
    so a single aggregation counts distinct values of every column with
    values compared by type: doubles by value, strings by exact text,
    timestamps to the microsecond.
    """
    fields = table.schema.fields
    families: dict[str, str] = {}
    for f in fields:
        s = f.dataType.simpleString()
        families.setdefault(s, f"_v_{len(families)}")
    slots = list(families.items())

    def slot_values(f) -> list[Column]:
        mine = f.dataType.simpleString()
        return [
            (F.col(f.name) if t == mine else F.lit(None).cast(t)).alias(name) for t, name in slots
        ]

    stacked = table.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), *slot_values(f))
                    for f in fields
                ]
            )
        ).alias("_c")
    ).select("_c.*")
    non_null = F.lit(False)
    for _, name in slots:
        non_null = non_null | F.col(name).isNotNull()
    distinct = (
        stacked.where(non_null)
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    totals = table.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n_{i}") for i, f in enumerate(fields)],
    )
    per_column = totals.select(
        F.col("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n_{i}").alias("nulls"))
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("_p"),
    ).select("_p.column_name", "rows", "_p.nulls")
    return (
        per_column.join(F.broadcast(distinct), "column_name", "left")
        .select(
            "column_name",
            F.col("rows").cast("bigint"),
            F.col("nulls").cast("bigint"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        )
    )


def anomaly_report(trips: DataFrame) -> DataFrame:
    """Rows breaking each plausibility rule the ingest does not enforce.

    Always six rows, one per rule; a row may break several rules.
    """
    pickup = F.unix_micros(F.col(PICKUP))
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]
    parts_sum = F.col(parts[0])
    for p in parts[1:]:
        parts_sum = parts_sum + F.col(p)
    rules = [
        ("negative_fare", F.col("fare_amount") < 0),
        ("zero_distance", F.col("trip_distance") == 0),
        ("zero_passengers", F.col("passenger_count") == 0),
        ("dropoff_before_pickup", F.col(DROPOFF) < F.col(PICKUP)),
        ("total_mismatch", F.abs(F.col("total_amount") - parts_sum) > 0.005),
        ("outside_span", (pickup < SPAN_START_MICROS) | (pickup >= SPAN_END_MICROS)),
    ]
    counts = trips.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(cond).alias(name) for name, cond in rules],
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.col(name).cast("bigint").alias("rows"),
                        _ratio(F.col(name), F.col("_total")).alias("share"),
                    )
                    for name, _ in rules
                ]
            )
        ).alias("_r")
    ).select("_r.*")


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips, passengers and takings per UTC pick-up hour."""
    return trips.groupBy(utc_hour_start(F.col(PICKUP)).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("total_amount").alias("total_amount"),
    )


def daily_vendor_revenue(trips: DataFrame) -> DataFrame:
    """Trips and money per UTC pick-up date and vendor."""
    return trips.groupBy(utc_date(F.col(PICKUP)).alias("pickup_date"), "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"),
        F.sum("tip_amount").alias("tips"),
        F.sum("total_amount").alias("total"),
    )


def top_zone_pairs(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pick-up/drop-off pairs, ties by zone ids ascending.

    The limit is a top-k over the aggregated pairs (per-task top-k, then a
    merge), never a cap on input rows.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "PULocationID",
        "DOLocationID",
        "trips",
        "avg_fare",
    )


def hourly_demand_by_zone(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per pick-up zone and UTC hour of day."""
    return trips.groupBy("PULocationID", utc_hour_of_day(F.col(PICKUP)).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """Tip rate (tips / fares) and share of tipped trips, for trips with a positive fare."""
    return (
        trips.where(F.col("fare_amount") > 0)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _ratio(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
            _ratio(F.count_if(F.col("tip_amount") > 0), F.count(F.lit(1))).alias("tipped_share"),
        )
    )


# Distance bands: (label, exclusive upper bound in miles); the last is open.
DISTANCE_BANDS = [("0-1", 1.0), ("1-2", 2.0), ("2-5", 5.0), ("5-10", 10.0), ("10+", None)]


def fare_per_mile_by_distance_band(trips: DataFrame) -> DataFrame:
    """Mean of fare / distance per distance band, for trips with a positive distance."""
    d = F.col("trip_distance")
    band = None
    for label, upper in DISTANCE_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            band = F.when(d < upper, F.lit(label)) if band is None else band.when(d < upper, F.lit(label))
    return (
        trips.where(d > 0)
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(F.col("fare_amount") / d).alias("avg_fare_per_mile"))
    )


def trip_duration_seconds(trips: DataFrame) -> Column:
    return seconds_between(F.col(PICKUP), F.col(DROPOFF))


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, percentiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at position ceil(p * n).

    Rows are first counted per (group, value). The running counts are then a
    distributed prefix sum over slices of neighbouring values. A value's slice
    follows from the value alone, on a logarithmic scale, so every evaluation
    of the plan cuts the same slices, and there are a few thousand per group
    at most. Ordered windows run within a slice, and a slice's offset comes
    from the totals of the slices before it. No task ever holds a whole group,
    however hot.
    """
    v = F.col(value).cast("double")
    # Doubles throughout: NaN keeps its place above all numbers, and NULL goes below them.
    scale = F.round(F.signum(v) * F.log1p(F.abs(v)) * F.lit(64.0))
    counts = (
        values.groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_slice", F.coalesce(scale, F.lit(float("-inf"))))
    )
    slice_totals = counts.groupBy("_slice", group).agg(F.sum("_n").alias("_in_slice"))
    by_slice = Window.partitionBy(group).orderBy("_slice")
    offsets = slice_totals.select(
        "_slice",
        group,
        F.coalesce(
            F.sum("_in_slice").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_in_slice").over(Window.partitionBy(group)).alias("_total"),
    )
    within = Window.partitionBy("_slice", group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.withColumn("_in_order", F.sum("_n").over(within))
    ranked = running.join(offsets, ["_slice", group]).select(
        group, value, (F.col("_before") + F.col("_in_order")).alias("_upto"), "_total"
    )
    aggs = [F.max("_total").alias("trips")]
    for name, p in percentiles.items():
        target = F.ceil(F.lit(p) * F.col("_total"))
        aggs.append(F.min(F.when(F.col("_upto") >= target, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*aggs)


def trip_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip duration (seconds) per vendor."""
    durations = trips.select("VendorID", trip_duration_seconds(trips).alias("duration"))
    result = nearest_rank_percentiles(durations, "VendorID", "duration", {"p50_s": 0.5, "p90_s": 0.9})
    return result.select("VendorID", F.col("trips").cast("bigint"), "p50_s", "p90_s")


def approx_distinct_zone_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ estimate of distinct zone pairs per UTC pick-up month."""
    return trips.groupBy(utc_month_text(F.col(PICKUP)).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("est_pairs"),
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fare quantiles per vendor from Spark's Greenwald-Khanna sketch.

    With ``accuracy`` A the rank error is at most n / A (1e-4 n by default).
    """
    qs = F.percentile_approx("fare_amount", [0.25, 0.5, 0.9, 0.99], accuracy)
    return (
        trips.groupBy("VendorID")
        .agg(F.count(F.lit(1)).alias("trips"), qs.alias("_q"))
        .select(
            "VendorID",
            "trips",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q90"),
            F.col("_q")[3].alias("q99"),
        )
    )


def top_pickup_zones(trips: DataFrame, min_share: float = 0.03) -> DataFrame:
    """Pick-up zones holding at least ``min_share`` of all rows, with their counts.

    One pass: counts per zone are combined map-side, so the shuffle carries one
    row per zone and task; the total is the sum of those counts, taken by a
    window over the aggregated rows (one row per zone, never the trips).
    """
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.select("PULocationID", "n", total.alias("_total"))
        .where(F.col("n") >= F.lit(min_share) * F.col("_total"))
        .select("PULocationID", F.col("n").cast("double").alias("est_trips"))
    )


def peak_cabs_in_use(trips: DataFrame) -> DataFrame:
    """Per vendor and UTC date: the most trips under way at once, and the first pick-up time with that many.

    Repeated rows are one trip. A trip is under way from its pick-up until just before its drop-off;
    trips that end no later than they begin are left out, and dates are those with a pick-up.

    Trips become +1 at the pick-up and -1 at the drop-off, summed per instant. Running sums are taken within
    each minute, and then over the minutes, so that no task holds all trips of a vendor.
    """
    begin, end = F.unix_micros(PICKUP), F.unix_micros(DROPOFF)
    under_way = trips.dropDuplicates().where(begin < end)
    changes = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change"), F.lit(True).alias("pickup")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("pickup")),
    )
    instants = under_way.select("VendorID", F.inline(changes)).groupBy("VendorID", "at").agg(
        F.sum("change").alias("change"), F.bool_or("pickup").alias("pickup")
    )
    minute = F.floor(F.col("at") / F.lit(60 * MICROS_PER_SECOND)).alias("minute")
    within = Window.partitionBy("VendorID", "minute").orderBy("at")
    running = instants.select("*", minute).withColumn("cabs", F.sum("change").over(within))
    # The largest count wins, and the earliest of its times.
    per_minute = running.groupBy("VendorID", "minute").agg(
        F.sum("change").alias("change"),
        F.max(F.when(F.col("pickup"), F.struct("cabs", (-F.col("at")).alias("before")))).alias("peak"),
    )
    earlier = Window.partitionBy("VendorID").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    cabs = F.col("peak.cabs") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    time = F.timestamp_micros(-F.col("peak.before"))
    peaks = per_minute.select("VendorID", "peak", cabs.alias("cabs")).where("peak IS NOT NULL")
    return peaks.groupBy("VendorID", utc_date(time).alias("pickup_date")).agg(
        F.max(F.struct("cabs", "peak.before")).alias("peak")
    ).select(
        "VendorID", "pickup_date", F.col("peak.cabs").alias("peak_cabs"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_time"),
    )


# Result SQL (DuckDB, tables registered as views under their names) stating
# what each report returns; the tests compare the reports with it.

HOURLY_TRIP_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS pickup_hour,
       count(*) AS trips, sum(passenger_count) AS passengers, sum(total_amount) AS total_amount
FROM loaded_trips GROUP BY 1
"""

DAILY_VENDOR_REVENUE_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, VendorID,
       count(*) AS trips, sum(fare_amount) AS fare, sum(tip_amount) AS tips, sum(total_amount) AS total
FROM loaded_trips GROUP BY 1, 2
"""

TOP_ZONE_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, trips, avg_fare
FROM (SELECT PULocationID, DOLocationID, count(*) AS trips, avg(fare_amount) AS avg_fare
      FROM loaded_trips GROUP BY 1, 2)
ORDER BY trips DESC, PULocationID, DOLocationID
LIMIT 10
"""

HOURLY_DEMAND_BY_ZONE_SQL = """
SELECT PULocationID, CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS hour_of_day,
       count(*) AS trips, avg(fare_amount) AS avg_fare
FROM loaded_trips GROUP BY 1, 2
"""

TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips, sum(tip_amount) / sum(fare_amount) AS tip_rate,
       avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share
FROM loaded_trips WHERE fare_amount > 0 GROUP BY 1
"""

FARE_PER_MILE_BY_DISTANCE_BAND_SQL = """
SELECT CASE WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
            WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10' ELSE '10+' END AS band,
       count(*) AS trips, avg(fare_amount / trip_distance) AS avg_fare_per_mile
FROM loaded_trips WHERE trip_distance > 0 GROUP BY 1
"""

TRIP_DURATION_PERCENTILES_SQL = """
WITH d AS (
  SELECT VendorID, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration,
         row_number() OVER (PARTITION BY VendorID ORDER BY epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) AS pos,
         count(*) OVER (PARTITION BY VendorID) AS n
  FROM loaded_trips)
SELECT VendorID, max(n) AS trips,
       max(CASE WHEN pos = ceil(0.5 * n) THEN duration END) AS p50_s,
       max(CASE WHEN pos = ceil(0.9 * n) THEN duration END) AS p90_s
FROM d GROUP BY 1
"""

TRIP_ANOMALY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
  count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
                                             + improvement_surcharge)) > 0.005) AS total_mismatch,
  count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMPTZ '2024-01-01 00:00:00+00'
                      OR tpep_pickup_datetime >= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS outside_span
  FROM loaded_trips)
SELECT 'negative_fare' AS rule, negative_fare AS rows, negative_fare / n AS share FROM t
UNION ALL SELECT 'zero_distance', zero_distance, zero_distance / n FROM t
UNION ALL SELECT 'zero_passengers', zero_passengers, zero_passengers / n FROM t
UNION ALL SELECT 'dropoff_before_pickup', dropoff_before_pickup, dropoff_before_pickup / n FROM t
UNION ALL SELECT 'total_mismatch', total_mismatch, total_mismatch / n FROM t
UNION ALL SELECT 'outside_span', outside_span, outside_span / n FROM t
"""

_PROFILED = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
]
LOADED_TRIPS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM loaded_trips"
    for c in _PROFILED
)

DEDUPE_LOADED_TRIPS_SQL = "SELECT DISTINCT * FROM loaded_trips"

# At each pick-up time, the vendor's pick-ups so far less its drop-offs so far.
PEAK_CABS_IN_USE_SQL = """
WITH t AS (
  SELECT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d
  FROM (SELECT DISTINCT * FROM loaded_trips) WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
e AS (SELECT VendorID, p AS moment, 1 AS change FROM t UNION ALL SELECT VendorID, d, -1 FROM t),
n AS (SELECT DISTINCT VendorID, moment, sum(change) OVER (PARTITION BY VendorID ORDER BY moment) AS cabs FROM e),
c AS (
  SELECT VendorID, CAST(timezone('UTC', moment) AS DATE) AS pickup_date, moment, cabs
  FROM n SEMI JOIN t ON t.VendorID = n.VendorID AND t.p = n.moment),
r AS (SELECT *, row_number() OVER (PARTITION BY VendorID, pickup_date ORDER BY cabs DESC, moment) AS place FROM c)
SELECT VendorID, pickup_date, cabs AS peak_cabs, moment AS peak_time FROM r WHERE place = 1
"""
