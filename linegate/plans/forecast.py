"""Forecast of hourly pick-ups per zone from a seasonal profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.functions.timestamps import MICROS_PER_HOUR

HOURS_PER_WEEK = 168


def _epoch_hour(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 24


def _hour_of_week(hour: Column) -> Column:
    return F.pmod(hour, F.lit(HOURS_PER_WEEK))


def zone_demand_forecast(trips: DataFrame, start: dt.date, split: dt.date, end: dt.date) -> DataFrame:
    """Actual and predicted pick-ups per zone and UTC hour from ``split`` to before ``end``.

    Learns from pick-ups from ``start`` to before ``split``: a zone's mean per
    hour, times how busy that hour of the week is over all zones. Sharing the
    weekly profile keeps quiet zones from following chance. Every zone with a
    pick-up in the learning period gets a row for each hour.
    """
    first, cut, last = (_epoch_hour(d) for d in (start, split, end))
    hour = F.floor(F.unix_micros("tpep_pickup_datetime") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    counts = (
        trips.select("PULocationID", hour.alias("_hour"))
        .where((F.col("_hour") >= first) & (F.col("_hour") < last))
        .groupBy("PULocationID", "_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    learnt = counts.where(F.col("_hour") < cut)
    zones = learnt.groupBy("PULocationID").agg((F.sum("trips") / F.lit(cut - first)).alias("_mean"))

    spark = trips.sparkSession
    in_week = spark.range(first, cut).groupBy(_hour_of_week(F.col("id")).alias("_week")).agg(F.count("*").alias("_hours"))
    busy = learnt.groupBy(_hour_of_week(F.col("_hour")).alias("_week")).agg(F.sum("trips").alias("_trips"))
    total = learnt.agg(F.sum("trips").alias("_all"))
    # One row per hour of the week; the total is one row.
    profile = in_week.join(busy, "_week", "left").join(F.broadcast(total)).select(
        "_week",
        (F.coalesce("_trips", F.lit(0)) / F.col("_hours") / (F.col("_all") / F.lit(cut - first))).alias("_factor"),
    )
    rows = zones.select("PULocationID", "_mean", F.explode(F.sequence(F.lit(cut), F.lit(last - 1))).alias("_hour"))
    return (
        rows.withColumn("_hour", F.col("_hour").cast("bigint"))
        .withColumn("_week", _hour_of_week(F.col("_hour")))
        .join(F.broadcast(profile), "_week")
        .join(counts.where(F.col("_hour") >= cut), ["PULocationID", "_hour"], "left")
        .select(
            "PULocationID",
            F.timestamp_micros(F.col("_hour") * F.lit(MICROS_PER_HOUR)).alias("hour"),
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            (F.col("_mean") * F.col("_factor")).alias("forecast"),
        )
    )
