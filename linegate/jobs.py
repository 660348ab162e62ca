"""Ready-to-run jobs over a folder of tables: each takes (spark, tables_dir).

``tables_dir`` holds one Parquet dataset per table, named ``<table>.parquet``
(trip_lines, text_lines, landing_objects, object_notices, loaded_trips,
rejected_lines, launch_requests, ingest_runs, ingest_run_files). Each job reads what it needs and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.operators import classify
from linegate.plans import forecast, landing_reports, launch, line_reports, models, run_log, trip_reports


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_trips")


def _objects(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    objects = read_table(spark, tables_dir, "landing_objects")
    return objects if kind is None else objects.where(F.col("kind") == kind)


# Reports over the typed trip table.


def loaded_trips_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.profile_columns(_trips(spark, tables_dir))


def trip_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.anomaly_report(_trips(spark, tables_dir))


def hourly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.hourly_trip_counts(_trips(spark, tables_dir))


def daily_vendor_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.daily_vendor_revenue(_trips(spark, tables_dir))


def top_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.top_zone_pairs(_trips(spark, tables_dir))


def hourly_demand_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.hourly_demand_by_zone(_trips(spark, tables_dir))


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.tip_rate_by_payment_type(_trips(spark, tables_dir))


def fare_per_mile_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.fare_per_mile_by_distance_band(_trips(spark, tables_dir))


def trip_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.trip_duration_percentiles(_trips(spark, tables_dir))


def peak_cabs_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.peak_cabs_in_use(_trips(spark, tables_dir))


def approx_distinct_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.approx_distinct_zone_pairs(_trips(spark, tables_dir))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.approx_fare_quantiles(_trips(spark, tables_dir))


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reports.top_pickup_zones(_trips(spark, tables_dir))


def tip_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.tip_amount_model(_trips(spark, tables_dir))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.trip_duration_model(_trips(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast June 2024 from the five months before."""
    return forecast.zone_demand_forecast(
        _trips(spark, tables_dir), dt.date(2024, 1, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    )


# Reports over landed trip and text objects, line by line.


def _trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_lines")


def _trip_lines_to_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip lines, dealt over all cores if the table has fewer splits than that: parsing is most of the work."""
    lines, cores = _trip_lines(spark, tables_dir), spark.sparkContext.defaultParallelism
    return lines.repartition(cores, "line_id") if lines.rdd.getNumPartitions() < cores else lines


def reject_summary_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_reports.object_outcomes(_trip_lines_to_parse(spark, tables_dir), _objects(spark, tables_dir, "trip_csv")).select(
        "object_name", "bucket", "lines", "data_lines", "loaded", "parser_rejects", "unloadable"
    )


def reject_counts_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_reports.reject_counts_by_kind(_trip_lines_to_parse(spark, tables_dir))


def reject_kinds_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_reports.reject_kinds_by_bucket(_trip_lines_to_parse(spark, tables_dir), _objects(spark, tables_dir, "trip_csv"))


def reject_kind_trend_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_reports.reject_kind_trend_by_week(_trip_lines_to_parse(spark, tables_dir), _objects(spark, tables_dir, "trip_csv"))


def reject_rate_by_bucket_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = _objects(spark, tables_dir, "trip_csv")
    outcomes = line_reports.object_outcomes(_trip_lines_to_parse(spark, tables_dir), objects)
    return line_reports.reject_rate_by_bucket_day(outcomes, objects)


def header_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = _objects(spark, tables_dir, "trip_csv").select("object_name")
    lines = _trip_lines(spark, tables_dir).join(objects, "object_name", "left_semi")
    return line_reports.header_anomalies(lines)


def duplicate_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = _objects(spark, tables_dir, "trip_csv").select("object_name")
    lines = _trip_lines(spark, tables_dir).join(objects, "object_name", "left_semi")
    return line_reports.duplicate_data_lines(lines)


def redelivered_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_reports.redelivered_objects(_trip_lines(spark, tables_dir), _objects(spark, tables_dir, "trip_csv"))


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_reports.late_trip_rows(_trip_lines_to_parse(spark, tables_dir), _objects(spark, tables_dir, "trip_csv"))


def text_object_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_reports.text_object_line_stats(
        read_table(spark, tables_dir, "text_lines"), _objects(spark, tables_dir, "text")
    )


def rejected_lines_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejects = read_table(spark, tables_dir, "rejected_lines")
    return classify.diagnose_lines(rejects, line_col="raw_line")


# Reports over the listing and the change notices.


def bucket_upload_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_reports.bucket_upload_gaps(_objects(spark, tables_dir))


def late_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_reports.late_uploads(_objects(spark, tables_dir))


def _notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_notices")


def notice_object_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_reports.notice_object_reconciliation(_notices(spark, tables_dir), _objects(spark, tables_dir))


def arrival_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_reports.arrival_delay_by_hour(_notices(spark, tables_dir))


def check_launch_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launch.check_launch_parameters(read_table(spark, tables_dir, "launch_requests"))


# Reports over the log of ingest runs.


def stream_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_log.stream_ingest_lag(
        read_table(spark, tables_dir, "ingest_runs"), read_table(spark, tables_dir, "ingest_run_files")
    )


def track_object_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_log.track_object_delivery(
        _objects(spark, tables_dir, "trip_csv"),
        _notices(spark, tables_dir),
        read_table(spark, tables_dir, "ingest_runs"),
        read_table(spark, tables_dir, "ingest_run_files"),
    )


def ingest_summary_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_log.ingest_summary_by_run(
        read_table(spark, tables_dir, "ingest_runs"),
        read_table(spark, tables_dir, "ingest_run_files"),
        _objects(spark, tables_dir, "trip_csv"),
        _trip_lines(spark, tables_dir),
    )
