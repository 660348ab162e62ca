"""Every report with result SQL returns what that SQL returns (DuckDB over the sf0.01 and odd tables)."""

import pytest

from linegate import jobs


@pytest.mark.parametrize(
    "job",
    [jobs.hourly_trip_counts, jobs.daily_vendor_revenue, jobs.hourly_demand_by_zone, jobs.late_uploads,
     jobs.arrival_delay_by_hour, jobs.peak_cabs_in_use, jobs.approx_distinct_zone_pairs, jobs.late_trip_rows],
    ids=lambda j: j.__name__,
)
def test_reports_ignore_session_time_zone(spark, tables, job):
    def snapshot():
        df = job(spark, tables)
        cols = [
            f"unix_micros(`{f.name}`) AS `{f.name}`" if f.dataType.simpleString() == "timestamp"
            else f"unix_date(`{f.name}`) AS `{f.name}`" if f.dataType.simpleString() == "date"
            else f"`{f.name}`"
            for f in df.schema.fields
        ]
        return sorted(tuple(r) for r in df.selectExpr(*cols).collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        for zone in ["America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
