"""Approximate reports stay within their stated error of exact answers; models meet their bar."""

import datetime as dt
import math

import pytest

from linegate import jobs
from linegate.plans import trip_reports


@pytest.fixture(scope="module")
def trips(spark, tables):
    return spark.read.parquet(f"{tables}/loaded_trips.parquet")


def test_distinct_zone_pairs_within_five_percent(spark, tables, trips):
    months = {}
    for r in trips.selectExpr("unix_micros(tpep_pickup_datetime) AS m", "PULocationID", "DOLocationID").collect():
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.m)
        entry = months.setdefault(f"{ts.year:04d}-{ts.month:02d}", [0, set()])
        entry[0] += 1
        entry[1].add((r.PULocationID, r.DOLocationID))
    got = jobs.approx_distinct_zone_pairs(spark, tables).collect()
    assert {g.pickup_month for g in got} == set(months)
    for g in got:
        trips_n, pairs = months[g.pickup_month]
        assert g.trips == trips_n
        assert abs(g.est_pairs - len(pairs)) <= 0.05 * len(pairs)


def test_fare_quantiles_within_rank_error(spark, tables, trips):
    by_vendor = {}
    for r in trips.select("VendorID", "fare_amount").collect():
        by_vendor.setdefault(r.VendorID, []).append(r.fare_amount)
    for g in jobs.approx_fare_quantiles(spark, tables).collect():
        fares = sorted(by_vendor[g.VendorID])
        n = len(fares)
        assert g.trips == n
        for p, value in [(0.25, g.q25), (0.5, g.q50), (0.9, g.q90), (0.99, g.q99)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, f in enumerate(fares) if f == value]
            assert ranks, value
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.001 * n)


def test_top_pickup_zones(spark, tables, trips):
    counts = {}
    for r in trips.select("PULocationID").collect():
        counts[r.PULocationID] = counts.get(r.PULocationID, 0) + 1
    total = sum(counts.values())
    got = {r.PULocationID: r.est_trips for r in jobs.approx_top_pickup_zones(spark, tables).collect()}
    assert {z for z, n in counts.items() if n >= 0.03 * total} <= set(got)
    assert all(counts[z] >= 0.005 * total for z in got)
    assert all(abs(got[z] - counts[z]) <= 0.05 * counts[z] for z in got)


@pytest.mark.parametrize("job,bar", [(jobs.tip_amount_model, 0.5), (jobs.trip_duration_model, 0.75)])
def test_models_meet_held_out_bar(spark, tables, job, bar):
    row = job(spark, tables).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.r2 >= bar


def test_profile_counts_repeats_once(spark):
    # Made-up rows: one row repeated, one NULL.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, s string")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in trip_reports.profile_columns(df).collect()}
    assert got == {"k": (3, 0, 2), "s": (3, 1, 1)}
