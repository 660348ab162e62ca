"""Launch request checks on made-up requests."""

import datetime as dt

SCHEMA = ("request_id bigint, requested_at timestamp, template string, input string, "
          "output_table string, invalid_table string, output string")
T = dt.datetime(2024, 3, 1)

# Made-up launch requests with one flaw each.
CASES = [
    (1, "csv_to_table", "gs://b/trips/*", "ds.t", "ds.t_invalid", None, True, None),
    (2, "csv_to_table", "gs://b/x.csv", "proj:ds.t", "proj:ds.bad", None, True, None),
    (3, "csv_to_table", None, "ds.t", "ds.i", None, False, "missing:input"),
    (4, "csv_to_table", "GS://b/x.csv", "ds.t", "ds.i", None, False, "invalid:input"),
    (5, "csv_to_table", " gs://b/x.csv", "ds.t", "ds.i", None, False, "invalid:input"),
    (6, "csv_to_table", "gs://b/x\ny.csv", "ds.t", "ds.i", None, False, "invalid:input"),
    (7, "csv_to_table", "gs://", "ds.t", "ds.i", None, False, "invalid:input"),
    (8, "csv_to_table", "gs://b/x.csv", "no_dot", "ds.i", None, False, "invalid:output_table"),
    (9, "csv_to_table", "gs://b/x.csv", "ds.t", None, None, False, "missing:invalid_table"),
    (10, "csv_to_table", "gs://b/x.csv", "ds.t", "", None, False, "invalid:invalid_table"),
    (11, "csv_to_table", "gs://b/x.csv", ":ds.t", "ds.i", None, True, None),
    (12, "text_copy", "gs://b/in/*", None, None, "gs://c/out/p", True, None),
    (13, "text_copy", "gs://b/in/*", "ignored", "ignored", None, False, "missing:output"),
    (14, "text_copy", "/mnt/x", None, None, "gs://c/out", False, "invalid:input"),
]


def test_upload_gaps_across_day_blocks(spark):
    from linegate.plans import landing_reports

    # Made-up uploads: gaps inside a day, across several empty days, equal times, one lone object.
    uploads = {
        "a": [dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 3, 1, 23, 30), dt.datetime(2024, 3, 4, 0, 15),
              dt.datetime(2024, 3, 4, 0, 15), dt.datetime(2024, 3, 4, 6)],
        "b": [dt.datetime(2024, 3, 2, 12)],
        "c": [dt.datetime(2024, 3, 5, 0), dt.datetime(2024, 3, 5, 23, 59, 59, 999999), dt.datetime(2024, 3, 6, 0)],
    }
    rows = [(f"{b}-{i}", b, ts) for b, times in uploads.items() for i, ts in enumerate(times)]
    df = spark.createDataFrame(rows, "object_name string, bucket string, uploaded_at timestamp")
    got = {r.bucket: (r.objects, r.max_gap_hours) for r in landing_reports.bucket_upload_gaps(df).collect()}
    for bucket, times in uploads.items():
        ordered = sorted(times)
        gaps = [(b - a).total_seconds() / 3600 for a, b in zip(ordered, ordered[1:])]
        objects, gap = got[bucket]
        assert objects == len(times)
        assert abs(gap - (max(gaps) if gaps else 0.0)) < 1e-9
