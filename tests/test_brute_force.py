"""The Spark classifier agrees line by line with a plain-Python statement of the rules."""

import collections

import pytest

import brute_parser
from linegate.operators import classify
from linegate.plans import line_reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classifier_matches_brute_force(spark, data_root, scale):
    lines = spark.read.parquet(f"{data_root}/{scale}/trip_lines.parquet")
    parsed = classify.parse_lines(line_reports.data_lines(lines), keep=["object_name", "line_no"])
    got = {(r.object_name, r.line_no): (r.error_kind, r.error_column)
           for r in parsed.select("object_name", "line_no", "error_kind", "error_column").collect()}
    want = {}
    for r in lines.where("line_no > 1").select("object_name", "line_no", "line").collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        kind, column, _ = brute_parser.classify(text)
        want[(r.object_name, r.line_no)] = (kind, column)
    diff = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not diff, diff[:5]
    assert collections.Counter(v[0] for v in got.values())[None] > 0
