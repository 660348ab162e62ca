"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["trip_lines", "text_lines", "landing_objects", "object_notices", "loaded_trips",
          "rejected_lines", "launch_requests", "ingest_runs", "ingest_run_files"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def assert_same(spark_df, sql: str, tables_dir: str, limit_report: int = 5):
    got = rows_of(tuple(r) for r in spark_df.collect())
    con = duck(tables_dir)
    want = rows_of(con.execute(sql).fetchall())
    assert list(spark_df.columns) == [d[0] for d in con.execute(sql).description], (
        spark_df.columns, [d[0] for d in con.execute(sql).description])
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:limit_report]}; "
        f"extra {sum(extra.values())}: {list(extra)[:limit_report]}"
    )
