"""Keyed upserts into Parquet tables, idempotent under reruns and replays.

A Parquet table cannot update rows in place, so the table is partitioned by
a hash bucket of its group key (``_key_bucket``). An upsert rewrites only the
buckets it touches: the existing rows of those buckets minus the groups being
replaced, plus the new rows, written with dynamic partition overwrite. Running
the same upsert twice leaves the same table.

The merged rows are checkpointed to the session's checkpoint folder before
the overwrite, because the overwrite replaces the very files they are read
from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.sinks.tables import check_same_columns, dynamic_partition_overwrite, ensure_table, overwrite_partition

KEY_BUCKET = "_key_bucket"
DEFAULT_BUCKETS = 64


def key_bucket(keys: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def replace_groups(
    new_rows: DataFrame,
    groups: DataFrame,
    table: str,
    location: str,
    group_keys: list[str],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Replace every group listed in ``groups`` by its rows in ``new_rows``.

    Groups with no new row are removed; groups not listed stay as they are.
    """
    spark = new_rows.sparkSession
    rows = new_rows.withColumn(KEY_BUCKET, key_bucket(group_keys, buckets))
    ensure_table(spark, table, rows.schema, location, partition_by=[KEY_BUCKET])
    check_same_columns(spark.table(table).schema, rows.schema, table)

    touched = groups.select(*group_keys).distinct().withColumn(KEY_BUCKET, key_bucket(group_keys, buckets))
    existing = spark.table(table).join(touched.select(KEY_BUCKET).distinct(), KEY_BUCKET, "left_semi")
    kept = existing.join(touched.select(*group_keys), group_keys, "left_anti")
    merged = kept.unionByName(rows).checkpoint(eager=True)
    # Buckets touched by a group that lost all its rows must be rewritten too.
    emptied = touched.select(KEY_BUCKET).distinct().join(merged.select(KEY_BUCKET).distinct(), KEY_BUCKET, "left_anti")
    names = [f.name for f in spark.table(table).schema.fields]
    with dynamic_partition_overwrite(spark):
        merged.select(*names).write.insertInto(table, overwrite=True)
    # Dropping the partition would leave its files, and so its rows, to whoever registers the table next.
    for row in emptied.collect():
        overwrite_partition(merged.where("false"), table, KEY_BUCKET, row[KEY_BUCKET])


def upsert_by_key(new_rows: DataFrame, table: str, location: str, keys: list[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Insert or replace rows by ``keys`` (one row per key in ``new_rows``).

    The rows are computed once, which matters where they come from a stream's state.
    """
    rows = new_rows.persist()
    try:
        replace_groups(rows, rows.select(*keys), table, location, keys, buckets)
    finally:
        rows.unpersist()


def read_upserted(spark, table: str) -> DataFrame:
    """The table's rows without the bucket column."""
    return spark.table(table).drop(KEY_BUCKET)
