"""Tables that change together: readers see all of them before a change, or all of them after it.

Every write adds a new ``part`` (a partition) to its table and counts for nothing yet. The
release then names, in one small file, the parts of every table that count from now on. Old
parts stay on disk, so readers of an earlier release keep their rows, and a change that stops
half way leaves only parts that no release names.

Changes that share a table of releases must not overlap.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegate.sinks.tables import check_same_columns, ensure_table

PART = "part"
RELEASES_SCHEMA = "release long, table_name string, part string"


def with_part(schema: T.StructType) -> T.StructType:
    """Columns of a released table that holds rows of ``schema``."""
    return T.StructType([*schema.fields, T.StructField(PART, T.StringType())])


def ensure_released(
    spark: SparkSession, releases: str, tables: Mapping[str, T.StructType], folder: str | None = None
) -> None:
    """Create the table of releases and the ``tables`` (name to columns) where they are missing, below ``folder`` if given."""
    ensure_table(spark, releases, T.StructType.fromDDL(RELEASES_SCHEMA), folder and f"{folder}/{releases}")
    for table, schema in tables.items():
        ensure_table(spark, table, with_part(schema), folder and f"{folder}/{table}", partition_by=[PART])


def released_parts(spark: SparkSession, releases: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the last release (0 if none) and the parts that it names for each table: one entry per load."""
    rows = spark.table(releases)
    last = rows.agg(F.max("release")).first()[0] or 0
    parts: dict[str, list[str]] = {}
    for row in rows.where(F.col("release") == last).collect():
        parts.setdefault(row.table_name, []).append(row.part)
    return last, parts


def read_released(spark: SparkSession, releases: str, *tables: str) -> list[DataFrame]:
    """The rows of each table as of the same, last release, with their ``part``."""
    _, parts = released_parts(spark, releases)
    return [spark.table(t).where(F.col(PART).isin(parts.get(t, []))) for t in tables]


def release(
    spark: SparkSession,
    releases: str,
    rows: Mapping[str, DataFrame],
    keep: Mapping[str, Collection[str]] | None = None,
    split_by: Column | None = None,
) -> int:
    """Write ``rows`` (table to new rows) and release them together; return the number of the release.

    Of the former parts of these tables only those named in ``keep`` still count. Other tables stay
    as they are. Rows whose columns differ from their table's are refused before anything is written.
    With ``split_by`` (text) the rows of each of its values make a part of their own, all in one write.
    """
    for table, df in rows.items():
        check_same_columns(spark.table(table).schema, with_part(df.schema), table)
    last, parts = released_parts(spark, releases)
    for table, df in rows.items():
        part = f"{last + 1}-{uuid.uuid4().hex[:8]}"
        named = F.lit(part) if split_by is None else F.concat_ws("-", F.lit(part), split_by)
        df.withColumn(PART, named).write.insertInto(table)
        new = [part]
        if split_by is not None:
            # Parts are folders, so their names are found without reading any row.
            written = spark.table(table).where(F.col(PART).startswith(part)).select(PART).distinct()
            new = [name for (name,) in written.collect()]
        parts[table] = [*(keep or {}).get(table, []), *new]
    entries = [(last + 1, table, part) for table, named in parts.items() for part in named]
    # One file, so that readers find the whole release or none of it.
    spark.createDataFrame(entries, RELEASES_SCHEMA).coalesce(1).write.insertInto(releases)
    return last + 1
