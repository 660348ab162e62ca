"""Appending to catalog tables without losing earlier rows.

``append_table`` creates the table when the catalog does not know it, checks
that an existing table (or the files already at a location being
re-registered) has the same column names and types, then appends by position
with ``insertInto``. It never uses ``saveAsTable`` in append mode with a
path, which replaces the data at that path when the catalog has forgotten the
table (as in every fresh session with the in-memory catalog).
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """Raised when a target table's columns differ from the rows to append."""


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_same_columns(existing: T.StructType, wanted: T.StructType, table: str) -> None:
    if _columns(existing) != _columns(wanted):
        raise SchemaMismatchError(
            f"table {table} has columns {_columns(existing)}, expected {_columns(wanted)}"
        )


def _files_schema(spark: SparkSession, location: str) -> T.StructType | None:
    """Schema of Parquet files already at ``location``, or None when there are none."""
    try:
        df = spark.read.parquet(location)
    except Exception as exc:  # an empty or missing folder has no schema to infer
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return df.schema


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Create ``table`` with ``schema`` when missing; fail when it differs."""
    if spark.catalog.tableExists(table):
        check_same_columns(spark.table(table).schema, schema, table)
        return
    found = None
    if location is not None:
        found = _files_schema(spark, location)
        if found is not None:
            # Folder names carry no types: partition columns are compared by name and get the declared type.
            declared = {f.name: f for f in schema.fields if f.name in (partition_by or [])}
            named = T.StructType([declared.get(f.name, f) for f in found.fields])
            check_same_columns(named, schema, f"{table} at {location}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location is not None:
        ddl += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(ddl)
    if partition_by and found is not None:
        # Register partitions already written at a re-registered location.
        spark.sql(f"MSCK REPAIR TABLE {table}")


def table_location(spark: SparkSession, table: str) -> str:
    """Folder that holds the table's files."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first()["data_type"]


def append_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append ``df`` to ``table``, creating it first when missing.

    Rows are appended as they are: no deduplication, so a rerun doubles the
    appended part.
    """
    spark = df.sparkSession
    ensure_table(spark, table, df.schema, location)
    names = [f.name for f in spark.table(table).schema.fields]
    df.select(*names).write.insertInto(table)


def replace_table(df: DataFrame, table: str) -> str:
    """Give ``table`` the rows of ``df`` (same columns), which may be read from the table itself.

    The rows are written in full to a new place before the name passes to them, so
    a run that fails leaves the table as it was. The former table stays in the catalog
    under the name that is returned, for the caller to drop.
    """
    spark = df.sparkSession
    check_same_columns(spark.table(table).schema, df.schema, table)
    fresh = f"{table}_fresh_{uuid.uuid4().hex[:8]}"
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    writer = df.write.format("parquet").partitionBy(*partitions)
    if described.get("Type") == "EXTERNAL":
        # A table with a place of its own gets a new one beside it.
        writer = writer.option("path", f"{described['Location'].rstrip('/')}_{fresh[-8:]}")
    writer.saveAsTable(fresh)
    return switch_table(spark, table, fresh)


def switch_table(spark: SparkSession, table: str, fresh: str) -> str:
    """Pass the name ``table`` to the table ``fresh`` and return the name that the former one has from now on."""
    former = f"{table}_until_{uuid.uuid4().hex[:8]}"
    spark.sql(f"ALTER TABLE {table} RENAME TO {former}")
    try:
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    except Exception:
        spark.sql(f"ALTER TABLE {former} RENAME TO {table}")
        raise
    return former


def overwrite_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Replace the one partition ``column = value`` of ``table`` with ``df``'s rows.

    ``df`` holds the table's other columns. Writing the same partition twice
    leaves one copy, which makes a replayed micro-batch harmless.
    """
    spark = df.sparkSession
    names = [f.name for f in spark.table(table).schema.fields if f.name != column]
    view = f"_rows_{uuid.uuid4().hex}"
    df.select(*names).createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{n}`" for n in names)
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {int(value)}) SELECT {cols} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)
