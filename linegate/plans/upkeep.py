"""Upkeep of the valid and the invalid table: repair rejects, rebuild from the run log, reload a month.

The tables are those of ``releases.ensure_released``. Each job writes its new rows first and then
releases them for both tables at once. A job that fails leaves both tables as they were and can
simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.operators import classify
from linegate.operators.repair import REPAIRED_FIELDS, repair_lines, repaired_rows
from linegate.plans.line_reports import LINE_NO, OBJECT, as_read, classified_data_lines, redelivered_objects
from linegate.plans.run_log import first_loads
from linegate.plans.runs import RUN_ID
from linegate.schemas import TAXI_TRIPS, LineSchema
from linegate.sinks import releases
from linegate.sinks.tables import check_same_columns
from linegate.sources.lines import broadcast_if_small


def repair_rejects(
    spark: SparkSession, valid_table: str, invalid_table: str, release_table: str, schema: LineSchema = TAXI_TRIPS
) -> DataFrame:
    """Move the invalid table's repairable lines to the valid table; return them typed, with ``repaired_fields``.

    Only the invalid table is rewritten. The valid table's former rows are not touched.
    """
    _, parts = releases.released_parts(spark, release_table)
    (rejects,) = releases.read_released(spark, release_table, invalid_table)
    repaired = repair_lines(rejects, schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stay = F.coalesce(F.col(REPAIRED_FIELDS), F.lit(0)) == 0
        rows = {
            valid_table: repaired_rows(repaired, schema).drop(REPAIRED_FIELDS),
            invalid_table: repaired.where(stay).select(classify.RAW_LINE),
        }
        releases.release(spark, release_table, rows, keep={valid_table: parts.get(valid_table, [])})
    finally:
        repaired.unpersist()
    # The rejects' former parts stay on disk, so this still reads the lines as they were.
    return repaired_rows(repair_lines(rejects, schema), schema)


def rebuild_from_log(
    spark: SparkSession,
    lines: DataFrame,
    objects: DataFrame,
    runs: DataFrame,
    run_files: DataFrame,
    valid_table: str,
    invalid_table: str,
    release_table: str,
    schema: LineSchema = TAXI_TRIPS,
) -> None:
    """Fill both tables anew: the lines of every object that a committed run has read, once each.

    Rows carry ``run_id``, the first committed run that read the object's present version; valid rows
    carry ``object_name`` too.
    """
    loads = first_loads(objects, runs, run_files).select(OBJECT, RUN_ID)
    data = lines.where(F.col(LINE_NO) > 1).select(OBJECT, as_read(F.col("line")).alias("value")).join(loads, OBJECT)
    parsed = classify.parse_lines(data, schema, keep=[OBJECT, RUN_ID]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = {
            valid_table: classify.loadable_rows(parsed, schema, keep=[OBJECT, RUN_ID]),
            invalid_table: classify.rejected_lines(parsed, keep=[RUN_ID]).select(classify.RAW_LINE, RUN_ID),
        }
        releases.release(spark, release_table, rows)
    finally:
        parsed.unpersist()


def in_month(time: Column, month: dt.date) -> Column:
    """Whether an instant lies in the UTC month that holds the date ``month`` (False without a time)."""
    first = dt.datetime(month.year, month.month, 1, tzinfo=dt.UTC)
    following = (first + dt.timedelta(days=31)).replace(day=1)
    return F.coalesce((time >= F.lit(first)) & (time < F.lit(following)), F.lit(False))


def backfill_month(
    spark: SparkSession,
    month: dt.date,
    lines: DataFrame,
    objects: DataFrame,
    valid_table: str,
    release_table: str,
    time_column: str = "tpep_pickup_datetime",
    schema: LineSchema = TAXI_TRIPS,
) -> None:
    """Replace the valid table's rows of one month with those that the objects' lines give; other months stay.

    All objects are read, as late rows come in other months' files, but for objects that repeat an
    earlier one. Only those parts of the table that hold a row of the month are rewritten: where
    loads follow the months, that is little more than the month itself.
    """
    wanted = releases.with_part(schema.table_schema())
    check_same_columns(spark.table(valid_table).schema, wanted, valid_table)
    _, parts = releases.released_parts(spark, release_table)
    (table,) = releases.read_released(spark, release_table, valid_table)
    of_month, part = in_month(F.col(time_column), month), F.col(releases.PART)
    touched = [r[0] for r in table.where(of_month).select(part).distinct().collect()]
    others = table.where(part.isin(touched) & ~of_month).drop(releases.PART)

    originals = objects.select(OBJECT).join(redelivered_objects(lines, objects), OBJECT, "left_anti").persist()
    try:
        # The names are few beside the lines, which then need no shuffle.
        size = originals.agg(F.sum(F.octet_length(OBJECT) + 16)).first()[0] or 0
        wanted_lines = lines.join(broadcast_if_small(originals, size), OBJECT, "left_semi")
        fresh = classify.loadable_rows(classified_data_lines(wanted_lines, schema), schema).where(of_month)
        untouched = [p for p in parts.get(valid_table, []) if p not in set(touched)]
        releases.release(spark, release_table, {valid_table: others.union(fresh)}, keep={valid_table: untouched})
    finally:
        originals.unpersist()
