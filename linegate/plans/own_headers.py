"""Ingest for files that name their columns themselves, in whatever order.

The first line of a file is its header if it names every column of the schema
once, whatever the order and the case; the file's fields then belong to the
columns in that order. A file that starts with anything else has no header: its
first line is data, in the schema's order. The usual ingest instead drops the
first line of every file and takes all files to be in the schema's order.
"""

from __future__ import annotations

import string

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.functions import csv_fields
from linegate.operators import classify
from linegate.plans import ingest
from linegate.schemas import TAXI_TRIPS, LineSchema
from linegate.sources import lines as line_source

_HEADER, _HEADER_ID, _VERBATIM = "_header", "_header_id", "_verbatim"


def _lower(text: Column) -> Column:
    """ASCII letters in lower case, all others as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def file_headers(numbered: DataFrame, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """One row per file that has a header: its path, the header in lower case and the header's line number.

    Lines are counted per file and header text first, which leaves a few rows
    per file to compare.
    """
    text = _lower(F.regexp_replace(line_source.VALUE, r"\A\x{FEFF}", ""))
    names = F.lit(sorted(n.lower() for n in schema.names))
    longest = len(schema.header) + 1
    is_header = (F.length(line_source.VALUE) <= longest) & (F.array_sort(F.split(text, ",", -1)) == names)
    first = F.when(F.col(line_source._BLOCK_START) == 0, F.col(line_source.LINE_ID))
    starts = (
        numbered.groupBy(line_source.FILE_PATH, F.when(is_header, text).alias(_HEADER))
        .agg(F.min(first).alias(_HEADER_ID))
        .where(F.col(_HEADER_ID).isNotNull())
    )
    top = starts.groupBy(line_source.FILE_PATH).agg(F.min(F.struct(_HEADER_ID, _HEADER)).alias("top"))
    return top.select(line_source.FILE_PATH, "top.*").where(F.col(_HEADER).isNotNull())


def ingest_by_header_names(
    spark: SparkSession,
    folder: str,
    valid_table: str,
    invalid_table: str,
    *,
    on_unloadable: str = ingest.FAIL,
    schema: LineSchema = TAXI_TRIPS,
    valid_location: str | None = None,
    invalid_location: str | None = None,
) -> ingest.IngestResult:
    """Load the files of ``folder`` by their own headers into the valid and invalid tables.

    Valid rows carry ``object_name``, the file's path below ``folder``. Rejected
    lines are stored as they stand in the file.
    """
    extra = ("object_name",)
    ingest.check_targets(spark, valid_table, invalid_table, schema, extra)
    df = line_source.scan_text(spark, folder)
    line_source.require_files(df, folder)
    numbered = line_source.numbered_lines(df)
    # At most one header per file, of known length.
    size = sum(len(path) + len(schema.header) + 24 for path in df.inputFiles())
    headers = line_source.broadcast_if_small(file_headers(numbered, schema), size)
    joined = numbered.join(headers, line_source.FILE_PATH, "left")
    data = joined.where(~F.col(line_source.LINE_ID).eqNullSafe(F.col(_HEADER_ID)))

    header = F.split(_HEADER, ",")
    places = F.transform(F.lit([n.lower() for n in schema.names]), lambda n: (F.array_position(header, n) - 1).cast("int"))
    line = F.col(line_source.VALUE)
    reordered = F.col(_HEADER) != schema.header.lower()
    lines = data.select(
        ingest.relative_object_name(folder).alias("object_name"),
        line.alias(_VERBATIM),
        F.when(reordered, csv_fields.in_order(line, places, len(schema.names))).otherwise(line).alias(line_source.VALUE),
    )
    parsed = classify.parse_lines(lines, schema, line_col=line_source.VALUE, keep=["object_name", _VERBATIM])
    rejected = F.col(classify.ERROR_KIND).isNotNull()
    slim = parsed.select(
        "object_name", classify.ERROR_KIND, classify.ERROR_COLUMN,
        F.when(rejected, F.col(_VERBATIM)).alias(classify.RAW_LINE), *schema.names,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return ingest.append_sides(
            slim, valid_table, invalid_table, on_unloadable=on_unloadable, schema=schema,
            valid_location=valid_location, invalid_location=invalid_location, extra=extra,
        )
    finally:
        slim.unpersist()
