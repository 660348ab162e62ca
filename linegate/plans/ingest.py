"""CSV ingest: load line files into a typed valid table and a raw-line invalid table.

The job reads every matching file once. Lines are numbered straight off the
scan, parsed and classified by built-in expressions, and persisted; the first
line of each file is found from the persisted rows and removed with a
broadcast anti-join; both appends then read the persisted rows, so each line
is read from storage once for both outputs.

Unloadable lines (they parse, but the typed table cannot hold a value) follow
``on_unloadable``:

* ``"fail"`` (default): raise :class:`UnloadableRowsError` before either table
  is written; the invalid table receives only parser rejects;
* ``"quarantine"``: send them to the invalid table with the parser rejects.

The two appends are independent (no shared transaction), as with any two
table writes. Appends never deduplicate, so a rerun doubles both tables; use
:func:`upsert_by_source_line` for an idempotent load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegate.operators import classify
from linegate.schemas import LOAD_KINDS, PARSER_KINDS, REJECTS_SCHEMA, TAXI_TRIPS, LineSchema
from linegate.sinks.tables import append_table, check_same_columns, ensure_table, replace_table
from linegate.sources import lines as line_source

FAIL = "fail"
QUARANTINE = "quarantine"


class UnloadableRowsError(RuntimeError):
    """Raised in ``fail`` mode when some line parses but cannot be loaded.

    ``rows`` holds those lines with ``raw_line``, ``error_kind`` and
    ``error_column``.
    """

    def __init__(self, rows: DataFrame, count: int):
        super().__init__(f"{count} line(s) parse but cannot be loaded into the typed table")
        self.rows = rows
        self.count = count


@dataclass
class IngestResult:
    valid_table: str
    invalid_table: str
    valid_rows: int = 0
    invalid_rows: int = 0


def classify_data_lines(
    numbered: DataFrame, schema: LineSchema = TAXI_TRIPS, extra: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse numbered lines and return (persisted rows, data lines).

    The persisted frame keeps only what the two outputs need: the typed
    columns, the error, and the raw line of rejected lines only. The caller
    unpersists it. ``extra`` columns of ``numbered`` are carried along.
    """
    keep = [line_source.LINE_ID, line_source.FILE_PATH, line_source._BLOCK_START, *extra]
    parsed = classify.parse_lines(numbered, schema, line_col=line_source.VALUE, keep=keep)
    slim = parsed.select(
        *keep,
        classify.ERROR_KIND,
        classify.ERROR_COLUMN,
        F.when(F.col(classify.ERROR_KIND).isNotNull(), F.col(classify.RAW_LINE)).alias(classify.RAW_LINE),
        *schema.names,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # Counting the per-file ids computes (and caches) every parsed line once;
    # the count bounds the broadcast of the ids.
    ids = line_source.first_line_ids(slim)
    try:
        count = ids.count()
    except Exception:
        slim.unpersist()
        raise
    data = line_source.drop_lines(slim, ids, count)
    return slim, data


def ingest_lines(
    numbered: DataFrame,
    valid_table: str,
    invalid_table: str,
    *,
    on_unloadable: str = FAIL,
    schema: LineSchema = TAXI_TRIPS,
    valid_location: str | None = None,
    invalid_location: str | None = None,
    extra: tuple[str, ...] = (),
) -> IngestResult:
    """Classify numbered lines (see ``numbered_lines``) and append both sides.

    ``extra`` string columns of ``numbered`` (e.g. the source object) are
    appended to the valid table after the schema columns.
    """
    if on_unloadable not in (FAIL, QUARANTINE):
        raise ValueError(f"on_unloadable must be {FAIL!r} or {QUARANTINE!r}")
    check_targets(numbered.sparkSession, valid_table, invalid_table, schema, extra)
    slim, data = classify_data_lines(numbered, schema, extra)
    try:
        return append_sides(
            data, valid_table, invalid_table, on_unloadable=on_unloadable, schema=schema,
            valid_location=valid_location, invalid_location=invalid_location, extra=extra,
        )
    finally:
        slim.unpersist()


def valid_table_schema(schema: LineSchema, extra: tuple[str, ...] = ()) -> T.StructType:
    """The schema's columns, then ``extra`` string columns."""
    return T.StructType([*schema.table_schema().fields, *[T.StructField(name, T.StringType()) for name in extra]])


def check_targets(
    spark: SparkSession, valid_table: str, invalid_table: str, schema: LineSchema, extra: tuple[str, ...] = ()
) -> None:
    """Refuse existing tables with other columns; called before anything is read."""
    for table, wanted in ((valid_table, valid_table_schema(schema, extra)), (invalid_table, REJECTS_SCHEMA)):
        if spark.catalog.tableExists(table):
            check_same_columns(spark.table(table).schema, wanted, table)


def append_sides(
    data: DataFrame,
    valid_table: str,
    invalid_table: str,
    *,
    on_unloadable: str,
    schema: LineSchema = TAXI_TRIPS,
    valid_location: str | None = None,
    invalid_location: str | None = None,
    extra: tuple[str, ...] = (),
) -> IngestResult:
    """Append classified data lines, which the caller has persisted, to the two tables."""
    reject_kinds = PARSER_KINDS
    if on_unloadable == FAIL:
        # The error's rows outlive the persisted lines, so they are kept by themselves: else each use parses all lines anew.
        unloadable = classify.unloadable_lines(data).persist(StorageLevel.MEMORY_AND_DISK)
        if bad := unloadable.count():
            raise UnloadableRowsError(unloadable, bad)
        unloadable.unpersist()
    else:
        reject_kinds += LOAD_KINDS
    spark = data.sparkSession
    ensure_table(spark, valid_table, valid_table_schema(schema, extra), valid_location)
    ensure_table(spark, invalid_table, REJECTS_SCHEMA, invalid_location)
    counted, outcomes = classify.observe_outcomes(data)
    append_table(classify.loadable_rows(counted, schema, keep=extra), valid_table)
    rejects = data.where(F.col(classify.ERROR_KIND).isin(*reject_kinds)).select(classify.RAW_LINE)
    append_table(rejects, invalid_table)
    counts = outcomes.get
    return IngestResult(valid_table, invalid_table, counts["loaded"], sum(counts[kind] for kind in reject_kinds))


def ingest_csv(
    spark: SparkSession,
    input_path: str | list[str],
    valid_table: str,
    invalid_table: str,
    *,
    on_unloadable: str = FAIL,
    schema: LineSchema = TAXI_TRIPS,
    valid_location: str | None = None,
    invalid_location: str | None = None,
) -> IngestResult:
    """Load CSV files (one header line each) into the valid and invalid tables.

    ``input_path`` is any Spark path or glob. Tables are created when missing
    (at the given locations, else in the warehouse); an existing table whose
    columns differ is refused before anything is written.
    """
    df = line_source.scan_text(spark, input_path)
    line_source.require_files(df, input_path)
    return ingest_lines(
        line_source.numbered_lines(df),
        valid_table,
        invalid_table,
        on_unloadable=on_unloadable,
        schema=schema,
        valid_location=valid_location,
        invalid_location=invalid_location,
    )


def relative_object_name(folder: str) -> F.Column:
    """Path of the scanned file below ``folder`` (the object name)."""
    prefix = folder.rstrip("/") + "/"
    path = line_source.decoded_path(F.col(line_source.FILE_PATH))
    start = F.instr(path, F.lit(prefix)) + F.lit(len(prefix))
    return F.substring(path, start, F.length(path))


def folders_of(objects: DataFrame) -> list[str]:
    """The folders that hold ``objects.object_name``, without those inside another one.

    They go to the driver, which lists their files to plan the read anyway.
    """
    parent = F.regexp_extract("object_name", r"(?s)\A(.*)/", 1)
    found = {name for (name,) in objects.select(parent).distinct().collect()}
    if "" in found:
        return [""]
    return sorted(f for f in found if not any(f[:i] in found for i, sign in enumerate(f) if sign == "/"))


def ingest_objects(
    spark: SparkSession,
    folder: str,
    objects: DataFrame,
    valid_table: str,
    invalid_table: str,
    *,
    on_unloadable: str = QUARANTINE,
    schema: LineSchema = TAXI_TRIPS,
    valid_location: str | None = None,
    invalid_location: str | None = None,
) -> IngestResult:
    """Ingest only the files of ``folder`` named in ``objects.object_name``.

    Valid rows carry ``object_name``. Only the folders that hold such a file
    are read. Lines are numbered straight off the scan and then kept by a
    semi-join on the object name (broadcast when the names take few bytes,
    which are summed first).
    """
    wanted = objects.select("object_name").distinct().persist()
    paths = [f"{folder.rstrip('/')}/{below}".rstrip("/") for below in folders_of(wanted)]
    df = line_source.scan_text(spark, [line_source.literal_path(p) for p in paths] or folder)
    line_source.require_files(df, folder)
    numbered = line_source.numbered_lines(df).withColumn("object_name", relative_object_name(folder))
    size = wanted.agg(F.sum(F.octet_length("object_name") + 16)).first()[0] or 0
    chosen = numbered.join(line_source.broadcast_if_small(wanted, size), "object_name", "left_semi")
    try:
        return ingest_lines(
            chosen,
            valid_table,
            invalid_table,
            on_unloadable=on_unloadable,
            schema=schema,
            valid_location=valid_location,
            invalid_location=invalid_location,
            extra=("object_name",),
        )
    finally:
        wanted.unpersist()


def upsert_by_source_line(
    lines: DataFrame,
    objects: DataFrame,
    target_table: str,
    location: str,
    schema: LineSchema = TAXI_TRIPS,
    buckets: int = 64,
) -> None:
    """Idempotent load keyed by (object_name, line_no).

    ``lines`` holds (object_name, line_no, line) of the objects being loaded
    and ``objects`` their names. Each listed object's rows in the target are
    replaced as a whole by its loadable data lines (line 1 is the header
    position), so reruns change nothing and lines no longer present go away.
    """
    from linegate.plans.line_reports import classified_data_lines
    from linegate.sinks.upsert import replace_groups

    parsed = classified_data_lines(lines, schema)
    rows = parsed.where(F.col(classify.ERROR_KIND).isNull()).select("object_name", "line_no", *schema.names)
    replace_groups(rows, objects.select("object_name"), target_table, location, ["object_name"], buckets)


def recover_rejects(rejects: DataFrame, schema: LineSchema = TAXI_TRIPS, line_col: str = "raw_line") -> DataFrame:
    """Stored rejects that the current rules load, typed as valid-table rows."""
    parsed = classify.parse_lines(rejects, schema, line_col=line_col)
    return classify.loadable_rows(parsed, schema)


def replay_rejects(rejects: DataFrame, valid_table: str, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """Append recoverable stored rejects to the valid table and return them."""
    recovered = recover_rejects(rejects, schema)
    append_table(recovered, valid_table)
    return recovered


def dedupe_table(spark: SparkSession, table: str) -> str:
    """Replace a table's rows with its distinct rows; a failed run leaves the table as it was.

    Returns the name under which the former table stays in the catalog.
    """
    return replace_table(spark.table(table).dropDuplicates(), table)
