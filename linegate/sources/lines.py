"""Line sources: text files as one row per line.

A line is the text between LF characters; one trailing CR is removed (so CRLF
files read like LF files) and any other CR stays. Empty lines are kept, a final
LF does not start an extra line, and a last line without LF is kept. Bytes
that are not UTF-8 fail the job, and so does a path that matches no file.
Compressed files (.gz, .bz2, ...) are decoded by extension.

``read_lines_skip_header`` drops the first line of every file by position,
whatever it holds, without shuffling the lines: it numbers lines with
``monotonically_increasing_id`` straight off the scan, finds the smallest
number of each file among rows of splits that start at byte 0 (one small row
per file), and removes those numbers with an anti-join. The numbers are
broadcast if their size, which follows from the number of files, allows it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE = "value"
FILE_PATH = "file_path"
LINE_ID = "_line_id"
_BLOCK_START = "_block_start"

# The join side that may be sent to every executor, in bytes.
BROADCAST_BYTES = 32_000_000
_ID_BYTES = 8


class NoInputFilesError(FileNotFoundError):
    """Raised when an input path or pattern matches no file."""


class UnreadableFileError(ValueError):
    """Raised when an input file is compressed in a way that Spark does not decode."""


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw text scan split on LF only; folders are read recursively."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)


def literal_path(path: str) -> str:
    """``path`` with the signs of glob patterns taken as they are."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_files(df: DataFrame, path) -> list[str]:
    """The input files, percent-encoded; fails when there is none.

    A pattern that matches nothing already fails in the reader; an existing
    but empty folder would read as zero rows, so the listing is checked.
    """
    files = df.inputFiles()
    if not files:
        raise NoInputFilesError(f"no input file matches {path!r}")
    if packed := [f for f in files if f.lower().endswith(".xz")]:
        raise UnreadableFileError(f"{len(packed)} file(s) are compressed as .xz, which cannot be read, first {packed[0]}")
    return files


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Have ``df``, whose rows take ``size`` bytes, broadcast in a join if that is little; else leave it to Spark."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def decoded_path(path: F.Column) -> F.Column:
    """A scanned file's path as it is named in storage; Spark states it percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def without_final_cr(line: F.Column) -> F.Column:
    """The line without one trailing CR; lines that end otherwise are not searched."""
    return F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(line)


def clean_line(value: F.Column) -> F.Column:
    """Validate UTF-8 (failing the job otherwise) and drop one trailing CR."""
    return without_final_cr(F.validate_utf8(value))


def read_lines(spark: SparkSession, path: str | list[str] | DataFrame, with_file: bool = False) -> DataFrame:
    """One row per line of every file matching ``path`` (or of a ``scan_text``): column ``value``.

    With ``with_file`` the source file's path is kept as ``file_path``.
    """
    df = path if isinstance(path, DataFrame) else scan_text(spark, path)
    require_files(df, path)
    cols = [clean_line(F.col(VALUE)).alias(VALUE)]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias(FILE_PATH))
    return df.select(*cols)


def numbered_lines(df: DataFrame) -> DataFrame:
    """Lines of a text scan with their file, split start and a unique number.

    The number must be taken straight off the scan, before any shuffle, so that
    two evaluations of the same scan number lines identically.
    """
    return df.select(
        clean_line(F.col(VALUE)).alias(VALUE),
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.file_block_start").alias(_BLOCK_START),
        F.monotonically_increasing_id().alias(LINE_ID),
    )


def first_line_ids(numbered: DataFrame) -> DataFrame:
    """The number of the first line of each file (one row per non-empty file).

    Only the split that starts at byte 0 holds a file's first line, and within
    a split lines are numbered in file order. The split test sits inside the
    aggregate rather than in a filter: a filter on the split start would be
    pushed into the scan, prune splits and so renumber the lines.
    """
    first = F.when(F.col(_BLOCK_START) == 0, F.col(LINE_ID))
    return numbered.groupBy(FILE_PATH).agg(F.min(first).alias(LINE_ID)).where(F.col(LINE_ID).isNotNull()).select(LINE_ID)


def drop_lines(numbered: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """Remove the rows whose number is in ``ids``.

    ``max_ids`` bounds the number of ``ids`` (at most one per input file), and
    so their size. While they are broadcast, the lines never shuffle.
    """
    return numbered.join(broadcast_if_small(ids, max_ids * _ID_BYTES), LINE_ID, "left_anti")


def read_lines_skip_header(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """Lines of every matching file without the first line of each file.

    The file ids are not cached: Spark's cache matches plans by their logical
    form, and the numbers depend on how the scan is split into tasks, so a
    cached set could come from a differently split earlier scan.
    """
    df = scan_text(spark, path)
    files = len(require_files(df, path))
    numbered = numbered_lines(df)
    data = drop_lines(numbered, first_line_ids(numbered), files)
    cols = [VALUE, FILE_PATH] if with_file else [VALUE]
    return data.select(*cols)
