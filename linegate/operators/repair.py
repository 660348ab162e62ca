"""Repairs of rejected lines whose only faults are unknown numbers or integers written like ``1.0``.

Two repairs are made, and all other rules of ``classify`` hold for the result:

* a number that is present but empty or white space becomes NULL;
* an integer followed by a point and zeros (``1.0``, ``+2.``) is that integer.

Absent fields, texts and times are not repaired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.functions import numbers, timestamps
from linegate.operators import classify
from linegate.schemas import FLOAT, INTEGER, TAXI_TRIPS, TIMESTAMP, LineSchema

REPAIRED_FIELDS = "repaired_fields"

_BLANK = rf"\A{numbers.WHITE}*+\z"
_POINT_ZEROS = rf"\A({numbers.WHITE}*+[+-]?{numbers.DIGITS})\.0*+{numbers.WHITE}*+\z"


def repair_lines(
    lines: DataFrame, schema: LineSchema = TAXI_TRIPS, line_col: str = classify.RAW_LINE, keep: Sequence[str] = ()
) -> DataFrame:
    """Every line with its typed values and ``repaired_fields``, the number of fields repaired.

    ``repaired_fields`` is NULL for lines that do not load even so, and 0 for those that load as they are.
    """
    fields = classify.split_well_formed(lines, schema, line_col, keep)
    kinds = {name: kind for name, kind in schema.columns if kind in (INTEGER, FLOAT)}
    blank = {name: F.col(name).rlike(_BLANK) for name in kinds}
    pointed = {name: F.col(name).rlike(_POINT_ZEROS) for name, kind in kinds.items() if kind == INTEGER}

    # First the texts: a repaired integer loses its point, a repaired gap is marked and typed as NULL.
    texts = [
        F.when(pointed[name], F.regexp_replace(name, _POINT_ZEROS, "$1")).otherwise(F.col(name)).alias(name)
        if name in pointed
        else timestamps.timestamp_parts(F.col(name)).alias(name) if kind == TIMESTAMP else F.col(name)
        for name, kind in schema.columns
    ]
    repairs = [F.coalesce(test, F.lit(False)).cast("long") for test in [*blank.values(), *pointed.values()]]
    marked = fields.select(
        *keep, classify.RAW_LINE, classify.WELL_FORMED, *texts,
        *[blank[name].alias(f"_blank_{name}") for name in kinds], sum(repairs[1:], repairs[0]).alias("_repairs"),
    )

    def typed(name: str, kind: str):
        if kind == TIMESTAMP:
            return timestamps.timestamp_from_parts(F.col(name))
        return {INTEGER: numbers.integer_value, FLOAT: numbers.float_value}.get(kind, lambda text: text)(F.col(name))

    values = marked.select(
        *keep, classify.RAW_LINE, classify.WELL_FORMED, "_repairs", *[f"_blank_{name}" for name in kinds],
        *[typed(name, kind).alias(name) for name, kind in schema.columns],
    )
    loads = F.col(classify.WELL_FORMED)
    for name, kind in schema.columns:
        if kind == TIMESTAMP:
            loads &= F.col(name).isNotNull()
        elif name in kinds:
            holds = F.col(name).isNotNull() if kind == INTEGER else numbers.is_finite(F.col(name))
            loads &= F.coalesce(F.col(f"_blank_{name}") | holds, F.lit(False))
    # The one-row inline keeps filters on the outcome from being copied into the parse.
    row = F.struct(
        *keep, classify.RAW_LINE, *schema.names, F.when(loads, F.col("_repairs")).alias(REPAIRED_FIELDS)
    )
    return values.select(F.inline(F.array(row)))


def repaired_rows(repaired: DataFrame, schema: LineSchema = TAXI_TRIPS) -> DataFrame:
    """Typed rows of the lines that load because of a repair, with ``repaired_fields``."""
    return repaired.where(F.col(REPAIRED_FIELDS) > 0).select(*schema.names, REPAIRED_FIELDS)
