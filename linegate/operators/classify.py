"""Split, type and classify CSV lines against a line schema.

Every line yields exactly one row. A line either loads (no error), fails the
parser (it goes to the invalid table verbatim), or parses but holds a value
the typed table cannot store (an unloadable line). The first failure wins,
checked in this order:

1. ``empty_line``: the line is empty;
2. ``bad_csv``: a carriage return outside quotes, or an oversized field;
3. each integer or float column, left to right: ``missing_field`` when the
   line has too few fields, else ``bad_int`` / ``bad_float`` when its text
   fails the strict number grammar;
4. load checks, columns left to right: ``bad_timestamp`` for a timestamp
   column that is not a real instant, ``int_overflow`` for an integer outside
   64 bits, ``non_finite`` for NaN or infinity.

All work is built-in Spark expressions: no Python runs per row. The parsed
result passes through a one-row ``inline`` so the optimizer cannot copy the
whole classifier into filters pushed below it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linegate.functions import csv_fields, numbers, timestamps
from linegate.schemas import FLOAT, INTEGER, LOAD_KINDS, PARSER_KINDS, TAXI_TRIPS, TIMESTAMP, LineSchema

RAW_LINE = "raw_line"
ERROR_KIND = "error_kind"
ERROR_COLUMN = "error_column"
WELL_FORMED = "_well_formed"
PLAIN = "_plain"


# Field shapes of a plain line: for these the general rules give exactly the
# value a plain cast gives, so a line made only of them (one regular
# expression per line) skips the per-field checks.
_PLAIN_FIELD = {
    INTEGER: r"[0-9]{1,18}+",
    FLOAT: r"-?+[0-9]{1,15}+(?:\.[0-9]{1,15}+)?+",
    TIMESTAMP: r"[0-9]{4}+-[0-9]{2}+-[0-9]{2}+ [0-9]{2}+:[0-9]{2}+:[0-9]{2}+",
}
_PLAIN_TEXT = r'[^,"\r]*+'


def plain_line_pattern(schema: LineSchema) -> str:
    """Whole-line pattern of plain lines: plain fields or empty numbers, no quote, no CR, any surplus fields."""
    fields = [_PLAIN_FIELD.get(kind, _PLAIN_TEXT) for _, kind in schema.columns]
    if len(fields) > 1:  # An empty line stays out: it has no comma.
        fields = [f"(?:{f})?+" if kind in (INTEGER, FLOAT) else f for f, (_, kind) in zip(fields, schema.columns)]
    return r"\A" + ",".join(fields) + r'(?:,[^"\r]*+)?+\z'


def _text(i: int) -> str:
    return f"_text_{i}"


def _ok(i: int) -> str:
    return f"_ok_{i}"


# Built expressions only name columns, so each plan's projections are built
# once per (schema, columns, Spark application) and reused: building them
# anew costs thousands of calls into the JVM, seconds per query.
_PROJECTIONS: dict[tuple, list[list]] = {}


def _projections(lines: DataFrame, plan: str, schema: LineSchema, line_col: str, keep: Sequence[str], build):
    key = (plan, schema, line_col, tuple(keep), lines.sparkSession.sparkContext.applicationId)
    if key not in _PROJECTIONS:
        _PROJECTIONS[key] = build(schema, line_col, list(keep))
    return _PROJECTIONS[key]


def _apply(lines: DataFrame, projections: list[list]) -> DataFrame:
    out = lines
    for cols in projections:
        out = out.select(*cols)
    return out


def _bad_csv(line: Column, body: Column, tokens: Column) -> Column:
    return (
        (line != "") & (body == "")
        | csv_fields.has_cr_outside_quotes(body)
        | csv_fields.has_oversized_field(body, tokens)
    )


def _tokenize_projections(schema: LineSchema, line_col: str, keep: list[str]) -> list[list]:
    """raw_line, whether it is plain, and one text column per schema column (NULL when absent).

    A plain line has no body, so the checks on the body cost it nothing.
    """
    plain, body, tokens = F.col(PLAIN), F.col("_body"), F.col("_tokens")
    fields = [csv_fields.field_value(F.get(tokens, i)).alias(_text(i)) for i in range(len(schema.columns))]
    split = (
        F.when(plain, F.split(F.col(RAW_LINE), ","))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(csv_fields.raw_tokens(body))
    )
    return [
        [*[F.col(c) for c in keep], F.col(line_col).alias(RAW_LINE)],
        [*keep, RAW_LINE, is_plain_line(F.col(RAW_LINE), schema).alias(PLAIN)],
        [*keep, RAW_LINE, PLAIN, F.when(~plain, csv_fields.line_body(F.col(RAW_LINE))).alias("_body")],
        [*keep, RAW_LINE, PLAIN, "_body", split.alias("_tokens")],
        [*keep, RAW_LINE, PLAIN, *fields, _bad_csv(F.col(RAW_LINE), body, tokens).alias("_bad_csv")],
    ]


def _tokenize(lines: DataFrame, line_col: str, keep: Sequence[str], schema: LineSchema) -> DataFrame:
    return _apply(lines, _projections(lines, "tokenize", schema, line_col, keep, _tokenize_projections))


def _number_ok(kind: str, text: Column) -> Column:
    return numbers.is_integer_text(text) if kind == INTEGER else numbers.is_float_text(text)


def _clean(i: int) -> str:
    return f"_clean_{i}"


def is_plain_line(line: Column, schema: LineSchema = TAXI_TRIPS) -> Column:
    """True for lines whose fields need no checks (never NULL)."""
    return F.coalesce(
        (F.octet_length(line) <= csv_fields.FIELD_LIMIT) & line.rlike(plain_line_pattern(schema)), F.lit(False)
    )


def parse_lines(
    lines: DataFrame,
    schema: LineSchema = TAXI_TRIPS,
    line_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Full parse of every line.

    Returns ``keep`` columns, ``raw_line``, ``error_kind``, ``error_column``,
    one typed column per schema column (timestamps as TIMESTAMP, NULL when
    unloadable) and ``_text_<i>`` text columns for the timestamp columns.

    One regular expression per line finds the plain ones (digit-only integers,
    plain decimals, numbers left empty, ``YYYY-MM-DD HH:MM:SS`` times, no quote or CR). Their
    fields are cast as they are; all other lines go through every check. Both
    ways are taken in the same projections, so the input is read once.
    """
    return _apply(lines, _projections(lines, "parse", schema, line_col, keep, _parse_projections))


def _failures(schema: LineSchema) -> list[tuple[str, str | None]]:
    """Every (kind, column name or None) of a failure, in checking order; a failure's code is its place from 1."""
    found: list[tuple[str, str | None]] = [("empty_line", None), ("bad_csv", None)]
    for name, kind in schema.columns:
        if kind in (INTEGER, FLOAT):
            found += [("missing_field", name), ("bad_int" if kind == INTEGER else "bad_float", name)]
    load_kinds = {TIMESTAMP: "bad_timestamp", INTEGER: "int_overflow", FLOAT: "non_finite"}
    return found + [(load_kinds[kind], name) for name, kind in schema.columns if kind in load_kinds]


def _first_failure(schema: LineSchema, tests: dict[tuple[str, str | None], Column]) -> Column:
    """Code of the first failure whose test holds, NULL if none does."""
    code = F.when(F.lit(False), F.lit(0))
    for n, failure in enumerate(_failures(schema), start=1):
        if failure in tests:
            code = code.when(tests[failure], F.lit(n))
    return code


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _checked_line(line: Column, schema: LineSchema) -> Column:
    """Struct of a line's typed values, the texts of its timestamps and its failure code, by all checks.

    The steps are nested functions rather than projections: so lines that need no checks pay
    nothing for them, and the code generated for those lines stays small enough to be compiled.
    """
    columns = list(enumerate(schema.columns))
    numeric = [(i, name, kind) for i, (name, kind) in columns if kind in (INTEGER, FLOAT)]
    times = [i for i, (_, kind) in columns if kind == TIMESTAMP]

    def split(body: Column) -> Column:
        tokens = F.when(body == "", F.array().cast("array<string>")).otherwise(csv_fields.raw_tokens(body))
        return _given(tokens, lambda found: texts(body, found))

    def texts(body: Column, tokens: Column) -> Column:
        fields = [csv_fields.field_value(F.get(tokens, F.lit(i))).alias(_text(i)) for i, _ in columns]
        return _given(F.struct(*fields, _bad_csv(line, body, tokens).alias("_bad_csv")), matched)

    def matched(fields: Column) -> Column:
        """Whether each number follows the grammar, and its cleaned text."""
        parts = F.struct(
            *[_number_ok(kind, fields[_text(i)]).alias(_ok(i)) for i, _, kind in numeric],
            *[numbers.clean_number_text(fields[_text(i)]).alias(_clean(i)) for i, _, _ in numeric],
        )
        return _given(parts, lambda found: typed(fields, found))

    def instant(text: Column) -> Column:
        # Most times are written plainly, also in lines that are odd elsewhere.
        any_form = _given(timestamps.timestamp_parts(text), timestamps.timestamp_from_parts)
        return F.when(text.rlike(rf"\A{_PLAIN_FIELD[TIMESTAMP]}\z"), timestamps.canonical_timestamp(text)).otherwise(any_form)

    def typed(fields: Column, parts: Column) -> Column:
        values = []
        for i, (name, kind) in columns:
            if kind == INTEGER:
                value = F.when(parts[_ok(i)], numbers.integer_of_clean(parts[_clean(i)]))
            elif kind == FLOAT:
                value = F.when(parts[_ok(i)], numbers.float_of_clean(parts[_clean(i)]))
            elif kind == TIMESTAMP:
                value = instant(fields[_text(i)])
            else:
                value = fields[_text(i)]
            values.append(value.alias(name))
        return _given(F.struct(*values), lambda found: outcome(fields, parts, found))

    def outcome(fields: Column, parts: Column, values: Column) -> Column:
        tests = {("empty_line", None): line == "", ("bad_csv", None): fields["_bad_csv"]}
        for i, name, kind in numeric:
            tests["missing_field", name] = parts[_ok(i)].isNull()
            tests["bad_int" if kind == INTEGER else "bad_float", name] = ~parts[_ok(i)]
        for name, kind in schema.columns:
            if kind == TIMESTAMP:
                tests["bad_timestamp", name] = values[name].isNull()
            elif kind == INTEGER:
                tests["int_overflow", name] = values[name].isNull()
            elif kind == FLOAT:
                tests["non_finite", name] = ~numbers.is_finite(values[name])
        return F.struct(
            *[values[name].alias(name) for name in schema.names],
            *[fields[_text(i)].alias(_text(i)) for i in times],
            _first_failure(schema, tests).alias("_error"),
        )

    return _given(csv_fields.line_body(line), split)


def _parse_projections(schema: LineSchema, line_col: str, keep: list[str]) -> list[list]:
    """Whether a line is plain; what all checks found in other lines; the fields of plain ones; typed values; error.

    Nested functions are not compiled with the steps around them, so their step hands on as little as it can:
    plain lines are split after it, where their fields need not be copied from step to step.
    """
    raw, checked = F.col(RAW_LINE), F.col("_checked")
    plain = checked.isNull()
    times = [(i, name) for i, (name, kind) in enumerate(schema.columns) if kind == TIMESTAMP]
    time_texts = [_text(i) for i, _ in times]

    def field(i: int) -> Column:
        return F.get(F.col("_tokens"), F.lit(i))

    def given(text: Column) -> Column:
        # Casts never see an empty text: a failing cast costs an exception.
        return F.when(text != "", text)

    of_plain = {INTEGER: lambda text: numbers.integer_of_clean(given(text)), FLOAT: lambda text: given(text).try_cast("double"),
                TIMESTAMP: timestamps.canonical_timestamp}
    values = [
        F.when(plain, of_plain.get(kind, lambda text: text)(field(i))).otherwise(checked[name]).alias(name)
        for i, (name, kind) in enumerate(schema.columns)
    ]
    # All that can be wrong with a plain line is an empty number, or a date or time that does not exist.
    missing = {INTEGER: "bad_int", FLOAT: "bad_float", TIMESTAMP: "bad_timestamp"}
    no_value = _first_failure(schema, {(missing[kind], n): F.col(n).isNull() for n, kind in schema.columns if kind in missing})
    kinds, columns = (F.array(*[F.lit(x).cast("string") for x in found]) for found in zip(*_failures(schema)))
    return [
        [*[F.col(c) for c in keep], F.col(line_col).alias(RAW_LINE)],
        [*keep, RAW_LINE, is_plain_line(raw, schema).alias(PLAIN)],
        [*keep, RAW_LINE, F.when(~F.col(PLAIN), _checked_line(raw, schema)).alias("_checked")],
        [*keep, RAW_LINE, "_checked", F.when(plain, F.split(raw, ",")).alias("_tokens")],
        [
            *keep, RAW_LINE, plain.alias(PLAIN), *values,
            *[F.when(plain, field(i)).otherwise(checked[_text(i)]).alias(_text(i)) for i, _ in times],
            checked["_error"].alias("_error"),
        ],
        [*keep, RAW_LINE, *schema.names, *time_texts, F.when(F.col(PLAIN), no_value).otherwise(F.col("_error")).alias("_error")],
        [
            F.inline(
                F.array(
                    F.struct(
                        *[F.col(c) for c in keep],
                        raw,
                        F.try_element_at(kinds, F.col("_error")).alias(ERROR_KIND),
                        F.try_element_at(columns, F.col("_error")).alias(ERROR_COLUMN),
                        *[F.col(n) for n in schema.names],
                        *[F.col(t) for t in time_texts],
                    )
                )
            )
        ],
    ]


def split_fields(
    lines: DataFrame, schema: LineSchema = TAXI_TRIPS, line_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """raw_line plus every schema column as verbatim text, split by position.

    Surplus fields are ignored, missing fields are NULL and an empty line gives
    all NULL.
    """
    tok = _tokenize(lines, line_col, list(keep), schema)
    return tok.select(
        *keep, RAW_LINE, *[F.col(_text(i)).alias(n) for i, n in enumerate(schema.names)]
    )


def split_well_formed(
    lines: DataFrame, schema: LineSchema = TAXI_TRIPS, line_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """``split_fields`` with a column ``_well_formed``: False for lines that are ``bad_csv``."""
    tok = _tokenize(lines, line_col, list(keep), schema)
    # Plain lines are not checked: they are well-formed.
    well_formed = F.coalesce(~F.col("_bad_csv"), F.lit(True)).alias(WELL_FORMED)
    return tok.select(*keep, RAW_LINE, well_formed, *[F.col(_text(i)).alias(n) for i, n in enumerate(schema.names)])


def cast_fields(
    lines: DataFrame, schema: LineSchema = TAXI_TRIPS, line_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """raw_line plus typed values: strict integers and floats, other columns as text.

    A failing or missing number, or an integer outside 64 bits, gives NULL.
    """
    tok = _tokenize(lines, line_col, list(keep), schema)
    cols = []
    for i, (name, kind) in enumerate(schema.columns):
        text = F.col(_text(i))
        if kind == INTEGER:
            cols.append(numbers.integer_value(text).alias(name))
        elif kind == FLOAT:
            cols.append(numbers.float_value(text).alias(name))
        else:
            cols.append(text.alias(name))
    return tok.select(*keep, RAW_LINE, *cols)


def _time_text_cols(schema: LineSchema) -> dict[str, str]:
    return {n: _text(i) for i, (n, k) in enumerate(schema.columns) if k == TIMESTAMP}


def passes_parser(parsed: DataFrame) -> DataFrame:
    """Rows whose line passes the parser: no error, or a load-time error."""
    return parsed.where(F.col(ERROR_KIND).isNull() | F.col(ERROR_KIND).isin(*LOAD_KINDS))


def parser_valid_rows(parsed: DataFrame, schema: LineSchema = TAXI_TRIPS, keep: Sequence[str] = ()) -> DataFrame:
    """Typed records of lines that pass the parser, timestamps still as text.

    int_overflow rows carry NULL in the overflowing column and non_finite rows
    carry NaN or infinity, as the parser produced them.
    """
    texts = _time_text_cols(schema)
    cols = [F.col(texts[n]).alias(n) if n in texts else F.col(n) for n in schema.names]
    return passes_parser(parsed).select(*keep, *cols)


def invalid_lines(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines that fail the parser, verbatim, as invalid-table rows."""
    return parsed.where(F.col(ERROR_KIND).isin(*PARSER_KINDS)).select(*keep, RAW_LINE)


def diagnostics(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line with any failure, with its first error and column."""
    return parsed.where(F.col(ERROR_KIND).isNotNull()).select(*keep, RAW_LINE, ERROR_KIND, ERROR_COLUMN)


def unloadable_lines(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines the parser accepts but whose values the typed table cannot hold."""
    return parsed.where(F.col(ERROR_KIND).isin(*LOAD_KINDS)).select(*keep, RAW_LINE, ERROR_KIND, ERROR_COLUMN)


def loadable_rows(parsed: DataFrame, schema: LineSchema = TAXI_TRIPS, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of lines with no error at all, in table types (``keep`` columns last)."""
    return parsed.where(F.col(ERROR_KIND).isNull()).select(*schema.names, *keep)


def rejected_lines(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line with any error, verbatim: the invalid table in quarantine mode."""
    return parsed.where(F.col(ERROR_KIND).isNotNull()).select(*keep, RAW_LINE)


def observe_outcomes(parsed: DataFrame) -> tuple[DataFrame, Observation]:
    """``parsed`` and an observation that counts its lines by outcome while they are written."""
    kind = F.col(ERROR_KIND)
    outcomes = Observation()
    return parsed.observe(
        outcomes,
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(kind.isNull()).alias("loaded"),
        *[F.count_if(kind == k).alias(k) for k in [*PARSER_KINDS, *LOAD_KINDS]],
    ), outcomes


def diagnose_lines(lines: DataFrame, schema: LineSchema = TAXI_TRIPS, line_col: str = "value") -> DataFrame:
    """Every line with its first failure, or NULL error columns when it loads."""
    return parse_lines(lines, schema, line_col).select(RAW_LINE, ERROR_KIND, ERROR_COLUMN)
