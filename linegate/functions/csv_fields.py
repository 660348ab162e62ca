"""Quote-aware CSV field splitting of one line, as column expressions.

Rules (those of Python's ``csv`` module with the default dialect):

* fields are separated by commas;
* a field starting with a double quote is quoted: its value runs to the next
  lone quote, a doubled quote inside stands for one quote, and text after the
  closing quote up to the next comma is appended as is; an unclosed quote
  takes the rest of the line;
* quotes inside an unquoted field and backslashes are literal;
* carriage returns may end a line but may not appear elsewhere outside quotes;
* no field may exceed 131,072 characters.

Lines without any quote, the common case, are split with a plain ``split``;
only quoted lines pay for the regular expression tokenizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_LIMIT = 131_072

# A quoted token: opening quote, quoted characters or doubled quotes, and an
# optional closing quote (absent when the quote never closes).
_QUOTED = r'"(?:[^"]++|"")*+"?'
# All tokens of ',' + line: group 1 is one raw field each.
TOKEN_PATTERN = rf',({_QUOTED}[^,]*+|[^,]*+)'
# Parts of one quoted raw field: inner text and the text after the closing quote.
QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'
# A quoted raw field whose quote never closes.
OPEN_QUOTE_PATTERN = r'\A"(?:[^"]++|"")*+\z'
# A line whose trailing carriage returns sit inside an unclosed quote.
ENDS_IN_OPEN_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED})?+[^,]*+,)*+"(?:[^"]++|"")*+\z'
# A carriage return outside quotes (trailing ones already removed).
CR_OUTSIDE_QUOTES_PATTERN = rf'\A(?:(?:{_QUOTED})?+[^,\r]*+,)*+(?:{_QUOTED})?+[^,\r]*+\r'


def line_body(line: Column) -> Column:
    """The line without its trailing carriage returns, unless they are quoted."""
    has_trailing_cr = line.endswith("\r")
    quoted_tail = line.contains('"') & line.rlike(ENDS_IN_OPEN_QUOTE_PATTERN)
    return F.when(has_trailing_cr & ~quoted_tail, F.regexp_replace(line, r"\r+\z", "")).otherwise(line)


def raw_tokens(body: Column) -> Column:
    """Array of raw fields, quotes still in place."""
    return F.when(~body.contains('"'), F.split(body, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(TOKEN_PATTERN), 1)
    )


def field_value(token: Column) -> Column:
    """Value of one raw field: quoted fields are unquoted, others kept verbatim."""
    inner = F.regexp_extract(token, QUOTED_FIELD_PATTERN, 1)
    tail = F.regexp_extract(token, QUOTED_FIELD_PATTERN, 2)
    return F.when(token.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(
        token
    )


def has_cr_outside_quotes(body: Column) -> Column:
    return body.contains("\r") & body.rlike(CR_OUTSIDE_QUOTES_PATTERN)


def has_oversized_field(body: Column, tokens: Column) -> Column:
    """True when some field value exceeds the field limit.

    A value is never longer than its line, so short lines skip the check.
    """
    return F.when(
        F.length(body) > FIELD_LIMIT,
        F.exists(tokens, lambda t: F.length(field_value(t)) > FIELD_LIMIT),
    ).otherwise(F.lit(False))


def in_order(line: Column, places: Column, count: int) -> Column:
    """The line with its fields at ``places`` (``count`` positions from 0) in that order, surplus fields left out.

    A line with fewer than ``count`` fields, or one that breaks the rules above,
    stays as it is.
    """
    body = line_body(line)
    tokens = raw_tokens(body)
    # A quote that never closes would take in the fields that now follow it.
    closed = F.transform(tokens, lambda t: F.when(t.rlike(OPEN_QUOTE_PATTERN), F.concat(t, F.lit('"'))).otherwise(t))
    whole = (F.size(tokens) >= count) & ~has_cr_outside_quotes(body) & ~has_oversized_field(body, tokens)
    return F.when(whole, F.array_join(F.transform(places, lambda p: F.get(closed, p)), ",")).otherwise(line)
