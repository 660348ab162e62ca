"""Strict number parsing as column expressions.

Integers and floats follow the grammar of Python's ``int()`` and ``float()``
restricted to ASCII digits: optional Unicode white space around the value, an
optional sign, digit groups joined by single underscores, and for floats an
optional point, exponent, or one of inf / infinity / nan in any case. The
pattern alone decides validity; the value is the text with white space and
underscores removed, read by Spark's own exact number parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions (possessive quantifiers keep matching linear).
WHITE = r"\p{IsWhite_Space}"
DIGITS = r"[0-9]++(?:_[0-9]++)*+"
INTEGER_PATTERN = rf"\A{WHITE}*+[+-]?{DIGITS}{WHITE}*+\z"
FLOAT_PATTERN = (
    rf"\A{WHITE}*+[+-]?(?:(?:{DIGITS}(?:\.(?:{DIGITS})?)?|\.{DIGITS})"
    rf"(?:[eE][+-]?{DIGITS})?|(?i:inf|infinity|nan)){WHITE}*+\z"
)
STRIP_PATTERN = rf"[{WHITE}_]"


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_float_text(text: Column) -> Column:
    return text.rlike(FLOAT_PATTERN)


def clean_number_text(text: Column) -> Column:
    """Number text without white space and underscores.

    Materialize it as a column before ``integer_of_clean`` / ``float_of_clean``
    so the replacement runs once per value.
    """
    return F.regexp_replace(text, STRIP_PATTERN, "")


def integer_of_clean(clean: Column) -> Column:
    """BIGINT of cleaned valid integer text; NULL beyond 64 bits."""
    return clean.try_cast("bigint")


def float_of_clean(clean: Column) -> Column:
    """DOUBLE of cleaned valid float text.

    Overflow gives infinity, and signed NaN is accepted, as in Python. Valid
    text holds the letter n only when it spells inf, infinity or nan.
    """
    lower = F.lower(clean)
    special = (
        F.when(lower.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(lower.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(lower.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    return F.when(lower.contains("n"), special).otherwise(clean.try_cast("double"))


def integer_value(text: Column) -> Column:
    """BIGINT value of strict integer text; NULL when invalid or outside 64 bits."""
    return F.when(is_integer_text(text), integer_of_clean(clean_number_text(text)))


def float_value(text: Column) -> Column:
    """DOUBLE value of strict float text; NULL when invalid."""
    return F.when(is_float_text(text), float_of_clean(clean_number_text(text)))


def is_finite(value: Column) -> Column:
    return ~(F.isnan(value) | value.isin(float("inf"), float("-inf")))
