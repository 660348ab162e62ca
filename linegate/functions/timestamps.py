"""Time helpers that never depend on the session time zone.

Spark renders and truncates TIMESTAMP values in the session time zone. Tables
here are defined in UTC, so every helper works on microseconds since the epoch
instead, which gives the same answer whatever the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: YYYY-M[M]-D[D], then optionally a space or T,
# H[H]:M[M]:S[S], up to six fraction digits and a zone (Z or +-HH:MM).
TIMESTAMP_PATTERN = (
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_parts(text: Column) -> Column:
    """Array of the eight pattern groups of timestamp text, NULL when it does not match.

    Materialize it as a column (one projection) before ``timestamp_from_parts``
    so the regular expression runs once per value.
    """
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.split(F.regexp_replace(text, TIMESTAMP_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|"),
    )


def canonical_timestamp(text: Column) -> Column:
    """TIMESTAMP of text already known to be ``YYYY-MM-DD HH:MM:SS``, read as UTC.

    The zone is spelled out before the cast, so the session time zone plays no
    part; an impossible date or time gives NULL.
    """
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def _days_from_civil(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date, by integer arithmetic."""
    y = (year - F.when(month <= 2, 1).otherwise(0)).cast("bigint")
    era = F.floor(y / 400)
    year_of_era = y - era * 400
    shifted_month = F.when(month > 2, month - 3).otherwise(month + 9)
    day_of_year = F.floor((153 * shifted_month + 2) / 5) + day - 1
    day_of_era = year_of_era * 365 + F.floor(year_of_era / 4) - F.floor(year_of_era / 100) + day_of_year
    return era * 146097 + day_of_era - 719468


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (F.pmod(year, F.lit(400)) == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def timestamp_from_parts(parts: Column) -> Column:
    """TIMESTAMP from ``timestamp_parts``; NULL when the parts are not a real instant.

    Text without a zone is UTC. Impossible dates, hours over 23, minutes or
    seconds over 59 and zone offsets beyond 18:00 give NULL. The instant is
    computed with integer arithmetic on epoch days and microseconds, so it
    does not depend on the session time zone.
    """

    def part(i: int) -> Column:
        return F.get(parts, i)

    def number(i: int) -> Column:
        # Casts only ever see digit strings: a failing cast costs an exception.
        return F.coalesce(F.nullif(part(i), F.lit("")), F.lit("0")).cast("int")

    year, month, day = part(0).cast("int"), part(1).cast("int"), part(2).cast("int")
    hour, minute, second = number(3), number(4), number(5)
    zone = part(7)
    has_offset = F.length(zone) == 6
    zone_hours = F.when(has_offset, F.substring(zone, 2, 2).cast("int")).otherwise(0)
    zone_minutes = F.when(has_offset, F.substring(zone, 5, 2).cast("int")).otherwise(0)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (zone_hours * 60 + zone_minutes)

    seconds_of_day = (hour * 60 + minute) * 60 + second
    micros = (
        _days_from_civil(year, month, day) * MICROS_PER_DAY
        + seconds_of_day.cast("bigint") * MICROS_PER_SECOND
        + F.rpad(part(6), 6, "0").cast("bigint")
        - offset_minutes.cast("bigint") * 60 * MICROS_PER_SECOND
    )
    valid = (
        parts.isNotNull()
        & (month >= 1)
        & (month <= 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & (zone_minutes <= 59)
        & (zone_hours * 60 + zone_minutes <= 18 * 60)
    )
    return F.when(valid, F.timestamp_micros(micros))


def with_timestamp(df, text_col: str, out_col: str):
    """``df`` plus ``out_col``: the strict timestamp parse of ``text_col``."""
    tmp = f"_{out_col}_parts"
    staged = df.select("*", timestamp_parts(F.col(text_col)).alias(tmp))
    return staged.select(
        *[F.col(c) for c in df.columns if c != out_col],
        timestamp_from_parts(F.col(tmp)).alias(out_col),
    )


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).try_cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).try_cast("int")


def utc_month_text(ts: Column) -> Column:
    """YYYY-MM of the instant in UTC."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column) -> Column:
    """YYYY-MM-DD HH:MM:SS in UTC, with .ffffff only when microseconds are non-zero."""
    m = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).try_cast("int"))
    of_day = F.pmod(m, F.lit(MICROS_PER_DAY))
    secs = F.floor(of_day / F.lit(MICROS_PER_SECOND))
    frac = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    base = F.format_string(
        "%s %02d:%02d:%02d",
        day.cast("string"),
        F.floor(secs / 3600),
        F.floor(F.pmod(secs, 3600) / 60),
        F.pmod(secs, 60),
    )
    return F.when(frac == 0, base).otherwise(F.concat(base, F.format_string(".%06d", frac)))
