"""Plain-Python statement of the line rules, for checking the Spark classifier.

It follows the stated rules directly, one line at a time, using Python's own
``csv`` module for field splitting, so it shares no code with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

HEADER = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]
KINDS = ["int", "time", "time", "int", "float", "int", "str", "int", "int", "int",
         "float", "float", "float", "float", "float", "float", "float"]

_WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203),
                                8232, 8233, 8239, 8287, 12288])
_W = "[" + re.escape(_WS) + "]"
_G = r"[0-9]+(?:_[0-9]+)*"
INT_RE = re.compile(rf"{_W}*[+-]?{_G}{_W}*\Z")
FLOAT_RE = re.compile(
    rf"{_W}*[+-]?(?:(?:{_G}(?:\.(?:{_G})?)?|\.{_G})(?:[eE][+-]?{_G})?|(?i:inf|infinity|nan)){_W}*\Z"
)
TIME_RE = re.compile(
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?\Z"
)


def split_fields(line: str) -> list[str] | None:
    """Python csv fields of one line; None when the csv module rejects it."""
    body = line
    try:
        rows = list(csv.reader([body]))
    except csv.Error:
        return None
    return rows[0] if rows else []


def parse_int(text: str):
    if not INT_RE.match(text):
        return "bad"
    return int(re.sub(f"{_W}|_", "", text))


def parse_float(text: str):
    if not FLOAT_RE.match(text):
        return "bad"
    return float(re.sub(f"{_W}|_", "", text))


def parse_time(text: str):
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "").ljust(6, "0") or 0), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh * 60 + mm > 18 * 60 or mm > 59:
            return None
        base -= sign * dt.timedelta(hours=hh, minutes=mm)
    return base


def classify(line: str):
    """(error_kind, error_column, values) for one data line."""
    if line == "":
        return "empty_line", None, None
    csv.field_size_limit(131072)
    fields = split_fields(line)
    if fields is None or fields == []:
        return "bad_csv", None, None
    values = []
    for i, (name, kind) in enumerate(zip(HEADER, KINDS)):
        text = fields[i] if i < len(fields) else None
        if kind in ("int", "float"):
            if text is None:
                return "missing_field", name, None
            v = parse_int(text) if kind == "int" else parse_float(text)
            if v == "bad":
                return ("bad_int" if kind == "int" else "bad_float"), name, None
            values.append(v)
        else:
            values.append(text)
    for i, (name, kind) in enumerate(zip(HEADER, KINDS)):
        v = values[i]
        if kind == "time":
            t = parse_time(v)
            if t is None:
                return "bad_timestamp", name, values
            values[i] = t
        elif kind == "int" and not (-(2**63) <= v < 2**63):
            return "int_overflow", name, values
        elif kind == "float" and (math.isnan(v) or math.isinf(v)):
            return "non_finite", name, values
    return None, None, values
