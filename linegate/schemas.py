"""Line schemas: which text field becomes which typed column.

A line schema lists columns by position. Each column has a kind that decides
how its text is checked and typed:

* ``integer``   strict integer text, stored as BIGINT
* ``float``     strict float text, stored as DOUBLE
* ``timestamp`` text kept as is by the parser, stored as TIMESTAMP
* ``string``    text kept verbatim, stored as STRING
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INTEGER = "integer"
FLOAT = "float"
TIMESTAMP = "timestamp"
STRING = "string"

_TABLE_TYPES = {
    INTEGER: T.LongType(),
    FLOAT: T.DoubleType(),
    TIMESTAMP: T.TimestampType(),
    STRING: T.StringType(),
}

# Parser kinds send a line to the invalid table; load kinds are lines the
# parser accepts but whose values the typed table cannot hold.
PARSER_KINDS = ("empty_line", "bad_csv", "missing_field", "bad_int", "bad_float")
LOAD_KINDS = ("bad_timestamp", "int_overflow", "non_finite")


@dataclass(frozen=True)
class LineSchema:
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def header(self) -> str:
        """The header line naming every column, comma-separated."""
        return ",".join(self.names)

    def kind(self, name: str) -> str:
        return dict(self.columns)[name]

    def table_schema(self) -> T.StructType:
        """Types of the typed (valid) table."""
        return T.StructType(
            [T.StructField(n, _TABLE_TYPES[k], True) for n, k in self.columns]
        )

    def text_schema(self) -> T.StructType:
        """Every column as text, as the CSV splitter returns it."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.names])


# The yellow-taxi trip CSV layout: column names in file order and their kinds.
TAXI_TRIPS = LineSchema(
    (
        ("VendorID", INTEGER),
        ("tpep_pickup_datetime", TIMESTAMP),
        ("tpep_dropoff_datetime", TIMESTAMP),
        ("passenger_count", INTEGER),
        ("trip_distance", FLOAT),
        ("RatecodeID", INTEGER),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", INTEGER),
        ("DOLocationID", INTEGER),
        ("payment_type", INTEGER),
        ("fare_amount", FLOAT),
        ("extra", FLOAT),
        ("mta_tax", FLOAT),
        ("tip_amount", FLOAT),
        ("tolls_amount", FLOAT),
        ("improvement_surcharge", FLOAT),
        ("total_amount", FLOAT),
    )
)

# Schema of the invalid table: the rejected line, verbatim.
REJECTS_SCHEMA = T.StructType([T.StructField("raw_line", T.StringType(), True)])
