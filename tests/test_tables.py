"""Replacing a table's rows, on made-up tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from linegate.plans import ingest
from linegate.sinks import tables


@pytest.fixture(params=["managed", "external", "partitioned"])
def repeated(spark, workdir, request):
    """A table of five rows, of which three are distinct."""
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (2, "b")], "n long, text string")
    location = None if request.param == "managed" else f"{workdir}/table"
    tables.ensure_table(spark, name, df.schema, location, ["text"] if request.param == "partitioned" else None)
    tables.append_table(df, name)
    return name


def rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=str)


def test_deduplicated_table_keeps_its_former_rows_apart(spark, repeated):
    former = ingest.dedupe_table(spark, repeated)
    assert rows(spark, repeated) == [(1, "a"), (2, "b"), (2, None)]
    assert len(rows(spark, former)) == 5
    tables.append_table(spark.table(repeated), repeated)
    assert len(rows(spark, repeated)) == 6


def test_a_failed_replacement_leaves_every_row(spark, repeated):
    before = rows(spark, repeated)
    failing = spark.table(repeated).withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("made up")).cast("long")))
    with pytest.raises(Exception, match="made up"):
        tables.replace_table(failing, repeated)
    assert rows(spark, repeated) == before
    with pytest.raises(tables.SchemaMismatchError):
        tables.replace_table(spark.table(repeated).select("n"), repeated)
