"""Rewrites a table that many small appends have left in many small files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linegate.functions.timestamps import utc_month_text
from linegate.sinks.tables import switch_table

PICKUP_MONTH = "pickup_month"


def compact_by_month(
    spark: SparkSession, table: str, location: str, time_column: str = "tpep_pickup_datetime", month: str = PICKUP_MONTH
) -> str:
    """Store ``table`` by the UTC month of ``time_column``, in few files per month, at the new folder ``location``.

    The rows stay as they are and get the column ``month`` (``YYYY-MM``, NULL
    without a time). They are written in full before the table's name passes to
    them, so a run that fails leaves the table as it was. The former table stays
    in the catalog under the name that is returned, for the caller to drop.
    """
    fresh = f"{table}_fresh_{uuid.uuid4().hex[:8]}"
    time = F.col(time_column)
    rows = spark.table(table).drop(month).withColumn(month, F.when(time.isNotNull(), utc_month_text(time)))
    # Rebalancing aims at files of an even size: it splits large months and puts small ones together.
    rows.hint("rebalance", month).write.partitionBy(month).format("parquet").saveAsTable(fresh, path=location)
    return switch_table(spark, table, fresh)
