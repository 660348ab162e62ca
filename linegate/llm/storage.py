"""How the operators handle bulk: results that must survive a lost executor, and long texts on their way to Python."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


#: Documents that pass to Python at a time.
BATCH_ROWS = 1000


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table whose texts will pass through Python."""
    pass_few_texts_at_a_time(spark)
    return spark.read.parquet(path)


def pass_few_texts_at_a_time(spark: SparkSession) -> None:
    """Lower the session's batch size for Python functions: whole documents take far more memory than usual rows.

    The setting stays, since it counts when the result is computed.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def durable(df: DataFrame) -> DataFrame:
    """Compute df once and read it back from the shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``. A local session
    without that setting gets a temporary folder; a cluster must name one,
    since its machines share no local disk.
    """
    _ensure_folder(df.sparkSession)
    return df.checkpoint()


def _ensure_folder(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = context.getConf().get("spark.checkpoint.dir")
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(folder)
