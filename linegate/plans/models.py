"""Held-out regression models over the typed trip table, with Spark ML.

Both models are linear regressions on a few numeric features plus one-hot
time-of-day, weekday and category features. Spark fits them with the normal
equations: one distributed pass builds the (small) Gram matrix, so training
cost grows linearly with rows and never gathers rows in one place. Rows whose
UTC pick-up day of month is below 25 train; the rest test.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.functions.timestamps import seconds_between, utc_date, utc_hour_of_day

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRAIN_BEFORE_DAY = 25


def _time_features(df: DataFrame) -> DataFrame:
    day = utc_date(F.col(PICKUP))
    return df.select(
        "*",
        utc_hour_of_day(F.col(PICKUP)).alias("pickup_hour"),
        (F.dayofweek(day) - 1).alias("pickup_weekday"),
        F.dayofmonth(day).alias("_day_of_month"),
    )


def _fit_and_score(
    rows: DataFrame, label: str, numeric: list[str], categorical: list[str], codes: list[str] = ()
) -> tuple[int, int, float, float]:
    """Fit on the training days and score the rest.

    ``categorical`` columns are small non-negative integers (hour, weekday);
    ``codes`` are arbitrary category values, indexed first. The feature columns
    are kept while the stages pass over them; one aggregate gives both scores.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("_day_of_month") < TRAIN_BEFORE_DAY)
    test = rows.where(F.col("_day_of_month") >= TRAIN_BEFORE_DAY)
    indexed = [f"{c}_index" for c in codes]
    one_hot_in = list(categorical) + indexed
    encoded = [f"{c}_vec" for c in one_hot_in]
    stages = [
        *[StringIndexer(inputCol=c, outputCol=i, handleInvalid="keep") for c, i in zip(codes, indexed)],
        OneHotEncoder(inputCols=one_hot_in, outputCols=encoded, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=1e-6),
    ]
    try:
        model = Pipeline(stages=stages).fit(train)
        squared_error = F.avg(F.pow(F.col(label) - F.col("prediction"), F.lit(2.0)))
        scores = model.transform(test).agg(
            F.count(F.lit(1)), F.sqrt(squared_error), 1 - F.try_divide(squared_error, F.var_pop(label))
        )
        return model.stages[-1].summary.numInstances, *scores.first()
    finally:
        rows.unpersist()


def _result(spark, values: tuple[int, int, float, float], rmse_name: str) -> DataFrame:
    return spark.createDataFrame(
        [values], f"train_rows bigint, test_rows bigint, {rmse_name} double, r2 double"
    )


def tip_amount_model(trips: DataFrame) -> DataFrame:
    """Predict the tip of card-paid trips from fare, distance and pick-up time.

    Returns one row: train_rows, test_rows, rmse and r2 on the test rows.
    """
    rows = _time_features(trips.where(F.col("payment_type") == 1)).select(
        F.col("tip_amount").alias("label"),
        "fare_amount",
        "trip_distance",
        "pickup_hour",
        "pickup_weekday",
        F.col("VendorID").cast("string").alias("vendor"),
        "_day_of_month",
    )
    values = _fit_and_score(
        rows, "label", ["fare_amount", "trip_distance"], ["pickup_hour", "pickup_weekday"], ["vendor"]
    )
    return _result(trips.sparkSession, values, "rmse")


def trip_duration_model(trips: DataFrame) -> DataFrame:
    """Predict trip duration (seconds) from distance, rate code, vendor and pick-up time.

    Returns one row: train_rows, test_rows, rmse_s and r2 on the test rows.
    """
    rows = _time_features(trips).select(
        seconds_between(F.col(PICKUP), F.col(DROPOFF)).alias("label"),
        "trip_distance",
        "pickup_hour",
        "pickup_weekday",
        F.col("VendorID").cast("string").alias("vendor"),
        F.col("RatecodeID").cast("string").alias("ratecode"),
        "_day_of_month",
    )
    values = _fit_and_score(
        rows, "label", ["trip_distance"], ["pickup_hour", "pickup_weekday"], ["vendor", "ratecode"]
    )
    return _result(trips.sparkSession, values, "rmse_s")
