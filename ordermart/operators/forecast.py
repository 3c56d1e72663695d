"""Daily revenue forecast from the daily sales history.

The model is a linear regression of daily gross revenue on a time trend and day-of-week
indicators, fitted with Spark ML on the daily series (one row per day, so its size follows the
calendar, not the sales volume). Days without sales count as zero revenue. The forecast covers the
``horizon`` days after the last sale, with a band of ± ``z`` residual standard deviations (never below zero).
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import work_root


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue per calendar day from the first to the last sale, zero on days without sales."""
    per_day = fact.groupBy("date_key").agg(
        F.sum(F.col("total_revenue").cast("decimal(28,2)")).cast("double").alias("revenue")
    )
    bounds = per_day.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    return days.join(per_day, "date_key", "left").select("date_key", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _features(days: DataFrame, origin) -> DataFrame:
    with_t = days.withColumn("t", F.datediff(F.col("date_key"), F.lit(origin)).cast("double"))
    return with_t.withColumn("dow", (F.dayofweek("date_key") - 1).cast("double"))


def forecast_daily_revenue(fact: DataFrame, horizon: int = 28, z: float = 1.96) -> DataFrame:
    """Forecast of daily gross revenue for the ``horizon`` days after the last sale."""
    work_root(fact.sparkSession)  # checkpoints need the session's shared folder
    history = daily_revenue(fact).checkpoint()  # a row per day, read by every fitting step
    first, last = history.agg(F.min("date_key"), F.max("date_key")).first()
    if first is None:
        raise ValueError("no sales to forecast from")
    train = _features(history, first)
    encoder = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True).fit(train)
    assembler = VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features")
    prepared = assembler.transform(encoder.transform(train))
    model = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0).fit(prepared)
    sigma = float(model.summary.rootMeanSquaredError)
    future = history.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("date_key")
    )
    # The fitted line is applied as a plain column expression: intercept + trend · t + the
    # coefficient of the day of week (the last day is the baseline the others are measured from).
    coef = [float(c) for c in model.coefficients]
    prediction = F.lit(float(model.intercept)) + F.lit(coef[0]) * F.col("t")
    for dow, c in enumerate(coef[1:]):
        prediction = prediction + F.when(F.col("dow") == dow, F.lit(c)).otherwise(F.lit(0.0))
    scored = _features(future, first).withColumn("prediction", prediction)
    return scored.select(
        "date_key",
        F.greatest("prediction", F.lit(0.0)).alias("forecast_revenue"),
        F.greatest(F.col("prediction") - F.lit(z * sigma), F.lit(0.0)).alias("lower"),
        F.greatest(F.col("prediction") + F.lit(z * sigma), F.lit(0.0)).alias("upper"),
    ).orderBy("date_key")
