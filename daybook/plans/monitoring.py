"""Learned monitoring: a daily revenue forecast and delivery anomalies per shop.

Both learn from aggregates whose size is bounded by the calendar or by the number of files
(one row per day, one row per delivered file), computed from the full tables by Spark.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.history import history_job
from daybook.session import configure, work_dir
from daybook.sinks.files import write_parquet
from daybook.sources.landing import Landing, distinct_lines, shop_of

# Days the forecast looks ahead.
FORECAST_HORIZON_DAYS = 28


def _day_number(col):
    return F.datediff(col, F.lit("1970-01-01").cast("date"))


def complete_daily_series(daily: DataFrame) -> DataFrame:
    """Daily revenue with every calendar day between the first and last date, missing days as 0."""
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    return days.join(daily.select("order_date", "total_revenue"), "order_date", "left").select(
        "order_date", F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("revenue")
    )


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("t", _day_number(F.col("order_date")).cast("double")).withColumn(
        "weekday", (F.dayofweek("order_date") - 1).cast("double")
    )


def fit_forecast(series: DataFrame, history_days: int | None = None):
    """Fit revenue ~ trend + weekday on all of ``series``, or on its last ``history_days`` days."""
    last = series.agg(F.max("order_date")).first()[0]
    recent = series if history_days is None else series.where(F.col("order_date") > F.date_sub(F.lit(last), history_days))
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.1, elasticNetParam=0.0),
    ])
    return pipeline.fit(_features(recent)), last


def forecast_days(spark: SparkSession, model, after, horizon: int) -> DataFrame:
    """Predicted revenue for the ``horizon`` days after ``after``, never below zero."""
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(after), F.col("id").cast("int")).alias("order_date"))
    scored = model.transform(_features(future.withColumn("revenue", F.lit(0.0))))
    return scored.select(
        F.col("order_date").alias("forecast_date"),
        F.date_format("order_date", "EEEE").alias("weekday"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
    )


def daily_revenue_forecast(
    spark: SparkSession, folder: str, horizon: int = FORECAST_HORIZON_DAYS, history_days: int | None = None
) -> DataFrame:
    """Forecast each of the next ``horizon`` days' revenue from the recent daily pattern.

    A linear model of revenue on a trend and the day of the week, learned with Spark ML from
    the full-history daily revenue, or its last ``history_days`` days (days without revenue
    counting as zero).
    """
    # One row a day, which the series and every step of the fit read again.
    path = work_dir(spark, "daily_revenue")
    write_parquet(history_job(spark, folder).daily.select("order_date", "total_revenue"), path)
    series = complete_daily_series(spark.read.parquet(path))
    model, last = fit_forecast(series, history_days)
    return forecast_days(spark, model, last, horizon)


# A file is flagged when it lands this many robust deviations from its shop's usual delay or
# volume (median and median absolute deviation per shop and file kind).
ANOMALY_DEVIATIONS = 3.0
MIN_DELAY_SPREAD_HOURS = 1.0
MIN_VOLUME_SPREAD_SHARE = 0.1
# Scales a median absolute deviation to a standard deviation under normal noise.
MAD_TO_SIGMA = 1.4826


def ingest_delay_anomalies(spark: SparkSession, folder: str, deviations: float = ANOMALY_DEVIATIONS) -> DataFrame:
    """Each delivered file's delay and volume against its shop's usual ones, with anomaly flags.

    Delay is the time from the end of the run date (midnight UTC after it) to the file's
    first delivery, in hours; volume is its distinct line count. Per shop and kind of file,
    the usual delay and volume are the medians and the spread is the scaled median absolute
    deviation (at least one hour, and at least a tenth of the usual volume), all from
    ``percentile_approx`` sketches.
    """
    configure(spark)
    landing = Landing.load(spark, folder)
    first = landing.files.groupBy("src_file").agg(
        F.first("kind").alias("kind"), F.first("run_date").alias("run_date"), F.min("landed_at").alias("first_landed_at")
    )
    volume = distinct_lines(landing.order_rows).select("src_file").unionByName(
        distinct_lines(landing.item_rows).select("src_file")
    ).groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"))
    deadline = F.to_timestamp(F.date_add(F.col("run_date").cast("date"), 1))
    per_file = first.join(volume, "src_file", "left").select(
        "src_file",
        shop_of(F.col("src_file")).alias("shop"),
        "kind",
        "run_date",
        "first_landed_at",
        ((F.unix_micros("first_landed_at") - F.unix_micros(deadline)) / F.lit(3_600_000_000)).alias("delay_hours"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
    usual = per_file.groupBy("shop", "kind").agg(
        F.percentile_approx("delay_hours", 0.5).alias("usual_delay_hours"),
        F.percentile_approx("lines", 0.5).alias("usual_lines"),
    )
    spread = per_file.join(usual, ["shop", "kind"]).groupBy("shop", "kind").agg(
        F.percentile_approx(F.abs(F.col("delay_hours") - F.col("usual_delay_hours")), 0.5).alias("delay_mad"),
        F.percentile_approx(F.abs(F.col("lines") - F.col("usual_lines")), 0.5).alias("lines_mad"),
    )
    scored = per_file.join(usual, ["shop", "kind"]).join(spread, ["shop", "kind"])
    delay_spread = F.greatest(F.col("delay_mad") * F.lit(MAD_TO_SIGMA), F.lit(MIN_DELAY_SPREAD_HOURS))
    volume_spread = F.greatest(
        F.col("lines_mad").cast("double") * F.lit(MAD_TO_SIGMA),
        F.col("usual_lines").cast("double") * F.lit(MIN_VOLUME_SPREAD_SHARE),
    )
    return scored.select(
        "src_file", "shop", "kind", "run_date", "first_landed_at", "delay_hours", "lines",
        "usual_delay_hours", F.col("usual_lines").cast("double").alias("usual_lines"),
        (F.col("delay_hours") > F.col("usual_delay_hours") + F.lit(deviations) * delay_spread).alias("late"),
        (F.col("lines") < F.col("usual_lines") - F.lit(deviations) * volume_spread).alias("small"),
    )
