"""Forecast accuracy on held-out days, and anomaly flags on planted late and small files."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from daybook.plans import monitoring
from daybook.plans.history import history_job
from landing_fixture import write_landing


def test_forecast_beats_flat_average_on_held_out_weeks(spark):
    # Made-up daily revenue with a weekly pattern, a trend and noise.
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(240):
        d = start + dt.timedelta(days=i)
        rows.append((d, 1000.0 + 3.0 * i + (800.0 if d.weekday() == 4 else 0.0) + 50.0 * math.sin(i * 1.7)))
    series = spark.createDataFrame(rows, "order_date date, revenue double")
    train = series.where(F.col("order_date") < start + dt.timedelta(days=212))
    model, last = monitoring.fit_forecast(train, history_days=182)
    predicted = {r[0]: r[2] for r in monitoring.forecast_days(spark, model, last, 28).collect()}
    actual = {d: v for d, v in rows if d > last}
    flat = sum(v for d, v in rows if d <= last and d > last - dt.timedelta(days=182)) / 182
    model_error = sum(abs(predicted[d] - actual[d]) for d in actual) / len(actual)
    flat_error = sum(abs(flat - actual[d]) for d in actual) / len(actual)
    assert len(predicted) == 28 and model_error < 0.5 * flat_error


def test_forecast_learns_from_daily_revenue_that_is_kept(spark, small_dir, monkeypatch):
    """The fit goes over its series several times; none of them may read the lines again."""
    read, fit = [], monitoring.fit_forecast

    def noted(series, *args):
        read.extend(series.inputFiles())
        return fit(series, *args)

    monkeypatch.setattr(monitoring, "fit_forecast", noted)
    monitoring.daily_revenue_forecast(spark, small_dir)
    assert read and not any("_rows.parquet" in name for name in read)


def test_forecast_runs_on_landed_data(spark, small_dir):
    out = monitoring.daily_revenue_forecast(spark, small_dir, horizon=14)
    rows = out.collect()
    last = history_job(spark, small_dir).daily.agg(F.max("order_date")).first()[0]
    assert [r["forecast_date"] for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 15)]
    assert all(r["forecast_revenue"] >= 0 for r in rows)


def test_late_and_small_files_are_flagged(spark):
    t = "2024-01-02T00:00:00Z"
    orders, items = {}, {}
    for day in range(1, 13):
        run = f"2024-01-{day:02d}"
        n = 2 if day == 7 else 40
        orders[f"s/orders_{run}.csv"] = [(str(day * 1000 + i), "C1", run, "completed", t, None, None) for i in range(n)]
        items[f"s/order_items_{run}.csv"] = [("I1", str(day * 1000), "P1", "1", "1.00", t)]
    folder = write_landing(spark, orders, items)
    # Move one delivery three days late in the made-up delivery log.
    files = spark.read.parquet(f"{folder}/landing_files.parquet")
    late = files.withColumn(
        "landed_at",
        F.when(F.col("src_file") == "s/orders_2024-01-04.csv", F.to_timestamp(F.lit("2024-01-08 06:00:00")))
        .otherwise(F.to_timestamp(F.concat(F.date_add(F.col("run_date").cast("date"), 1).cast("string"), F.lit(" 01:00:00")))),
    )
    late.write.mode("overwrite").parquet(f"{folder}/landing_files_moved.parquet")
    spark.read.parquet(f"{folder}/landing_files_moved.parquet").write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")
    flags = {r["src_file"]: (r["late"], r["small"]) for r in monitoring.ingest_delay_anomalies(spark, folder).collect()}
    assert flags["s/orders_2024-01-04.csv"] == (True, False)
    assert flags["s/orders_2024-01-07.csv"] == (False, True)
    assert sum(1 for k, v in flags.items() if k.startswith("s/orders") and any(v)) == 2
