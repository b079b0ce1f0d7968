"""The explicit hot-key split gives the same tagged items as the plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff, spark_rows
from daybook.plans.batch import Job, full_history_batch
from daybook.sources.landing import Landing


def test_hot_key_split_matches_plain_join(spark, odd_dir):
    landing = Landing.load(spark, odd_dir)
    plain = Job(full_history_batch(landing))
    split = Job(full_history_batch(landing), split_hot_keys=True, hot_min_rows=50, hot_max_keys=5)
    assert split.hot_order_ids.count() == 5
    cols = ["src_file", "line_no", "order_id", "rejection_reason", "order_status", "order_date"]
    assert diff(spark_rows(plain.tagged_items.select(*cols)), spark_rows(split.tagged_items.select(*cols))) is None
    assert diff(spark_rows(plain.daily), spark_rows(split.daily)) is None


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    landing = Landing.load(spark, small_dir)
    base = Job(full_history_batch(landing)).daily
    shuffled = Landing(
        landing.files, landing.order_rows.repartition(7, F.rand(seed=3)),
        landing.item_rows.repartition(5, F.rand(seed=4)), landing.run_requests,
    )
    assert diff(spark_rows(base), spark_rows(Job(full_history_batch(shuffled)).daily)) is None
