"""Incremental maintenance: current orders, daily revenue and quarantined orphans over run dates.

Run dates arrive in ascending order. The state after run date ``d`` is always what a full
recomputation over the lines of run dates up to ``d`` would give; the operators in
:mod:`daybook.operators.history_state` compute every intermediate state in one job from each
order's change points. Tables kept across runs are versioned Parquet folders under an output
folder, with a small log of the run dates already applied, so a stopped job resumes at the
first run date not yet applied and reapplying a run date changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.dedup import latest_versions
from daybook.operators.history_state import daily_revenue_after_each_run, order_states, revenue_changes
from daybook.operators.validate import ORPHAN, REASON, tag_orders
from daybook.plans.daily import ok_run_dates, runs_job
from daybook.plans.batch import Job, full_history_batch
from daybook.plans.history import history_job
from daybook.session import configure, work_dir
from daybook.sinks.changelog import ChangeLogTable
from daybook.sinks.files import write_parquet
from daybook.sources.landing import Landing

CURRENT_ORDER_COLUMNS = ["order_id", "src_file", "line_no", "customer_id", "order_date", "status", "ingested_at", REASON]


def _run_dates(landing: Landing) -> DataFrame:
    """Distinct run dates of the delivery log (bounded by the calendar)."""
    return landing.files.select("run_date").distinct()


def incremental_orders_merge(spark: SparkSession, folder: str) -> DataFrame:
    """After each run date: current, valid and completed orders of the folded state.

    Each order adds +1 current order at its first run date and changes the valid and
    completed counts by the difference between its new and previous state; a running sum
    over run dates (a table bounded by the calendar) gives the counts after every run date.
    """
    job = history_job(spark, folder)
    states = order_states(job.clean_orders)
    w = Window.partitionBy("order_id").orderBy("run_date")
    valid = F.col(REASON).isNull().cast("int")
    completed = (F.col(REASON).isNull() & (F.col("status") == "completed")).cast("int")
    deltas = states.select(
        "run_date",
        F.when(F.lag("run_date").over(w).isNull(), 1).otherwise(0).alias("d_current"),
        (valid - F.coalesce(F.lag(valid).over(w), F.lit(0))).alias("d_valid"),
        (completed - F.coalesce(F.lag(completed).over(w), F.lit(0))).alias("d_completed"),
    ).groupBy("run_date").agg(*[F.sum(c).alias(c) for c in ("d_current", "d_valid", "d_completed")])
    per_run = _run_dates(Landing.load(spark, folder)).join(deltas, "run_date", "left")
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(
        "run_date",
        *[
            F.sum(F.coalesce(F.col(f"d_{c}"), F.lit(0))).over(running).cast("bigint").alias(f"{c}_orders")
            for c in ("current", "valid", "completed")
        ],
    )


def _log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The log of applied run dates, or None before the first run."""
    try:
        return spark.read.parquet(log_path)
    except Exception as err:  # no log yet on a first run
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _applied(spark: SparkSession, log_path: str) -> list[str]:
    """Run dates already applied (bounded by the calendar)."""
    log = _log(spark, log_path)
    if log is None:
        return []
    return sorted(r["run_date"] for r in log.select("run_date").distinct().collect())


def _chunks(values: list[str], size: int) -> list[list[str]]:
    return [values[i:i + size] for i in range(0, len(values), size)]


def _orders_of_run_dates(landing: Landing, dates: list[str]) -> DataFrame:
    """Cleaned order lines with an id from good files of the given run dates.

    The run-date filter applies to the raw lines, so it reaches the Parquet scan and only
    those run dates' lines are deduplicated and cleaned.
    """
    subset = Landing(
        landing.files,
        landing.order_rows.where(F.col("run_date").isin(dates)),
        landing.item_rows.where(F.col("run_date").isin(dates)),
        landing.run_requests,
    )
    return Job(full_history_batch(subset)).clean_orders.where(F.col("order_id").isNotNull())


def current_orders_upsert(
    spark: SparkSession, folder: str, output_dir: str | None = None, chunk_size: int = 31
) -> DataFrame:
    """Keep a current-orders table by merging run dates in ascending order.

    Each merge takes the order lines of ``chunk_size`` pending run dates (good files only,
    id-less lines left out), keeps the winning line per id among them, compares it with the
    table's row for the same ids, and appends only the ids whose row changes to the table's
    change log (:class:`daybook.sinks.changelog.ChangeLogTable`); the merged run dates are
    then logged. Winning is a minimum under the version order, so merging run dates one at a
    time or several at once gives the same table, and merging a run date twice changes
    nothing. Returns the table after the last run date with each row's rejection reason.
    """
    configure(spark)
    landing = Landing.load(spark, folder)
    out = (output_dir or work_dir(spark, "current_orders")).rstrip("/")
    log_path = f"{out}/_applied"
    table = ChangeLogTable(f"{out}/orders", ["order_id"])
    applied = set(_applied(spark, log_path))
    # Distinct run dates are bounded by the calendar: small metadata on the driver.
    all_dates = sorted(r["run_date"] for r in _run_dates(landing).collect())
    pending = [d for d in all_dates if d not in applied]
    payload = ["src_file", "line_no", "run_date", "customer_id", "order_date", "status", "ingested_at", "channel", "note"]
    schema = (
        "order_id string, src_file string, line_no int, run_date string, customer_id string, order_date date, "
        "status string, ingested_at timestamp, channel string, note string"
    )
    log = _log(spark, log_path)
    merge_id = 0 if log is None else (log.agg(F.max("version")).first()[0] or 0)
    for dates in _chunks(pending, chunk_size):
        merge_id += 1
        incoming = _orders_of_run_dates(landing, dates).select("order_id", *payload)
        current = table.latest(spark, schema, before=merge_id, keys=incoming)
        both = incoming.withColumn("_new", F.lit(True)).unionByName(current.withColumn("_new", F.lit(False)))
        winners = latest_versions(both, ["order_id"], [*payload, "_new"]).where(F.col("_new"))
        table.append(winners.select("order_id", *payload), merge_id)
        spark.createDataFrame([(d, merge_id) for d in dates], "run_date string, version int").write.mode(
            "append"
        ).parquet(log_path)
    return tag_orders(table.latest(spark, schema)).select(*CURRENT_ORDER_COLUMNS)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each order date's revenue is restated as run dates are applied in order."""
    job = history_job(spark, folder)
    table = daily_revenue_after_each_run(revenue_changes(job.clean_orders, job.clean_items))
    before_present = F.col("prev_orders_count") > 0
    after_present = F.col("orders_count") > 0
    change = (
        F.when(~before_present & after_present, F.lit("new"))
        .when(before_present & ~after_present, F.lit("removed"))
        .when(
            before_present & after_present
            & ((F.col("orders_count") != F.col("prev_orders_count"))
               | ~F.col("total_revenue").eqNullSafe(F.col("prev_total_revenue"))),
            F.lit("changed"),
        )
    )
    return table.select(
        "run_date", "order_date", change.alias("change"),
        "total_revenue", F.when(after_present, F.col("orders_count")).alias("orders_count"),
    ).where(F.col("change").isNotNull())


MART_SCHEMA = "total_revenue double, orders_count bigint, present boolean, order_date date"


def revenue_mart_merge(
    spark: SparkSession, folder: str, output_dir: str | None = None, chunk_size: int = 31
) -> DataFrame:
    """Keep daily revenue current as run dates arrive, rewriting only the days that change.

    The table is stored partitioned by order date. After each chunk of pending run dates, every day's
    state as of the newest run date applied is compared with its stored row; days that differ are
    rewritten (a day that loses all its orders, as absent) by dynamic partition overwrite, and other
    days' files are untouched. Run dates that arrive after later ones were applied come first, in one
    chunk, as they may change any later state. Applied run dates are logged, so a restart resumes
    after them.
    """
    job = history_job(spark, folder)
    landing = Landing.load(spark, folder)
    out = (output_dir or work_dir(spark, "revenue_mart")).rstrip("/")
    log_path = f"{out}/_applied"
    table_path = f"{out}/daily_revenue"
    applied = set(_applied(spark, log_path))
    all_dates = sorted(r["run_date"] for r in _run_dates(landing).collect())
    pending = [d for d in all_dates if d not in applied]
    last = Window.partitionBy("order_date").orderBy(F.col("run_date").desc())
    if pending:
        changes = daily_revenue_after_each_run(revenue_changes(job.clean_orders, job.clean_items))
        # Written once and read by every chunk, so the history is computed once per run.
        after_path = f"{out}/_after-{uuid.uuid4().hex[:12]}"
        write_parquet(changes, after_path)
        after = spark.read.parquet(after_path)
    late = [d for d in pending if applied and d < max(applied)]
    for dates in [late] * bool(late) + _chunks(pending[len(late):], chunk_size):
        newest = after.where(F.col("run_date") <= max([*applied, *dates])).withColumn("_n", F.row_number().over(last))
        changed = newest.where("_n = 1").select(
            "total_revenue", "orders_count", (F.col("orders_count") > 0).alias("present"), "order_date"
        )
        if applied:
            # One row a day: the stored table is read before its changed days are written.
            stored = spark.read.schema(MART_SCHEMA).parquet(table_path).select(*changed.columns)
            gone = stored.where("present").join(changed, "order_date", "left_anti").select(
                F.lit(None).cast("double").alias("total_revenue"), F.lit(0).cast("bigint").alias("orders_count"),
                F.lit(False).alias("present"), "order_date",
            )
            work_dir(spark, "changed-days")
            changed = changed.unionByName(gone).exceptAll(stored).checkpoint()
        applied |= set(dates)
        write_parquet(changed, table_path, partition_by=["order_date"], dynamic=True)
        spark.createDataFrame([(d,) for d in dates], "run_date string").write.mode("append").parquet(log_path)
    try:
        stored = spark.read.schema(MART_SCHEMA).parquet(table_path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        stored = spark.createDataFrame([], MART_SCHEMA)
    return stored.where("present").select("order_date", "total_revenue", "orders_count")


def _written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` kept in the work folder, so that several readers do not each compute it again."""
    path = work_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_replay(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Orphans of each daily run, retried on later run dates until their order becomes valid.

    An orphan of run date ``t`` with order id ``o`` resolves on the first later run date
    ``d'`` that can run and at which ``o`` is valid in the folded order state. All orphans
    sharing ``(o, t)`` resolve together, so the lookup runs on those distinct keys against
    each order's state intervals (bounded by its run dates), and the answer is joined back to
    the item lines. Unresolved orphans stay in the quarantine table; resolved ones are
    released.
    """
    configure(spark)
    landing = Landing.load(spark, folder)
    out = (output_dir or work_dir(spark, "quarantine")).rstrip("/")
    orphans = _written_once(
        runs_job(landing).rejected_items.where(F.col(REASON) == F.lit(ORPHAN)).select(
            "src_file", "line_no", "order_id", F.col("run_date").alias("orphaned_on")
        ),
        "orphans",
    )
    states = order_states(history_job(spark, folder).clean_orders).select(
        "order_id", "run_date", "next_run_date", F.col(REASON).isNull().alias("valid")
    )
    # Run dates are bounded by the calendar: the lookup tables below stay small.
    ok = ok_run_dates(landing)
    dates = _run_dates(landing).select("run_date")
    ok_after = Window.orderBy("run_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ok_strict = Window.orderBy("run_date").rowsBetween(1, Window.unboundedFollowing)
    marked = dates.join(ok.withColumn("is_ok", F.lit(True)), "run_date", "left")
    next_ok = F.broadcast(marked.select(
        "run_date",
        F.min(F.when(F.col("is_ok"), F.col("run_date"))).over(ok_after).alias("next_ok_incl"),
        F.min(F.when(F.col("is_ok"), F.col("run_date"))).over(ok_strict).alias("next_ok_excl"),
    ))
    keys = orphans.where(F.col("order_id").isNotNull()).select("order_id", "orphaned_on").distinct()
    incl = next_ok.select(F.col("run_date").alias("start"), "next_ok_incl")
    excl = next_ok.select(F.col("run_date").alias("orphaned_on"), "next_ok_excl")
    pairs = (
        keys.join(states.where("valid"), "order_id")
        .where(F.col("next_run_date").isNull() | (F.col("next_run_date") > F.col("orphaned_on")))
        .join(excl, "orphaned_on")
        .join(incl, F.col("start") == F.col("run_date"))
    )
    candidate = F.when(F.col("run_date") > F.col("orphaned_on"), F.col("next_ok_incl")).otherwise(F.col("next_ok_excl"))
    resolved = (
        pairs.select("order_id", "orphaned_on", "next_run_date", candidate.alias("cand"))
        .where(F.col("cand").isNotNull() & (F.col("next_run_date").isNull() | (F.col("cand") < F.col("next_run_date"))))
        .groupBy("order_id", "orphaned_on")
        .agg(F.min("cand").alias("resolved_on"))
    )
    result = _written_once(
        orphans.join(resolved, ["order_id", "orphaned_on"], "left").select(
            "src_file", "line_no", "order_id", "orphaned_on", "resolved_on"
        ),
        "replayed",
    )
    write_parquet(result.where(F.col("resolved_on").isNull()), f"{out}/quarantined")
    write_parquet(result.where(F.col("resolved_on").isNotNull()), f"{out}/released")
    return spark.read.parquet(f"{out}/quarantined").unionByName(spark.read.parquet(f"{out}/released"))
